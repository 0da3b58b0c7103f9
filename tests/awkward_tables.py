"""A small edge-case dataset with frequent nulls, duplicates, ties and malformed lines.

All data is synthetic, including the corrupted CSV lines.
"""

import math
import random
from datetime import date, datetime, timedelta

from cellgauge.sources.schemas import DELIVERED_TABLES, KPI_COLUMNS
from cellgauge.text.labels import AREA_TYPES
from tests.support import make_report, make_request, make_revision

AREAS = [
    "HUB",
    "A1",
    "a1",
    "A1 ",
    "B2",
    "C3",
    "Ｄ4",
    "𠮷5",
    "",
    "E6",
    "F7",
    "G8",
    "H9",
    "I10",
]
REGIONS = ["央環", "央環", "央環 ", "碧湾", "", None]
NAMES = [
    "環央都心ハブエリア",
    " 𠮷見浜リゾート ",
    "エリエリアア",
    "住宅エリア地",
    "駅前商業モール",
    '"新"港, 100%',
    "都",
    "",
]
TEXTS = [
    "海辺のリゾート。海辺の５Ｇ基地局",
    "地下通路で IoT センサーが切断\niot",
    "𠮷𠮷𠮷😀住宅街",
    "オンライン会議" * 400 + "末尾語",
    "。、",
    "",
    None,
]
STATUSES = ["正常", "注意", "注意", "逼迫", "逼迫", "注意 ", None]
BAD_FIELDS = [
    *[
        "",
        '""',
        "NULL",
        '"NULL"',
        "null",
        " ",
        '"open',
        '"a"b',
        'a"b',
        '"a,""b"""',
        '"1,2"',
    ],
    *[
        "2026-02-30",
        "2026",
        "2026-2-1",
        " 2026-02-01",
        "2026-02-01\r",
        "x" * 21,
        "𠮷" * 20,
    ],
    *[
        "NaN",
        "１２",
        "1.",
        ".5",
        "+1",
        "1e3",
        "-0.05",
        "0.125",
        "007",
        "999.995",
        "999.994",
    ],
    *[
        "9999.95",
        "999999999.95",
        "9999999999.5",
        "9" * 45,
        "0." + "4" * 45,
        "1\r",
        "a\rb",
    ],
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    days = [
        *_date_range(date(2023, 12, 10), 45),
        *_date_range(date(2024, 12, 10), 45),
        *_date_range(date(2025, 7, 28), 8),
        *_date_range(date(2026, 1, 5), 55),
    ]
    return {
        "network_quality": _generate_reports(rng, days),
        "station_weather": _generate_station_weather(rng, days),
        "area_master": _generate_areas(rng),
        "equipment_status": _generate_snapshots(rng),
        "area_profiles": _generate_revisions(rng),
        "search_requests": _generate_requests(rng),
        "stage_lines": _generate_stage_lines(rng),
        "special_days": [
            {
                "special_date": rng.choice(days),
                "day_kind": rng.choice(["holiday", "event"]),
            }
            for _ in range(60)
        ],
    }


def _date_range(start_date, num_days):
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def _generate_reports(rng, days):
    rows = []
    for day in rng.sample(days, len(days) - 5):
        for area in ["HUB"] * 4 + rng.choices(AREAS[:-1], k=8):
            kpis = {
                kpi.name: rng.choice([None, -1, 0, 0.1, 0.3, 1, 9.9])
                for kpi in KPI_COLUMNS
            }
            if area == "B2":
                kpis.update(call_drop_rate=0.3, total_traffic_gb=0, avg_latency_ms=None)
            names = {
                "area_name": rng.choice([*NAMES, None]),
                "region_name": rng.choice(REGIONS),
            }
            late_days = rng.choice([0, 1, 1, 2, 400])
            rows.append(make_report(area, day, late_days=late_days, **kpis, **names))
    return [*rows, *rng.sample(rows, 100), make_report("ONE DAY", days[-10], 5)]


def _generate_station_weather(rng, days):
    return [
        {
            "station_id": station,
            "date_valid_std": day,
            "country": rng.choice(["JP"] * 7 + ["jp", "JP ", None]),
            "avg_temperature_air_2m_f": rng.choice([None, 31.1, 32, 32.9, -4.5, 77.7]),
            "max_temperature_air_2m_f": rng.choice([None, 31.9, 212]),
            "min_temperature_air_2m_f": rng.choice([None, -40, 32.1]),
            "tot_precipitation_in": rng.choice([None, 0, 0, 0.04, 0.25, 0.5]),
            "tot_snowfall_in": rng.choice([None, 0, 0.25, 999.99]),
            "avg_humidity_relative_2m_pct": rng.choice([None, 50, 51]),
            "avg_radiation_solar_total_wpm2": rng.choice([None, 100, 100.1]),
            "avg_wind_speed_10m_mph": rng.choice([None, 3, 12.4, 25]),
            "received_at": datetime(rng.choice([2025, 2026]), rng.choice([1, 8]), 1),
        }
        for day in [date(2021, 1, 1), *rng.sample(days, len(days) - 4)]
        for station in (1, 1, 2, 3)
    ]


def _generate_areas(rng):
    hub = {
        "area_id": "HUB",
        "area_name": NAMES[0],
        "region_name": "央環",
        "region_code": "OK",
    }
    other_areas = [
        {
            "area_id": rng.choice(AREAS),
            "area_name": name,
            "region_name": rng.choice(REGIONS),
        }
        for name in NAMES * 2
    ]
    return [hub, hub, *other_areas]


def _generate_snapshots(rng):
    return [
        {
            "snapshot_date": rng.choice([date(2026, 1, 1), date(2026, 2, 24)]),
            "area_id": area,
            "area_name": rng.choice([None, "Ｄ", "𠮷"]),
            "region_name": rng.choice(REGIONS),
            "base_station_count": rng.choice([None, 10, 9_999_999_999]),
            "max_capacity_gbps": rng.choice([None, 0.1, 50.5]),
            "current_load_pct": rng.choice([None, 70, 70, 101.5]),
            "equipment_status": rng.choice(STATUSES),
        }
        for area in [*AREAS[:4], *AREAS[5:], "IDLE 1", "IDLE 2", "IDLE 3", "IDLE 4"] * 3
    ]


def _generate_embedding(rng):
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    invalid = [
        [bad_value] + [1.0] * 63 for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    tied = [[1.0] * 64, [2.0] * 64, [-1.0] * 64] * 2
    return rng.choice([*valid, *tied, *invalid, [0.0] * 64, [1.0] * 32, [], None])


def _generate_revisions(rng):
    area_types = [*(label.name for label in AREA_TYPES), "未分類", None]
    areas = [*AREAS, *(f"P{i}" for i in range(25))]
    rows = [
        make_revision(
            revision_id,
            rng.choice(areas),
            rng.choice(TEXTS),
            area_name=rng.choice([*NAMES, None]),
            region_name=rng.choice(REGIONS),
            area_type=rng.choice(area_types),
            embedding=_generate_embedding(rng),
            created_at=datetime(
                *rng.choice([(2025, 6, 30), (2025, 7, 1), (2026, 1, 1)])
            ),
            is_deleted=rng.random() < 0.15,
        )
        for revision_id in rng.sample(range(100), 100)
    ]
    return [
        *rows,
        make_revision(100, "NO TEXT"),
        make_revision(101, "HUB", area_type=AREA_TYPES[3].name),
    ]


def _generate_requests(rng):
    queries = [
        "海辺のリゾート",
        "IOTセンサー",
        "末尾語",
        "𠮷𠮷",
        "エリア",
        "海",
        "zzqx",
        " ",
        None,
    ]
    return [
        make_request(
            request_id,
            query,
            region_filter=rng.choice([None, None, "央環", "", "無い地方"]),
            type_filter=rng.choice([None, None, "住宅地"]),
            embedding=_generate_embedding(rng),
        )
        for request_id, query in enumerate(queries * 3)
    ]


def _generate_stage_lines(rng):
    def generate_field(column):
        if rng.random() < 0.12:
            return rng.choice(BAD_FIELDS)
        if column.name.endswith("_date"):
            return rng.choice(["2026-01-01", "2026-02-24", '"2026-03-03"'])
        if column.name == "area_id":
            return rng.choice([*AREAS, "NEW"])
        return (
            rng.choice(NAMES[:5]) if column.max_length else str(rng.randrange(999) / 8)
        )

    rows = []
    for table in DELIVERED_TABLES:
        suffixes = [".csv", "_late.csv", " 100%+.csv", ".CSV", ".csv.bak", "/other.csv"]
        path_templates = (
            "csv/_late/{}_2.csv",
            "csv/.{}.csv",
            "csv/_{}.txt",
            "csv/{}.csv.gz",
        )
        paths = [f"csv/{table.name}{suffix}" for suffix in suffixes]
        for path in paths + [
            template.format(table.name) for template in path_templates
        ]:
            body = [",".join(map(generate_field, table.columns)) for _ in range(120)]
            header = ",".join(table.column_names)
            lines = [
                "\ufeff" + header,
                *body,
                body[0],
                body[1] + ",",
                "short",
                "",
                "\r",
                header,
            ]
            landed_at = datetime(2026, rng.choice([2, 3]), 4)
            rows += [
                {
                    "file_path": path,
                    "line_no": line_no,
                    "line_text": line + rng.choice(["", "\r"]),
                    "landed_at": landed_at,
                }
                for line_no, line in enumerate(lines, start=1)
            ]
    header_only = {"line_no": 1, "line_text": "a,b", "landed_at": datetime(2026, 3, 1)}
    return [*rows, {"file_path": "network_quality_empty.csv", **header_only}]
