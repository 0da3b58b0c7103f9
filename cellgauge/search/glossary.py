"""The glossary that maps question phrases to metrics, breakdowns, filters and analyses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from cellgauge.metrics.model import Dimension, Metric, SemanticModel, Table
from cellgauge.metrics.network import EQUIPMENT, QUALITY
from cellgauge.operators.analyses import CAUTION, CONGESTED
from cellgauge.settings import HOME_REGION

# Glossary entry kinds. A place word, such as "where", requests areas or per-area metrics.
METRIC = "metric"
BREAKDOWN = "breakdown"
FILTER = "filter"
ANALYSIS = "analysis"
PLACE, FILLER = "place", "filler"

# Dimensions available for grouping and filtering, with their table and data type.
DIMENSIONS = {
    "area_id": (QUALITY, "string"),
    "measure_year": (QUALITY, "int"),
    "measure_month": (QUALITY, "int"),
    "region_name": (QUALITY, "string"),
    "equipment_status": (EQUIPMENT, "string"),
}

# The glossary is compiled into a single regular expression, so larger ones are rejected.
MAX_PHRASES = 10_000

# Informal metric names that supplement the semantic model's synonyms.
COLLOQUIAL_SYNONYMS = {
    "avg_download_speed": (
        "下り速度",
        "下り通信速度",
        "ダウンロード速度",
        "通信速度",
        "速度低下",
    ),
    "avg_upload_speed": (
        "上り速度",
        "上り通信速度",
        "アップロード速度",
        "上りの詰まり",
    ),
    "avg_latency": ("遅延", "レイテンシ"),
    "avg_connection_success": ("接続成功率", "接続の失敗"),
    "avg_call_drop": ("切断率", "切断"),
    "avg_packet_loss": ("パケットロス率", "パケットロス", "パケロス"),
    "total_traffic": ("トラフィック量", "トラフィック", "通信量"),
    "total_base_stations": ("基地局数",),
    "total_capacity": ("最大容量",),
    "avg_load": ("設備負荷率", "負荷率"),
    "period_avg_temperature": ("気温",),
    "period_avg_rainfall": ("降水量",),
    "period_avg_humidity": ("湿度",),
    "period_total_snowfall": ("降雪量",),
    "period_avg_wind_speed": ("風速",),
}

# Trigger phrases for each prepared analysis, as a sequence of parts with "|"-separated variants.
_TRAFFIC_WORDS = "通信量|トラフィック|トラフィック量"
ANALYSIS_WORDS = {
    "traffic_growth_topk": (
        "|昨年|2024年と2025年で|2024年から2025年に",
        _TRAFFIC_WORDS,
        "が大きく増加した|が最も増えた|が最も伸びた",
        "エリア|エリアトップ5|上位5エリア",
    ),
    "peak_traffic_month": (_TRAFFIC_WORDS, "が最も多い月|が最大の月"),
    "rain_impact": (
        "雨の影響|雨の日と晴れの日|雨の日と乾いた日|降水量が多い日と少ない日",
    ),
    "season_impact": (
        "台風シーズン|台風の季節",
        "|(8-9月)",
        "|の影響|の通信品質への影響",
    ),
    "areas_by_status": (
        "|設備が|設備負荷率が",
        "注意レベル|注意水準",
        "のエリアはどこ|のエリア一覧",
    ),
    "area_type_trend": ("観光地|観光地エリア", "の品質|の通信品質", "の傾向|の推移"),
    "region_profile": (f"{HOME_REGION}地方のエリア一覧と", "|それぞれの", "特徴"),
    "monthly_speed_trend": (
        f"2025年の{HOME_REGION}都心",
        "の|エリアの",
        "速度|下り速度|下り通信速度",
        "と気温の関係|と気温の相関",
    ),
}

_GROUP_BY_WORDS = "別|ごと|毎"
_TREND_WORDS = ("推移", "傾向", "トレンド")
_STATUS_WORDS = {
    CONGESTED: ("|設備が", CONGESTED, "|している"),
    CAUTION: ("|設備が", CAUTION, "レベル|状態"),
}
_LOCATION_WORDS = "エリア どこ 場所 地区 所 一覧 それぞれ"
_STOP_WORDS = (
    "の を は が と で に も か です ます あります について ください 教えて 見せて 知りたい 見たい して いま 現在 "
    "過去 全国 全体 すべて 全て 可視化 表示 分析 集計 比較 違い どんな どれくらい いつ いくつ 特徴"
)


class GlossaryEntry(NamedTuple):
    kind: str
    target: str | None = None
    value: str | None = None


Glossary = Mapping[str, Sequence[GlossaryEntry]]


def read_glossary(terms: DataFrame) -> Glossary:
    """Load a glossary from a ``question_terms`` table, keeping each phrase's lowest ``term_id``."""
    latest_first = sorted(_collect_bounded(terms), key=lambda term: -term.term_id)
    return {
        term.phrase.lower(): [
            GlossaryEntry(term.term_kind, term.target, term.filter_value)
        ]
        for term in latest_first
    }


def build_standard_glossary(model: SemanticModel, areas: DataFrame) -> Glossary:
    """Build a glossary from model names and synonyms, dates, regions and common Japanese words."""
    glossary = dict.fromkeys(_STOP_WORDS.split(), [GlossaryEntry(FILLER)])

    def add_phrases(parts: Sequence[str], *entries: GlossaryEntry) -> None:
        variants = product(*[part.split("|") for part in parts])
        glossary.update(dict.fromkeys(map("".join, variants), entries))

    add_phrases([_LOCATION_WORDS.replace(" ", "|")], GlossaryEntry(PLACE))
    quality_entries = [
        GlossaryEntry(METRIC, metric.name) for metric in model.all(Metric, QUALITY)
    ]
    add_phrases(["|".join(model.find(Table, QUALITY).synonyms)], *quality_entries)
    for metric in model.all(Metric):
        synonyms = (
            metric.name,
            *metric.synonyms,
            *COLLOQUIAL_SYNONYMS.get(metric.name, ()),
        )
        add_phrases(["|".join(synonyms)], GlossaryEntry(METRIC, metric.name))
    for name, (table, _) in DIMENSIONS.items():
        synonyms = (name, *model.find(Dimension, f"{table}.{name}").synonyms)
        add_phrases(
            ["|".join(synonyms), _GROUP_BY_WORDS], GlossaryEntry(BREAKDOWN, name)
        )
    add_phrases(["エリア", _GROUP_BY_WORDS], GlossaryEntry(BREAKDOWN, "area_id"))
    monthly_breakdown = [
        GlossaryEntry(BREAKDOWN, name) for name in ("measure_year", "measure_month")
    ]
    add_phrases(["|".join(_TREND_WORDS)], *monthly_breakdown)

    regions = [
        row[0]
        for row in _collect_bounded(areas.select("region_name").dropna().distinct())
    ]
    for name, values, suffix in (
        ("measure_year", range(1990, 2100), "年"),
        ("measure_month", range(1, 13), "月"),
        ("region_name", regions, "地方"),
    ):
        glossary.update(
            {
                f"{value}{suffix}": [GlossaryEntry(FILTER, name, str(value))]
                for value in values
            }
        )
    for status, parts in _STATUS_WORDS.items():
        add_phrases(parts, GlossaryEntry(FILTER, "equipment_status", status))
    for name, parts in ANALYSIS_WORDS.items():
        add_phrases(parts, GlossaryEntry(ANALYSIS, name))
    return glossary


def _collect_bounded(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_PHRASES + 1).collect()
    if len(rows) > MAX_PHRASES:
        raise ValueError(f"A glossary can hold {MAX_PHRASES} phrases at most")
    return rows
