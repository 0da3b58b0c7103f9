"""Tests for text search, vector search and question answering."""

from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, from_json

from cellgauge.operators.current import get_current_profiles
from cellgauge.plans import analyses, searching
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.searching_sql import (
    SEARCH_FILTERED,
    SEARCH_TEXT_TOPK,
    SEARCH_VECTOR_FILTERED,
    SEARCH_VECTOR_TOPK,
)
from cellgauge.search.corpus import ATTRIBUTES, REQUEST_FILTERS
from cellgauge.search.text_index import TextIndex
from cellgauge.search.vector_index import VectorIndex
from cellgauge.search.vectors import find_nearest_areas
from cellgauge.session import checkpointed
from cellgauge.sources.schemas import AREA_PROFILES, SEARCH_REQUESTS
from cellgauge.sources.versions import Versions
from cellgauge.text.offline import hashing_embedder
from tests.support import (
    assert_same_rows,
    make_df,
    make_report,
    make_request,
    make_revision,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

OLD_REVISIONS = [
    make_revision(1, "same", "海辺の宿"),
    make_revision(2, "edited", "山の宿"),
    make_revision(3, "gone", "海辺"),
]
NEW = [
    *OLD_REVISIONS,
    make_revision(4, "same", "海辺の宿"),
    make_revision(5, "edited", "山の宿", area_name=""),
    make_revision(6, "gone", is_deleted=True),
    make_revision(7, "new", "海辺の町", region_name="南"),
]


def collect_search_hits(spark, index, text, **options):
    hits_df = index.search(
        make_df(spark, SEARCH_REQUESTS, [make_request(1, text)]), **options
    )
    return [
        (row.area_id, round(row.score, 9))
        for row in hits_df.orderBy("hit_rank").collect()
    ]


def test_text_index_refresh_matches_full_rebuild(spark, tmp_path):
    revisions_df = make_df(spark, AREA_PROFILES, NEW)
    index = TextIndex(spark, f"{tmp_path}/a").build(
        make_df(spark, AREA_PROFILES, OLD_REVISIONS)
    )
    expected = {
        "same": "unchanged",
        "edited": "changed",
        "gone": "removed",
        "new": "added",
    }
    assert dict(index.refresh(revisions_df).collect()) == expected
    assert {row.change for row in index.refresh(revisions_df).collect()} == {
        "unchanged"
    }
    rebuilt_index = TextIndex(spark, f"{tmp_path}/b").build(revisions_df)
    assert_same_rows(index.documents(), rebuilt_index.documents())
    assert collect_search_hits(spark, index, "海辺の宿") == collect_search_hits(
        spark, rebuilt_index, "海辺の宿"
    )


def test_failed_refresh_preserves_previous_index(spark, tmp_path, monkeypatch):
    index = TextIndex(spark, str(tmp_path)).build(
        make_df(spark, AREA_PROFILES, OLD_REVISIONS)
    )
    monkeypatch.setattr(Versions, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        index.refresh(make_df(spark, AREA_PROFILES, NEW))
    assert [area_id for area_id, _ in collect_search_hits(spark, index, "海辺")] == [
        "gone",
        "same",
    ]


def test_filter_applies_before_ranking_without_changing_scores(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path)).build(make_df(spark, AREA_PROFILES, NEW))
    first_hit, second_hit = collect_search_hits(spark, index, "海辺")
    assert (first_hit[0], second_hit[0]) == ("same", "new")
    assert collect_search_hits(
        spark, index, "海辺", hits=1, where=col("region_name") == "南"
    ) == [second_hit]


def test_persisted_index_is_searchable_without_source_table(
    spark, awkward_data, tmp_path, monkeypatch
):
    searching.build_search_index(spark, awkward_data, str(tmp_path))
    monkeypatch.delattr(Inputs, "profiles")
    hits_df = searching.search_text_topk(spark, awkward_data, str(tmp_path))
    assert_same_rows(hits_df, run_sql(awkward_data, SEARCH_TEXT_TOPK))


def load_embeddings(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return inputs.requests(), get_current_profiles(inputs.profiles(), ["embedding"])


def test_tiled_vector_search_matches_reference_sql(spark, awkward_data):
    hits_df = find_nearest_areas(
        *load_embeddings(spark, awkward_data), block_requests=4, tile_areas=12
    )
    assert_same_rows(hits_df, run_sql(awkward_data, SEARCH_VECTOR_TOPK))


def test_probing_all_cells_is_exact_with_split_cells(spark, awkward_data, tmp_path):
    requests_df, areas_df = load_embeddings(spark, awkward_data)
    VectorIndex(spark, str(tmp_path)).build(areas_df)
    hits_df = VectorIndex(spark, str(tmp_path)).search(
        requests_df, probes=1000, tile_areas=3
    )
    assert_same_rows(hits_df, run_sql(awkward_data, SEARCH_VECTOR_TOPK))


@pytest.mark.parametrize(
    "data", ["empty_data", "awkward_data", "tiny_data", "sample_data", "large_data"]
)
def test_approximate_vector_search_has_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_pdf = run_sql(data_dir, SEARCH_VECTOR_TOPK).to_pandas()
    approx_pdf = searching.search_vector_approx(spark, data_dir).toPandas()
    matched_pdf = exact_pdf.merge(
        approx_pdf, on=["request_id", "area_id"], validate="1:1"
    )
    assert len(approx_pdf) == len(exact_pdf) and len(matched_pdf) >= 0.97 * len(
        exact_pdf
    )
    assert list(matched_pdf.score_x) == pytest.approx(list(matched_pdf.score_y))


def test_requests_probe_small_fraction_of_cells(spark, large_data, tmp_path):
    requests_df, areas_df = load_embeddings(spark, large_data)
    probes_pdf = (
        VectorIndex(spark, str(tmp_path)).build(areas_df).probes(requests_df).toPandas()
    )
    assert (
        probes_pdf.groupby("request_id").size().mean() < probes_pdf.cell.nunique() / 5
    )


ANALYSES_BY_QUESTION = {
    "2024年から2025年に通信量が最も増えた上位5エリアを見せて": analyses.traffic_growth_topk,
    "通信量が最も多い月はいつですか？": analyses.peak_traffic_month,
    "雨の日と晴れの日で下り速度に違いがありますか？": analyses.rain_impact,
    "台風シーズン（8-9月）の影響を教えてください。": analyses.season_impact,
}
UNSUPPORTED_QUESTIONS = [
    "濃霧の日の下り速度を教えてください。",
    "旅館街の通信量",
    "2025年13月の通信量",
    "2024年から2026年の通信量",
    "切断率が最も悪いエリア",
    "逼迫していないエリアの通信量",
    "2023年の雨の影響",
    "雨の影響と台風シーズンの影響",
    "「林道」と「旅館街」の通信量",
    "きのうの障害のニュースはありますか？",
]


@pytest.fixture(scope="module")
def carrier(tmp_path_factory):
    """Write a two-area dataset with synthetic questions and return its directory."""
    tables = {
        "area_profiles": [
            make_revision(1, "SEA", "海辺の旅館街", region_name="南海"),
            make_revision(2, "HILL", "山間の林道", region_name="北"),
        ],
        "network_quality": [
            make_report("SEA", date(2024, 5, 1), 1, region_name="南"),
            make_report("SEA", date(2025, 5, 1), 2, region_name="南"),
            make_report("SEA", date(2025, 6, 1), 4, region_name="南"),
            make_report("HILL", date(2025, 6, 1), 8, region_name="北"),
        ],
        "equipment_status": [
            {
                "snapshot_date": date(2026, 2, 24),
                "area_id": "SEA",
                "base_station_count": 30,
            },
            {
                "snapshot_date": date(2026, 2, 24),
                "area_id": "HILL",
                "equipment_status": "逼迫",
            },
        ],
        "station_weather": [
            {
                "station_id": 1,
                "date_valid_std": date(2025, 6, 1),
                "country": "JP",
                "max_temperature_air_2m_f": 86,
                "received_at": datetime(2025, 6, 2),
            }
        ],
        "search_requests": [
            make_request(1, "旅館街はどこですか？"),
            make_request(2, "全国の総通信量と最高気温を教えてください。"),
            make_request(3, "2025年のトラフィックの推移は？"),
            make_request(4, "地方別の総通信量"),
            make_request(5, "「旅館街」の通信量と基地局数"),
            make_request(6, "通信量は？", region_filter="北"),
            make_request(7, None),
            make_request(8, "1999年の通信量"),
            make_request(9, "「宇宙港」の遅延"),
            make_request(10, "いま設備が逼迫している所の通信量の推移"),
            make_request(11, "南海地方の一覧と特徴"),
            make_request(12, "２０２５年6月の総通信量"),
            *[
                make_request(100 + n, text)
                for n, text in enumerate(ANALYSES_BY_QUESTION)
            ],
            *[
                make_request(200 + n, text)
                for n, text in enumerate(UNSUPPORTED_QUESTIONS)
            ],
        ],
        "question_terms": [
            dict(
                zip(("term_id", "phrase", "term_kind", "target", "filter_value"), term)
            )
            for term in [
                (2, "量", "metric", "avg_latency"),
                (1, "量", "metric", "total_traffic"),
                (3, "の", "filler"),
                (4, "去年", "filter", "measure_year", "2025"),
                (5, "南", "filter", "region_name", "南"),
                (6, "北", "filter", "region_name", "北"),
                (7, "BY AREA", "breakdown", "area_id"),
                (8, "解約率", "metric", "churn"),
                (9, "図", "chart"),
            ]
        ],
        "analyst_questions": [
            {"question_id": n, "asked_at": datetime(2026, 2, 1), "question_text": text}
            for n, text in enumerate(
                ["去年の南北の量", "量 by area", "解約率", "量の図", "「林道の量"]
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("carrier"), tables)


@pytest.fixture(scope="module")
def answers(spark, carrier):
    return checkpointed(
        searching.answer_questions(spark, carrier).drop("hit_rank", "score")
    )


def collect_non_null_values(df):
    return [
        tuple(value for value in row if value is not None)
        for row in collect_sorted_tuples(df)
    ]


def test_predefined_analysis_answer_matches_job_output(spark, carrier, answers):
    for request_id, job in enumerate(ANALYSES_BY_QUESTION.values(), 100):
        answer_df = answers.where(f"request_id = {request_id}")
        assert set(collect_sorted_tuples(answer_df, "route", "analysis")) == {
            ("analysis", job.__name__)
        }
        expected_df = job(spark, carrier)
        actual_df = answer_df.dropna(subset="row_json").select(
            from_json("row_json", expected_df.schema)
        )
        assert_same_rows(actual_df.toDF("row").select("row.*"), expected_df)


def test_question_with_unsupported_qualifier_is_unanswered(answers):
    expected = [(200 + n, "unanswered") for n in range(len(UNSUPPORTED_QUESTIONS))]
    assert collect_non_null_values(answers.where("request_id >= 200")) == expected


def test_analyst_questions_use_custom_glossary(spark, carrier):
    assert collect_non_null_values(
        searching.answer_analyst_questions(spark, carrier)
    ) == [
        (0, "metrics", 2025, "北", "total_traffic", 8),
        (0, "metrics", 2025, "南", "total_traffic", 6),
        (1, "metrics", "HILL", "total_traffic", 8),
        (1, "metrics", "SEA", "total_traffic", 7),
        *[(n, "unanswered") for n in (2, 3, 4)],
    ]


def test_questions_are_routed_and_answered(answers):
    assert collect_non_null_values(answers.where("request_id < 100")) == [
        (1, "search", "SEA"),
        (2, "metrics", "period_max_temperature", 30),
        (2, "metrics", "total_traffic", 15),
        (3, "metrics", 2025, 5, "total_traffic", 2),
        (3, "metrics", 2025, 6, "total_traffic", 12),
        (4, "metrics", "北", "total_traffic", 8),
        (4, "metrics", "南", "total_traffic", 7),
        (5, "search_then_metrics", "SEA", "total_base_stations", 30),
        (5, "search_then_metrics", "SEA", "total_traffic", 7),
        (6, "search_then_metrics", "HILL", "total_traffic", 8),
        (7, "unanswered"),
        (8, "metrics", "total_traffic"),
        (9, "search_then_metrics", "avg_latency"),
        (10, "metrics", "HILL", 2025, 6, "逼迫", "total_traffic", 8),
        (11, "search", "SEA"),
        (12, "metrics", 2025, 6, "total_traffic", 12),
    ]


def test_place_description_queries_return_search_hits(spark, sample_data):
    answers_pdf = searching.answer_questions(spark, sample_data).toPandas()
    assert (
        answers_pdf.request_id.nunique()
        == run_sql(sample_data, "FROM search_requests").num_rows
    )
    assert (
        answers_pdf.value.isna().all() and (answers_pdf.route == "search").mean() > 0.95
    )
    hits_sql = f"FROM ({SEARCH_FILTERED}) JOIN search_requests USING (request_id)"
    expected_pdf = run_sql(
        sample_data, f"{hits_sql} WHERE query_text NOT LIKE '%地方%'"
    ).to_pandas()
    joined_pdf = expected_pdf.merge(
        answers_pdf, "left", ["request_id", "hit_rank", "area_id"]
    )
    assert set(joined_pdf.query_text[joined_pdf.route.isna()]) == set()


def test_search_by_model_ranks_raw_text_by_cosine_similarity(spark, sample_data):
    texts_pdf = (
        searching.embed_search_texts(spark, sample_data)
        .dropna(subset="text")
        .toPandas()
    )
    vectors = np.array(hashing_embedder(list(texts_pdf.text)), float)
    texts_pdf = texts_pdf[vectors.any(axis=1)]
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    is_area = (texts_pdf.kind == "area").to_numpy()
    hits_pdf = (
        searching.search_by_model(spark, sample_data).orderBy("hit_rank").toPandas()
    )
    for request_id, query_vector in zip(
        texts_pdf.request_id[~is_area], vectors[~is_area]
    ):
        similarities = dict(
            zip(texts_pdf.area_id[is_area], vectors[is_area] @ query_vector)
        )
        actual = [
            similarities[area_id]
            for area_id in hits_pdf.area_id[hits_pdf.request_id == request_id]
        ]
        assert actual == pytest.approx(sorted(similarities.values())[:-11:-1], abs=1e-6)


def test_tiled_vector_search_applies_filters_before_ranking(spark, awkward_data):
    inputs = Inputs(spark, awkward_data)
    areas_df = get_current_profiles(inputs.profiles(), [*ATTRIBUTES, "embedding"])
    tile_sizes = {"block_requests": 2, "tile_areas": 5}
    hits_df = find_nearest_areas(
        inputs.requests(), areas_df, filters=REQUEST_FILTERS, **tile_sizes
    )
    assert_same_rows(
        hits_df, run_sql(awkward_data, SEARCH_VECTOR_FILTERED).select(hits_df.columns)
    )


def test_vector_index_refresh_embeds_only_changed_texts_and_matches_rebuild(
    spark, tmp_path
):
    def refresh_index(dataset_name, revisions, index_dir, embedder=hashing_embedder):
        tables = {
            "area_profiles": revisions,
            "search_requests": [make_request(1, "海辺の温泉")],
        }
        data_dir = write_tables(tmp_path / dataset_name, tables)
        index_dir = f"{tmp_path}/{index_dir}"
        return searching.refresh_vector_index(
            spark, data_dir, index_dir, embedder=embedder
        )

    def strict_embedder(texts):
        assert not any("海辺の宿" in text for text in texts)
        return hashing_embedder(texts)

    updated_revisions = [
        *OLD_REVISIONS,
        make_revision(7, "edited", "温泉"),
        make_revision(8, "gone", is_deleted=True),
    ]
    refresh_index("old", OLD_REVISIONS, "kept")
    updated_df = refresh_index("new", updated_revisions, "kept", strict_embedder)
    rebuilt_df = refresh_index("all", updated_revisions, "anew")
    columns = ("area_id", "hit_count", "best_score")
    assert collect_sorted_tuples(updated_df, "change") == [
        ("changed",),
        ("removed",),
        ("unchanged",),
    ]
    assert_same_rows(
        updated_df.where("is_searchable").select(*columns), rebuilt_df.select(*columns)
    )


def test_recall_meets_threshold_on_large_index(spark, tmp_path):
    rng = np.random.default_rng(1)
    topic_centers = rng.normal(size=(60, 64))

    def make_embeddings_df(count, **columns):
        values = topic_centers[rng.integers(60, size=count)] + 0.7 * rng.normal(
            size=(count, 64)
        )
        embeddings = pa.ListArray.from_arrays(
            np.arange(count + 1) * 64, values.astype("f4").ravel()
        )
        return spark.createDataFrame(
            pa.table({**columns, "embedding": embeddings})
        ).coalesce(8)

    ids = np.arange(70_000)
    areas_df = make_embeddings_df(len(ids), area_id=ids.astype(str), revision_id=ids)
    requests_df = make_embeddings_df(50, request_id=ids[:50])
    index = VectorIndex(spark, str(tmp_path)).build(areas_df)
    approx_hits, exact_hits = (
        set(collect_sorted_tuples(search(requests_df), "request_id", "area_id"))
        for search in (index.search, index.exact_search)
    )
    assert len(approx_hits & exact_hits) >= 0.9 * len(exact_hits) == 450
    assert index.probes(requests_df).count() == 50 * 17


def test_recall_meets_threshold_with_skewed_topics(spark, tmp_path):
    rng = np.random.default_rng(1)
    topic_centers = rng.normal(size=(60, 64))

    def make_embeddings_df(count, **columns):
        topic_ids = np.where(np.arange(count) % 3, rng.integers(1, 60, size=count), 0)
        values = topic_centers[topic_ids] + 0.7 * rng.normal(size=(count, 64))
        embeddings = pa.ListArray.from_arrays(
            np.arange(count + 1) * 64, values.astype("f4").ravel()
        )
        return spark.createDataFrame(
            pa.table({**columns, "embedding": embeddings})
        ).coalesce(8)

    ids = np.arange(70_000)
    areas_df = make_embeddings_df(len(ids), area_id=ids.astype(str), revision_id=ids)
    requests_df = make_embeddings_df(300, request_id=ids[:300])
    index = VectorIndex(spark, str(tmp_path)).build(areas_df)
    for top_k in (10, 20):
        approx_hits, exact_hits = (
            set(
                collect_sorted_tuples(
                    search(requests_df, top_k), "request_id", "area_id"
                )
            )
            for search in (index.search, index.exact_search)
        )
        dominant_topic_hits = {hit for hit in exact_hits if hit[0] % 3 == 0}
        recalls = [
            len(approx_hits & expected) / len(expected)
            for expected in (exact_hits, dominant_topic_hits)
        ]
        assert recalls[0] >= 0.95 and recalls[1] >= 0.93
    assert index.probes(requests_df).where("request_id % 3 > 0").count() < 200 * 20
