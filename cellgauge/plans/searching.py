"""Jobs that index area texts and embeddings and serve analysts' search requests.

Text searches use the index that ``build_search_index`` stored in ``index_dir``. If ``index_dir``
is omitted, they build an index first.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, to_date, zeroifnull

from cellgauge.operators.analyses import compute_search_hit_metrics
from cellgauge.operators.combine import stack
from cellgauge.operators.current import get_current_profiles
from cellgauge.plans import analyses
from cellgauge.plans.areas import region_profile
from cellgauge.plans.inputs import Inputs
from cellgauge.search.corpus import (
    ATTRIBUTES,
    REQUEST_FILTERS,
    TEXT_COLUMNS,
    search_text,
)
from cellgauge.search.glossary import Glossary, read_glossary, build_standard_glossary
from cellgauge.search.questions import answer_requests
from cellgauge.search.text_index import TextIndex, get_text_index
from cellgauge.search.vector_index import VectorIndex
from cellgauge.search.vectors import DIMENSIONS, find_nearest_areas
from cellgauge.session import checkpointed, output_path
from cellgauge.text.enrich import enrich
from cellgauge.text.models import Embedder, embed
from cellgauge.text.offline import hashing_embedder

HIT_METRICS = ("avg_download_speed", "avg_latency", "avg_call_drop", "total_traffic")

# Jobs that a glossary can route a question to by name.
PREPARED_ANALYSES = (
    analyses.traffic_growth_topk,
    analyses.peak_traffic_month,
    analyses.rain_impact,
    analyses.season_impact,
    analyses.areas_by_status,
    analyses.congested_area_history,
    analyses.area_type_trend,
    analyses.monthly_speed_trend,
    region_profile,
)


def build_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the text index of the current profiles, and return its documents."""
    index = get_text_index(spark, output_dir).build(Inputs(spark, data_dir).profiles())
    return index.documents().select(
        "area_id",
        *ATTRIBUTES,
        search_text().alias("search_text"),
        "term_count",
        "vector_norm",
    )


def refresh_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indexed_until: date = date(2026, 1, 1),
) -> DataFrame:
    """Incrementally refresh the stored text index, reindexing only the areas that changed.

    If no index exists, it is first built from the revisions before ``indexed_until``.
    """
    profiles = Inputs(spark, data_dir).profiles()
    index = get_text_index(spark, output_dir)
    if not index.exists():
        index.build(profiles.where(to_date("created_at") < indexed_until))
    changes = index.refresh(profiles)
    document_stats = index.documents().select(
        "area_id", "revision_id", "term_count", "vector_norm"
    )
    return changes.join(document_stats, "area_id", "left")


def search_text_topk(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find the ten areas whose text best matches each request."""
    return _get_or_build_text_index(spark, data_dir, index_dir).search(
        Inputs(spark, data_dir).requests()
    )


def search_filtered(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find the top ten areas for each request, applying its region and area type filters."""
    requests = Inputs(spark, data_dir).requests()
    return _get_or_build_text_index(spark, data_dir, index_dir).search(
        requests, filters=REQUEST_FILTERS
    )


def search_enriched_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich, index and search the loaded areas, for carriers without curated profiles."""
    inputs = Inputs(spark, data_dir)
    index = TextIndex(spark, output_path(spark, output_dir, "enriched_area_index"))
    return index.build(enrich(inputs.areas())).search(
        inputs.requests(), filters=REQUEST_FILTERS
    )


def search_then_metrics(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute monthly quality and traffic metrics for the hits of each filtered search."""
    hits = checkpointed(
        search_filtered(spark, data_dir, index_dir).select("request_id", "area_id")
    )
    return compute_search_hit_metrics(
        Inputs(spark, data_dir).reports(), hits, HIT_METRICS
    )


def answer_questions(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Answer each request with an area search, a metric query, both, or a prepared analysis."""
    inputs = Inputs(spark, data_dir)
    index = _get_or_build_text_index(spark, data_dir, index_dir)
    glossary = build_standard_glossary(inputs.metrics().model, index.documents())
    return _answer_with_glossary(spark, data_dir, inputs.requests(), glossary, index)


def answer_analyst_questions(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Answer ``analyst_questions`` using the team's glossary in ``question_terms``."""
    inputs = Inputs(spark, data_dir)
    index = _get_or_build_text_index(spark, data_dir, index_dir)
    questions = inputs.questions().select(
        col("question_id").alias("request_id"),
        col("question_text").alias("query_text"),
        *[lit(None).cast("string").alias(name) for name in REQUEST_FILTERS.values()],
    )
    answers = _answer_with_glossary(
        spark, data_dir, questions, read_glossary(inputs.question_terms()), index
    )
    return answers.withColumnRenamed("request_id", "question_id")


def search_vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten areas for each request by exact nearest-neighbour search on embeddings."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_areas(
        inputs.requests(), get_current_profiles(inputs.profiles(), ["embedding"])
    )


def search_vector_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cells: int | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Build and store a vector index, then probe a few cells for approximate nearest neighbours."""
    inputs = Inputs(spark, data_dir)
    index = _get_vector_index(spark, output_dir)
    index.build(_select_profiles_for_index(inputs.profiles()), cells=cells)
    return index.search(inputs.requests(), probes=probes)


def search_vector_filtered(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find each request's ten nearest areas by exact search, filtered by region and area type."""
    inputs = Inputs(spark, data_dir)
    index = _get_vector_index(spark, index_dir)
    if not index.exists():
        index.build(_select_profiles_for_index(inputs.profiles()))
    return index.exact_search(inputs.requests(), filters=REQUEST_FILTERS).select(
        "request_id",
        "hit_rank",
        "area_id",
        "score",
        "area_name",
        "region_name",
        "area_type",
    )


def refresh_vector_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indexed_until: date = date(2026, 1, 1),
    embedder: Embedder | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Refresh the stored vector index, embedding only new texts, and count search hits per area.

    If no index exists, it is first built from the revisions before ``indexed_until``.
    If ``embedder`` is omitted, the precomputed profile and request embeddings are used.
    """
    inputs = Inputs(spark, data_dir)
    index = _get_vector_index(spark, output_dir)
    profiles = inputs.profiles()
    requests = inputs.requests()

    def add_embeddings(areas: DataFrame) -> DataFrame:
        return embed(areas.withColumn("text", search_text()), "text", embedder).drop(
            "text"
        )

    embed_areas = add_embeddings if embedder else None
    if not index.exists():
        initial_profiles = profiles.where(to_date("created_at") < indexed_until)
        index.build(
            _select_profiles_for_index(initial_profiles), dimensions, embed=embed_areas
        )
    changes = index.refresh(_select_profiles_for_index(profiles), embed_areas)
    if embedder:
        requests = embed(requests.drop("embedding"), "query_text", embedder)
    hits = index.exact_search(requests, filters=REQUEST_FILTERS).groupBy("area_id")
    hits = hits.agg(count("*").alias("hit_count"), F.max("score").alias("best_score"))
    return (
        changes.join(index.members(), "area_id", "left")
        .join(hits, "area_id", "left")
        .select(
            "area_id",
            "change",
            "revision_id",
            "embedded_revision_id",
            isnotnull("cell").alias("is_searchable"),
            zeroifnull("hit_count").alias("hit_count"),
            "best_score",
        )
    )


def embed_search_texts(
    spark: SparkSession, data_dir: str, embedder: Embedder = hashing_embedder
) -> DataFrame:
    """Embed all area search texts and queries, using an offline hashing embedder by default.

    Each row has either an ``area_id`` or a ``request_id``. Requests without text get no embedding.
    """
    inputs = Inputs(spark, data_dir)
    areas = get_current_profiles(inputs.profiles(), TEXT_COLUMNS).select(
        lit("area").alias("kind"), "area_id", search_text().alias("text")
    )
    requests = inputs.requests().select(
        lit("request").alias("kind"), "request_id", col("query_text").alias("text")
    )
    texts = stack([areas, requests]).select("kind", "area_id", "request_id", "text")
    return embed(texts, "text", embedder)


def search_by_model(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = hashing_embedder,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Run semantic search on raw text: embed areas and queries, then find the nearest areas."""
    embeddings = checkpointed(
        embed_search_texts(spark, data_dir, embedder).drop("text")
    )
    requests = embeddings.dropna(subset="request_id")
    areas = embeddings.dropna(subset="area_id")
    return find_nearest_areas(requests, areas, dimensions=dimensions)


def _get_vector_index(spark: SparkSession, output_dir: str | None) -> VectorIndex:
    return VectorIndex(spark, output_path(spark, output_dir, "vector_index"))


def _select_profiles_for_index(profiles: DataFrame) -> DataFrame:
    return get_current_profiles(profiles, [*ATTRIBUTES, "embedding"])


def _answer_with_glossary(
    spark: SparkSession,
    data_dir: str,
    questions: DataFrame,
    glossary: Glossary,
    index: TextIndex,
) -> DataFrame:
    analyses_by_name = {
        job.__name__: partial(job, spark, data_dir) for job in PREPARED_ANALYSES
    }
    return answer_requests(
        questions, glossary, index, Inputs(spark, data_dir).metrics(), analyses_by_name
    )


def _get_or_build_text_index(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> TextIndex:
    index = get_text_index(spark, index_dir)
    return index if index_dir else index.build(Inputs(spark, data_dir).profiles())
