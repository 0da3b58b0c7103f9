"""Search corpus construction, change detection and hit ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, rint, struct, when

from cellgauge.functions.text import concat_text
from cellgauge.operators.current import (
    AREA_KEY,
    get_current_profiles,
    get_latest_per_key,
)
from cellgauge.operators.ranking import get_top_n_per_group

TEXT_COLUMNS = ("area_name", "region_name", "area_type", "area_description")
ATTRIBUTES = (
    "area_name",
    "region_name",
    "region_code",
    "area_type",
    "area_description",
)

# Maps each filterable attribute to the request column that holds its filter value.
REQUEST_FILTERS = {"region_name": "region_filter", "area_type": "type_filter"}

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNCHANGED = "unchanged"

# Compare scores at this precision so floating-point summation order cannot change the ranking.
SCORE_DECIMALS = 9


def search_text() -> Column:
    """Concatenate an area's name, region, type and description into one searchable string."""
    return concat_text(*TEXT_COLUMNS)


def search_corpus(source: DataFrame) -> DataFrame:
    """Return one row per area with its ``revision_id`` and attributes.

    The source is either the profile revision log or the enriched area table. The latter has no
    revisions and may contain duplicate ids, so it is deduplicated to the highest-sorting row.
    """
    if "revision_id" in source.columns:
        return get_current_profiles(source, ATTRIBUTES)
    null_revision_id = lit(None).cast("bigint").alias("revision_id")
    return get_latest_per_key(
        source.select("area_id", null_revision_id, *ATTRIBUTES), AREA_KEY, []
    )


def get_top_hits(scored: DataFrame, max_hits: int) -> DataFrame:
    """Return the top areas per request with a 1-based ``hit_rank``, breaking ties by lowest id."""
    sort_order = [rint(col("score") * 10**SCORE_DECIMALS).desc(), "area_id"]
    ranked = get_top_n_per_group(
        scored, ["request_id"], sort_order, max_hits, "hit_rank"
    )
    leading_columns = ["request_id", "hit_rank", "area_id", "score"]
    return ranked.select(
        *leading_columns,
        *[name for name in scored.columns if name not in leading_columns],
    )


def detect_text_changes(indexed: DataFrame, corpus: DataFrame) -> DataFrame:
    """Diff the indexed text against a new corpus, returning ``change`` for each area in either."""
    old_text = indexed.select("area_id", struct(*TEXT_COLUMNS).alias("old"))
    new_text = corpus.select("area_id", struct(*TEXT_COLUMNS).alias("new"))
    change_type = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .when(col("old") == col("new"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return old_text.join(new_text, "area_id", "full").select(
        "area_id", change_type.alias("change")
    )
