"""Intent classification and routing for free-text questions.

Routing matches glossary phrases without parsing grammar, so it cannot tell how an unknown word
affects the meaning. Metrics are therefore returned only if the glossary covers every word.
Area descriptions go in corner brackets, as in 「旅館街」の通信量, or in a question that requests no metrics.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
)

from cellgauge.operators.kpis import MEAN_METRICS
from cellgauge.search.glossary import (
    ANALYSIS,
    BREAKDOWN,
    DIMENSIONS,
    FILLER,
    FILTER,
    METRIC,
    PLACE,
    Glossary,
    GlossaryEntry,
)

SEARCH = "search"
METRICS = "metrics"
BOTH = "search_then_metrics"
UNANSWERED = "unanswered"

# Area lookup modes: the top text search hits, or all areas that match the question's filters.
BY_TEXT, BY_FILTERS = "text", "filters"

# These analyses report all mean metrics of the quality table, so a question may also name those.
_COMPARISON_ANALYSES = ("rain_impact", "season_impact")

_UNSUPPORTED = "unsupported"
_FULL_WIDTH, _ASCII = (
    "".join(map(chr, range(start, start + 94))) for start in (0xFF01, 0x21)
)
_QUOTED_TEXT_PATTERN = "「([^「」]*)」"
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_NOUN_ENDING_PATTERN = r"[\p{L}&&[^\p{IsHiragana}]]\p{IsHiragana}?\z"
_LOCATION_NOUN_PATTERN = "エリア|場所|地区"
_SENTENCE_PATTERN = "[?]|ですか|ますか|ください|見せて|知りたい"
_RANKING_PATTERN = "最も|一番|トップ|上位|下位|ワースト"


def route(
    requests: DataFrame,
    glossary: Glossary,
    metrics: Collection[str],
    analyses: Collection[str],
) -> DataFrame:
    """Assign each request a ``route`` and extract the known ``metrics`` and ``analyses`` it names.

    ``metrics``, ``breakdown`` and ``wanted`` (the filter values per dimension) specify what to
    compute; filtered dimensions are always part of the breakdown. ``areas_by`` is the area lookup
    mode, and is null when the question covers all areas.
    """
    parsed = _read(requests, glossary, metrics, analyses)
    text = col("text")
    unmatched_text = col("rest")
    descriptions = col("described")
    has_metrics = size("metrics") > 0
    has_description = size(descriptions) > 0
    has_explicit_filter = coalesce("region_filter", "type_filter").isNotNull()
    dimensions = array_union(_distinct_targets(BREAKDOWN), _distinct_targets(FILTER))
    is_well_formed = (size(descriptions) <= 1) & forall(
        descriptions, lambda d: d.rlike(_ALPHANUMERIC_PATTERN)
    )
    is_well_formed &= ~unmatched_text.rlike("[「」]") & ~_has_entry_of_kind(
        _UNSUPPORTED
    )
    is_fully_matched = is_well_formed & ~unmatched_text.rlike(_ALPHANUMERIC_PATTERN)

    analysis = get(_distinct_targets(ANALYSIS), 0)
    reported_metrics = when(
        analysis.isin(*_COMPARISON_ANALYSES), lit(list(MEAN_METRICS))
    ).otherwise(array())
    extra_terms = concat(
        array_except("metrics", reported_metrics), dimensions, descriptions
    )
    is_prepared_analysis = (
        is_fully_matched
        & (size(_distinct_targets(ANALYSIS)) == 1)
        & (size(extra_terms) == 0)
    )

    # Japanese is head-final, so a phrase ending in an unknown noun is treated as a location.
    is_location_phrase = unmatched_text.rlike(_NOUN_ENDING_PATTERN) | text.rlike(
        rf"({_LOCATION_NOUN_PATTERN})\z"
    )
    is_location_phrase &= ~text.rlike(_SENTENCE_PATTERN)
    is_location_query = ~has_metrics & (
        _has_entry_of_kind(PLACE)
        | unmatched_text.rlike(_LOCATION_NOUN_PATTERN)
        | has_description
    )
    is_search = (
        is_well_formed
        & ~text.rlike(_RANKING_PATTERN)
        & (size(_distinct_targets(BREAKDOWN)) == 0)
    )
    is_search &= ~arrays_overlap(
        dimensions, lit(["measure_year", "measure_month", "area_id"])
    )
    is_search &= (
        is_location_phrase
        | is_location_query
        | (~has_metrics & ~text.rlike(_SENTENCE_PATTERN))
    )
    is_search &= (
        ~is_fully_matched
        | has_description
        | has_explicit_filter
        | (size(dimensions) > 0)
    )

    selected_route = (
        when(
            _has_entry_of_kind(ANALYSIS),
            when(is_prepared_analysis & ~has_explicit_filter, ANALYSIS),
        )
        .when(
            has_metrics & is_fully_matched & (has_description | has_explicit_filter),
            BOTH,
        )
        .when(has_metrics & is_fully_matched, METRICS)
        .when(is_search & (has_description | text.rlike(_ALPHANUMERIC_PATTERN)), SEARCH)
    )
    route_column = col("route")
    lookup_mode = when(is_fully_matched & ~has_description, BY_FILTERS).otherwise(
        BY_TEXT
    )
    area_breakdown = array_compact(
        array(when((route_column == BOTH) | _has_entry_of_kind(PLACE), "area_id"))
    )
    regions = col("wanted.region_name")
    single_region = when(size(regions) == 1, regions[0])
    return parsed.withColumn("route", coalesce(selected_route, lit(UNANSWERED))).select(
        "request_id",
        "route",
        coalesce(get(descriptions, 0), "query_text").alias("query_text"),
        coalesce("region_filter", single_region).alias("region_filter"),
        "type_filter",
        when(route_column.isin(SEARCH, BOTH), lookup_mode).alias("areas_by"),
        when(route_column.isin(METRICS, BOTH), col("metrics")).alias("metrics"),
        sort_array(array_union(dimensions, area_breakdown)).alias("breakdown"),
        "wanted",
        when(route_column == ANALYSIS, analysis).alias("analysis"),
    )


def _read(
    requests: DataFrame,
    glossary: Glossary,
    metrics: Collection[str],
    analyses: Collection[str],
) -> DataFrame:
    """Add longest-match glossary entries as ``meanings`` and the unmatched text as ``rest``."""
    valid_targets = {
        METRIC: metrics,
        BREAKDOWN: DIMENSIONS,
        FILTER: DIMENSIONS,
        ANALYSIS: analyses,
    }

    def validate_entry(entry: GlossaryEntry) -> dict:
        kind, target, _ = entry
        is_supported = kind in (PLACE, FILLER) or target in valid_targets.get(kind, ())
        return (entry if is_supported else GlossaryEntry(_UNSUPPORTED))._asdict()

    to_half_width = str.maketrans(_FULL_WIDTH, _ASCII)
    entries = {
        p.translate(to_half_width).lower(): [*map(validate_entry, m)]
        for p, m in glossary.items()
        if p
    }
    pattern = lit(
        "|".join(map(re.escape, sorted(entries, key=len, reverse=True))) or "(?!)"
    )
    schema = "map<string, array<struct<kind: string, target: string, value: string>>>"
    phrase_lookup = from_json(lit(json.dumps(entries)), schema)

    query_text = coalesce("query_text", lit(""))
    normalised_text = trim(lower(translate(query_text, _FULL_WIDTH, _ASCII)))
    unquoted_text = regexp_replace(normalised_text, _QUOTED_TEXT_PATTERN, " ")
    phrases = regexp_extract_all(unquoted_text, pattern, 0)
    parsed = requests.withColumns(
        {
            "text": unquoted_text,
            "described": regexp_extract_all(query_text, lit(_QUOTED_TEXT_PATTERN), 1),
            "meanings": flatten(
                transform(phrases, lambda phrase: phrase_lookup[phrase])
            ),
            "rest": regexp_replace(unquoted_text, pattern, " "),
        }
    )
    filter_values = struct(
        *[_dimension_filter_values(name).alias(name) for name in DIMENSIONS]
    )
    return parsed.withColumns(
        {"metrics": _distinct_targets(METRIC), "wanted": filter_values}
    )


def _entries_of_kind(kind: str) -> Column:
    return F.filter("meanings", lambda entry: entry["kind"] == kind)


def _has_entry_of_kind(kind: str) -> Column:
    return size(_entries_of_kind(kind)) > 0


def _distinct_targets(kind: str) -> Column:
    return array_distinct(_entries_of_kind(kind)["target"])


def _dimension_filter_values(dimension: str) -> Column:
    filter_entries = F.filter(
        _entries_of_kind(FILTER), lambda entry: entry["target"] == dimension
    )
    return array_distinct(filter_entries["value"])
