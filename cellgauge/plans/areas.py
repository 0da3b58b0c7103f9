"""Jobs that classify, describe and list the service areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from cellgauge.operators.current import get_current_profiles
from cellgauge.operators.ranking import get_top_n
from cellgauge.plans.inputs import Inputs
from cellgauge.session import output_path
from cellgauge.settings import HOME_REGION
from cellgauge.sources.tables import StoredTable
from cellgauge.text.enrich import (
    get_distinct_prompts,
    enrich,
    with_area_type,
    with_description,
)
from cellgauge.text.labels import AREA_TYPES, Label
from cellgauge.text.learn import predict_types, with_label_split
from cellgauge.text.models import Classifier, TextModel
from cellgauge.text.offline import overlap_classifier, stock_writer


def enrich_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: Sequence[Label] = AREA_TYPES,
    classifier: Classifier | None = None,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Add a type and a description to every area, and write the enriched table.

    Without models, types are assigned by character overlap and descriptions come from a template.
    """
    enriched_df = enrich(
        Inputs(spark, data_dir).areas(), labels, classifier, text_model
    )
    table = StoredTable(spark, output_path(spark, output_dir, "enrich_areas")).replace(
        enriched_df
    )
    return table.read().drop("created_at")


def area_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count areas by type. An imbalanced distribution means the label descriptions need tuning."""
    classified_df = with_area_type(Inputs(spark, data_dir).areas())
    counts_df = classified_df.groupBy("area_type").agg(count("*").alias("area_count"))
    return get_top_n(
        counts_df, [desc("area_count"), "area_type"], len(AREA_TYPES), "type_rank"
    )


def area_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct text model prompts needed to describe all areas."""
    return get_distinct_prompts(Inputs(spark, data_dir).areas())


def classify_areas_by_model(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier = overlap_classifier,
    labels: Sequence[Label] = AREA_TYPES,
) -> DataFrame:
    """Classify every area by name with a zero-shot model; the default is an offline fallback."""
    return with_area_type(Inputs(spark, data_dir).areas(), labels, classifier)


def describe_areas_by_model(
    spark: SparkSession, data_dir: str, text_model: TextModel = stock_writer
) -> DataFrame:
    """Describe every area with a language model; the default is an offline fallback."""
    return with_description(Inputs(spark, data_dir).areas(), text_model)


def learn_area_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on hand-labelled profiles and predict each current profile's area type."""
    columns = ["area_name", "area_description", "area_type", "created_at"]
    labelled_df = with_label_split(
        get_current_profiles(Inputs(spark, data_dir).profiles(), columns)
    )
    return predict_types(labelled_df).select(
        "area_id", "given_type", "split", "predicted_type"
    )


def region_profile(
    spark: SparkSession, data_dir: str, region: str = HOME_REGION
) -> DataFrame:
    """List every area in a region with its type and description; search returns at most ten."""
    output_cols = ["area_name", "region_code", "area_type", "area_description"]
    profiles_df = get_current_profiles(
        Inputs(spark, data_dir).profiles(), ["region_name", *output_cols]
    )
    return profiles_df.where(col("region_name") == region).select(
        "area_id", *output_cols
    )
