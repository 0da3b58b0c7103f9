"""Incremental streaming jobs that process new files in a directory and can run on any schedule.

Each job processes the files added to ``feed_dir`` since its last run, updates its table under
``output_dir`` and returns that table. Daily aggregates are computed from the feed alone, so all
rows for a given day must arrive through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.ml.anomaly import ANOMALY_MODEL
from cellgauge.operators.history import get_keyed_reports
from cellgauge.plans.modelling import get_registry
from cellgauge.sources.loader import LoadTarget
from cellgauge.sources.schemas import AREA_PROFILES, NETWORK_QUALITY, STATION_WEATHER
from cellgauge.sources.tables import StoredTable, cast_decimals
from cellgauge.streaming.area_features import area_features, maintain_area_features
from cellgauge.streaming.daily import (
    maintain_alerts,
    maintain_daily_weather,
    maintain_regional_daily_metrics,
)
from cellgauge.streaming.feeds import (
    read_daily_stream,
    read_delivery_stream,
    read_table_stream,
)
from cellgauge.streaming.keyed import (
    maintain_current_reports,
    maintain_search_corpus,
    read_searchable_areas,
)
from cellgauge.streaming.sinks import catch_up
from cellgauge.streaming.stage_load import load_arriving_files, summarize_quality_files


def follow_delivery(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Load each new network quality CSV file exactly once."""
    target = LoadTarget(spark, output_dir, NETWORK_QUALITY)
    catch_up(load_arriving_files(read_delivery_stream(spark, feed_dir), target))
    return summarize_quality_files(target)


def follow_weather(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Update the daily weather table from new station records, including late-arriving data."""
    table = StoredTable(spark, f"{output_dir}/daily_weather")
    catch_up(
        maintain_daily_weather(
            read_daily_stream(spark, feed_dir, STATION_WEATHER), table
        )
    )
    return cast_decimals(table.read())


def follow_regional_kpis(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> DataFrame:
    """Update each region's daily KPI means from new reports."""
    table = StoredTable(spark, f"{output_dir}/regional_kpis")
    catch_up(
        maintain_regional_daily_metrics(
            read_daily_stream(spark, feed_dir, NETWORK_QUALITY), table
        )
    )
    return table.read()


def follow_reports(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Upsert new reports into the history table, keeping one row per area and day."""
    table = StoredTable(spark, f"{output_dir}/quality_history")
    catch_up(
        maintain_current_reports(
            read_table_stream(spark, feed_dir, NETWORK_QUALITY), table
        )
    )
    return cast_decimals(get_keyed_reports(table).read())


def follow_area_features(
    spark: SparkSession, feed_dir: str, output_dir: str
) -> DataFrame:
    """Update each area's traffic lags and moving average from new reports."""
    table = StoredTable(spark, f"{output_dir}/area_features")
    catch_up(
        maintain_area_features(
            read_table_stream(spark, feed_dir, NETWORK_QUALITY), table
        )
    )
    return area_features(table)


def follow_profiles(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Apply new area profile revisions and deletions to the search corpus."""
    table = StoredTable(spark, f"{output_dir}/search_corpus")
    catch_up(
        maintain_search_corpus(read_table_stream(spark, feed_dir, AREA_PROFILES), table)
    )
    return read_searchable_areas(table)


def follow_alerts(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Create, update and retract anomaly alerts using the stored model and daily weather."""
    model = get_registry(spark, output_dir).load(ANOMALY_MODEL).model
    weather = StoredTable(spark, f"{output_dir}/daily_weather").read()
    table = StoredTable(spark, f"{output_dir}/anomaly_alerts")
    catch_up(
        maintain_alerts(
            read_daily_stream(spark, feed_dir, NETWORK_QUALITY), weather, model, table
        )
    )
    return table.read()
