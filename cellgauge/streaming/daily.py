"""Streaming jobs for the daily weather, regional KPI and anomaly alert tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from cellgauge.ml.anomaly import ANOMALOUS_LABEL
from cellgauge.ml.isolation_forest import AnomalyModel
from cellgauge.operators.features import DAILY_KPIS, DAILY_VALUE_COLUMNS
from cellgauge.operators.kpis import compute_daily_means, metric_columns, aggregate_kpis
from cellgauge.operators.weather import roll_up_weather, with_weather
from cellgauge.session import checkpointed
from cellgauge.settings import COUNTRY, SPLIT_DATE
from cellgauge.sources.tables import StoredTable
from cellgauge.streaming.sinks import for_each_batch, upsert_aggregate


def maintain_daily_weather(
    stations: DataFrame, table: StoredTable, country: str = COUNTRY
) -> DataStreamWriter:
    """Maintain a daily weather aggregate over all station records received so far."""
    return upsert_aggregate(roll_up_weather(stations, country), table, ["weather_date"])


def aggregate_regional_daily_metrics(reports: DataFrame) -> DataFrame:
    """Aggregate metrics by region and day, counting reports received after the next day as late."""
    grain = ["region_name", "measure_date"]
    is_late = datediff(to_date("received_at"), "measure_date") > 1
    daily_kpis = aggregate_kpis(reports, grain, late_count=count_if(is_late))
    return daily_kpis.select(*grain, "report_count", "late_count", *metric_columns())


def maintain_regional_daily_metrics(
    reports: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Materialize ``aggregate_regional_daily_metrics`` over all reports received so far."""
    return upsert_aggregate(
        aggregate_regional_daily_metrics(reports),
        table,
        ["region_name", "measure_date"],
    )


def maintain_alerts(
    reports: DataFrame,
    weather: DataFrame,
    model: AnomalyModel,
    table: StoredTable,
    since: date = SPLIT_DATE,
) -> DataStreamWriter:
    """Maintain anomaly alerts on national daily metrics, skipping days with missing values.

    Each new report causes its day to be rescored using all of that day's reports, so late data can
    create, update or remove an alert.
    """
    daily_means = compute_daily_means(
        reports.where(col("measure_date") >= since), DAILY_KPIS
    )

    def build_alerts(means: DataFrame) -> DataFrame:
        scored = model.transform(
            with_weather(means, weather).dropna(subset=list(DAILY_VALUE_COLUMNS))
        )
        return scored.where("is_anomaly").select(
            "measure_date",
            "report_count",
            "call_drop_rate",
            "precipitation_mm",
            "wind_speed_kmh",
            "anomaly_score",
            lit(ANOMALOUS_LABEL).alias("anomaly_label"),
        )

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_days = checkpointed(batch_df)
        unchanged_alerts = table.read().join(updated_days, "measure_date", "anti")
        table.replace(
            unchanged_alerts.unionByName(build_alerts(updated_days)).coalesce(1)
        )

    table.create(build_alerts(daily_means).schema)
    return for_each_batch(daily_means, table, rescore_batch)
