"""Sums and means of the quality KPIs at any grain.

Reports are always pre-aggregated before a join or window to avoid skew. A hub that produces a third
of all reports is then reduced to one row per day or month, like every other area.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cellgauge.functions.aggregates import SumCountAggregate
from cellgauge.operators.ranges import reduce_in_range_partitions
from cellgauge.sources.schemas import KPI_COLUMNS

KPI_ACCUMULATORS = {
    column.name: SumCountAggregate.of(column.name, column.data_type)
    for column in KPI_COLUMNS
}
KPIS = tuple(KPI_ACCUMULATORS)
TRAFFIC = "total_traffic_gb"

Grain = Sequence[Column | str]


class KpiMetric(NamedTuple):
    """The aggregation and source KPI column that define a metric."""

    aggregation: str
    kpi: str


KPI_METRICS = {
    "avg_download_speed": KpiMetric("avg", "avg_download_mbps"),
    "avg_upload_speed": KpiMetric("avg", "avg_upload_mbps"),
    "avg_latency": KpiMetric("avg", "avg_latency_ms"),
    "avg_connection_success": KpiMetric("avg", "connection_success_rate"),
    "avg_call_drop": KpiMetric("avg", "call_drop_rate"),
    "avg_packet_loss": KpiMetric("avg", "packet_loss_rate"),
    "avg_daily_traffic": KpiMetric("avg", TRAFFIC),
    "total_traffic": KpiMetric("sum", TRAFFIC),
}
MEAN_METRICS = tuple(
    name for name, metric in KPI_METRICS.items() if metric.aggregation == "avg"
)


def aggregate_kpis(
    reports_df: DataFrame, by: Grain, kpis: Sequence[str] = KPIS, **extra_aggs: Column
) -> DataFrame:
    """Aggregate reports into ``report_count``, a sum and count per KPI, and any extra aggregates."""
    kpi_aggs = [agg for kpi in kpis for agg in KPI_ACCUMULATORS[kpi].start()]
    return reports_df.groupBy(*by).agg(
        count("*").alias("report_count"), *_alias_aggregates(extra_aggs), *kpi_aggs
    )


def aggregate_daily_kpis(
    reports_df: DataFrame, kpis: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate KPIs by series and date. With many series, this key is nearly unique per report."""
    grain = [*by, "measure_date"]
    if not by or reports_df.isStreaming:
        return aggregate_kpis(reports_df, grain, kpis)
    return reduce_in_range_partitions(
        reports_df, grain, lambda df: aggregate_kpis(df, grain, kpis)
    )


def roll_up(
    aggregates_df: DataFrame,
    by: Grain,
    kpis: Sequence[str] = KPIS,
    **extra_aggs: Column,
) -> DataFrame:
    """Roll partial aggregates up to a coarser grain. Means still weight every report equally."""
    kpi_aggs = [agg for kpi in kpis for agg in KPI_ACCUMULATORS[kpi].merge()]
    report_count = F.sum("report_count").alias("report_count")
    return aggregates_df.groupBy(*by).agg(
        report_count, *_alias_aggregates(extra_aggs), *kpi_aggs
    )


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def metric_columns(names: Sequence[str] = tuple(KPI_METRICS)) -> list[Column]:
    """Return columns that compute the named metrics from the KPI sums and counts."""
    columns = []
    for name in names:
        aggregation, kpi = KPI_METRICS[name]
        value = (
            KPI_ACCUMULATORS[kpi].total()
            if aggregation == "sum"
            else KPI_ACCUMULATORS[kpi].mean()
        )
        columns.append(value.alias(name))
    return columns


def compute_daily_means(
    reports_df: DataFrame, kpis: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``report_count`` and each KPI's mean per series and date, keeping the KPI column names.

    Without ``by`` there is one national series. Traffic is also averaged over reports, not summed.
    """
    means = [KPI_ACCUMULATORS[kpi].mean().alias(kpi) for kpi in kpis]
    return aggregate_daily_kpis(reports_df, kpis, by).select(
        *by, "measure_date", "report_count", *means
    )
