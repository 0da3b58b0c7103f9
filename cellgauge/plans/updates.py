"""Incremental jobs that apply a delivery to stored results and recompute only the affected rows.

``output_dir`` holds the persisted state, which is initialised from the loaded tables if missing.
``delivery`` has the same meaning as in ``loading`` and defaults to ``data_dir``. Every write is
atomic and idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, isnull, lit, struct, when

from cellgauge.ml.anomaly import ANOMALY_MODEL, DAY_SUMMARY_COLUMNS, train_anomaly
from cellgauge.operators.current import AREA_KEY, get_latest_per_key
from cellgauge.operators.features import (
    DAILY_VALUE_COLUMNS,
    split_complete_days,
    build_daily_table,
)
from cellgauge.operators.history import get_keyed_reports, merge_reports, start_history
from cellgauge.operators.joins import join_by_day
from cellgauge.operators.merge import INSERTED, KEPT, merge_into
from cellgauge.plans.inputs import Inputs
from cellgauge.plans.modelling import get_registry
from cellgauge.session import checkpointed, new_folder, run_concurrently
from cellgauge.sources.delivery import open_delivery
from cellgauge.sources.loader import LINEAGE_COLUMNS, LoadTarget
from cellgauge.sources.schemas import AREA_MASTER, NETWORK_QUALITY, TableSpec
from cellgauge.sources.tables import StoredTable
from cellgauge.text.enrich import enrich
from cellgauge.text.models import Classifier, TextModel

# The area columns passed to the models, and the columns added by enrichment.
_MODEL_INPUTS = ("area_name", "region_name")
_ENRICHMENT_COLUMNS = ("area_type", "area_description", "created_at")


def refresh_enriched_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
    classifier: Classifier | None = None,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Upsert new and renamed areas into the enriched table, which has one row per area.

    Only areas with a new name or region are sent to the models; the rest reuse their enrichment.
    """
    output_dir = output_dir or new_folder(spark, "enriched")
    table = StoredTable(spark, f"{output_dir}/current_enriched_areas")
    enrich_areas = partial(enrich, classifier=classifier, text_model=text_model)
    if not table.exists():
        table.replace(
            enrich_areas(
                get_latest_per_key(Inputs(spark, data_dir).areas(), AREA_KEY, [])
            )
        )
    incoming = _load_valid_rows(spark, delivery or data_dir, output_dir, AREA_MASTER)
    latest = get_latest_per_key(incoming, AREA_KEY, LINEAGE_COLUMNS).select(
        AREA_MASTER.column_names
    )

    def is_new_or_changed(columns: tuple[str, ...]) -> Column:
        previous_values = struct(*[f"previous.{name}" for name in columns])
        return isnull("previous") | ~struct(*columns).eqNullSafe(previous_values)

    existing = table.read().select("area_id", struct("*").alias("previous"))
    joined = checkpointed(latest.join(existing, "area_id", "left"))
    newly_enriched = enrich_areas(
        joined.where(is_new_or_changed(_MODEL_INPUTS)).drop("previous")
    )
    reused_columns = [f"previous.{name}" for name in _ENRICHMENT_COLUMNS]
    already_enriched = joined.where(~is_new_or_changed(_MODEL_INPUTS)).select(
        *latest.columns, *reused_columns
    )
    has_changed = is_new_or_changed((*_MODEL_INPUTS, "region_code"))
    action = (
        when(isnull("previous"), INSERTED).when(has_changed, "changed").otherwise(KEPT)
    )
    return merge_into(
        table, newly_enriched.unionByName(already_enriched), AREA_KEY
    ).select(
        *latest.columns,
        "area_type",
        "area_description",
        col("previous.area_type").alias("previous_type"),
        action.alias("action"),
        is_new_or_changed(_MODEL_INPUTS).alias("is_reenriched"),
    )


def run_daily_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge incoming reports, recompute and rescore the affected dates, and update alerts.

    The stored anomaly model is not retrained. Returns all national daily rows with change status.
    """
    output_dir = output_dir or new_folder(spark, "daily")
    state = _DailyState(Inputs(spark, data_dir), spark, output_dir)
    load_reports = partial(
        _load_valid_rows, spark, delivery or data_dir, output_dir, NETWORK_QUALITY
    )
    _, incoming = run_concurrently(spark, state.start, load_reports)
    affected_dates = checkpointed(incoming.select("measure_date").distinct())
    previous_scores = state.days.read().select(
        "measure_date", struct("anomaly_score").alias("previous")
    )
    state.apply(incoming, affected_dates)

    days = join_by_day(state.days.read(), previous_scores)
    days = join_by_day(days, affected_dates.withColumn("change", lit("restated")))
    change_type = when(isnull("previous"), "added").otherwise(
        ifnull("change", lit("untouched"))
    )
    was_alert = col("previous.anomaly_score") < 0
    is_alert = col("anomaly_score") < 0
    alert_status = when(was_alert & is_alert, "standing").when(is_alert, "raised")
    return days.select(
        "measure_date",
        change_type.alias("change"),
        "report_count",
        *DAILY_VALUE_COLUMNS,
        col("previous.anomaly_score").alias("previous_score"),
        "anomaly_score",
        alert_status.when(was_alert, "withdrawn").otherwise("none").alias("alert"),
    )


class _DailyState:
    """The keyed report history and its derived national daily aggregates, model and alerts."""

    def __init__(self, inputs: Inputs, spark: SparkSession, output_dir: str):
        self.history, self.days, self.alerts = (
            StoredTable(spark, f"{output_dir}/{name}")
            for name in ("quality_history", "national_days", "daily_alerts")
        )
        self._inputs = inputs
        self._registry = get_registry(spark, output_dir)

    def start(self) -> None:
        """Initialise any missing state. Must run before a delivery is merged."""
        if not self.history.exists():
            start_history(self.history, self._inputs.reports())
        if not self.days.exists():
            reports = get_keyed_reports(self.history).read()
            days = checkpointed(build_daily_table(reports, self._inputs.weather()))
            if not self._registry.has(ANOMALY_MODEL):
                train_anomaly(split_complete_days(days), self._registry)
            self._store(self._scored(days))

    def apply(self, incoming: DataFrame, touched: DataFrame) -> None:
        """Merge reports and recompute the affected dates, reading only their monthly partitions.

        The numbers of dates and partitions are bounded by the date range, not by data volume.
        """
        merge_reports(self.history, incoming)
        dates = [row.measure_date for row in touched.collect()]
        is_affected = col("measure_date").isin(dates)
        reports = self.history.read(self.history.partitions_of(touched)).where(
            is_affected
        )
        weather = self._inputs.weather().where(col("weather_date").isin(dates))
        recomputed = self._scored(build_daily_table(reports, weather))
        self._store(self.days.read().where(~is_affected).unionByName(recomputed))

    def _scored(self, days: DataFrame) -> DataFrame:
        model = self._registry.load(ANOMALY_MODEL).model
        return model.transform(days).select(*days.columns, "anomaly_score")

    def _store(self, days: DataFrame) -> None:
        anomalies = self.days.replace(days).read().where(col("anomaly_score") < 0)
        self.alerts.replace(
            anomalies.select(*DAY_SUMMARY_COLUMNS, "report_count", "anomaly_score")
        )


def _load_valid_rows(
    spark: SparkSession, delivery: str, output_dir: str, table: TableSpec
) -> DataFrame:
    """Load the valid rows from one table's files, quarantining invalid lines under ``incoming``."""
    target = LoadTarget(spark, f"{output_dir}/incoming", table)
    return target.load(open_delivery(spark, delivery)).rows()
