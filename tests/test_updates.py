"""Tests for catalog publishing and the jobs that incrementally update stored results."""

import pytest
from pyspark.errors import SparkRuntimeException

from cellgauge.plans import anomalies, forecasts, publishing, updates
from cellgauge.plans.modelling import get_registry
from cellgauge.plans.updates_sql import DAYS_AFTER_DELIVERY
from cellgauge.sources.catalog import TableCatalog
from cellgauge.sources.tables import StoredTable
from cellgauge.sources.versions import Versions
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_table_name_resolves_to_latest_committed_version(spark, tmp_path):
    catalog = TableCatalog(spark, str(tmp_path))
    for row_count in (2, 3):
        catalog.publish("trial.numbers", spark.range(row_count))
    with pytest.raises(SparkRuntimeException):
        catalog.publish(
            "trial.numbers", spark.range(9).where("assert_true(id < 8) IS NULL")
        )
    assert spark.sql("FROM trial.numbers").count() == 3
    spark.sql("DROP VIEW trial.numbers")
    assert TableCatalog(spark, str(tmp_path)).attach() == ["trial.numbers"]
    assert spark.sql("FROM trial.numbers").count() == 3
    with pytest.raises(ValueError):
        catalog.publish("no_database", spark.range(1))


def test_sql_scoring_matches_job_output(spark, sample_data, analytics_dir):
    scored = publishing.publish_and_score_by_name(spark, sample_data, analytics_dir)
    for job in (anomalies.recent_anomalies_sql, forecasts.recent_forecast_sql):
        expected = job(spark, sample_data, analytics_dir)
        assert_same_rows(scored.select(expected.columns), expected)
    unmatched_areas_sql = (
        "FROM raw.area_master ANTI JOIN analytics.enriched_areas USING (area_id)"
    )
    assert publishing.run_sql(spark, analytics_dir, unmatched_areas_sql).isEmpty()
    assert (
        spark.table("raw.area_master").count()
        == spark.table("analytics.enriched_areas").count()
    )


def test_area_refresh_rerun_is_idempotent_and_skips_model_calls(
    spark, sample_data, tmp_path
):
    def fail_if_called(*args):
        raise AssertionError

    first_result = updates.refresh_enriched_areas(spark, sample_data, str(tmp_path))
    table = StoredTable(spark, f"{tmp_path}/current_enriched_areas")
    snapshot = table.read()
    timestamps = (
        snapshot.join(first_result, "area_id")
        .select("is_reenriched", "created_at")
        .distinct()
    )
    assert collect_sorted_tuples(timestamps, "is_reenriched") == [(False,), (True,)]
    rerun_result = updates.refresh_enriched_areas(
        spark, sample_data, str(tmp_path), None, fail_if_called, fail_if_called
    )
    assert set(collect_sorted_tuples(rerun_result, "action", "is_reenriched")) == {
        ("kept", False)
    }
    assert_same_rows(table.read(), snapshot)


def test_interrupted_daily_update_matches_full_recomputation_on_retry(
    spark, sample_data, tmp_path
):
    original_publish = Versions.publish

    def fail_after_merge(store, record):
        original_publish(store, record)
        if store.root.endswith("quality_history") and "number" in record:
            raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Versions, "publish", fail_after_merge)
        updates.run_daily_update(spark, sample_data, str(tmp_path))
    result = updates.run_daily_update(spark, sample_data, str(tmp_path))
    expected = run_sql(sample_data, DAYS_AFTER_DELIVERY)
    assert_same_rows(result.select(expected.column_names), expected)

    model = get_registry(spark, str(tmp_path)).load("nq_anomaly").model
    assert_same_rows(model.transform(result).select(result.columns), result)
    daily_pdf = result.toPandas()
    untouched = daily_pdf[daily_pdf.change == "untouched"]
    assert set(daily_pdf.change) == {"added", "restated", "untouched"}
    assert untouched.previous_score.equals(untouched.anomaly_score)
    assert daily_pdf.previous_score[daily_pdf.change == "added"].isna().all()
    alert_codes = (daily_pdf.anomaly_score < 0) + 2 * (daily_pdf.previous_score < 0)
    assert list(daily_pdf.alert) == [
        ["none", "raised", "withdrawn", "standing"][code] for code in alert_codes
    ]
    alerts = StoredTable(spark, f"{tmp_path}/daily_alerts").read()
    assert_same_rows(alerts, result.where("anomaly_score < 0").select(alerts.columns))

    rerun_result = updates.run_daily_update(spark, sample_data, str(tmp_path))
    stable_columns = [*expected.column_names, "anomaly_score"]
    assert_same_rows(rerun_result.select(stable_columns), result.select(stable_columns))
