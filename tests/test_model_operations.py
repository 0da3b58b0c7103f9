"""Tests for the model registry, SQL inference, model monitoring, and workflow orchestration."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from cellgauge.ml.boosting import BoostedModel
from cellgauge.ml.registry import ModelRegistry, UnknownModel
from cellgauge.ml.trees import Trees
from cellgauge.operators.features import ANOMALY_FEATURES, TRAFFIC_FEATURES
from cellgauge.plans import anomalies, features, forecasts, model_ops
from cellgauge.plans.workflow import Workflow, run_all_analytics
from cellgauge.search.text_index import get_text_index
from cellgauge.session import run_concurrently
from cellgauge.sources.schemas import AREA_MASTER
from cellgauge.text.labels import TOURIST
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_tuples


def step_model(leaf_value):
    """Build a model with features ``a`` and ``b`` that predicts ``leaf_value`` if b > 0, else 0."""
    trees = Trees.unsplit(1, 1)
    trees.feature[0, 0], trees.threshold[0, 0], trees.leaf[0, 1] = 1, 0, leaf_value
    return BoostedModel(("a", "b"), trees, importances=(0.0, 1.0))


@pytest.fixture
def registry(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    registry.register("step", "v1", step_model(1), "first", {"MAE": 1.5})
    return registry


def test_default_version_is_unchanged_until_explicitly_set(spark, registry):
    def load_and_predict(version=None):
        loaded = ModelRegistry(spark.newSession(), registry.root).load("step", version)
        return (
            loaded.version,
            loaded.run(spark.sql("SELECT 5 AS B, -5 AS a")).first()[-1],
        )

    registry.register("step", "v2", step_model(2), "second", {})
    assert load_and_predict() == ("v1", 1)
    registry.set_default("step", "v2")
    assert (load_and_predict(), load_and_predict("v1")) == (("v2", 2), ("v1", 1))
    catalog_rows = collect_sorted_tuples(
        registry.catalog("step"), "version", "is_default"
    )
    assert catalog_rows == [("v1", False), ("v2", True)]


def test_replace_and_retire_do_not_affect_other_models(registry):
    registry.replace("other", "v1", step_model(3), "other", {"MAE": None})
    registry.replace("step", "v7", step_model(7), "again", {})
    catalog_rows = collect_sorted_tuples(
        registry.catalog(), "model_name", "version", "is_default", "comment"
    )
    assert catalog_rows == [
        ("other", "v1", True, "other"),
        ("step", "v7", True, "again"),
    ]
    registry.retire("step")
    assert collect_sorted_tuples(registry.catalog(), "model_name") == [("other",)]


def test_empty_model_does_not_replace_existing_model(registry):
    with pytest.raises(ValueError, match="too few rows"):
        registry.replace(
            "step", "v1", BoostedModel(("a", "b"), Trees.unsplit(0, 0)), "empty", {}
        )
    assert registry.load("step").comment == "first"


def test_new_default_version_is_listed_and_used_for_scoring(spark, registry, tmp_path):
    registry.register("step", "v2", step_model(2), "second", {})
    catalog_df = model_ops.set_default_version(spark, str(tmp_path), "step", "v2")
    assert collect_sorted_tuples(catalog_df, "is_default", "metric_value") == [
        (False, 1.5),
        (True, None),
    ]
    spark.sql("SELECT 1 AS a, 1 AS b").write.parquet(f"{tmp_path}/rows")
    scored_df = model_ops.score_table(spark, f"{tmp_path}/rows", str(tmp_path), "step")
    assert collect_sorted_tuples(scored_df) == [(1, 1, 2)]


def test_rejects_invalid_names_and_versions(spark, registry, tmp_path):
    with pytest.raises(UnknownModel):
        registry.load("absent")
    with pytest.raises(UnknownModel):
        registry.set_default("step", "v9")
    with pytest.raises(ValueError, match="already"):
        registry.register("step", "v1", step_model(1), "twice", {})
    with pytest.raises(ValueError, match="letter"):
        registry.replace("../step", "v1", step_model(1), "outside", {})
    assert ModelRegistry(spark, f"{tmp_path}/absent").catalog().collect() == []


def test_sql_udf_takes_positional_features_and_propagates_nulls(spark, registry):
    assert registry.load("step").register_sql(spark) == "step_v1"
    calls = ["step_v1(-1, 0.5)", "step_v1(true, -1d)", "step_v1(NULL, 1)"]
    row = spark.sql(
        "SELECT " + ", ".join(f"{call}.output_feature_0" for call in calls)
    ).first()
    assert tuple(row) == (1, 0, None)
    with pytest.raises(PythonException, match="features: a, b"):
        spark.sql("SELECT step_v1(1)").collect()


@pytest.fixture(scope="module")
def flow(spark, sample_data, analytics_dir):
    """Return the output directory of a full workflow run and each job's stored result."""
    workflow = Workflow(spark, sample_data, analytics_dir)
    summary = workflow.summary().orderBy("step_no").toPandas()
    results = {job: workflow.result(job).read().toPandas() for job in summary.job_name}
    assert list(summary.row_count) == [len(result) for result in results.values()]
    return analytics_dir, results


@pytest.mark.parametrize(
    "job",
    [features.traffic_features, anomalies.recent_anomalies, forecasts.recent_forecast],
)
def test_workflow_output_matches_standalone_job(spark, sample_data, flow, job):
    stored_df = Workflow(spark, sample_data, flow[0]).result(job.__name__).read()
    assert_same_rows(stored_df, job(spark, sample_data))


def test_workflow_resumes_after_failure_and_rerun_is_idempotent(
    spark, awkward_data, analytics_dir, tmp_path, monkeypatch
):
    pretrained_model = (
        ModelRegistry(spark, f"{analytics_dir}/models").load("nq_traffic").model
    )
    monkeypatch.setattr("cellgauge.ml.traffic.fit_traffic", lambda df: pretrained_model)
    workflow = Workflow(spark, awkward_data, str(tmp_path), run_id="night")
    workflow.jobs["train_traffic_model"] = lambda: 1 / 0
    with pytest.raises(ZeroDivisionError):
        workflow.run_all()
    completed_dirs = workflow.result("training_days").folders()
    resumed_df = run_all_analytics(spark, awkward_data, str(tmp_path), run_id="night")
    assert workflow.result("training_days").folders() == completed_dirs
    assert_same_rows(run_all_analytics(spark, awkward_data, str(tmp_path)), resumed_df)
    assert workflow.result("training_days").folders() != completed_dirs
    assert ModelRegistry(spark, f"{tmp_path}/models").catalog().count() == 2


def test_workflow_indexes_enriched_areas_when_profiles_are_missing(spark, tmp_path):
    area = {"area_id": "A", "area_name": "湾岸エリア"}
    pq.write_table(
        make_arrow_table(AREA_MASTER, [area, area]), tmp_path / "area_master.parquet"
    )
    Workflow(spark, str(tmp_path), str(tmp_path)).run(
        "enrich_areas", "build_search_index"
    )
    documents_df = get_text_index(spark, str(tmp_path)).documents()
    assert collect_sorted_tuples(documents_df, "area_id", "area_type") == [
        ("A", TOURIST)
    ]


@pytest.fixture(scope="module")
def retrained(spark, sample_data, awkward_data):
    """Run the slow jobs that train their own traffic models and return their results."""
    job_inputs = {
        model_ops.model_catalog: sample_data,
        model_ops.stored_model_parity: awkward_data,
        model_ops.switch_default_version: sample_data,
    }
    results = run_concurrently(
        spark, *[partial(job, spark, path) for job, path in job_inputs.items()]
    )
    return {job: df.toPandas() for job, df in zip(job_inputs, results)}


def test_catalog_records_training_metrics(retrained, flow):
    catalog = retrained[model_ops.model_catalog]
    results = flow[1]
    assert (
        len(catalog) == 5
        and catalog.is_default.all()
        and set(catalog.version) == {"v1"}
    )
    assert set(catalog.features) == {
        ",".join(ANOMALY_FEATURES),
        ",".join(TRAFFIC_FEATURES),
    }
    assert dict(zip(catalog.metric_name, catalog.metric_value)) == pytest.approx(
        {
            "n_estimators": 200,
            "contamination": 0.05,
            "train_anomaly_ratio": (
                results["train_anomaly_model"].prediction == -1
            ).mean(),
            "MAE": results["train_traffic_model"].mae[0],
            "RMSE": results["train_traffic_model"].rmse[0],
        }
    )


def test_drift_metrics_match_training_results(spark, sample_data, flow):
    output_dir, results = flow
    drift = (
        model_ops.model_drift(spark, sample_data, output_dir)
        .toPandas()
        .set_index("period")
    )
    holdout = results["score_anomaly_holdout"]
    assert (
        drift.anomaly_days["train"]
        == (results["train_anomaly_model"].prediction == -1).sum()
    )
    assert drift.anomaly_days["test"] == holdout.is_anomaly.sum()
    assert (
        drift.scored_days["recent"] == (holdout.measure_date >= date(2026, 1, 25)).sum()
    )
    assert drift.rmse["test"] == pytest.approx(results["train_traffic_model"].rmse[0])
    future_drift_df = model_ops.model_drift(
        spark, sample_data, output_dir, as_of=date(2030, 1, 1)
    )
    assert collect_sorted_tuples(future_drift_df)[0] == (
        "recent",
        0,
        0,
        None,
        0,
        None,
        None,
        None,
    )


def test_large_errors_are_joined_with_anomaly_flags(spark, sample_data, flow):
    output_dir, results = flow
    errors = model_ops.error_vs_anomaly(spark, sample_data, output_dir).toPandas()
    anomaly_flags = (
        results["score_anomaly_holdout"].set_index("measure_date").is_anomaly
    )
    assert len(errors) == len(results["train_traffic_model"])
    assert list(errors.large_error) == list(
        errors.error_gb > results["train_traffic_model"].rmse[0]
    )
    assert list(errors.is_anomaly) == list(anomaly_flags[errors.measure_date])
    group_sizes = errors.groupby(["large_error", "is_anomaly"]).error_gb.transform(
        "size"
    )
    assert list(errors.group_days) == list(group_sizes)


def test_fresh_stored_and_sql_predictions_match(retrained):
    outputs = retrained[model_ops.stored_model_parity]
    assert (
        set(outputs.model_name) == {"nq_anomaly", "nq_traffic"} and outputs.agrees.all()
    )
    assert (
        list(outputs.fresh_output)
        == list(outputs.stored_output)
        == list(outputs.sql_output)
    )


def test_holiday_model_becomes_default_and_reduces_holiday_error(retrained, flow):
    scored = retrained[model_ops.switch_default_version]
    assert set(zip(scored.phase, scored.version)) == {("before", "v1"), ("after", "v2")}
    before = scored[scored.phase == "before"]
    joined = before.merge(flow[1]["train_traffic_model"], on="measure_date")
    assert 2 * len(joined) == len(scored) and list(joined.predicted_gb_x) == list(
        joined.predicted_gb_y
    )
    holidays = scored[scored.is_holiday]
    mae = (
        (holidays.predicted_gb - holidays.actual_gb)
        .abs()
        .groupby(holidays.phase)
        .mean()
    )
    assert mae["after"] < mae["before"]
