"""Tests for gradient-boosted tree models and the traffic forecasting jobs."""

from dataclasses import replace
from datetime import date
from math import asinh, sinh
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from cellgauge.ml import boosting
from cellgauge.ml.area_traffic import (
    build_forecast_features,
    fit_area_model,
    forecast_ahead,
)
from cellgauge.ml.boosting import (
    BoostedModel,
    BoostSettings,
    fit_boosted,
    fit_relative,
    extract_trees,
)
from cellgauge.ml.traffic import build_rounded_report
from cellgauge.ml.trees import Trees
from cellgauge.operators.features import HISTORY_FEATURES, forecast_feature_columns
from cellgauge.plans import forecasts
from cellgauge.plans.features_sql import (
    AREA_TRAFFIC_FEATURES,
    RECENT_FEATURES,
    TRAFFIC_FEATURES,
)
from cellgauge.plans.modelling import get_registry
from cellgauge.sources.tables import StoredTable
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

FEATURES = ["weekday", "season", "noise", "constant"]
FAST_SETTINGS = BoostSettings(trees=12, depth=4, learning_rate=0.4, feature_share=1)
STUMP_SETTINGS = BoostSettings(trees=1, depth=1, row_share=1, feature_share=1)


@pytest.fixture(scope="module")
def weekly(spark):
    """Return two years of daily traffic with a weekend effect, seasonality and seeded noise."""
    day = np.arange(730)
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"day": day, "weekday": day % 7, "season": np.sin(day * 2 * np.pi / 365)}
    )
    pdf["noise"], pdf["constant"] = rng.normal(size=730), 1.0
    signal = 500 + 200 * (pdf.weekday > 4) + 40 * pdf.season
    pdf["traffic"] = signal + rng.normal(0, 5, 730)
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def held_out(spark, analytics_dir):
    return StoredTable(spark, f"{analytics_dir}/train_traffic_model").read().toPandas()


@pytest.fixture(scope="module")
def features(sample_data):
    return run_sql(sample_data, TRAFFIC_FEATURES).to_pandas()


def copy_with_scaled_traffic(data_dir, output_dir, start_date, multiplier=3):
    """Copy the dataset, scaling traffic from `start_date` onward and symlinking other tables."""
    factor_expr = f"if(measure_date >= DATE '{start_date}', {multiplier}, 1)"
    scaled_expr = (
        f"(total_traffic_gb * {factor_expr})::DECIMAL(10, 1) AS total_traffic_gb"
    )
    reports = run_sql(
        data_dir, f"SELECT * REPLACE ({scaled_expr}) FROM network_quality"
    )
    pq.write_table(reports, output_dir / "network_quality.parquet")
    for table_path in Path(data_dir).iterdir():
        if not (output_dir / table_path.name).exists():
            (output_dir / table_path.name).symlink_to(table_path)
    return str(output_dir)


def test_single_stump_selects_best_split(spark):
    df = spark.createDataFrame(
        [(1, 5, 10), (2, 9, 40), (3, 4, 10), (4, 8, 40)], ["a", "b", "y"]
    )
    [model] = fit_boosted(df, ["a", "b"], "y", [STUMP_SETTINGS])
    assert (model.trees.feature[0, 0], model.trees.threshold[0, 0]) == (1, 6.5)
    assert list(model.trees.leaf[0]) == [10, 40] and model.importances == (0, 1)


def test_boosting_learns_weekly_signal(weekly):
    [model] = fit_boosted(
        weekly.where("day < 500"), FEATURES, "traffic", [FAST_SETTINGS]
    )
    scored = model.with_prediction(weekly.where("day >= 500")).toPandas()
    assert (scored.prediction - scored.traffic).abs().mean() < 8
    assert sum(model.importances) == pytest.approx(1)
    assert model.importances[0] > 0.7 and model.importances[3] == 0


def test_extracted_trees_match_mllib_predictions(spark, weekly, tmp_path):
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        weekly
    )
    gbt_model = GBTRegressor(labelCol="traffic", maxIter=4, minInstancesPerNode=60).fit(
        assembled
    )
    model = BoostedModel(
        tuple(FEATURES), extract_trees(spark, gbt_model, f"{tmp_path}/model")[0]
    )
    scored = model.with_prediction(
        gbt_model.transform(assembled).drop("features"), "ours"
    ).toPandas()
    assert list(scored.ours) == pytest.approx(list(scored.prediction), rel=1e-12)


def test_smaller_ensemble_matches_staged_predictions_regardless_of_row_order(weekly):
    [small_model] = fit_boosted(
        weekly.repartition(3), FEATURES, "traffic", [replace(FAST_SETTINGS, trees=5)]
    )
    [large_model] = fit_boosted(weekly, FEATURES, "traffic", [FAST_SETTINGS])
    scored = small_model.with_prediction(
        large_model.with_staged_predictions(weekly)
    ).toPandas()
    assert [stages[4] for stages in scored.predictions] == pytest.approx(
        list(scored.prediction)
    )


def test_large_table_trains_on_all_rows_with_limited_partitions(weekly, monkeypatch):
    fit_calls = []

    def fake_fit(train_df, settings):
        fit_calls.append((train_df.count(), train_df.rdd.getNumPartitions()))
        return Trees.unsplit(1, 1), np.zeros((1, len(FEATURES)))

    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 10)
    monkeypatch.setattr(boosting, "_fit", fake_fit)
    fit_boosted(weekly, FEATURES, "traffic", [STUMP_SETTINGS])
    assert fit_calls == [(730, 24)]
    row_counts = (0, 730, 40_000_000, 300_000_000)
    assert [boosting.num_training_tasks(row_count) for row_count in row_counts] == [
        0,
        24,
        24,
        150,
    ]


def test_constant_target_produces_no_splits(weekly):
    [model] = fit_boosted(weekly, FEATURES[:3], "constant", [FAST_SETTINGS])
    assert model.importances == (0, 0, 0)
    assert {row.prediction for row in model.with_prediction(weekly).collect()} == {1}


def test_relative_model_fits_series_of_different_scales(spark):
    ratios = [(5.0, 0.0)] * 2 + [(10.0, 0.6)] + [(10.5, 1.0)] * 3 + [(99.0, 2.0)]
    rows = [
        (x, scale, sinh(asinh(scale) + ratio))
        for x, ratio in ratios
        for scale in (0.0, 900.0)
    ]
    df = spark.createDataFrame(
        [*rows, (None, 1.0, 1e9)], "x double, size double, y double"
    )
    model = fit_relative(df, ["x", "size"], "y", STUMP_SETTINGS, "size", relative=())
    scored = model.with_prediction(df)
    learned_ratios = scored.selectExpr(
        "x", "round(asinh(prediction) - asinh(size), 6)"
    ).distinct()
    assert collect_sorted_tuples(learned_ratios) == [
        (None, None),
        (5, 0.2),
        (10, 0.2),
        (10.5, 1.25),
        (99, 1.25),
    ]


def test_recursive_forecast_matches_one_step_predictions_on_extended_series(
    spark, weekly
):
    origin = date(2025, 10, 29)
    series = weekly.where("day % 11 > 0").selectExpr(
        "explode(array('A', 'B')) AS area_id",
        f"DATE '{origin}' + int(day - 729) AS measure_date",
        "traffic AS total_traffic_gb",
    )
    series = series.where(f"area_id = 'A' OR measure_date > DATE '{origin}' - 7")
    features_df = build_forecast_features(series, origin)
    model = fit_area_model(features_df, HISTORY_FEATURES, FAST_SETTINGS)
    forecast_df = forecast_ahead(model, features_df, origin)[
        "area_id", "forecast_date", "predicted_gb"
    ]
    extended_df = series.union(forecast_df).withColumns(
        forecast_feature_columns(["area_id"])
    )
    expected = model.with_prediction(extended_df.where(f"measure_date > '{origin}'"))
    assert collect_sorted_tuples(forecast_df, "area_id") == [("A",)] * 7
    assert_same_rows(
        forecast_df,
        expected["area_id", "measure_date", "prediction"].toDF(*forecast_df.columns),
    )


def test_national_model_beats_training_mean_baseline(held_out, features):
    train, test = (features[features.split == split] for split in ("train", "test"))
    assert sorted(held_out.measure_date) == sorted(test.measure_date)
    errors = (held_out.predicted_gb - held_out.actual_gb).abs()
    assert list(held_out.error_gb) == list(errors)
    assert held_out.mae.unique() == pytest.approx([errors.mean()])
    assert held_out.rmse.unique() == pytest.approx([(errors**2).mean() ** 0.5])
    baseline_errors = (test.total_traffic_gb - train.total_traffic_gb.mean()).abs()
    assert errors.mean() < 0.8 * baseline_errors.mean()


def test_train_loss_decreases_and_final_test_loss_matches_rmse(
    spark, sample_data, analytics_dir, held_out
):
    losses = forecasts.traffic_loss_by_round(
        spark, sample_data, analytics_dir
    ).toPandas()
    losses = losses.set_index("round_no").sort_index()
    assert list(losses.index) == list(range(1, 301)) and set(losses.test_days) == {
        len(held_out)
    }
    assert losses.train_rmse[300] < losses.train_rmse[1] / 5
    assert losses.test_rmse[300] == pytest.approx(held_out.rmse[0])


def test_holdout_data_does_not_leak_into_training(
    spark, sample_data, analytics_dir, held_out, tmp_path
):
    ranking = forecasts.traffic_feature_importance(spark, sample_data, analytics_dir)
    scaled_dir = copy_with_scaled_traffic(sample_data, tmp_path, "2025-01-01")
    assert forecasts.train_traffic_model(spark, scaled_dir, scaled_dir).count() == len(
        held_out
    )
    assert_same_rows(
        forecasts.traffic_feature_importance(spark, scaled_dir, scaled_dir), ranking
    )
    importances = [
        row.importance for row in ranking.orderBy("importance_rank").collect()
    ]
    assert (
        len(importances) == 9
        and importances == sorted(importances)[::-1]
        and sum(importances) == pytest.approx(1)
    )


def test_recent_forecast_matches_between_dataframe_and_sql(
    spark, sample_data, analytics_dir, held_out
):
    recent = forecasts.recent_forecast(spark, sample_data, analytics_dir).toPandas()
    sql_result = forecasts.recent_forecast_sql(
        spark, sample_data, analytics_dir
    ).toPandas()
    expected = run_sql(
        sample_data, f"{RECENT_FEATURES} ORDER BY measure_date DESC"
    ).to_pandas()
    assert list(sql_result.measure_date) == list(expected.measure_date)
    assert list(sql_result.predicted_gb.isna()) == list(
        expected.iloc[:, 2:].isna().any(axis=1)
    )
    assert len(recent) == 30 and recent.mae[0] == pytest.approx(
        recent.error_gb.mean(), abs=0.01
    )
    joined = recent.merge(sql_result, on="measure_date")
    assert list(joined.predicted_gb_x) == pytest.approx(
        list(joined.predicted_gb_y), abs=0.005
    )


def test_report_rounds_half_to_even(spark):
    trees = Trees.unsplit(1, 0)
    trees.leaf[0] = 1.125
    rows = [
        (date(2026, 1, 1), 1.375),
        (date(2026, 1, 2), 1.0),
        (date(2026, 1, 3), 2.625),
    ]
    daily_df = spark.createDataFrame(rows, ["measure_date", "total_traffic_gb"])
    report = build_rounded_report(
        BoostedModel(("total_traffic_gb",), trees), daily_df
    ).drop("measure_date")
    expected = [
        (1.38, 1.12, 0.25, 0.62),
        (1.0, 1.12, 0.12, 0.62),
        (2.62, 1.12, 1.5, 0.62),
    ]
    assert report.collect() == expected


def test_tuning_marks_lowest_rmse_as_best(spark, sample_data, features):
    grid = forecasts.tune_traffic_model(spark, sample_data).toPandas()
    years = pd.to_datetime(features.measure_date).dt.year
    assert (
        len(grid.drop_duplicates(["tree_count", "max_depth", "learning_rate"]))
        == len(grid)
        == 8
    )
    assert set(grid.fit_days) == {(years < 2024).sum()}
    assert set(grid.validation_days) == {(years == 2024).sum()}
    assert list(grid.rmse[grid.is_best]) == [grid.rmse.min()]
    assert (grid.mae <= grid.rmse).all() and grid.rmse.nunique() == 8


@pytest.mark.parametrize("times", [1, 100])
def test_area_forecasts_beat_lag_1_and_lag_7_baselines(
    spark, sample_data, tmp_path, times
):
    scaled_dir = copy_with_scaled_traffic(sample_data, tmp_path, "2000-01-01", times)
    predictions = forecasts.area_traffic_forecast(
        spark, scaled_dir, scaled_dir
    ).toPandas()
    metrics = get_registry(spark, scaled_dir).load("area_traffic").metrics
    assert metrics["MAE"] == pytest.approx(predictions.error_gb.mean())
    expected = (
        run_sql(scaled_dir, AREA_TRAFFIC_FEATURES).to_pandas().query("split == 'test'")
    )
    joined = predictions.merge(expected, on=["area_id", "measure_date"], validate="1:1")
    assert (
        len(joined) == len(predictions) == len(expected)
        and np.isfinite(joined.predicted_gb).all()
    )
    assert np.allclose(joined.traffic_lag_1_x, joined.traffic_lag_1_y)
    for baseline in (joined.traffic_lag_1_y, joined.traffic_lag_7):
        assert (
            joined.error_gb.mean()
            < 0.9 * (baseline - joined.total_traffic_gb).abs().mean()
        )


def test_week_ahead_forecasts_beat_naive_baseline(spark, sample_data):
    predictions = forecasts.area_week_ahead_forecast(spark, sample_data).toPandas()
    eligible_areas_sql = """
        SELECT area_id FROM network_quality
        WHERE total_traffic_gb IS NOT NULL AND measure_date <= DATE '2026-02-17' GROUP BY 1
        HAVING max(measure_date) = DATE '2026-02-17' AND count(DISTINCT measure_date) >= 7
    """
    area_ids = run_sql(sample_data, eligible_areas_sql)["area_id"].to_pylist()
    expected_steps = [
        (area_id, day - 17, date(2026, 2, day))
        for area_id in area_ids
        for day in range(18, 25)
    ]
    assert sorted(predictions.iloc[:, :3].itertuples(index=False, name=None)) == sorted(
        expected_steps
    )
    assert np.isfinite(predictions.predicted_gb).all()
    mae = (
        predictions[["predicted_gb", "origin_gb"]]
        .sub(predictions.actual_gb, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_gb < 0.9 * mae.origin_gb


@pytest.mark.parametrize(
    "job, day, unaffected",
    [
        (
            forecasts.area_traffic_forecast,
            "measure_date",
            "measure_date <= '2026-02-18'",
        ),
        (forecasts.area_week_ahead_forecast, "forecast_date", "true"),
    ],
)
def test_forecasts_have_no_lookahead_leakage(
    spark, tiny_data, tmp_path, job, day, unaffected
):
    scaled_dir = copy_with_scaled_traffic(tiny_data, tmp_path, "2026-02-18")
    results = [
        job(spark, data_dir).where(unaffected) for data_dir in (tiny_data, scaled_dir)
    ]
    assert_same_rows(*[df.select("area_id", day, "predicted_gb") for df in results])


@pytest.mark.parametrize(
    "job",
    [
        forecasts.train_traffic_model,
        forecasts.area_traffic_forecast,
        forecasts.area_week_ahead_forecast,
    ],
)
def test_empty_input_produces_no_predictions(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_empty_input_produces_null_losses(spark, empty_data):
    losses = forecasts.traffic_loss_by_round(spark, empty_data)
    assert collect_sorted_tuples(losses) == [
        (round_no, 0, 0, None, None) for round_no in range(1, 301)
    ]
