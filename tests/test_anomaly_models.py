"""Test the isolation forest and the anomaly detection jobs built on it."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, weekday

from cellgauge.ml.isolation_forest import IsolationForest, expected_path_length
from cellgauge.ml.registry import ModelRegistry
from cellgauge.operators.features import ANOMALY_FEATURES
from cellgauge.plans import anomalies
from cellgauge.plans.features_sql import DAILY_KPIS, TRAINING_DAYS
from cellgauge.plans.inputs_sql import WEATHER
from tests.support import assert_same_rows, run_sql

FEATURES = list(ANOMALY_FEATURES)
STORMS = 10


def reference_isolation_scores(train, rows, num_trees=200):
    """Compute isolation scores with the published recursive algorithm, one node at a time."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(train))

    def average_path_length(n):
        return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n

    def path_lengths(sample, points, depth):
        splittable = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth >= math.log2(sample_size) or not len(splittable):
            return np.full(len(points), depth + average_path_length(len(sample)))
        column = rng.choice(splittable)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        lengths = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, column], threshold)
            child_sample = sample[compare(sample[:, column], threshold)]
            lengths[mask] = path_lengths(child_sample, points[mask], depth + 1)
        return lengths

    total = 0
    for _ in range(num_trees):
        columns = rng.choice(train.shape[1], 4, replace=False)
        sample = train[rng.choice(len(train), sample_size, replace=False)]
        total += path_lengths(sample[:, columns], rows[:, columns], 0)
    return 2 ** -(total / num_trees / average_path_length(sample_size))


def correlation_with_reference(scored, train):
    reference = reference_isolation_scores(
        train[FEATURES].to_numpy(), scored[FEATURES].to_numpy()
    )
    return np.corrcoef(-scored.anomaly_score, reference)[0, 1]


@pytest.fixture(scope="module")
def days(spark):
    """Build ten outlier (storm) days, then normal days, with a constant feature and duplicates."""
    values = np.random.default_rng(3).normal(size=(3000, 6)).round(1)
    values[:STORMS] += 6
    values[:, 2] = 7
    values[-50:] = values[-1]
    pdf = pd.DataFrame(values, columns=FEATURES)
    pdf["measure_date"] = [
        date(2015, 1, 1) + timedelta(days=n) for n in range(len(pdf))
    ]
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def model(days):
    return IsolationForest().fit(days, FEATURES, ["measure_date"])


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("anomaly"))


@pytest.fixture(scope="module")
def trained(spark, sample_data, output_dir):
    return anomalies.train_anomaly_model(spark, sample_data, output_dir).toPandas()


@pytest.fixture(scope="module")
def held_out(spark, sample_data, output_dir, trained):
    return anomalies.score_anomaly_holdout(spark, sample_data, output_dir).toPandas()


def test_expected_path_lengths():
    assert expected_path_length(np.array([0, 1, 2, 256])) == pytest.approx(
        [0, 0, 1, 10.24477]
    )


def test_injected_outliers_score_lowest_and_threshold_flags_five_percent(days, model):
    scored = model.transform(days).orderBy("measure_date").toPandas()
    assert set(scored.nsmallest(STORMS, "anomaly_score").index) == set(range(STORMS))
    assert np.quantile(scored.anomaly_score, 0.05) == pytest.approx(0, abs=1e-9)
    assert scored.is_anomaly.mean() == model.train_anomaly_ratio == 0.05
    assert list(scored.prediction) == [
        -1 if score < 0 else 1 for score in scored.anomaly_score
    ]
    assert scored.anomaly_score[-50:].nunique() == 1


def test_each_tree_splits_on_at_most_four_non_constant_features(model):
    assert len(model.trees) == 200
    for feature, threshold in zip(model.trees.feature, model.trees.threshold):
        split_features = set(feature[np.isfinite(threshold)])
        assert len(split_features) <= 4 and 2 not in split_features


def test_forest_is_independent_of_partitioning(days, model):
    refitted = IsolationForest().fit(
        days.repartition(5, FEATURES[0]), FEATURES, ["measure_date"]
    )
    assert (
        refitted.trees.to_arrow() == model.trees.to_arrow()
        and refitted.threshold == model.threshold
    )


def test_null_feature_yields_null_prediction_and_missing_column_raises(days, model):
    null_row = model.transform(days.limit(1).withColumn(FEATURES[0], lit(None))).first()
    assert (null_row.anomaly_score, null_row.prediction, null_row.is_anomaly) == (
        None,
        None,
        None,
    )
    with pytest.raises(ValueError, match=FEATURES[1]):
        model.transform(days.drop(FEATURES[1]))


def test_identical_days_are_all_normal(days):
    constant_df = days.limit(40).withColumns(dict.fromkeys(FEATURES, lit(1.0)))
    forest = IsolationForest().fit(constant_df, FEATURES, ["measure_date"])
    assert (
        forest.train_anomaly_ratio == 0
        and forest.transform(constant_df).where("is_anomaly").isEmpty()
    )


def test_national_scores_correlate_with_reference_forest(
    sample_data, trained, held_out
):
    expected = run_sql(sample_data, TRAINING_DAYS).to_pandas()
    for scored, split in [(trained, "train"), (held_out, "test")]:
        assert sorted(scored.measure_date) == sorted(
            expected.measure_date[expected.split == split]
        )
        assert correlation_with_reference(scored, trained) >= 0.97
    assert abs((trained.prediction == -1).sum() - 0.05 * len(trained)) <= 1


def test_anomaly_reports_match_holdout_scores(spark, sample_data, output_dir, held_out):
    flagged = held_out[held_out.is_anomaly].sort_values("anomaly_score")
    top = anomalies.top_anomalies(spark, sample_data).orderBy("anomaly_rank").toPandas()
    assert list(top.measure_date) == list(flagged.measure_date[:10])

    drop_rates = held_out.call_drop_rate
    assert list(
        anomalies.anomaly_profile(spark, sample_data, output_dir).first()
    ) == pytest.approx(
        [
            *(
                len(held_out),
                drop_rates.mean(),
                len(flagged),
                held_out.is_anomaly.mean(),
            ),
            *(flagged.call_drop_rate.mean(), flagged.call_drop_rate.max()),
            drop_rates[~held_out.is_anomaly].mean(),
        ]
    )

    patterns = anomalies.anomaly_weather_patterns(
        spark, sample_data, output_dir
    ).toPandas()
    is_windy = held_out.wind_speed_kmh > 20
    is_rainy = held_out.precipitation_mm >= 10
    pattern_names = dict(enumerate(["neither", "wind", "rain", "wind_and_rain"]))
    daily_patterns = (is_windy + 2 * is_rainy).map(pattern_names)
    expected = held_out.groupby(daily_patterns).is_anomaly.agg(["size", "sum"])
    actual = patterns[patterns.day_count > 0].set_index("pattern").sort_index()
    assert expected["size"]["wind"] != expected["size"]["rain"]
    assert actual.day_count.to_dict() == expected["size"].to_dict()
    assert actual.anomaly_days.to_dict() == expected["sum"].to_dict()


def test_feature_attributions_match_median_substitution(
    spark, sample_data, output_dir, held_out
):
    attributions = anomalies.explain_anomaly_scores(
        spark, sample_data, output_dir
    ).toPandas()
    model = ModelRegistry(spark, f"{output_dir}/models").load("nq_anomaly").model
    train = run_sql(sample_data, f"{TRAINING_DAYS} WHERE split = 'train'").to_pandas()
    assert len(attributions) == 6 * len(held_out) and attributions.notna().all(
        axis=None
    )
    for name in FEATURES:
        actual = (
            attributions[attributions.feature == name]
            .set_index("measure_date")
            .loc[held_out.measure_date]
        )
        substituted = (
            held_out[FEATURES].assign(**{name: train[name].median()}).to_numpy()
        )
        ecdf = [
            (train[name].round(9) <= value).mean() for value in held_out[name].round(9)
        ]
        assert list(actual.anomaly_score) == list(held_out.anomaly_score)
        assert list(actual.feature_value) == list(held_out[name])
        assert list(actual.train_share) == pytest.approx(ecdf)
        assert np.allclose(
            actual.score_gain, model.decision(substituted) - actual.anomaly_score
        )
    ranked = attributions.sort_values("cause_rank").groupby("measure_date")
    assert ranked.score_gain.is_monotonic_decreasing.all()


def assert_matches_complete_area_days(scored, data_dir):
    avg_exprs = ", ".join(f"avg({name}) AS {name}" for name in FEATURES)
    query = f"""
        WITH {WEATHER} SELECT area_id, measure_date, {avg_exprs}
        FROM network_quality JOIN day_weather USING (measure_date) GROUP BY 1, 2
    """
    key_cols = ["area_id", "measure_date"]
    expected = (
        run_sql(data_dir, query).to_pandas().dropna().set_index(key_cols).sort_index()
    )
    actual = scored.set_index(key_cols).sort_index()
    assert actual.index.equals(expected.index) and np.allclose(
        actual[FEATURES], expected
    )
    assert list(scored.split == "train") == list(scored.measure_date < date(2025, 1, 1))


@pytest.mark.parametrize("as_of", [date(2026, 2, 24), date(2025, 9, 20)])
def test_recent_scores_match_holdout_and_sql(
    spark, sample_data, output_dir, held_out, as_of
):
    window_sql = (
        f"FROM ({DAILY_KPIS}) WHERE DATE '{as_of}' - measure_date BETWEEN 0 AND 30"
    )
    expected = run_sql(
        sample_data, f"{window_sql} ORDER BY measure_date DESC"
    ).to_pandas()
    recent = anomalies.recent_anomalies(
        spark, sample_data, output_dir, as_of
    ).toPandas()
    assert list(recent.measure_date) == list(
        expected.dropna(subset=FEATURES).measure_date
    )
    joined = recent.merge(held_out, on="measure_date")
    assert list(joined.anomaly_score_x) == list(joined.anomaly_score_y)

    labelled = anomalies.recent_anomalies_sql(
        spark, sample_data, output_dir, as_of
    ).toPandas()
    assert list(labelled.measure_date) == list(expected.measure_date)
    assert list(labelled.dropna(subset="prediction").measure_date) == list(
        recent.measure_date
    )
    anomaly_dates = set(recent.measure_date[recent.is_anomaly])
    labels = [
        "異常" if day in anomaly_dates else "正常" for day in labelled.measure_date
    ]
    assert list(labelled.anomaly_label) == labels


def test_global_forest_scores_all_area_days(spark, sample_data, output_dir):
    scored = anomalies.area_anomaly_scores(spark, sample_data, output_dir).toPandas()
    train = scored[scored.split == "train"]
    assert_matches_complete_area_days(scored, sample_data)
    assert scored.notna().all(axis=None)
    assert correlation_with_reference(scored, train) >= 0.97
    metrics = ModelRegistry(spark, f"{output_dir}/models").load("area_anomaly").metrics
    for anomaly_ratio in (train.is_anomaly.mean(), metrics["train_anomaly_ratio"]):
        assert anomaly_ratio == pytest.approx(0.05, abs=2e-4)


def test_each_area_is_scored_by_its_own_model(spark, sample_data):
    scored = anomalies.per_area_anomaly_models(spark, sample_data).toPandas()
    assert_matches_complete_area_days(scored, sample_data)
    scored_areas = []
    for _, area_rows in scored.groupby("area_id"):
        train = area_rows[area_rows.split == "train"]
        assert (
            set(area_rows.anomaly_score.isna())
            == set(area_rows.is_anomaly.isna())
            == {len(train) < 30}
        )
        if len(train) >= 30:
            assert abs(train.is_anomaly.sum() - 0.05 * len(train)) <= 1
            scored_areas.append((area_rows, train))
    scored_areas.sort(key=lambda pair: len(pair[1]))
    assert all(
        correlation_with_reference(*pair) >= 0.93
        for pair in [*scored_areas[:3], *scored_areas[-2:]]
    )


def test_series_are_scored_independently(days):
    series_df = days.withColumns(
        {"area": weekday("measure_date"), "is_train": lit(True)}
    )

    def score_target_area(df):
        scored = IsolationForest().score_each_series(
            df, FEATURES, ["area"], "is_train", 30
        )
        return scored.where("area = 3")

    assert_same_rows(
        score_target_area(series_df),
        score_target_area(series_df.where("area = 3").repartition(3)),
    )


@pytest.mark.parametrize(
    "job",
    [
        anomalies.train_anomaly_model,
        anomalies.recent_anomalies,
        anomalies.explain_anomaly_scores,
    ],
)
def test_returns_no_rows_without_training_data(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
