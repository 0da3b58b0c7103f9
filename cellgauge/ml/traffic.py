"""Training and evaluation of the national daily traffic model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    struct,
    when,
)

from cellgauge.functions.aggregates import error_metrics, root_mean_squared_error
from cellgauge.functions.dates import TEST, TRAIN, in_year
from cellgauge.ml.boosting import BoostedModel, BoostSettings, fit_boosted
from cellgauge.ml.registry import FIRST_VERSION, Metrics, ModelRegistry, ModelVersion
from cellgauge.operators.combine import stack
from cellgauge.operators.features import TRAFFIC_FEATURES, filter_by_split
from cellgauge.operators.kpis import TRAFFIC
from cellgauge.operators.ranking import get_top_n

TRAFFIC_MODEL = "nq_traffic"
DEFAULT_BOOST_SETTINGS = BoostSettings()

# Hyperparameter combinations for the grid search.
PARAM_GRID = tuple(
    replace(
        DEFAULT_BOOST_SETTINGS,
        trees=num_trees,
        depth=depth,
        learning_rate=learning_rate,
    )
    for num_trees, depth, learning_rate in product((100, 300), (3, 6), (0.05, 0.1))
)


def fit_traffic(
    rows: DataFrame,
    features: Sequence[str] = TRAFFIC_FEATURES,
    settings: BoostSettings = DEFAULT_BOOST_SETTINGS,
) -> BoostedModel:
    """Fit boosted trees on the train split of a traffic feature table."""
    [model] = fit_boosted(filter_by_split(rows, TRAIN), features, TRAFFIC, [settings])
    return model


def train_traffic(rows: DataFrame, registry: ModelRegistry) -> BoostedModel:
    """Fit the traffic model and register it with its test metrics, replacing existing versions."""
    model = fit_traffic(rows)
    comment = (
        "Boosted trees for daily traffic from its history, the calendar and the weather"
    )
    registry.replace(
        TRAFFIC_MODEL, FIRST_VERSION, model, comment, evaluate_holdout(model, rows)
    )
    return model


def evaluate_holdout(model: BoostedModel, rows: DataFrame) -> Metrics:
    """Compute ``MAE`` and ``RMSE`` on the test split."""
    return compute_error_metrics(with_forecast(model, filter_by_split(rows, TEST)))


def compute_error_metrics(forecasts_df: DataFrame) -> Metrics:
    """Compute ``MAE`` and ``RMSE`` from the ``error_gb`` column."""
    metrics_df = forecasts_df.agg(*error_metrics(col("error_gb")))
    return {name.upper(): value for name, value in metrics_df.first().asDict().items()}


def with_forecast(model: BoostedModel, rows: DataFrame) -> DataFrame:
    """Add ``actual_gb``, ``predicted_gb`` and their absolute difference ``error_gb``."""
    scored_df = model.with_prediction(
        rows.withColumn("actual_gb", col(TRAFFIC)), "predicted_gb"
    )
    return scored_df.withColumn(
        "error_gb", F.abs(col("predicted_gb") - col("actual_gb"))
    )


def build_forecast_report(model: BoostedModel, daily_df: DataFrame) -> DataFrame:
    """Return actual and predicted national traffic, with overall ``mae`` and ``rmse`` on each row."""
    error = col("error_gb")
    global_window = Window.partitionBy()
    return with_forecast(model, model.scorable(daily_df)).select(
        "measure_date",
        "actual_gb",
        "predicted_gb",
        "error_gb",
        avg(error).over(global_window).alias("mae"),
        sqrt(avg(error * error).over(global_window)).alias("rmse"),
    )


def build_rounded_report(model: BoostedModel, daily_df: DataFrame) -> DataFrame:
    """Return the forecast report in date order, rounded half-even to two decimals, without RMSE."""
    numeric_cols = ("actual_gb", "predicted_gb", "error_gb", "mae")
    rounded_cols = [bround(name, 2).alias(name) for name in numeric_cols]
    return (
        build_forecast_report(model, daily_df)
        .select("measure_date", *rounded_cols)
        .orderBy("measure_date")
    )


def forecast_in_sql(daily_df: DataFrame, model_version: ModelVersion) -> DataFrame:
    """Predict daily traffic with a registered model's SQL UDF, ordered by date descending."""
    query = f"""
        SELECT measure_date,
               {TRAFFIC} AS actual_gb,
               {model_version.sql_call(daily_df.sparkSession)} AS predicted_gb,
               abs(actual_gb - predicted_gb) AS error_gb
        FROM {{days}}
        ORDER BY measure_date DESC
    """
    return daily_df.sparkSession.sql(query, days=daily_df)


def compute_loss_by_round(model: BoostedModel, rows: DataFrame) -> DataFrame:
    """Compute train and test RMSE after each boosting round in a single pass."""
    # Add an all-null row, in neither split, so every round appears even when the input is empty.
    padded_df = stack(
        [model.with_staged_predictions(rows), rows.sparkSession.range(1).select()]
    )
    null_predictions = array_repeat(
        lit(None).cast("double"), len(model.trees) or DEFAULT_BOOST_SETTINGS.trees
    )
    stages = posexplode(coalesce("predictions", null_predictions)).alias(
        "position", "predicted_gb"
    )
    error = col("predicted_gb") - col(TRAFFIC)
    split_filters = {split: col("split") == split for split in (TRAIN, TEST)}
    day_counts = [
        count_if(in_split).alias(f"{split}_days")
        for split, in_split in split_filters.items()
    ]
    losses = [
        root_mean_squared_error(when(in_split, error)).alias(f"{split}_rmse")
        for split, in_split in split_filters.items()
    ]
    staged_df = padded_df.select("split", TRAFFIC, stages)
    return staged_df.groupBy((col("position") + 1).alias("round_no")).agg(
        *day_counts, *losses
    )


def rank_feature_importance(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Rank features by their share of the model's total split gain, highest first."""
    importance_map = map_from_arrays(
        lit(list(model.features)), lit(list(model.importances))
    )
    importance_df = spark.range(1).select(
        explode(importance_map).alias("feature", "importance")
    )
    order_by = [desc("importance"), "feature"]
    return get_top_n(importance_df, order_by, len(model.features), "importance_rank")


def run_grid_search(
    rows: DataFrame,
    validation_year: int,
    param_grid: Sequence[BoostSettings] = PARAM_GRID,
) -> DataFrame:
    """Fit each candidate on data before ``validation_year`` and evaluate on that year in one pass.

    ``is_best`` marks the lowest RMSE. Ties prefer lower tree count, depth, then learning rate.
    """
    is_train = col("measure_date") < date(validation_year, 1, 1)
    is_validation = in_year(validation_year)
    models = fit_boosted(rows.where(is_train), TRAFFIC_FEATURES, TRAFFIC, param_grid)
    scored_df = rows.where(is_train | is_validation)
    result_structs = []
    for index, (settings, model) in enumerate(zip(param_grid, models)):
        scored_df = model.with_prediction(scored_df, f"candidate_{index}")
        error = when(is_validation, col(f"candidate_{index}") - col(TRAFFIC))
        result_structs.append(
            struct(
                lit(settings.trees).alias("tree_count"),
                lit(settings.depth).alias("max_depth"),
                lit(float(settings.learning_rate)).alias("learning_rate"),
                count_if(is_train).alias("fit_days"),
                count_if(is_validation).alias("validation_days"),
                *error_metrics(error),
            )
        )
    results_df = scored_df.agg(array(*result_structs).alias("results")).select(
        inline("results")
    )
    order_by = [asc_nulls_last("rmse"), "tree_count", "max_depth", "learning_rate"]
    ranked_df = get_top_n(results_df, order_by, len(param_grid), "place")
    return ranked_df.withColumn("is_best", col("place") == 1).drop("place")
