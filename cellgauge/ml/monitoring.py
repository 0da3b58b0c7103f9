"""Model monitoring: drift over time, agreement between models, and parity across scoring paths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sqrt,
    when,
)

from cellgauge.functions.aggregates import error_metrics
from cellgauge.functions.dates import TEST, TRAIN, in_trailing_days
from cellgauge.ml.anomaly import anomaly_aggregates
from cellgauge.ml.registry import ModelVersion
from cellgauge.ml.trees import OUTPUT_FIELD, TreeModel
from cellgauge.operators.combine import combine_by_group
from cellgauge.settings import RECENT_DAYS

RECENT = "recent"
PARITY_TOLERANCE = 1e-6


def drift_report(
    scored_df: DataFrame, forecasts_df: DataFrame, as_of: date
) -> DataFrame:
    """Report the anomaly rate and traffic forecast error for the train, test and recent periods.

    Recent days also count towards their own split. Periods with no data still get a row.
    """
    is_recent = in_trailing_days(as_of, RECENT_DAYS)
    row_periods = explode(array_compact(array("split", when(is_recent, RECENT))))
    all_periods = explode(lit([TRAIN, TEST, RECENT])).alias("period")
    anomalies_df = (
        scored_df.withColumn("period", row_periods)
        .groupBy("period")
        .agg(count("*").alias("scored_days"), *anomaly_aggregates())
    )
    errors_df = (
        forecasts_df.withColumn("period", row_periods)
        .groupBy("period")
        .agg(
            count("*").alias("forecast_days"),
            avg("actual_gb").alias("mean_actual_gb"),
            *error_metrics(col("error_gb")),
        )
    )
    report_df = combine_by_group(
        [scored_df.sparkSession.range(1).select(all_periods), anomalies_df, errors_df],
        ["period"],
    )
    return report_df.fillna(0, ["scored_days", "anomaly_days", "forecast_days"])


def compare_errors_with_anomalies(
    forecasts_df: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Join national forecasts to anomaly flags and mark days whose error exceeds the RMSE.

    A large error suggests unusual conditions on an anomalous day, and a model issue otherwise.
    """
    joined_df = forecasts_df.join(
        scored_df.select("measure_date", "is_anomaly"), "measure_date"
    )
    error = col("error_gb")
    exceeds_rmse = error > sqrt(avg(error * error).over(Window.partitionBy()))
    return joined_df.withColumn("large_error", exceeds_rmse).select(
        "measure_date",
        "actual_gb",
        "precipitation_mm",
        "wind_speed_kmh",
        "error_gb",
        "large_error",
        "is_anomaly",
        count("*")
        .over(Window.partitionBy("large_error", "is_anomaly"))
        .alias("group_days"),
    )


def check_prediction_parity(
    df: DataFrame, model: TreeModel, version: ModelVersion
) -> DataFrame:
    """Compare daily predictions from the in-memory model, the stored model and SQL scoring.

    The stored model receives its features in reverse order, to verify it resolves them by name.
    """
    reordered_df = model.with_prediction(model.scorable(df), "fresh_output").select(
        "measure_date", "fresh_output", *reversed(model.features)
    )
    query = f"""
        SELECT :name AS model_name,
               measure_date,
               double(fresh_output) AS fresh_output,
               double({OUTPUT_FIELD}) AS stored_output,
               double({version.sql_call(df.sparkSession)}) AS sql_output
        FROM {{days}}
    """
    outputs_df = df.sparkSession.sql(
        query, {"name": version.name}, days=version.run(reordered_df)
    )
    return outputs_df.withColumn(
        "agrees", _outputs_match("stored_output") & _outputs_match("sql_output")
    )


def _outputs_match(output_col: str) -> Column:
    expected = col("fresh_output")
    is_close = F.abs(col(output_col) - expected) <= PARITY_TOLERANCE * F.abs(expected)
    return coalesce(is_close, lit(False))
