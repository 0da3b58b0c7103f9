"""Jobs that build the daily tables and the time-series features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.ml.area_traffic import seasonal_naive_errors
from cellgauge.operators import features
from cellgauge.operators.current import AREA_KEY, AREA_DAY_KEY
from cellgauge.operators.kpis import TRAFFIC, compute_daily_means
from cellgauge.operators.series import get_latest_rows, moving_average
from cellgauge.operators.weather import roll_up_weather
from cellgauge.plans.inputs import Inputs
from cellgauge.session import output_path
from cellgauge.settings import COUNTRY, LOOKBACK_DAYS, RECENT_DAYS, REPORTING_DATE
from cellgauge.sources.tables import StoredTable, cast_decimals


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Aggregate a country's station weather to one row per day in metric units and save it."""
    weather = roll_up_weather(Inputs(spark, data_dir).stations(), country)
    table = StoredTable(spark, output_path(spark, output_dir, "daily_weather"))
    return cast_decimals(table.replace(weather).read())


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily means of the quality KPIs, joined with daily weather."""
    return Inputs(spark, data_dir).days()


def training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop national daily rows with missing values and split the rest into train/test by date."""
    return features.split_complete_days(daily_kpis(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's size, date range and number of days dropped for missing values."""
    return features.summarize_splits(daily_kpis(spark, data_dir))


def traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, moving-average, calendar and weather training features for national traffic."""
    return features.build_training_features(training_days(spark, data_dir))


def area_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic training features per area."""
    return features.build_training_features(
        Inputs(spark, data_dir).days([TRAFFIC], AREA_KEY).dropna(), AREA_KEY
    )


def recent_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build national scoring features for the last 30 days from a 45-day lookback window."""
    daily_df = Inputs(spark, data_dir).recent_days(as_of, LOOKBACK_DAYS, [TRAFFIC])
    return features.build_scoring_features(daily_df, as_of)


def area_recent_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build per-area scoring features for the last 30 days from a 45-day lookback window."""
    daily_df = Inputs(spark, data_dir).recent_days(
        as_of, LOOKBACK_DAYS, [TRAFFIC], AREA_KEY
    )
    return features.build_scoring_features(daily_df, as_of, AREA_KEY)


def area_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and three seven-row moving averages over each area's full traffic history."""
    window_columns = {
        **features.traffic_history_columns(AREA_KEY),
        "traffic_ma_7_full": moving_average(TRAFFIC, by=AREA_KEY, full=True),
        features.PRIOR_WEEKLY_MOVING_AVG: moving_average(
            TRAFFIC, by=AREA_KEY, include_current=False
        ),
    }
    return (
        _compute_daily_area_traffic(spark, data_dir)
        .drop("report_count")
        .withColumns(window_columns)
    )


def area_latest_days(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS
) -> DataFrame:
    """Return each area's latest ``days`` daily rows with non-null traffic, regardless of age."""
    latest_df = get_latest_rows(
        _compute_daily_area_traffic(spark, data_dir).dropna(), days, AREA_KEY
    )
    return latest_df.select(*AREA_DAY_KEY, "recency", "report_count", TRAFFIC)


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-area errors for the seasonal naive baseline, which predicts last week's value."""
    return seasonal_naive_errors(_compute_daily_area_traffic(spark, data_dir).dropna())


def _compute_daily_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_means(Inputs(spark, data_dir).reports(), [TRAFFIC], AREA_KEY)
