"""Common network analytics queries, implemented as DataFrame transformations."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    month,
    trunc,
    try_divide,
    when,
)

from cellgauge.functions.aggregates import SumCountAggregate, correlation
from cellgauge.functions.dates import in_year, year_and_month
from cellgauge.operators.correlation import ColumnPair, correlate
from cellgauge.operators.current import AREA_KEY, AREA_DAY_KEY
from cellgauge.operators.joins import join_by_day, filter_by_areas
from cellgauge.operators.kpis import (
    KPIS,
    MEAN_METRICS,
    KPI_ACCUMULATORS,
    TRAFFIC,
    compute_daily_means,
    metric_columns,
    roll_up,
    aggregate_kpis,
)
from cellgauge.operators.ranking import rank_all, get_top_n
from cellgauge.operators.series import DAYS_PER_WEEK, lag_by_days
from cellgauge.operators.weather import WEATHER_FEATURES, WEATHER_MEASURES, with_weather
from cellgauge.session import repartition_by_key

# Equipment statuses "caution" and "congested". These are source values, not derived from load.
CAUTION, CONGESTED = "注意", "逼迫"

WET_DAY_THRESHOLD_MM = 1.0
TYPHOON_MONTHS = (8, 9)


def aggregate_by_area_month(reports_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Compute partial KPI aggregates by area and month for the given areas."""
    return filter_by_areas(
        aggregate_kpis(reports_df, ["area_id", *year_and_month()]), areas_df
    )


def compute_monthly_trend(reports_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Compute monthly network metrics across the given areas."""
    group_cols = ["measure_year", "measure_month"]
    totals_df = roll_up(
        aggregate_by_area_month(reports_df, areas_df), group_cols, area_count=count("*")
    )
    return totals_df.select(*group_cols, "area_count", *metric_columns())


def compute_search_hit_metrics(
    reports_df: DataFrame, hits_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute monthly metrics across the areas matched by each search request.

    Each area is aggregated by month only once, regardless of how many requests match it.
    """
    group_cols = ["request_id", "measure_year", "measure_month"]
    matched_df = aggregate_by_area_month(reports_df, hits_df).join(
        hits_df.select("request_id", "area_id"), "area_id"
    )
    totals_df = roll_up(matched_df, group_cols, area_count=count("*"))
    return totals_df.select(
        *group_cols, "area_count", "report_count", *metric_columns(metrics)
    )


def correlate_speed_with_temperature(
    reports_df: DataFrame, weather_df: DataFrame, areas_df: DataFrame, year: int
) -> DataFrame:
    """Compute the areas' mean download speed and its daily correlation with temperature, by month."""
    speed_col = "avg_download_mbps"
    area_daily_df = filter_by_areas(
        aggregate_kpis(reports_df.where(in_year(year)), AREA_DAY_KEY, [speed_col]),
        areas_df,
    )
    year_weather_df = weather_df.where(in_year(year, "weather_date"))
    monthly_df = roll_up(
        with_weather(
            roll_up(area_daily_df, ["measure_date"], [speed_col]), year_weather_df
        ),
        [month("measure_date").alias("measure_month")],
        [speed_col],
        period_avg_temperature=avg("avg_temperature_c"),
        pairing=correlation(
            KPI_ACCUMULATORS[speed_col].mean(), col("avg_temperature_c")
        ),
    )
    [mean_speed] = metric_columns(["avg_download_speed"])
    return monthly_df.select(
        "measure_month", mean_speed, "period_avg_temperature", "pairing.*"
    )


def find_peak_traffic_month(reports_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the month with the highest traffic and return its top areas by traffic.

    The peak month is computed first, so only its reports are rescanned and shuffled by area.
    """
    traffic = KPI_ACCUMULATORS[TRAFFIC].total()
    traffic_df = reports_df.where(isnotnull(TRAFFIC))
    monthly_df = aggregate_kpis(
        traffic_df, [trunc("measure_date", "month").alias("start")], [TRAFFIC]
    )
    peak_row = (
        monthly_df.select("start", traffic.alias("total"))
        .orderBy(desc("total"), "start")
        .first()
    )
    start, month_total = peak_row or (date.max, 0.0)
    end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
    by_area_df = aggregate_kpis(
        traffic_df.where(col("measure_date").between(start, end)), AREA_KEY, [TRAFFIC]
    )
    totals_df = by_area_df.select("area_id", traffic.alias("area_traffic"))
    return get_top_n(
        totals_df, [desc("area_traffic"), "area_id"], top_n, "area_rank"
    ).select(
        lit(start.year).alias("measure_year"),
        lit(start.month).alias("measure_month"),
        lit(month_total).alias("month_traffic"),
        "area_rank",
        "area_id",
        "area_traffic",
        try_divide("area_traffic", lit(month_total)).alias("share"),
    )


def rank_areas_by_traffic_growth(
    reports_df: DataFrame, from_year: int, to_year: int, top_n: int = 5
) -> DataFrame:
    """Return the top areas by traffic growth in GB, among those with data in both years."""
    from_col = f"traffic_{from_year}"
    to_col = f"traffic_{to_year}"
    growth_col = "growth_gb"
    traffic = col(TRAFFIC)
    # Aggregate growth as a separate signed sum so that areas with equal growth tie exactly.
    traffic_exprs = {
        from_col: when(in_year(from_year), traffic),
        to_col: when(in_year(to_year), traffic),
        growth_col: when(in_year(to_year), traffic).otherwise(-traffic),
    }
    aggregates = [
        SumCountAggregate(name, KPI_ACCUMULATORS[TRAFFIC].places)
        for name in traffic_exprs
    ]
    totals_df = (
        reports_df.where(in_year(from_year) | in_year(to_year))
        .withColumns(traffic_exprs)
        .groupBy("area_id")
        .agg(*[expr for agg in aggregates for expr in agg.start()])
        .select("area_id", *[agg.total().alias(agg.column) for agg in aggregates])
        .dropna()
    )
    ranked_df = get_top_n(
        totals_df, [desc(growth_col), "area_id"], top_n, "growth_rank"
    )
    growth_pct = try_divide(100 * col(growth_col), from_col).alias("growth_pct")
    return ranked_df.select("growth_rank", *totals_df.columns, growth_pct)


def compute_monthly_traffic_for_status(
    reports_df: DataFrame, equipment_df: DataFrame, status: str
) -> DataFrame:
    """Compute monthly traffic for areas with ``status``; those without reports get one null-month row."""
    areas_df = equipment_df.where(col("equipment_status") == status)
    return areas_df.join(
        aggregate_by_area_month(reports_df, areas_df), "area_id", "left"
    ).select(
        "area_id",
        "area_name",
        "current_load_pct",
        "measure_year",
        "measure_month",
        coalesce("report_count", lit(0)).alias("report_count"),
        *metric_columns(["total_traffic", "avg_daily_traffic"]),
    )


def rank_areas_by_load(equipment_df: DataFrame, status: str) -> DataFrame:
    """Rank all areas with the given equipment status by load, highest first."""
    areas_df = equipment_df.where(col("equipment_status") == status).select(
        "area_id",
        "area_name",
        "region_name",
        "snapshot_date",
        "base_station_count",
        "max_capacity_gbps",
        "current_load_pct",
    )
    return rank_all(
        areas_df, [desc_nulls_last("current_load_pct"), "area_id"], "load_rank"
    )


def compare_wet_and_dry_days(
    reports_df: DataFrame,
    weather_df: DataFrame,
    threshold_mm: float = WET_DAY_THRESHOLD_MM,
) -> DataFrame:
    """Compute KPI means for wet days, dry days and days with no precipitation data."""
    precipitation = col("precipitation_mm")
    rain_class = (
        when(precipitation >= threshold_mm, "wet")
        .when(precipitation < threshold_mm, "dry")
        .otherwise("unknown")
    )
    daily_df = with_weather(aggregate_kpis(reports_df, ["measure_date"]), weather_df)
    return _aggregate_by_day_category(daily_df, rain_class, "rain_class")


def compare_seasons(
    reports_df: DataFrame, months: Sequence[int] = TYPHOON_MONTHS
) -> DataFrame:
    """Compute KPI means for typhoon months versus other months, across all years."""
    season = when(month("measure_date").isin(*months), "typhoon").otherwise("other")
    return _aggregate_by_day_category(
        aggregate_kpis(reports_df, ["measure_date"]), season, "season"
    )


def _aggregate_by_day_category(
    daily_df: DataFrame, category: Column, output_col: str
) -> DataFrame:
    totals_df = roll_up(daily_df, [category.alias(output_col)], day_count=count("*"))
    return totals_df.select(
        output_col, "day_count", "report_count", *metric_columns(MEAN_METRICS)
    )


def compute_national_weather_correlations(
    reports_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Correlate each weather measure with each national daily KPI."""
    daily_weather_df = weather_df.withColumnRenamed("weather_date", "measure_date")
    return correlate(
        join_by_day(compute_daily_means(reports_df, KPIS), daily_weather_df),
        _build_weather_kpi_pairs(WEATHER_MEASURES),
    )


def compute_area_weather_correlations(
    reports_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Correlate temperature, precipitation and wind speed with each daily KPI, per area."""
    daily_df = repartition_by_key(
        compute_daily_means(reports_df, KPIS, AREA_KEY),
        *AREA_KEY,
        size=reports_df.count(),
    )
    return correlate(
        with_weather(daily_df, weather_df),
        _build_weather_kpi_pairs(WEATHER_FEATURES),
        AREA_KEY,
    )


def _build_weather_kpi_pairs(measures: Iterable[str]) -> list[ColumnPair]:
    return [
        ColumnPair(measure, kpi, {"weather_measure": measure, "kpi": kpi})
        for measure in measures
        for kpi in KPIS
    ]


def compute_kpi_autocorrelations(
    reports_df: DataFrame, kpis: Sequence[str], max_lag: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute per-area autocorrelations of daily KPIs at lags of 1 to ``max_lag`` days."""
    pairs = [
        ColumnPair(
            kpi, f"{kpi}_{lag_days}_days_back", {"kpi": kpi, "lag_days": lag_days}
        )
        for kpi in kpis
        for lag_days in range(1, max_lag + 1)
    ]
    lag_cols = {
        pair.right: lag_by_days(pair.left, pair.labels["lag_days"], AREA_KEY)
        for pair in pairs
    }
    daily_df = repartition_by_key(
        compute_daily_means(reports_df, kpis, AREA_KEY),
        *AREA_KEY,
        size=reports_df.count(),
    )
    return correlate(daily_df.withColumns(lag_cols), pairs, AREA_KEY)
