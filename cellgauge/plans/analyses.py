"""Jobs for recurring business analyses of network quality, traffic, load and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellgauge.operators import analyses
from cellgauge.operators.analyses import CAUTION, CONGESTED, WET_DAY_THRESHOLD_MM
from cellgauge.operators.current import get_current_profiles
from cellgauge.operators.kpis import TRAFFIC
from cellgauge.plans.inputs import Inputs
from cellgauge.settings import HOME_REGION
from cellgauge.sources.tables import cast_decimals
from cellgauge.text.labels import TOURIST

# "City centre", as it occurs in area names.
CITY_CENTRE = "都心"


def monthly_speed_trend(
    spark: SparkSession,
    data_dir: str,
    region: str = HOME_REGION,
    name_part: str = CITY_CENTRE,
    year: int = 2025,
) -> DataFrame:
    """Compute a region's monthly city-centre download speed and its correlation with temperature."""
    inputs = Inputs(spark, data_dir)
    area_filter = (col("region_name") == region) & col("area_name").contains(name_part)
    areas_df = inputs.areas().where(area_filter)
    return analyses.correlate_speed_with_temperature(
        inputs.reports(), inputs.weather(), areas_df, year
    )


def peak_traffic_month(
    spark: SparkSession, data_dir: str, areas: int = 10
) -> DataFrame:
    """Find the month with the most traffic and its top areas by traffic (ten by default)."""
    return analyses.find_peak_traffic_month(Inputs(spark, data_dir).reports(), areas)


def congested_area_history(
    spark: SparkSession, data_dir: str, status: str = CONGESTED
) -> DataFrame:
    """Return monthly traffic for areas with a given current equipment status (default: congested)."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals(
        analyses.compute_monthly_traffic_for_status(
            inputs.reports(), inputs.equipment(), status
        )
    )


def traffic_growth_topk(
    spark: SparkSession,
    data_dir: str,
    from_year: int = 2024,
    to_year: int = 2025,
    areas: int = 5,
) -> DataFrame:
    """Return the top areas by traffic growth between two years (five by default)."""
    return analyses.rank_areas_by_traffic_growth(
        Inputs(spark, data_dir).reports(), from_year, to_year, areas
    )


def rain_impact(
    spark: SparkSession, data_dir: str, wet_mm: float = WET_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compare network quality on wet and dry days."""
    inputs = Inputs(spark, data_dir)
    return analyses.compare_wet_and_dry_days(inputs.reports(), inputs.weather(), wet_mm)


def season_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare network quality in the typhoon season with the rest of the year."""
    return analyses.compare_seasons(Inputs(spark, data_dir).reports())


def areas_by_status(
    spark: SparkSession, data_dir: str, status: str = CAUTION
) -> DataFrame:
    """Rank areas with a given equipment status (default: caution) by descending load."""
    return cast_decimals(
        analyses.rank_areas_by_load(Inputs(spark, data_dir).equipment(), status)
    )


def area_type_trend(
    spark: SparkSession, data_dir: str, area_type: str = TOURIST
) -> DataFrame:
    """Compute monthly quality and traffic for an area type (default: tourist)."""
    inputs = Inputs(spark, data_dir)
    profiles_df = get_current_profiles(inputs.profiles(), ["area_type"])
    return analyses.compute_monthly_trend(
        inputs.reports(), profiles_df.where(col("area_type") == area_type)
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every weather measure with every national daily KPI."""
    inputs = Inputs(spark, data_dir)
    return analyses.compute_national_weather_correlations(
        inputs.reports(), inputs.weather()
    )


def area_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each area's daily KPIs with temperature, rain and wind."""
    inputs = Inputs(spark, data_dir)
    return analyses.compute_area_weather_correlations(
        inputs.reports(), inputs.weather()
    )


def area_kpi_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each area's weekly traffic cycle and shorter call-drop cycle by autocorrelation."""
    return analyses.compute_kpi_autocorrelations(
        Inputs(spark, data_dir).reports(), [TRAFFIC, "call_drop_rate"]
    )
