"""Data quality and profiling jobs for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from cellgauge.functions.dates import year_and_month
from cellgauge.operators.audit import (
    count_rows_by_key,
    check_orphan_keys,
    check_duplicate_keys,
)
from cellgauge.operators.combine import stack
from cellgauge.operators.current import AREA_KEY, AREA_DAY_KEY
from cellgauge.operators.kpis import KPIS
from cellgauge.operators.series import find_date_gaps
from cellgauge.plans.inputs import Inputs
from cellgauge.sources.tables import cast_decimals

# A theta sketch of 2**14 hashes is exact up to that many areas, with about 0.8% error above that.
AREA_SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A KLL sketch is exact up to this many values, with about 0.15% rank error above that.
QUANTILE_SKETCH_SIZE = 2000


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and orphan reports with no matching area, equipment or weather."""
    inputs = Inputs(spark, data_dir)
    report_counts = count_rows_by_key(inputs.reports(), AREA_DAY_KEY)
    areas = inputs.areas()
    snapshots = inputs.snapshots()
    weather = inputs.weather()
    return stack(
        [
            check_duplicate_keys(
                "area_master_repeated", count_rows_by_key(areas, AREA_KEY)
            ),
            check_duplicate_keys(
                "equipment_repeated", count_rows_by_key(snapshots, AREA_KEY)
            ),
            check_duplicate_keys("network_repeated", report_counts),
            check_orphan_keys(
                "network_without_area", report_counts, "area_id", areas, "area_id"
            ),
            check_orphan_keys(
                "network_without_equipment",
                report_counts,
                "area_id",
                snapshots,
                "area_id",
            ),
            check_orphan_keys(
                "network_without_weather",
                report_counts,
                "measure_date",
                weather,
                "weather_date",
            ),
        ]
    )


def area_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each area's reports. Gaps misalign row-based lag features."""
    return find_date_gaps(
        Inputs(spark, data_dir).reports().select(*AREA_DAY_KEY).distinct(), AREA_KEY
    )


def reporting_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting areas per region and month.

    Only sketches of bounded size are shuffled. A theta sketch keeps the lowest hashes, so
    duplicates and row order do not affect its estimate.
    """
    area_sketch = theta_sketch_agg(xxhash64("area_id"), AREA_SKETCH_BITS)
    by_region_month = (
        Inputs(spark, data_dir).reports().groupBy("region_name", *year_and_month())
    )
    return by_region_month.agg(
        count("*").alias("report_count"),
        theta_sketch_estimate(area_sketch).alias("area_count"),
    )


def kpi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each KPI per region in a single pass."""
    summaries = [
        struct(
            lit(kpi).alias("kpi"),
            count(kpi).alias("value_count"),
            kll_sketch_agg_double(kpi, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for kpi in KPIS
    ]
    reports = cast_decimals(Inputs(spark, data_dir).reports())
    region_summaries = reports.groupBy("region_name").agg(
        array(*summaries).alias("summaries")
    )
    sketch = when(col("value_count") > 0, col("sketch"))
    quantiles = [
        kll_sketch_get_quantile_double(sketch, lit(probability)).alias(name)
        for name, probability in QUANTILES.items()
    ]
    kpi_summaries = region_summaries.select("region_name", inline("summaries"))
    return kpi_summaries.select("region_name", "kpi", "value_count", *quantiles)
