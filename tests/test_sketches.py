"""Accuracy tests for approximate distinct counts and quantiles."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellgauge.operators.kpis import KPIS
from cellgauge.plans import profiling
from tests.support import (
    assert_same_rows,
    make_report,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

EXACT_AREA_COUNTS_SQL = """
    SELECT region_name, year(measure_date)::INT AS measure_year,
        month(measure_date)::INT AS measure_month, count(*) AS report_count,
        count(DISTINCT area_id) AS area_count
    FROM network_quality GROUP BY ALL
"""


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_approx_distinct_count_is_exact_at_low_cardinality(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_df = profiling.reporting_areas_approx(spark, data_dir)
    assert_same_rows(counts_df, run_sql(data_dir, EXACT_AREA_COUNTS_SQL))


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    def estimate_area_count(num_copies):
        data_dir = write_tables(
            tmp_path / str(num_copies), {"network_quality": [make_report("A", 0)]}
        )
        reports_sql = f"""
            SELECT q.* REPLACE ((n % 200000)::VARCHAR AS area_id)
            FROM network_quality q, range({200_000 * num_copies}) r(n)
        """
        path = f"{data_dir}/network_quality.parquet"
        pq.write_table(
            run_sql(data_dir, reports_sql),
            path,
            row_group_size=50_000,
            compression=None,
        )
        return profiling.reporting_areas_approx(spark, data_dir).first().area_count

    assert (
        estimate_area_count(1)
        == estimate_area_count(4)
        == pytest.approx(200_000, rel=0.03)
    )


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_approx_quantiles_are_input_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    agg_sql = ", ".join(
        f"list({kpi}::DOUBLE) FILTER ({kpi} IS NOT NULL) AS {kpi}" for kpi in KPIS
    )
    kpi_values = run_sql(
        data_dir, f"SELECT region_name, {agg_sql} FROM network_quality GROUP BY 1"
    )
    regions = kpi_values["region_name"].to_pylist()
    estimates = profiling.kpi_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(regions) * len(KPIS)
    for row in estimates:
        values = np.array(kpi_values[row.kpi][regions.index(row.region_name)].values)
        assert row.value_count == len(values)
        for name, probability in profiling.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() - 0.005 <= probability
            assert (values <= row[name]).mean() + 0.005 >= probability


def test_all_null_kpi_has_null_quantiles(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"network_quality": [make_report("A", 0, 2.5)]})
    quantiles_df = profiling.kpi_quantiles_approx(spark, data_dir).drop(
        "region_name", "kpi"
    )
    assert collect_sorted_tuples(quantiles_df) == [(0, None, None, None)] * 6 + [
        (1, 2.5, 2.5, 2.5)
    ]
