"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cellgauge.plans import analyses, areas, features, metrics, profiling, searching
from cellgauge.session import checkpointed
from tests.support import get_physical_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", line))
        for line in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_both_scans_push_down_lookback_filter_and_prune_columns(spark, tiny_data):
    plan = get_physical_plan(features.recent_features(spark, tiny_data))
    assert "GreaterThanOrEqual(measure_date,2026-01-10)" in plan
    assert (
        "GreaterThanOrEqual(date_valid_std,2026-01-10)" in plan
        and "EqualTo(country,JP)" in plan
    )
    assert sorted(map(len, get_scanned_columns(plan))) == [2, 5]


def test_key_audit_scans_reports_once(spark, tiny_data):
    audit_df = profiling.key_audit(spark, tiny_data)
    audit_df.collect()
    executed_plan = (
        audit_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert len(re.findall(r"FileScan parquet \[measure_date", executed_plan)) == 1


@pytest.mark.parametrize(
    "job", [metrics.metrics_mixed_grain, metrics.metrics_filtered_by_facts]
)
def test_metrics_across_three_tables_share_one_scan(spark, tiny_data, monkeypatch, job):
    plans = []

    def spy_checkpointed(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr("cellgauge.metrics.view.checkpointed", spy_checkpointed)
    plans.append(get_physical_plan(job(spark, tiny_data)))
    assert [plan.count("network_quality.parquet") for plan in plans] == [1, 0]
    assert not re.search("SinglePartition|Python|Join", plans[0])


def test_region_profile_does_not_read_embeddings(spark, tiny_data):
    [columns] = get_scanned_columns(
        get_physical_plan(areas.region_profile(spark, tiny_data))
    )
    assert "embedding" not in columns


def test_all_traffic_windows_share_one_sort(spark, tiny_data):
    plan = get_physical_plan(features.area_traffic_windows(spark, tiny_data))
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("job", [features.area_latest_days, searching.search_text_topk])
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_data, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, tiny_data))
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.area_series_gaps,
        metrics.network_metrics,
        metrics.metrics_mixed_grain,
        metrics.star_facts,
        analyses.congested_area_history,
        analyses.area_weather_correlations,
        analyses.area_kpi_cycles,
        features.area_traffic_features,
        features.baseline_forecast_errors,
        searching.search_filtered,
    ],
)
def test_large_results_stay_distributed_and_in_the_jvm(
    spark, tiny_data, without_broadcasts, job
):
    plan = get_physical_plan(job(spark, tiny_data))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", plan
    )


def test_large_equipment_table_is_not_broadcast(spark, tiny_data, without_broadcasts):
    by_status_df = metrics.query_metrics(
        spark, tiny_data, ["total_traffic"], ["equipment_status"]
    )
    assert "Broadcast" not in get_physical_plan(by_status_df)
