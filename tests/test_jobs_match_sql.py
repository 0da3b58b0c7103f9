"""Test that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from cellgauge.plans import (
    analyses,
    analyses_sql,
    areas,
    areas_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    metrics,
    metrics_sql,
    model_ops,
    profiling,
    profiling_sql,
    searching,
    searching_sql,
    updates,
    updates_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    loading.stage_manifest: loading_sql.STAGE_MANIFEST,
    loading.load_area_master: loading_sql.LOAD_AREA_MASTER,
    loading.load_network_quality: loading_sql.LOAD_NETWORK_QUALITY,
    loading.load_equipment_status: loading_sql.LOAD_EQUIPMENT_STATUS,
    loading.load_all_tables: loading_sql.LOAD_ALL_TABLES,
    loading.load_rejects: loading_sql.LOAD_REJECTS,
    loading.merge_quality_delivery: loading_sql.MERGE_QUALITY_DELIVERY,
    loading.merge_equipment_snapshot: loading_sql.MERGE_EQUIPMENT_SNAPSHOT,
    profiling.key_audit: profiling_sql.KEY_AUDIT,
    profiling.area_series_gaps: profiling_sql.AREA_SERIES_GAPS,
    areas.enrich_areas: areas_sql.ENRICH_AREAS,
    areas.area_type_distribution: areas_sql.AREA_TYPE_DISTRIBUTION,
    areas.area_prompts: areas_sql.AREA_PROMPTS,
    areas.classify_areas_by_model: areas_sql.CLASSIFY_AREAS_BY_MODEL,
    areas.describe_areas_by_model: areas_sql.DESCRIBE_AREAS_BY_MODEL,
    areas.region_profile: areas_sql.REGION_PROFILE,
    searching.build_search_index: searching_sql.BUILD_SEARCH_INDEX,
    searching.refresh_search_index: searching_sql.REFRESH_SEARCH_INDEX,
    searching.search_text_topk: searching_sql.SEARCH_TEXT_TOPK,
    searching.search_filtered: searching_sql.SEARCH_FILTERED,
    searching.search_enriched_areas: searching_sql.SEARCH_ENRICHED_AREAS,
    searching.search_then_metrics: searching_sql.SEARCH_THEN_METRICS,
    searching.search_vector_topk: searching_sql.SEARCH_VECTOR_TOPK,
    metrics.star_facts: metrics_sql.STAR_FACTS,
    metrics.network_metrics: metrics_sql.NETWORK_METRICS,
    metrics.equipment_metrics: metrics_sql.EQUIPMENT_METRICS,
    metrics.weather_metrics: metrics_sql.WEATHER_METRICS,
    metrics.metrics_by_related: metrics_sql.METRICS_BY_RELATED,
    metrics.metrics_mixed_grain: metrics_sql.METRICS_MIXED_GRAIN,
    metrics.metrics_filtered_by_facts: metrics_sql.METRICS_FILTERED_BY_FACTS,
    metrics.metrics_by_synonym: metrics_sql.METRICS_BY_SYNONYM,
    analyses.monthly_speed_trend: analyses_sql.MONTHLY_SPEED_TREND,
    analyses.peak_traffic_month: analyses_sql.PEAK_TRAFFIC_MONTH,
    analyses.congested_area_history: analyses_sql.CONGESTED_AREA_HISTORY,
    analyses.traffic_growth_topk: analyses_sql.TRAFFIC_GROWTH_TOPK,
    analyses.rain_impact: analyses_sql.RAIN_IMPACT,
    analyses.season_impact: analyses_sql.SEASON_IMPACT,
    analyses.areas_by_status: analyses_sql.AREAS_BY_STATUS,
    analyses.area_type_trend: analyses_sql.AREA_TYPE_TREND,
    analyses.weather_correlations: analyses_sql.WEATHER_CORRELATIONS,
    analyses.area_weather_correlations: analyses_sql.AREA_WEATHER_CORRELATIONS,
    analyses.area_kpi_cycles: analyses_sql.AREA_KPI_CYCLES,
    features.daily_weather: features_sql.DAILY_WEATHER,
    features.daily_kpis: features_sql.DAILY_KPIS,
    features.training_days: features_sql.TRAINING_DAYS,
    features.split_summary: features_sql.SPLIT_SUMMARY,
    features.traffic_features: features_sql.TRAFFIC_FEATURES,
    features.area_traffic_features: features_sql.AREA_TRAFFIC_FEATURES,
    features.recent_features: features_sql.RECENT_FEATURES,
    features.area_recent_features: features_sql.AREA_RECENT_FEATURES,
    features.area_traffic_windows: features_sql.AREA_TRAFFIC_WINDOWS,
    features.area_latest_days: features_sql.AREA_LATEST_DAYS,
    features.baseline_forecast_errors: features_sql.BASELINE_FORECAST_ERRORS,
    searching.search_vector_filtered: searching_sql.SEARCH_VECTOR_FILTERED,
    searching.refresh_vector_index: searching_sql.REFRESH_VECTOR_INDEX,
    updates.refresh_enriched_areas: updates_sql.REFRESH_ENRICHED_AREAS,
    model_ops.feature_drift: features_sql.FEATURE_DRIFT,
}

# These jobs broadcast only after a size check, so they also have a non-broadcast code path.
SIZE_CHECKED = (
    areas.classify_areas_by_model,
    searching.refresh_search_index,
    searching.search_then_metrics,
    metrics.star_facts,
    analyses.monthly_speed_trend,
    analyses.congested_area_history,
    analyses.area_type_trend,
)


@pytest.fixture(scope="module")
def results(spark, sample_data, awkward_data, empty_data):
    """Run every job on every dataset. The jobs are small, so several run concurrently."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    runs = product(STATEMENTS, (sample_data, awkward_data, empty_data))
    with ThreadPoolExecutor(6) as pool:
        return {args: pool.submit(run_job, *args) for args in runs}


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql(results, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        results[job, data_dir].result(), run_sql(data_dir, STATEMENTS[job])
    )


@pytest.mark.parametrize("job", SIZE_CHECKED)
def test_job_matches_sql_without_broadcasts(
    spark, awkward_data, without_broadcasts, job
):
    assert_same_rows(job(spark, awkward_data), run_sql(awkward_data, STATEMENTS[job]))
