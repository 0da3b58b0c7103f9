"""DuckDB SQL for the expected contents of a streaming sink table once all input is processed."""

from cellgauge.plans.inputs_sql import KPI_MEANS, TOTAL_TRAFFIC

REGIONAL_DAYS = f"""
SELECT region_name, measure_date, count(*) AS report_count,
    count(*) FILTER (received_at::DATE > measure_date + 1) AS late_count, {KPI_MEANS},
    {TOTAL_TRAFFIC}
FROM network_quality GROUP BY 1, 2
"""
