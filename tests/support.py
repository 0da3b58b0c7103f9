"""Helpers for building small test tables and comparing results."""

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellgauge.sources import schemas

TABLES = [
    table for table in vars(schemas).values() if isinstance(table, schemas.TableSpec)
]


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows using the table's schema; missing columns are null."""
    schema = to_arrow_schema(table.schema)
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}

    def coerce(name, value):
        return (
            Decimal(str(value)) if name in decimal_cols and value is not None else value
        )

    return pa.Table.from_pylist(
        [{k: coerce(k, v) for k, v in row.items()} for row in rows], schema
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def make_report(area_id, day, traffic=None, late_days=1, **values):
    """Build a quality report row; ``day`` is a date or an offset in days from 2026-01-01."""
    day = day if isinstance(day, date) else date(2026, 1, 1) + timedelta(days=day)
    return {
        "area_id": area_id,
        "measure_date": day,
        "total_traffic_gb": traffic,
        "received_at": datetime.combine(day + timedelta(days=late_days), time(6)),
        **values,
    }


def make_revision(revision_id, area_id, description=None, **values):
    return {
        "revision_id": revision_id,
        "area_id": area_id,
        "area_description": description,
        "created_at": datetime(2025, 1, 1),
        "is_deleted": False,
        **values,
    }


def make_request(request_id, query_text=None, **values):
    request = {
        "request_id": request_id,
        "asked_at": datetime(2026, 2, 1),
        "query_text": query_text,
    }
    return {**request, **values}


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables match in columns, types and rows, in any row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, got, wanted)), f"{got} differs from {wanted}"


def get_physical_plan(df):
    """Return the formatted physical plan, with pushed filters and read schema untruncated."""
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sorted_rows(table):
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def _sort_key(row):
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
