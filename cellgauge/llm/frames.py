"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellgauge.llm.arrays import SLICE_BYTES, iter_slices
from cellgauge.operators.joins import broadcast_if_small
from cellgauge.session import materialize_as_parquet

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    func: Callable[..., Sequence[Any]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` takes one Arrow array per input column and returns one sequence per output column.
    It is called on slices holding about ``slice_bytes`` of the first input. Columns not in
    ``inputs`` never leave the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_bytes):
                results = zip(
                    func(*batch[row_slice].flatten()), arrow_fields, strict=True
                )
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic to block predicate pushdown, which would evaluate it again.
    udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    temp_column = unique_column_name(df, "results")
    df = df.withColumn(temp_column, udf(input_struct))
    return df.withColumns(
        {name: col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_texts_by_id(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the lexicographically greatest ``text``.

    The ids are checked first so that texts are shuffled only when there are duplicates.
    """
    texts = docs.where(col(id_column).isNotNull()).select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    if texts.groupBy("doc_id").count().where("count > 1").count() == 0:
        return texts
    return materialize_as_parquet(
        texts.groupBy("doc_id").agg(F.max("text").alias("text")), "distinct_ids"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return get(transform(array(value), lambda x: func(x)), 0)


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ``bounds`` less than ``value`` by binary search. ``bounds`` must be ascending."""
    bounds_array = from_json(
        lit(str([int(bound) for bound in bounds])), "array<bigint>"
    )
    steps = array(
        *[lit(1 << n) for n in reversed(range(len(bounds).bit_length() or 1))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def with_running_total(
    df: DataFrame,
    output_column: str,
    amount: Column,
    group_key: str,
    bucket_key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add a per-group running total of ``amount`` that excludes the current row.

    Rows are ordered by ``bucket_key`` and then ``order_by``. One window sums within each bucket
    and another sums the bucket totals, so no task holds a whole group, however large it is.
    """
    preceding = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(group_key).orderBy(bucket_key).rowsBetween(*preceding)
    )
    bucket_window = (
        Window.partitionBy(group_key, bucket_key)
        .orderBy(*order_by)
        .rowsBetween(*preceding)
    )
    totals = df.groupBy(group_key, bucket_key).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        group_key, bucket_key, F.sum("total").over(group_window).alias("stripe_start")
    )
    return (
        df.join(
            broadcast_if_small(materialize_as_parquet(offsets, "stripe_starts")),
            [group_key, bucket_key],
        )
        .withColumn(
            output_column,
            zeroifnull("stripe_start") + zeroifnull(F.sum(amount).over(bucket_window)),
        )
        .drop("stripe_start")
    )
