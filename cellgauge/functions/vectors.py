"""Column expressions for embeddings stored as arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has the expected length, has only finite values and is not all zeros."""
    min_val = array_min(vector)
    max_val = array_max(vector)
    # Spark sorts NaN above infinity, and array_contains returns null if there is no match and the
    # array contains a null.
    is_finite = ~array_contains(vector, float("-inf")) & (max_val < float("inf"))
    is_valid = (
        (size(vector) == dimensions) & is_finite & ((min_val != 0) | (max_val != 0))
    )
    return coalesce(is_valid, lit(False))
