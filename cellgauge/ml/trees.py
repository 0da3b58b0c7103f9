"""Additive binary tree ensembles shared by both model types, scored in Arrow batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

# One row per tree, used for both task output and storage.
TREE_SCHEMA = (
    "tree int, feature array<smallint>, threshold array<double>, leaf array<double>"
)

# Name of the prediction field returned by the SQL UDF and ``ModelVersion.run``.
OUTPUT_FIELD = "output_feature_0"

# Trees are stored with every level filled, so each extra level doubles their size.
MAX_DEPTH = 14

# Number of (row, tree) pairs traversed per batch, chosen to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth, stored as arrays with one row per tree.

    ``feature`` and ``threshold`` list the internal nodes in level order. A sample goes right if its
    value exceeds the threshold, so nodes without a split have an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> Trees:
        """Allocate trees with no splits, which route every sample to the first leaf."""
        if depth > MAX_DEPTH:
            raise ValueError(f"Trees can be at most {MAX_DEPTH} deep")
        internal_shape = (num_trees, 2**depth - 1)
        return cls(
            np.zeros(internal_shape, np.int16),
            np.full(internal_shape, np.inf),
            np.zeros((num_trees, 2**depth)),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Trees:
        """Load trees from an Arrow table with ``TREE_SCHEMA``, ordered by tree ID."""
        if not table.num_rows:
            return cls.unsplit(0, 0)
        sorted_table = table.sort_by("tree")
        flat_arrays = [
            sorted_table[field.name].combine_chunks().flatten() for field in fields(cls)
        ]
        return cls(
            *[np.array(values).reshape(table.num_rows, -1) for values in flat_arrays]
        )

    def to_arrow(self, tree_ids: Sequence[int] | None = None) -> pa.Table:
        """Convert the trees to an Arrow table with ``TREE_SCHEMA``."""
        columns = {
            "tree": pa.array(
                range(len(self)) if tree_ids is None else tree_ids, pa.int32()
            )
        }
        for field in fields(self):
            values = getattr(self, field.name)
            offsets = np.arange(len(self) + 1, dtype=np.int32) * values.shape[1]
            columns[field.name] = pa.ListArray.from_arrays(offsets, values.ravel())
        return pa.table(columns)

    def __len__(self) -> int:
        return len(self.leaf)

    def first(self, num_trees: int) -> Trees:
        """Return the first ``num_trees`` trees."""
        return Trees(
            self.feature[:num_trees], self.threshold[:num_trees], self.leaf[:num_trees]
        )

    def total(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's sum of leaf values across all trees."""
        return np.concatenate(
            [leaf_values.sum(axis=1) for leaf_values in self._walk(samples)]
        )

    def running_totals(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's cumulative sum of leaf values, in tree order."""
        return np.concatenate(
            [leaf_values.cumsum(axis=1) for leaf_values in self._walk(samples)]
        )

    def _walk(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse all trees at once, level by level, yielding leaf values per batch of samples."""
        depth = self.leaf.shape[1].bit_length() - 1
        levels = [
            (
                self.feature[:, nodes].astype(np.intp).ravel(),
                self.threshold[:, nodes].ravel(),
            )
            for nodes in map(level_nodes, range(depth))
        ]
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // len(self))
        for start in range(0, max(1, len(samples)), batch_size):
            batch = np.ascontiguousarray(samples[start : start + batch_size])
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.tile(np.arange(len(self)), (len(batch), 1))
            for feature, threshold in levels:
                goes_right = gather(
                    batch, gather(feature, node) + row_offsets
                ) > gather(threshold, node)
                node += node
                node += goes_right
            yield gather(self.leaf, node)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat indices assumed valid; twice as fast as a bounds-checked lookup."""
    return values.take(indices, mode="wrap")


def level_nodes(level: int) -> slice:
    """Return the slice of a tree's node array for the given level; the root is level 0."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow double columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def cast_to_doubles(col_names: Sequence[str]) -> list[Column]:
    """Cast numeric or boolean columns to double, preserving their names."""
    return [expr(f"double(`{name}`) AS `{name}`") for name in col_names]


@dataclass(frozen=True)
class TreeModel(ABC):
    """Base class for fitted tree models, whose size depends on hyperparameters, not data volume.

    The prediction is null for rows with a missing feature, and for all rows if there was too little
    data to fit any trees. This lets reports on an empty period return no rows instead of failing.
    """

    kind: ClassVar[str]
    output_type: ClassVar[pa.DataType]

    features: tuple[str, ...]
    trees: Trees

    @abstractmethod
    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of a feature matrix with no missing values."""

    def scorable(self, df: DataFrame) -> DataFrame:
        """Return the rows with no missing features, or no rows if the model has no trees."""
        return df.dropna(subset=list(self.features)) if len(self.trees) else df.limit(0)

    def with_prediction(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column, matching features by name. Requires no shuffle."""
        return df.withColumn(
            output_col, self._column(df, self.predict, self.output_type)
        )

    def sql_function(self) -> Callable[..., Column]:
        """Build a UDF that takes features by position and returns ``struct<output_feature_0>``."""

        def predict_batch(*columns: pa.Array) -> pa.Array:
            if len(columns) != len(self.features):
                raise ValueError(
                    f"The model takes these features: {', '.join(self.features)}"
                )
            double_cols = [column.cast(pa.float64()) for column in columns]
            predictions = self._apply(self.predict, double_cols, self.output_type)
            return pa.StructArray.from_arrays([predictions], [OUTPUT_FIELD])

        return_type = from_arrow_type(pa.struct([(OUTPUT_FIELD, self.output_type)]))
        return arrow_udf(predict_batch, return_type)

    def _column(
        self, df: DataFrame, predict_fn: Callable, return_type: pa.DataType
    ) -> Column:
        input_cols = {name.lower() for name in df.columns}
        missing = [name for name in self.features if name.lower() not in input_cols]
        if missing:
            raise ValueError(
                f"The input lacks the model's features {', '.join(missing)}"
            )

        def score(*columns: pa.Array) -> pa.Array:
            return self._apply(predict_fn, columns, return_type)

        score_udf = arrow_udf(score, from_arrow_type(return_type))
        return score_udf(*[expr(f"double(`{name}`)") for name in self.features])

    def _apply(
        self,
        predict_fn: Callable,
        columns: Sequence[pa.Array],
        return_type: pa.DataType,
    ) -> pa.Array:
        samples = as_matrix(columns)
        if not len(self.trees):
            return pa.nulls(len(samples), return_type)
        predictions = predict_fn(samples)
        null_mask = np.isnan(samples).any(axis=1)
        return pa.array(
            predictions if predictions.ndim == 1 else list(predictions),
            return_type,
            mask=null_mask,
        )
