"""Connected components of a graph stored as an edge list.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Large-star and
small-star steps alternate until every component is a star centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cellgauge.operators.joins import join_dimension
from cellgauge.session import materialize_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has two integer columns; direction, duplicates and self-loops are ignored. Root
    nodes have no row of their own. Each step is materialized in the shared folder. A node's
    neighbours are only grouped to take a minimum, which Spark pre-aggregates before the shuffle.
    """
    src, dst = (edge_list[name] for name in edge_list.columns)
    edges = edge_list.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize_as_parquet(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_large_star(edges), "edges")
        if _is_star_forest(edges):
            break
        edges = materialize_as_parquet(_small_star(edges), "edges")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_dimension(edges, min_neighbours, "root")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_dimension(edges, _min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()
