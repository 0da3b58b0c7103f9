"""Exact Jaccard self-join of word n-gram sets, as a blocked sparse matrix product.

With A the incidence of documents and n-grams, the overlaps are A times its transpose. ``incidence``
reduces A; here its rows are put in blocks, and only those pairs of blocks are multiplied that can
hold a link. Three bounds follow from the set sizes alone, for a threshold t:

* a row that shares fewer than t of its n-grams with the rest of the corpus has no link;
* linked rows share a column of their prefixes, the rare columns without which less than t is left;
* a pair links exactly if its overlap is at least t / (1 + t) of the sum of its sizes.

Pairs never become rows of a DataFrame: a task returns one link count and one label for each row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from cellgauge.llm.arrays import lengths_to_offsets, concat_ranges
from cellgauge.llm.components import connected_components
from cellgauge.llm.frames import deduplicate_texts_by_id
from cellgauge.llm.incidence import build_incidence_rows
from cellgauge.operators.joins import broadcast_if_small, join_dimension
from cellgauge.session import repartition_by_key, materialize_as_parquet

# A row block has about this many rows, and no more than this many entries for each of them.
BLOCK_ROWS = 512
_ENTRIES_PER_ROW = 1024

# Columns that add to more than this share of a product are multiplied as dense panels.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 1024
_PANEL_PAIRS = 1 << 21


def jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 75,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, with A to Z lowered. A set holds the distinct
    runs of ``width`` words, told apart by 64-bit hashes; a shorter text is one shingle. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``n_links`` (the other documents linked directly).

    A null, empty or blank text has an empty set and no link. Long texts count whole. A similarity
    equal to the threshold links. Rows with a null id are left out, rows that share an id are one
    document with the greatest of their texts, other columns are ignored, and no rows give no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    sizes, rows = build_incidence_rows(
        deduplicate_texts_by_id(docs, id_column, text_column), width
    )
    members = materialize_as_parquet(
        _filter_candidate_rows(rows.join(sizes, "doc_id"), percent), "linkable_rows"
    )
    classes = materialize_as_parquet(_group_equivalent_rows(members), "row_classes")

    def multiply(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, percent)

    products = repartition_by_key(
        _replicate_to_tiles(classes, percent, block_rows), "low", "high"
    ).groupBy("low", "high")
    links = materialize_as_parquet(
        products.applyInArrow(multiply, "node long, root long, n long"), "tile_links"
    )
    counts = links.groupBy("node").agg(F.sum("n").alias("outside"))
    roots = connected_components(links.select("node", "root"))

    # Two members of a class overlap in exactly what each shares with the corpus.
    is_clique = _meets_threshold(col("shared"), 2 * col("n_shingles"), percent)
    inside = when(is_clique, col("copies") - 1).otherwise(0)
    verdicts = classes.join(counts, "node", "left").join(roots, "node", "left")
    verdicts = verdicts.select(
        "class_key",
        coalesce("root", "node").alias("root"),
        (inside + zeroifnull("outside")).alias("n_links"),
    )
    verdicts = materialize_as_parquet(verdicts.where("n_links > 0"), "class_links")
    linked = join_dimension(
        members.select("doc_id", "class_key"), verdicts, "class_key"
    )
    return sizes.join(linked, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, with all its columns.

    Of rows that share an id, one with the greatest text stays. Rows without an id, and texts
    without words, belong to no group and all stay.
    """
    groups = jaccard_components(docs, width=width, percent=percent)
    losers = materialize_as_parquet(
        groups.where("component_id <> doc_id").select("doc_id"), "near_duplicates"
    )
    kept = docs.join(broadcast_if_small(losers), "doc_id", "anti").select(docs["*"])
    return _deduplicate_by_id(kept)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    named = docs.where("doc_id IS NOT NULL")
    if named.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    whole = struct("*")
    best = max_by(whole, struct("text", xxhash64(to_json(whole))))
    chosen = named.groupBy("doc_id").agg(best.alias("row")).select("row.*")
    return chosen.union(docs.where("doc_id IS NULL"))


def _meets_threshold(overlap, size_sum, percent: int):
    """The threshold in integers, for columns and arrays alike."""
    return (100 + percent) * overlap >= percent * size_sum


def _filter_candidate_rows(rows: DataFrame, percent: int) -> DataFrame:
    """The rows that share enough to have a link, each with a key of its size and columns."""
    shared = aggregate(
        "weights", lit(0).cast("long"), lambda total, weight: total + weight
    )
    key = md5(concat_ws(",", "n_shingles", col("columns").cast("array<string>")))
    rows = rows.withColumns({"shared": shared, "class_key": key})
    return rows.where(100 * col("shared") >= percent * col("n_shingles"))


def _group_equivalent_rows(members: DataFrame) -> DataFrame:
    """One row, the ``node``, for all that are equal in size and columns and so link alike.

    That covers exact copies, and copies of a template that differ only in words of their own.
    """
    firsts = members.groupBy("class_key").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return members.join(firsts.drop("class_key"), "doc_id").withColumnRenamed(
        "doc_id", "node"
    )


def _prefix_columns(percent: int) -> Column:
    """A row's first columns, up to where the weight that is left could no longer make a link."""

    def advance(state: Column, weight: Column) -> Column:
        is_needed = 100 * state["left"] >= percent * col("n_shingles")
        length = state["length"] + is_needed.cast("int")
        return struct((state["left"] - weight).alias("left"), length.alias("length"))

    start = struct(col("shared").alias("left"), lit(0).alias("length"))
    return F.slice("columns", 1, aggregate("weights", start, advance)["length"])


def _replicate_to_tiles(classes: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Copy each row to the pairs of blocks (``low``, ``high``) in which it may find a link."""
    blocks = _assign_row_blocks(classes, percent, block_rows)
    placed = materialize_as_parquet(classes.join(blocks, "node"), "placed_rows")
    probes = placed.select(
        "node", "block", explode(_prefix_columns(percent)).alias("column")
    )
    reach = probes.select("column", col("block").alias("other")).distinct()
    visits = probes.join(
        broadcast_if_small(materialize_as_parquet(reach, "column_blocks")), "column"
    )
    return placed.join(visits.select("node", "other").distinct(), "node").select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "block",
        "node",
        "copies",
        "n_shingles",
        "columns",
        "weights",
    )


def _assign_row_blocks(classes: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Give each ``node`` a ``block``. Any choice is right; a good one copies few rows.

    Rows follow the smallest node that they share a prefix column with, so that a group of near
    copies stays together. A block that this overfills is split by a salt.
    """
    probes = classes.select(
        "node",
        F.size("columns").alias("entries"),
        explode(_prefix_columns(percent)).alias("column"),
    )
    leaders = materialize_as_parquet(
        probes.groupBy("column").agg(F.min("node").alias("leader")), "leaders"
    )
    buckets = 1 + 2 * classes.count() // block_rows
    load = greatest(lit(1.0), F.max("entries") / _ENTRIES_PER_ROW)
    followers = (
        join_dimension(probes, leaders, "column")
        .groupBy("node")
        .agg(
            pmod(xxhash64(F.min("leader")), buckets).alias("bucket"), load.alias("load")
        )
    )
    followers = materialize_as_parquet(followers, "followers")
    salts = followers.groupBy("bucket").agg(
        ceil(F.sum("load") / block_rows).alias("salts")
    )
    block = col("bucket") + buckets * pmod(xxhash64("node"), col("salts"))
    return join_dimension(followers, salts, "bucket").select(
        "node", block.alias("block")
    )


class _SparseBlock(NamedTuple):
    """A block of the matrix: three values for each row, and three for each entry."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    entry_rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def _read_sparse_block(tile: pa.Table, side: str) -> _SparseBlock:
    rows = tile.filter(pc.equal(tile["block"], tile[side]))
    lengths = pc.list_value_length(rows["columns"]).to_numpy()
    return _SparseBlock(
        *(rows[name].to_numpy() for name in ("node", "copies", "n_shingles")),
        np.repeat(np.arange(len(rows)), lengths),
        *(pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "weights")),
    )


def _find_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """For each linked row of a tile: the documents it links to, and its smallest relative here."""
    left = _read_sparse_block(tile, "low")
    right = _read_sparse_block(tile, "high")
    is_link = _meets_threshold(
        _compute_overlaps(left, right), left.sizes[:, None] + right.sizes, percent
    )
    if tile["low"][0] == tile["high"][0]:
        is_link = np.triu(is_link, 1)
    nodes, places = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        counts, places, np.concatenate([is_link @ right.copies, left.copies @ is_link])
    )
    from_left, from_right = np.nonzero(is_link)
    roots = _label_components(
        len(nodes), places[from_left], places[len(left.nodes) + from_right]
    )
    return pa.table({"node": nodes, "root": nodes[roots], "n": counts}).filter(
        counts > 0
    )


def _compute_overlaps(left: _SparseBlock, right: _SparseBlock) -> np.ndarray:
    """The weighted product of two sparse blocks, accumulated over panels of columns."""
    shape = (len(left.nodes), len(right.nodes))
    names, numbers = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    of_left, of_right = np.split(numbers, [len(left.columns)])
    in_right = np.bincount(of_right, minlength=len(names))
    pairs = np.bincount(of_left, minlength=len(names)) * in_right
    is_dense = pairs > _DENSITY_THRESHOLD * shape[0] * shape[1]
    product = np.zeros(shape)

    panel_of, place = np.divmod(
        np.where(is_dense, np.cumsum(is_dense), 0) - 1, _PANEL_COLUMNS
    )
    for panel in range(panel_of.max(initial=-1) + 1):
        wide = np.count_nonzero(panel_of == panel)
        weighted = np.zeros((shape[0], wide))
        present = np.zeros((wide, shape[1]))
        inside = panel_of[of_left] == panel
        weighted[left.entry_rows[inside], place[of_left[inside]]] = left.weights[inside]
        inside = panel_of[of_right] == panel
        present[place[of_right[inside]], right.entry_rows[inside]] = 1
        product += weighted @ present

    postings = right.entry_rows[np.argsort(of_right)]
    starts = lengths_to_offsets(in_right)
    sparse = np.flatnonzero(((pairs > 0) & ~is_dense)[of_left])
    for entries in np.array_split(sparse, 1 + pairs[~is_dense].sum() // _PANEL_PAIRS):
        partners = in_right[of_left[entries]]
        cells = np.repeat(left.entry_rows[entries] * shape[1], partners)
        cells += postings[concat_ranges(starts[of_left[entries]], partners)]
        weights = np.repeat(left.weights[entries], partners)
        product += np.bincount(cells, weights, product.size).reshape(shape)
    return product


def _label_components(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Label the nodes ``0..size-1`` of a small graph with the smallest node of their component."""
    labels = np.arange(size)
    while len(first):
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        first, second = labels[first], labels[second]
        first, second = first[first != second], second[first != second]
    return labels
