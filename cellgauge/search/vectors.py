"""Exact nearest neighbour search over area embeddings by cosine similarity.

Request-area pairs are never materialized as rows. Each task multiplies a block of request vectors
by each batch of area vectors and keeps the top k per request; Spark then merges the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from cellgauge.functions.vectors import is_valid_vector
from cellgauge.search.corpus import SCORE_DECIMALS, get_top_hits
from cellgauge.settings import SEARCH_HITS

DIMENSIONS = 64

# Tile size: the number of requests a task holds at once, and the number of areas paired with them.
REQUESTS_PER_BLOCK = 10_000
AREAS_PER_TILE = 200_000

_MATCH_PREFIX = "match_"
_MAX_SCORES_PER_BATCH = 4_000_000
_HITS_ARROW_SCHEMA = pa.schema(
    [("request_id", pa.int64()), ("area_id", pa.string()), ("score", pa.float64())]
)
_HITS_SCHEMA = "request_id bigint, area_id string, score double"


def select_valid_vectors(
    df: DataFrame,
    key: str,
    dimensions: int = DIMENSIONS,
    filter_cols: Iterable[str] = (),
) -> DataFrame:
    """Select the key and ``embedding`` of rows with a valid, non-zero embedding.

    ``filter_cols`` are included under positional aliases so requests and areas can be compared.
    """
    aliased_cols = [
        col(name).alias(f"{_MATCH_PREFIX}{position}")
        for position, name in enumerate(filter_cols)
    ]
    return df.where(is_valid_vector(col("embedding"), dimensions)).select(
        key, "embedding", *aliased_cols
    )


def find_nearest_areas(
    requests: DataFrame,
    areas: DataFrame,
    hits: int = SEARCH_HITS,
    dimensions: int = DIMENSIONS,
    block_requests: int = REQUESTS_PER_BLOCK,
    tile_areas: int = AREAS_PER_TILE,
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the exact nearest areas for each request, skipping rows with invalid embeddings.

    ``filters`` maps each area column to the request column it must equal; a null request value
    matches any area. Filters apply before ranking and do not affect scores.

    If the requests fit in one block, they are broadcast to avoid shuffling the areas. Otherwise,
    they are split into blocks and scored against the areas tile by tile.
    """
    filters = filters or {}
    requests = select_valid_vectors(
        requests, "request_id", dimensions, filters.values()
    )
    areas = select_valid_vectors(areas, "area_id", dimensions, filters.keys())
    request_count = requests.count()
    if request_count > block_requests:
        tiling = {
            "blocks": lit(math.ceil(request_count / block_requests)),
            "shards": lit(max(1, math.ceil(areas.count() / tile_areas))),
        }
        return find_nearest_areas_tiled(
            requests.withColumns(tiling), areas.withColumns(tiling), [], hits
        )

    requests_bc = requests.sparkSession.sparkContext.broadcast(requests.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_batches(requests_bc.value, batches, hits)

    return get_top_hits(areas.mapInArrow(search_partition, _HITS_SCHEMA), hits)


def find_nearest_areas_tiled(
    requests: DataFrame, areas: DataFrame, group_cols: Sequence[str], hits: int
) -> DataFrame:
    """Return each request's nearest areas among those with the same ``group_cols`` values.

    Both inputs need ``blocks`` and ``shards`` columns giving the number of hash buckets for each
    group's requests and areas, respectively. Every block-shard pair is scored in a single task.
    """

    def group_by_tile(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return df.select(
            *group_cols,
            key,
            "embedding",
            *[name for name in df.columns if name.startswith(_MATCH_PREFIX)],
            pmod(xxhash64(key), col(f"{bucket_col}s")).cast("int").alias(bucket_col),
            explode(sequence(lit(0), col(f"{replica_col}s").cast("int") - 1)).alias(
                replica_col
            ),
        ).groupBy(*group_cols, "block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_batches(block, shard.to_batches(), hits), _HITS_ARROW_SCHEMA
        )

    cogrouped = group_by_tile(requests, "request_id", "block", "shard").cogroup(
        group_by_tile(areas, "area_id", "shard", "block")
    )
    return get_top_hits(cogrouped.applyInArrow(search_tile, _HITS_SCHEMA), hits)


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to a matrix with L2-normalized rows."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search_batches(
    requests: pa.Table, batches: Iterable[pa.RecordBatch], hits: int
) -> Iterator[pa.RecordBatch]:
    if not requests.num_rows:
        return
    request_vectors = normalize_embeddings(requests["embedding"])
    request_ids = requests["request_id"].to_numpy()
    chunk_size = max(hits, _MAX_SCORES_PER_BATCH // requests.num_rows)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            areas = batch.slice(start, chunk_size).sort_by("area_id")
            scores = request_vectors @ normalize_embeddings(areas["embedding"]).T
            for name in areas.schema.names:
                if name.startswith(_MATCH_PREFIX):
                    scores[_build_mismatch_mask(requests[name], areas[name])] = -np.inf
            request_idx, area_idx = _get_top_k_indices(
                scores.round(SCORE_DECIMALS), hits
            )
            columns = [
                request_ids[request_idx],
                areas["area_id"].take(area_idx),
                scores[request_idx, area_idx],
            ]
            yield pa.record_batch(columns, schema=_HITS_ARROW_SCHEMA)


def _build_mismatch_mask(
    request_values: pa.ChunkedArray, area_values: pa.Array
) -> np.ndarray:
    """Return a request-by-area mask, true where a non-null request value differs from the area's."""
    categories = area_values.unique()
    request_codes, area_codes = (
        pc.index_in(values, categories).fill_null(-1).to_numpy()
        for values in (request_values, area_values)
    )
    return request_values.is_valid().to_numpy()[:, None] & (
        request_codes[:, None] != area_codes
    )


def _get_top_k_indices(scores: np.ndarray, hits: int) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top ``hits`` finite scores, breaking ties by column order."""
    k = min(hits, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & np.isfinite(threshold)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
    )
