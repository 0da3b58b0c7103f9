"""Persistent inverted file (IVF) index of area embeddings and their filter attributes.

k-means clusters the areas into cells. Each request is compared with the centroids, then scored
against only the areas in its nearest cells. Scores are exact cosine similarities, but the search is
approximate because it misses neighbours in unprobed cells. The probe count needed for high recall
depends on how many cells a topic spans, so it is calibrated per cell against exact search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    percentile,
    row_number,
    when,
    xxhash64,
)

from cellgauge.functions.vectors import is_valid_vector
from cellgauge.operators.joins import broadcast_if_small
from cellgauge.search.corpus import UNCHANGED, detect_text_changes
from cellgauge.search.vectors import (
    REQUESTS_PER_BLOCK,
    DIMENSIONS,
    AREAS_PER_TILE,
    find_nearest_areas,
    find_nearest_areas_tiled,
    normalize_embeddings,
    select_valid_vectors,
)
from cellgauge.session import checkpointed, materialize_as_parquet
from cellgauge.settings import SEARCH_HITS
from cellgauge.sources.versions import Versions

# Probe additional cells until there are at least this many candidate areas per requested hit.
MIN_AREAS_PER_HIT = 4
# Probe calibration: the number of areas sampled per cell as trial requests, and the target recall.
TRIALS_PER_CELL, TRIAL_RECALL = 10, 0.98

_MAX_SCORES_PER_BATCH = 4_000_000
_STORED_COLUMNS = ("embedding", "embedded_revision_id", "cell")

# Adds an ``embedding`` column to areas. If omitted, the input must already have that column.
EmbedFn = Callable[[DataFrame], DataFrame]


class VectorIndex:
    """An IVF index stored at a given path.

    Input ``areas`` must have one row per ``area_id``, a ``revision_id``, and optional attributes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Versions(spark, path)

    def exists(self) -> bool:
        """Return whether an index has been built at this path."""
        return self._versions.current_file() is not None

    def members(self) -> DataFrame:
        """Return the indexed areas; ``cell`` is null for areas with an invalid embedding."""
        return self._members(self._versions.current())

    def build(
        self,
        areas: DataFrame,
        dimensions: int = DIMENSIONS,
        cells: int | None = None,
        embed: EmbedFn | None = None,
        seed: int = 42,
    ) -> VectorIndex:
        """Index all areas, replacing any existing index.

        Centroids are fitted on all valid vectors. ``cells`` defaults to the square root of the
        vector count, so a billion areas require each task to hold 16 MB of centroids.
        """
        embedded = materialize_as_parquet(_embed_areas(areas, embed), "embedded_areas")
        valid_vectors = select_valid_vectors(embedded, "area_id", dimensions)
        centroids = _fit_centroids(valid_vectors, dimensions, cells, seed)
        self._publish(_assign_cells(embedded, centroids), centroids)
        return self

    def refresh(self, areas: DataFrame, embed: EmbedFn | None = None) -> DataFrame:
        """Update the index, embedding only the areas whose text is new or changed.

        Returns each area in the old or new index with its ``change``. Centroids are not refitted,
        so rebuild after significant corpus drift. An interrupted refresh leaves the index unchanged.
        """
        index = self._versions.current()
        previous = self._members(index)
        centroids = np.array(index["centres"])
        areas = materialize_as_parquet(areas, "current_areas")
        changes = checkpointed(detect_text_changes(previous, areas))
        changed_ids = broadcast_if_small(
            changes.where(col("change") != UNCHANGED).select("area_id")
        )
        updated = _assign_cells(
            _embed_areas(areas.join(changed_ids, "area_id", "semi"), embed), centroids
        )
        unchanged = previous.select("area_id", *_STORED_COLUMNS).join(
            changed_ids, "area_id", "anti"
        )
        self._publish(
            areas.drop("embedding").join(unchanged, "area_id").unionByName(updated),
            centroids,
        )
        return changes

    def exact_search(
        self,
        requests: DataFrame,
        hits: int = SEARCH_HITS,
        filters: Mapping[str, str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return each request's exact nearest areas after filtering, with their attributes.

        See ``find_nearest_areas`` for ``filters``; ``where`` filters the areas for all requests.
        """
        index = self._versions.current()
        areas = (
            self._members(index) if where is None else self._members(index).where(where)
        )
        neighbours = find_nearest_areas(
            requests, areas, hits, index["dimensions"], filters=filters
        )
        neighbours = broadcast_if_small(checkpointed(neighbours))
        return neighbours.join(areas.drop(*_STORED_COLUMNS), "area_id")

    def probes(
        self, requests: DataFrame, hits: int = SEARCH_HITS, probes: int | None = None
    ) -> DataFrame:
        """Return one row per request and cell that a search would probe."""
        return self._visits(self._versions.current(), requests, hits, probes)

    def search(
        self,
        requests: DataFrame,
        hits: int = SEARCH_HITS,
        probes: int | None = None,
        tile_areas: int = AREAS_PER_TILE,
    ) -> DataFrame:
        """Return each request's nearest areas within its ``probes`` nearest cells.

        Probing all cells gives exact results. By default, a request uses the calibrated probe count
        of its nearest cell, which is at least the square root of the number of non-empty cells.
        Builds and refreshes calibrate for ``SEARCH_HITS`` hits; searching for more recalibrates.
        """
        index = self._versions.current()
        request_cells = checkpointed(self._visits(index, requests, hits, probes))
        requests_per_cell = dict(request_cells.groupBy("cell").count().collect())
        tiling = {
            "cell": list(requests_per_cell),
            "blocks": [
                math.ceil(count / REQUESTS_PER_BLOCK)
                for count in requests_per_cell.values()
            ],
            "shards": [
                math.ceil(index["sizes"][cell] / tile_areas)
                for cell in requests_per_cell
            ],
        }
        schema = pa.schema([(name, pa.int32()) for name in tiling])
        tiles = broadcast(self._spark.createDataFrame(pa.table(tiling, schema)))
        members = self._members(index).where(col("cell").isin(tiling["cell"]))
        return find_nearest_areas_tiled(
            request_cells.join(tiles, "cell"),
            members.join(tiles, "cell"),
            ["cell"],
            hits,
        )

    def _members(self, index: dict[str, Any]) -> DataFrame:
        return self._spark.read.parquet(self._versions.path(index["folder"]))

    def _visits(
        self, index: dict[str, Any], requests: DataFrame, hits: int, probes: int | None
    ) -> DataFrame:
        if probes:
            probe_counts = [probes] * len(index["sizes"])
        elif "probes" in index and hits <= index["probed_hits"]:
            probe_counts = index["probes"]
        else:
            probe_counts = _calibrate_probe_counts(index, self._members(index), hits)
        return _build_probes(index, requests, hits, probe_counts)

    def _publish(self, members: DataFrame, centroids: np.ndarray) -> None:
        index = {
            "folder": self._versions.new_folder(),
            "dimensions": centroids.shape[1],
        }
        by_cell = members.hint("rebalance", "cell").sortWithinPartitions("cell")
        by_cell.write.parquet(self._versions.path(index["folder"]))
        areas_per_cell = dict(self._members(index).groupBy("cell").count().collect())
        sizes = [areas_per_cell.get(cell, 0) for cell in range(len(centroids))]
        index |= {"centres": centroids.tolist(), "sizes": sizes}
        probe_counts = _calibrate_probe_counts(index, self._members(index), SEARCH_HITS)
        self._versions.publish(
            {**index, "probes": probe_counts, "probed_hits": SEARCH_HITS}
        )


def _embed_areas(areas: DataFrame, embed: EmbedFn | None) -> DataFrame:
    embedded = areas if embed is None else embed(areas.drop("embedding"))
    return embedded.withColumn("embedded_revision_id", col("revision_id"))


def _fit_centroids(
    vectors: DataFrame, dimensions: int, cells: int | None, seed: int
) -> np.ndarray:
    vector_count = vectors.count()
    cells = min(vector_count, cells or math.isqrt(vector_count))
    if cells < 2:
        return np.zeros((1, dimensions))
    raw = vectors.select(array_to_vector("embedding").alias("raw"))
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(raw)
    model = KMeans(k=cells, initMode="random", maxIter=5, seed=seed).fit(normalized)
    return np.array(model.clusterCenters())


def _assign_cells(areas: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = areas.sparkSession.sparkContext.broadcast(centroids)

    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
        valid_batch = pa.record_batch({"embedding": embeddings.drop_null()})
        assignments = [
            scores.argmax(axis=1)
            for _, scores in _score_centroids([valid_batch], centroids_bc.value)
        ]
        cells = np.zeros(len(embeddings), np.int32)
        cells[is_valid] = np.concatenate([[], *assignments])
        return pa.array(cells, mask=~is_valid)

    valid_embedding = when(
        is_valid_vector(col("embedding"), centroids.shape[1]), col("embedding")
    )
    return areas.withColumn(
        "cell", arrow_udf(find_nearest_cell, "int")(valid_embedding)
    )


def _score_centroids(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with their row-by-centroid score matrices; higher scores are closer."""
    half_squared_norms = (centroids * centroids).sum(axis=-1) / 2
    chunk_size = 1 + _MAX_SCORES_PER_BATCH // max(1, len(centroids))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, normalize_embeddings(
                chunk["embedding"]
            ) @ centroids.T - half_squared_norms


def _sample_exact_neighbours(
    members: DataFrame, hits: int, dimensions: int
) -> DataFrame:
    """Sample areas per ``home`` cell and return one row per exact neighbour, with its ``cell``."""
    sample_rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("area_id"))
    )
    ranked = members.dropna(subset="cell").withColumn("place", sample_rank)
    trials = ranked.where(col("place") <= TRIALS_PER_CELL).select(
        (col("cell").cast("long") * TRIALS_PER_CELL + col("place")).alias("request_id"),
        col("area_id").alias("own_id"),
        col("cell").alias("home"),
        "embedding",
    )
    trials = checkpointed(trials)
    # Every area matches itself, so exclude self-matches to avoid inflating recall.
    neighbours = find_nearest_areas(trials, members, hits + 1, dimensions).join(
        trials, "request_id"
    )
    neighbours = broadcast_if_small(
        checkpointed(neighbours.where(col("area_id") != col("own_id")))
    )
    return neighbours.join(members.select("area_id", "cell"), "area_id")[
        "home", "cell", "embedding"
    ]


def _calibrate_probe_counts(index: dict, members: DataFrame, hits: int) -> list[int]:
    """Estimate the probe count that requests in each cell need to reach ``TRIAL_RECALL``."""
    is_non_empty = np.array(index["sizes"]) > 0
    min_probes = math.ceil(math.sqrt(is_non_empty.sum()))
    if min_probes == is_non_empty.sum():
        return [min_probes] * len(is_non_empty)
    centroids_bc = members.sparkSession.sparkContext.broadcast(
        np.array(index["centres"])
    )

    def count_required_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, scores in _score_centroids(batches, centroids_bc.value):
            target_scores = np.take_along_axis(
                scores, batch["cell"].to_numpy()[:, None], axis=1
            )
            probes = ((scores >= target_scores) & is_non_empty).sum(axis=1)
            yield pa.record_batch({"home": batch["home"], "probes": probes})

    neighbours = _sample_exact_neighbours(members, hits, index["dimensions"])
    by_home_cell = neighbours.mapInArrow(
        count_required_probes, "home int, probes bigint"
    ).groupBy("home")
    probe_counts = dict(
        by_home_cell.agg(ceil(percentile("probes", TRIAL_RECALL))).collect()
    )
    return [
        max(min_probes, probe_counts.get(cell, 0)) for cell in range(len(is_non_empty))
    ]


def _build_probes(
    index: dict, requests: DataFrame, hits: int, probe_counts: list[int]
) -> DataFrame:
    cells = np.flatnonzero(index["sizes"]).astype(np.int32)
    sizes = np.array(index["sizes"])[cells]
    centroids_bc = requests.sparkSession.sparkContext.broadcast(
        np.array(index["centres"])[cells]
    )
    min_probes = np.array(probe_counts)[cells]

    def select_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, scores in _score_centroids(batches, centroids_bc.value):
            nearest_first = np.argsort(-scores, axis=1)
            is_required = np.arange(len(cells)) < min_probes[nearest_first[:, :1]]
            areas_before = sizes[nearest_first].cumsum(axis=1) - sizes[nearest_first]
            request_idx, cell_rank = np.nonzero(
                is_required | (areas_before < MIN_AREAS_PER_HIT * hits)
            )
            probed_cells = pa.array(cells[nearest_first[request_idx, cell_rank]])
            yield batch.take(request_idx).append_column("cell", probed_cells)

    valid_requests = select_valid_vectors(requests, "request_id", index["dimensions"])
    return valid_requests.mapInArrow(
        select_probe_cells, "request_id bigint, embedding array<float>, cell int"
    )
