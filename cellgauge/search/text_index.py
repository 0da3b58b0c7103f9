"""A persisted TF-IDF index over area text, searched by exact cosine similarity.

The index consists of three Parquet tables that are published together:

``postings``   the term frequency for each area and term
``terms``      the inverse document frequency of each term
``documents``  each area's attributes and the L2 norm of its TF-IDF vector

Postings store raw counts rather than weights, so a refresh can reuse the postings of unchanged
areas even though any change to the corpus affects every weight.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, ln, sqrt
from pyspark.sql.types import StructType

from cellgauge.functions.text import search_terms
from cellgauge.operators.joins import broadcast_if_small, join_dimension, probe_join
from cellgauge.search.corpus import (
    UNCHANGED,
    get_top_hits,
    search_corpus,
    search_text,
    detect_text_changes,
)
from cellgauge.session import checkpointed, output_path, repartition_by_key
from cellgauge.settings import SEARCH_HITS
from cellgauge.sources.versions import Versions


class TextIndex:
    """A versioned TF-IDF index stored at the given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Versions(spark, path)

    def exists(self) -> bool:
        """Return whether an index has been published at this path."""
        return self._versions.current_file() is not None

    def documents(self) -> DataFrame:
        """Return the indexed areas with their attributes, ``term_count`` and ``vector_norm``."""
        return self._read(self._versions.current(), "documents")

    def build(self, source: DataFrame) -> TextIndex:
        """Index profile revisions or enriched areas, replacing any existing index."""
        corpus = checkpointed(search_corpus(source))
        self._publish(corpus, _build_postings(corpus))
        return self

    def refresh(self, source: DataFrame) -> DataFrame:
        """Update the index incrementally, tokenising only new and changed documents.

        Returns each area in the old or new index with its ``change``. The updated index is
        identical to a full rebuild, and an interrupted refresh leaves the old index in place.
        """
        old_manifest = self._versions.current()
        corpus = checkpointed(search_corpus(source))
        changes = checkpointed(
            detect_text_changes(self._read(old_manifest, "documents"), corpus)
        )
        changed_ids = broadcast_if_small(
            changes.where(col("change") != UNCHANGED).select("area_id")
        )
        unchanged_postings = self._read(old_manifest, "postings").join(
            changed_ids, "area_id", "anti"
        )
        self._publish(
            corpus,
            unchanged_postings.unionByName(
                _build_postings(corpus.join(changed_ids, "area_id", "semi"))
            ),
        )
        return changes

    def search(
        self,
        requests: DataFrame,
        hits: int = SEARCH_HITS,
        filters: dict[str, str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the top areas for each request, ranked by TF-IDF cosine similarity.

        ``requests`` has ``request_id`` and ``query_text``. ``filters`` maps an attribute to the
        request column it must equal (null matches anything), and adds the attribute to the hits.
        ``where`` is an attribute predicate applied to all requests. Both apply before ranking and
        do not affect scores. All terms contribute to the score, however frequent they are.
        """
        filters = filters or {}
        manifest = self._versions.current()
        query_weights = checkpointed(
            _compute_query_weights(requests, self._read(manifest, "terms"), filters)
        )
        documents = self._read(manifest, "documents")
        if where is not None:
            documents = documents.where(where)

        # Shuffle only the postings for query terms, partitioned by area. All of an area's matches
        # are then summed in one task, which emits only its local top hits for each request.
        query_terms = broadcast_if_small(query_weights.select("term"))
        matching_postings = self._read(manifest, "postings").join(
            query_terms, "term", "semi"
        )
        postings = repartition_by_key(matching_postings, "area_id").join(
            documents.select(*dict.fromkeys(["area_id", "vector_norm", *filters])),
            "area_id",
        )
        matches = probe_join(postings, query_weights, "term", spread_by="area_id")
        for attribute in filters:
            filter_value = col(_filter_column_name(attribute))
            matches = matches.where(
                filter_value.isNull() | (filter_value == col(attribute))
            )
        cosine_similarity = F.sum(col("count") * col("weight") / col("vector_norm"))
        group_keys = dict.fromkeys(["area_id", "request_id", *filters])
        return get_top_hits(
            matches.groupBy(*group_keys).agg(cosine_similarity.alias("score")), hits
        )

    def _publish(self, corpus: DataFrame, postings: DataFrame) -> None:
        manifest = {"folder": self._versions.new_folder(), "schemas": {}}
        postings = self._write(manifest, "postings", postings)
        idf = 1 + ln((1 + corpus.count()) / (1 + count("*")))
        terms = self._write(
            manifest, "terms", postings.groupBy("term").agg(idf.alias("idf"))
        )
        tf_idf = col("count") * col("idf")
        document_stats = (
            join_dimension(postings, terms, "term")
            .groupBy("area_id")
            .agg(
                count("*").alias("term_count"),
                sqrt(F.sum(tf_idf * tf_idf)).alias("vector_norm"),
            )
        )
        documents = corpus.join(document_stats, "area_id", "left")
        self._write(
            manifest, "documents", documents.fillna(0, ["term_count", "vector_norm"])
        )
        self._versions.publish(manifest)

    def _write(
        self, manifest: dict[str, Any], table_name: str, df: DataFrame
    ) -> DataFrame:
        df.write.parquet(self._versions.path(f"{manifest['folder']}/{table_name}"))
        manifest["schemas"][table_name] = df.schema.jsonValue()
        return self._read(manifest, table_name)

    def _read(self, manifest: dict[str, Any], table_name: str) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(manifest["schemas"][table_name])
        )
        return reader.parquet(self._versions.path(f"{manifest['folder']}/{table_name}"))


def get_text_index(spark: SparkSession, output_dir: str | None) -> TextIndex:
    """Return the text index shared by all jobs that use ``output_dir``."""
    return TextIndex(spark, output_path(spark, output_dir, "search_index"))


def _count_terms(
    df: DataFrame, key: str, text: Column, *passthrough_columns: Column
) -> DataFrame:
    occurrences = df.select(
        key, *passthrough_columns, explode(search_terms(text)).alias("term")
    )
    return occurrences.groupBy(occurrences.columns).count()


def _build_postings(corpus: DataFrame) -> DataFrame:
    """Count terms per area, repartitioning before tokenising so the count needs no shuffle."""
    return _count_terms(repartition_by_key(corpus, "area_id"), "area_id", search_text())


def _filter_column_name(attribute: str) -> str:
    return f"wanted_{attribute}"


def _compute_query_weights(
    requests: DataFrame, terms: DataFrame, filters: dict[str, str]
) -> DataFrame:
    """Compute the dot-product weight of one document occurrence, per request and indexed term."""
    filter_columns = [
        col(column).alias(_filter_column_name(attribute))
        for attribute, column in filters.items()
    ]
    term_counts = _count_terms(
        requests, "request_id", col("query_text"), *filter_columns
    ).join(terms, "term")
    tf_idf = col("count") * col("idf")
    query_norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("request_id")))
    return term_counts.withColumn("weight", tf_idf / query_norm * col("idf")).drop(
        "count", "idf"
    )
