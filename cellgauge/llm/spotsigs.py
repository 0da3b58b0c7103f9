"""SpotSigs fingerprinting, implemented entirely with Spark SQL expressions.

Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large
Web Collections" (SIGIR 2008). Stopwords are frequent in prose and rare in menus and ads, so the
words that follow them characterize a page's main content and largely exclude boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from cellgauge.llm.frames import bind, deduplicate_texts_by_id, sanitize_text
from cellgauge.operators.joins import join_dimension
from cellgauge.session import repartition_by_key, materialize_as_parquet

# Articles, forms of "to be" and "to have", and the most frequent prepositions and conjunctions.
COMMON_WORDS = {
    "en": "a an the is are was were be been has have had of to in on for with by as and that it",
    "de": "der die das den dem des ein eine ist sind war hat und zu von mit auf für im nicht",
    "fr": "le la les un une des du de est sont et à en dans pour sur par avec que qui",
    "es": "el la los las un una es son de del al y en con por para que se",
}
ANCHORS = frozenset(" ".join(COMMON_WORDS.values()).split())

# Target number of signature sets per join key on each side of the self-join.
TILE_ROWS = 512

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Floating-point tolerance so that pairs exactly at the threshold are not pruned.
_EPSILON = 1e-9


def signatures(
    text: Column, anchors: Collection[str] = ANCHORS, chain: int = 2, distance: int = 1
) -> Column:
    """Return the sorted, distinct 64-bit spot signatures of a text.

    A signature hashes an anchor and ``chain`` following content words, skipping anchors and taking
    every ``distance``-th word. Chains are truncated at the end of the text. Case and punctuation are
    ignored. A text with no chains falls back to a single hash of the full text, and a null or empty
    text has no signatures.
    """
    anchors = sorted(anchors)

    def hash_chains(words: Column, content_words: Column) -> Column:
        def hash_chain(position: Column, anchors_before: Column) -> Column:
            base_index = position - anchors_before - 1
            chain_words = [
                get(content_words, base_index + distance * n)
                for n in range(1, chain + 1)
            ]
            return when(
                chain_words[0].isNotNull(), xxhash64(get(words, position), *chain_words)
            )

        anchor_positions = transform(words, lambda word, i: when(word.isin(anchors), i))
        return array_compact(transform(array_compact(anchor_positions), hash_chain))

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(anchors))
        return bind(
            content_words, lambda content_words: hash_chains(words, content_words)
        )

    text = coalesce(text, lit(""))
    hashes = bind(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), extract_signatures
    )
    fallback = array_compact(array(when(text != "", xxhash64(text))))
    return bind(
        sort_array(array_distinct(hashes)),
        lambda hashes: when(F.size(hashes) > 0, hashes).otherwise(fallback),
    )


def format_signatures(signature_set: Column) -> Column:
    """Format signatures as a space-separated string of hexadecimal values."""
    return array_join(transform(signature_set, lambda signature: F.hex(signature)), " ")


def length_partition(signature_set: Column, threshold: float) -> Column:
    """Return a set's length partition; pairs meeting ``threshold`` are at most one apart."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    width = _EPSILON - math.log(threshold)
    return floor(log(greatest(F.size(signature_set), lit(1))) / width)


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if pruned by the length filter.

    The intersection is computed only if the length partitions are equal or adjacent and the ratio
    of the smaller size to the larger is at least ``threshold``. Two empty sets have similarity 1.
    """
    sizes = F.size(left), F.size(right)
    partition_gap = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    is_pruned = (partition_gap > 1) | (
        least(*sizes) < threshold * greatest(*sizes) - _EPSILON
    )
    jaccard = bind(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return when(greatest(*sizes) == 0, 1.0).when(is_pruned, 0.0).otherwise(jaccard)


def with_signatures(
    docs: DataFrame, text_column: str = "text", output_column: str = "spots"
) -> DataFrame:
    """Add each row's ``signatures`` as ``output_column``, replacing it if it already exists.

    Preserves all rows, including duplicates, and does not truncate long texts or trigger a shuffle.
    """
    return docs.withColumn(output_column, bind(sanitize_text(text_column), signatures))


def compare_texts(
    df: DataFrame, signature_column: str, comparisons: dict[str, str], threshold: float
) -> DataFrame:
    """Add a Jaccard similarity column per (output name, signature column) in ``comparisons``."""
    signature_set = col(signature_column)
    return df.withColumns(
        {
            name: jaccard_similarity(signature_set, col(other), threshold)
            for name, other in comparisons.items()
        }
    )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = 0.44,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Find all documents whose signature sets have a Jaccard similarity of at least ``threshold``.

    Documents with identical signature sets form an equivalence class. Returns the class members
    (``doc_id``, ``class_id``) and the edges between similar classes (``class_id``, ``other_id``,
    ``likeness``), with the smaller id first. Prefix filtering indexes only the rarest signatures of
    each set, by length partition, so shared boilerplate does not generate candidate pairs. Empty
    texts form one class with no edges. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the lexicographically greatest text.
    """
    signatures_df = with_signatures(
        deduplicate_texts_by_id(docs, id_column, text_column)
    )
    signatures_df = signatures_df.select(
        "doc_id", "spots", md5(format_signatures(col("spots"))).alias("digest")
    )
    signatures_df = materialize_as_parquet(signatures_df, "spot_signatures")
    class_ids_df = materialize_as_parquet(
        signatures_df.groupBy("digest").agg(F.min("doc_id").alias("class_id")),
        "classes",
    )
    members_df = join_dimension(
        signatures_df.drop("spots"), class_ids_df, "digest"
    ).select("doc_id", "class_id")
    classes_df = signatures_df.select(col("doc_id").alias("class_id"), "spots")
    classes_df = classes_df.join(class_ids_df, "class_id", "semi")

    index_df = materialize_as_parquet(
        _build_prefix_index(classes_df, threshold), "spot_index"
    )
    candidates_df = _find_candidate_pairs(index_df, threshold, tile_rows)
    pairs_df = candidates_df.join(classes_df, "class_id").join(
        classes_df.toDF("other_id", "other"), "other_id"
    )
    pairs_df = compare_texts(pairs_df, "spots", {"likeness": "other"}, threshold)
    edges_df = pairs_df.where(col("likeness") >= threshold)
    return members_df, edges_df.select("class_id", "other_id", "likeness")


def _find_candidate_pairs(
    index_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return class pairs that share an indexed signature and pass length and positional filters.

    The sets for each signature are salted into buckets of about ``tile_rows``, and each bucket pair
    gets its own join key, so a large group of near-duplicates does not skew onto a single task.
    """
    bucket_counts_df = index_df.groupBy("spot").agg(
        ceil(count("*") / tile_rows).alias("bands")
    )
    index_df = materialize_as_parquet(
        join_dimension(
            index_df, materialize_as_parquet(bucket_counts_df, "spot_bands"), "spot"
        ),
        "banded_index",
    )
    salt = pmod(xxhash64("class_id"), col("bands"))
    all_salts = explode(sequence(lit(0), col("bands") - 1))
    probe_partitions = explode(array(col("partition"), col("partition") + 1))
    salted_df = index_df.withColumn("row", salt).withColumn("column", all_salts)
    probes_df = (
        index_df.withColumn("row", all_salts)
        .withColumn("column", salt)
        .withColumn("partition", probe_partitions)
        .withColumnsRenamed(
            {"class_id": "other_id", "size": "other_size", "rest": "other_rest"}
        )
    )
    # Positional filter: at the rarest shared signature, the shorter suffix bounds the overlap.
    min_overlap = threshold / (1 + threshold) * (col("size") + col("other_size"))
    can_meet_threshold = least("rest", "other_rest") >= min_overlap * (1 - _EPSILON)
    id_columns = ("class_id", "other_id")
    join_keys = ["spot", "partition", "row", "column"]
    return (
        repartition_by_key(salted_df, *join_keys)
        .join(repartition_by_key(probes_df, *join_keys), join_keys)
        .where((col("class_id") != col("other_id")) & can_meet_threshold)
        .select(
            least(*id_columns).alias("class_id"),
            greatest(*id_columns).alias("other_id"),
        )
        .distinct()
    )


def _build_prefix_index(classes_df: DataFrame, threshold: float) -> DataFrame:
    """Index enough of each set's rarest signatures that any match must share at least one.

    ``rest`` is the suffix length: the number of signatures from this one onward, rarest first.
    """
    size = F.size("spots")
    postings_df = classes_df.select(
        "class_id",
        size.alias("size"),
        length_partition(col("spots"), threshold).alias("partition"),
        (size - ceil(threshold * size - _EPSILON) + 1).alias("needed"),
        explode("spots").alias("spot"),
    )
    frequencies_df = materialize_as_parquet(
        postings_df.groupBy("spot").count(), "spot_frequencies"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("class_id").orderBy("count", "spot")
    )
    ranked_df = join_dimension(postings_df, frequencies_df, "spot").withColumn(
        "rarity", rarity_rank
    )
    suffix_length = (col("size") - col("rarity") + 1).alias("rest")
    prefix_df = ranked_df.where("rarity <= needed AND count > 1")
    return prefix_df.select("class_id", "partition", "spot", "size", suffix_length)
