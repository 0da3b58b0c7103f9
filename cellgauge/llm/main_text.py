"""Extract the main content of a web page with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020): a page is a sequence of text blocks, each encoded by its tag path and a hashed bag of
words, and a bidirectional LSTM labels every block using the whole page as context.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, xxhash64

from cellgauge.llm.arrays import TextBuffer, hash_spans, lengths_to_offsets
from cellgauge.llm.frames import sanitize_text, with_arrow_columns
from cellgauge.llm.html_blocks import (
    BOILERPLATE_MASK,
    FLAGS,
    Block,
    flag_mask,
    parse_page,
)
from cellgauge.llm.lstm import BiLstm, predict, train
from cellgauge.llm.page_layouts import generate_page

WORD_BUCKETS = 32

# Training defaults: the number of pages sampled from the corpus, limits on their total tags and
# bytes, and the number of synthetic layouts.
SAMPLE_PAGES = 200
SAMPLE_TAGS = 200_000
SAMPLE_BYTES = 50_000_000
NUM_LAYOUTS = 1600

_HEADER = flag_mask("header")
_TITLE = flag_mask("title")
_FALLBACK_WORDS = ["text"]


def fit_block_labeller(
    pages: DataFrame,
    html_column: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    num_layouts: int = NUM_LAYOUTS,
    seed: int = 0,
    sample_tags: int = SAMPLE_TAGS,
    sample_bytes: int = SAMPLE_BYTES,
) -> BiLstm:
    """Fit a weakly supervised block labeller on a sample of ``sample_pages`` distinct pages.

    Labels come from the markup of pages that identify their article. The sampled words also fill
    ``num_layouts`` synthetic pages, so the model learns to handle pages without such markup.
    ``sample_tags`` and ``sample_bytes`` cap the total sample size, bounding training memory and time.
    """
    sample = collect_page_sample(
        pages, html_column, sample_pages, seed, sample_tags, sample_bytes
    )
    parsed = [parse_page(html).blocks for html in sample]
    words = [
        word for blocks in parsed for block in blocks for word in block.text.split()
    ]
    if not words:
        warnings.warn(
            "No sampled page has text; fitting on generated layouts alone", stacklevel=2
        )
    rng = Random(seed)
    synthetic_pages = [
        generate_page(words or _FALLBACK_WORDS, rng) for _ in range(num_layouts)
    ]
    blocks, labels = zip(
        *[
            page
            for page in chain(_label_from_markup(parsed), synthetic_pages)
            if page[0]
        ]
    )
    inputs = np.split(
        extract_block_features(blocks),
        lengths_to_offsets([len(page) for page in blocks])[1:-1],
    )
    return train(list(zip(inputs, map(np.array, labels))), seed=seed)


def collect_page_sample(
    pages: DataFrame,
    html_column: str,
    sample_size: int,
    seed: int,
    total_tags: int = SAMPLE_TAGS,
    total_bytes: int = SAMPLE_BYTES,
) -> list[str]:
    """Collect up to ``sample_size`` distinct, untruncated pages with the lowest hashes, in order.

    Candidates are sampled regardless of length, and each is included if it fits the remaining
    ``total_tags`` and ``total_bytes`` budgets. If none fits, the shortest is returned anyway.

    The first pass compares only hashes and lengths, so the data collected to the driver does not
    grow with the number of tasks. Pages are deduplicated so duplicates cannot dominate the sample.
    """
    html = col("html")
    tag_count = octet_length(html) - octet_length(replace(html, lit("<")))
    hashed_pages = pages.select(sanitize_text(html_column).alias("html"))
    hashed_pages = hashed_pages.withColumn("draw", xxhash64(html, lit(seed)))
    page_sizes = hashed_pages.select(
        "draw", tag_count.alias("tags"), octet_length(html).alias("bytes")
    )
    candidates = [
        page
        for page in page_sizes.distinct().orderBy("draw").limit(sample_size).collect()
        if page.bytes
    ]
    selected = []
    for page in candidates:
        if page.tags <= total_tags and page.bytes <= total_bytes:
            selected.append(page)
            total_tags = total_tags - page.tags
            total_bytes = total_bytes - page.bytes
    selected = selected or sorted(candidates, key=lambda page: page.bytes)[:1]
    sample_df = hashed_pages.where(col("draw").isin([page.draw for page in selected]))
    return [
        page for _, page in sorted(sample_df.groupBy("draw").agg(F.min(html)).collect())
    ]


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html_column: str = "html"
) -> DataFrame:
    """Add or replace the ``text``, ``n_blocks`` and ``n_kept_blocks`` columns.

    ``text`` has one line per block with an article probability above 0.5, in page order, with HTML
    entities decoded and whitespace collapsed; ``<br>`` ends a block. Null or empty pages produce an
    empty string. Pages are not truncated, all rows are preserved, and no shuffle is needed.
    """

    def extract_batch(htmls: pa.Array) -> list:
        parsed = [parse_page(html).blocks for html in htmls.to_pylist()]
        lengths = np.array([len(blocks) for blocks in parsed])
        predictions = iter(
            (predict(labeller, extract_block_features(parsed), lengths) > 0.5).tolist()
        )
        article_lines = [
            [block.text for block in blocks if next(predictions)] for blocks in parsed
        ]
        return [
            ["\n".join(lines) for lines in article_lines],
            lengths,
            [len(lines) for lines in article_lines],
        ]

    schema = "text string, n_blocks long, n_kept_blocks long"
    return with_arrow_columns(
        pages, [sanitize_text(html_column)], schema, extract_batch
    )


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature row per block, encoding its tag path, DOM position and hashed words."""
    strings, *numeric_fields = list(zip(*chain(*pages))) or [()] * len(Block._fields)
    flags, role, link_density, container, outer_container, depth, common_depth = (
        np.array(numeric_fields, float)
    )
    page_ids = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])
    path_flags = flags.astype(np.int64)[:, None] >> np.arange(len(FLAGS)) & 1
    bag_of_words = _hashed_word_counts(pa.array(strings, pa.string()))
    word_counts = bag_of_words.sum(axis=1)
    non_link_words = word_counts * (1 - link_density)

    def sum_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return np.bincount(groups, values)[groups]

    is_same_page = np.diff(page_ids, prepend=-1) == 0
    levels_up = np.where(is_same_page, np.roll(depth, 1) - common_depth, 0)
    features = [role > 0, role < 0, link_density, np.log1p(word_counts) / 3]
    features += [
        depth_change > n
        for depth_change in (levels_up, depth - common_depth)
        for n in range(3)
    ]
    # Aggregate per container: first its direct blocks, then also those nested one level deeper.
    container_ids = np.concatenate([container, outer_container]) * len(pages) + np.tile(
        page_ids, 2
    )
    container_ids = np.unique(container_ids, return_inverse=True)[1]
    for levels in (1, 2):
        groups, level_slice = (
            container_ids[: levels * len(page_ids)],
            np.s_[(levels - 1) * len(page_ids) :],
        )
        features += [
            sum_by_group(np.tile(non_link_words, levels), groups)[level_slice]
            / (sum_by_group(non_link_words, page_ids) + 1),
            np.log(sum_by_group(np.ones(len(groups)), groups)[level_slice]) / 3,
            sum_by_group(np.tile(path_flags[:, FLAGS.index("title")], levels), groups)[
                level_slice
            ]
            > 0,
        ]
    term_frequencies = bag_of_words / (word_counts[:, None] + WORD_BUCKETS)
    return np.column_stack([path_flags, *features, term_frequencies]).astype(np.float32)


def _hashed_word_counts(strings: pa.Array) -> np.ndarray:
    texts = TextBuffer.of(strings)
    words = texts.words()
    buckets = (hash_spans(texts.data, words) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(
        words.owners * WORD_BUCKETS + buckets, minlength=texts.size * WORD_BUCKETS
    )
    return counts.reshape(texts.size, WORD_BUCKETS)


def _label_from_markup(
    pages: list[list[Block]],
) -> Iterator[tuple[list[Block], list[bool]]]:
    """Yield blocks and labels for pages whose markup identifies an article.

    The title is labelled as content even when it is inside the article's own header.
    """
    headline_mask = flag_mask("article") | _HEADER | _TITLE
    for blocks in pages:
        labels = [
            (block.role > 0 or block.marks & headline_mask == headline_mask)
            and not block.marks & BOILERPLATE_MASK
            for block in blocks
        ]
        if any(labels):
            yield blocks, labels
