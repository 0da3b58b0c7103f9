"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
from itertools import product

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cellgauge.llm import bpe, jobs
from cellgauge.llm.pieces import pretokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    table,
)

FRAGMENTS = [" ", "  ", "\n", "\t", *"'s 'll ' a aa the é 7 = <|endoftext|>".split()]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    actual = bpe.encode_texts(pa.array(texts), vocabulary)
    assert actual.to_pylist() == expected_ids(tokenizer, texts)


def test_pretokenize_matches_regex_on_all_short_texts(vocabulary):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    texts = [
        "".join(chars) for n in range(6) for chars in product(" 　'sl7é!", repeat=n)
    ]
    expected = list(map(regex.compile(pattern).findall, texts))
    pieces, counts = pretokenize(pa.array(texts), vocabulary.classes, ())
    assert counts.tolist() == list(map(len, expected))
    assert pieces.to_pylist() == [
        piece for text_pieces in expected for piece in text_pieces
    ]


def test_added_tokens_use_longest_match_within_each_text(vocabulary):
    texts = pa.array(["a <x>>'s <", "x>", None, "  <x><x>"])
    pieces, counts = pretokenize(texts, vocabulary.classes, ["<x>", "<x>>"])
    assert pieces.to_pylist() == [
        "a",
        " ",
        "<x>>",
        "'s",
        " <",
        "x",
        ">",
        "  ",
        "<x>",
        "<x>",
    ]
    assert counts.tolist() == [5, 2, 0, 3]


def test_code_point_classes_match_reference_tokenizer(vocabulary, tokenizer):
    code_points = [*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x20000)]
    pieces = [f"{chr(n)}'s " for n in (*code_points, *range(0x20000, 0x40000, 61))]
    texts = ["".join(pieces[start : start + 64]) for start in range(0, len(pieces), 64)]
    actual = bpe.encode_texts(pa.array(texts), vocabulary).to_pylist()
    expected = expected_ids(tokenizer, texts)
    assert [
        hex(ord(text[0])) for text, a, b in zip(texts, actual, expected) if a != b
    ] == []


def test_round_trips_edge_cases_long_texts_and_merge_ties(spark, vocabulary, tokenizer):
    merge_ties = [char * n for char in "a =0" for n in (3, 5, 33, 64, 65, 1001)]
    long_word = prose(2, 8000).replace(".", "").replace(" ", "")
    texts = [*EDGE_CASE_TEXTS * 2, *merge_ties, prose(1, 50_000), long_word]
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["token_ids", "results"], lit(7))
    )
    actual = collect_by_doc_id(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert [actual[n].token_ids for n in range(len(texts))] == expected_ids(
        tokenizer, texts
    )
    assert all(
        (row.decoded, row.results) == (row.text or "", 7) for row in actual.values()
    )


def test_decode_handles_malformed_token_ids(spark, vocabulary, tokenizer):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    rows = [
        (None,),
        ([],),
        ([64, None, -1, 99_999, 65],),
        (partial_char_ids,),
        ([50256],),
    ]
    decoded = bpe.decode(
        table(spark, rows, "token_ids array<int>"), vocabulary
    ).collect()
    expected = ["", "", "ab", tokenizer.decode(partial_char_ids), "<|endoftext|>"]
    assert [row.decoded for row in decoded] == expected


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
