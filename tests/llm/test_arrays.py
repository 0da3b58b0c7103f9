"""Tests for the array helpers against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm.arrays import TextBuffer, hash_spans, iter_slices
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab é\x00\n\t", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    buffer = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:])
    spans = buffer.words()
    actual = [
        (row_index, bytes(buffer.data[start:end]).decode())
        for start, end, row_index in zip(*spans)
    ]
    assert actual == [
        (n, word) for n, text in enumerate(texts) for word in split_words(text)
    ]
    words = [word for _, word in actual]
    hashes = hash_spans(buffer.data, spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(TEXTS)
def test_slices_cover_all_rows_and_only_single_rows_exceed_byte_limit(texts):
    batches = [
        texts[row_slice] for row_slice in iter_slices(pa.array(texts, pa.string()), 20)
    ]
    assert sum(batches, []) == texts
    assert all(
        len(batch) == 1 or len("".join(filter(None, batch)).encode()) <= 20
        for batch in batches
    )
