"""Test that processing a text in chunks gives the same result as processing the full text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.pieces import ByteChunker, WordChunker, split_into_chunks
from ledgerwatch.llm.tagger import find_uncertain_positions


def _make_chunk_rows(text, chunker) -> list[dict]:
    batch = pa.record_batch({"doc_id": [6, 7], "text": [text[:1], text]})[1:]
    rows = pa.Table.from_batches(split_into_chunks([batch], chunker)).to_pylist()
    assert [row["doc_id"] for row in rows] == [7] * len(rows)
    assert [row["is_last"] for row in rows] == [False] * (len(rows) - 1) + [True]
    return rows


@given(st.binary(max_size=60), st.integers(1, 9), st.integers(1, 20))
@settings(deadline=None)
def test_each_byte_window_is_in_exactly_one_chunk(text, window, chunk_size):
    def extract_windows(data: bytes, offset: int) -> list[tuple]:
        return [
            (offset + i, data[i : i + window]) for i in range(len(data) - window + 1)
        ]

    rows = _make_chunk_rows(text, ByteChunker(window, chunk_size))
    assert [
        entry for row in rows for entry in extract_windows(row["text"], row["offset"])
    ] == extract_windows(text, 0)


@given(
    st.text("abé \n\x0b\x1c\xa0", max_size=60), st.integers(0, 4), st.integers(1, 20)
)
@settings(deadline=None)
def test_each_word_is_in_exactly_one_chunk_with_context(text, context_size, chunk_size):
    def extract_ngrams(text: str, start: int) -> list[list]:
        words = text.encode().split()
        return [
            words[max(i - context_size, 0) : i + 1] for i in range(start, len(words))
        ]

    rows = _make_chunk_rows(text, WordChunker(context_size, chunk_size))
    actual = [
        ngram for row in rows for ngram in extract_ngrams(row["text"], row["lead"])
    ]
    assert actual == extract_ngrams(text, 0)


@given(
    st.lists(st.integers(-6, 4), min_size=1, max_size=25),
    st.sets(st.integers(0, 25)),
    st.integers(-8, 2),
)
@settings(deadline=None)
def test_finds_candidate_spans_across_chunk_boundaries(
    gains, split_points, transition_score
):
    size = len(gains)
    bounds = sorted({0, size, *(point % size for point in split_points)})
    chunks = [np.array(gains[start:end], np.float32) for start, end in pairwise(bounds)]
    spans = (range(start, end + 1) for end in range(size) for start in range(end + 1))
    candidates = (
        span for span in spans if sum(gains[i] for i in span) + transition_score >= 0
    )
    assert find_uncertain_positions(chunks, transition_score).tolist() == sorted(
        {i for span in candidates for i in span}
    )
