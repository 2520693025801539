"""Tests for the vectorized batch helpers and corpus-wide count aggregation."""

import random
from collections import Counter
from itertools import pairwise
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.arrays import (
    RaggedArray,
    split_batches_by_size,
    sort_with_indices,
    rebatch_by_key,
)
from ledgerwatch.llm.tally import (
    BLOCKS_PER_GROUP,
    BlockedCorpus,
    pack_counts,
    unpack_counts,
)
from ledgerwatch.llm.transfer import prefetch_on_stall
from ledgerwatch.llm.words import hash_words
from ledgerwatch.sources.workspace import Workspace
from tests.llm.corpora import (
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    split_normalized_words,
)

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_match(texts):
    hashes = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_normalized_words(text)]
    assert hashes.lengths().tolist() == [
        len(split_normalized_words(text)) for text in texts
    ]
    pairs = set(zip(words, hashes.values.tolist()))
    assert len(pairs) == len(set(words)) == len(set(hashes.values.tolist()))


@given(
    st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)),
    st.sampled_from([np.int32, np.int64, np.uint64]),
)
@settings(deadline=None)
def test_sort_with_indices_is_exact_and_stable(numbers, dtype):
    values = np.array(numbers, np.int64).astype(dtype)
    sorted_values, indices = sort_with_indices(values)
    assert sorted_values.tolist() == sorted(values.tolist())
    assert indices.tolist() == np.argsort(values, kind="stable").tolist()


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_split_batches_by_size_preserves_all_values(texts, batch_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        RaggedArray.from_binary(chunk["text"])
        for chunk in split_batches_by_size([batch], "text", batch_bytes)
    ]
    assert [value.tobytes().decode() for chunk in chunks for value in chunk] == [
        t or "" for t in texts
    ]
    assert all(chunk.bounds[-2] < batch_bytes for chunk in chunks)


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 30)))
@settings(deadline=None)
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, split_points):
    input_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        input_batch[start:end]
        for start, end in pairwise(sorted([0, *split_points, len(keys)]))
    ]
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@given(st.lists(st.integers(0, 2**63 - 1)))
@settings(deadline=None)
def test_packed_counts_round_trip(counts):
    bounds = np.array([0, len(counts) // 2, len(counts)])
    assert (
        unpack_counts(pack_counts(np.array(counts, np.int64), bounds)).tolist()
        == counts
    )


def test_prefetch_on_stall_reads_ahead_in_order_and_propagates_errors():
    source_exhausted = Event()

    def failing_source():
        yield from (1, 2, 3)
        source_exhausted.set()
        raise OSError("the input broke off")

    items = prefetch_on_stall(failing_source(), patience=0.001)
    assert next(items) == 1
    assert source_exhausted.wait(timeout=30)
    assert (next(items), next(items)) == (2, 3)
    with pytest.raises(OSError, match="broke off"):
        next(items)


@pytest.mark.parametrize(
    "team_size", [BLOCKS_PER_GROUP, 2], ids=["one level", "three levels"]
)
def test_blocks_receive_global_counts_and_each_key_has_one_owner(spark, team_size):
    rng = random.Random(1)
    texts = assign_doc_ids([generate_random_text(rng, 200) for _ in range(30)])

    def count_words(documents):
        keys, counts = np.unique(
            hash_words(documents["text"]).values, return_counts=True
        )
        return keys, counts[:, None]

    def build_totals_batch(documents, totals):
        keys = count_words(documents)[0].view(np.int64)
        return pa.record_batch(
            {"key": keys, "total": totals.sums[:, 0], "owns": totals.owns}
        )

    with Workspace(spark) as workspace:
        corpus = BlockedCorpus(
            create_documents_df(spark, texts, partitions=5),
            workspace,
            team_size=team_size,
        )
        totals = corpus.tally(count_words)
        actual = corpus.map(
            build_totals_batch, "key long, total long, owns boolean", totals
        ).collect()
    expected = Counter(
        hash_words(pa.array(texts.values())).values.view(np.int64).tolist()
    )
    assert len(actual) > len(expected)
    assert all(row.total == expected[row.key] for row in actual)
    assert sorted(row.key for row in actual if row.owns) == sorted(expected)
