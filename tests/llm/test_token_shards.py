"""Tests for the Feistel permutation and for round-tripping a token stream through shards."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.token_shards import (
    feistel_permute,
    iterate_sequences,
    read_layout,
    read_sequences,
    shard_filename,
    write_token_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    with_conflicting_columns,
)

SHARD_OPTIONS = {"sequence_length": 32, "sequences_per_shard": 20}


@given(st.integers(1, 3000), st.text(max_size=4))
@settings(deadline=None)
def test_permutation_is_bijective_and_round_trips(count, key):
    slots = feistel_permute(np.arange(count), count, key)
    assert (
        sorted(slots)
        == feistel_permute(slots, count, key, inverse=True).tolist()
        == list(range(count))
    )


def test_permutation_is_uncorrelated_across_positions_and_keys():
    slots_a, slots_b = (feistel_permute(np.arange(5000), 5000, key) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([slots_a, slots_b, np.roll(slots_a, 1), np.arange(5000)])[0, 1:]
        ).max()
        < 0.06
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_random_text(rng, 40) for _ in range(30)),
            generate_random_text(rng, 1500),
        ]
    )
    sorted_docs = [(doc_id, text, None) for doc_id, text in sorted(texts.items())]
    return [(None, "no id", None), *sorted_docs, sorted_docs[-1]]


@pytest.fixture(scope="module")
def written(spark, bpe, documents, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    docs_df = with_conflicting_columns(
        spark.createDataFrame(documents[::-1], SCHEMA).coalesce(2)
    )
    return (
        shard_dir,
        write_token_shards(docs_df, bpe, str(shard_dir), **SHARD_OPTIONS).collect(),
    )


def test_shards_round_trip_and_index_locates_sequences(
    spark, bpe, plain_ids, documents, written
):
    shard_dir, index = written
    stream = [
        (i, token) for i, text, _ in documents for token in [*plain_ids(text), bpe.size]
    ]
    sequences = sorted(
        read_sequences(spark, str(shard_dir)).collect(), key=lambda row: row.sequence
    )
    padding = [bpe.size] * (-len(stream) % 32)
    assert [token for row in sequences for token in row.ids] == [
        token for _, token in stream
    ] + padding
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    for row in index:
        data = (shard_dir / shard_filename(row.shard)).read_bytes()[row.byte_offset :][
            :64
        ]
        expected_tokens = stream[32 * row.sequence :][:32]
        assert (row.slot, row.n_tokens) == (
            sequences[row.sequence].slot,
            len(expected_tokens),
        )
        assert row.sha256 == hashlib.sha256(data).hexdigest()
        assert set(row.doc_ids) == {doc_id for doc_id, _ in expected_tokens}


@pytest.mark.parametrize("start", [0, 19, 20, 47, 10**6])
def test_reading_resumes_at_any_slot(written, start):
    uri = written[0].as_uri()
    sequences = [(slot, ids.tolist()) for slot, ids in iterate_sequences(uri)]
    assert [slot for slot, _ in sequences] == list(range(read_layout(uri).n_sequences))
    assert [
        (slot, ids.tolist()) for slot, ids in iterate_sequences(uri, start)
    ] == sequences[start:]


def test_shards_are_independent_of_partitions_and_waves(
    spark, bpe, documents, written, output_dir
):
    def read_shard_bytes(shard_dir: Path) -> dict:
        return {path.name: path.read_bytes() for path in shard_dir.glob("*.bin")}

    docs_df = spark.createDataFrame(documents, SCHEMA).coalesce(1)
    write_token_shards(docs_df, bpe, output_dir, waves=1, **SHARD_OPTIONS)
    assert read_shard_bytes(Path(output_dir)) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, bpe, output_dir)


def test_handles_empty_input(spark, bpe, output_dir):
    assert (
        write_token_shards(create_documents_df(spark, {}), bpe, output_dir).collect()
        == []
    )
    assert list(iterate_sequences(Path(output_dir).as_uri())) == []


def test_respects_custom_sort_order_with_very_long_text(
    spark, bpe, plain_ids, tmp_path
):
    texts = ["last", "a long text " * 100_000, "first"]
    docs_df = create_documents_df(spark, dict(enumerate(texts))).selectExpr(
        "*", "-doc_id AS slot"
    )
    write_token_shards(docs_df, bpe, str(tmp_path), order=["slot"])
    sequences = read_sequences(spark, str(tmp_path)).orderBy("sequence").collect()
    stream = [
        token for text in reversed(texts) for token in [*plain_ids(text), bpe.size]
    ]
    assert [token for row in sequences for token in row.ids][: len(stream)] == stream
