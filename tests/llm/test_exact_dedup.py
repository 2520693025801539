"""Tests for exact deduplication and its hash index."""

import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs
from ledgerwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ledgerwatch.llm.hash_index import BucketDirectory, HashIndex
from ledgerwatch.llm.jobs_sql import EXACT_DEDUP_SQL
from ledgerwatch.sources import folders
from tests.helpers import Stopped, assert_same_rows, run_sql, stop
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    create_dirty_documents_df,
)


def _generate_texts(seed: int) -> list:
    rng = random.Random(seed)
    return [generate_random_text(rng, 20) for _ in range(60)]


def _expected_dedup_results(texts: dict) -> dict[int, tuple[int, int, bool]]:
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return {
        i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids
    }


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, EXACT_DEDUP_SQL)
    assert_same_rows(jobs.exact_dedup(spark, sample_dir), expected)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, output_dir):
    long_text = "long " * 200_000
    variants = [
        "a b",
        "a\tb",
        "a \n b",
        " a b",
        "a b ",
        "a b",
        "A b",
        long_text,
        long_text,
        long_text + ".",
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *variants, *_generate_texts(1) * 2, *["hot"] * 200]
    )
    index = HashIndex(
        spark, output_dir, 500, lambda text: F.xxhash64(F.length(text) % 3)
    )
    result_df = find_exact_duplicates(create_dirty_documents_df(spark, texts), index)
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept"
    ) == _expected_dedup_results(texts)


def test_split_doubles_directory_only_at_max_depth():
    directory = BucketDirectory()
    for bucket, slots in [(1, [2, 3]), (3, [2, 2, 6, 7]), (2, [4, 5, 6, 7])]:
        directory.split(np.array([bucket]))
        assert (
            directory.slots.tolist()
            == BucketDirectory(set(slots)).slots.tolist()
            == slots
        )


def test_deduplicates_across_batches_and_ignores_uncommitted_batch(
    spark, output_dir, monkeypatch
):
    index = HashIndex(spark, output_dir, bucket_bytes=1000)
    old_texts = _generate_texts(1)
    new_texts = _generate_texts(2)
    find_exact_duplicates(
        create_documents_df(spark, dict(enumerate(old_texts, 1000))), index
    )
    buckets_before = index.buckets()
    assert len(buckets_before) > 4

    next_batch_df = create_documents_df(
        spark, dict(enumerate([old_texts[5], *new_texts, new_texts[0], old_texts[5]]))
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folders, "mark", stop)
        find_exact_duplicates(next_batch_df, index)
    assert index.buckets() == buckets_before

    keep_ids = collect_by_id(find_exact_duplicates(next_batch_df, index), "keep_id")
    assert keep_ids == {0: 1005, **{i: i for i in range(1, 61)}, 61: 1, 62: 1005}
    assert sorted(collect_by_id(index.entries(), "text").values()) == sorted(
        old_texts + new_texts
    )
    buckets_after = index.buckets()
    assert len(buckets_after) > len(buckets_before)
    for bucket, batch in buckets_after.items():
        if batch:
            files = os.path.join(
                output_dir, batch, "buckets", f"bucket={bucket}", "*.parquet"
            )
            assert (
                duckdb.sql(f"SELECT sum(strlen(text)) FROM '{files}'").fetchall()[0][0]
                <= 1000
            )

    find_exact_duplicates(create_documents_df(spark, {5000: old_texts[0]}), index)
    assert (
        sum(batch != buckets_after[bucket] for bucket, batch in index.buckets().items())
        == 1
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, {})).collect() == []
