"""Tests for source mixing: word targets, scheduling and block packing."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ledgerwatch.llm.jobs import build_standard_mix
from ledgerwatch.llm.mixing import mix_sources
from ledgerwatch.sources.sinks import stage
from tests.helpers import rows
from tests.llm.corpora import (
    SCHEMA,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)

BLOCK_SIZE = 16

# Sorted by code point (nulls last), the sources have weights 3, 1, 2, 3 and share 15,000 words.
# "B" and null reach the epoch cap immediately, "é" reaches it after their excess is
# redistributed, and "a" receives the remainder.
SOURCE_SIZES = {"B": 500, "a": 6000, "é": 2500, None: 1000}
TARGETS = {"B": 1000, "a": 7000, "é": 5000, None: 2000}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    records = [(1, None, "a"), (2, " \n", "B")]
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(rng.choice([1, 7, 30, 400]), remaining)
            records.append((len(records) + 1, "w w\t " * size, source))
            remaining -= size
    records += [records[-1], (None, "no id", "a")]
    return stage(with_conflicting_columns(spark.createDataFrame(records, SCHEMA)))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, (3, 1, 2), budget=1.5, max_epochs=2, block_words=BLOCK_SIZE
    )


def test_sampled_word_counts_match_source_targets(mix):
    words_by_source = Counter()
    for row in mix.words_taken().collect():
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            TARGETS[row.source],
        )
        assert row.size <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == TARGETS


def test_every_schedule_prefix_preserves_source_proportions(mix):
    blocks = rows(mix.pieces.groupBy("slot", "source").sum("n_words"))
    assert len({slot for slot, _, _ in blocks}) == len(blocks)
    assert sum(n_words != BLOCK_SIZE for _, _, n_words in blocks) <= len(SOURCE_SIZES)
    running_counts = Counter()
    for count, (_, source, _) in enumerate(blocks, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * TARGETS[name] / 15_000) < 5
            for name in TARGETS
        )


def test_chunks_cover_blocks_and_documents_without_gaps_or_overlaps(mix):
    intervals_by_key = defaultdict(list)
    for chunk in mix.pieces.collect():
        intervals_by_key[chunk.slot].append((chunk.offset, chunk.n_words))
        intervals_by_key[chunk.doc_id, chunk.epoch].append(
            (chunk.first_word, chunk.n_words)
        )
    for intervals in intervals_by_key.values():
        covered = [
            pos
            for start, size in sorted(intervals)
            for pos in range(start, start + size)
        ]
        assert covered == list(range(len(covered)))


def test_partitioning_does_not_change_the_mix(docs, mix):
    repartitioned_mix = mix_sources(docs.repartition(7), (3, 1, 2), 1.5, 2, BLOCK_SIZE)
    assert rows(repartitioned_mix.pieces) == rows(mix.pieces)


def test_full_documents_are_repeated_by_rounded_epoch_count(docs, mix):
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    assert set(mixed_df.collect()) <= set(docs.collect())
    word_counts = collect_by_id(mix.words_taken().filter("size > 0"), "taken", "size")
    expected = {
        doc_id: int(taken / size + 0.5) for doc_id, (taken, size) in word_counts.items()
    }
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    starts = rows(mix.scheduled(docs), "doc_id", "slot", "offset")
    assert Counter(doc_id for doc_id, *_ in starts) == expected
    assert set(starts) <= set(
        rows(mix.pieces.filter("first_word = 0"), "doc_id", "slot", "offset")
    )


def test_targets_match_reference_redistribution_with_random_sources_and_long_text(
    spark,
):
    rng = random.Random(2)
    sizes = [
        (f"s{rng.randrange(25):02d}", int(40_000 ** rng.random())) for _ in range(90)
    ]
    sizes.append(("s07", 600_000))
    totals = Counter()
    for source, size in sizes:
        totals[source] += size
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(totals))}
    targets, excess = (
        dict.fromkeys(totals, Fraction(0)),
        Fraction(3, 2) * totals.total(),
    )
    while excess:
        below_cap = {
            s: weight for s, weight in weights.items() if targets[s] < 2 * totals[s]
        }
        targets |= {
            s: targets[s] + excess * w / sum(below_cap.values())
            for s, w in below_cap.items()
        }
        excess = sum(max(target - 2 * totals[s], 0) for s, target in targets.items())
        targets = {s: min(target, 2 * totals[s]) for s, target in targets.items()}

    records = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]
    word_counts_df = build_standard_mix(
        stage(spark.createDataFrame(records, SCHEMA))
    ).words_taken()
    actual = rows(word_counts_df.groupBy("source", "target").sum("taken"))
    assert actual == [
        (source, pytest.approx(float(target)), pytest.approx(float(target), abs=0.5))
        for source, target in sorted(targets.items())
    ]


def test_named_weights_with_budget_exceeding_source_capacity(docs):
    word_counts_df = mix_sources(docs, {"B": 1, None: 5, "absent": 9}).words_taken()
    assert dict(word_counts_df.groupBy("source").sum("taken").collect()) == {
        **SOURCE_SIZES,
        "a": 0,
        "é": 0,
    }


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["no rows", "no words"])
def test_empty_input(spark, texts):
    word_counts_df = build_standard_mix(create_documents_df(spark, texts)).words_taken()
    assert collect_by_id(word_counts_df, "target", "taken") == dict.fromkeys(
        texts, (0, 0)
    )
