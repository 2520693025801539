"""Test automata against reference counts, and mined collocations against brute force and SQL."""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import collocations, jobs, jobs_sql, ngram_counts
from ledgerwatch.llm.arrays import BATCH_BYTES
from ledgerwatch.llm.automata import (
    Automaton,
    union_automata,
    lexicographic_argsort,
    pack_by_range,
)
from ledgerwatch.llm.collocations import mine_collocations, top_collocations
from ledgerwatch.sources.workspace import Workspace
from tests.helpers import assert_same_rows, rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    inject_task_failure,
    generate_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, lang string, text string"


def _random_ngrams(seed: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    labels = np.array([1, 256, 2**40, 2**63, 2**64 - 1], np.uint64)
    ngrams = rng.choice(labels, (count, 4), p=[0.6, 0.1, 0.1, 0.1, 0.1])
    ngrams *= np.arange(4) < rng.integers(1, 5, (count, 1))
    return ngrams[lexicographic_argsort(ngrams)]


def _count_prefixes(ngrams: np.ndarray) -> Counter:
    sequences = [[label for label in ngram if label] for ngram in ngrams.tolist()]
    return Counter(
        (*seq[:k], *[0] * (4 - k)) for seq in sequences for k in range(1, len(seq) + 1)
    )


def _list_accepted_sequences(automaton: Automaton) -> list:
    paths = automaton.paths(np.arange(len(automaton)), 4).tolist()
    return sorted(zip(map(tuple, paths), automaton.weights.tolist()))


def test_union_of_range_partitioned_shards_matches_global_counts():
    shards = [_random_ngrams(seed, 200) for seed in range(6)]
    splitters = _random_ngrams(9, 12)
    packed = [pack_by_range(shard, splitters) for shard in shards]
    merged = union_automata(map(Automaton.unpack, packed), least_arcs=1)
    assert _list_accepted_sequences(merged) == sorted(
        _count_prefixes(np.vstack(shards)).items()
    )


def test_composition_returns_counts_and_zero_for_missing_paths():
    indexed_ngrams = _random_ngrams(1, 60)
    query_ngrams = _random_ngrams(2, 300)[::-1]
    expected = _count_prefixes(indexed_ngrams)
    actual = Automaton.from_sorted(indexed_ngrams)[0].counts(query_ngrams)
    assert actual.tolist() == [
        expected[tuple(ngram)] for ngram in query_ngrams.tolist()
    ]
    assert 0 in actual


def test_ngrams_with_skewed_prefix_are_spread_across_ranges():
    ngrams = np.random.default_rng(0).integers(1, 2**63, (9000, 3)).astype(np.uint64)
    ngrams[::3, :2] = 7
    packed = pack_by_range(
        ngrams[lexicographic_argsort(ngrams)],
        ngram_counts._choose_splitters(ngrams[:400]),
    )
    assert max(len(depths.as_py()) for depths in packed["depths"]) < 0.06 * ngrams.size


def test_shard_emits_all_counts_within_batch_size_limit():
    words = np.random.default_rng(0).integers(0, 1000, 200_000)
    input_batch = pa.record_batch({"lang": ["x"], "text": [" ".join(map(str, words))]})
    accept_all_filter = {"bits": np.full(1, -1), "shift": 58, "words": 2}
    broadcast_stub = SimpleNamespace(
        value=(accept_all_filter, np.zeros((0, 5), np.uint64))
    )
    batches = [
        *ngram_counts._count_shards(
            0, ngram_counts.SHARD_WORDS, broadcast_stub, [input_batch]
        )
    ]
    assert max(batch.nbytes for batch in batches) <= BATCH_BYTES
    merged = union_automata(map(Automaton.unpack, batches))
    assert merged.weights[merged.depths == 5].sum() == len(words) - 4


def test_labels_entire_batch_with_bounded_memory():
    num_docs, text = 1024, "one two six ten. " * 240
    input_batch = pa.record_batch({"lang": ["x"] * num_docs, "text": [text] * num_docs})
    tracemalloc.start()
    try:
        num_labels = sum(
            len(chunk.labels)
            for chunk in ngram_counts._iter_text_chunks([input_batch], 0)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_labels == num_docs * (len(text.split()) + text.count("."))
    assert peak_bytes < 8 * BATCH_BYTES


def _brute_force_collocations(
    docs: list[tuple], min_count: int, max_words: int = 5, percent: int = 100
) -> list:
    counts, totals = Counter(), Counter()
    for (_, lang, text), doc_count in Counter(docs).items():
        lang, normalized_text = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment, segment_count in Counter(
            re.split(r"[.,;:!?\x0A-\x0D]", normalized_text)
        ).items():
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[lang] += len(words) * segment_count * doc_count
            for start in range(len(words)):
                for end in range(start + 1, min(start + max_words, len(words)) + 1):
                    counts[lang, words[start:end]] += segment_count * doc_count
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= percent * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count, total_words = counts[lang, words], totals[lang]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [
            1000 * count * total_words // (left * right) for left, right in split_counts
        ]
        results.append(
            (
                lang,
                " ".join(words),
                count,
                *split_counts[scores.index(min(scores))],
                total_words,
                min(scores),
            )
        )
    return sorted(results)


@pytest.fixture(scope="module")
def odd_docs() -> list[tuple]:
    rng = random.Random(1)
    separators = [" "] * 12 + [
        *".,;:!?\n\r\v\f\t",
        "   ",
        " New York City ",
        " ÉCOLE école ",
    ]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in generate_random_text(rng, 60, 12).split()
        )[:-1]
        for _ in range(80)
    ]
    docs = [
        (i, rng.choice(["en", "en", "und", None, ""]), text)
        for i, text in enumerate(texts)
    ]
    return docs + [(None, "en", text) for text in EDGE_CASE_TEXTS] * 3 + docs[:2]


@pytest.mark.parametrize(
    "max_words, percent, shard_words", [(5, 100, 300), (3, 60, 1 << 20), (2, 100, 97)]
)
def test_collocations_match_brute_force_across_shard_sizes(
    spark, odd_docs, max_words, percent, shard_words
):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(odd_docs, SCHEMA).coalesce(3)
    )
    phrases_df = mine_collocations(docs_df, 3, max_words, percent, shard_words)
    assert rows(phrases_df) == _brute_force_collocations(
        odd_docs, 3, max_words, percent
    )


def test_task_retries_do_not_double_count_and_ties_break_by_byte_order(spark):
    docs = [(1, "x", "é a. z a. \U0001f642 a. ￿ a. b c. b c")] * 2
    phrases_df = mine_collocations(
        inject_task_failure(spark.createDataFrame(docs, SCHEMA)), 2
    )
    assert rows(phrases_df) == _brute_force_collocations(docs, 2)
    ranked = rows(top_collocations(phrases_df, 4), "rank", "phrase")
    assert ranked == [(1, "b c"), (2, "z a"), (3, "é a"), (4, "￿ a")]


def test_label_collision_retries_with_new_seed(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_LABEL_MASK", 15)
    seeds, original_partial = [], ngram_counts.partial
    monkeypatch.setattr(
        ngram_counts,
        "partial",
        lambda *args: seeds.append(args[1]) or original_partial(*args),
    )
    docs = [(1, "x", "a b c. d e f. a b f")] * 2
    assert rows(
        mine_collocations(spark.createDataFrame(docs, SCHEMA), 2)
    ) == _brute_force_collocations(docs, 2)
    assert seeds[:2] == [0, 1]


def _max_python_nodes_per_stage(node, parent_count: int = 0) -> int:
    """Return the maximum number of Python plan nodes chained without an exchange between them."""
    name, children = node.nodeName(), node.children()
    count = (
        0
        if "Exchange" in name
        else parent_count + bool(re.search("Python|Arrow|Pandas", name))
    )
    child_counts = (
        _max_python_nodes_per_stage(children.apply(i), count)
        for i in range(children.size())
    )
    return max([count, *child_counts])


def test_uses_at_most_one_python_worker_per_task(spark, monkeypatch):
    worker_counts = []
    original_stage = Workspace.stage

    def spy_on_stage(workspace, df):
        plan = df._jdf.queryExecution().executedPlan()
        is_adaptive = plan.nodeName() == "AdaptiveSparkPlan"
        worker_counts.append(
            _max_python_nodes_per_stage(plan.executedPlan() if is_adaptive else plan)
        )
        return original_stage(workspace, df)

    monkeypatch.setattr(Workspace, "stage", spy_on_stage)
    docs = [(1, "x", "a b c. d e f. a b f")] * 2
    assert rows(
        mine_collocations(spark.createDataFrame(docs, SCHEMA), 2)
    ) == _brute_force_collocations(docs, 2)
    assert max(worker_counts) == 1


def test_counts_all_ngrams_in_segment_larger_than_shard(spark):
    repeats = 700_000
    docs_df = spark.range(1).selectExpr(
        "'x' AS lang", f"repeat('alpha beta Gamma ', {repeats}) AS text"
    )
    phrases_df = mine_collocations(docs_df, max_words=3, shard_words=500_000)
    assert rows(phrases_df, "phrase", "a", "n") == [
        ("alpha beta gamma", repeats, 3 * repeats),
        ("beta gamma alpha", repeats - 1, 3 * repeats),
        ("gamma alpha beta", repeats - 1, 3 * repeats),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**14 + 3
    n = 3 * 10**16 + 7_899
    counts_df = spark.createDataFrame(
        [(a, left, right, n)], "a long, l long, r long, n long"
    )
    assert rows(counts_df.selectExpr(collocations._SCORE_EXPR)) == [
        (1000 * a * n // (left * right),)
    ]


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, "x", " . ")]])
def test_input_without_words_returns_no_collocations(spark, docs):
    assert (
        rows(
            top_collocations(mine_collocations(spark.createDataFrame(docs, SCHEMA)), 5)
        )
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.PHRASE_COLLOCATIONS_SQL)
    assert expected
    assert_same_rows(jobs.phrase_collocations(spark, sample_dir), expected)
