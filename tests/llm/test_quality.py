"""Test quality metrics against brute force and SQL, and filtering on synthetic low-quality text."""

import base64
import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies

from ledgerwatch.llm import jobs, jobs_sql
from ledgerwatch.llm.arrays import RaggedArray
from ledgerwatch.llm.quality import (
    CompressionBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_bands,
)
from ledgerwatch.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from ledgerwatch.llm.words import WORD_PATTERN, build_byte_lookup, iter_word_chunks
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_documents,
    create_dirty_documents_df,
)

SMALL_TEXTS = strategies.lists(
    strategies.lists(
        strategies.sampled_from(
            ["a ", "a ", "a ", "b ", "A", "é#", "\n", "\r", "\t", " "]
        ),
        max_size=60,
    ).map("".join),
    max_size=6,
)


def _reference_quality_counts(text: str, window: int = 8) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(window)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _passes_reference_filter(text: str) -> bool:
    def is_ratio_in_range(chunk: bytes) -> bool:
        low, high = QualityRules().limits(len(chunk))
        return low <= len(zstandard.compress(chunk, 3)) / len(chunk) <= high

    data, (n_words, *_, n_repeat_words) = text.encode(), _reference_quality_counts(text)
    chunk_ends = range(1024, len(data) + 1024, 1024) if len(data) > 1024 else []
    n_bad_chunks = sum(not is_ratio_in_range(data[:end][-1024:]) for end in chunk_ends)
    return (
        n_words >= 20
        and 10 * n_repeat_words <= 3 * n_words
        and is_ratio_in_range(data)
        and 10 * n_bad_chunks <= 3 * len(chunk_ends)
    )


@pytest.fixture(scope="module")
def ordinary(sample_dir) -> str:
    """Return about 200 kB of concatenated good-quality sample documents."""
    labels = run_sql(
        sample_dir, "SELECT doc_id FROM labels WHERE quality = 1 ORDER BY doc_id"
    )
    texts = read_documents(sample_dir)
    return "\n".join(texts[row["doc_id"]] for row in labels[:80])


def _generate_noise_text(n_words: int) -> str:
    rng = random.Random(1)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


@settings(deadline=None)
@given(SMALL_TEXTS, strategies.sampled_from([1, 3, 8]))
def test_counts_match_brute_force(texts, window):
    actual = compute_text_counts(
        RaggedArray.from_binary(pa.array(texts, pa.string())), window
    )
    assert list(zip(*actual)) == [
        _reference_quality_counts(text, window) for text in texts
    ]


@settings(deadline=None)
@given(SMALL_TEXTS, strategies.integers(1, 20))
def test_chunking_preserves_word_and_document_boundaries(texts, chunk_size):
    actual = [[] for _ in texts]
    text_array = RaggedArray.from_binary(pa.array(texts, pa.string()))
    for _, starts, words in iter_word_chunks(
        text_array, ~build_byte_lookup(b" "), chunk_size
    ):
        for row, word in zip(starts.row_numbers(), words.to_pylist(), strict=True):
            actual[row].append(word.decode())
    assert actual == [re.findall("[^ ]+", text) for text in texts]


def test_reports_rejection_reason_for_each_quality_issue(spark, ordinary):
    table_text = "".join(
        f"| row {number} | status=pending,none |\n" for number in range(300)
    )
    expected_reasons = {
        ordinary[:3000]: None,
        ordinary: None,
        ordinary[:9000] + _generate_noise_text(50): None,
        "nineteen words are too few": "too few words",
        ordinary[:500] * 4: "repeated words",
        table_text: "repetitive",
        _generate_noise_text(200): "incompressible",
        _generate_noise_text(400) + table_text: "repetitive chunks",
        ordinary[:3100] + _generate_noise_text(75): "incompressible chunks",
    }
    actual = collect_by_id(
        assess_quality(create_documents_df(spark, dict(enumerate(expected_reasons)))),
        "reason",
        "kept",
    )
    assert actual == {
        n: (reason, not reason) for n, reason in enumerate(expected_reasons.values())
    }


def test_thresholds_are_length_dependent_and_inclusive():
    words = [f"w{number}" for number in range(68)]
    text = " ".join(words + words[:12])
    ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    boundary_rules = QualityRules(
        min_words=80,
        bands=[CompressionBand(len(text), ratio, ratio), CompressionBand(10**6, 0, 0)],
    )
    actual = boundary_rules.assess(pa.array([text, f"{text} w12", f"{text} more"]))
    assert actual["n_repeat_words"].tolist() == [24, 26, 24]
    assert actual["kept"].tolist() == [True, False, False]
    assert QualityRules(
        bands=[CompressionBand(10, 1, 2), CompressionBand(1000, 0, 1)]
    ).limits(100) == pytest.approx((0.5, 1.5))


def test_edge_case_rows_are_assessed_and_filtered(spark, ordinary):
    docs = create_dirty_documents_df(
        spark, dict(enumerate([*EDGE_CASE_TEXTS, ordinary[:1025], ordinary[:5000]]))
    )
    input_rows = docs.collect()
    expected = [
        (
            row.doc_id,
            *_reference_quality_counts(row.text or ""),
            _passes_reference_filter(row.text or ""),
        )
        for row in input_rows
    ]
    actual = assess_quality(docs).select("doc_id", *COUNT_COLUMNS, "kept").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    passing_rows = [
        row for row in input_rows if _passes_reference_filter(row.text or "")
    ]
    assert (
        Counter(drop_low_quality(docs).collect()) == Counter(passing_rows) != Counter()
    )


def test_very_long_text_is_not_truncated(spark):
    words_expr = "array_join(sequence(1, 1500000), ' ')"
    docs = spark.range(1).selectExpr(
        f"concat({words_expr}, '\n1 2 3 4 5 6 7 8 9 #') AS text"
    )
    (row,) = assess_quality(docs).collect()
    assert (row.n_words, row.n_symbols, row.n_repeat_words) == (1_500_010, 1, 18)
    assert row.n_chunks == -(-row.n_bytes // 1024) > 10_000


def test_empty_input(spark):
    docs = create_documents_df(spark, {})
    assert assess_quality(docs).collect() == drop_low_quality(docs).collect() == []
    assert fit_bands(assess_quality(docs)) == ()


def test_fitted_bands_keep_non_latin_prose(spark, ordinary):
    devanagari = ordinary.translate({code: code + 0x8B4 for code in range(0x61, 0x7B)})
    texts = [devanagari[n * 1600 :][:size] for n in range(60) for size in (400, 1500)]
    docs = create_documents_df(
        spark, dict(enumerate([*texts, _generate_noise_text(100)]))
    )
    assessed_df = assess_quality(docs)
    rules = replace(QualityRules(), bands=fit_bands(assessed_df))
    kept_by_id = collect_by_id(assess_quality(docs, rules), "kept")
    assert (
        assessed_df.filter("kept").count() < 20
        and sum(kept_by_id.values()) > 110
        and not kept_by_id[120]
    )


def test_job_matches_reference_sql_and_keeps_high_quality_documents(spark, sample_dir):
    result_df = jobs.quality_rules(spark, sample_dir)
    expected = run_sql(sample_dir, jobs_sql.QUALITY_COUNTS_SQL)
    assert_same_rows(result_df.select(*expected[0]), expected)
    texts = read_documents(sample_dir)
    assert collect_by_id(result_df, "kept") == {
        doc_id: _passes_reference_filter(text) for doc_id, text in texts.items()
    }
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    high_quality_df = result_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND NOT base_failed"
    )
    assert high_quality_df.filter("kept").count() >= 0.99 * high_quality_df.count()
