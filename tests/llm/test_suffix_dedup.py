"""Tests for repeated passage removal, compared with a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import jobs
from ledgerwatch.llm.suffix_dedup import (
    remove_repeated_passages,
    mark_duplicate_suffixes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    read_documents,
    create_dirty_documents_df,
)


def _brute_force_dedup(texts: dict, window: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        dup_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (passage := data[start : start + window]) in seen:
                dup_mask[start : start + window] = b"\1" * window
            seen.add(passage)
        spans = [match.span() for match in re.finditer(b"\1+", dup_mask)]
        retained = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", dup_mask)
        )
        result[doc_id] = (len(data), sum(dup_mask), spans, retained)
    return result


@given(st.text("ab", min_size=13, max_size=200), st.integers(1, 13))
@settings(deadline=None)
def test_radix_sort_marks_exactly_the_duplicate_suffixes(text, depth):
    starts = np.arange(len(text) - depth + 1)
    dup_mask = mark_duplicate_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, 0 * starts, depth
    )
    assert dup_mask.tolist() == [
        text.index(text[pos : pos + depth]) < pos for pos in starts
    ]


@pytest.mark.parametrize("window, bucket_windows", [(100, 150), (7, 1 << 16)])
def test_dedup_matches_brute_force(spark, window, bucket_windows):
    rng = random.Random(window)
    base = generate_random_text(rng, 300)
    boilerplate = generate_random_text(rng, 18)
    periodic = [rng.randbytes(n).hex()[:n] * (100 // n + 2) for n in range(2, 140, 3)]
    boundary_cases = [
        (rng.randbytes(n).hex()[:n] * 100)[: 100 + n - n % 2] for n in range(5, 70)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *periodic,
            *boundary_cases,
            *[
                base,
                base[:99],
                base[:100],
                base[5:105],
                "é" * 50 + "è",
                "é" * 51,
                "🙂" * 40,
            ],
            *[apply_random_edits(rng, base, 4) for _ in range(8)],
            *[
                f"{generate_random_text(rng, 25)} {boilerplate} {generate_random_text(rng, 25)}"
                for _ in range(60)
            ],
            generate_random_text(rng, 30_000) + base,
        ]
    )
    result_df = remove_repeated_passages(
        create_dirty_documents_df(spark, texts), window, bucket_windows
    )
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "spans", "kept"
    ) == _brute_force_dedup(texts, window)


def test_finds_duplicates_across_chunks_of_long_texts(spark):
    rng = random.Random(3)
    passage = generate_random_text(rng, 60)
    filler = generate_random_text(rng, 200)
    shifted = [
        f"{generate_random_text(rng, 70 + extra_words)} {passage[:100]}"
        for extra_words in range(0, 40, 5)
    ]
    texts = assign_doc_ids(
        [None, passage, f"{filler} {passage} {filler}", "é🙂x" * 300, *shifted]
    )
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), piece_bytes=401
    )
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "spans", "kept"
    ) == _brute_force_dedup(texts, 100)


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = {
        doc_id: (n_bytes, n_removed, len(spans), hashlib.sha256(retained).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, retained) in _brute_force_dedup(
            read_documents(sample_dir), 100
        ).items()
    }
    result_df = jobs.suffix_dedup(spark, sample_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["no rows", "no text"])
def test_handles_empty_input(spark, texts):
    assert collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts)), "text"
    ) == dict.fromkeys(texts, "")
