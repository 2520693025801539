"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import jaccard, jobs
from ledgerwatch.llm.arrays import RaggedArray, lengths_to_offsets
from ledgerwatch.llm.jaccard import (
    find_near_duplicates,
    find_similar_pairs,
    find_similar_sets,
)
from ledgerwatch.llm.jobs_sql import JACCARD_JOIN_SQL, JACCARD_LINKS_SQL
from tests.helpers import assert_same_rows, rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    compute_reference_components,
    apply_random_edits,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    create_dirty_documents_df,
    split_normalized_words,
)


def _shingles(text: str | None, width: int) -> frozenset:
    words = tuple(split_normalized_words(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(words[start : start + width] for start in starts)


def _find_similar_pairs(sets: dict, threshold_percent: int) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sorted(sets.items()), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def _generate_texts() -> dict:
    rng = random.Random(1)
    base = generate_random_text(rng, 120)
    footer = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 30_000)
    edit_chain = [generate_random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))

    def make_variants(template: str, n_unique_words: int, prefix: str) -> list[str]:
        return [
            " ".join([template, *(f"{prefix}{n}-{i}" for i in range(n_unique_words))])
            for n in range(12)
        ]

    template_a = generate_random_text(rng, 44)
    template_b = generate_random_text(rng, 44)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *[
                "a b c d e f g h",
                "a b c d e f g h i",
                "A  b c d e f g",
                "a b c d",
                "a b c d a",
            ],
            *edit_chain,
            *[base] * 30,
            *[
                template_a,
                *make_variants(template_a, 5, "near"),
                *make_variants(template_a, 8, "far"),
                *make_variants(template_b, 8, "x"),
            ],
            *[apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(90)],
            *[
                f"{generate_random_text(rng, rng.randint(1, 30))} {footer}"
                for _ in range(50)
            ],
            *[long_text, apply_random_edits(rng, long_text, 300)],
        ]
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 14), min_size=1), st.integers(0, 2)),
        min_size=2,
    ),
    st.integers(1, 100),
    st.booleans(),
)
@settings(deadline=None, max_examples=300)
def test_finds_every_similar_pair_exactly_once(
    set_specs, threshold_percent, cross_cell
):
    tokens = [sorted(shared) for shared, _ in set_specs]
    sets = {
        i: shared | {(i, n) for n in range(n_unique)}
        for i, (shared, n_unique) in enumerate(set_specs)
    }
    split = len(set_specs) // 2 if cross_cell else None
    token_array = RaggedArray(
        np.concatenate(tokens), lengths_to_offsets(list(map(len, tokens)))
    )
    matches = find_similar_sets(
        token_array, np.array(list(map(len, sets.values()))), threshold_percent, split
    )
    assert sorted(
        (a, b, n)
        for b, neighbors, overlaps in matches
        for a, n in zip(neighbors, overlaps)
    ) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in _find_similar_pairs(sets, threshold_percent)
        if not split or a < split <= b
    ]


def test_components_and_link_counts_match_brute_force(spark):
    texts = _generate_texts()
    sets = {doc_id: _shingles(text, 5) for doc_id, text in texts.items()}
    components = compute_reference_components(texts, _find_similar_pairs(sets, 80))
    result_df = find_near_duplicates(
        create_dirty_documents_df(spark, texts), cell_classes=8
    )
    assert collect_by_id(result_df, "n_shingles", "n_links", "component_id") == {
        doc_id: (len(sets[doc_id]), *components[doc_id]) for doc_id in texts
    }


@pytest.mark.parametrize("cell_classes", [1, 8])
def test_components_without_link_counts_match_brute_force(spark, cell_classes):
    texts = _generate_texts()
    components = compute_reference_components(
        texts,
        _find_similar_pairs({i: _shingles(text, 5) for i, text in texts.items()}, 80),
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), cell_classes=cell_classes, count_links=False
    )
    assert collect_by_id(result_df, "component_id") == {
        doc_id: root for doc_id, (_, root) in components.items()
    }


def test_candidate_pairs_scale_linearly_with_near_duplicate_group_size(
    spark, monkeypatch
):
    def spy_cell_pairs(sets, visits):
        cells_df = original_cell_pairs(sets, visits)
        pair_counts[-1] += sum(
            size**2 for _, size in cells_df.groupBy("pair").count().collect()
        )
        return cells_df

    pair_counts = []
    original_cell_pairs = jaccard._cell_pairs
    monkeypatch.setattr(jaccard, "_cell_pairs", spy_cell_pairs)
    base = generate_random_text(random.Random(1), 200, vocabulary=10**6)
    for size in (400, 800):
        # Each suffix is shared by two texts, so the group does not collapse into one class.
        docs = create_documents_df(
            spark, {n: f"{base} end{n // 2}" for n in range(size)}
        )
        pair_counts.append(0)
        result_df = find_near_duplicates(docs, cell_classes=8, count_links=False)
        assert set(collect_by_id(result_df, "component_id").values()) == {0}
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_class_pairs_with_custom_shingle_width_and_threshold(spark):
    texts = _generate_texts()
    sets = {doc_id: _shingles(text, 3) for doc_id, text in texts.items()}
    result = find_similar_pairs(create_documents_df(spark, texts), width=3, percent=55)
    members = collect_by_id(result.members, "class_id", "mutual")
    pairs = {
        (left_id, right_id): similarity
        for left_id, right_id, similarity in rows(result.pairs)
    }
    assert len(pairs) == result.pairs.count()
    assert pairs == {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }

    def is_linked(left_id: int, right_id: int) -> bool:
        (a, mutual), (b, _) = sorted([members[left_id], members[right_id]])
        return mutual if a == b else (a, b) in pairs

    assert [
        pair for pair in combinations(sorted(texts), 2) if is_linked(*pair)
    ] == _find_similar_pairs(sets, 55)
    assert (
        len(
            {
                members[doc_id]
                for doc_id, text in texts.items()
                if "near" in (text or "")
            }
        )
        == 1
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_job_matches_reference_sql(spark, sample_dir, count_links):
    expected = run_sql(
        sample_dir, JACCARD_LINKS_SQL if count_links else JACCARD_JOIN_SQL
    )
    assert_same_rows(jobs.jaccard_join(spark, sample_dir, count_links), expected)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}], ids=["no rows", "no words"])
def test_empty_input_has_no_duplicates(spark, texts):
    assert collect_by_id(
        find_near_duplicates(create_documents_df(spark, texts)), "kept"
    ) == dict.fromkeys(texts, True)
