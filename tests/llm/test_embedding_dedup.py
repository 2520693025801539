"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

import numpy as np

from ledgerwatch.llm.embedding_dedup import LshParams, find_near_duplicate_vectors
from ledgerwatch.llm.vector_links import count_links
from ledgerwatch.sources.workspace import Workspace
from tests.llm.corpora import (
    collect_by_id,
    compute_reference_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def _make_vector_at_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return 3 * (
        cosine * unit + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(orthogonal)
    )


def _brute_force_components(vectors: np.ndarray, labels: list[int]) -> dict:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (normalized @ normalized.T >= 0.98) & np.equal.outer(labels, labels), 1
    )
    return compute_reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )


def _find_near_duplicates(
    spark, vectors: np.ndarray, labels: list[int], **options
) -> dict:
    vectors_df = spark.createDataFrame(
        zip(range(len(labels)), vectors.tolist(), labels), SCHEMA
    )
    return collect_by_id(
        find_near_duplicate_vectors(vectors_df.coalesce(2), **options),
        "n_links",
        "component_id",
    )


def test_recall_with_window_much_smaller_than_input(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3000, 32))
    above_threshold = [
        _make_vector_at_cosine(rng, vector, 0.9801) for vector in base[:300]
    ]
    below_threshold = [
        _make_vector_at_cosine(rng, vector, 0.9799) for vector in base[300:600]
    ]
    vectors = np.vstack([base, above_threshold, below_threshold])
    actual = _find_near_duplicates(spark, vectors, [1] * 3600, window=4)
    expected = _brute_force_components(vectors, [1] * 3600)
    assert all(actual[vec_id] in (expected[vec_id], (0, vec_id)) for vec_id in expected)
    assert sum(degree for degree, _ in actual.values()) >= 0.98 * 600


def test_lsh_params_maintain_bucket_size_and_recall_as_label_grows():
    lsh_params = LshParams(0.98, window=256, least_bits=16, least_passes=12)
    bit_match_prob = 1 - np.arccos(0.98) / np.pi
    assert (lsh_params.bits(10**6), lsh_params.passes(10**6)) == (16, 12)
    for num_vectors in (10**power for power in range(7, 13)):
        bits = lsh_params.bits(num_vectors)
        passes = lsh_params.passes(num_vectors)
        assert 32 <= num_vectors / 2**bits <= 64 and passes < 50
        assert 1 - (1 - bit_match_prob**bits) ** passes >= 0.994


def test_recall_when_labels_use_different_hash_bit_counts(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(3000, 32))
    vectors = np.vstack(
        [base, [_make_vector_at_cosine(rng, vector, 0.9801) for vector in base[:300]]]
    )
    labels = [int(i % 3000 < 3) for i in range(3300)]
    actual = _find_near_duplicates(
        spark, vectors, labels, window=4, passes=2, bucket_bits=2
    )
    expected = _brute_force_components(vectors, labels)
    assert all(actual[vec_id] in (expected[vec_id], (0, vec_id)) for vec_id in expected)
    assert sum(degree for degree, _ in actual.values()) >= 0.97 * 600


def test_clusters_chains_duplicates_and_labels_match_brute_force(spark):
    rng = np.random.default_rng(2)
    center, other = rng.normal(size=(2, 16))
    chain = [
        [np.cos(step * 0.15), np.sin(step * 0.15), *[0] * 14] for step in range(20)
    ]
    cluster = [_make_vector_at_cosine(rng, center, 0.99) for _ in range(80)]
    vectors = np.vstack([chain, cluster, [cluster[0]] * 50, [other] * 4])
    labels = [1] * 152 + [2] * 2
    assert _find_near_duplicates(
        spark, vectors, labels, passes=2
    ) == _brute_force_components(vectors, labels)


def test_finds_all_links_in_dense_cluster_larger_than_all_windows(spark):
    rng = np.random.default_rng(3)
    center = rng.normal(size=16)
    cluster = [
        _make_vector_at_cosine(rng, center, cosine)
        for cosine in rng.uniform(0.988, 1, 500)
    ]
    vectors = np.vstack([rng.normal(size=(100, 16)), cluster, cluster[:20]])
    assert _find_near_duplicates(
        spark, vectors, [1] * 620, passes=3, window=8
    ) == _brute_force_components(vectors, [1] * 620)


def test_finds_near_duplicates_among_similar_vectors_below_threshold(spark):
    rng = np.random.default_rng(5)
    center = rng.normal(size=64)
    similar = [_make_vector_at_cosine(rng, center, 0.95**0.5) for _ in range(2000)]
    near_duplicates = [
        _make_vector_at_cosine(rng, vector, 0.981) for vector in similar[:200]
    ]
    transitive_duplicates = [
        _make_vector_at_cosine(rng, vector, 0.981) for vector in near_duplicates[:50]
    ]
    vectors = np.vstack(
        [similar, near_duplicates, transitive_duplicates, near_duplicates[:10]]
    )
    actual = _find_near_duplicates(spark, vectors, [1] * 2260, window=8)
    expected = _brute_force_components(vectors, [1] * 2260)
    assert max(degree for degree, _ in expected.values()) < 8
    for vec_id, (degree, component_id) in actual.items():
        assert (
            degree <= expected[vec_id][0]
            and expected[component_id][1] == expected[vec_id][1]
        )
    linked_ids = [vec_id for vec_id, (degree, _) in expected.items() if degree]
    assert (
        np.mean([actual[vec_id] == expected[vec_id] for vec_id in linked_ids]) >= 0.98
    )


def test_link_counts_are_exact_across_cells_with_and_without_core(spark):
    rng = np.random.default_rng(4)
    center = rng.normal(size=8)
    groups = [
        [
            _make_vector_at_cosine(rng, center, cosine)
            for cosine in rng.uniform(min_cosine, max_cosine, 60)
        ]
        for min_cosine, max_cosine in [(0.999, 1), (0.97, 1), (0.97, 0.98)]
    ]
    rows, expected = [], {}
    for component_id, group in enumerate([*groups, [center], [center, -center]]):
        normalized = group / np.linalg.norm(group, axis=1, keepdims=True)
        copy_counts = rng.integers(1, 4, len(group))
        for vector, copy_count, match_count in zip(
            group, copy_counts, (normalized @ normalized.T >= 0.98) @ copy_counts
        ):
            expected[len(rows)] = match_count - 1
            rows.append((len(rows), component_id, int(copy_count), vector.tolist()))
    schema = "class_id long, component_id long, copies long, embedding array<double>"
    with Workspace(spark) as workspace:
        classes_df = spark.createDataFrame(rows, schema).coalesce(2)
        assert (
            dict(count_links(classes_df, 0.98, workspace, cell_vectors=7).collect())
            == expected
        )


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(30, [1e-300, 2e-300], 1), (31, [1e300, 2e300], 1), (32, [1.0, 2.0], 1)]
    rows += [(32, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2)
    )
    actual = collect_by_id(
        find_near_duplicate_vectors(vectors_df, passes=1),
        "n_links",
        "component_id",
        "kept",
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in [*range(14), 20, 21, 22]}
    assert actual == singletons | {
        30: (2, 30, True),
        31: (2, 30, False),
        32: (2, 30, False),
    }


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMA).limit(0), passes=1
        ).count()
        == 0
    )
