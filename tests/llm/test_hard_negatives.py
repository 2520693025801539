"""Test the anchor tree's score bounds and compare mined triples with brute force and SQL."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs, jobs_sql
from ledgerwatch.llm.anchor_tree import (
    NO_PARENT,
    rescore_along_tree,
    build_spanning_tree,
)
from ledgerwatch.llm.hard_negatives import (
    BlockConfig,
    assign_anchor_blocks,
    mine_hard_negatives,
)
from ledgerwatch.sources.workspace import Workspace
from tests.helpers import assert_same_rows, rows, run_sql
from tests.llm.corpora import inject_task_failure, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def _is_anchor():
    return F.col("vec_id") % 10 == 0


def _brute_force_hard_negatives(
    records: list[tuple], window: tuple[int, int] = (80, 100)
) -> list[tuple]:
    valid = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label) and None not in vector
        if all(map(math.isfinite, vector))
    }
    triples = []
    for anchor, (anchor_vector, label) in valid.items():
        scores = {
            n: sum(x * y for x, y in zip(anchor_vector, row))
            for n, (row, _) in valid.items()
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [
            n for n in ranked if valid[n][1] == label and anchor % 10 == 0
        ][:5]:
            low, high = (percent * scores[positive] for percent in window)
            negatives = [
                n
                for n in ranked
                if valid[n][1] != label and low <= 100 * scores[n] <= high
            ]
            triples += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[:5], start=1)
            ]
    return sorted(triples)


def test_builds_minimum_spanning_tree():
    anchors = np.random.default_rng(0).integers(-9, 9, (40, 3)).astype(float)
    distances = np.linalg.norm(anchors[:, None] - anchors, axis=2)
    components, mst_weight = np.arange(40), 0
    for u, v in zip(*np.unravel_index(distances.argsort(axis=None), distances.shape)):
        if components[u] != components[v]:
            mst_weight += distances[u, v]
            components[components == components[u]] = components[v]
    parents = build_spanning_tree(anchors)
    assert parents.tolist().count(NO_PARENT) == 1
    assert distances[np.arange(1, 40), parents[1:]].sum() == pytest.approx(mst_weight)


def test_bounds_prune_most_clustered_rows_without_losing_matches():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 32))
    vectors = np.floor(45 * rng.normal(centroids[rng.integers(0, 20, 4000)], 0.05))
    anchors = vectors[:400]
    exact_scores = anchors @ vectors.T
    windows = [
        [(int(0.8 * max_score), int(max_score))]
        for max_score in exact_scores.max(axis=1)
    ]
    rescored_counts = {}
    for anchor, candidates, scores in rescore_along_tree(
        anchors, build_spanning_tree(anchors), windows, vectors
    ):
        assert scores.tolist() == exact_scores[anchor, candidates].tolist()
        assert set(
            np.flatnonzero(exact_scores[anchor] >= windows[anchor][0][0])
        ) <= set(candidates)
        rescored_counts[anchor] = len(candidates)
    assert (
        len(rescored_counts) == 400
        and sum(rescored_counts.values()) < 0.2 * exact_scores.size
    )


@pytest.mark.parametrize(
    "blocks, window",
    [(BlockConfig(), (80, 100)), (BlockConfig(7, 60, 3), (50, 110))],
    ids=["one", "many"],
)
def test_triples_match_brute_force_with_ties_and_edge_cases(spark, blocks, window):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 6, (300, 4)) / 7
    vectors[::3] = vectors[1]
    records = [
        (n - 50, row.tolist(), int(rng.integers(3))) for n, row in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.5],
        [0.5, None],
        [math.nan, 1.0],
        [-math.inf],
        [-1.0] * 6,
    ]
    records += [(1000 + 10 * n, vector, 0) for n, vector in enumerate(edge_cases)]
    records += [(None, [1.0], 0), (2000, [1.0], None), (2010, [1.0], 8), *records[:20]]
    records += [(2020, [1.0], 9), (2021, [-1.0], 9)]
    embeddings_df = with_conflicting_columns(
        inject_task_failure(spark.createDataFrame(records, SCHEMA))
    )
    result_df = mine_hard_negatives(
        embeddings_df, _is_anchor(), window_percent=window, blocks=blocks
    )
    assert rows(result_df) == _brute_force_hard_negatives(records, window)


def test_scores_are_exact_beyond_double_precision(spark):
    large = 2.0**22
    records = [(0, [large, 1 / 256], 0), (1, [large, 5 / 256], 0), (9, [1e30, 0.0], 1)]
    records += [(n, [large, n / 256], 1) for n in range(2, 8)]
    actual = rows(
        mine_hard_negatives(spark.createDataFrame(records, SCHEMA), _is_anchor())
    )
    assert actual == _brute_force_hard_negatives(records)
    assert [score - 2**60 for *_, score in actual] == [5, 4, 3, 2]


@pytest.mark.parametrize("table", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [1.0], 0)]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, table):
    assert (
        rows(mine_hard_negatives(spark.createDataFrame(table, SCHEMA), _is_anchor()))
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.HARD_NEGATIVES_SQL)
    assert expected
    assert_same_rows(jobs.hard_negatives(spark, sample_dir), expected)


def test_clustered_anchor_blocks_rescore_fewer_rows_than_random_blocks(spark):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(60, 32))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(60, size=1200)] + rng.normal(0, 0.005, (1200, 32))
    quantized = np.floor(256 * vectors)

    def count_rescored(block_ids: np.ndarray) -> int:
        total = 0
        for anchors in (
            quantized[block_ids == block] for block in np.unique(block_ids)
        ):
            windows = [
                [(0.8 * (anchor @ anchor), anchor @ anchor)] for anchor in anchors
            ]
            traversal = rescore_along_tree(
                anchors, build_spanning_tree(anchors), windows, quantized
            )
            total += sum(len(candidates) for _, candidates, _ in traversal)
        return total

    embeddings_df = spark.createDataFrame(
        [(*row, 0) for row in enumerate(vectors.tolist())], SCHEMA
    )
    with Workspace(spark) as workspace:
        assignments_df = assign_anchor_blocks(embeddings_df.coalesce(2), 40, workspace)
        _, block_ids = np.array(rows(assignments_df, "vec_id", "anchor_block")).T
    assert np.bincount(block_ids).tolist() == [40] * 30
    assert count_rescored(block_ids) < count_rescored(np.arange(1200) % 30) / 3
