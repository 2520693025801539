"""Test the block-max index and toxicity scores against dense dot products and held-out labels."""

import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs
from ledgerwatch.llm.arrays import RaggedArray, lengths_to_offsets
from ledgerwatch.llm.block_max import BlockMaxIndex, SparseVectors
from ledgerwatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ledgerwatch.llm.transfer import broadcast
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_random_text,
    create_dirty_documents_df,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for insults in these tests.
INSULTS = ["grobnik", "flarnish", "zümbat"]


def _to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        RaggedArray(terms, lengths_to_offsets((dense > 0).sum(axis=1))),
        dense[rows, terms],
    )


@pytest.mark.parametrize(
    "k, long_lists, block_rows", [(1, 30, 4), (7, 9, 16), (400, 0, 64)]
)
def test_index_returns_exact_top_k_including_ties(k, long_lists, block_rows):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    indexed, queries = dense[:300], dense[300:]
    index = BlockMaxIndex(
        [*map(_to_sparse_vectors, np.split(indexed, 3))], 30, long_lists, block_rows
    )
    rows, products = index.search(_to_sparse_vectors(queries), k)
    for actual_rows, scores, all_scores in zip(rows, products, queries @ indexed.T):
        top_k = [
            row for row in np.argsort(-all_scores, kind="stable")[:k] if all_scores[row]
        ]
        assert actual_rows.tolist() == top_k + [-1] * (k - len(top_k))
        assert scores[: len(top_k)].tolist() == all_scores[top_k].tolist()


def test_search_prunes_blocks_with_low_upper_bounds(monkeypatch):
    rng = np.random.default_rng(0)
    topics = np.repeat(np.eye(8), 5, axis=1)[rng.integers(8, size=2000)]
    dense = topics * rng.integers(1, 9, topics.shape) / 8 + 1 / 64
    index = BlockMaxIndex([_to_sparse_vectors(dense)], 40, block_rows=20)
    read_counts = []
    read_blocks = index._read_blocks
    monkeypatch.setattr(
        index,
        "_read_blocks",
        lambda *args: read_counts.append(args[1].sum()) or read_blocks(*args),
    )
    _, products = index.search(_to_sparse_vectors(dense[:50]), 5)
    assert products.tolist() == (-np.sort(-dense[:50] @ dense.T)[:, :5]).tolist()
    assert sum(read_counts) < 0.2 * 50 * 100


def test_held_out_accuracy_and_calibration(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = jobs.toxicity_scores(spark, large_dir).where("held_out")
    result_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert result_pdf.predicted[result_pdf.toxic == 1].mean() >= 0.85
    assert result_pdf.predicted[result_pdf.toxic == 0].mean() <= 0.01
    assert ((result_pdf.score - result_pdf.toxic) ** 2).mean() <= 0.02
    assert result_pdf.score.mean() == pytest.approx(result_pdf.toxic.mean(), abs=0.02)


def test_handles_dirty_input_and_reports_evidence(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_random_text(rng, 60) for doc_id in range(200)}
    texts |= {i: f"{texts[i]} {' '.join(rng.sample(INSULTS, 2))}" for i in range(40)}
    labels = [(doc_id, int(doc_id < 40)) for doc_id in texts]
    labels += [(0, 0), (50, None), (None, 1), (999_999, 1)]
    non_toxic = {
        1000 + n: text
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_random_text(rng, 50_000) * 40]
        )
    }
    toxic = {2000: f"{generate_random_text(rng, 50)} ZÜMBAT, Grobnik!"}
    docs_df = create_dirty_documents_df(spark, texts | non_toxic | toxic)
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=150
    )
    assert len(model.doc_ids) == 150

    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == docs_df.count()
    assert {row.doc_id for row in scored if row.predicted} == {*range(40), 2000}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    (evidence,) = [row.evidence for row in scored if row.doc_id == 2000]
    assert (
        all(neighbor.doc_id < 40 and neighbor.toxic == 1 for neighbor in evidence)
        and evidence
    )

    filtered_df = drop_toxic(docs_df, model)
    expected_df = docs_df.where(
        ~F.col("doc_id").isin(*range(40), 2000) | F.col("doc_id").isNull()
    )
    assert sorted(filtered_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_scores_and_neighbors_match_brute_force_over_full_vocabulary(spark):
    rng = random.Random(2)
    texts = [generate_random_text(rng, 60, vocabulary=3000) for _ in range(300)]
    for doc_id in [*range(24), *range(100, 110)]:
        texts[doc_id] += f" {INSULTS[doc_id % 2]}"
    texts += [f"{texts[70]} unseen", "wholly unknown", ""]
    toxic = np.array([doc_id < 22 or doc_id % 25 == 0 for doc_id in range(100)])
    docs_df = create_documents_df(spark, dict(enumerate(texts)))
    labels = [(doc_id, int(label)) for doc_id, label in enumerate(toxic)]
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    actual = collect_by_id(score_toxicity(docs_df, model), "score", "evidence")

    vocab = sorted({word for text in texts for word in text.split()})
    counts = np.array(
        [[tokens.count(word) for word in vocab] for tokens in map(str.split, texts)]
    )
    has_term = counts[:100] > 0
    observed = np.array(
        [
            [mask[label].sum(axis=0) for label in (toxic, ~toxic)]
            for mask in (has_term, ~has_term)
        ]
    )
    expected_counts = observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / 100
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected_counts, 1e-9))
    ).sum(axis=(0, 1))
    term_boost = np.clip(
        (g_statistic / 10.83) ** 2 * (observed[0, 0] > observed[0, 1]), 1, 30
    )
    doc_freq = np.where(has_term.any(axis=0), (counts > 0).sum(axis=0), 1)
    weights = np.sqrt(counts) * (np.log(304 / (1 + doc_freq)) + 1) * term_boost
    normalized = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)

    def compute_knn_score(cosines: np.ndarray) -> tuple[float, list[int]]:
        top_k = [row for row in np.argsort(-cosines, kind="stable")[:9] if cosines[row]]
        vote = (
            np.average(toxic[top_k], weights=1 / (2.01 - 2 * cosines[top_k]))
            if top_k
            else 0
        )
        return 1 / (1 + np.exp(-model.slope * vote - model.intercept)), top_k

    cosines = normalized @ normalized[:100].T
    for doc_id, (score, evidence) in actual.items():
        expected_score, top_k = compute_knn_score(cosines[doc_id])
        assert [(neighbor.doc_id, neighbor.toxic) for neighbor in evidence] == [
            labels[row] for row in top_k
        ]
        assert [neighbor.cosine for neighbor in evidence] == pytest.approx(
            cosines[doc_id, top_k], abs=1e-6
        )
        assert score == pytest.approx(expected_score, abs=1e-4)
    # At the Platt scaling optimum, the leave-one-out scores and smoothed labels have the same sum.
    np.fill_diagonal(cosines, 0)
    smoothed_label_sum = 25 * 26 / 27 + 75 / 77
    assert sum(compute_knn_score(row)[0] for row in cosines[:100]) == pytest.approx(
        smoothed_label_sum, abs=1e-3
    )


def test_broadcast_index_unpickles_without_package_installed(spark):
    broadcast_index = broadcast(
        spark, BlockMaxIndex([_to_sparse_vectors(np.eye(2))], 2)
    )
    script = "import pickle, sys; sys.modules['ledgerwatch'] = None; pickle.load(sys.stdin.buffer)"
    with open(broadcast_index._path, "rb") as pickle_file:
        subprocess.run([sys.executable, "-c", script], stdin=pickle_file, check=True)


@pytest.mark.parametrize(
    "texts, labels",
    [
        ({}, []),
        ({1: "a", 2: None}, []),
        ({1: "a", 2: "b", 3: "c"}, [(1, 0), (2, 0), (3, 1)]),
    ],
    ids=["no rows", "no labels", "no telling word"],
)
def test_predicts_non_toxic_without_training_signal(spark, texts, labels):
    docs_df = create_documents_df(spark, texts)
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA).coalesce(1)
    )
    assert collect_by_id(score_toxicity(docs_df, model), "predicted") == dict.fromkeys(
        texts, 0
    )
