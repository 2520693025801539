"""Test the n-gram automaton against recursively defined interpolated Kneser-Ney smoothing."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs
from ledgerwatch.llm.language_model import estimate_discount, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    create_dirty_documents_df,
    split_normalized_words,
)


class ReferenceLanguageModel:
    """Kneser-Ney model that stores counts in dictionaries and computes probabilities recursively."""

    def __init__(self, texts: list, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.counts = Counter()
        self.totals = Counter()
        self.kinds = Counter()
        self.discounts = {}
        for size in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[size] = estimate_discount(
                counts_of_counts[1], counts_of_counts[2]
            )
            self.counts += counts
            self.totals += Counter(ngram[:-1] for ngram in counts.elements())
            self.kinds += Counter(ngram[:-1] for ngram in counts)
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ["start"] * (self.order - 1) + split_normalized_words(text) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        discount = self.discounts[len(ngram)]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = max(self.counts[ngram] - discount, 0)
        return (
            discounted_count + discount * self.kinds[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def row(self, text: str | None) -> tuple:
        word_counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        total = self.words.total()
        base_score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(self.words) + 1)))
            for n in word_counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(word_counts), sum(map(bool, word_counts)), total, base_score, score


def _generate_texts() -> dict:
    rng = random.Random(1)
    texts = [generate_random_text(rng, rng.randint(1, 150), 40) for _ in range(60)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *texts,
            *texts[:9],
            generate_random_text(rng, 20_000, 3000),
        ]
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(list(_generate_texts().values()), 3)
    for context in [
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w1"),
        (b"w1", b"new"),
    ]:
        words = [*model.words, "unknown"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, order):
    texts = _generate_texts()
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id % 3], order
    )
    scores_df = score_documents(
        create_dirty_documents_df(spark, texts), F.col("doc_id") % 3 == 0, order
    )
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual == {
        i: pytest.approx(model.row(text), rel=1e-9) for i, text in texts.items()
    }


def test_chunked_training_and_scoring_match_reference_model(spark):
    rng = random.Random(2)
    boundary_cases = [
        "w1" + " " * 700 + "w2 w3",
        "é" * 400 + " w1 w2",
        "w1 w2 w3" + "\n" * 700,
        " " * 700,
    ]
    texts = assign_doc_ids(
        [
            None,
            "w1 w2",
            *boundary_cases * 2,
            *[generate_random_text(rng, 300, 12) for _ in range(6)],
        ]
    )
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id % 3], 3
    )
    scores_df = score_documents(
        create_documents_df(spark, texts), F.col("doc_id") % 3 == 0, piece_bytes=256
    )
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual == {
        i: pytest.approx(model.row(text), rel=1e-9) for i, text in texts.items()
    }


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = jobs.language_scores(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 100
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: "a b", 2: None}], ids=["no rows", "all held out"]
)
def test_empty_training_set(spark, texts):
    scores_df = score_documents(
        create_documents_df(spark, texts), held_out=True, order=2
    )
    assert collect_by_id(scores_df, "n_known", "base_score", "score") == dict.fromkeys(
        texts, (0, 0, 0)
    )
