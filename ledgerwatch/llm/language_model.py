"""Score documents with a Kneser-Ney n-gram model represented as a weighted backoff automaton.

The model is not pruned, so it grows with the training corpus and does not fit on a single
machine. It stays distributed as count tables, one per n-gram order. Each block of documents
receives the global statistics for its own n-grams, builds only the states and arcs that its texts
can reach, and traverses that automaton to compute scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    splitmix64,
    sort_with_indices,
)
from ledgerwatch.llm.corpus import select_document_texts
from ledgerwatch.llm.pieces import CHUNK_BYTES, WordChunker
from ledgerwatch.llm.tally import BlockedCorpus, BlockTotals
from ledgerwatch.llm.words import hash_words
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

DISCOUNT_RANGE = (0.1, 0.95)

_START, _END = splitmix64(np.array([1, 2], np.uint64))
_ROOT_STATE = 0
_TOKENS_PER_LANE = 64
_NGRAM_KEY_BYTES = 6

# Column indices of the per-n-gram statistics. _COUNT is the raw frequency at the highest order and
# the number of distinct preceding words at lower orders. For an n-gram used as a context,
# _CONTINUED is the sum of its continuations' counts and _CONTINUATIONS is how many there are.
# _OCCURRENCES is the raw frequency, stored for unigrams only.
_COUNT, _CONTINUED, _CONTINUATIONS, _OCCURRENCES = range(4)

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class SmoothingParams(NamedTuple):
    """Global smoothing parameters shared by all blocks. `discounts[0]` is the unigram discount."""

    discounts: Sequence[float]
    tokens: int
    vocabulary: int
    root_count: int


class NgramLevel(NamedTuple):
    """Index of a block's n-grams of one order.

    `keys` holds the distinct n-gram hashes, `position` holds one token position for each key, and
    `at` maps each token position to its index in `keys`.
    """

    keys: np.ndarray
    position: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton whose states are n-gram contexts and whose arcs each consume a word.

    If a state has no arc for a word, its failure arc backs off to a shorter context. Arcs are
    sorted by `state * words + word`, and the root has an arc for every word. Weights are in log10
    space. A state depends only on the last `memory` words.
    """

    words: int
    memory: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and accumulated weights."""
        weights = np.zeros(len(states))
        matched_arcs = word_ids.astype(np.int64)
        pending = np.flatnonzero(states != _ROOT_STATE)
        states = states[pending].astype(np.int64)
        while len(pending):
            lookup_keys, sort_indices = sort_with_indices(
                states * self.words + word_ids[pending]
            )
            pending = pending[sort_indices]
            states = states[sort_indices]
            arc_indices = np.minimum(
                np.searchsorted(self.arcs, lookup_keys), len(self.arcs) - 1
            )
            has_arc = self.arcs[arc_indices] == lookup_keys
            matched_arcs[pending[has_arc]] = arc_indices[has_arc]
            pending = pending[~has_arc]
            states = states[~has_arc]
            weights[pending] += self.failure_weights[states]
            states = self.failure_targets[states].astype(np.int64)
            pending = pending[states != _ROOT_STATE]
            states = states[states != _ROOT_STATE]
        return self.arc_targets[matched_arcs], weights + self.arc_weights[matched_arcs]

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in a stream, given the preceding words.

        The stream is split into fixed-length lanes that advance in lockstep. Each lane starts
        `memory` words early so that it reaches the previous lane's final state. The first lane
        wraps around and takes its context from the end of the stream.
        """
        lane_starts = np.arange(0, len(word_ids), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((_TOKENS_PER_LANE, len(lane_starts)))
        for offset in range(-self.memory, _TOKENS_PER_LANE):
            states, step_weights = self.step(
                states, word_ids.take(lane_starts + offset, mode="wrap")
            )
            weights[max(offset, 0)] = step_weights
        return weights.T.ravel()[: len(word_ids)]


def _build_token_stream(documents: pa.RecordBatch) -> RaggedArray:
    """Return each document's word hashes, wrapped in start and end tokens."""
    word_hashes = hash_words(documents["text"])
    offsets = lengths_to_offsets(word_hashes.lengths() + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _START
    tokens[concat_ranges(offsets[:-1] + 1, word_hashes.lengths())] = word_hashes.values
    return RaggedArray(tokens, offsets)


def _counted_token_mask(stream: RaggedArray, documents: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the tokens that contribute to counts and scores.

    Excludes start tokens, words that overlap the previous chunk, and the end token of every chunk
    except a document's last.
    """
    is_counted = np.ones(len(stream.values), bool)
    is_counted[concat_ranges(stream.bounds[:-1], 1 + documents["lead"].to_numpy())] = (
        False
    )
    is_counted[stream.bounds[1:] - 1] = documents["is_last"].to_numpy(
        zero_copy_only=False
    )
    return is_counted


def _build_ngram_level(stream: RaggedArray, order: int) -> NgramLevel:
    """Index the n-grams ending at each token, left-padding each document with start tokens."""
    keys = stream.values
    for _ in range(order - 1):
        keys = splitmix64(np.roll(keys, 1)) + stream.values
        keys[stream.bounds[:-1]] = _START
    return NgramLevel(*distinct(keys))


def _count(
    order: int, documents: pa.RecordBatch, above: BlockTotals | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a block's partial counts for `order`, using any `order + 1` totals in `above`."""
    stream = _build_token_stream(documents)
    level = _build_ngram_level(stream, order)
    sum_by_ngram = partial(np.bincount, minlength=len(level.keys))
    columns = []
    if above is not None:
        owned_positions = _build_ngram_level(stream, order + 1).position[above.owns]
        contexts = level.at[owned_positions - 1]
        context_totals = sum_by_ngram(contexts, above.sums[above.owns, _COUNT]).astype(
            np.int64
        )
        columns += [
            sum_by_ngram(level.at[owned_positions]),
            context_totals,
            sum_by_ngram(contexts),
        ]
    if above is None or order == 1:
        held_out = documents["held_out"].to_numpy(zero_copy_only=False)
        train_mask = np.repeat(~held_out, stream.lengths()) & _counted_token_mask(
            stream, documents
        )
        occurrences = sum_by_ngram(level.at[train_mask])
        columns.append(occurrences)
    return level.keys, np.column_stack(columns)


def _build_automaton(
    stream: RaggedArray,
    unigrams: NgramLevel,
    totals: Sequence[BlockTotals],
    smoothing: SmoothingParams,
) -> BackoffAutomaton:
    """Build the part of the interpolated model that `stream` can reach from per-order totals.

    Every n-gram below the highest order is a state. Arc weights already include the lower-order
    contributions, so a failure arc is followed only when a word has no arc.
    """

    def compute_backoff(
        num_continuations, context_total, discount: float
    ) -> np.ndarray:
        return np.where(
            context_total > 0,
            discount * num_continuations / np.maximum(context_total, 1),
            1.0,
        )

    discounts = smoothing.discounts
    counts = totals[0].sums[:, _COUNT]
    root_backoff = compute_backoff(
        smoothing.vocabulary, smoothing.root_count, discounts[0]
    )
    probs = np.maximum(counts - discounts[0], 0) / max(smoothing.root_count, 1)
    probs += root_backoff / (smoothing.vocabulary + 1)

    vocab_size = len(unigrams.keys)
    arcs = [np.arange(vocab_size)]
    arc_weights = [np.log10(probs)]
    arc_targets = [
        np.where(counts > 0, 1 + np.arange(vocab_size, dtype=np.int32), _ROOT_STATE)
    ]
    failure_weights = [np.zeros(1)]
    failure_targets = [np.full(1 + vocab_size, _ROOT_STATE, np.int32)]

    lower_level, lower_offset = unigrams, 1
    for order in range(2, len(totals) + 1):
        level = _build_ngram_level(stream, order)
        state_offset = lower_offset + len(lower_level.keys)
        lower_stats = totals[order - 2].sums
        counts = totals[order - 1].sums[:, _COUNT]
        backoff = compute_backoff(
            lower_stats[:, _CONTINUATIONS],
            lower_stats[:, _CONTINUED],
            discounts[order - 1],
        )
        failure_weights.append(np.log10(backoff))

        seen_ids = np.flatnonzero(counts).astype(np.int32)
        end_positions = level.position[seen_ids]
        contexts = lower_level.at[end_positions - 1]
        suffixes = lower_level.at[end_positions]
        discounted = (counts[seen_ids] - discounts[order - 1]) / np.maximum(
            lower_stats[contexts, _CONTINUED], 1
        )
        interpolated = np.minimum(discounted + backoff[contexts] * probs[suffixes], 1.0)
        arcs.append(
            (lower_offset + contexts).astype(np.int64) * vocab_size
            + unigrams.at[end_positions]
        )
        arc_weights.append(np.log10(interpolated))
        if order == len(totals):
            arc_targets.append(lower_offset + suffixes)
            break
        arc_targets.append(state_offset + seen_ids)
        failure_targets.append(lower_offset + lower_level.at[level.position])
        probs = np.zeros(len(level.keys))
        probs[seen_ids] = interpolated
        lower_level, lower_offset = level, state_offset

    # An end token has no continuations, so traversal backs off to the root with zero weight. From
    # there, the next document's start token (the same as the stream's first token) leads to the
    # start state.
    arc_weights[0][unigrams.at[0]], arc_targets[0][unigrams.at[0]] = (
        0.0,
        lower_offset + lower_level.at[0],
    )
    arcs, sort_indices = sort_with_indices(np.concatenate(arcs))
    return BackoffAutomaton(
        vocab_size,
        len(totals) - 1,
        arcs,
        np.concatenate(arc_weights)[sort_indices],
        np.concatenate(arc_targets)[sort_indices],
        np.concatenate(failure_weights),
        np.concatenate(failure_targets),
    )


def _score_block(
    smoothing: SmoothingParams, documents: pa.RecordBatch, *totals: BlockTotals
) -> pa.RecordBatch:
    stream = _build_token_stream(documents)
    unigrams = _build_ngram_level(stream, 1)
    log_probs = _build_automaton(stream, unigrams, totals, smoothing).traverse(
        unigrams.at
    )
    occurrences = totals[0].sums[:, _OCCURRENCES]
    unigram_log_probs = np.log10(
        (occurrences + 0.5) / (smoothing.tokens + 0.5 * (smoothing.vocabulary + 1))
    )
    is_counted = _counted_token_mask(stream, documents)
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "held_out": documents["held_out"],
            "n_tokens": stream.sums(is_counted),
            "n_known": stream.sums((occurrences[unigrams.at] > 0) & is_counted),
            "train_tokens": np.full(len(stream), smoothing.tokens),
            "base_score": stream.sums(unigram_log_probs[unigrams.at] * is_counted),
            "score": stream.sums(log_probs * is_counted),
        }
    )


def _aggregate_chunk_scores(chunks_df: DataFrame) -> DataFrame:
    """Sum chunk scores per document, using decimals to keep the results deterministic."""
    count_aggs = {name: F.sum(name) for name in ("n_tokens", "n_known")}
    score_aggs = {
        name: F.sum(F.col(name).cast("decimal(28,15)")).cast("double")
        for name in ("base_score", "score")
    }
    agg_exprs = [expr.alias(name) for name, expr in (count_aggs | score_aggs).items()]
    return (
        chunks_df.groupBy("doc_id", "held_out", "train_tokens")
        .agg(*agg_exprs)
        .select(*chunks_df.columns)
    )


def _summarise_counts(sums: np.ndarray) -> dict[str, int]:
    counts = sums[:, _COUNT]
    return {
        "ngrams": len(counts),
        "total": int(counts.sum()),
        "once": int((counts == 1).sum()),
        "twice": int((counts == 2).sum()),
        "occurrences": int(sums[:, _OCCURRENCES:].sum()),
    }


def estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Return Ney's discount estimate, n1 / (n1 + 2 * n2), clipped to `DISCOUNT_RANGE`.

    n1 and n2 are the numbers of n-grams with count 1 (singletons) and count 2 (doubletons).
    """
    return float(
        np.clip(
            num_singletons / max(num_singletons + 2 * num_doubletons, 1),
            *DISCOUNT_RANGE
        )
    )


def score_documents(
    docs_df: DataFrame,
    held_out: Column | bool = False,
    order: int = 3,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score all documents.

    A document's tokens are its ASCII-lowercased words plus one end token. The result has one row
    per document, including:

    - `n_tokens`: number of tokens in the document.
    - `n_known`: number of those tokens seen in training.
    - `train_tokens`: number of tokens in the training corpus.
    - `base_score`: log10 probability under a unigram model with add-0.5 smoothing.
    - `score`: log10 probability under the n-gram model.
    - `perplexity`: per-token perplexity derived from `score`.

    Both models treat all out-of-vocabulary words as one extra word. N-grams are identified by
    hash, so about four in a billion collide and share their counts with another.

    A null or empty text yields only the end token. With no training data, all scores are 0. A null
    `held_out` is treated as false. Rows with a null ID are dropped, and rows are deduplicated by
    ID, keeping the text that sorts last. Other columns are ignored, and empty input gives an empty
    result. Long texts are trained on and scored in full, in chunks of `piece_bytes`; each chunk
    resumes from the previous chunk's final state.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    held_out_col = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    with Workspace(docs_df.sparkSession) as workspace:
        corpus = BlockedCorpus(
            select_document_texts(docs_df, held_out_col),
            workspace,
            WordChunker(order - 1, piece_bytes),
        )
        tally_ngrams = partial(corpus.tally, key_bytes=_NGRAM_KEY_BYTES)
        count_tables = [tally_ngrams(partial(_count, order))]
        for lower_order in range(order - 1, 1, -1):
            count_tables.insert(
                0, tally_ngrams(partial(_count, lower_order), count_tables[0], width=3)
            )
        count_tables.insert(
            0, corpus.tally(partial(_count, 1), count_tables[0], width=4)
        )

        summaries = [table.summarise(_summarise_counts) for table in count_tables]
        smoothing = SmoothingParams(
            [
                estimate_discount(summary["once"], summary["twice"])
                for summary in summaries
            ],
            tokens=summaries[0]["occurrences"],
            vocabulary=summaries[0]["ngrams"],
            root_count=summaries[0]["total"],
        )
        scores_df = stage(
            _aggregate_chunk_scores(
                corpus.map(
                    partial(_score_block, smoothing), _SCORES_SCHEMA, *count_tables
                )
            )
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
