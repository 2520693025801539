"""Exact top-k search by dot product over sparse non-negative vectors.

Implements block-max MaxScore (Chakrabarti et al., 2011; Ding and Suel, 2011). Short posting lists
are scanned in full. The few long lists hold most postings and are split into blocks that store
their maximum weight. A block is scanned only if its score upper bound could reach the top k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    sort_with_indices,
)

_QUERY_BATCH_SIZE = 96


class SparseVectors(NamedTuple):
    """A batch of sparse vectors, stored as per-vector `terms` and aligned flat `weights`."""

    terms: RaggedArray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseVectors":
        """Select vectors by index, in the given order."""
        weights = RaggedArray(self.weights, self.terms.bounds)
        return SparseVectors(self.terms.take(indices), weights.take(indices).values)


class BlockMaxIndex:
    """An inverted index over batches of vectors whose weights are exactly representable in float32.

    All long posting lists share block boundaries, and rows with similar weights in those lists are
    clustered into the same block. `n_long_lists` and `block_rows` affect performance, not results.
    """

    def __init__(
        self,
        batches: Sequence[SparseVectors],
        n_terms: int,
        n_long_lists: int = 256,
        block_rows: int = 256,
    ):
        list_sizes = np.zeros(n_terms, np.int64)
        for batch in batches:
            list_sizes += np.bincount(batch.terms.values, minlength=n_terms)
        frequent_terms = np.argsort(-list_sizes, kind="stable")[:n_long_lists]
        self._list_of = np.full(n_terms, -1, np.int16)
        self._list_of[frequent_terms], list_sizes[frequent_terms] = (
            np.arange(len(frequent_terms)),
            0,
        )
        self._width = max(len(frequent_terms), 1)

        batch_offsets = lengths_to_offsets([len(batch.terms) for batch in batches])
        n_blocks = max(-(-batch_offsets[-1] // block_rows), 1)
        dense = np.zeros((n_blocks * block_rows, self._width), np.float32)
        for offset, batch in zip(batch_offsets, batches):
            dense[offset : offset + len(batch.terms)] = self._split(batch)[0]
        self._rows = np.lexsort((dense.sum(axis=1), dense.argmax(axis=1)))
        self._blocks = dense[self._rows].reshape(n_blocks, block_rows, self._width)
        self._maxima = self._blocks.max(axis=1).astype(float)

        self._starts = lengths_to_offsets(list_sizes)
        self._places = np.empty(self._starts[-1], np.min_scalar_type(len(self._rows)))
        self._weights = np.empty(self._starts[-1], np.float32)
        row_positions = np.argsort(self._rows)
        write_offsets = self._starts.copy()
        for offset, batch in zip(batch_offsets, batches):
            sparse = self._split(batch)[1]
            sorted_terms, order = sort_with_indices(sparse.terms.values)
            terms, counts = np.unique(sorted_terms, return_counts=True)
            postings = concat_ranges(write_offsets[terms], counts)
            self._places[postings] = row_positions[
                offset + sparse.terms.row_numbers()[order]
            ]
            self._weights[postings] = sparse.weights[order]
            write_offsets[terms] += counts

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and their dot products for each query, highest first.

        Ties are broken by lowest row index. If fewer than `k` rows share a term with the query,
        the result is padded with row -1 and score 0.
        """
        dense, sparse = self._split(queries)
        top_rows = np.full((len(dense), k), -1)
        top_scores = np.zeros((len(dense), k))
        query_order = np.argsort(dense.argmax(axis=1), kind="stable")
        for start in range(0, len(query_order), _QUERY_BATCH_SIZE):
            batch = query_order[start : start + _QUERY_BATCH_SIZE]
            query_idx, row_idx, scores = self._contenders(
                dense[batch], sparse.take(batch), k
            )
            order = np.lexsort((row_idx, -scores, query_idx))
            query_idx = query_idx[order]
            ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            in_top_k = ranks < k
            out_idx = batch[query_idx[in_top_k]], ranks[in_top_k]
            top_rows[out_idx], top_scores[out_idx] = (
                row_idx[order[in_top_k]],
                scores[order[in_top_k]],
            )
        return top_rows, top_scores

    def _split(self, vectors: SparseVectors) -> tuple[np.ndarray, SparseVectors]:
        """Split vectors into a dense matrix of long-list weights and a sparse remainder."""
        list_ids = self._list_of[vectors.terms.values]
        is_long = list_ids >= 0
        dense = np.zeros((len(vectors.terms), self._width))
        dense[vectors.terms.row_numbers()[is_long], list_ids[is_long]] = (
            vectors.weights[is_long]
        )
        terms = RaggedArray(
            vectors.terms.values[~is_long],
            lengths_to_offsets(vectors.terms.sums(~is_long)),
        )
        return dense, SparseVectors(terms, vectors.weights[~is_long])

    def _contenders(
        self, dense: np.ndarray, sparse: SparseVectors, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (query, row, exact score) arrays of candidates covering each query's top `k`."""
        scores = np.zeros((len(dense), *self._blocks.shape[:2]))
        max_scores = np.zeros(scores.shape[:2])
        vectors = zip(sparse.terms, RaggedArray(sparse.weights, sparse.terms.bounds))
        for query, (terms, weights) in enumerate(vectors):
            if len(terms):
                scores[query] = self._read_short_lists(terms, weights)
                max_scores[query] = scores[query].max(axis=1)
        upper_bounds = max_scores + dense @ self._maxima.T

        seed_blocks = upper_bounds.argmax(axis=1)
        is_seed = seed_blocks[:, None] == np.arange(len(self._blocks))
        self._read_blocks(dense, is_seed, scores, max_scores)
        threshold = np.maximum(
            _top_k_threshold(scores[np.arange(len(dense)), seed_blocks], k),
            _top_k_threshold(max_scores, k),
        )
        self._read_blocks(
            dense, (upper_bounds >= threshold) & ~is_seed, scores, max_scores
        )

        threshold = np.maximum(threshold, _top_k_threshold(max_scores, k))
        query, block = np.nonzero(max_scores >= threshold)
        pair_idx, row_in_block = np.nonzero(scores[query, block] >= threshold[query])
        query, block = query[pair_idx], block[pair_idx]
        return (
            query,
            self._rows[block * scores.shape[2] + row_in_block],
            scores[query, block, row_in_block],
        )

    def _read_short_lists(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._starts[terms]
        ends = self._starts[terms + 1]
        posting_slices = list(map(slice, starts.tolist(), ends.tolist()))
        contributions = np.repeat(weights.astype(float), ends - starts)
        contributions *= np.concatenate(
            [self._weights[postings] for postings in posting_slices]
        )
        row_positions = np.concatenate(
            [self._places[postings] for postings in posting_slices]
        )
        return np.bincount(row_positions, contributions, len(self._rows)).reshape(
            self._blocks.shape[:2]
        )

    def _read_blocks(
        self,
        dense: np.ndarray,
        block_mask: np.ndarray,
        scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> None:
        """Add long-list contributions to the selected blocks' `scores` and update `max_scores`."""
        for block in np.flatnonzero(block_mask.any(axis=0)):
            queries = np.flatnonzero(block_mask[:, block])
            totals = (
                scores[queries, block]
                + dense[queries] @ self._blocks[block].astype(float).T
            )
            scores[queries, block], max_scores[queries, block] = totals, totals.max(
                axis=1
            )


def _top_k_threshold(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's `k`th largest value as a column vector, clamped to be strictly positive."""
    padded = np.pad(values, ((0, 0), (max(k - values.shape[1], 0), 0)))
    return np.maximum(np.partition(padded, -k)[:, -k, None], np.finfo(float).tiny)
