"""Weighted acyclic automata over word labels, with operations vectorized per depth level.

A label is a nonzero unsigned 64-bit integer. An n-gram is a zero-padded row of labels.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    distinct,
    run_start_mask,
    sort_with_indices,
)

START_STATE = 0
PACKED_SCHEMA = (
    "range long, sources binary, depths binary, labels binary, weights binary"
)

_ARC_DTYPES = {
    "sources": np.int32,
    "depths": np.uint8,
    "labels": np.uint64,
    "weights": np.int64,
}


def lexicographic_argsort(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams lexicographically by label."""
    order = np.arange(len(ngrams))
    for column in ngrams.T[::-1]:
        order = order[sort_with_indices(column[order])[1]]
    return order


def encode_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode n-grams as byte strings whose sort order matches `lexicographic_argsort`."""
    return np.ascontiguousarray(ngrams, ">u8").view(f"S{8 * ngrams.shape[1]}").ravel()


@dataclass(frozen=True)
class Automaton:
    """A transducer from n-grams to counts, each stored as the weight of the n-gram's last arc.

    Arc i consumes `labels[i]` and goes from state `sources[i]` to state i + 1, which is
    `depths[i]` arcs from `START_STATE`. All states are accepting.
    """

    sources: np.ndarray
    depths: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    @classmethod
    def from_sorted(
        cls, ngrams: np.ndarray, range_starts: Sequence[int] = ()
    ) -> tuple[Self, np.ndarray]:
        """Build an automaton that counts sorted n-grams and their prefixes.

        Returns the automaton and the final state of each n-gram. Each n-gram reuses the arcs of
        its common prefix with the previous one and adds arcs for its suffix. Prefix sharing resets
        at the rows in `range_starts`, so the automaton can be split there.
        """
        is_new_prefix = np.zeros(len(ngrams), bool)
        is_new_prefix[np.asarray(range_starts, np.int64)] = True
        new_arc_masks = []
        for column in ngrams.T:
            is_new_prefix = is_new_prefix | run_start_mask(column)
            new_arc_masks.append(is_new_prefix & (column != 0))
        offsets = lengths_to_offsets(np.sum(new_arc_masks, axis=0))
        automaton = cls(
            *(np.zeros(offsets[-1], dtype) for dtype in _ARC_DTYPES.values())
        )
        next_arc = offsets[:-1]
        states = np.full(len(ngrams), START_STATE)
        for depth, (column, adds_arc) in enumerate(
            zip(ngrams.T, new_arc_masks), start=1
        ):
            rows = np.flatnonzero(adds_arc)
            has_word = column != 0
            if not len(rows):
                break
            arcs = next_arc[rows]
            automaton.sources[arcs], automaton.labels[arcs] = states[rows], column[rows]
            automaton.depths[arcs] = depth
            automaton.weights[arcs] = np.add.reduceat(has_word, rows, dtype=np.int64)
            states = np.where(has_word, arcs[np.cumsum(adds_arc) - 1] + 1, states)
            next_arc[rows] += 1
        return automaton, states

    @classmethod
    def accepting(cls, ngrams: np.ndarray) -> tuple[Self, np.ndarray]:
        """Sort n-grams and apply `from_sorted`, returning the final states in input order."""
        order = lexicographic_argsort(ngrams)
        automaton, states = cls.from_sorted(ngrams[order])
        states[order] = states.copy()
        return automaton, states

    @classmethod
    def of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build an automaton from distinct n-grams and their counts. Unlisted prefixes get 0."""
        automaton, states = cls.accepting(ngrams)
        weights = np.zeros(len(automaton), np.int64)
        weights[states - 1] = counts
        return replace(automaton, weights=weights)

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Self:
        """Deserialize `PACKED_SCHEMA` rows and concatenate them under a shared start state."""
        columns = {
            name: RaggedArray.from_binary(batch[name], dtype)
            for name, dtype in _ARC_DTYPES.items()
        }
        return cls(*(column.values for column in columns.values()))._shifted(
            columns["labels"].lengths()
        )

    @classmethod
    def union(cls, operands: Sequence[Self]) -> Self:
        """Merge the operands into one deterministic automaton, summing their counts."""
        arrays = (
            np.concatenate([vars(operand)[name] for operand in operands])
            for name in _ARC_DTYPES
        )
        stacked = cls(*arrays)._shifted(
            np.array([len(operand) for operand in operands])
        )
        merged = cls(*(np.empty(len(stacked), dtype) for dtype in _ARC_DTYPES.values()))
        state_map, n_merged = np.full(len(stacked) + 1, START_STATE, np.int32), 0
        for depth, arcs in stacked._levels():
            arcs = arcs[sort_with_indices(stacked.labels[arcs])[1]]
            sources, order = sort_with_indices(state_map[stacked.sources[arcs]])
            arcs = arcs[order]
            labels = stacked.labels[arcs]
            is_run_start = run_start_mask(sources) | run_start_mask(labels)
            run_starts = np.flatnonzero(is_run_start)
            new_arcs = slice(n_merged, n_merged + len(run_starts))
            merged.sources[new_arcs], merged.labels[new_arcs] = (
                sources[run_starts],
                labels[run_starts],
            )
            merged.depths[new_arcs] = depth
            merged.weights[new_arcs] = np.add.reduceat(
                stacked.weights[arcs], run_starts
            )
            state_map[arcs + 1] = n_merged + np.cumsum(is_run_start)
            n_merged = new_arcs.stop
        return cls(*(values[:n_merged] for values in vars(merged).values()))

    def compose(self, acceptor: Self) -> Self:
        """Return `acceptor` with weights looked up in this automaton, or 0 for missing paths."""
        symbols = distinct(np.concatenate([self.labels, acceptor.labels]))[2]
        arc_keys, arcs = sort_with_indices(
            self.sources.astype(np.int64) << 32 | symbols[: len(self)]
        )
        dead_state = len(self) + 1
        arc_keys = np.append(arc_keys, np.iinfo(np.int64).max)
        targets = np.append(arcs + 1, dead_state)
        state_map = np.full(len(acceptor) + 1, START_STATE)
        for _, level_arcs in acceptor._levels():
            lookup_keys = (
                state_map[acceptor.sources[level_arcs]] << 32
                | symbols[len(self) + level_arcs]
            )
            idx = np.searchsorted(arc_keys, lookup_keys)
            state_map[level_arcs + 1] = np.where(
                arc_keys[idx] == lookup_keys, targets[idx], dead_state
            )
        return replace(acceptor, weights=np.append(self.weights, 0)[state_map[1:] - 1])

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up the count of each n-gram by composing with an acceptor built from `ngrams`."""
        acceptor, states = self.accepting(ngrams)
        return self.compose(acceptor).weights[states - 1]

    def paths(self, arcs: np.ndarray, width: int) -> np.ndarray:
        """Reconstruct the n-grams that end with the given arcs."""
        ngrams = np.zeros((len(arcs), width), np.uint64)
        rows = np.arange(len(arcs))
        while len(arcs):
            ngrams[rows, self.depths[arcs] - 1] = self.labels[arcs]
            has_parent = self.sources[arcs] != START_STATE
            rows = rows[has_parent]
            arcs = self.sources[arcs[has_parent]] - 1
        return ngrams

    def arcs_along(self, ngram: np.ndarray) -> list[int]:
        """Return the arcs along the longest matching prefix of an n-gram."""
        path, state = [], START_STATE
        for label in ngram:
            matches = np.flatnonzero((self.labels == label) & (self.sources == state))
            if not len(matches):
                break
            path.append(matches[0])
            state = matches[0] + 1
        return path

    def _levels(self) -> Iterator[tuple[int, np.ndarray]]:
        for depth in range(1, int(self.depths.max(initial=0)) + 1):
            yield depth, np.flatnonzero(self.depths == depth)

    def _shifted(self, arc_counts: np.ndarray) -> Self:
        """Renumber the states of concatenated automata, given the number of arcs in each."""
        state_offsets = np.repeat(
            lengths_to_offsets(arc_counts)[:-1].astype(np.int32), arc_counts
        )
        return replace(
            self,
            sources=np.where(
                self.sources == START_STATE, START_STATE, self.sources + state_offsets
            ),
        )


def pack_by_range(ngrams: np.ndarray, split_points: np.ndarray) -> pa.RecordBatch:
    """Count sorted n-grams into one automaton per range, serialized as `PACKED_SCHEMA` rows.

    The n-gram `split_points[i]` is the exclusive upper bound of range i.
    """
    starts = np.append(
        0, np.searchsorted(encode_sort_keys(ngrams), encode_sort_keys(split_points))
    )
    ends = np.append(starts[1:], len(ngrams))
    nonempty_ranges = np.flatnonzero(ends > starts)
    automaton, states = Automaton.from_sorted(ngrams, starts[nonempty_ranges])
    # A range's last n-gram ends on its last arc, so that final state is the range's end offset.
    offsets = np.append(0, states[ends[nonempty_ranges] - 1])
    state_offsets = np.repeat(offsets[:-1].astype(np.int32), np.diff(offsets))
    rebased = replace(
        automaton, sources=np.maximum(automaton.sources - state_offsets, START_STATE)
    )
    columns = {
        name: RaggedArray(values, offsets).to_binary()
        for name, values in vars(rebased).items()
    }
    return pa.record_batch({"range": nonempty_ranges, **columns})


def union_automata(
    operands: Iterable[Automaton], least_arcs: int = 1 << 20
) -> Automaton:
    """Union one or more automata incrementally, buffering up to about twice the result's arcs."""
    buffered, pending_arcs = [], 0
    for operand in operands:
        if buffered and pending_arcs >= max(least_arcs, len(buffered[0])):
            buffered = [Automaton.union(buffered)]
            pending_arcs = 0
        buffered.append(operand)
        pending_arcs += len(operand)
    return Automaton.union(buffered)
