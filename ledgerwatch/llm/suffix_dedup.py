"""Exact substring deduplication using a suffix array sorted only to the window length.

When suffixes are sorted by their first `window` bytes, the ties are exactly the duplicate windows.
The sort is a most-significant-digit radix sort, so it can be partitioned by its first digit. That
digit is the window's signature (minimizer): the minimum hash of its fixed-length n-grams. Equal
windows have equal signatures, and adjacent windows usually share one, so a run of windows is
shuffled as a single text segment rather than as one row per byte.

1. Count signatures. A window with a unique signature is itself unique and needs no sorting.
2. Deduplicate identical segments. All but the first are complete duplicates and need no sorting.
3. Re-split skewed signatures (too many windows for one task) using longer n-grams.
4. Radix-sort the suffixes within each signature and emit the first occurrence of each window.

Hashes are only used to colocate windows; equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    BATCH_BYTES,
    RaggedArray,
    lengths_to_offsets,
    distinct,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_batches_by_size,
    rebatch_by_key,
)
from ledgerwatch.llm.corpus import select_document_texts
from ledgerwatch.llm.pieces import CHUNK_BYTES, ByteChunker
from ledgerwatch.llm.tally import BlockedCorpus, BlockTotals
from ledgerwatch.llm.transfer import map_batches
from ledgerwatch.llm.words import BYTE_MASKS, HASH_MULTIPLIER
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

WINDOW_BYTES = 100
WINDOWS_PER_BUCKET = 1 << 16

_DIGIT_BYTES = 5
_TILE_BYTES = 1 << 15
_WINDOWS_PER_SEGMENT = 256
_SEGMENT_SCHEMA = "signature long, doc_id long, start long, windows long, bytes binary"


class SignatureRuns(NamedTuple):
    """Runs of adjacent windows sharing a signature, with their start offsets and window counts."""

    signatures: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _window_min_hashes(data: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Return the minimum hash over the `gram`-byte substrings of each window of `data`."""
    prefix_len = min(gram, 8)
    prefixes = (
        sliding_uint64(data)[: len(data) - prefix_len + 1] & BYTE_MASKS[prefix_len]
    )
    hashes = (
        _combine_hashes(_sliding_reduce(prefixes, prefix_len, gram, _combine_hashes), 1)
        * HASH_MULTIPLIER
    )
    return _sliding_reduce(hashes, 1, window - gram + 1, np.minimum)


def compute_signature_runs(texts: RaggedArray, window: int, gram: int) -> SignatureRuns:
    """Group the windows of all texts into signature runs, in tiles that fit the CPU cache."""
    ends = np.maximum(texts.bounds[1:] - window + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[ends] = True
    signatures = [np.empty(0, np.uint64)]
    prev_hash = None
    n_windows = max(len(texts.values) - window + 1, 0)
    for offset in range(0, n_windows, _TILE_BYTES):
        min_hashes = _window_min_hashes(
            texts.values[offset : offset + _TILE_BYTES + window - 1], window, gram
        )
        hash_changed = run_start_mask(min_hashes)
        hash_changed[0], prev_hash = min_hashes[0] != prev_hash, min_hashes[-1]
        is_boundary[offset : offset + len(min_hashes)] |= hash_changed
        signatures.append(min_hashes[is_boundary[offset : offset + len(min_hashes)]])

    starts = np.flatnonzero(is_boundary[:n_windows])
    lengths = np.diff(starts, append=n_windows)
    in_text = starts < ends[np.searchsorted(texts.bounds, starts, "right") - 1]
    segment_counts = np.where(in_text, -(-lengths // _WINDOWS_PER_SEGMENT), 0)
    segment_offsets = concat_ranges(0, segment_counts) * _WINDOWS_PER_SEGMENT
    return SignatureRuns(
        np.repeat(splitmix64(np.concatenate(signatures)), segment_counts),
        np.repeat(starts, segment_counts) + segment_offsets,
        np.minimum(
            np.repeat(lengths, segment_counts) - segment_offsets, _WINDOWS_PER_SEGMENT
        ),
    )


def mark_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Flag suffixes whose first `depth` bytes match an earlier entry in the same bucket.

    Each pass stable-sorts the groups of tied suffixes by their next digit, then drops suffixes
    that end up in singleton groups.
    """
    chunks = sliding_uint64(data, ">")
    tied = np.arange(len(starts))
    groups = buckets.astype(np.uint64)
    for offset in range(0, depth, _DIGIT_BYTES):
        unused_bits = 64 - 8 * min(_DIGIT_BYTES, depth - offset)
        keys = groups << 8 * _DIGIT_BYTES | chunks[starts[tied] + offset] >> unused_bits
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[order][is_tied]
        groups = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[tied[~run_start_mask(groups)]] = True
    return is_duplicate


def _runs_to_segments(
    texts: RaggedArray,
    runs: SignatureRuns,
    window: int,
    doc_ids: pa.Array,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Convert runs to segment rows, given each text's document ID and offset in that document."""
    rows = np.searchsorted(texts.bounds, runs.starts, "right") - 1
    data = texts.values.tobytes()
    ends = runs.starts + runs.windows + window - 1
    segments = [
        data[start:end] for start, end in zip(runs.starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "signature": runs.signatures.view(np.int64),
            "doc_id": doc_ids.take(rows),
            "start": runs.starts - texts.bounds[rows] + offsets[rows],
            "windows": runs.windows,
            "bytes": pa.array(segments, pa.binary()),
        }
    )


def _count_signatures(
    window: int, gram: int, documents: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    texts = RaggedArray.from_binary(documents["text"])
    keys, _, inverse = distinct(compute_signature_runs(texts, window, gram).signatures)
    return keys, np.bincount(inverse, minlength=len(keys))[:, None]


def _may_contain_duplicate_windows(
    data: np.ndarray, runs: SignatureRuns, window: int, gram: int
) -> np.ndarray:
    """Flag runs that may contain two equal windows, as happens in text with a short period.

    If a run is short enough for all its windows to share one n-gram, they all cover the start of
    its last window. Equal windows d bytes apart then imply that those bytes recur d bytes later.
    """
    is_candidate = runs.windows > window - gram + 1
    chunks = sliding_uint64(data)
    mask = BYTE_MASKS[min(gram, 8)]
    rows = np.flatnonzero(~is_candidate & (runs.windows > 1))
    rows = rows[np.argsort(-runs.windows[rows])]
    last_starts = runs.starts[rows] + runs.windows[rows] - 1
    neg_lengths = -runs.windows[rows]
    prefixes = chunks[last_starts] & mask
    for distance in range(1, window - gram + 1):
        n_active = np.searchsorted(neg_lengths, -distance)
        is_candidate[
            rows[:n_active][
                chunks[last_starts[:n_active] + distance] & mask == prefixes[:n_active]
            ]
        ] = True
    return is_candidate


def _find_candidate_segments(
    window: int, gram: int, documents: pa.RecordBatch, totals: BlockTotals
) -> pa.RecordBatch:
    """Return the segments of a block that may contain a duplicate window."""
    texts = RaggedArray.from_binary(documents["text"])
    runs = compute_signature_runs(texts, window, gram)
    is_candidate = totals.sums[distinct(runs.signatures)[2], 0] > 1
    is_candidate |= _may_contain_duplicate_windows(texts.values, runs, window, gram)
    runs = SignatureRuns(*(column[is_candidate] for column in runs))
    return _runs_to_segments(
        texts, runs, window, documents["doc_id"], documents["offset"].to_numpy()
    )


def _resplit_segments(
    window: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "bytes", BATCH_BYTES // 32):
        texts = RaggedArray.from_binary(batch["bytes"])
        runs = compute_signature_runs(texts, window, gram)
        yield _runs_to_segments(
            texts, runs, window, batch["doc_id"], batch["start"].to_numpy()
        )


def _deduplicate_buckets(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows from segments sorted by signature and position."""
    for batch in rebatch_by_key(
        split_batches_by_size(batches, "bytes", BATCH_BYTES // 8), "signature"
    ):
        segments = RaggedArray.from_binary(batch["bytes"])
        window_counts = batch["windows"].to_numpy()
        rows = np.repeat(np.arange(len(batch)), window_counts)
        starts = concat_ranges(segments.bounds[:-1], window_counts)
        buckets = np.cumsum(run_start_mask(batch["signature"].to_numpy()))[rows]
        is_duplicate = mark_duplicate_suffixes(segments.values, starts, buckets, window)
        run_starts = np.flatnonzero(run_start_mask(is_duplicate) | run_start_mask(rows))
        lengths = np.diff(run_starts, append=len(rows))[~is_duplicate[run_starts]]
        run_starts = run_starts[~is_duplicate[run_starts]]
        relative_offsets = starts[run_starts] - segments.bounds[rows[run_starts]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                "start": batch["start"].to_numpy()[rows[run_starts]] + relative_offsets,
                "windows": lengths,
            }
        )


def _find_first_occurrences(
    segments: DataFrame,
    window: int,
    grams: list[int],
    bucket_windows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the runs of windows in `segments` that do not duplicate an earlier window."""
    first_position = F.min(F.struct("doc_id", "start")).alias("first")
    segments = workspace.stage(
        segments.groupBy("signature", "windows", "bytes")
        .agg(first_position)
        .select("signature", "first.*", "windows", "bytes")
    )
    results = []
    if grams:
        bucket_sizes = segments.groupBy("signature").agg(F.sum("windows").alias("size"))
        skewed_keys = workspace.stage(
            bucket_sizes.filter(F.col("size") > bucket_windows)
        )
        if not skewed_keys.isEmpty():
            skewed_segments = join_lookup(
                segments, skewed_keys, ["signature"], "left_semi"
            )
            resplit_segments = map_batches(
                skewed_segments,
                partial(_resplit_segments, window, grams[0]),
                _SEGMENT_SCHEMA,
            )
            results.append(
                _find_first_occurrences(
                    resplit_segments, window, grams[1:], bucket_windows, workspace
                )
            )
            segments = join_lookup(segments, skewed_keys, ["signature"], "left_anti")
    sorted_segments = segments.repartition("signature").sortWithinPartitions(
        "signature", "doc_id", "start"
    )
    schema = "doc_id long, start long, windows long"
    results.append(
        workspace.stage(
            map_batches(sorted_segments, partial(_deduplicate_buckets, window), schema)
        )
    )
    return union_all(results)


def _find_duplicate_boundaries(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Subtract first occurrences from candidates, giving alternating run starts and ends per document."""

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        return runs.selectExpr(
            "doc_id", f"stack(2, start, {sign}, start + windows, {-sign}) AS (at, step)"
        )

    return (
        to_deltas(candidates, 1)
        .union(to_deltas(first_occurrences, -1))
        .groupBy("doc_id", "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("at")).alias("edges"))
    )


def _remove_duplicate_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        texts = RaggedArray.from_binary(batch["text"])
        boundaries = RaggedArray.from_lists(batch["edges"])
        rows = boundaries.row_numbers()[::2]
        starts = boundaries.values[::2]
        ends = boundaries.values[1::2] + window - 1
        is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        span_lengths = RaggedArray(
            ends - starts, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        )

        deltas = np.zeros(len(texts.values) + 1, np.int8)
        deltas[texts.bounds[rows] + starts] += 1
        deltas[texts.bounds[rows] + ends] -= 1
        n_removed = span_lengths.sums(span_lengths.values)
        retained_bytes = texts.values[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths(),
                "n_removed": n_removed,
                "spans": pa.ListArray.from_arrays(
                    span_lengths.bounds.astype(np.int32), spans
                ),
                "kept": RaggedArray(
                    retained_bytes, lengths_to_offsets(texts.lengths() - n_removed)
                ).to_binary(),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_windows: int = WINDOWS_PER_BUCKET,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a `window` of UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document ID, then by offset. Windows may overlap, never cross
    documents, and are matched against the original input. The result has one row per document with
    `n_bytes`, `n_removed`, the maximal removed `spans` (end exclusive), the `kept` bytes, and those
    bytes decoded as `text`, where a partially removed character becomes U+FFFD.

    Null is treated as empty text, and texts shorter than the window are unchanged. Rows with a null
    ID are dropped, and for duplicate IDs the greatest text is used. Other columns are ignored, and
    empty input gives empty output. Very long texts are searched in full, in overlapping chunks of
    `piece_bytes`; only span removal runs in a single task, using about five times the text's size
    in memory. `bucket_windows` and `piece_bytes` affect performance only, not the result.
    """
    gram, *longer_grams = sorted(
        {-(-window * percent // 100) for percent in (32, 80, 100)}
    )
    texts = select_document_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
        corpus = BlockedCorpus(
            binary_texts, workspace, ByteChunker(window, piece_bytes)
        )
        counts = corpus.tally(partial(_count_signatures, window, gram), key_bytes=4)
        candidates = workspace.stage(
            corpus.map(
                partial(_find_candidate_segments, window, gram), _SEGMENT_SCHEMA, counts
            )
        )
        corpus.release(counts)
        first_occurrences = _find_first_occurrences(
            candidates, window, longer_grams, bucket_windows, workspace
        )
        boundaries = stage(_find_duplicate_boundaries(candidates, first_occurrences))
    deduplicated = map_batches(
        texts.join(boundaries, "doc_id", "left"),
        partial(_remove_duplicate_spans, window),
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
        "kept binary",
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
