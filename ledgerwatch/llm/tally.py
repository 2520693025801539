"""Compute corpus-wide counts of the n-grams, shingles or signatures in each block of documents.

Exploding a corpus into one row per token, and joining counts back onto those rows, shuffles many
times its size. Instead, documents are stored in blocks of a few megabytes. Each block
pre-aggregates its keys and sends each distinct key once, packed into one request per shard. Shards
sum the counts and respond in request order, so responses do not need to include the keys.

Nothing is broadcast or collected, and the number of shards grows with the corpus. A hot key is sent
by every block, so large corpora use tree aggregation: each group of blocks merges its requests into
one. Responses propagate back down the same tree, so task size is independent of the block count.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    BATCH_BYTES,
    RaggedArray,
    lengths_to_offsets,
    run_start_mask,
    split_batches_by_size,
    sort_with_indices,
)
from ledgerwatch.llm.pieces import Chunker, split_into_chunks
from ledgerwatch.llm.transfer import map_batches
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.workspace import Workspace

BLOCKS_PER_GROUP = 1 << 14

_TEXT_BYTES_PER_SHARD = 4 << 20
_REQUEST_SCHEMA = "block long, shard int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard int, payload binary"


class BlockTotals(NamedTuple):
    """The response for one block: a row of corpus-wide `sums` for each key it sent.

    Among the blocks whose first count for a key is positive, exactly one `owns` the key, so
    aggregating over owned keys counts each distinct key in the corpus once.
    """

    sums: np.ndarray
    owns: np.ndarray


def pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints (7 bits per byte); most take one byte."""
    byte_lengths = np.ones(len(counts), np.int8)
    multibyte = np.flatnonzero(counts >= 128)
    byte_lengths[multibyte] += sum(
        counts[multibyte] >> shift > 0 for shift in range(7, 63, 7)
    )
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions, remaining = offsets[:-1], counts
    while len(positions):
        has_more = remaining >= 128
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return RaggedArray(data, offsets[bounds]).to_binary()


def unpack_counts(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_counts` into a flat integer array."""
    data = RaggedArray.from_binary(encoded).values
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    positions -= 1
    pending = np.flatnonzero(data[positions] >= 128)
    while len(pending):
        counts[pending] = counts[pending] << 7 | data[positions[pending]] & 127
        positions[pending] -= 1
        pending = pending[data[positions[pending]] >= 128]
    return counts


def _unpack_totals(payloads: pa.Array | pa.ChunkedArray, width: int) -> BlockTotals:
    sums = unpack_counts(payloads).reshape(-1, width)
    is_owner = (sums[:, 0] & 1).astype(bool)
    sums[:, 0] >>= 1
    return BlockTotals(sums, is_owner)


def _serialize_blocks(
    pieces: Chunker | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in split_batches_by_size(
        split_into_chunks(batches, pieces) if pieces else batches, "text"
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"size": [batch.nbytes], "payload": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def _pack_keys(keys: np.ndarray, bounds: np.ndarray, key_bytes: int) -> pa.Array:
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].ravel()
    return RaggedArray(low_bytes, bounds * key_bytes).to_binary()


def _requests(
    block: int, keys: np.ndarray, counts: np.ndarray, shards: int, key_bytes: int
) -> pa.RecordBatch:
    shard_ids = ((keys >> 32) * shards >> 32).astype(np.int32)
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
    return pa.record_batch(
        {
            "block": np.full(len(bounds) - 1, block),
            "shard": shard_ids[bounds[:-1]],
            "keys": _pack_keys(keys, bounds, key_bytes),
            "counts": pack_counts(counts.ravel(), bounds * counts.shape[1]),
        }
    )


class _ShardAggregator:
    """Sums counts by key across the block requests sent to one shard."""

    def __init__(self, requests: pa.Table, width: int, key_bytes: int):
        self._requests = requests.sort_by("block")
        self._width = width
        self._key_bytes = key_bytes
        packed = RaggedArray.from_binary(self._requests["keys"])
        self._bounds = packed.bounds // key_bytes
        keys = np.zeros(self._bounds[-1], "<u8")
        keys.view(np.uint8).reshape(-1, 8)[:, :key_bytes] = packed.values.reshape(
            -1, key_bytes
        )

        sorted_keys, self._order = sort_with_indices(keys)
        counts = (
            unpack_counts(self._requests["counts"])
            .reshape(-1, width)
            .take(self._order, 0)
        )
        starts = np.flatnonzero(run_start_mask(sorted_keys))
        self._keys = sorted_keys[starts]
        self._repeats = np.diff(starts, append=len(keys))
        self._owners = np.maximum.reduceat(
            np.where(counts[:, 0] > 0, self._order, -1), starts
        )
        self._sums = np.column_stack(
            [np.add.reduceat(column, starts) for column in counts.T]
        )

    def joint_request(self) -> pa.Table:
        """Return a single merged request, using the group id (`team`) as its block id."""
        bounds = np.array([0, len(self._keys)])
        return pa.table(
            {
                "block": self._requests["team"][:1],
                "shard": self._requests["shard"][:1],
                "keys": _pack_keys(self._keys, bounds, self._key_bytes),
                "counts": pack_counts(self._sums.ravel(), bounds * self._width),
            }
        )

    def answers(self, group_response: pa.Table | None = None) -> pa.Table:
        """Build each block's response from `group_response`, or from local sums at the root."""
        sums, is_owned = self._sums, self._owners >= 0
        if group_response is not None:
            sums, is_owned = _unpack_totals(group_response["payload"], self._width)
        key_indices = np.empty(len(self._order), np.int32)
        key_indices[self._order] = np.repeat(
            np.arange(len(sums), dtype=np.int32), self._repeats
        )
        counts = sums.take(key_indices, 0)
        counts[:, 0] <<= 1
        counts[self._owners[is_owned], 0] |= 1
        payload = pack_counts(counts.ravel(), self._bounds * self._width)
        return self._requests.select(["block", "shard"]).append_column(
            "payload", payload
        )


@dataclass(frozen=True)
class GlobalCounts:
    """The staged responses for all blocks, with `width` sums per key."""

    answers: DataFrame
    width: int

    def summarise(
        self, metrics_fn: Callable[[np.ndarray], dict[str, int]]
    ) -> dict[str, int]:
        """Apply `metrics_fn` to the sums and total the results, counting each distinct key once."""
        width = self.width
        names = list(metrics_fn(np.zeros((0, width), np.int64)))

        def compute_metrics(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "payload", BATCH_BYTES // 4):
                totals = _unpack_totals(batch["payload"], width)
                yield pa.RecordBatch.from_pylist([metrics_fn(totals.sums[totals.owns])])

        schema = ", ".join(f"{name} long" for name in names)
        metrics_df = self.answers.select("payload").mapInArrow(compute_metrics, schema)
        return {
            name: total or 0
            for name, total in zip(names, metrics_df.groupBy().sum().first())
        }


class BlockedCorpus:
    """Documents stored in blocks, with a `text` column and any other columns that tasks need.

    If a chunker is passed as `pieces`, long texts span blocks and rows have the `Chunk` fields.
    `team_size` is the approximate maximum fan-in of an aggregation task; it never affects the sums.
    """

    def __init__(
        self,
        docs: DataFrame,
        workspace: Workspace,
        pieces: Chunker | None = None,
        team_size: int = BLOCKS_PER_GROUP,
    ):
        if team_size < 2:
            raise ValueError("a team has at least two members")
        blocks_df = map_batches(
            docs, partial(_serialize_blocks, pieces), "size long, payload binary"
        )
        self._work, self._team_size = workspace, team_size
        self._blocks = workspace.stage(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        self._count, total_bytes = self._blocks.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        self._shards = max(
            total_bytes // _TEXT_BYTES_PER_SHARD,
            get_shuffle_partitions(docs.sparkSession),
        )

    def tally(
        self,
        count_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        *global_counts: GlobalCounts,
        width: int = 1,
        key_bytes: int = 8,
    ) -> GlobalCounts:
        """Apply `count_fn(documents, *totals)` to each block and sum the results by key.

        `totals` holds the block's `BlockTotals` from each of `global_counts`. `count_fn` must
        return the block's sorted distinct 64-bit hashes and a row of `width` counts for each.
        A hash's high bits select its shard, and its low `key_bytes` distinguish it from about a
        million other keys in that shard, so the collision rate is independent of corpus size.
        """
        build_requests = partial(_requests, shards=self._shards, key_bytes=key_bytes)
        requests_df = self._each_block(
            lambda block, *inputs: build_requests(block, *count_fn(*inputs)),
            _REQUEST_SCHEMA,
            global_counts,
        )
        make_aggregator = partial(_ShardAggregator, width=width, key_bytes=key_bytes)
        return GlobalCounts(
            self._answer(requests_df, self._count, make_aggregator), width
        )

    def map(
        self,
        map_fn: Callable[..., pa.RecordBatch],
        schema: str,
        *global_counts: GlobalCounts,
    ) -> DataFrame:
        """Apply `map_fn(documents, *totals)` to each block and its totals from `global_counts`."""
        return self._each_block(
            lambda _, *inputs: map_fn(*inputs), schema, global_counts
        )

    def release(self, *global_counts: GlobalCounts) -> None:
        """Remove the blocks and the given `global_counts` from the workspace."""
        self._work.release(self._blocks, *(counts.answers for counts in global_counts))

    def _answer(
        self,
        requests_df: DataFrame,
        n_senders: int,
        make_aggregator: Callable[[pa.Table], _ShardAggregator],
    ) -> DataFrame:
        """Tree-aggregate the requests of `n_senders` blocks or groups and stage the responses."""
        n_groups = -(-n_senders // self._team_size)
        workspace = self._work
        if n_groups <= 1:
            by_shard = requests_df.groupBy("shard")
            return workspace.stage(
                by_shard.applyInArrow(
                    lambda requests: make_aggregator(requests).answers(),
                    _RESPONSE_SCHEMA,
                )
            )
        requests_df = workspace.stage(
            requests_df.withColumn("team", F.pmod(F.xxhash64("block"), n_groups))
        )
        by_group = requests_df.groupBy("team", "shard")
        merged_df = by_group.applyInArrow(
            lambda requests: make_aggregator(requests).joint_request(), _REQUEST_SCHEMA
        )
        group_responses_df = self._answer(merged_df, n_groups, make_aggregator)
        responses_df = workspace.stage(
            by_group.cogroup(group_responses_df.groupBy("block", "shard")).applyInArrow(
                lambda requests, response: make_aggregator(requests).answers(response),
                _RESPONSE_SCHEMA,
            )
        )
        workspace.release(requests_df, group_responses_df)
        return responses_df

    def _each_block(
        self, block_fn: Callable, schema: str, global_counts: tuple[GlobalCounts, ...]
    ) -> DataFrame:
        widths = [counts.width for counts in global_counts]

        def apply_without_totals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                    yield block_fn(block, _deserialize_block(payload))

        def apply_with_totals(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("part", "ascending"), ("shard", "ascending")])
            totals = [
                _unpack_totals(
                    rows["payload"].filter(pc.equal(rows["part"], part)), width
                )
                for part, width in enumerate(widths, 1)
            ]
            documents = _deserialize_block(rows["payload"][0])
            return pa.table(block_fn(rows["block"][0].as_py(), documents, *totals))

        blocks_df = self._blocks.drop("size")
        if not global_counts:
            return map_batches(blocks_df, apply_without_totals, schema)
        input_dfs = [blocks_df, *(counts.answers for counts in global_counts)]
        combined_df = union_all(
            df.withColumn("part", F.lit(i)) for i, df in enumerate(input_dfs)
        )
        return combined_df.groupBy("block").applyInArrow(apply_with_totals, schema)
