"""Write and read token ids as binary shards, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an end token, and the resulting token
stream is split into fixed-length sequences. A keyed permutation assigns each sequence a slot, and a
shard is a range of slots: slot s is stored in shard `s // sequences_per_shard`, at a fixed stride.
A trainer reads the files sequentially and needs only a slot number to resume.
"""

import dataclasses
import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.base import exact_column
from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_batches_by_size,
    rebatch_by_key,
)
from ledgerwatch.llm.bpe import ByteBpe, CachingEncoder, make_encoder_provider
from ledgerwatch.llm.corpus import text_or_empty
from ledgerwatch.llm.transfer import map_batches
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.sources import folders
from ledgerwatch.sources.sinks import create_empty_df, write_table
from ledgerwatch.sources.workspace import Workspace

MANIFEST_FILE = "manifest.json"

_FEISTEL_ROUNDS = 6
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, "
    "doc_ids array<long>, sha256 string"
)


def feistel_permute(
    values: np.ndarray, domain_size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of `range(domain_size)` to each value independently.

    A Feistel network permutes all integers of an even bit width. Out-of-range results are permuted
    again until they are in range (cycle walking), which takes fewer than four steps on average.
    """
    half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    values = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ splitmix64(right + round_key) & mask
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= domain_size]
    return values.astype(np.int64)


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a set of shards, stored in `MANIFEST_FILE`."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_filename(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


@contextmanager
def _atomic_write(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so a failed task publishes no partial file."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def _encode_range(
    encoder_of: Callable[[], CachingEncoder],
    dtype: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's tokens, end token included, and its `end` offset in the partition."""
    encoder, token_offset = encoder_of(), 0
    for batch in split_batches_by_size(batches, "text"):
        ids = encoder.encode(RaggedArray.from_binary(batch["text"]))
        terminated_ids = np.insert(
            ids.values.astype(dtype), ids.bounds[1:], encoder.bpe.size
        )
        bounds = lengths_to_offsets(ids.lengths() + 1)
        tokens = RaggedArray(terminated_ids, bounds).to_binary()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "end": token_offset + bounds[1:],
                "tokens": tokens,
            }
        )
        token_offset += len(terminated_ids)


def _split_at_sequence_boundaries(
    layout: ShardLayout,
    range_starts: np.ndarray,
    shards: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the segments that belong to `shards`."""
    seq_len = layout.sequence_length
    for batch in split_batches_by_size(batches, "tokens"):
        tokens = RaggedArray.from_binary(batch["tokens"], layout.dtype)
        ends = range_starts[batch["range"].to_numpy()] + batch["end"].to_numpy()
        starts = ends - tokens.lengths()
        segment_counts = (ends - 1) // seq_len - starts // seq_len + 1
        rows = np.repeat(np.arange(len(batch)), segment_counts)
        sequence_ids = concat_ranges(starts // seq_len, segment_counts)
        positions = np.maximum(starts[rows], sequence_ids * seq_len)
        bounds = np.append(
            tokens.bounds[rows] + positions - starts[rows], tokens.bounds[-1]
        )
        slots = feistel_permute(sequence_ids, layout.n_sequences, layout.key)
        shard_ids = slots // layout.sequences_per_shard
        segments = pa.record_batch(
            {
                "shard": shard_ids,
                "slot": slots,
                "position": positions,
                "doc_id": batch["doc_id"].take(rows),
                "tokens": RaggedArray(tokens.values, bounds).to_binary(),
            }
        )
        yield segments.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _write_shards(
    layout: ShardLayout, folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's sorted segments to its file and yield an index row per sequence."""
    slot_batches = rebatch_by_key(batches, "slot")
    if (segments := next(slot_batches, None)) is None:
        return
    with _atomic_write(
        folder_uri, shard_filename(segments["shard"][0].as_py())
    ) as stream:
        while segments is not None:
            starts = np.flatnonzero(run_start_mask(segments["slot"].to_numpy()))
            bounds = np.append(starts, len(segments))
            tokens = RaggedArray.from_binary(segments["tokens"], layout.dtype)
            lengths = np.diff(tokens.bounds[bounds])
            sequences = np.full(
                (len(starts), layout.sequence_length), layout.end_id, layout.dtype
            )
            sequences[np.arange(layout.sequence_length) < lengths[:, None]] = (
                tokens.values
            )
            stream.write(sequences.tobytes())
            slots = segments["slot"].to_numpy()[starts]
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shard": slots // layout.sequences_per_shard,
                    "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                    "sequence": segments["position"].to_numpy()[starts]
                    // layout.sequence_length,
                    "n_tokens": lengths,
                    "doc_ids": pa.ListArray.from_arrays(
                        bounds.astype(np.int32), segments["doc_id"]
                    ),
                    "sha256": [
                        hashlib.sha256(sequence).hexdigest() for sequence in sequences
                    ],
                }
            )
            segments = next(slot_batches, None)


def write_token_shards(
    docs: DataFrame,
    bpe: ByteBpe,
    folder: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: str = "epoch-0",
    waves: int = 4,
    order: Sequence[str] = (),
) -> DataFrame:
    """Write the shards, an `index` table and finally the manifest to `folder`; return the index.

    The index has one row per sequence: `slot`, `shard`, `byte_offset`, its number in the stream
    (`sequence`), `n_tokens` excluding padding, `doc_ids`, and the `sha256` of its bytes. Token ids
    are little-endian, 16-bit if they fit and 32-bit otherwise. The end token is the first id after
    the vocabulary, and also pads the stream's last sequence. Shards are written in up to `waves`
    passes to limit how much shuffle data exists at once. The files depend only on the documents and
    the arguments, so task retries are idempotent.

    Documents are not deduplicated. Null ids sort first, and ties on id are broken by a hash of the
    text. A null or empty text produces only an end token, other columns are ignored, and empty
    input produces no shards. Raises `FileExistsError` if the folder already has a manifest. Long
    texts span multiple sequences. The stream is sorted by any `order` columns, such as those from
    `Mix.scheduled`, and then by id.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds token shards")
    uri = folders.resolve_arrow_uri(spark, folder)
    dtype = "<u2" if bpe.size < 1 << 16 else "<u4"
    sort_columns = {f"place{i}": exact_column(name) for i, name in enumerate(order)}
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        *[column.alias(name) for name, column in sort_columns.items()],
    )
    encode = partial(_encode_range, make_encoder_provider(spark, bpe), dtype)

    with Workspace(spark) as workspace:
        encoded_df = workspace.stage(
            texts_df.repartitionByRange(*sort_columns, "doc_id", F.xxhash64("text"))
            .sortWithinPartitions(*sort_columns, "doc_id", F.xxhash64("text"))
            .drop(*sort_columns)
            .transform(map_batches, encode, "doc_id long, end long, tokens binary")
            .withColumn("range", F.spark_partition_id())
        )
        partition_sizes = dict(encoded_df.groupBy("range").agg(F.max("end")).collect())
        range_starts = lengths_to_offsets(
            [
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ]
        )
        layout = ShardLayout(
            int(range_starts[-1]),
            sequence_length,
            sequences_per_shard,
            dtype,
            bpe.size,
            key,
        )

        # A wave with fewer shards than cores would leave cores idle.
        shards_per_wave = max(
            -(-layout.n_shards // waves), spark.sparkContext.defaultParallelism
        )
        index_parts = [create_empty_df(spark, _INDEX_SCHEMA)]
        for start, end in pairwise(
            [*range(0, layout.n_shards, shards_per_wave), layout.n_shards]
        ):
            segments_df = map_batches(
                encoded_df,
                partial(
                    _split_at_sequence_boundaries,
                    layout,
                    range_starts,
                    range(start, end),
                ),
                "shard long, slot long, position long, doc_id long, tokens binary",
            )
            wave_index_df = (
                segments_df.repartitionById(
                    end - start, (F.col("shard") - start).cast("int")
                )
                .sortWithinPartitions("slot", "position")
                .mapInArrow(partial(_write_shards, layout, uri), _INDEX_SCHEMA)
            )
            index_parts.append(workspace.stage(wave_index_df))
        index_df = write_table(union_all(index_parts), f"{folder}/index")

    with _atomic_write(uri, MANIFEST_FILE) as stream:
        stream.write(json.dumps(dataclasses.asdict(layout), indent=2).encode())
    return index_df


def read_layout(folder_uri: str) -> ShardLayout:
    """Read the layout from the manifest of a completed set of shards."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    with file_system.open_input_stream(f"{folder}/{MANIFEST_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def _read_shard(
    folder_uri: str, layout: ShardLayout, shard: int, start: int
) -> tuple[int, np.ndarray]:
    """Return the shard's first slot at or after `start`, and the sequences from that slot on."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    first_slot = max(start, shard * layout.sequences_per_shard)
    with file_system.open_input_file(f"{folder}/{shard_filename(shard)}") as file:
        file.seek(
            min(first_slot % layout.sequences_per_shard * layout.stride, file.size())
        )
        return first_slot, np.frombuffer(file.read(), layout.dtype).reshape(
            -1, layout.sequence_length
        )


def iterate_sequences(
    folder_uri: str, start: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (slot, token ids) in training order from slot `start`. Does not require Spark."""
    layout = read_layout(folder_uri)
    for shard in range(start // layout.sequences_per_shard, layout.n_shards):
        first_slot, sequences = _read_shard(folder_uri, layout, shard, start)
        yield from enumerate(sequences, first_slot)


def read_sequences(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read each `slot` from `start` on, with its stream `sequence` number and token `ids`."""
    uri = folders.resolve_arrow_uri(spark, folder)
    layout = read_layout(uri)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            first_slot, rows = _read_shard(uri, layout, shard, start)
            slots = first_slot + np.arange(len(rows))
            ids = RaggedArray(
                rows.ravel().astype(np.int32), np.arange(len(rows) + 1) * rows.shape[1]
            )
            sequence_ids = feistel_permute(
                slots, layout.n_sequences, layout.key, inverse=True
            )
            yield pa.record_batch(
                {"slot": slots, "sequence": sequence_ids, "ids": ids.to_lists()}
            )

    shards_df = spark.range(start // layout.sequences_per_shard, layout.n_shards)
    return shards_df.mapInArrow(
        read_partition, "slot long, sequence long, ids array<int>"
    )
