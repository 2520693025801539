"""An extendible hash index of distinct texts, stored as Parquet files in a shared folder.

A directory maps the leading bits of a text's hash to a bucket, and each bucket is a file. Buckets
use binary heap numbering: bucket 1 covers every hash, and bucket b splits into 2b and 2b + 1.

    PATH/0000000001/buckets/bucket=B   buckets written by the first batch
    PATH/0000000001/directory          maps every bucket to the batch folder that stores it
    PATH/0000000001/_COMPLETE

A batch rewrites only the affected buckets, into a new folder committed by the `_COMPLETE` marker.
An interrupted batch is never visible and can be retried. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import run_start_mask, splitmix64
from ledgerwatch.llm.transfer import map_batches
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources import folders
from ledgerwatch.sources.workspace import Workspace

BUCKET_BYTES = 8 << 20

MAX_DEPTH = 20
_DOUBLINGS_PER_SCAN = 5

# Reserved partition where each batch stores links from its documents to their matching documents.
_LINKS_BUCKET = 0
_ROW_SCHEMA = "key long, doc_id long, equal_to long, is_final boolean, text string"


class BucketDirectory:
    """Maps each `depth`-bit prefix to a bucket. Shallower buckets span consecutive slots."""

    def __init__(self, buckets: Iterable[int] = (1,)):
        buckets = np.fromiter(buckets, np.int64)
        local_depths = np.log2(buckets).astype(np.int64)
        self.depth = int(local_depths.max())
        order = np.argsort(buckets << (self.depth - local_depths))
        self.slots = np.repeat(buckets[order], 1 << (self.depth - local_depths[order]))

    def at_depth(self, depth: int) -> np.ndarray:
        """Return the bucket for every `depth`-bit prefix. Requires `depth >= self.depth`."""
        return np.repeat(self.slots, 1 << (depth - self.depth))

    def overfull(
        self, sizes: np.ndarray, key_counts: np.ndarray, capacity: int
    ) -> np.ndarray:
        """Return the buckets that exceed `capacity` bytes and contain more than one key.

        `sizes` and `key_counts` are indexed by prefix, at the directory's depth or deeper.
        """
        buckets = self.at_depth(len(sizes).bit_length() - 1)
        return np.flatnonzero(
            (np.bincount(buckets, sizes) > capacity)
            & (np.bincount(buckets, key_counts) > 1)
        )

    def split(self, buckets: np.ndarray) -> None:
        """Split buckets on their next hash bit, doubling the directory if any has a single slot."""
        if (buckets >> self.depth).any():
            self.slots = self.at_depth(self.depth + 1)
            self.depth += 1
        slots = np.flatnonzero(np.isin(self.slots, buckets))
        unused_bits = self.depth - np.log2(self.slots[slots]).astype(np.int64)
        self.slots[slots] = 2 * self.slots[slots] + (slots >> (unused_bits - 1) & 1)


def _key_prefix(depth: int) -> Column:
    return F.shiftright(F.shiftrightunsigned("key", 1), 63 - depth)


def _route_to_partitions(
    buckets: np.ndarray, owners: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each distinct text in a record batch to the partition that owns its bucket.

    Duplicates within the record batch become links to the routed row. They are spread evenly over
    all partitions, so a heavily duplicated text does not cause skew.
    """
    for batch in filter(len, batches):
        order = pc.sort_indices(
            batch, [("is_new", "ascending"), ("doc_id", "ascending")]
        )
        batch = batch.take(order)
        ids = batch["doc_id"].to_numpy()
        slots = batch["slot"].to_numpy()
        codes = pc.dictionary_encode(batch["text"]).indices.to_numpy()
        first_idx = np.unique(codes, return_index=True)[1][codes]
        is_duplicate = first_idx != np.arange(len(batch))
        hash_partitions = (
            splitmix64(ids.view(np.uint64)) % int(owners[-1] + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "owner": np.where(is_duplicate, hash_partitions, owners[slots]),
                "bucket": np.where(is_duplicate, _LINKS_BUCKET, buckets[slots]),
                "key": batch["key"],
                "is_new": batch["is_new"],
                "doc_id": ids,
                "equal_to": ids[first_idx],
                "text": pc.if_else(is_duplicate, None, batch["text"]),
            }
        )


def _deduplicate_key_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted key range, buffering only the current key's collision chain.

    Yields an index entry for each distinct text and a link for each new document.
    """
    current_key, chain = None, []
    for batch in batches:
        is_final = batch["bucket"].to_numpy() != _LINKS_BUCKET
        equal_to = batch["equal_to"].to_numpy().copy()
        is_entry = np.zeros(len(batch), bool)
        keys = batch["key"].to_pylist()
        texts = batch["text"].cast(pa.large_binary())
        for row in np.flatnonzero(is_final).tolist():
            if keys[row] != current_key:
                current_key, chain = keys[row], []
            text = texts[row].as_py()
            keep_id = next(
                (doc_id for seen_text, doc_id in chain if seen_text == text), None
            )
            if keep_id is None:
                chain.append((text, equal_to[row]))
                is_entry[row] = True
            else:
                equal_to[row] = keep_id

        rows = batch.select(["key", "doc_id"]).append_column(
            "equal_to", pa.array(equal_to)
        )
        rows = rows.append_column("is_final", pa.array(is_final))
        entries = rows.append_column("text", batch["text"]).append_column(
            "bucket", batch["bucket"]
        )
        yield entries.filter(is_entry)
        links = rows.append_column("text", pa.nulls(len(rows), batch["text"].type))
        yield links.append_column("bucket", pa.repeat(_LINKS_BUCKET, len(rows))).filter(
            batch["is_new"]
        )


class HashIndex:
    """Persistent index mapping each distinct text, across batches, to its first document's id.

    Texts are compared byte for byte; the 64-bit `hash_of` is used only to co-locate candidates.
    The directory doubles up to 2^`max_depth` slots, which bounds the data sent to each task.
    Buckets at that depth grow instead of splitting. Tasks stream them, so this needs no extra
    memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_of: Callable[[Column], Column] = F.xxhash64,
        max_depth: int = MAX_DEPTH,
    ):
        self._spark = spark
        self._path = path
        self._bucket_bytes = bucket_bytes
        self._hash_of = hash_of
        self._max_depth = max_depth

    def buckets(self) -> dict[int, str | None]:
        """Map each bucket to the batch folder that stores it, or to None if it is empty."""
        for name in reversed(folders.list_names(self._spark, self._path)):
            if folders.exists(self._spark, f"{self._path}/{name}/_COMPLETE"):
                return dict(
                    self._spark.read.parquet(f"{self._path}/{name}/directory").collect()
                )
        return {1: None}

    def entries(self) -> DataFrame:
        """Return each distinct `text` with its `keep_id`."""
        return self._read(self.buckets()).select(
            F.col("doc_id").alias("keep_id"), "text"
        )

    def add(self, texts: DataFrame) -> DataFrame:
        """Index rows with a unique `doc_id` and a `text`, and return each row's `keep_id`.

        `keep_id` is the id stored for the text by an earlier batch, if any, and otherwise the
        smallest id with that text in this batch.
        """
        locations = self.buckets()
        directory = BucketDirectory(locations)
        incoming = texts.select(
            self._hash_of(F.col("text")).alias("key"), "doc_id", "text"
        )
        names = folders.list_names(self._spark, self._path)
        batch_id = f"{max((int(name) for name in names if name.isdigit()), default=0) + 1:010d}"

        def select_key_sizes(df: DataFrame) -> DataFrame:
            return df.select("key", F.octet_length("text").alias("size"))

        with Workspace(self._spark) as workspace:
            keys = workspace.stage(select_key_sizes(incoming).distinct())
            affected = directory.slots[self._loads(keys, directory.depth)[1] > 0]
            to_rewrite = {
                bucket: locations.pop(bucket) for bucket in set(affected.tolist())
            }
            stored = self._read(to_rewrite)
            if any(to_rewrite.values()):
                keys = workspace.stage(keys.union(select_key_sizes(stored)).distinct())
            locations |= dict.fromkeys(self._grow(directory, keys), batch_id)
            rows = incoming.withColumn("is_new", F.lit(True))
            self._write(
                rows.union(stored.withColumn("is_new", F.lit(False))),
                directory,
                batch_id,
            )

        bucket_ids = np.unique(directory.slots).tolist()
        batch_ids = pa.array(map(locations.get, bucket_ids), pa.string())
        manifest = self._spark.createDataFrame(
            pa.table({"bucket": bucket_ids, "batch": batch_ids})
        )
        manifest.coalesce(1).write.parquet(f"{self._path}/{batch_id}/directory")
        folders.mark(self._spark, f"{self._path}/{batch_id}/_COMPLETE")
        return self._keep_ids(batch_id if len(affected) else None)

    def _read(
        self, locations: dict[int, str | None], columns=("key", "doc_id", "text")
    ) -> DataFrame:
        paths = [
            f"{self._path}/{batch_id}/buckets/bucket={bucket}"
            for bucket, batch_id in locations.items()
            if batch_id
        ]
        return self._spark.read.schema(_ROW_SCHEMA).parquet(*paths).select(*columns)

    @staticmethod
    def _loads(keys: DataFrame, depth: int) -> np.ndarray:
        """Return the total bytes and key count for every `depth`-bit prefix."""
        stats = (
            keys.groupBy(_key_prefix(depth)).agg(F.sum("size"), F.count("*")).toArrow()
        )
        prefixes, *totals = (column.to_numpy() for column in stats.columns)
        loads = np.zeros((2, 1 << depth), np.int64)
        loads[:, prefixes] = totals
        return loads

    def _grow(self, directory: BucketDirectory, keys: DataFrame) -> set[int]:
        """Split oversized buckets up to the depth limit and return the buckets holding `keys`."""
        depth_limit = max(self._max_depth, directory.depth)
        while True:
            depth = min(directory.depth + _DOUBLINGS_PER_SCAN, depth_limit)
            sizes, key_counts = self._loads(keys, depth)
            oversized = directory.overfull(sizes, key_counts, self._bucket_bytes)
            while len(splittable := oversized[oversized >> depth == 0]):
                directory.split(splittable)
                oversized = directory.overfull(sizes, key_counts, self._bucket_bytes)
            if depth == depth_limit or not len(oversized):
                return set(directory.at_depth(depth)[key_counts > 0].tolist())

    def _write(self, df: DataFrame, directory: BucketDirectory, batch_id: str) -> None:
        """Partition rows by contiguous bucket range, then deduplicate and write each partition."""
        rank = np.cumsum(run_start_mask(directory.slots)) - 1
        n_partitions = min(int(rank[-1]) + 1, get_shuffle_partitions(self._spark))
        owners = (rank * n_partitions // (rank[-1] + 1)).astype(np.int32)
        routed = map_batches(
            df.withColumn("slot", _key_prefix(directory.depth)),
            partial(_route_to_partitions, directory.slots, owners),
            "owner int, bucket long, key long, is_new boolean, doc_id long, equal_to long, "
            "text string",
        )
        (
            routed.repartitionById(n_partitions, "owner")
            .sortWithinPartitions("key", "is_new", "doc_id")
            .transform(
                map_batches, _deduplicate_key_range, f"{_ROW_SCHEMA}, bucket long"
            )
            .write.parquet(
                f"{self._path}/{batch_id}/buckets",
                partitionBy="bucket",
                compression="zstd",
            )
        )

    def _keep_ids(self, batch_id: str | None) -> DataFrame:
        """Resolve a batch's links to each document's `keep_id`.

        A non-final link points either to a row with a final link or to a stored entry.
        """
        links = self._read(
            {_LINKS_BUCKET: batch_id}, ("doc_id", "equal_to", "is_final")
        )
        final = links.filter("is_final").select(
            "doc_id", F.col("equal_to").alias("keep_id")
        )
        indirect = join_lookup(
            links.filter(~F.col("is_final")),
            final.toDF("equal_to", "keep_id"),
            ["equal_to"],
            "left",
        )
        return final.union(indirect.select("doc_id", F.coalesce("keep_id", "equal_to")))
