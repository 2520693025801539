"""Near-duplicate embedding detection using random-hyperplane LSH and sorted neighbourhoods.

Each pass hashes every vector to 64 sign bits, one per random hyperplane, and sorts by that hash.
Similar vectors share long prefixes, so they sort close together, and each is compared exactly with
those in a sliding window. Passes use different hyperplanes, and their verified pairs are unioned.

Vectors with the same label and 16-bit hash prefix in a pass form a bucket. The window covers small
buckets; oversized buckets are compared exhaustively, one pair of bounded-size cells at a time. At
cosine 0.98 a bit matches with probability 0.936, so a pair collides in at least one of 12 passes
with probability 0.994, regardless of local density. Labels with many millions of vectors use more
bits to keep bucket sizes stable, and more passes to preserve recall.

The window cannot cover every pair in a dense cluster larger than itself. Such a cluster is first
identified as a connected component, and `vector_links` then counts its links exactly.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.base import make_struct
from ledgerwatch.llm.arrays import RaggedArray, lengths_to_offsets
from ledgerwatch.llm.clusters import min_connected_ids, assign_components
from ledgerwatch.llm.corpus import one_per_id
from ledgerwatch.llm.vector_links import (
    assign_cell_pairs,
    build_spanning_edges,
    count_links,
    max_abs_value,
    normalize_vectors,
)
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

MIN_COSINE = 0.98

_WINDOWS_PER_BLOCK = 8
_WINDOWS_PER_CELL = 16
_PASSES_PER_SHUFFLE = 3
_BUCKETS_PER_WINDOW = 4
_KEY_BITS = 64
_BUCKET_COLUMNS = ["pass", "scope", "prefix"]


@dataclass(frozen=True)
class LshParams:
    """LSH prefix length and pass count, scaled up from the baseline values for a small label."""

    min_cosine: float
    window: int
    least_bits: int
    least_passes: int

    def bits(self, n_vectors: int) -> int:
        """Return the prefix length that keeps a label's average bucket to a fraction of a window."""
        n_buckets = -(-n_vectors * _BUCKETS_PER_WINDOW // self.window)
        return max((n_buckets - 1).bit_length(), self.least_bits)

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed to match a small label's recall at `min_cosine`."""
        p_match = 1 - math.acos(np.clip(self.min_cosine, -1, 1)) / math.pi
        if not 0 < p_match < 1:
            return self.least_passes
        base_log_miss, log_miss = (
            math.log1p(-(p_match**bits))
            for bits in (self.least_bits, self.bits(n_vectors))
        )
        return math.ceil(self.least_passes * (base_log_miss / log_miss))


def _compute_sort_keys(
    hashing: LshParams, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, size_idx = np.unique(batch["vectors"].to_numpy(), return_inverse=True)
        bits, passes = (
            np.fromiter(map(param_fn, sizes.tolist()), np.int64)[size_idx]
            for param_fn in (hashing.bits, hashing.passes)
        )
        for rows, normalized in normalize_vectors(batch["embedding"]):
            for pass_idx in range(passes[rows].max()):
                if not (is_active := passes[rows] > pass_idx).all():
                    rows, normalized = rows[is_active], normalized[is_active]
                rng = np.random.default_rng([seed, pass_idx])
                signs = (
                    normalized @ rng.standard_normal((normalized.shape[1], _KEY_BITS))
                    > 0
                )
                keys = np.packbits(signs, axis=1).view(">i8").astype(np.int64).ravel()
                id_cols = {
                    name: batch[name].take(rows) for name in ("class_id", "scope")
                }
                hash_cols = {"key": keys, "prefix": keys >> _KEY_BITS - bits[rows]}
                yield pa.record_batch(
                    {**id_cols, "pass": pa.repeat(pass_idx, len(rows)), **hash_cols}
                )


def _find_linked_pairs(block: pa.Table, window: int, min_cosine: float) -> np.ndarray:
    """Return linked pairs at most `window` positions apart whose first row is not an overlap row."""
    positions = block["place"].to_numpy()
    is_own = block["is_own"].to_numpy()
    labels = pc.dictionary_encode(block["label"].combine_chunks()).indices.to_numpy()
    pairs = []
    for rows, normalized in normalize_vectors(block["embedding"]):
        for start in range(0, len(rows), window):
            cosines = (
                normalized[start : start + window]
                @ normalized[start : start + 2 * window].T
            )
            left, right = (
                rows[start + offsets] for offsets in np.nonzero(cosines >= min_cosine)
            )
            gap = positions[right] - positions[left]
            is_linked = (
                is_own[left]
                & (gap > 0)
                & (gap <= window)
                & (labels[left] == labels[right])
            )
            pairs.append([left[is_linked], right[is_linked]])
    return np.concatenate(pairs, axis=1)


def _compare_neighbours(block: pa.Table, window: int, min_cosine: float) -> pa.Table:
    """Return each linked vector in a block with its `neighbours` and local component `root`."""
    block = block.sort_by("place")
    ids = block["class_id"].to_numpy()
    copies = block["copies"].to_numpy()
    pairs = _find_linked_pairs(block, window, min_cosine)
    degrees = np.bincount(pairs.ravel(), minlength=len(block))
    adjacent = pairs[::-1].ravel()[np.argsort(pairs.ravel())]
    neighbours = pa.ListArray.from_arrays(
        lengths_to_offsets(degrees).astype(np.int32),
        pa.StructArray.from_arrays(
            [ids[adjacent], copies[adjacent]], ["class_id", "copies"]
        ),
    )
    columns = {
        "class_id": ids,
        "root": min_connected_ids(ids, *pairs),
        "neighbours": neighbours,
    }
    return pa.table(columns).filter(degrees > 0)


def _sum_neighbour_copies(neighbours: Column) -> Column:
    """Sum `copies` over the distinct neighbours in an array."""

    def add_distinct(acc: Column, x: Column) -> Column:
        increment = F.when(x.class_id.eqNullSafe(acc.last), 0).otherwise(x.copies)
        return make_struct(last=x.class_id, total=acc.total + increment)

    initial = make_struct(last=F.lit(None).cast("long"), total=F.lit(0).cast("long"))
    return F.aggregate(F.sort_array(neighbours), initial, add_distinct).total


def _compute_class_keys(
    classes: DataFrame, hashing: LshParams, seed: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return each class's hash `key` and `prefix` per `pass`, and the maximum pass count.

    `scope` is a hash of the label and the embedding dimension.
    """
    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    scoped = classes.select("class_id", scope, "embedding")
    scope_sizes = workspace.stage(
        scoped.groupBy("scope").agg(F.count("*").alias("vectors"))
    )
    keys = join_lookup(scoped, scope_sizes, ["scope"]).mapInArrow(
        partial(_compute_sort_keys, hashing, seed),
        "class_id long, scope long, pass long, key long, prefix long",
    )
    return workspace.stage(keys), hashing.passes(
        scope_sizes.agg(F.max("vectors")).first()[0] or 0
    )


def _iter_pass_groups(df: DataFrame, passes: int) -> Iterator[DataFrame]:
    for first in range(0, passes, _PASSES_PER_SHUFFLE):
        yield df.filter(F.col("pass").between(first, first + _PASSES_PER_SHUFFLE - 1))


def _link_classes(
    classes: DataFrame,
    keys: DataFrame,
    min_cosine: float,
    passes: int,
    window: int,
    workspace: Workspace,
) -> DataFrame:
    """Sort only ids and keys, then join and compare vectors by block, a few passes at a time."""
    order = ["scope", "key", F.xxhash64("class_id", "pass"), "class_id"]
    positions = number_rows(
        keys.drop("prefix"), ["pass"], order, "place", stage=workspace.stage
    )
    positions = workspace.stage(positions.drop("scope", "key"))

    # Replicate each block's leading rows to the previous block so that no window is truncated.
    size = window * _WINDOWS_PER_BLOCK
    own_block = F.expr(f"place div {size}")
    overlap_block = F.expr(f"(place - {window}) div {size}")
    matches = []
    for pass_group in _iter_pass_groups(positions, passes):
        blocks = (
            pass_group.join(classes, "class_id")
            .withColumn(
                "block", F.explode(F.array_distinct(F.array(own_block, overlap_block)))
            )
            .withColumn("is_own", F.col("block") == own_block)
        )
        group_matches = blocks.groupBy("pass", "block").applyInArrow(
            lambda block: _compare_neighbours(block, window, min_cosine),
            "class_id long, root long, neighbours array<struct<class_id: long, copies: long>>",
        )
        matches.append(workspace.stage(group_matches))
    return union_all(matches)


def _compute_components(
    classes: DataFrame, matches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each class's `component_id` and the per-vector `n_links` found across all passes."""
    # Each pass contributes at most two windows of neighbours per vector.
    all_neighbours = F.flatten(F.collect_list("neighbours"))
    links = matches.groupBy("class_id").agg(
        _sum_neighbour_copies(all_neighbours).alias("links")
    )
    canonical = classes.selectExpr(
        "class_id AS vec_id", "class_id", "copies", "true AS mutual"
    )
    components = assign_components(canonical, "vec_id", matches, links, workspace)
    return components.selectExpr("vec_id AS class_id", "n_links", "component_id")


def _find_oversized_buckets(keys: DataFrame, window: int) -> DataFrame:
    """Return the members of every bucket that contains more than `window` classes."""
    members = keys.drop("key")
    oversized = (
        members.groupBy(*_BUCKET_COLUMNS).count().filter(F.col("count") > window)
    )
    return join_lookup(members, oversized.drop("count"), _BUCKET_COLUMNS)


def _merge_bucket_components(
    components: DataFrame,
    oversized: DataFrame,
    classes: DataFrame,
    min_cosine: float,
    passes: int,
    window: int,
    workspace: Workspace,
) -> DataFrame:
    """Merge components that are linked within an `oversized` bucket.

    A bucket's largest component (its core) is not compared with itself, so a dense cluster already
    connected by the sliding window has linear rather than quadratic cost.
    """
    members = workspace.stage(oversized.join(components.drop("n_links"), "class_id"))
    sizes = members.groupBy(*_BUCKET_COLUMNS, "component_id").count()
    largest = F.max_by("component_id", F.struct("count", "component_id")).alias("core")
    flagged = join_lookup(
        members, sizes.groupBy(*_BUCKET_COLUMNS).agg(largest), _BUCKET_COLUMNS
    )
    flagged = workspace.stage(
        flagged.withColumn("in_core", F.expr("component_id = core")).drop("core")
    )
    if flagged.filter("NOT in_core").isEmpty():
        return components
    pairs = workspace.stage(
        assign_cell_pairs(
            flagged, _BUCKET_COLUMNS, workspace, window * _WINDOWS_PER_CELL
        )
    )
    edges = [
        workspace.stage(
            pass_group.join(
                classes.withColumn("dimension", F.size("embedding")), "class_id"
            )
            .groupBy(*_BUCKET_COLUMNS, "label", "dimension", "low", "high")
            .applyInArrow(
                lambda pair: build_spanning_edges(pair, min_cosine),
                "source long, target long",
            )
        )
        for pass_group in _iter_pass_groups(pairs, passes)
    ]
    roots = connected_components(union_all(edges).distinct(), stage=workspace.stage)
    min_ids = roots.groupBy("root").agg(F.min("node").alias("merged"))
    id_mapping = join_lookup(roots, min_ids, ["root"]).selectExpr(
        "node AS component_id", "merged"
    )
    remapped = join_lookup(components, id_mapping, ["component_id"], "left")
    component_id = F.coalesce("merged", "component_id").alias("component_id")
    return workspace.stage(remapped.select("class_id", "n_links", component_id))


def _recount_dense_components(
    components: DataFrame,
    oversized: DataFrame,
    classes: DataFrame,
    min_cosine: float,
    window: int,
    workspace: Workspace,
) -> DataFrame:
    """Recompute `n_links` exactly for components where the sliding window may have missed links.

    These contain a vector that has at least `window` links or is in an `oversized` bucket.
    """
    multi_class = components.filter("class_id != component_id").select("component_id")
    in_oversized = components.join(oversized, "class_id", "left_semi").select(
        "component_id"
    )
    dense = components.filter(F.col("n_links") >= window).select("component_id")
    dense = workspace.stage(
        dense.union(in_oversized.distinct().intersect(multi_class.distinct()))
    )
    if dense.isEmpty():
        return components
    dense_members = join_lookup(
        components.drop("n_links"), dense.distinct(), ["component_id"]
    )
    dense_members = workspace.stage(
        dense_members.join(classes.drop("label"), "class_id")
    )
    exact = count_links(dense_members, min_cosine, workspace).withColumnRenamed(
        "n_links", "exact"
    )
    recounted = components.join(exact, "class_id", "left")
    return recounted.withColumn("n_links", F.coalesce("exact", "n_links")).drop("exact")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    passes: int = 12,
    window: int = 256,
    seed: int = 0,
    bucket_bits: int = 16,
) -> DataFrame:
    """Cluster near-duplicate vectors and return `vec_id`, `n_links`, `component_id` and `kept`.

    Two embeddings are linked if they have the same `label` and dimension, are a candidate pair in
    any pass, and have a similarity of at least `min_cosine`; pairs below it are never linked.
    Identical vectors are collapsed into one class before sorting and are always linked. Candidate
    pairs are at most `window` positions apart or share a bucket of any size. If a vector has at
    least `window` links or is in a bucket larger than `window`, all pairs in its component that
    reach `min_cosine` are counted, including non-candidates. A component's id is its smallest
    `vec_id`, and that vector is kept. Sort ties are broken by a hash of the id. `passes` and
    `bucket_bits` are baselines for small labels; `LshParams` scales both up for large ones.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label
    are never linked. Rows with a null id are dropped, and duplicate ids resolve to the greatest
    vector. Other columns are ignored, and empty input returns an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
    ).transform(one_per_id, "vec_id", "embedding")
    is_valid = (
        F.col("label").isNotNull()
        & (F.size(F.array_compact("embedding")) == F.size("embedding"))
        & (max_abs_value("embedding") > 0)
        & (max_abs_value("embedding") < float("inf"))
    ).eqNullSafe(True)
    key_cols = ["label", "embedding"]

    with Workspace(vectors.sparkSession) as workspace:
        classes = workspace.stage(
            rows.filter(is_valid)
            .groupBy(*key_cols)
            .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
        )
        lsh_params = LshParams(min_cosine, window, bucket_bits, passes)
        keys, passes = _compute_class_keys(classes, lsh_params, seed, workspace)
        matches = _link_classes(classes, keys, min_cosine, passes, window, workspace)
        components = workspace.stage(_compute_components(classes, matches, workspace))
        oversized = workspace.stage(_find_oversized_buckets(keys, window))
        if not oversized.isEmpty():
            components = _merge_bucket_components(
                components, oversized, classes, min_cosine, passes, window, workspace
            )
        components = _recount_dense_components(
            components, oversized, classes, min_cosine, window, workspace
        )
        members = join_lookup(rows.filter(is_valid), classes, key_cols).select(
            "vec_id", "class_id"
        )
        invalid = rows.filter(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result = (
            join_lookup(members, components, ["class_id"])
            .select(*invalid.columns)
            .union(invalid)
        )
        return stage(
            result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )
