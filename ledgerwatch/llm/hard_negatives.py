"""Hard negative mining: (anchor, positive, negative) triplets for contrastive training.

Rows are hash-partitioned into blocks by id, and anchors are grouped into blocks by similarity.
Each pair of anchor and row blocks is processed in a bounded-size task. The first pass finds the
positives, which determine each anchor's score windows. The second traverses a spanning tree of the
block's anchors and rescores only rows whose score bounds overlap a window. Both passes are exact.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.anchor_tree import (
    cast_to_exact_dtype,
    rescore_along_tree,
    build_spanning_tree,
)
from ledgerwatch.llm.arrays import RaggedArray
from ledgerwatch.llm.corpus import one_per_id
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.ranking import top_n_per_group
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class BlockConfig:
    """Block sizes for partitioning the work. These never affect the results.

    A task holds `anchors` anchors and about `rows` candidates. Each shuffle covers
    `anchor_blocks_at_once` anchor blocks, which caps both the number of table replicas in the
    shuffle and the work to recompute after an executor failure.
    """

    anchors: int = 4096
    rows: int = 8192
    anchor_blocks_at_once: int = 4


def _to_padded_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to float64 matrices, zero-padded to a common width."""
    ragged_arrays = list(map(RaggedArray.from_lists, columns))
    width = max(vectors.lengths().max(initial=0) for vectors in ragged_arrays)
    matrices = [np.zeros((len(vectors), width)) for vectors in ragged_arrays]
    for matrix, vectors in zip(matrices, ragged_arrays):
        matrix[np.arange(width) < vectors.lengths()[:, None]] = vectors.values
    return matrices


def _quantize_vectors(scale: float, *tables: pa.Table) -> list[np.ndarray]:
    """Quantize each table's embeddings by scaling and rounding down."""
    return [
        np.floor(matrix * scale)
        for matrix in _to_padded_matrices(*(table["embedding"] for table in tables))
    ]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> Iterable[tuple[int, int]]:
    """Return the top `count` (id, score) pairs. `ids` must be sorted so smaller ids win ties."""
    if len(scores) > count:
        is_top = scores >= np.partition(scores, -count)[-count]
        ids, scores = ids[is_top], scores[is_top]
    order = np.argsort(-scores, kind="stable")[:count]
    clamped_scores = (
        max(min(int(score), _MAX_SCORE), -_MAX_SCORE) for score in scores[order]
    )
    return zip(ids[order].tolist(), clamped_scores)


def _table(records: list[tuple], names: tuple[str, ...]) -> pa.Table:
    return pa.table(
        list(np.array(records, np.int64).reshape(-1, len(names)).T), names=names
    )


def _find_positives(
    scale: float, count: int, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    anchor_vecs, row_vecs = cast_to_exact_dtype(
        *_quantize_vectors(scale, anchors, rows)
    )
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    pairs = []
    for label in np.unique(anchor_labels):
        label_ids = ids[labels == label]
        label_vecs = row_vecs[labels == label]
        for anchor in np.flatnonzero(anchor_labels == label):
            not_self = label_ids != anchor_ids[anchor]
            top_k = _top_k(
                label_ids[not_self], (label_vecs @ anchor_vecs[anchor])[not_self], count
            )
            pairs += [(anchor_ids[anchor], *positive) for positive in top_k]
    return _table(pairs, _POSITIVE_COLUMNS)


def _build_anchor_tree(scale: float, anchors: pa.Table) -> pa.Table:
    """Return each anchor's spanning tree `parent`, as an index into the block sorted by id."""
    anchors = anchors.sort_by("vec_id")
    parents = build_spanning_tree(*_quantize_vectors(scale, anchors))
    return pa.table({"vec_id": anchors["vec_id"], "parent": parents})


def _find_negatives(
    scale: float,
    count: int,
    percents: tuple[int, int],
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    def get_score_windows(
        positives: list[dict],
    ) -> dict[tuple[int, int], tuple[int, int]]:
        windows = {
            (positive_id, score): (
                -(-percents[0] * score // 100),
                percents[1] * score // 100,
            )
            for positive_id, score in map(dict.values, positives)
        }
        return {
            positive: (low, high)
            for positive, (low, high) in windows.items()
            if low <= high
        }

    anchor_vecs, row_vecs = _quantize_vectors(scale, anchors, rows)
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    windows = list(map(get_score_windows, anchors["positives"].to_pylist()))
    parents = anchors["parent"].to_numpy()
    score_ranges = [set(w.values()) for w in windows]
    triplets = []
    for anchor, row_idx, scores in rescore_along_tree(
        anchor_vecs, parents, score_ranges, row_vecs
    ):
        is_negative = labels[row_idx] != anchor_labels[anchor]
        for positive, (low, high) in windows[anchor].items():
            in_window = is_negative & (scores >= low) & (scores <= high)
            top_k = _top_k(ids[row_idx[in_window]], scores[in_window], count)
            triplets += [
                (anchor_ids[anchor], *positive, *negative) for negative in top_k
            ]
    return _table(triplets, _NEGATIVE_COLUMNS)


def assign_anchor_blocks(
    anchors: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Add a zero-based `anchor_block` of at most `block_size` anchors, even with many duplicates.

    Shorter tree edges give tighter score bounds, but random anchors from a large table are far
    apart. Anchors are therefore sorted by a random-hyperplane hash first, to group similar ones.
    """

    @F.arrow_udf("long")
    def compute_lsh_key(vectors: pa.Array) -> pa.Array:
        (matrix,) = _to_padded_matrices(vectors)
        planes = np.random.default_rng(0).standard_normal((matrix.shape[1], 64))
        return pa.array(np.packbits(matrix @ planes > 0).view(">i8").astype(np.int64))

    keys = workspace.stage(
        anchors.select("vec_id", compute_lsh_key("embedding").alias("sides"))
    )
    positions = number_rows(
        keys, [], ["sides", "vec_id"], "place", stage=workspace.stage
    )
    blocks = positions.selectExpr(
        "vec_id", f"int((place - 1) div {block_size}) AS anchor_block"
    )
    return workspace.stage(anchors.join(blocks, "vec_id"))


class _BlockCrossJoin:
    """Cross join of anchor blocks with the row blocks of a staged table."""

    def __init__(self, rows: DataFrame, blocks: BlockConfig, workspace: Workspace):
        n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
        self._row_blocks = max(-(-n_rows // blocks.rows), 1)
        self._anchor_blocks = max(-(-n_anchors // blocks.anchors), 1)
        self._at_once = blocks.anchor_blocks_at_once
        self._work = workspace
        columns = ["vec_id", "label", "embedding"]
        row_block = F.pmod(F.xxhash64("vec_id"), F.lit(self._row_blocks)).cast("int")
        self._rows = rows.select(*columns, row_block.alias("row_block"))
        anchors = rows.filter("is_anchor").select(*columns)
        self.anchors = assign_anchor_blocks(anchors, blocks.anchors, workspace)

    def best(
        self,
        anchors: DataFrame,
        func: Callable[..., pa.Table],
        cols: tuple[str, ...],
        count: int,
    ) -> DataFrame:
        """Apply `func` to every block pair and return the top `count` rows per group.

        `cols` names the output columns of `func`: the grouping keys, then the row id and score.
        Each row's rank is added as `place`.
        """
        spark, (*group_cols, id_col, score_col) = anchors.sparkSession, cols
        output_path = self._work.new_folder()
        schema = ", ".join(f"{name} long" for name in cols)

        def apply_sorted(anchor_block: pa.Table, rows: pa.Table) -> pa.Table:
            return func(anchor_block.sort_by("vec_id"), rows.sort_by("vec_id"))

        def replicate_and_group(rows: DataFrame, block_col: str, first: int, last: int):
            replicas = rows.withColumn(
                block_col, F.explode(F.sequence(F.lit(first), F.lit(last)))
            )
            block_keys = ["anchor_block", "row_block"]
            return replicas.repartition(n_partitions, *block_keys).groupBy(*block_keys)

        # Block pairs are compute-heavy for their size, so set the partition count explicitly.
        n_partitions = max(get_shuffle_partitions(spark), self._row_blocks)
        for first in range(0, self._anchor_blocks, self._at_once):
            last = min(first + self._at_once, self._anchor_blocks) - 1
            anchor_batch = anchors.filter(F.col("anchor_block").between(first, last))
            candidates = (
                replicate_and_group(anchor_batch, "row_block", 0, self._row_blocks - 1)
                .cogroup(replicate_and_group(self._rows, "anchor_block", first, last))
                .applyInArrow(apply_sorted, schema)
            )
            top_k = top_n_per_group(
                candidates, group_cols, [F.desc(score_col), id_col], count
            )
            top_k.write.parquet(output_path, mode="append")
        return spark.read.schema(f"{schema}, place int").parquet(output_path)


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return one_per_id(
        rows.filter(F.col("label").isNotNull() & is_finite), "vec_id", "embedding"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: float = 256,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the top `n_negatives` negatives in the score window of each anchor-positive pair.

    Input rows have a `vec_id`, an `embedding` and a `label`. Each element x is quantized to
    floor(scale * x), and a row's score is its exact inner product with the anchor. Rows are ranked
    by descending score, then ascending id. An anchor's positives are the top `n_positives` other
    rows with its label. A negative has a different label and a score within `window_percent` of
    the positive's, inclusive. Returns `anchor_id`, `positive_id`, a one-based `rank`,
    `negative_id`, `positive_score` and `negative_score`. Fewer rows are returned if there are too
    few positives or negatives, and empty input returns an empty result.

    Rows with a null id, label or vector, or with a null or non-finite element, are dropped. Any
    remaining duplicate ids resolve to the greatest vector. Shorter vectors are zero-padded, and
    scores that overflow 64 bits are clamped. Other columns are used only by `is_anchor`.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("a triple needs at least one positive and one negative")
    with Workspace(embeddings.sparkSession) as workspace:
        block_join = _BlockCrossJoin(
            workspace.stage(_filter_valid_embeddings(embeddings, is_anchor)),
            blocks,
            workspace,
        )
        find_positives = partial(_find_positives, scale, n_positives)
        positives_by_anchor = (
            block_join.best(
                block_join.anchors, find_positives, _POSITIVE_COLUMNS, n_positives
            )
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(
                F.collect_list(F.struct("positive_id", "positive_score")).alias(
                    "positives"
                )
            )
        )
        anchors = workspace.stage(
            block_join.anchors.join(positives_by_anchor, "vec_id")
        )
        trees = anchors.groupBy("anchor_block").applyInArrow(
            lambda block: _build_anchor_tree(scale, block), "vec_id long, parent long"
        )
        anchors = anchors.join(workspace.stage(trees), "vec_id")
        find_negatives = partial(_find_negatives, scale, n_negatives, window_percent)
        triplets = block_join.best(
            anchors, find_negatives, _NEGATIVE_COLUMNS, n_negatives
        )
        return stage(
            triplets.selectExpr(
                "anchor_id",
                "positive_id",
                "place AS rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )
