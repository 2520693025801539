"""Exact counts of cosine similarity links in large vector groups, without materializing pairs.

By the triangle inequality, two vectors are linked if both are within half the threshold angle of
their group's centroid. These core vectors only need counting, so a tight group has linear cost.
Non-core (rim) vectors are compared with the whole group, one pair of bounded-size cells at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import RaggedArray
from ledgerwatch.llm.clusters import min_connected_ids
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.sources.workspace import Workspace

MAX_VECTORS_PER_CELL = 4096

_ROW_BATCH_SIZE = 256
# Vectors this close to the core boundary are compared directly, so rounding never decides a link.
_CORE_MARGIN = 1e-9


def normalize_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized float64 vectors for each distinct dimension."""
    vectors = RaggedArray.from_lists(embeddings)
    for dimension in np.unique(vectors.lengths()):
        rows = np.flatnonzero(vectors.lengths() == dimension)
        matrix = vectors.take(rows).values.astype(np.float64).reshape(-1, dimension)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def max_abs_value(vector_col: str) -> Column:
    """Return a vector's largest absolute value. Spark orders NaN above all other numbers."""
    return F.greatest(F.array_max(vector_col), -F.array_min(vector_col))


def _flag_core_vectors(
    classes: DataFrame, min_cosine: float, workspace: Workspace
) -> DataFrame:
    """Add an `in_core` flag to each vector. A group with a zero centroid has no core."""
    core_threshold = np.sqrt((1 + min_cosine) / 2) + _CORE_MARGIN

    @F.arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        is_near = np.zeros(len(vectors), bool)
        with np.errstate(invalid="ignore"):
            for (rows, unit_vectors), (_, unit_centroids) in zip(
                normalize_vectors(vectors), normalize_vectors(centroids)
            ):
                is_near[rows] = (unit_vectors * unit_centroids).sum(
                    axis=1
                ) >= core_threshold
        return pa.array(is_near)

    centroids = (
        classes.withColumn("scale", max_abs_value("embedding"))
        .select(
            "component_id", "scale", F.posexplode("embedding").alias("axis", "value")
        )
        .groupBy("component_id", "axis")
        .agg(F.avg(F.col("value") / F.col("scale")).alias("value"))
        .groupBy("component_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    # Stage the centroids so that a retried task compares against exactly the same values.
    with_centroids = join_lookup(classes, workspace.stage(centroids), ["component_id"])
    return with_centroids.withColumn(
        "in_core", is_near_centroid("embedding", "centre")
    ).drop("centre")


def _count_cell_matches(cell_pair: pa.Table, min_cosine: float) -> pa.Table:
    """Count each vector's matching copies in the other cell as `reaches`.

    A single cell is compared with itself. Matches between two core vectors are excluded.
    """
    ((_, unit_vectors),) = normalize_vectors(cell_pair["embedding"])
    cells, copies, in_core = (
        cell_pair[name].to_numpy() for name in ("cell", "copies", "in_core")
    )
    low_rows = np.flatnonzero(cells == cells.min())
    high_rows = np.flatnonzero(cells == cells.max())
    high_vectors = unit_vectors[high_rows].T
    match_counts = np.zeros(len(cell_pair), np.int64)
    for start in range(0, len(low_rows), _ROW_BATCH_SIZE):
        rows = low_rows[start : start + _ROW_BATCH_SIZE]
        is_match = (unit_vectors[rows] @ high_vectors >= min_cosine) | (
            rows[:, None] == high_rows
        )
        is_match &= ~(in_core[rows, None] & in_core[high_rows])
        match_counts[rows] += is_match @ copies[high_rows]
        if len(low_rows) < len(cell_pair):
            match_counts[high_rows] += copies[rows] @ is_match
    return pa.table({"class_id": cell_pair["class_id"], "reaches": match_counts})


def build_spanning_edges(cell_pair: pa.Table, min_cosine: float) -> pa.Table:
    """Reduce the links between two cells to a spanning forest, at most one edge per component."""
    ((_, unit_vectors),) = normalize_vectors(cell_pair["embedding"])
    cells = cell_pair["cell"].to_numpy()
    ids, id_index = np.unique(cell_pair["component_id"].to_numpy(), return_inverse=True)
    low_rows = np.flatnonzero(cells == cells.min())
    high_rows = np.flatnonzero(cells == cells.max())
    high_vectors = unit_vectors[high_rows].T
    roots = np.arange(len(ids))
    for start in range(0, len(low_rows), _ROW_BATCH_SIZE):
        rows = low_rows[start : start + _ROW_BATCH_SIZE]
        left, right = np.divmod(
            np.flatnonzero(unit_vectors[rows] @ high_vectors >= min_cosine),
            len(high_rows),
        )
        endpoints = roots[id_index[rows[left]]], roots[id_index[high_rows[right]]]
        roots = min_connected_ids(np.arange(len(ids)), *endpoints)[roots]
    return pa.table({"source": ids, "target": ids[roots]}).filter(ids != ids[roots])


def assign_cell_pairs(
    flagged: DataFrame,
    group_cols: Sequence[str],
    workspace: Workspace,
    cell_vectors: int = MAX_VECTORS_PER_CELL,
) -> DataFrame:
    """Assign each row a `cell` and replicate it for every cell pair (`low`, `high`) it belongs to.

    Any two rows of a group share a cell pair, unless both are `in_core`.
    """
    in_core, cell = F.col("in_core"), F.col("cell")
    cell_counts = flagged.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / cell_vectors).alias("cells"),
        F.ceil(F.count_if(~in_core) / cell_vectors).alias("rim_cells"),
    )
    # Non-core vectors sort first. Their cells pair with all cells; core-only cells pair with them only.
    numbered = number_rows(
        flagged, group_cols, [in_core, "class_id"], "place", stage=workspace.stage
    )
    partner_count = F.when(cell < F.col("rim_cells"), F.col("cells")).otherwise(
        F.col("rim_cells")
    )
    return (
        join_lookup(numbered, cell_counts.filter("rim_cells > 0"), group_cols)
        .withColumn("cell", F.expr(f"(place - 1) div {cell_vectors}"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_count - 1)))
        .withColumns(
            {"low": F.least(cell, "partner"), "high": F.greatest(cell, "partner")}
        )
        .select(*flagged.columns, "cell", "low", "high")
    )


def count_links(
    classes: DataFrame,
    min_cosine: float,
    workspace: Workspace,
    cell_vectors: int = MAX_VECTORS_PER_CELL,
) -> DataFrame:
    """Count, per `class_id`, the links from one vector to the rest of its component as `n_links`.

    A class represents `copies` duplicates of a finite, non-zero `embedding`. Classes with the same
    `component_id` must have the same dimension.
    """
    flagged = workspace.stage(_flag_core_vectors(classes, min_cosine, workspace))
    cell_matches = (
        assign_cell_pairs(flagged, ["component_id"], workspace, cell_vectors)
        .groupBy("component_id", "low", "high")
        .applyInArrow(
            lambda cell_pair: _count_cell_matches(cell_pair, min_cosine),
            "class_id long, reaches long",
        )
    )
    core = flagged.filter("in_core")
    core_sizes = core.groupBy("component_id").agg(F.sum("copies").alias("core_copies"))
    core = join_lookup(core, core_sizes, ["component_id"])
    match_counts = cell_matches.union(core.select("class_id", "core_copies"))
    return match_counts.groupBy("class_id").agg((F.sum("reaches") - 1).alias("n_links"))
