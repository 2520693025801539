"""Assign items to connected components based on links between their equivalence classes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.sources.workspace import Workspace


def min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's task-local connected component.

    `src` and `dst` hold the row indices of each edge. The result preserves the connectivity of the
    full edge list using only one edge per row.
    """
    order = np.argsort(ids)
    rank = np.argsort(order)
    roots = np.arange(len(ids))
    src, dst = rank[src], rank[dst]
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return ids[order[roots[rank]]]


def assign_components(
    items: DataFrame,
    id_column: str,
    forest: DataFrame,
    link_counts: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Replace `class_id`, `copies` and `mutual` with `n_links`, `component_id` and `kept` per item.

    An equivalence class is identified by its minimum id and has `copies` members. Members share
    the same external links, and are also linked to each other if `mutual` is true. Items without
    a class have no links. Each `forest` row connects a `class_id` to a `root`. Summing `links` in
    `link_counts` by class gives the number of external items linked to that class.
    """
    edges = forest.filter("class_id != root").selectExpr(
        "class_id AS source", "root AS target"
    )
    roots = connected_components(edges, stage=workspace.stage)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    external_links = link_counts.groupBy("class_id").agg(
        F.sum("links").alias("outside")
    )
    classes = (
        join_lookup(roots, component_ids, ["root"])
        .select(F.col("node").alias("class_id"), "component_id")
        .join(external_links, "class_id")
    )
    items = items.withColumn("class_id", F.coalesce("class_id", id_column))
    component = F.coalesce(
        "component_id", F.when(F.col("mutual"), F.col("class_id")), id_column
    )
    internal_links = F.when(F.col("mutual"), F.col("copies") - 1)
    return join_lookup(items, classes, ["class_id"], "left").select(
        *items.drop("class_id", "copies", "mutual").columns,
        (F.coalesce("outside", F.lit(0)) + F.coalesce(internal_links, F.lit(0))).alias(
            "n_links"
        ),
        component.alias("component_id"),
        (F.col(id_column) == component).alias("kept"),
    )
