"""Breadth-first search over many graphs at once, such as one per creditor."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

PRUNE_THRESHOLD = 1 << 20

_NODE_KEY = ["graph", "node"]


def _prune_edges(edges: DataFrame, frontiers: list[DataFrame]) -> DataFrame:
    """Drop edges that point to visited nodes or whose graph is absent from the latest frontier."""
    visited = union_all(frontiers).toDF("graph", "target")
    active_edges = join_lookup(
        edges, frontiers[-1].select("graph").distinct(), ["graph"], "left_semi"
    )
    return join_lookup(active_edges, visited, visited.columns, "left_anti")


def compute_hop_counts(
    start_nodes: DataFrame, edges: DataFrame, prune_above: int = PRUNE_THRESHOLD
) -> DataFrame:
    """Compute `hops` for each reachable `graph` and `node`, counting `start_nodes` as hop 1.

    Edges are directed from `source` to `target`. Each hop stages its frontier of newly visited
    nodes, so losing an executor costs at most one hop. Spark broadcasts the frontier when small.

    Most graphs finish within a few hops, but some take many. Edges that cannot lead to a new node
    are therefore pruned before hop 1, and again before hops 2, 4, 8 and so on while more than
    `prune_above` remain. Later hops read neither the pruned edges nor the nodes visited by then.
    """
    with Workspace(edges.sparkSession) as workspace:
        frontier = workspace.stage(start_nodes.select(*_NODE_KEY).distinct())
        edges = edges.selectExpr("graph", "source AS node", "target")
        edges = workspace.stage(_prune_edges(edges, [frontier]).distinct())
        levels, visited_since_prune = [], []
        for hop in itertools.count(1):
            levels.append(frontier.withColumn("hops", F.lit(hop)))
            if (
                visited_since_prune
                and hop.bit_count() == 1
                and edges.count() > prune_above
            ):
                pruned = workspace.stage(_prune_edges(edges, visited_since_prune))
                workspace.release(edges)
                edges, visited_since_prune = pruned, []
            outgoing_edges = join_lookup(edges, frontier, _NODE_KEY, "left_semi")
            targets = outgoing_edges.selectExpr("graph", "target AS node").distinct()
            if visited_since_prune:
                targets = targets.join(
                    union_all(visited_since_prune), _NODE_KEY, "left_anti"
                )
            frontier = workspace.stage(targets)
            if frontier.isEmpty():
                return stage(union_all(levels))
            visited_since_prune.append(frontier)
