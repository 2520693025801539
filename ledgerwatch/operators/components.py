"""Connected components by iterative graph contraction."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.sources import sinks


def _select_leaders(
    edges: DataFrame, graph_keys: Sequence[str], seed: int
) -> DataFrame:
    """Select each node's leader: whichever of it and its neighbours has the lowest seeded hash."""
    source_hash, target_hash, candidate_hash = (
        F.xxhash64(name, F.lit(seed)) for name in ("source", "target", "first")
    )
    candidate = F.when(source_hash < target_hash, F.col("source")).otherwise(
        F.col("target")
    )
    return (
        edges.select(
            *graph_keys,
            candidate.alias("first"),
            F.explode(F.array("source", "target")).alias("node"),
        )
        .groupBy(*graph_keys, "node")
        .agg(F.min_by("first", candidate_hash).alias("leader"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            leaders.toDF(*graph_keys, endpoint, f"{endpoint}_leader"),
            [*graph_keys, endpoint],
        )
    leader_cols = ("source_leader", "target_leader")
    return (
        edges.filter(F.col("source_leader") != F.col("target_leader"))
        .select(
            *graph_keys,
            F.least(*leader_cols).alias("source"),
            F.greatest(*leader_cols).alias("target"),
        )
        .distinct()
    )


def connected_components(
    edges: DataFrame,
    graph_keys: Sequence[str] = (),
    stage: Callable[[DataFrame], DataFrame] = sinks.stage,
) -> DataFrame:
    """Assign each `node` a `root` that uniquely identifies its connected component.

    Edges have a `source` and a `target`, and the `graph_keys` columns identify separate graphs.
    Each pass merges every node into its leader, roughly halving a chain, so the number of passes
    grows with the logarithm of a component's size, not with its depth. Each seed is used for two
    consecutive passes, so the second collapses a star of any size. Each pass is staged.
    """
    leaders_by_pass = []
    edges = stage(edges.select(*graph_keys, "source", "target"))
    while not (leaders_by_pass and edges.isEmpty()):
        leaders_by_pass.append(
            stage(_select_leaders(edges, graph_keys, seed=len(leaders_by_pass) // 2))
        )
        edges = stage(_contract_edges(edges, leaders_by_pass[-1], graph_keys))

    roots = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        leader_roots = roots.toDF(*graph_keys, "leader", "root")
        joined = join_lookup(leaders, leader_roots, [*graph_keys, "leader"], "left")
        roots = joined.select(*graph_keys, "node", F.coalesce("root", "leader"))
    return stage(roots.toDF(*graph_keys, "node", "root"))
