"""Tests comparing the operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.graphs import compute_hop_counts
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.regression import fit_linear, fit_logistic
from ledgerwatch.operators.shaping import full_name, order_columns, expand_map_columns
from ledgerwatch.sources.sinks import write_table
from ledgerwatch.sources.workspace import Workspace
from tests.helpers import collect_dicts, rows

EDGE_SCHEMA = "graph string, source string, target string"


def test_rows_are_numbered_across_ranges(spark):
    rng = random.Random(0)
    ids = {*range(65_500, 65_600), -(2**63), 2**63 - 1, *range(-3, 3)}
    ids |= {
        rng.randrange(-(2**bits), 2**bits) for bits in (20, 41, 62) for _ in range(50)
    }
    input_rows = sorted((rng.choice("aab"), row_id) for row_id in ids)
    group_counts = Counter()
    expected = []
    for group, row_id in input_rows:
        group_counts[group] += 1
        expected.append((group, row_id, group_counts[group]))
    df = spark.createDataFrame(input_rows, "owner string, id bigint").repartition(3)
    assert rows(number_rows(df, ["owner"], ["id"], "n"), "owner", "id", "n") == expected


def test_preferred_columns_come_first(spark):
    df = spark.range(1).selectExpr("1 AS `x.y`", "2 AS b", "3 AS z", "4 AS a")
    assert order_columns(df, ["a", "absent", "b"]).columns == ["a", "b", "x.y", "z"]


def test_map_expansion_keeps_keys_that_differ_only_in_case(spark, output_dir):
    maps = [(1, {"ID": "x", "a. `b`": "y"}), (2, {"A. `B`": "z"}), (3, None)]
    df = spark.createDataFrame(maps, "id int, more map<string, string>")
    write_table(expand_map_columns(df, {"more": ""}), output_dir)
    result_df = spark.read.parquet(output_dir)
    assert result_df.columns == ["id", "A. `B`", "ID__2", "a. `b`__2"]
    assert list(map(full_name, result_df.schema)) == ["id", "A. `B`", "ID", "a. `b`"]
    assert rows(result_df) == [
        (1, None, "x", "y"),
        (2, "z", None, None),
        (3, None, None, None),
    ]


def _reference_distances(start_nodes, edges) -> dict:
    distances, frontier, depth = {}, set(start_nodes), 1
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier = {
            (g, b) for g, a, b in edges if (g, a) in frontier
        } - distances.keys()
        depth += 1
    return distances


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    edges = [
        *[("large", f"chain{i}", f"chain{i + 1}") for i in range(60) if i != 40],
        *[("large", f"leaf{i}", "hub") for i in range(30)],
        *[("large", "alone", "alone"), ("small", "hub", "chain0"), ("small", "x", "x")],
    ]
    undirected_edges = edges + [(graph, b, a) for graph, a, b in edges]
    expected = {
        frozenset(_reference_distances([(graph, a)], undirected_edges))
        for graph, a, _ in edges
    }

    actual = rows(
        connected_components(spark.createDataFrame(edges * 2, EDGE_SCHEMA), ["graph"])
    )
    components = defaultdict(set)
    for graph, node, root in actual:
        components[graph, root].add((graph, node))
    assert set(map(frozenset, components.values())) == expected
    assert len(actual) == sum(map(len, expected))


def test_hop_counts_follow_directed_edges_and_stage_them_once(spark, monkeypatch):
    staged_columns = []
    original_stage = Workspace.stage
    monkeypatch.setattr(
        Workspace,
        "stage",
        lambda self, df: staged_columns.append(df.columns) or original_stage(self, df),
    )
    edges_by_graph = {
        "large": "ab bc cd db ac de xy yx ye",
        "small": "ba ac",
        "unstarted": "ab ba",
    }
    edges = [
        (graph, a, b)
        for graph, pairs in edges_by_graph.items()
        for a, b in pairs.split()
    ]
    start_nodes = [("large", "a"), ("large", "a"), ("small", "a"), ("edgeless", "z")]
    hops_df = compute_hop_counts(
        spark.createDataFrame(start_nodes, "graph string, node string"),
        spark.createDataFrame(edges, EDGE_SCHEMA),
    )
    assert sum("target" in columns for columns in staged_columns) == 1
    assert rows(hops_df) == sorted(
        (*node, hops) for node, hops in _reference_distances(start_nodes, edges).items()
    )


def test_hop_counts_prune_exhausted_edges_on_deep_chain(spark, monkeypatch):
    edge_counts, original_stage = [], Workspace.stage

    def stage_and_count_edges(self, df):
        staged_df = original_stage(self, df)
        if "target" in staged_df.columns:
            edge_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_and_count_edges)
    leaf_edges = [("n0", f"leaf{i}") for i in range(10)] + [
        (f"leaf{i}", "leaf0") for i in range(10)
    ]
    edges = [
        (f"g{graph}", *edge)
        for graph in range(50)
        for edge in [*leaf_edges, ("astray", "off")]
    ]
    edges += [("g0", f"n{i}", f"n{j}") for i in range(5) for j in (i + 1, i // 2)]
    start_nodes = [(f"g{graph}", "n0") for graph in range(50)]
    hops_df = compute_hop_counts(
        spark.createDataFrame(start_nodes, "graph string, node string").coalesce(1),
        spark.createDataFrame(edges, EDGE_SCHEMA).coalesce(2),
        prune_above=0,
    )
    # An unreachable edge is not pruned until the traversal of its graph finishes.
    assert edge_counts == [50 * 21 + 8, 50 + 5, 1 + 2]
    assert rows(hops_df) == sorted(
        (*node, hops) for node, hops in _reference_distances(start_nodes, edges).items()
    )


def test_linear_fit_matches_least_squares_regardless_of_partitioning(spark):
    x = np.random.default_rng(0).random(200)
    y = 3 * x - 1 + np.sin(40 * x)
    train_df = spark.createDataFrame(
        list(zip(x.tolist(), y.tolist())), "x double, y double"
    )
    test_df = spark.range(1).selectExpr("2.0D AS x")
    predictions = [
        test_df.select(fit_linear(df, [F.lit(1), F.col("x")], F.col("y"), 0)).first()[0]
        for df in (train_df.coalesce(1), train_df.repartition(7))
    ]
    assert (
        predictions[0]
        == predictions[1]
        == pytest.approx(np.polyval(np.polyfit(x, y, 1), 2))
    )


def test_logistic_fit_recovers_positive_rate_per_group(spark):
    train_df = spark.range(2000).selectExpr(
        "id < 1000 AS x", "id < 100 OR id >= 1200 AS y"
    )
    probability = fit_logistic(train_df, [F.lit(1), F.col("x")], F.col("y"), 1e-6)
    actual = collect_dicts(
        train_df.select("x", probability.alias("chance")).distinct().orderBy("x")
    )
    assert [row["chance"] for row in actual] == pytest.approx([0.8, 0.1])
