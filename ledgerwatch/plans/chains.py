"""Graph jobs: the transitive closure of payables, and clusters of commitments with shared cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.base import make_struct
from ledgerwatch.functions.codes import (
    UNKNOWN_CASE,
    canonical_code,
    is_known_case,
    unmask_case,
)
from ledgerwatch.functions.text import MISSING_MARKERS, trimmed
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.graphs import compute_hop_counts
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import with_columns_evaluated_once
from ledgerwatch.plans.tracing import read_payable_responses, read_current_commitments
from ledgerwatch.sources.endpoints import PAYABLES
from ledgerwatch.sources.responses import extract_declared_fields, records
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace


def _build_node_id(kind: str, name: Column, is_valid: Column) -> Column:
    """Build a node ID, or null if invalid. The prefix prevents collisions between node kinds."""
    return F.when(is_valid, F.concat(F.lit(f"{kind}:"), name))


def _build_search_nodes(code: Column, case: Column) -> Column:
    return F.array(
        _build_node_id("code", code, code != ""),
        _build_node_id("case", case, is_known_case(case)),
    )


def payables_closure(
    spark: SparkSession, input_dir: str, year: str = defaults.FISCAL_YEAR
) -> DataFrame:
    """Return every payable reachable from the current commitments, with its minimum hop count.

    Each payable found leads to searches by its own commitment and case. This forms one graph per
    creditor, with searches as nodes and the payables in each response as edges.
    """
    code = F.col("numero_empenho")
    case = F.col("nr_processo")
    single_key_responses = read_payable_responses(spark, input_dir, year).filter(
        (F.col("nr_nlp") == "") & ((code == "") != (case == ""))
    )
    node = F.array_max(_build_search_nodes(code, case)).alias("node")
    fields = ["id_compromisso", "numero_empenho", "nr_processo", "val_compromisso"]
    payables = stage(
        records(
            single_key_responses, PAYABLES, F.col("cnpj").alias("graph"), node
        ).select("graph", "node", *extract_declared_fields(PAYABLES, *fields))
    )
    edges = payables.select(
        "graph",
        F.col("node").alias("source"),
        F.explode(_build_search_nodes(canonical_code(code), case)).alias("target"),
    ).filter(F.col("source") != F.col("target"))
    initial_searches = _build_search_nodes(
        canonical_code("cod_empenho"), unmask_case("cod_processo")
    )
    start_nodes = (
        read_current_commitments(spark, input_dir)
        .select(F.col("cnpj").alias("graph"), F.explode(initial_searches).alias("node"))
        .filter(F.col("node").isNotNull())
    )

    nearest_match = F.max(
        make_struct(earliness=-F.col("hops"), amount="val_compromisso")
    )
    return (
        payables.filter(F.col("id_compromisso").isNotNull())
        .join(compute_hop_counts(start_nodes, edges), ["graph", "node"])
        .groupBy(F.col("graph").alias("cnpj"), "id_compromisso")
        .agg(
            F.min("hops").alias("hops"),
            nearest_match["amount"].alias("val_compromisso"),
        )
    )


def case_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each creditor's commitments into connected components by shared cases and contracts.

    Commitments are linked to their cases and contracts, never to each other, so a case shared by
    n commitments needs only n edges.
    """
    rows = with_columns_evaluated_once(
        read_current_commitments(spark, input_dir),
        code=canonical_code("cod_empenho"),
        case=trimmed("cod_processo"),
        contract=trimmed("numero_original_contrato"),
    )
    code = F.col("code")
    case = F.col("case")
    contract = F.col("contract")
    commitment_node = _build_node_id("code", code, code != "")
    target_nodes = F.array(
        commitment_node,
        _build_node_id("case", case, ~case.isin("", UNKNOWN_CASE, *MISSING_MARKERS)),
        _build_node_id("contract", contract, ~contract.isin("", *MISSING_MARKERS)),
    )
    edges = rows.select(
        F.col("cnpj").alias("graph"),
        commitment_node.alias("source"),
        F.explode(target_nodes).alias("target"),
    ).dropna()

    with Workspace(spark) as workspace:
        members = stage(
            connected_components(edges, ["graph"], workspace.stage)
            .filter(F.col("node").startswith("code:"))
            .selectExpr("graph", "substring(node, length('code:') + 1)", "root")
            .toDF("cnpj", "cod_empenho", "root")
        )
    clusters = members.groupBy("cnpj", "root").agg(
        F.min("cod_empenho").alias("cluster_code"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["cnpj", "root"]).drop("root")
