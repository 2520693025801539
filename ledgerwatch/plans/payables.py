"""Audits of traced payables: search coverage, reconciliation, unlinked and open payables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.base import make_struct
from ledgerwatch.functions.codes import canonical_code, is_known_case
from ledgerwatch.functions.money import total
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import last_row_per_group, last_values
from ledgerwatch.plans.tracing import (
    ROUTE_FILTERS,
    read_payable_responses,
    build_payable_searches,
    read_current_commitments,
    get_search_keys,
    read_settlement_responses,
    get_settlements,
)
from ledgerwatch.sources.endpoints import PAYABLES, SETTLEMENTS, Endpoint
from ledgerwatch.sources.responses import (
    extract_declared_fields,
    read_responses,
    extract_record_list,
    records,
)
from ledgerwatch.sources.tables import ITEM_KEY, with_item_key

PAYABLE_KEY = ("cnpj", "id_compromisso")

# The states in which a payable is no longer owed.
CLOSED_STATES = ("PAGO", "CANCELADO")


def _extract_payables_with_id(
    responses: DataFrame, extra_columns: list[str], *fields: str
) -> DataFrame:
    """Extract payable records with a non-null ID, attributed to the creditor in the request."""
    records_df = records(responses, PAYABLES, "cnpj", *extra_columns)
    typed_df = records_df.select(
        "*", *extract_declared_fields(PAYABLES, "id_compromisso", *fields)
    )
    return typed_df.filter(F.col("id_compromisso").isNotNull())


def payable_search_coverage(
    spark: SparkSession,
    input_dir: str,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Report which of the four searches return each payable, exposing creditor-wide search gaps."""
    commitments = read_current_commitments(spark, input_dir)
    settlements = get_settlements(
        commitments, read_settlement_responses(spark, input_dir, year, company)
    )
    searches = build_payable_searches(commitments, settlements, year)
    matched_responses = read_payable_responses(spark, input_dir, year).join(
        searches, [*PAYABLES.request]
    )
    routes = ("creditor", *ROUTE_FILTERS)
    return (
        _extract_payables_with_id(matched_responses, ["route"], "situacao")
        .groupBy(*PAYABLE_KEY)
        .agg(
            *[
                F.bool_or(F.col("route") == route).alias(f"by_{route}")
                for route in routes
            ],
            F.count("*").alias("times_returned"),
            F.sort_array(F.collect_set("situacao")).alias("states"),
        )
    )


def _sum_per_response(
    responses: DataFrame, endpoint: Endpoint, amount_field: str, *group_keys: str
) -> DataFrame:
    """Sum `amount_field` over each response's records, returning 0 for an empty response."""
    return (
        responses.select(
            *group_keys, F.explode_outer(extract_record_list(endpoint)).alias("record")
        )
        .select(*group_keys, *extract_declared_fields(endpoint, amount_field))
        .groupBy(*group_keys)
        .agg(total(amount_field))
    )


def commitment_reconciliation(
    spark: SparkSession,
    input_dir: str,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Reconcile committed and settled amounts with settlement and payable totals per commitment."""
    items = last_values(
        with_item_key(read_current_commitments(spark, input_dir)),
        ["cnpj", *ITEM_KEY],
        ["val_empenhado_liquido", "val_liquidado"],
    )
    commitments = (
        items.groupBy("cnpj", canonical_code("cod_empenho").alias("cod_empenho"))
        .agg(
            total("val_empenhado_liquido").alias("committed"),
            total("val_liquidado").alias("settled"),
        )
        .filter(F.col("cod_empenho") != "")
    )
    commitment_search_responses = read_payable_responses(spark, input_dir, year).filter(
        "nr_nlp = '' AND nr_processo = '' AND numero_empenho != ''"
    )
    payable_totals = _sum_per_response(
        commitment_search_responses,
        PAYABLES,
        "val_compromisso",
        "cnpj",
        "numero_empenho",
    )
    settlement_totals = _sum_per_response(
        read_settlement_responses(spark, input_dir, year, company),
        SETTLEMENTS,
        "val_liquidacao",
        "cod_empenho",
    )
    status = (
        F.when(F.col("settlement_total").isNull(), "unanswered")
        .when(F.col("settlement_total") == F.col("settled"), "matched")
        .otherwise("different")
    )
    with_payables = commitments.join(
        payable_totals.toDF("cnpj", "cod_empenho", "payable_total"),
        ["cnpj", "cod_empenho"],
        "left",
    )
    return join_lookup(
        with_payables,
        settlement_totals.toDF("cod_empenho", "settlement_total"),
        ["cod_empenho"],
        "left",
    ).select(
        *commitments.columns,
        "settlement_total",
        "payable_total",
        status.alias("status"),
    )


def unlinked_payables(
    spark: SparkSession,
    input_dir: str,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Return payables matching none of their creditor's known commitments, settlements or cases."""
    commitments = read_current_commitments(spark, input_dir)
    settlements = get_settlements(
        commitments, read_settlement_responses(spark, input_dir, year, company)
    )
    known_keys = get_search_keys(commitments, settlements)
    keys_by_route = {
        "settlement": canonical_code("nr_nlp"),
        "commitment": canonical_code("numero_empenho"),
        "process": F.when(is_known_case("nr_processo"), F.col("nr_processo")),
    }
    exploded_keys = F.inline(
        F.array(
            *[
                make_struct(route=F.lit(route), search_key=key)
                for route, key in keys_by_route.items()
            ]
        )
    )
    link_fields = ROUTE_FILTERS.values()
    versions = (
        _extract_payables_with_id(
            read_payable_responses(spark, input_dir, year),
            [],
            *link_fields,
            "val_compromisso",
        )
        .groupBy(*PAYABLE_KEY, *link_fields)
        .agg(F.count("*").alias("records"), F.max("val_compromisso").alias("amount"))
        .select(*PAYABLE_KEY, "records", "amount", exploded_keys)
    )
    joined_df = join_lookup(
        versions,
        known_keys.withColumn("is_known", F.lit(True)),
        ["cnpj", "route", "search_key"],
        "left",
    )
    return (
        joined_df.groupBy(*PAYABLE_KEY)
        .agg(
            F.count("is_known").alias("known_links"),
            F.sum(F.when(F.col("route") == "commitment", F.col("records"))).alias(
                "times_returned"
            ),
            F.max("amount").alias("val_compromisso"),
        )
        .filter(F.col("known_links") == 0)
        .drop("known_links")
    )


def open_payables_by_due_date(
    spark: SparkSession,
    input_dir: str,
    today: date = defaults.PAYABLES_DATE,
    year: str = defaults.FISCAL_YEAR,
) -> DataFrame:
    """Total open payables by creditor and due-date bucket, using each payable's latest version."""
    responses = read_responses(spark, input_dir, PAYABLES).filter(
        F.col("ano_empenho") == year
    )
    versions = _extract_payables_with_id(
        responses, ["response_id"], "situacao", "dat_vencimento", "val_compromisso"
    )
    due_date = F.col("dat_vencimento")
    bucket = (
        F.when(due_date.isNull(), "undated")
        .when(due_date < today, "overdue")
        .otherwise("upcoming")
    )
    return (
        last_row_per_group(versions, PAYABLE_KEY, "response_id", "position")
        .filter(F.col("situacao").isNull() | ~F.col("situacao").isin(*CLOSED_STATES))
        .groupBy("cnpj", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("payables"),
            total("val_compromisso").alias("amount"),
            F.min(due_date).alias("earliest_due"),
        )
    )
