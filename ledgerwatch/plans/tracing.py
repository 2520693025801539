"""Trace each creditor's commitments to their settlements and payables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.base import make_struct
from ledgerwatch.functions.codes import canonical_code, unmask_case
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import order_columns, union_all
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.endpoints import PAYABLES, SETTLEMENTS
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.responses import (
    extract_declared_fields,
    extract_dynamic_fields,
    records,
    pivot_dynamic_fields,
    with_typed_records,
)
from ledgerwatch.sources.sinks import KeyedTable, write_table
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.workspace import Workspace

# Filter column set by each payable search route. The 'creditor' route sets none.
ROUTE_FILTERS = {
    "settlement": "nr_nlp",
    "commitment": "numero_empenho",
    "process": "nr_processo",
}

SETTLEMENT_COLUMNS = ("cnpj", "cod_empenho", "position", *SETTLEMENTS.fields)


def read_current_commitments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all rows of each creditor's latest commitment snapshot, as stored."""
    return StoredTable(spark, input_dir, "commitments").latest()


def _extract_row_search_keys(commitments_df: DataFrame) -> DataFrame:
    """Extract each row's `route` and `search_key` pairs, with the raw key value as `spelling`."""
    keys = F.array(
        make_struct(
            route=F.lit("commitment"),
            search_key=canonical_code("cod_empenho"),
            spelling="cod_empenho",
        ),
        make_struct(
            route=F.lit("process"),
            search_key=unmask_case("cod_processo"),
            spelling="cod_processo",
        ),
    )
    return commitments_df.select("cnpj", F.inline(keys)).filter(
        F.col("search_key") != ""
    )


def get_commitment_codes(commitments_df: DataFrame) -> DataFrame:
    """Return one row per creditor and canonical `cod_empenho`, regardless of item count."""
    codes_df = commitments_df.select(
        "cnpj", canonical_code("cod_empenho").alias("cod_empenho")
    )
    return codes_df.filter(F.col("cod_empenho") != "").distinct()


def get_search_keys(commitments_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Return each creditor's distinct `route` and `search_key` for the three filtered searches."""
    settlement_keys_df = settlements_df.filter(
        F.col("cod_liquidacao") != ""
    ).selectExpr("cnpj", "'settlement' AS route", "cod_liquidacao AS search_key")
    return (
        _extract_row_search_keys(commitments_df)
        .drop("spelling")
        .union(settlement_keys_df)
        .distinct()
    )


def build_payable_searches(
    commitments_df: DataFrame, settlements_df: DataFrame, year: str
) -> DataFrame:
    """Build the payable search requests for all four routes, each tagged with its `route`."""
    creditor_wide_df = commitments_df.selectExpr(
        "cnpj", "'creditor' AS route"
    ).distinct()
    filters = [
        F.when(F.col("route") == route, F.col("search_key")).otherwise("").alias(name)
        for route, name in ROUTE_FILTERS.items()
    ]
    keys_df = union_all(
        [get_search_keys(commitments_df, settlements_df), creditor_wide_df]
    )
    return keys_df.select("cnpj", F.lit(year).alias("ano_empenho"), *filters, "route")


def read_settlement_responses(
    spark: SparkSession, input_dir: str, year: str, company: str
) -> DataFrame:
    """Read the latest successful response per commitment code for the given year and company."""
    predicate = (F.col("ano_empenho") == year) & (F.col("cod_empresa") == company)
    return LandedTable(spark, input_dir, SETTLEMENTS).answers(predicate)


def read_payable_responses(spark: SparkSession, input_dir: str, year: str) -> DataFrame:
    """Read the latest successful response per payable search for the given year."""
    return LandedTable(spark, input_dir, PAYABLES).answers(F.col("ano_empenho") == year)


def is_creditor_wide() -> Column:
    """Return a predicate matching payable searches that set none of the route filters."""
    return F.expr(" AND ".join(f"{name} = ''" for name in ROUTE_FILTERS.values()))


def _join_settlements(commitments_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    settlements_df = parsed_df.withColumn(
        "cod_liquidacao", canonical_code("cod_liquidacao")
    )
    matched_df = join_lookup(
        get_commitment_codes(commitments_df), settlements_df, ["cod_empenho"]
    )
    return order_columns(matched_df, SETTLEMENT_COLUMNS)


def get_settlements(commitments_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the declared settlement fields for each code from `get_commitment_codes`."""
    parsed_df = records(responses_df, SETTLEMENTS, "cod_empenho").select(
        "cod_empenho", "position", *extract_declared_fields(SETTLEMENTS)
    )
    return _join_settlements(commitments_df, parsed_df)


def probe_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List distinct commitment codes and case numbers to search, without spreadsheet artifacts."""
    return (
        _extract_row_search_keys(read_current_commitments(spark, input_dir))
        .groupBy("cnpj", "route", "search_key")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("spelling").alias("spellings"),
        )
    )


def _stage_inputs(
    spark: SparkSession, input_dir: str, year: str, company: str, workspace: Workspace
) -> list[DataFrame]:
    """Materialize the current commitment keys and parsed settlements to avoid recomputation."""
    parsed_df = with_typed_records(
        read_settlement_responses(spark, input_dir, year, company), SETTLEMENTS
    )
    keys = ["cnpj", "cod_empenho", "cod_processo"]
    return run_concurrently(
        spark,
        lambda: workspace.stage(
            read_current_commitments(spark, input_dir).select(*keys)
        ),
        lambda: workspace.stage(parsed_df.select("cod_empenho", "listed")),
    )


def _write_settlements(
    commitments_df: DataFrame, responses_df: DataFrame, output_dir: str
) -> DataFrame:
    matched_df = _join_settlements(
        commitments_df, responses_df.select("cod_empenho", F.inline("listed"))
    )
    unmatched_df = join_lookup(
        get_commitment_codes(commitments_df), responses_df, ["cod_empenho"], "left_anti"
    )
    settlements_df, _ = run_concurrently(
        commitments_df.sparkSession,
        lambda: write_table(
            pivot_dynamic_fields(matched_df), f"{output_dir}/settlements"
        ),
        lambda: write_table(
            unmatched_df, f"{output_dir}/unanswered/{SETTLEMENTS.table}"
        ),
    )
    return settlements_df


def find_traceable_creditors(
    commitments_df: DataFrame, responses_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return creditors whose creditor-wide search succeeded; write the rest to `unanswered`."""
    creditors_df = commitments_df.select("cnpj").distinct()
    failed_df = creditors_df.join(
        responses_df.filter(is_creditor_wide()), "cnpj", "left_anti"
    )
    reported_df = write_table(failed_df, f"{output_dir}/unanswered/{PAYABLES.table}")
    return creditors_df.join(reported_df, "cnpj", "left_anti")


def trace_commitments(
    spark: SparkSession, input_dir: str, output_dir: str, year: str, company: str
) -> tuple[DataFrame, DataFrame]:
    """Write settlements, then payables, for the current commitments and return both full tables."""
    responses_df = read_payable_responses(spark, input_dir, year)
    with Workspace(spark) as workspace:
        commitments_df, parsed_df = _stage_inputs(
            spark, input_dir, year, company, workspace
        )
        settlements_df, traceable_df = run_concurrently(
            spark,
            lambda: _write_settlements(commitments_df, parsed_df, output_dir),
            lambda: find_traceable_creditors(commitments_df, responses_df, output_dir),
        )
        searches_df = build_payable_searches(commitments_df, settlements_df, year)
        updates_df = (
            records(
                responses_df.join(searches_df, [*PAYABLES.request], "left_semi"),
                PAYABLES,
                "cnpj",
            )
            .select(
                "cnpj",
                *extract_declared_fields(PAYABLES),
                *extract_dynamic_fields(PAYABLES),
            )
            .withColumn("further", F.to_json("further"))
            .distinct()
        )
        table = KeyedTable(spark, f"{output_dir}/payables", ["cnpj"])
        payables_df = table.replace(
            join_lookup(updates_df, traceable_df, ["cnpj"], "left_semi"), traceable_df
        )
    return settlements_df, payables_df


def settlements_by_commitment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Overwrite the settlements table for all commitments in each creditor's current snapshot.

    The output table also includes the records' dynamic fields. Commitments without a successful
    response are written to a separate table under `unanswered`.
    """
    output_dir = output_dir or create_work_dir(spark, "settlements_by_commitment")
    with Workspace(spark) as workspace:
        commitments_df, parsed_df = _stage_inputs(
            spark, input_dir, year, company, workspace
        )
        return _write_settlements(commitments_df, parsed_df, output_dir).select(
            *SETTLEMENT_COLUMNS
        )


def payables_trace(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: str = defaults.FISCAL_YEAR,
    company: str = defaults.COMPANY,
) -> DataFrame:
    """Write the settlements, then combine each creditor's distinct payables from four searches.

    The API truncates creditor-wide search results, so payables are also searched for by
    settlement, commitment and case number. A creditor with no successful creditor-wide response
    is reported and keeps its existing payables. All other creditors' payables are replaced, even
    if the new result is empty. The output table also includes the records' dynamic fields, as
    JSON in the `further` column.
    """
    output_dir = output_dir or create_work_dir(spark, "payables_trace")
    _, payables_df = trace_commitments(spark, input_dir, output_dir, year, company)
    return payables_df.drop("further").distinct()
