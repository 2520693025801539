"""Watchlist jobs: budget keys, request planning, contract labels and validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.codes import (
    CODE_WIDTHS,
    budget_key,
    normalize_key,
    request_codes,
)
from ledgerwatch.functions.dates import get_fiscal_period
from ledgerwatch.functions.text import null_if_empty, or_empty
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.labels import label_entries, label_by_dotted_key
from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.schemas import REQUEST_CODES, WATCHLIST_CODES
from ledgerwatch.session import create_work_dir
from ledgerwatch.sources.sinks import write_table
from ledgerwatch.sources.tables import (
    read_budget_lines,
    read_commitment_items,
    read_table,
)


def watched_lines(watchlist: DataFrame) -> DataFrame:
    """Return rows with a non-null exclusivity flag, adding their budget key and request codes."""
    exclusive_flag = F.col("dotacao_exclusiva")
    return watchlist.filter(exclusive_flag.isNotNull()).select(
        "row_id",
        "cnpj",
        or_empty("contrato_gestao").alias("contrato_gestao"),
        or_empty("secretaria").alias("secretaria"),
        budget_key().alias("dotacao"),
        (exclusive_flag != 0).alias("dotacao_exclusiva"),
        *[code.alias(name) for name, code in request_codes().items()],
    )


def quarantine_unflagged(watchlist: DataFrame, output_dir: str) -> None:
    """Quarantine rows with a null exclusivity flag, which are excluded from monitoring."""
    unflagged = watchlist.filter(F.col("dotacao_exclusiva").isNull())
    write_table(unflagged, f"{output_dir}/quarantine/watchlist")


def plan_expense_requests(watchlist: DataFrame, clock: datetime) -> DataFrame:
    """Build one expense request per distinct set of codes for the fiscal period at `clock`."""
    year, month = get_fiscal_period(clock)
    requests = (
        watched_lines(watchlist)
        .groupBy(*REQUEST_CODES)
        .agg(
            F.count("*").alias("watch_rows"),
            F.count_distinct("cnpj").alias("creditors"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    return requests.select(
        F.lit(year).alias("ano_dotacao"), F.lit(month).alias("mes_dotacao"), "*"
    )


def expense_requests(
    spark: SparkSession, input_dir: str, clock: datetime = defaults.PLANNING_TIMESTAMP
) -> DataFrame:
    """Plan a run's expense requests, deduplicated by request codes."""
    return plan_expense_requests(read_table(spark, input_dir, "watchlist"), clock)


def validate_watchlist(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each watchlist row's budget key and the validation checks it fails."""
    watchlist = read_table(spark, input_dir, "watchlist")
    quarantine_unflagged(
        watchlist, output_dir or create_work_dir(spark, "validate_watchlist")
    )
    last_row_ids = (
        watched_lines(watchlist)
        .groupBy("cnpj", "dotacao")
        .agg(F.max("row_id").alias("last_row_id"))
    )
    checks = {
        "missing_flag": F.col("dotacao_exclusiva").isNull(),
        "missing_code": F.least(*map(or_empty, WATCHLIST_CODES)) == "",
        "bad_code": F.concat_ws("", *WATCHLIST_CODES).rlike(r"\D"),
        "long_code": F.greatest(
            *[F.length(name) > width for name, width in CODE_WIDTHS.items()]
        ),
        "missing_label": normalize_key("contrato_gestao") == "",
        "overridden": F.col("row_id") < F.col("last_row_id"),
    }
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    keyed_watchlist = watchlist.withColumn("dotacao", budget_key())
    return join_lookup(
        keyed_watchlist, last_row_ids, ["cnpj", "dotacao"], "left"
    ).select(
        "row_id",
        "cnpj",
        "dotacao",
        (F.col("dotacao_exclusiva") != 0).alias("exclusive"),
        F.array_compact(failed_checks).alias("problems"),
    )


def shared_request_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return watched lines that share a request, flagging exclusivity conflicts across creditors.

    Requests omit three of the budget key's codes, so different lines can map to the same request
    and receive the same amounts.
    """
    lines = watched_lines(read_table(spark, input_dir, "watchlist"))
    lines = last_row_per_group(lines, ["cnpj", "dotacao"], "row_id")
    line_counts = lines.groupBy("cnpj", *REQUEST_CODES).agg(
        F.count("*").alias("own_lines")
    )
    other_creditor_counts = line_counts.groupBy(*REQUEST_CODES).agg(
        (F.count("*") - 1).alias("other_creditors")
    )
    request_stats = join_lookup(line_counts, other_creditor_counts, [*REQUEST_CODES])
    shared_requests = request_stats.filter("own_lines > 1 OR other_creditors > 0")
    return join_lookup(lines, shared_requests, ["cnpj", *REQUEST_CODES]).selectExpr(
        "cnpj",
        "dotacao",
        "row_id",
        "own_lines",
        "other_creditors",
        "dotacao_exclusiva AS exclusive",
        "dotacao_exclusiva AND other_creditors > 0 AS contested",
    )


def label_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each creditor's project and agency label lookups, counting distinct labels per key."""
    agency_keys = ["cnpj", "orgao"]
    project_keys = ["cnpj", "orgao", "proj_ativ"]
    return (
        label_entries(read_table(spark, input_dir, "watchlist"))
        .groupingSets([project_keys, agency_keys], *project_keys)
        .agg(
            F.max_by("label", "row_id").alias("label"),
            F.max("row_id").alias("source_row_id"),
            F.count("*").alias("watch_rows"),
            F.count_distinct(null_if_empty("label")).alias("distinct_labels"),
        )
        .select(
            "cnpj",
            F.when(F.col("proj_ativ").isNull(), "agency")
            .otherwise("project")
            .alias("grain"),
            "orgao",
            or_empty("proj_ativ").alias("proj_ativ"),
            "label",
            "source_row_id",
            "watch_rows",
            "distinct_labels",
        )
    )


def label_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each stored budget key's label by agency and project, falling back to agency."""
    keys = union_all(
        [
            read_budget_lines(spark, input_dir).selectExpr(
                "'budget' AS dataset", "cnpj", "dotacao"
            ),
            read_commitment_items(spark, input_dir).selectExpr(
                "'commitments' AS dataset", "cnpj", "dotacao_completa AS dotacao"
            ),
        ]
    ).distinct()
    labelled = label_by_dotted_key(
        keys, read_table(spark, input_dir, "watchlist"), "dotacao"
    )
    return labelled.select(*keys.columns, "sigla_orgao", "matched_by")
