"""Detect budget changes between snapshots, with their amounts and causes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.base import make_struct
from ledgerwatch.functions.dates import local_day
from ledgerwatch.functions.money import format_brl, or_zero, total
from ledgerwatch.functions.text import or_empty
from ledgerwatch.operators.diff import (
    align_snapshots,
    pair_consecutive_snapshots,
    delta,
    any_measure_changed,
    old,
    filter_to_paired_runs,
)
from ledgerwatch.operators.ranking import top_n_per_group
from ledgerwatch.plans.reports import BUDGET_REPORT, format_report, publish_report
from ledgerwatch.schemas import BUDGET_AMOUNTS, TOTAL_TYPE, WATCHED_AMOUNTS, camel_case
from ledgerwatch.session import create_work_dir
from ledgerwatch.sources.runs import in_runs, read_runs
from ledgerwatch.sources.sinks import stage, write_table
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import (
    LINE_KEY,
    read_budget_lines,
    read_table,
    with_line_key,
)

AVAILABLE_COLUMN = "val_disponivel"

# Budget report labels: change types, fixed detail messages, and causes in display order.
CHANGE_ADDED = "ADICIONADA"
CHANGE_MODIFIED = "MODIFICADA"
NEW_LINE_DETAIL = "Nova dotação adicionada à base"
NO_CAUSE_DETAIL = "Apenas Disponível alterado"
CAUSE_LABELS = {
    "val_suplementado": "Suplementado",
    "val_reduzido": "Reduzido",
    "val_congelado": "Congelado",
    "val_descongelado": "Descongelado",
}

HISTORY_COLUMNS = (
    "cnpj",
    "run_id",
    "dotacao",
    "previous_run_id",
    "tipo_mudanca",
    "old_amount AS old_available",
    "new_amount AS new_available",
    "detalhes",
)


def _describe_causes() -> Column:
    descriptions = [
        F.when(
            any_measure_changed(name),
            F.concat(F.lit(f"{label} ("), format_brl(F.abs(delta(name))), F.lit(")")),
        )
        for name, label in CAUSE_LABELS.items()
    ]
    return F.when(
        any_measure_changed(*CAUSE_LABELS), F.concat_ws("; ", *descriptions)
    ).otherwise(NO_CAUSE_DETAIL)


def _delta_column_name(measure: str) -> str:
    return "delta_" + measure.removeprefix("val_")


def budget_changes(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each snapshot pair's added and modified lines that are exclusive in the new snapshot.

    Each change reports the available amount, even if only a cause column changed. Removed lines
    are ignored.
    """
    context_columns = ["dotacao_exclusiva", "data_hora_extracao"]
    is_added = ~F.col("in_old")
    return (
        align_snapshots(lines, pairs, LINE_KEY, WATCHED_AMOUNTS, context_columns)
        .filter(
            F.col("dotacao_exclusiva")
            & (is_added | any_measure_changed(*WATCHED_AMOUNTS))
        )
        .select(
            *pairs.columns,
            *LINE_KEY,
            *context_columns,
            is_added.alias("added"),
            F.when(is_added, CHANGE_ADDED)
            .otherwise(CHANGE_MODIFIED)
            .alias("tipo_mudanca"),
            F.lit(camel_case(AVAILABLE_COLUMN)).alias("campo_alterado"),
            or_zero(old(AVAILABLE_COLUMN)).alias("old_amount"),
            or_zero(AVAILABLE_COLUMN).alias("new_amount"),
            F.when(is_added, NEW_LINE_DETAIL)
            .otherwise(_describe_causes())
            .alias("detalhes"),
            F.greatest(*[F.abs(delta(name)) for name in WATCHED_AMOUNTS]).alias(
                "largest_move"
            ),
        )
    )


def budget_change_table(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project `budget_changes` onto the change history schema."""
    return budget_changes(lines, pairs).selectExpr(*HISTORY_COLUMNS)


def _read_latest_comparison(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    rows, pairs = StoredTable(spark, input_dir, "budget").last_two()
    return with_line_key(rows), pairs


def latest_budget_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build report rows for each creditor's latest snapshot, flagging new lines as `added`."""
    changes = budget_changes(*_read_latest_comparison(spark, input_dir))
    return format_report(
        changes, read_table(spark, input_dir, "watchlist"), BUDGET_REPORT, "added"
    )


def budget_change_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report exclusive budget lines added or changed since the last run, with amounts and causes.

    Overwrites each creditor's current report; creditors with no changes keep their previous one.
    """
    output_dir = output_dir or create_work_dir(spark, "budget_change_report")
    report = latest_budget_report(spark, input_dir).drop("added")
    return publish_report(report, output_dir, BUDGET_REPORT)


def budget_change_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the budget changes each stored run would have reported, partitioned by run."""
    output_dir = output_dir or create_work_dir(spark, "budget_change_history")
    lines = read_budget_lines(spark, input_dir)
    changes = budget_change_table(lines, pair_consecutive_snapshots(lines))
    return write_table(changes, f"{output_dir}/budget/change_history", "run_id")


def budget_full_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full diff between each creditor's latest two budget snapshots.

    Unlike the change report, this covers shared lines, removed lines and all sixteen amounts.
    Added and removed lines report only their available amount.
    """
    lines, pairs = _read_latest_comparison(spark, input_dir)
    pairs = pairs.filter(F.col("previous_run_id").isNotNull())
    in_old, in_new = F.col("in_old"), F.col("in_new")
    amount_structs = [
        make_struct(column_name=F.lit(name), old_amount=old(name), amount=name)
        for name in BUDGET_AMOUNTS
    ]
    is_available_column = F.col("column_name") == AVAILABLE_COLUMN
    return (
        align_snapshots(lines, pairs, LINE_KEY, BUDGET_AMOUNTS)
        .select("*", F.inline(F.array(*amount_structs)))
        .filter(
            F.when(in_old & in_new, any_measure_changed("amount")).otherwise(
                is_available_column
            )
        )
        .select(
            "cnpj",
            "dotacao",
            "column_name",
            F.when(~in_old, "added")
            .when(~in_new, "removed")
            .otherwise("modified")
            .alias("change_kind"),
            F.when(in_old, or_zero(old("amount"))).alias("old_amount"),
            F.when(in_new, or_zero("amount")).alias("new_amount"),
            delta("amount").alias("delta"),
        )
    )


def net_budget_change(
    spark: SparkSession, input_dir: str, since: date = defaults.CATCH_UP_DATE
) -> DataFrame:
    """Compute net changes to exclusive lines since a date, for readers who missed several digests.

    The snapshot as of the end of that day is compared directly with the latest one, so changes
    that cancel out are not reported.
    """
    lines = read_budget_lines(spark, input_dir)
    is_baseline_candidate = in_runs(
        [run for run in read_runs(spark, input_dir) if run.day <= since]
    )
    pairs = stage(
        lines.groupBy("cnpj").agg(
            F.max("run_id").alias("run_id"),
            F.max(F.when(is_baseline_candidate, F.col("run_id"))).alias(
                "previous_run_id"
            ),
        )
    )
    is_added = ~F.col("in_old")
    return (
        align_snapshots(
            filter_to_paired_runs(lines, pairs),
            pairs,
            LINE_KEY,
            WATCHED_AMOUNTS,
            ["dotacao_exclusiva"],
        )
        .filter(
            F.col("dotacao_exclusiva")
            & (is_added | any_measure_changed(*WATCHED_AMOUNTS))
        )
        .select(
            "cnpj",
            "dotacao",
            F.col("previous_run_id").alias("baseline_run_id"),
            "run_id",
            is_added.alias("added"),
            *[delta(name).alias(_delta_column_name(name)) for name in WATCHED_AMOUNTS],
        )
    )


def daily_contract_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the funds added, reduced, frozen and unfrozen on exclusive lines by contract and day."""
    lines = read_budget_lines(spark, input_dir)
    context_columns = ["dotacao_exclusiva", "contrato_gestao", "data_hora_extracao"]
    movements = align_snapshots(
        lines,
        pair_consecutive_snapshots(lines),
        LINE_KEY,
        WATCHED_AMOUNTS,
        context_columns,
    ).filter(
        F.col("in_old")
        & F.col("dotacao_exclusiva")
        & any_measure_changed(*WATCHED_AMOUNTS)
    )
    daily_totals = movements.groupBy(
        "cnpj",
        or_empty("contrato_gestao").alias("contrato_gestao"),
        local_day("data_hora_extracao").alias("local_day"),
    ).agg(
        F.count("*").alias("movements"),
        *[
            total(delta(name)).alias(_delta_column_name(name))
            for name in WATCHED_AMOUNTS
        ],
    )
    cumulative_window = Window.partitionBy("cnpj", "contrato_gestao").orderBy(
        "local_day"
    )
    return daily_totals.withColumn(
        "running_disponivel",
        F.sum("delta_disponivel").over(cumulative_window).cast(TOTAL_TYPE),
    )


def top_budget_moves(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Return the largest gains and losses in available budget per run, across all creditors."""
    lines = read_budget_lines(spark, input_dir)
    changes = (
        align_snapshots(
            lines,
            pair_consecutive_snapshots(lines),
            LINE_KEY,
            [AVAILABLE_COLUMN],
            ["dotacao_exclusiva"],
        )
        .withColumn("delta", F.col(AVAILABLE_COLUMN) - old(AVAILABLE_COLUMN))
        .filter(F.col("dotacao_exclusiva") & (F.col("delta") != 0))
        .withColumn("direction", F.when(F.col("delta") > 0, "gain").otherwise("loss"))
    )
    sort_order = [F.abs("delta").desc(), "cnpj", "dotacao"]
    return top_n_per_group(changes, ["run_id", "direction"], sort_order, count).select(
        "run_id",
        "direction",
        "place",
        "cnpj",
        "dotacao",
        old(AVAILABLE_COLUMN).alias("old_available"),
        F.col(AVAILABLE_COLUMN).alias("new_available"),
        "delta",
    )
