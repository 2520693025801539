"""Current and historical budget positions: by line, by contract, and against commitments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import defaults
from ledgerwatch.functions.money import budget_balance, or_zero, total
from ledgerwatch.functions.text import or_empty
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.labels import label_by_dotted_key
from ledgerwatch.operators.ranking import last_values
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    run_order_window,
    build_key_history,
    get_latest_runs,
    get_latest_snapshots,
)
from ledgerwatch.schemas import WATCHED_AMOUNTS
from ledgerwatch.sources.runs import in_runs, read_runs
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import (
    ITEM_KEY,
    LINE_KEY,
    read_budget_lines,
    read_table,
    with_item_key,
    with_line_key,
)


def budget_line_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse the snapshot history into one row per budget line version (SCD Type 2).

    A version ends when a watched amount changes or the line is missing from a snapshot.
    """
    history = build_key_history(
        read_budget_lines(spark, input_dir), LINE_KEY, WATCHED_AMOUNTS
    )
    line_window = run_order_window(*LINE_KEY)
    amounts = F.struct(*WATCHED_AMOUNTS)
    is_same_version = (F.lag(amounts).over(line_window) == amounts) & (
        F.lag("run_seq").over(line_window) == F.col("run_seq") - 1
    )
    return (
        history.withColumns({name: or_zero(name) for name in WATCHED_AMOUNTS})
        .withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(line_window).cast("int"))
        .groupBy("cnpj", "dotacao", "version_no")
        .agg(
            F.min("run_id").alias("from_run_id"),
            F.max_by("next_run_id", "run_id").alias("until_run_id"),
            F.count("*").alias("snapshots"),
            *[F.min(name).alias(name) for name in WATCHED_AMOUNTS],
        )
    )


def budget_position_as_of(
    spark: SparkSession, input_dir: str, day: date = defaults.POSITION_DATE
) -> DataFrame:
    """Roll up end-of-day budget, balance and execution by contract, by creditor and overall."""
    runs = [run for run in read_runs(spark, input_dir) if run.day <= day]
    rows = get_latest_snapshots(
        read_budget_lines(spark, input_dir).filter(in_runs(runs))
    )
    measures = {
        "budget": F.col("val_orcado_atualizado"),
        "committed": F.col("val_empenhado_liquido"),
        "paid": F.col("val_pago_exercicio"),
        "balance": budget_balance(),
    }
    lines = last_values(
        rows.withColumns({**measures, "contrato_gestao": or_empty("contrato_gestao")}),
        ["cnpj", *LINE_KEY],
        ["contrato_gestao", *measures],
    )
    grain = (
        F.when(F.col("cnpj").isNull(), "all")
        .when(F.col("contrato_gestao").isNull(), "creditor")
        .otherwise("contract")
    )
    paid_share = F.try_divide(
        F.col("paid").cast("double"), F.col("budget").cast("double")
    )
    return (
        lines.rollup("cnpj", "contrato_gestao")
        .agg(
            F.count("*").alias("line_count"),
            *[total(name).alias(name) for name in measures],
        )
        .select(
            grain.alias("grain"),
            or_empty("cnpj").alias("cnpj"),
            or_empty("contrato_gestao").alias("contrato_gestao"),
            "line_count",
            *measures,
            paid_share.alias("paid_share"),
        )
    )


def frozen_funds_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the budget lines that currently have frozen funds, and when each freeze began.

    A freeze period starts after the last snapshot in which the line had no frozen funds. Snapshots
    missing the line neither count toward the period nor end it.
    """
    rows = read_budget_lines(spark, input_dir).withColumn(
        "frozen", or_zero("val_congelado") - or_zero("val_descongelado")
    )
    history = last_values(
        rows, [*SNAPSHOT_KEY, *LINE_KEY], ["frozen", "data_hora_extracao"]
    )
    latest_first_window = run_order_window(*LINE_KEY).orderBy(F.desc("run_id"))
    freeze_periods = (
        history.withColumn("least_frozen", F.min("frozen").over(latest_first_window))
        .filter(F.col("least_frozen") > 0)
        .groupBy("cnpj", "dotacao")
        .agg(
            F.max("run_id").alias("run_id"),
            F.max_by("frozen", "run_id").alias("frozen"),
            F.min("run_id").alias("since_run_id"),
            F.min_by("data_hora_extracao", "run_id").alias("since_at"),
            F.count("*").alias("snapshots"),
            F.max("frozen").alias("peak_frozen"),
        )
    )
    return join_lookup(
        freeze_periods, get_latest_runs(rows), SNAPSHOT_KEY, "left_semi"
    ).drop("run_id")


def contract_budget_vs_commitments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the watched budget with committed and paid amounts per creditor and contract label.

    Budget lines and commitments have no common join key, so both are aggregated by label.
    """
    lines = last_values(
        with_line_key(StoredTable(spark, input_dir, "budget").latest()),
        ["cnpj", *LINE_KEY],
        ["val_disponivel", "val_empenhado_liquido"],
    ).selectExpr(
        "cnpj",
        "dotacao",
        "true AS is_line",
        "val_disponivel AS available",
        "val_empenhado_liquido AS budget_committed",
    )
    items = last_values(
        with_item_key(StoredTable(spark, input_dir, "commitments").latest()),
        ["cnpj", *ITEM_KEY],
        ["val_empenhado_liquido", "val_pago_exercicio"],
    ).selectExpr(
        "cnpj",
        "dotacao_completa AS dotacao",
        "false AS is_line",
        "val_empenhado_liquido AS committed",
        "val_pago_exercicio AS paid",
    )
    return (
        label_by_dotted_key(
            union_all([lines, items]),
            read_table(spark, input_dir, "watchlist"),
            "dotacao",
        )
        .groupBy("cnpj", "sigla_orgao")
        .agg(
            F.count_if("is_line").alias("budget_lines"),
            total("available").alias("available"),
            total("budget_committed").alias("budget_committed"),
            F.count_if(~F.col("is_line")).alias("commitment_items"),
            total("committed").alias("committed"),
            total("paid").alias("paid"),
        )
        .withColumn("gap", F.col("budget_committed") - F.col("committed"))
    )
