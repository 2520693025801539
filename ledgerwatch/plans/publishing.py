"""Persistent tables built from snapshots: current budget, current reports and commitment items.

Each job processes any number of runs in one pass, with the same result as processing them in order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import budget_balance, or_zero
from ledgerwatch.operators.diff import pair_consecutive_snapshots
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import order_columns, union_all
from ledgerwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    get_latest_runs,
    join_preceding_snapshot,
)
from ledgerwatch.plans.budget_changes import (
    CHANGE_ADDED,
    CHANGE_MODIFIED,
    budget_change_table,
)
from ledgerwatch.plans.items import ItemMaster
from ledgerwatch.session import create_work_dir
from ledgerwatch.sources.runs import in_runs, read_runs, run_ids, run_start_time
from ledgerwatch.sources.sinks import KeyedTable, stage
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import (
    STORED_TABLES,
    read_budget_lines,
    read_table,
    require_table,
    with_item_key,
)


def previous_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the baseline snapshot for each run and creditor, looking back past skipped runs.

    No stored rows are scanned if the tables are indexed.
    """
    runs = read_runs(spark, input_dir)
    for table in STORED_TABLES.values():
        require_table(spark, input_dir, table)
    snapshots = union_all(
        StoredTable(spark, input_dir, dataset)
        .snapshots()
        .withColumn("dataset", F.lit(dataset))
        for dataset in STORED_TABLES
    ).select(*SNAPSHOT_KEY, "dataset", "row_count", "extracted_at")
    lookup_keys = (
        snapshots.select("cnpj")
        .distinct()
        .withColumn("dataset", F.explode(F.lit([*STORED_TABLES])))
        .withColumn("run_id", F.explode(run_ids(runs)))
    )
    age_seconds = F.unix_seconds(run_start_time(runs)) - F.unix_seconds(
        "preceding.extracted_at"
    )
    return join_preceding_snapshot(lookup_keys, snapshots, "dataset").select(
        "run_id",
        "cnpj",
        "dataset",
        F.col("preceding.run_id").alias("previous_run_id"),
        or_zero("preceding.row_count").alias("previous_rows"),
        age_seconds.alias("age_seconds"),
    )


def publish_latest(table: KeyedTable, df: DataFrame) -> None:
    """Replace each creditor's rows in a table keyed by `cnpj` with its latest run in `df`.

    Creditors that are absent from `df`, or already have rows from a later run, are left unchanged.
    """
    runs = df.select(*SNAPSHOT_KEY)
    if table.exists():
        runs = runs.union(table.read().select(*SNAPSHOT_KEY))
    latest_df = join_lookup(df, get_latest_runs(runs), SNAPSHOT_KEY, "left_semi")
    table.replace(order_columns(latest_df, df.columns))


def publish_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the current budget table, replacing rows only for creditors with non-empty extracts."""
    output_dir = output_dir or create_work_dir(spark, "publish_snapshot")
    budget_df = read_table(spark, input_dir, "stored_budget").filter(
        in_runs(read_runs(spark, input_dir))
    )
    current_table = KeyedTable(spark, f"{output_dir}/budget/current", ["cnpj"])
    publish_latest(
        current_table, budget_df.withColumn("saldo_dotacao", budget_balance())
    )
    return current_table.read().select(
        "row_id",
        *SNAPSHOT_KEY,
        "dotacao",
        "val_disponivel",
        "val_reservado_liquido",
        "saldo_dotacao",
    )


def publish_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each creditor's current budget report, replacing it only when a run finds changes.

    Returns one row per creditor with the run that wrote its report and whether a later run exists.
    """
    output_dir = output_dir or create_work_dir(spark, "publish_changes")
    budget_lines = read_budget_lines(spark, input_dir)
    table = KeyedTable(spark, f"{output_dir}/budget/standing_changes", ["cnpj"])
    publish_latest(
        table,
        stage(
            budget_change_table(budget_lines, pair_consecutive_snapshots(budget_lines))
        ),
    )

    change_type = F.col("tipo_mudanca")
    reports = table.read()
    report_summary = reports.groupBy("cnpj").agg(
        F.max("run_id").alias("report_run_id"),
        F.count_if(change_type == CHANGE_ADDED).alias("added"),
        F.count_if(change_type == CHANGE_MODIFIED).alias("modified"),
    )
    return (
        get_latest_runs(budget_lines)
        .withColumnRenamed("run_id", "latest_run_id")
        .join(report_summary, "cnpj", "left")
        .withColumn("left_over", F.col("report_run_id") < F.col("latest_run_id"))
        .fillna({"added": 0, "modified": 0, "left_over": False})
    )


def merge_commitment_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every run into the commitment item master table, retaining items removed upstream.

    Previously merged snapshots are skipped unless their content has changed.
    """
    output_dir = output_dir or create_work_dir(spark, "merge_commitment_items")
    source_table = StoredTable(spark, input_dir, "commitments")
    master = ItemMaster(spark, f"{output_dir}/commitments")
    master.merge(with_item_key(source_table.rows()), source_table.snapshots())
    return master.read()
