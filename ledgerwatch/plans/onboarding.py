"""Populate the input tables from creditors' spreadsheets and the monitor's snapshots."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerwatch.functions.base import exact_column
from ledgerwatch.functions.money import parse_numeric_amount
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.shaping import order_columns, union_all, get_expanded_columns
from ledgerwatch.operators.snapshots import (
    find_changed_snapshots,
    collect_run_ids,
    filter_to_snapshots,
    find_withdrawn_snapshots,
)
from ledgerwatch.plans import workbooks
from ledgerwatch.plans.monitor import DATASETS, DatasetConfig, Monitor
from ledgerwatch.schemas import (
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMAS,
    TABLE_SCHEMAS,
    camel_case,
)
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.runs import (
    Run,
    landed_runs,
    mark_run_completed,
    write_unfinished,
)
from ledgerwatch.sources.sinks import rewrite_table, stage, write_table
from ledgerwatch.sources.stored import StoredTable, describe_snapshots
from ledgerwatch.sources.tables import (
    STORED_TABLES,
    get_max_row_id,
    read_all_columns_or_empty,
    table_path,
)
from ledgerwatch.sources.workspace import Workspace


def _get_schema_fields(table: str) -> list[StructField]:
    return StructType.fromDDL(TABLE_SCHEMAS[table]).fields


def _parse_restored_column(field: StructField, headers: list[str]) -> Column:
    """Parse a restored text column as `field`, matching its snake_case or camelCase header."""
    matching_names = [
        name for name in (field.name, camel_case(field.name)) if name in headers
    ]
    text = F.coalesce(*map(exact_column, matching_names), F.lit(None).cast("string"))
    if isinstance(field.dataType, DecimalType):
        return parse_numeric_amount(text)
    return text.try_cast(field.dataType)


def _to_stored_schema(restored: DataFrame, dataset: str, run_id: int) -> DataFrame:
    """Conform restored rows to the stored table's schema, appending any extra columns.

    Extra columns remain strings unless the monitor's snapshot schema defines their type.
    """
    fields = {field.name: field for field in _get_schema_fields(STORED_TABLES[dataset])}
    for field in StructType.fromDDL(SNAPSHOT_SCHEMAS[dataset]):
        if field.name in restored.columns:
            fields.setdefault(field.name, field)
    metadata_columns = {
        "row_id": F.col("sheet_row"),
        "run_id": F.lit(run_id).cast("bigint"),
        "data_hora_extracao": F.col("_modified_at"),
        "stored_at": F.col("_modified_at"),
    }
    declared_columns = [
        metadata_columns.get(
            name, _parse_restored_column(field, restored.columns)
        ).alias(name)
        for name, field in fields.items()
    ]
    reserved_names = {*fields, *map(camel_case, fields)}
    extra_columns = [
        exact_column(name).alias(
            f"{name}__2" if name.lower() in reserved_names else name
        )
        for name in get_expanded_columns(restored, "further")
        if name not in reserved_names
    ]
    return restored.select(*declared_columns, *extra_columns)


def _replace_creditor_rows(folder: str, table: str, rows: DataFrame) -> None:
    """Overwrite the rows of only the creditors in `rows`, preserving the incoming row order."""
    spark = rows.sparkSession

    def merge_rows() -> DataFrame:
        existing = read_all_columns_or_empty(spark, folder, table)
        retained = join_lookup(
            existing, rows.select("cnpj").distinct(), ["cnpj"], "left_anti"
        )
        incoming = number_rows(
            rows, [], ["cnpj", "row_id"], "row_id", stage=workspace.stage
        )
        incoming = incoming.withColumn(
            "row_id", F.col("row_id") + get_max_row_id(retained)
        )
        return union_all([order_columns(incoming, rows.columns), retained])

    with Workspace(spark) as workspace:
        rewrite_table(spark, table_path(folder, table), merge_rows)


def _replace_snapshots(table: StoredTable, run_id: int, rows: DataFrame) -> None:
    """Upsert one run's snapshots. Row IDs follow those of retained rows, so this is idempotent."""
    table.finish_writes()
    existing = read_all_columns_or_empty(
        table.spark, table.folder, STORED_TABLES[table.dataset]
    )
    retained = join_lookup(
        existing, rows.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"
    )
    table.put(rows, ["row_id"], [run_id], last_id=get_max_row_id(retained))
    mark_run_completed(table.spark, table.path, run_id)


def onboard_creditors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    run_id: int = 0,
) -> DataFrame:
    """Load creditors' spreadsheets into the monitor's input tables.

    Writes watchlists, recipients and restored snapshots to `output_dir/tables`. Snapshots are stored
    under `run_id` and timestamped with their files' modification times. Other creditors and runs are
    unaffected, so this is safe to run or rerun at any time. A creditor with an unreadable snapshot
    is quarantined entirely, since the monitor would otherwise report all its records as new. These
    creditors are listed in `quarantine/held_back_creditors`.

    Returns the number of rows added per table and creditor.
    """
    output_dir = output_dir or create_work_dir(spark, "onboard_creditors")
    folder = f"{output_dir}/tables"
    loader_args = (spark, input_dir, output_dir, workbook_dir)
    recipients, *_ = run_concurrently(
        spark,
        partial(workbooks.load_recipient_workbooks, *loader_args),
        partial(workbooks.load_watchlist_workbooks, *loader_args),
        partial(workbooks.restore_snapshot_files, *loader_args),
    )
    unreadable = spark.read.parquet(workbooks.unreadable_snapshots_path(output_dir))
    quarantined = write_table(
        unreadable.select("cnpj").distinct(),
        f"{output_dir}/quarantine/held_back_creditors",
    )
    file_timestamps = workbooks.read_files(
        spark, input_dir, workbook_dir, opened=()
    ).selectExpr("file_id", "modified_at AS _modified_at")

    def load_table(
        table: str, rows: DataFrame, write: Callable[[DataFrame], None]
    ) -> DataFrame:
        rows = order_columns(
            join_lookup(rows, quarantined, ["cnpj"], "left_anti"), rows.columns
        )
        with Workspace(spark) as workspace:
            rows = workspace.stage(rows)
            write(rows)
            per_creditor = rows.groupBy(F.lit(table).alias("table_name"), "cnpj")
            return stage(per_creditor.agg(F.count("*").alias("row_count")))

    def load_snapshots(dataset: str) -> DataFrame:
        restored = spark.read.parquet(workbooks.restored_path(output_dir, dataset))
        rows = _to_stored_schema(
            restored.join(file_timestamps, "file_id"), dataset, run_id
        )
        write = partial(_replace_snapshots, StoredTable(spark, folder, dataset), run_id)
        return load_table(STORED_TABLES[dataset], rows, write)

    def load_sheet(table: str, rows: DataFrame) -> DataFrame:
        typed_columns = [
            F.col(field.name).cast(field.dataType)
            for field in _get_schema_fields(table)
        ]
        rows = rows.withColumn("row_id", F.col("sheet_row")).select(*typed_columns)
        return load_table(table, rows, partial(_replace_creditor_rows, folder, table))

    row_counts = run_concurrently(
        spark,
        partial(load_sheet, "recipients", recipients),
        *[partial(load_snapshots, dataset) for dataset in STORED_TABLES],
    )
    # Load the watchlist last, so that no creditor is monitored before its snapshots are stored.
    watchlist = spark.read.parquet(workbooks.loaded_watchlist_path(output_dir))
    return union_all([*row_counts, load_sheet("watchlist", watchlist)])


def _store_published_snapshots(
    monitor: Monitor, table: StoredTable, runs: list[Run]
) -> None:
    """Sync the runs' published snapshots to a stored table. Unchanged ones keep their row IDs."""
    ids = [run.run_id for run in runs]
    rows = monitor.as_stored(ids)
    existing = table.snapshots()
    with Workspace(monitor.spark) as workspace:
        incoming = describe_snapshots(rows)
        withdrawn = find_withdrawn_snapshots(
            existing.filter("from_monitor"), incoming, ids
        )
        pending = workspace.stage(
            union_all([find_changed_snapshots(incoming, existing), withdrawn])
        )
        if ids := collect_run_ids(pending, "run_id"):
            table.put(
                filter_to_snapshots(rows, pending, ids),
                monitor.dataset.stored_order,
                ids,
                pending,
            )


def store_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """Load the monitor's snapshots into the stored tables used for tracing and analysis.

    The tables are in `output_dir/tables`. Landed runs not yet published in `output_dir` are
    published first. Snapshots corrected or withdrawn by late-arriving responses are replaced or
    deleted. Returns the row count of every stored snapshot.
    """
    output_dir = output_dir or create_work_dir(spark, "store_snapshots")
    folder = f"{output_dir}/tables"
    runs = landed_runs(spark, input_dir, *[dataset.endpoint for dataset in DATASETS])

    def store_dataset(dataset: DatasetConfig) -> DataFrame:
        table = StoredTable(spark, folder, dataset.name)
        monitor = Monitor(spark, input_dir, output_dir, dataset, complete_only)
        monitor.publish(runs)
        table.finish_writes()
        write_unfinished(
            spark, table.path, runs, partial(_store_published_snapshots, monitor, table)
        )
        table.index().refresh()
        return table.snapshots().select(
            F.lit(dataset.name).alias("dataset"), *SNAPSHOT_KEY, "row_count"
        )

    return union_all(
        run_concurrently(
            spark, *[partial(store_dataset, dataset) for dataset in DATASETS]
        )
    )
