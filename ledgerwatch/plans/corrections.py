"""Backfill late-arriving responses into all downstream outputs."""

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import or_zero, total
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import find_changed_snapshots, filter_to_snapshots
from ledgerwatch.plans.archive import Archive
from ledgerwatch.plans.extracts import snapshots_path
from ledgerwatch.plans.items import ItemMaster
from ledgerwatch.plans.monitor import COMMITMENT_ITEMS, DATASETS, Monitor, monitor_run
from ledgerwatch.plans.onboarding import store_snapshots
from ledgerwatch.schemas import SNAPSHOT_KEY, TOTAL_TYPE
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources import folders
from ledgerwatch.sources.runs import (
    Run,
    has_response_fingerprints,
    in_runs,
    landed_runs,
    mark_run_completed,
    get_pending_runs,
)
from ledgerwatch.sources.sinks import (
    read_or_empty,
    stage,
    list_stored_run_ids,
    write_table,
)
from ledgerwatch.sources.stored import StoredTable, describe_snapshots
from ledgerwatch.sources.tables import STORED_TABLES, read_all_columns_or_empty
from ledgerwatch.sources.workspace import Workspace

_COMMITTED = "val_total_empenhado"


def _summarize_published(monitor: Monitor) -> DataFrame:
    """Return the persisted `rows`, `digest` and `changes` count of each published snapshot."""
    change_counts = (
        monitor.reports().groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("changes"))
    )
    snapshots = monitor.summaries().selectExpr(
        *SNAPSHOT_KEY, "row_count AS rows", "digest"
    )
    return snapshots.join(change_counts, [*SNAPSHOT_KEY], "left")


def _load_or_save_baseline(monitor: Monitor, runs: list[Run]) -> DataFrame:
    """Return the summary from before these responses were first applied, persisted for retries."""
    path = f"{monitor.output_dir}/{monitor.dataset.name}/before_correction"
    marker_path = f"{path}/_for-{hashlib.sha256(repr(runs).encode()).hexdigest()[:32]}"
    current_summary = _summarize_published(monitor)
    if not folders.exists(monitor.spark, marker_path):
        write_table(current_summary, path)
        folders.mark(monitor.spark, marker_path)
    return read_or_empty(monitor.spark, path, current_summary.schema)


def _get_unpublished_rows(monitor: Monitor, snapshots: DataFrame) -> DataFrame:
    """Return the stored rows of the `snapshots` that have no published version.

    Only runs published by the monitor can supersede stored rows, so all other runs skip the join.
    """
    spark, name = monitor.spark, monitor.dataset.name
    stored = read_all_columns_or_empty(spark, monitor.input_dir, STORED_TABLES[name])
    published_run_ids = sorted(
        list_stored_run_ids(spark, snapshots_path(monitor.output_dir, name))
    )
    unpublished_snapshots = snapshots.join(
        monitor.summaries(), [*SNAPSHOT_KEY], "left_anti"
    )
    unpublished_rows = filter_to_snapshots(
        stored, unpublished_snapshots, published_run_ids
    )
    return stored.filter(~F.col("run_id").isin(published_run_ids)).unionByName(
        unpublished_rows
    )


def _refresh_derived_tables(monitor: Monitor, runs: list[Run]) -> DataFrame:
    """Refresh a dataset's archive and item master, and return their totals per snapshot."""
    spark, dataset = monitor.spark, monitor.dataset
    folder = f"{monitor.output_dir}/{dataset.name}"
    archive = Archive(spark, f"{folder}/archive")
    master = ItemMaster(spark, folder)
    pending_runs = get_pending_runs(spark, f"{folder}/archive", runs)
    pending_ids = [run.run_id for run in pending_runs]
    with Workspace(spark) as workspace:
        published = monitor.as_stored(pending_ids)
        incoming_snapshots = describe_snapshots(published)
        snapshots = workspace.stage(
            monitor.stored_snapshots().unionByName(incoming_snapshots)
        )
        stored = _get_unpublished_rows(monitor, snapshots)

        def load_archive() -> None:
            # Row numbers restart in each snapshot, so only changed snapshots need numbering.
            changed = find_changed_snapshots(snapshots, archive.register())
            rows = filter_to_snapshots(published, changed, pending_ids)
            rows = number_rows(
                rows,
                SNAPSHOT_KEY,
                dataset.stored_order,
                "row_id",
                stage=workspace.stage,
            )
            archive.load(union_all([stored, rows]), snapshots, pending_ids)

        def merge_master() -> None:
            # The source position is enough to find an item's last row, so skip row numbering.
            rows = union_all([stored, published.withColumn("row_id", dataset.place())])
            master.merge(dataset.with_key(rows), snapshots, pending_ids)

        run_concurrently(
            spark,
            load_archive,
            *([merge_master] if dataset == COMMITMENT_ITEMS else []),
        )
    for run in pending_runs:
        mark_run_completed(spark, f"{folder}/archive", run.run_id, run.landed)

    archived = archive.rows(_COMMITTED).filter(in_runs(runs)).groupBy(*SNAPSHOT_KEY)
    items = master.read().groupBy("cnpj", F.col("last_run_id").alias("run_id"))
    return archived.agg(total(_COMMITTED).alias("archive_total")).join(
        items.agg(
            F.count("*").alias("master_items"), total(_COMMITTED).alias("master_total")
        ),
        [*SNAPSHOT_KEY],
        "full",
    )


def _summarize_corrections(
    monitor: Monitor, runs: list[Run], before: DataFrame
) -> DataFrame:
    def add_column_suffix(suffix: str, summary: DataFrame) -> DataFrame:
        columns = ("rows", "digest", "changes")
        return summary.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in columns}
        )

    is_unchanged = F.expr("rows_before = rows_after AND digest_before = digest_after")
    action = (
        F.when(F.col("rows_before").isNull(), "created")
        .when(F.col("rows_after").isNull(), "withdrawn")
        .when(is_unchanged, "unchanged")
        .otherwise("replaced")
    )
    count_columns = ("rows_before", "rows_after", "changes_before", "changes_after")
    return stage(
        add_column_suffix("before", before)
        .join(
            add_column_suffix("after", _summarize_published(monitor)),
            [*SNAPSHOT_KEY],
            "full",
        )
        .join(_refresh_derived_tables(monitor, runs), [*SNAPSHOT_KEY], "left")
        .select(
            "run_id",
            "cnpj",
            F.lit(monitor.dataset.name).alias("dataset"),
            action.alias("action"),
            *[or_zero(name).alias(name) for name in count_columns],
            or_zero("archive_total").cast(TOTAL_TYPE).alias("archive_total"),
            or_zero("master_items").alias("master_items"),
            or_zero("master_total").cast(TOTAL_TYPE).alias("master_total"),
        )
    )


def apply_late_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    destinations: Sequence[str] | None = None,
    complete_only: bool = False,
    every_amount: bool = False,
) -> DataFrame:
    """Backfill the snapshots, reports, archive and item master so they match a full reload.

    Only runs whose responses have changed are re-extracted. Changed snapshots are overwritten in
    full and snapshots with no remaining rows are withdrawn. In both cases, changes are recomputed
    for the snapshot and its successor. Any tables that `store_snapshots` maintains in
    `output_dir/tables` are also refreshed. An empty `output_dir` triggers a full load.

    Returns one row per published snapshot with its `action`, its row and change counts before and
    after, and its current committed totals in the archive and item master. The job is idempotent:
    reapplying the same responses or resuming after an interruption returns the same result.
    """
    output_dir = output_dir or create_work_dir(spark, "apply_late_responses")
    runs = landed_runs(spark, input_dir, *[dataset.endpoint for dataset in DATASETS])
    monitors = [Monitor(spark, input_dir, output_dir, dataset) for dataset in DATASETS]
    baselines = run_concurrently(
        spark, *[partial(_load_or_save_baseline, monitor, runs) for monitor in monitors]
    )
    monitor_run(spark, input_dir, output_dir, destinations, complete_only, every_amount)
    tables = [
        StoredTable(spark, f"{output_dir}/tables", dataset) for dataset in STORED_TABLES
    ]
    if any(has_response_fingerprints(spark, table.path) for table in tables):
        store_snapshots(spark, input_dir, output_dir, complete_only)
    tasks = [
        partial(_summarize_corrections, monitor, runs, baseline)
        for monitor, baseline in zip(monitors, baselines)
    ]
    return union_all(run_concurrently(spark, *tasks))
