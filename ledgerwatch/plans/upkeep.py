"""Table maintenance jobs that keep reads fast as the input tables' history grows.

These jobs operate on the tables in `output_dir/tables`. If that path differs from `input_dir`,
they first copy any missing data from `input_dir` and leave the input tables unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.diff import pair_consecutive_snapshots
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import (
    find_changed_snapshots,
    collect_run_ids,
    filter_to_snapshots,
)
from ledgerwatch.schemas import SNAPSHOT_KEY
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources import folders
from ledgerwatch.sources.endpoints import ENDPOINTS, Endpoint
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.responses import classify
from ledgerwatch.sources.runs import get_completed_run_ids, mark_run_completed
from ledgerwatch.sources.sinks import stage, list_stored_run_ids, write_snapshots
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import STORED_TABLES, require_table


def compact_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate and superseded responses from the landed tables.

    Each request keeps its latest successful response, even if a newer one failed, or its latest
    response if none succeeded. Snapshots and traces are therefore unaffected by the timing or
    batching of compaction; only audits of past responses lose history. Returns the retained
    responses as read back, each with its `outcome` and its request's cumulative `removed_rows`.
    """
    tables_dir = f"{output_dir or create_work_dir(spark, 'compact_responses')}/tables"
    in_place = folders.is_same_path(spark, tables_dir, input_dir)

    def compact_endpoint(endpoint: Endpoint) -> DataFrame:
        require_table(spark, input_dir, endpoint.table)
        table = LandedTable(spark, tables_dir, endpoint)
        table.compact(None if in_place else LandedTable(spark, input_dir, endpoint))
        retained_df = classify(table.rows(), endpoint).join(
            table.removed(), [*endpoint.request], "left"
        )
        return retained_df.select(
            F.lit(endpoint.name).alias("endpoint"),
            "response_id",
            "outcome",
            "fetched_at",
            "http_status",
            "body",
            or_zero("row_count").alias("removed_rows"),
        )

    return union_all(
        run_concurrently(
            spark, *[partial(compact_endpoint, endpoint) for endpoint in ENDPOINTS]
        )
    )


def _upsert_snapshots(source: StoredTable, target: StoredTable) -> None:
    """Upsert new or changed snapshots from `source` into `target`, preserving their IDs."""
    source_df = source.rows()
    changed_df = stage(find_changed_snapshots(source.snapshots(), target.snapshots()))
    changed_run_ids = collect_run_ids(changed_df, "run_id")
    write_snapshots(
        filter_to_snapshots(source_df, changed_df, changed_run_ids),
        target.path,
        changed_run_ids,
    )
    # An empty table needs a marker file to exist. Run completion status is copied from the source.
    spark = target.spark
    folders.mark(spark, f"{target.path}/_TABLE")
    is_source_committed = folders.get_commit_time(spark, source.path) is not None
    for run_id in (
        list_stored_run_ids(spark, target.path)
        if is_source_committed
        else get_completed_run_ids(spark, source.path)
    ):
        mark_run_completed(spark, target.path, run_id)


def index_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the stored snapshots so that reports and tracing read only each creditor's latest two.

    The library's own writers maintain the index; this job is for externally written tables.
    Returns each creditor's latest `run_id` and its `previous_run_id` with their row counts, as
    read through the index.
    """
    tables_dir = f"{output_dir or create_work_dir(spark, 'index_snapshots')}/tables"

    def index_dataset(dataset: str) -> DataFrame:
        table = StoredTable(spark, tables_dir, dataset)
        table.finish_writes()
        if not folders.is_same_path(spark, tables_dir, input_dir):
            _upsert_snapshots(StoredTable(spark, input_dir, dataset), table)
        table.index().refresh()
        counts_df = (
            table.recent().groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("row_count"))
        )
        previous_counts_df = counts_df.toDF("cnpj", "previous_run_id", "previous_rows")
        return (
            pair_consecutive_snapshots(counts_df, latest_only=True)
            .join(counts_df, [*SNAPSHOT_KEY])
            .join(previous_counts_df, ["cnpj", "previous_run_id"], "left")
            .select(
                F.lit(dataset).alias("dataset"),
                *counts_df.columns,
                "previous_run_id",
                or_zero("previous_rows").alias("previous_rows"),
            )
        )

    return union_all(
        run_concurrently(
            spark, *[partial(index_dataset, dataset) for dataset in STORED_TABLES]
        )
    )
