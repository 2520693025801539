"""Change tables maintained incrementally from streamed snapshots, including late arrivals."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.diff import (
    pair_consecutive_snapshots,
    get_previous_snapshots,
)
from ledgerwatch.operators.shaping import get_columns_with_prefix
from ledgerwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    run_order_window,
    collect_run_ids,
    summarize_snapshots,
)
from ledgerwatch.plans.budget_changes import budget_change_table
from ledgerwatch.plans.commitment_changes import commitment_change_table
from ledgerwatch.schemas import ATTACHMENT_PREFIX, COMMITMENT_AMOUNTS, WATCHED_AMOUNTS
from ledgerwatch.session import spread_over, create_work_dir
from ledgerwatch.sources.sinks import (
    KeyedTable,
    create_empty_df,
    read_or_empty,
    write_clustered,
    write_table,
)
from ledgerwatch.sources.skipping import SnapshotScanPlan
from ledgerwatch.sources.tables import table_path, with_item_key, with_line_key
from ledgerwatch.streaming.base import process_available_batches, read_stream
from ledgerwatch.streaming.run_log import RunLog

# A task holds both sides of every key it compares in memory, at a few hundred bytes each.
ROWS_PER_TASK = 200_000


class ChangeFeed:
    """Stores the rows of a snapshot stream and maintains each snapshot's changes.

    Each micro-batch is stored clustered by run, along with a summary of its snapshots. Snapshots
    are paired from the summaries alone, so a diff reads only the runs it needs, and for a few late
    snapshots only the data pages of their creditors. The summaries also provide the row counts
    that determine the number of tasks.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        changes: Callable[[DataFrame, DataFrame], DataFrame],
        optional: Sequence[str] = (),
    ):
        self._spark = stream_df.sparkSession
        self._folder = folder
        self._optional = optional
        self._changes = changes
        empty_df = create_empty_df(self._spark, stream_df.schema)
        self._row_schema = stream_df.schema
        summaries = summarize_snapshots(empty_df, optional)
        self._arrival_schema = summaries.selectExpr("*", "0L AS batch_id").schema
        schema = changes(
            empty_df, pair_consecutive_snapshots(empty_df, optional)
        ).schema
        self.table = KeyedTable(self._spark, f"{folder}/changes", SNAPSHOT_KEY, schema)

    def keep(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and its snapshot summaries. Replaying a batch overwrites both."""
        path = f"{self._folder}/rows/batch_id={batch_id}"
        write_clustered(batch, path)
        stored_df = read_or_empty(self._spark, path, self._row_schema)
        summaries = summarize_snapshots(stored_df, self._optional)
        write_table(summaries, f"{self._folder}/arrivals/batch_id={batch_id}")

    def arrivals(self) -> DataFrame:
        """Return one summary row per `batch_id` and snapshot with rows in that batch."""
        return read_or_empty(
            self._spark, f"{self._folder}/arrivals", self._arrival_schema
        )

    def compare(self, is_due: Column) -> None:
        """Recompute and overwrite the changes of the snapshots matching `is_due`.

        `is_due` may reference `run_id`, `previous_run_id` and `touched_in`, the ID of the latest
        batch containing rows of the snapshot or its predecessor.
        """
        arrivals = self.arrivals()
        pair_window = run_order_window().rowsBetween(-1, 0)
        due_snapshots = (
            arrivals.groupBy(*SNAPSHOT_KEY)
            .agg(F.max(F.max("batch_id")).over(pair_window).alias("touched_in"))
            .withColumn("previous_run_id", F.lag("run_id").over(run_order_window()))
            .filter(is_due)
        )
        all_pairs = pair_consecutive_snapshots(arrivals, self._optional)
        pairs = write_table(
            all_pairs.join(due_snapshots, [*SNAPSHOT_KEY], "left_semi"),
            f"{self._folder}/due",
        )
        snapshot_keys = pairs.select(*SNAPSHOT_KEY).union(get_previous_snapshots(pairs))
        scan_plan = SnapshotScanPlan.of(snapshot_keys)
        if scan_plan.run_ids:
            stored_df = read_or_empty(
                self._spark, f"{self._folder}/rows", self._row_schema
            )
            row_count = (
                snapshot_keys.join(arrivals, [*SNAPSHOT_KEY])
                .agg(F.sum("row_count"))
                .first()[0]
            )
            with spread_over(self._spark, math.ceil(row_count / ROWS_PER_TASK)):
                self.table.replace(
                    self._changes(scan_plan.read_by_run(stored_df), pairs),
                    cleared=pairs,
                )


def stream_budget_change_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    complete_through: int | None = None,
) -> DataFrame:
    """Report budget changes incrementally as runs complete in order.

    One stream ingests the rows and logs completed runs. A second stream reads that log and computes
    all diffs. A run is complete once rows of a later run arrive. If `complete_through` is set, the
    latest run is complete when its ID is at most that value. Otherwise it needs the completion
    marker written by `store_snapshots`. In a table with no markers, it is enough that the table has
    a `_SUCCESS` file with no newer data file, or is a single file. Until then, the run is listed in
    `waiting_runs`.
    """
    folder = f"{output_dir or create_work_dir(spark, 'stream')}/budget_change_feed"
    run_log = RunLog(
        spark, folder, table_path(input_dir, "stored_budget"), complete_through
    )
    lines = with_line_key(
        read_stream(spark, input_dir, "stored_budget", files_per_batch)
    ).select(
        *SNAPSHOT_KEY,
        "row_id",
        "dotacao",
        "dotacao_exclusiva",
        "data_hora_extracao",
        *WATCHED_AMOUNTS,
    )
    feed = ChangeFeed(lines, folder, budget_change_table)
    process_available_batches(lines, folder, feed.keep)
    run_log.note(dict(feed.arrivals().groupBy("run_id").max("batch_id").collect()))

    def diff_completed_runs(completed_runs: DataFrame, _: int) -> None:
        run_ids = collect_run_ids(completed_runs, "run_id")
        is_affected = F.col("run_id").isin(run_ids) | F.col("previous_run_id").isin(
            run_ids
        )
        feed.compare(is_affected & ~F.col("run_id").isin(run_log.waiting()))

    process_available_batches(
        run_log.stream(), f"{folder}/comparisons", diff_completed_runs
    )
    return feed.table.read()


def stream_commitment_change_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the commitment change table from snapshots that may arrive out of order.

    A late snapshot is diffed against its predecessor, and its successor's changes are recomputed.
    """
    folder = f"{output_dir or create_work_dir(spark, 'stream')}/commitment_change_feed"
    items = with_item_key(
        read_stream(spark, input_dir, "stored_commitments", files_per_batch)
    )
    items = items.drop(*get_columns_with_prefix(items, ATTACHMENT_PREFIX))
    feed = ChangeFeed(items, folder, commitment_change_table, COMMITMENT_AMOUNTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        feed.keep(batch, batch_id)
        feed.compare(F.col("touched_in") == batch_id)

    process_available_batches(items, folder, process_batch)
    return feed.table.read()
