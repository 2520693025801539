"""Track monitor runs and which of them each pipeline step has completed."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import to_local_date
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.sources import folders
from ledgerwatch.sources.endpoints import Endpoint
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.tables import (
    read_table,
    read_table_or_empty,
    require_table,
    table_path,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_COMPLETION_MARKER_DIR = "_finished"


@dataclass(frozen=True, order=True)
class Run:
    """A single monitor run. `landed` is a fingerprint of its responses, if known."""

    run_id: int
    started_at: datetime
    landed: str = ""

    @property
    def day(self) -> date:
        """The local date on which the run started."""
        return to_local_date(self.started_at)


def read_runs(spark: SparkSession, folder: str) -> list[Run]:
    """Collect all runs in order. The list grows only with time, not with data volume."""
    runs = read_table(spark, folder, "extraction_runs")
    rows = runs.select("run_id", F.unix_micros("started_at")).collect()
    return sorted(
        Run(run_id, _EPOCH + timedelta(microseconds=micros)) for run_id, micros in rows
    )


def start_run(spark: SparkSession, input_dir: str, clock: datetime) -> DataFrame:
    """Append a new run starting at `clock` to `extraction_runs`, ready to be fetched."""
    runs = read_table_or_empty(spark, input_dir, "extraction_runs")
    last_id = runs.agg(F.max("run_id")).first()[0] or 0
    run = spark.createDataFrame([(last_id + 1, clock)], runs.schema)
    run.write.parquet(table_path(input_dir, "extraction_runs"), mode="append")
    return run


def run_ids(runs: list[Run]) -> Column:
    """Return the run IDs as an array literal."""
    return F.lit([run.run_id for run in runs]).cast("array<bigint>")


def in_runs(runs: list[Run]) -> Column:
    """Build a `run_id` filter for `runs` that supports predicate pushdown and partition pruning."""
    return F.col("run_id").isin([run.run_id for run in runs])


def run_start_time(runs: list[Run]) -> Column:
    """Look up the start time for each row's `run_id`."""
    start_times = F.lit([run.started_at.isoformat() for run in runs]).cast(
        "array<timestamp>"
    )
    return F.map_from_arrays(run_ids(runs), start_times)[F.col("run_id")]


def landed_runs(spark: SparkSession, folder: str, *endpoints: Endpoint) -> list[Run]:
    """Return runs with a response from any of the endpoints, each with its response fingerprint.

    The fingerprint covers every response ever ingested, so compaction does not change it. Indexed
    runs are not rescanned.
    """
    runs = read_runs(spark, folder)
    for endpoint in endpoints:
        require_table(spark, folder, endpoint.table)
    totals = union_all(
        LandedTable(spark, folder, endpoint).run_totals() for endpoint in endpoints
    )
    fingerprint = F.hex(F.xxhash64(F.sum("row_count"), F.sum("id_digest")))
    fingerprints = dict(
        totals.filter(in_runs(runs)).groupBy("run_id").agg(fingerprint).collect()
    )
    return [
        replace(run, landed=fingerprints[run.run_id])
        for run in runs
        if run.run_id in fingerprints
    ]


def get_completed_run_ids(spark: SparkSession, table: str) -> set[int]:
    """Return the IDs of runs that have been fully written to `table`."""
    markers = folders.list_names(spark, f"{table}/{_COMPLETION_MARKER_DIR}")
    return {int(marker.partition(".")[0]) for marker in markers}


def get_pending_runs(spark: SparkSession, table: str, runs: list[Run]) -> list[Run]:
    """Return runs with no completion marker in `table` for their current response fingerprint."""
    markers = set(folders.list_names(spark, f"{table}/{_COMPLETION_MARKER_DIR}"))
    return [
        run
        for run in runs
        if _format_marker_name(run.run_id, run.landed) not in markers
    ]


def has_response_fingerprints(spark: SparkSession, table: str) -> bool:
    """Check whether any completion marker in `table` includes a response fingerprint."""
    return any(
        "." in marker
        for marker in folders.list_names(spark, f"{table}/{_COMPLETION_MARKER_DIR}")
    )


def mark_run_completed(
    spark: SparkSession, table: str, run_id: int, fingerprint: str = ""
) -> None:
    """Write a run's completion marker to `table`, with an optional response fingerprint."""
    folders.mark(
        spark,
        f"{table}/{_COMPLETION_MARKER_DIR}/{_format_marker_name(run_id, fingerprint)}",
    )


def _format_marker_name(run_id: int, fingerprint: str) -> str:
    return f"{run_id}.{fingerprint}".removesuffix(".")


def write_unfinished(
    spark: SparkSession,
    table: str,
    runs: list[Run],
    write: Callable[[list[Run]], object],
    and_later: bool = False,
) -> None:
    """Call `write` with the runs still pending for `table`, then mark them completed.

    Markers are needed because a completed run may legitimately have no rows. A run becomes pending
    again when more of its responses arrive. For tables whose runs depend on earlier ones,
    `and_later` also reprocesses all subsequent runs. If interrupted before the last marker is
    written, the next call rewrites the same runs.
    """
    if pending_runs := get_pending_runs(spark, table, runs):
        write(
            [run for run in runs if run >= pending_runs[0]]
            if and_later
            else pending_runs
        )
    for run in reversed(pending_runs):
        mark_run_completed(spark, table, run.run_id, run.landed)
