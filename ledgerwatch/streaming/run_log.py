"""A log of fully ingested runs, read as a stream to trigger their diffs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources import folders
from ledgerwatch.sources.runs import get_completed_run_ids
from ledgerwatch.sources.sinks import write_table

_ENTRY_SCHEMA = "run_id bigint, last_batch bigint, reason string"


class RunLog:
    """Records in `folder` which runs of a streamed `table` are complete, and why.

    Create it before the stream lists the table's files. Completion markers are read on
    construction, so this order guarantees that the stream ingests every file of a marked run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str, complete_through: int | None
    ):
        self._spark = spark
        self._table = table
        self._through = complete_through
        self._entries = f"{folder}/completed_runs"
        self._waiting = f"{folder}/waiting_runs"
        self._marked = (
            set()
            if folders.is_file(spark, table)
            else get_completed_run_ids(spark, table)
        )
        self._committed_at = (
            None if self._marked else folders.get_commit_time(spark, table)
        )

    def note(self, last_batch_by_run: Mapping[int, int]) -> None:
        """Log the ingested runs that are complete, given the last batch ID of each run.

        A run that receives more rows is logged again. Incomplete runs are listed in `waiting_runs`.
        """
        logged_files = set(folders.list_names(self._spark, self._entries))
        folders.mark(self._spark, f"{self._entries}/_LOG")
        latest_run_id = max(last_batch_by_run, default=None)
        waiting_run_ids = []
        for run_id, batch_id in sorted(last_batch_by_run.items()):
            if (file_name := f"run{run_id}-batch{batch_id}.json") in logged_files:
                continue
            if reason := (
                "a later run has begun"
                if run_id < latest_run_id
                else self._reason(run_id)
            ):
                entry = {"run_id": run_id, "last_batch": batch_id, "reason": reason}
                folders.write_json(self._spark, f"{self._entries}/{file_name}", entry)
            else:
                waiting_run_ids.append(run_id)
        query = "SELECT explode(cast(:runs AS array<bigint>)) AS run_id"
        write_table(self._spark.sql(query, {"runs": waiting_run_ids}), self._waiting)

    def waiting(self) -> list[int]:
        """Return the IDs of ingested runs not yet known to be complete (at most the latest run)."""
        runs = self._spark.read.schema("run_id bigint").parquet(self._waiting)
        return [run.run_id for run in runs.collect()]

    def stream(self) -> DataFrame:
        """Read the log entries as a stream, regardless of file age."""
        reader = self._spark.readStream.schema(_ENTRY_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        return reader.json(self._entries)

    def _reason(self, latest_run_id: int) -> str | None:
        if self._through is not None:
            return "the caller says so" if latest_run_id <= self._through else None
        if latest_run_id in self._marked:
            return "its writer has marked it"
        if self._committed_at is not None:
            if self._committed_at == folders.get_commit_time(self._spark, self._table):
                return "the table's last write has finished"
        return None
