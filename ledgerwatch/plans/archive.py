"""Snapshot archive partitioned by run, with retention-based expiry.

Each dataset's archive has three tables: the data (`rows`), a registry of fully written snapshots
(`register`), and a list of expired snapshots (`expired`). A snapshot is registered after its rows
are written and deregistered before they are deleted, so every registered snapshot is complete. The
registry also stores a content digest per snapshot, which is used to detect corrected versions.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch import defaults
from ledgerwatch.functions.dates import local_day
from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import order_columns, union_all
from ledgerwatch.operators.snapshots import (
    DIGEST_TYPE,
    find_changed_snapshots,
    run_order_window,
    collect_run_ids,
    filter_to_snapshots,
    find_withdrawn_snapshots,
)
from ledgerwatch.schemas import MONEY_TYPE, SNAPSHOT_KEY
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.sinks import (
    KeyedTable,
    recover_pending_rewrites,
    read_all_columns,
    read_or_empty,
    rewrite_table,
    stage,
    list_stored_run_ids,
    write_runs,
    write_snapshots,
)
from ledgerwatch.sources.stored import StoredTable, describe_snapshots
from ledgerwatch.sources.tables import STORED_TABLES

# Change detection needs a creditor's latest two snapshots; tracing needs the latest one.
NEEDED_SNAPSHOTS = 2

_COUNTED = "cnpj string, run_id bigint, row_count bigint"
_STAMPED = (
    "cnpj string, run_id bigint, data_hora_extracao timestamp, stored_at timestamp"
)


def _exclude_snapshots(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    return order_columns(
        join_lookup(rows, snapshots, SNAPSHOT_KEY, "left_anti"), rows.columns
    )


class Archive:
    """A snapshot archive stored in a folder. Opening it completes any interrupted deletion."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows = f"{folder}/rows"
        self._register = f"{folder}/register"
        schema = StructType.fromDDL(_COUNTED)
        self._expired = KeyedTable(spark, f"{folder}/expired", SNAPSHOT_KEY, schema)
        for path in (self._register, self._rows):
            recover_pending_rewrites(spark, path, write_runs)

    def register(self) -> DataFrame:
        """Return each complete snapshot with its `row_count`, latest `stored_at` and `digest`."""
        schema = f"{_COUNTED}, stored_at timestamp, digest {DIGEST_TYPE}"
        return read_or_empty(self._spark, self._register, schema)

    def rows(self, *amounts: str) -> DataFrame:
        """Read the snapshot key, timestamps and requested amount columns of all archived rows."""
        columns = [_STAMPED, *(f"{name} {MONEY_TYPE}" for name in amounts)]
        return read_or_empty(self._spark, self._rows, ", ".join(columns))

    def load(
        self, rows: DataFrame, snapshots: DataFrame, whole_runs: Sequence[int] = ()
    ) -> None:
        """Upsert whole snapshots, as listed by `describe_snapshots`, skipping expired ones.

        Only snapshots that are unregistered or have a different digest are read and written. Each
        run is registered by reading back its rows after the write, so a failure between the two
        steps only causes a rewrite on retry. Archived snapshots that belong to `whole_runs` but
        are missing from `snapshots` are deleted.
        """
        if list_stored_run_ids(self._spark, self._rows).intersection(whole_runs):
            self._remove(
                lambda existing: find_withdrawn_snapshots(
                    existing, snapshots, whole_runs
                )
            )
        changed = stage(
            find_changed_snapshots(self._without_expired(snapshots), self.register())
        )
        if run_ids := collect_run_ids(changed, "run_id"):
            write_snapshots(
                filter_to_snapshots(rows, changed, run_ids), self._rows, run_ids
            )
            entries = describe_snapshots(
                read_all_columns(self._spark, self._rows, run_ids)
            )
            write_runs(entries.select(*self.register().columns), self._register)

    def expire(self, cutoff_date: date) -> DataFrame:
        """Delete snapshots extracted before a local date, except each creditor's latest two.

        Returns each snapshot's `status`, `rows_before` and `rows_after` (re-read after deletion).
        """
        recency_rank = F.row_number().over(run_order_window().orderBy(F.desc("run_id")))
        status = (
            F.when(local_day("latest") >= cutoff_date, "recent")
            .when(recency_rank <= NEEDED_SNAPSHOTS, "needed")
            .otherwise("expired")
        )
        active_snapshots = (
            self._without_expired(self.rows())
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                F.count("*").alias("row_count"),
                F.max("data_hora_extracao").alias("latest"),
            )
            .select(*SNAPSHOT_KEY, "row_count", status.alias("status"))
        )
        already_expired = self._expired.read().withColumn("status", F.lit("expired"))
        statuses = stage(active_snapshots.unionByName(already_expired))
        newly_expired = statuses.filter("status = 'expired'").join(
            already_expired, [*SNAPSHOT_KEY], "left_anti"
        )
        if not newly_expired.isEmpty():
            self._expired.replace(newly_expired.drop("status"))
        self._remove(
            lambda existing: existing.join(
                self._expired.read(), [*SNAPSHOT_KEY], "left_semi"
            )
        )

        remaining_counts = self.rows().groupBy(*SNAPSHOT_KEY).count()
        return statuses.join(remaining_counts, [*SNAPSHOT_KEY], "left").select(
            *SNAPSHOT_KEY,
            "status",
            F.col("row_count").alias("rows_before"),
            or_zero("count").alias("rows_after"),
        )

    def _without_expired(self, rows: DataFrame) -> DataFrame:
        return (
            _exclude_snapshots(rows, self._expired.read())
            if self._expired.exists()
            else rows
        )

    def _remove(self, select_snapshots: Callable[[DataFrame], DataFrame]) -> None:
        """Deregister, then delete, the existing snapshots returned by `select_snapshots`."""
        for path in (self._register, self._rows):
            existing = read_or_empty(
                self._spark, path, "cnpj string, run_id bigint"
            ).distinct()
            to_delete = select_snapshots(existing)
            if run_ids := collect_run_ids(to_delete, "run_id"):
                get_retained_rows = partial(
                    _exclude_snapshots,
                    read_all_columns(self._spark, path, run_ids),
                    to_delete,
                )
                rewrite_table(
                    self._spark,
                    path,
                    get_retained_rows,
                    partial(write_runs, run_ids=run_ids),
                )


def _load_archive(
    spark: SparkSession, input_dir: str, output_dir: str, dataset: str
) -> Archive:
    archive = Archive(spark, f"{output_dir}/{dataset}/archive")
    stored_table = StoredTable(spark, input_dir, dataset)
    archive.load(stored_table.rows(), stored_table.snapshots())
    return archive


def archive_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load stored snapshots into an archive partitioned by run and return its registry.

    `overtaken` flags late-arriving snapshots: those stored after a newer one of the same creditor.
    """
    output_dir = output_dir or create_work_dir(spark, "archive_snapshots")

    def load_dataset(dataset: str) -> DataFrame:
        entries = _load_archive(spark, input_dir, output_dir, dataset).register()
        return entries.withColumn("dataset", F.lit(dataset))

    registry = union_all(
        run_concurrently(
            spark, *[partial(load_dataset, name) for name in STORED_TABLES]
        )
    )
    run_window = run_order_window("dataset")
    later_runs_window = run_window.orderBy(F.desc("run_id")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return registry.select(
        "dataset",
        *SNAPSHOT_KEY,
        F.row_number().over(run_window).alias("run_seq"),
        "row_count",
        "stored_at",
        (F.min("stored_at").over(later_runs_window) < F.col("stored_at")).alias(
            "overtaken"
        ),
    )


def expire_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date = defaults.RETENTION_DATE,
) -> DataFrame:
    """Delete archived snapshots older than `day`, always retaining each creditor's latest two.

    Missing snapshots are first loaded into the archive in `output_dir`. The input tables are not
    modified, and expired snapshots are never reloaded from them.
    """
    output_dir = output_dir or create_work_dir(spark, "expire_snapshots")

    def apply_retention(dataset: str) -> DataFrame:
        statuses = _load_archive(spark, input_dir, output_dir, dataset).expire(day)
        return statuses.select(F.lit(dataset).alias("dataset"), "*")

    return union_all(
        run_concurrently(
            spark, *[partial(apply_retention, name) for name in STORED_TABLES]
        )
    )
