"""Monitoring pipeline that turns landed responses into snapshots, replicas and change reports.

Each step processes all pending runs in one batch of Spark jobs. It checkpoints completed runs with
a fingerprint of their responses, so a restart resumes where processing stopped. Late-arriving
responses cause their run to be republished and replicated again, dropping any snapshot they leave
empty. Change reports are then recomputed for that run and all later runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import parse_numeric_amount, or_zero
from ledgerwatch.operators.diff import (
    pair_consecutive_snapshots,
    get_previous_snapshots,
)
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import get_columns_with_prefix, union_all
from ledgerwatch.operators.snapshots import (
    content_digest,
    summarize_snapshots,
    join_preceding_snapshot,
)
from ledgerwatch.plans.budget_changes import budget_changes
from ledgerwatch.plans.commitment_changes import (
    pair_commitment_snapshots,
    described_commitment_changes,
)
from ledgerwatch.plans.extracts import (
    SnapshotPublisher,
    budget_extract,
    commitment_extract,
    read_snapshots,
    snapshots_path,
)
from ledgerwatch.plans.reports import (
    BUDGET_REPORT,
    COMMITMENT_REPORT,
    ReportSpec,
    format_report,
)
from ledgerwatch.schemas import COMMITMENT_AMOUNTS, MEASURE_PREFIX, SNAPSHOT_KEY
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.endpoints import COMMITMENTS, EXPENSES, Endpoint
from ledgerwatch.sources.responses import pivot_fields_with_prefix, pivot_dynamic_fields
from ledgerwatch.sources.runs import (
    Run,
    in_runs,
    landed_runs,
    run_ids,
    write_unfinished,
)
from ledgerwatch.sources.sinks import (
    read_all_columns,
    read_or_empty,
    stage,
    list_stored_run_ids,
    write_runs,
)
from ledgerwatch.sources.skipping import SnapshotScanPlan
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import (
    STORED_TABLES,
    read_table,
    read_table_or_empty,
    read_all_columns_or_empty,
    table_path,
    with_item_key,
    with_line_key,
)

# Cap on dynamic columns: attachment names are free-form, so their number grows with the creditors.
OPEN_COLUMNS = 256

REGISTER_SCHEMA = (
    "run_id bigint, cnpj string, dataset string, extract_rows bigint, published boolean, "
    "previous_run_id bigint, change_rows bigint"
)


@dataclass(frozen=True)
class DatasetConfig:
    """Dataset-specific settings for monitoring the budget or commitments.

    Published snapshot rows are ordered by `order_column`, then position. `stored_order` names those
    two columns in the stored table. The `optional` measures are compared only when both snapshots
    have them.
    """

    endpoint: Endpoint
    report: ReportSpec
    order_column: str
    stored_order: tuple[str, str]
    extract: Callable[[DataFrame, DataFrame, list[Run]], DataFrame]
    publish: Callable[[SnapshotPublisher, list[Run]], None]
    with_key: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame, DataFrame], DataFrame]
    optional: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The dataset name: 'budget' or 'commitments'."""
        return self.report.dataset

    def place(self) -> Column:
        """Encode row order as one fixed-width number, so finding the last row needs no sort."""
        return F.col(self.order_column).cast("decimal(19,0)") * 2**31 + F.col(
            "position"
        )


BUDGET_LINES = DatasetConfig(
    endpoint=EXPENSES,
    report=BUDGET_REPORT,
    order_column="row_id",
    stored_order=("watchlist_row_id", "position"),
    extract=budget_extract,
    publish=SnapshotPublisher.budget,
    with_key=with_line_key,
    changes=budget_changes,
)
COMMITMENT_ITEMS = DatasetConfig(
    endpoint=COMMITMENTS,
    report=COMMITMENT_REPORT,
    order_column="num_pagina",
    stored_order=("num_pagina", "position"),
    extract=commitment_extract,
    publish=SnapshotPublisher.commitments,
    with_key=with_item_key,
    changes=described_commitment_changes,
    optional=COMMITMENT_AMOUNTS,
)
DATASETS = (BUDGET_LINES, COMMITMENT_ITEMS)


@dataclass(frozen=True)
class Monitor:
    """Monitoring pipeline for one dataset, input directory and output directory.

    With `every_amount`, undeclared commitment fields with the measure prefix are also compared.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    dataset: DatasetConfig
    complete_only: bool = False
    every_amount: bool = False

    def publish(self, runs: list[Run]) -> None:
        """Publish and summarise snapshots for the runs that are still pending."""
        write_unfinished(self.spark, self._path("snapshots"), runs, self._publish)

    def run(self, runs: list[Run], destinations: Sequence[str] = ()) -> None:
        """Publish the runs' snapshots, then compare them and replicate them to `destinations`."""
        watchlist = read_table(self.spark, self.input_dir, "watchlist")

        def make_step(
            table: str, write: Callable[[list[Run]], None], **options
        ) -> Callable[[], None]:
            return partial(write_unfinished, self.spark, table, runs, write, **options)

        self.publish(runs)
        replica_paths = [
            snapshots_path(folder, self.dataset.name) for folder in destinations
        ]
        run_concurrently(
            self.spark,
            make_step(
                self._path("reports"), partial(self._compare, watchlist), and_later=True
            ),
            *[
                make_step(path, partial(self._replicate, path))
                for path in replica_paths
            ],
        )

    def summaries(self) -> DataFrame:
        """Read the summary of every published snapshot, with the `digest` of its known columns."""
        return read_or_empty(
            self.spark, self._path("summaries"), self._summarise([]).schema
        )

    def stored_snapshots(self) -> DataFrame:
        """Return the stored snapshots that the monitor has not superseded.

        A published snapshot supersedes the stored snapshot with the same key. A withdrawn snapshot
        does so only if the stored one is a copy written by `store_snapshots`.
        """
        published_run_ids = list_stored_run_ids(self.spark, self._path("snapshots"))
        stored = StoredTable(self.spark, self.input_dir, self.dataset.name).snapshots()
        external = stored.filter(
            ~(F.col("from_monitor") & F.col("run_id").isin(*published_run_ids))
        )
        return external.join(self.summaries(), [*SNAPSHOT_KEY], "left_anti")

    def snapshots(self) -> DataFrame:
        """Summarise published and non-superseded stored snapshots, flagged by `is_published`."""
        published = (
            self.summaries().drop("digest").withColumn("is_published", F.lit(True))
        )
        stored = self.stored_snapshots().withColumn("is_published", F.lit(False))
        return published.union(stored.select(*published.columns))

    def whole_snapshots(self, run_ids: Sequence[int]) -> DataFrame:
        """Read the published rows of the given runs, merging their schemas.

        Dynamic fields beyond `OPEN_COLUMNS` are in the `attachments` and `further` map columns.
        """
        if existing_ids := list_stored_run_ids(
            self.spark, self._path("snapshots")
        ).intersection(run_ids):
            return read_all_columns(self.spark, self._path("snapshots"), existing_ids)
        return self._published_rows().limit(0)

    def as_stored(self, run_ids: Sequence[int]) -> DataFrame:
        """Return `whole_snapshots` in the stored table's schema, with a null `row_id`."""
        rows = pivot_dynamic_fields(self.whole_snapshots(run_ids))
        rows = rows.withColumnRenamed(
            self.dataset.order_column, self.dataset.stored_order[0]
        )
        return rows.withColumns(
            {
                "row_id": F.lit(None).cast("bigint"),
                "stored_at": F.col("data_hora_extracao"),
            }
        )

    def reports(self) -> DataFrame:
        """Read the change reports of all runs."""
        return read_or_empty(
            self.spark, self._path("reports"), self.dataset.report.schema
        )

    def _path(self, table: str) -> str:
        return f"{self.output_dir}/{self.dataset.name}/{table}"

    def _published_rows(self) -> DataFrame:
        return read_snapshots(self.spark, self.output_dir, self.dataset.name)

    def _stored_rows(self) -> DataFrame:
        """Read the historical snapshots that predate the monitor, if any."""
        return read_table_or_empty(
            self.spark, self.input_dir, STORED_TABLES[self.dataset.name]
        )

    def _summarise(self, runs: list[Run]) -> DataFrame:
        rows = self._published_rows().filter(in_runs(runs))
        return summarize_snapshots(
            rows, self.dataset.optional, digest=content_digest(rows.columns)
        )

    def _publish(self, runs: list[Run]) -> None:
        publisher = SnapshotPublisher(
            self.spark,
            self.input_dir,
            self.output_dir,
            self.complete_only,
            withdraws=True,
            open_columns=OPEN_COLUMNS,
        )
        self.dataset.publish(publisher, runs)
        write_runs(
            self._summarise(runs), self._path("summaries"), [run.run_id for run in runs]
        )

    def _rows_of(self, scan_plan: SnapshotScanPlan) -> DataFrame:
        """Read the stored and published rows in `scan_plan`, normalising row IDs and keys."""
        table = STORED_TABLES[self.dataset.name]
        published = self._published_rows()
        stored = self._stored_rows()
        if self.every_amount:
            published = _with_all_amounts(self.whole_snapshots(scan_plan.run_ids))
            stored = _with_all_amounts(
                read_all_columns_or_empty(self.spark, self.input_dir, table)
            )
        published = scan_plan.read(published, self._path("snapshots"))
        stored = scan_plan.read(stored, table_path(self.input_dir, table))
        in_published_run = F.col("run_id").isin(
            *list_stored_run_ids(self.spark, self._path("snapshots"))
        )
        published_keys = published.select(*SNAPSHOT_KEY).distinct()
        stored = stored.filter(~in_published_run).unionByName(
            join_lookup(
                stored.filter(in_published_run),
                published_keys,
                SNAPSHOT_KEY,
                "left_anti",
            )
        )
        published = published.withColumn("row_id", self.dataset.place())
        return self.dataset.with_key(union_all([stored, published]))

    def _compare(self, watchlist: DataFrame, runs: list[Run]) -> None:
        snapshots = self.snapshots()
        pending_ids = [run.run_id for run in runs]
        all_pairs = pair_consecutive_snapshots(snapshots, self.dataset.optional)
        pending = snapshots.filter(F.col("is_published") & in_runs(runs))
        pairs = stage(all_pairs.join(pending, [*SNAPSHOT_KEY], "left_semi"))
        rows = self._rows_of(
            SnapshotScanPlan.of(get_previous_snapshots(pairs), pending_ids)
        )
        if self.every_amount:
            pairs = stage(
                pair_commitment_snapshots(rows).join(
                    pairs, [*SNAPSHOT_KEY], "left_semi"
                )
            )
        # The filter excludes older runs from the join that looks up changed rows' text columns.
        changes = self.dataset.changes(rows, pairs).filter(in_runs(runs))
        report = format_report(changes, watchlist, self.dataset.report)
        write_runs(report, self._path("reports"), pending_ids)

    def _replicate(self, replica_path: str, runs: list[Run]) -> None:
        ids = [run.run_id for run in runs]
        write_runs(self.whole_snapshots(ids), replica_path, ids)


def _with_all_amounts(rows: DataFrame) -> DataFrame:
    rows = pivot_fields_with_prefix(rows, MEASURE_PREFIX)
    types = dict(rows.dtypes)
    names = filter(str.isidentifier, get_columns_with_prefix(rows, MEASURE_PREFIX))
    amounts = {
        name: parse_numeric_amount(name) for name in names if types[name] == "string"
    }
    return rows.withColumns(amounts)


def run_monitors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    datasets: Sequence[DatasetConfig] = DATASETS,
    destinations: Sequence[str] = (),
    complete_only: bool = False,
    every_amount: bool = False,
) -> tuple[list[Monitor], list[Run]]:
    """Process every run with a response for any of `datasets`; return the monitors and runs."""
    runs = landed_runs(spark, input_dir, *[dataset.endpoint for dataset in datasets])
    make_monitor = partial(Monitor, spark, input_dir, output_dir)
    monitors = [
        make_monitor(
            dataset, complete_only, every_amount and dataset == COMMITMENT_ITEMS
        )
        for dataset in datasets
    ]
    run_concurrently(
        spark, *[partial(monitor.run, runs, destinations) for monitor in monitors]
    )
    return monitors, runs


def budget_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process landed expense responses and report added and modified exclusive lines per run."""
    output_dir = output_dir or create_work_dir(spark, "budget_monitor")
    (monitor,), _ = run_monitors(spark, input_dir, output_dir, [BUDGET_LINES])
    return monitor.reports()


def commitment_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every_amount: bool = False,
) -> DataFrame:
    """Process landed commitment pages and report new items and changed amounts per run.

    Compares the six declared amounts. With `every_amount`, also compares any other field with the
    measure prefix that is present in both snapshots.
    """
    output_dir = output_dir or create_work_dir(spark, "commitment_monitor")
    monitor = Monitor(
        spark, input_dir, output_dir, COMMITMENT_ITEMS, every_amount=every_amount
    )
    monitor.run(landed_runs(spark, input_dir, COMMITMENTS))
    return monitor.reports()


def _register(
    creditors: DataFrame, monitors: list[Monitor], runs: list[Run]
) -> DataFrame:
    """Build the run register, summarising the written output per run, creditor and dataset."""

    def get_row_counts(monitor: Monitor) -> DataFrame:
        change_counts = (
            monitor.reports().filter(in_runs(runs)).groupBy(*SNAPSHOT_KEY).count()
        )
        return (
            monitor.snapshots()
            .join(change_counts, [*SNAPSHOT_KEY], "left")
            .select(
                *SNAPSHOT_KEY,
                F.lit(monitor.dataset.name).alias("dataset"),
                F.when(F.col("is_published"), F.col("row_count")).alias("extract_rows"),
                F.col("count").alias("change_rows"),
            )
        )

    snapshots = union_all(map(get_row_counts, monitors))
    register_keys = creditors.withColumn("run_id", F.explode(run_ids(runs))).withColumn(
        "dataset", F.explode(F.lit([monitor.dataset.name for monitor in monitors]))
    )
    return join_preceding_snapshot(register_keys, snapshots, "dataset").select(
        "run_id",
        "cnpj",
        "dataset",
        or_zero("own.extract_rows").alias("extract_rows"),
        (or_zero("own.extract_rows") > 0).alias("published"),
        F.col("preceding.run_id").alias("previous_run_id"),
        or_zero("own.change_rows").alias("change_rows"),
    )


def monitor_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    destinations: Sequence[str] | None = None,
    complete_only: bool = False,
    every_amount: bool = False,
) -> DataFrame:
    """Extract, publish, replicate and compare budget and commitments for every landed run.

    Snapshots are copied to every folder in `destinations`, by default to a `mirror` folder inside
    `output_dir`. Partial extracts are published too, unless `complete_only` is set. For
    `every_amount`, see `commitment_monitor`.

    Returns the run register, with one row per run, creditor and dataset.
    """
    output_dir = output_dir or create_work_dir(spark, "monitor_run")
    if destinations is None:
        destinations = [f"{output_dir}/mirror"]
    monitors, runs = run_monitors(
        spark,
        input_dir,
        output_dir,
        DATASETS,
        destinations,
        complete_only,
        every_amount,
    )
    creditors = union_all(
        read_table(spark, input_dir, name).select("cnpj")
        for name in ("watchlist", "commitment_pages")
    ).distinct()
    path = f"{output_dir}/run_register"

    def write_register(pending_runs: list[Run]) -> None:
        write_runs(_register(creditors, monitors, pending_runs), path)

    write_unfinished(spark, path, runs, write_register, and_later=True)
    return read_or_empty(spark, path, REGISTER_SCHEMA)
