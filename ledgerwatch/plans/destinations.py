"""Publish each creditor's current workbooks to shared folders and report the changes.

Each destination contains CNPJ/execucao.xlsx and CNPJ/empenhos.xlsx. These files are the job's
state: changes are computed against the version last visible to the creditor. Reports are written
first, the local copy is then replaced atomically, and the files are delivered last. An interruption
therefore leaves either the old files to diff again, or new files whose changes are already saved.
"""

import hashlib
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.money import (
    parse_numeric_amount,
    or_zero,
    plain_amount,
    total,
)
from ledgerwatch.operators.diff import pair_consecutive_snapshots
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import last_row_per_group
from ledgerwatch.operators.shaping import (
    with_columns_evaluated_once,
    union_all,
    drop_map_keys,
)
from ledgerwatch.plans.commitment_changes import EXTRA_AMOUNTS_COLUMN
from ledgerwatch.plans.exports import build_record_sheet
from ledgerwatch.plans.monitor import COMMITMENT_ITEMS, DATASETS, DatasetConfig
from ledgerwatch.plans.reports import format_report
from ledgerwatch.plans.workbooks import SNAPSHOT_FILES
from ledgerwatch.schemas import (
    COMMITMENT_AMOUNTS,
    ITEM_IDENTIFIERS,
    MEASURE_PREFIX,
    SNAPSHOT_KEY,
    WATCHED_AMOUNTS,
    camel_case,
)
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.files import deliver_files, with_file_content, safe_name
from ledgerwatch.sources.responses import read_responses, with_typed_records
from ledgerwatch.sources.runs import (
    Run,
    get_completed_run_ids,
    in_runs,
    landed_runs,
    mark_run_completed,
)
from ledgerwatch.sources.sinks import KeyedTable, read_or_empty, stage, write_runs
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.workbooks import (
    cell_text,
    cells_by_heading,
    read_sheets,
    save_workbooks,
)
from ledgerwatch.sources.workspace import Workspace

_LOCAL_COPY = (
    "cnpj string, run_id bigint, previous_run_id bigint, change_rows bigint, "
    "changed_fields array<string>, content binary"
)
# Very large or small JSON numbers use scientific notation when converted to strings.
_WITH_EXPONENT = r"\A-?\d\.\d+E-?\d+\z"


def _parse_amount(text: Column, is_number: Column | bool = False) -> Column:
    return F.when(
        text.rlike(_WITH_EXPONENT) | is_number, parse_numeric_amount(text)
    ).otherwise(plain_amount(text))


def _parse_cell_amount(cell: Column) -> Column:
    return _parse_amount(cell.value, cell.kind == "number")


def _parse_extra_amounts(fields: Column, parse: Callable[[Column], Column]) -> Column:
    """Return a map of the undeclared `fields` that have the amount prefix and parse as amounts."""
    amount_fields = F.map_filter(
        fields, lambda name, _: name.startswith(MEASURE_PREFIX)
    )
    undeclared = drop_map_keys(amount_fields, [*map(camel_case, COMMITMENT_AMOUNTS)])
    amounts = F.transform_values(undeclared, lambda _, value: parse(value))
    return F.coalesce(
        F.map_filter(amounts, lambda _, value: value.isNotNull()), F.create_map()
    )


def _parse_comparison_columns(dataset: DatasetConfig) -> dict[str, Column]:
    """Return expressions that parse the comparison columns from a baseline row's `cell` map."""
    cell = F.col("cell")
    if dataset == COMMITMENT_ITEMS:
        declared = {
            name: _parse_cell_amount(cell[camel_case(name)])
            for name in COMMITMENT_AMOUNTS
        }
        identifiers = {
            name: cell_text(F.coalesce(cell[camel_case(name)], cell[name]))
            for name in ITEM_IDENTIFIERS
        }
        return {
            **identifiers,
            **declared,
            EXTRA_AMOUNTS_COLUMN: _parse_extra_amounts(cell, _parse_cell_amount),
        }
    amounts = {
        name: _parse_cell_amount(cell[camel_case(name)]) for name in WATCHED_AMOUNTS
    }
    return {"dotacao": cell_text(cell["dotacao"]), **amounts}


class _DestinationFiles:
    """Manage one dataset's workbooks: the local copy in `output_dir` and the destination copies."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        dataset: DatasetConfig,
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._dataset = dataset
        self._folder = f"{output_dir}/{dataset.name}/shared_files"
        self._local = KeyedTable(
            spark, f"{self._folder}/local", ["cnpj"], StructType.fromDDL(_LOCAL_COPY)
        )

    def advance(self, primary_destination: str) -> None:
        """Write change reports and local workbooks for runs after the last one that wrote files."""
        spark = self._spark
        dataset = self._dataset
        last_run_id = self._last_run()
        landed = landed_runs(spark, self._input_dir, dataset.endpoint)
        if not (
            runs := [
                run for run in landed if last_run_id is None or run.run_id > last_run_id
            ]
        ):
            return
        watchlist = read_table(spark, self._input_dir, "watchlist")
        responses = read_responses(spark, self._input_dir, dataset.endpoint).filter(
            in_runs(runs)
        )
        with Workspace(spark) as workspace:
            typed_responses = workspace.stage(
                with_typed_records(responses, dataset.endpoint)
            )
            rows = workspace.stage(dataset.extract(typed_responses, watchlist, runs))
            creditors = rows.select("cnpj").distinct()
            baseline_rows, origins = self._restore(
                creditors, primary_destination, runs[0], workspace
            )
            snapshots = self._compared(rows, baseline_rows, runs[0].run_id - 1)
            pairs = workspace.stage(
                pair_consecutive_snapshots(snapshots, dataset.optional).filter(
                    in_runs(runs)
                )
            )
            changes = format_report(
                dataset.changes(snapshots, pairs), watchlist, dataset.report
            )
            latest_runs = pairs.groupBy("cnpj").agg(
                F.max("run_id").alias("run_id"),
                F.max("previous_run_id").alias("previous_run_id"),
            )
            _, files = run_concurrently(
                spark,
                lambda: write_runs(
                    changes, self._reports_path(), [run.run_id for run in runs]
                ),
                lambda: workspace.stage(
                    self._render(
                        join_lookup(rows, latest_runs, SNAPSHOT_KEY, "left_semi")
                    )
                ),
            )
            self._keep(
                files.join(latest_runs, "cnpj").join(origins, "cnpj", "left"), runs
            )

    def deliver(self, destination: str) -> DataFrame:
        """Deliver pending or missing files to a destination, then read back all of its files."""
        last_run_id = self._last_run()
        local_files = self._local.read()
        expected_files = local_files.withColumns(
            {"path": self._path(), "is_due": self._is_pending(destination)}
        )
        files = stage(deliver_files(expected_files, destination).drop("path", "is_due"))
        if last_run_id is not None:
            mark_run_completed(self._spark, self._deliveries(destination), last_run_id)
        return files

    def describe(self, delivered: DataFrame) -> DataFrame:
        """Add content statistics for each file in each `folder`, parsing identical copies once."""
        files = delivered.withColumn("version", F.unhex(F.sha2("content", 256)))
        cells = (
            read_sheets(
                last_row_per_group(files, ["version"], "folder"),
                "version",
                continued=True,
            )
            .filter("sheet_row > 1")
            .select("version", F.posexplode("cells").alias("place", "cell"))
        )
        cell = F.col("cell")
        file_name = self._dataset.report.snapshot_file
        is_amount_cell = cell.is_leftmost & (cell.heading == SNAPSHOT_FILES[file_name])
        stats = cells.groupBy("version").agg(
            F.count_if(F.col("place") == 0).alias("row_count"),
            F.sort_array(F.collect_set(cell.heading)).alias("filled_headings"),
            total(F.when(is_amount_cell, _parse_cell_amount(cell))).alias(
                "amount_total"
            ),
        )
        return files.join(stage(stats), "version", "left").withColumn(
            "file_name", F.lit(file_name)
        )

    def _reports_path(self) -> str:
        return f"{self._folder}/reports"

    def _deliveries(self, destination: str) -> str:
        return f"{self._folder}/deliveries/{hashlib.sha256(destination.encode()).hexdigest()[:32]}"

    def _last_run(self) -> int | None:
        return (
            self._local.read().agg(F.max("run_id")).first()[0]
            if self._local.exists()
            else None
        )

    def _is_pending(self, destination: str) -> Column:
        """Return a predicate for local files that may not have been delivered to `destination`."""
        delivered_ids = get_completed_run_ids(
            self._spark, self._deliveries(destination)
        )
        return F.col("run_id") > max(delivered_ids) if delivered_ids else F.lit(True)

    def _path(self) -> Column:
        cnpj = F.col("cnpj")
        folder = F.when(cnpj.rlike(r"\A[0-9A-Z]{1,20}\z"), cnpj).otherwise(
            safe_name(cnpj)
        )
        return F.concat_ws("/", folder, F.lit(self._dataset.report.snapshot_file))

    def _restore(
        self, creditors: DataFrame, destination: str, run: Run, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the creditors' baseline sheet rows and the `origin` run of files this job wrote.

        The destination's file takes precedence unless it is missing, unreadable or pending
        replacement by the local copy. Unreadable files are quarantined with their raw bytes
        because they will be overwritten.
        """
        local_files = self._local.read().join(creditors, "cnpj", "left_semi")
        candidates = [
            local_files.selectExpr(
                "cnpj", "false AS is_shared", "run_id AS origin", "content"
            )
        ]
        creditors_to_read = creditors.join(
            local_files.filter(self._is_pending(destination)), "cnpj", "left_anti"
        )
        with suppress(OSError):
            shared_files = with_file_content(
                creditors_to_read.withColumn("path", self._path()), destination
            ).dropna()
            changed_files = shared_files.join(
                local_files, ["cnpj", "content"], "left_anti"
            )
            candidates.append(
                changed_files.selectExpr("cnpj", "true AS is_shared", "content")
            )
        files = workspace.stage(union_all(candidates))
        file_key = ["cnpj", "is_shared"]
        sheets = workspace.stage(
            read_sheets(files, *file_key, "origin", continued=True)
        )
        corrupt_files = files.join(
            sheets.filter("error IS NOT NULL").select(*file_key, "error"), file_key
        )
        write_runs(
            corrupt_files.withColumn("run_id", F.lit(run.run_id)),
            f"{self._folder}/unreadable",
        )
        baseline_files = (
            sheets.filter("sheet_row = 1 AND error IS NULL")
            .groupBy("cnpj")
            .agg(F.max("is_shared"), F.max_by("origin", "is_shared"))
            .toDF(*file_key, "origin")
        )
        rows = join_lookup(
            sheets.filter("sheet_row > 1"), baseline_files, file_key, "left_semi"
        )
        return rows, baseline_files.drop("is_shared")

    def _compared(
        self, rows: DataFrame, baseline_rows: DataFrame, baseline_run_id: int
    ) -> DataFrame:
        """Union the extracted rows with the baseline, treated as snapshots of `baseline_run_id`."""
        comparison_columns = _parse_comparison_columns(self._dataset)
        old_rows = with_columns_evaluated_once(
            baseline_rows, cell=cells_by_heading()
        ).select(
            "cnpj",
            F.lit(baseline_run_id).cast("bigint").alias("run_id"),
            F.col("sheet_row").alias("row_id"),
            *[value.alias(name) for name, value in comparison_columns.items()],
        )
        extra_amounts = _parse_extra_amounts(F.col("further"), _parse_amount)
        new_rows = rows.withColumns(
            {"row_id": self._dataset.place(), EXTRA_AMOUNTS_COLUMN: extra_amounts}
        )
        return self._dataset.with_key(union_all([new_rows, old_rows]))

    def _render(self, rows: DataFrame) -> DataFrame:
        sheet = build_record_sheet(
            rows, self._dataset.endpoint, [self._dataset.order_column, "position"]
        )
        return save_workbooks(rows, ["cnpj"], sheet).select("cnpj", "content")

    def _keep(self, files: DataFrame, runs: list[Run]) -> None:
        """Upsert new files into the local copy, each with a summary of its persisted report."""
        reports = read_or_empty(
            self._spark, self._reports_path(), self._dataset.report.schema
        )
        summaries = (
            reports.filter(in_runs(runs))
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                F.count("*").alias("rows"),
                F.collect_set("campo_alterado").alias("fields"),
            )
        )
        previous_run_id = F.col("previous_run_id")
        updates = files.join(summaries, [*SNAPSHOT_KEY], "left").select(
            *SNAPSHOT_KEY,
            F.when(previous_run_id >= runs[0].run_id, previous_run_id).otherwise(
                F.col("origin")
            ),
            or_zero("rows"),
            F.sort_array(F.coalesce("fields", F.array())),
            "content",
        )
        self._local.replace(updates.toDF(*StructType.fromDDL(_LOCAL_COPY).names))


def destination_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    destinations: Sequence[str] | None = None,
) -> DataFrame:
    """Sync each creditor's current workbooks to every destination and report the changes.

    A run creates or replaces a creditor's file only if it has rows for that creditor. The baseline
    comes from the first destination, falling back to the local copy; without either, all rows are
    new. For commitments, every column with the amount prefix is compared if it is populated in both
    files. Reports are stored by run in `DATASET/shared_files/reports`. Each run is processed once,
    so late-arriving data only shows up with the next run.

    `destinations` defaults to `primary` and `mirror` under `output_dir`. If one fails, delivery to
    the others completes before the error is raised, and it catches up on the next call. Returns
    every file as read back, with the run that wrote it, the run it replaced, and their changes.
    """
    output_dir = output_dir or create_work_dir(spark, "destination_workbooks")
    paths = [path.rstrip("/") for path in destinations or ()]
    paths = paths or [
        f"{output_dir}/destinations/{name}" for name in ("primary", "mirror")
    ]
    paths_by_name = {path.rpartition("/")[2]: path for path in paths}
    paths_by_name = (
        paths_by_name
        if len(paths_by_name) == len(paths)
        else {path: path for path in paths}
    )

    def sync_dataset(dataset: DatasetConfig) -> DataFrame:
        files = _DestinationFiles(spark, input_dir, output_dir, dataset)
        files.advance(paths[0])
        delivered = run_concurrently(
            spark, *[partial(files.deliver, path) for path in paths_by_name.values()]
        )
        return files.describe(
            union_all(
                df.withColumn("folder", F.lit(name))
                for name, df in zip(paths_by_name, delivered)
            )
        )

    results = run_concurrently(
        spark, *[partial(sync_dataset, dataset) for dataset in DATASETS]
    )
    return union_all(results).select(
        "cnpj",
        "folder",
        "file_name",
        "run_id",
        "previous_run_id",
        "row_count",
        "filled_headings",
        "amount_total",
        "change_rows",
        "changed_fields",
        "content",
    )
