"""Daily pipeline: run the monitor, then queue digests for its fresh reports."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import DATE_FORMAT, local_day
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    run_order_window,
    collect_run_ids,
)
from ledgerwatch.plans import outbox
from ledgerwatch.plans.exports import build_record_sheet
from ledgerwatch.plans.monitor import DATASETS, Monitor, run_monitors
from ledgerwatch.plans.workbooks import SNAPSHOT_FILES
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources.runs import Run, run_start_time, write_unfinished
from ledgerwatch.sources.sinks import read_or_empty, write_runs
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.workbooks import file_path, save_workbooks
from ledgerwatch.sources.workspace import Workspace

QUEUED_MESSAGE_SCHEMA = (
    "run_id bigint, row_id bigint, cnpj string, email string, report_date string, "
    "budget_run_id bigint, budget_rows bigint, commitment_run_id bigint, commitment_rows bigint"
)
ATTACHMENT_SCHEMA = (
    "run_id bigint, cnpj string, file_name string, snapshot_run_id bigint, row_count bigint, "
    "filled_headings array<string>, amount_total decimal(38,2), content binary"
)

_REPORT_RUN_KEY = ["cnpj", "report", "report_run_id"]


def _find_fresh_reports(
    report_rows: DataFrame, published: DataFrame, runs: list[Run], due: list[Run]
) -> DataFrame:
    """Return the latest reports as of each pending run, if generated on that run's local date.

    Each row has its `report_run_id` and the latest `published` `snapshot_run_id` as of that run.
    """
    pending_dates = {run.day for run in due}
    run_ids_by_date = [
        (day, [run.run_id for run in due if run.day == day]) for day in pending_dates
    ]
    report_date = local_day(run_start_time(runs))
    same_day_run_ids = F.create_map(*map(F.lit, chain(*run_ids_by_date)))[
        report_date
    ].cast("array<bigint>")
    reports = report_rows.groupBy(*SNAPSHOT_KEY, "report").agg(
        F.count("*").alias("row_count"),
        F.col("run_id").alias("report_run_id"),
        F.date_format(report_date, DATE_FORMAT).alias("report_date"),
    )
    return (
        reports.withColumn(
            "replaced_by", F.lead("run_id").over(run_order_window("report"))
        )
        .withColumn("run_id", F.explode(same_day_run_ids))
        .filter(
            "run_id >= report_run_id AND (replaced_by IS NULL OR run_id < replaced_by)"
        )
        .join(
            published.withColumnRenamed("run_id", "snapshot_run_id"), ["cnpj", "report"]
        )
        .filter("snapshot_run_id <= run_id")
        .groupBy(*reports.columns)
        .agg(F.max("snapshot_run_id").alias("snapshot_run_id"))
    )


def _write_attachments(monitor: Monitor, reports: DataFrame, folder: str) -> DataFrame:
    """Write a dataset's snapshots for `reports` as one workbook per digest; return the files."""
    dataset = monitor.dataset
    folder = f"{folder}/{dataset.name}"
    reports = reports.filter(F.col("report") == dataset.name)
    snapshots = monitor.whole_snapshots(collect_run_ids(reports, "snapshot_run_id"))
    sort_columns = [dataset.order_column, "position"]
    amount_column = SNAPSHOT_FILES[dataset.report.snapshot_file]
    sheet = build_record_sheet(
        snapshots, dataset.endpoint, sort_columns, amount_total=amount_column
    )
    rows = join_lookup(
        snapshots.withColumnRenamed("run_id", "snapshot_run_id"),
        reports.select(*SNAPSHOT_KEY, "snapshot_run_id"),
        ["cnpj", "snapshot_run_id"],
    )
    return save_workbooks(
        rows, [*SNAPSHOT_KEY, "snapshot_run_id"], sheet, folder
    ).withColumns(
        {
            "report": F.lit(dataset.name),
            "path": file_path(folder),
            "file_name": F.lit(dataset.report.snapshot_file),
        }
    )


def _attachment_paths() -> Column:
    paths = [outbox.agg_for_report(dataset.name, "path") for dataset in DATASETS]
    return F.array_compact(F.array(*paths)).alias("attachment_paths")


def _queue_digests(
    recipients: DataFrame,
    monitors: list[Monitor],
    folder: str,
    runs: list[Run],
    due: list[Run],
) -> None:
    """Write the pending runs' outbox, messages last so their contents and attachments exist."""
    spark = recipients.sparkSession
    pending_ids = [run.run_id for run in due]
    pending_dates = {run.day for run in due}
    is_in_scope = F.col("run_id") >= min(
        run.run_id for run in runs if run.day in pending_dates
    )
    report_rows = union_all(
        monitor.reports()
        .withColumnRenamed(monitor.dataset.report.key, "dotacao")
        .withColumn("report", F.lit(monitor.dataset.name))
        for monitor in monitors
    ).filter(is_in_scope)
    published = union_all(
        monitor.summaries().select(
            *SNAPSHOT_KEY, F.lit(monitor.dataset.name).alias("report")
        )
        for monitor in monitors
    ).filter(is_in_scope)
    creditors_with_email = (
        recipients.filter(outbox.has_email_address()).select("cnpj").distinct()
    )

    def write_contents() -> None:
        sort_columns = ["tipo_mudanca", "dotacao", "cod_empenho", "campo_alterado"]
        lines = report_rows.withColumnRenamed("run_id", "report_run_id")
        lines = number_rows(
            lines, _REPORT_RUN_KEY, sort_columns, "line_no", stage=workspace.stage
        )
        blocks = outbox.render_blocks(
            join_lookup(lines, fresh_reports, _REPORT_RUN_KEY), SNAPSHOT_KEY, "line_no"
        )
        write_runs(blocks, f"{folder}/contents", pending_ids)

    def write_attachments() -> DataFrame:
        files = union_all(
            _write_attachments(monitor, fresh_reports, f"{folder}/files")
            for monitor in monitors
        )
        write_runs(files, f"{folder}/attachments", pending_ids)
        return read_or_empty(spark, f"{folder}/attachments", files.schema)

    with Workspace(spark) as workspace:
        fresh_reports = _find_fresh_reports(report_rows, published, runs, due).join(
            creditors_with_email, "cnpj", "left_semi"
        )
        fresh_reports = workspace.stage(fresh_reports)
        _, files = run_concurrently(spark, write_contents, write_attachments)
        paths = files.filter(F.col("run_id").isin(pending_ids)).select(
            *SNAPSHOT_KEY, "report", "path"
        )
        messages = outbox.address(
            recipients,
            fresh_reports.join(paths, [*SNAPSHOT_KEY, "report"]),
            SNAPSHOT_KEY,
            outbox.agg_for_report("budget", "report_run_id").alias("budget_run_id"),
            outbox.agg_for_report("commitments", "report_run_id").alias(
                "commitment_run_id"
            ),
            _attachment_paths(),
        )
        write_runs(messages, f"{folder}/messages", pending_ids)


def daily_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    destinations: Sequence[str] = (),
    complete_only: bool = False,
    every_amount: bool = False,
) -> DataFrame:
    """Run the daily pipeline: monitor every landed run, then queue its digests in the outbox.

    A creditor's latest report stays fresh for the entire local day of its run, so a morning report
    is queued again after an evening run with no changes. A message's `attachment_paths` point to
    workbooks of the creditor's full snapshots, which later runs do not modify.

    Late-arriving responses overwrite the messages of their run and of later runs rather than
    appending to them. Senders can deduplicate on `run_id` and `row_id` to avoid resending.
    """
    output_dir = output_dir or create_work_dir(spark, "daily_cycle")
    folder = f"{output_dir}/outbox"
    recipients = read_table(spark, input_dir, "recipients")
    monitors, runs = run_monitors(
        spark,
        input_dir,
        output_dir,
        DATASETS,
        destinations,
        complete_only,
        every_amount,
    )
    queue_digests = partial(_queue_digests, recipients, monitors, folder, runs)
    write_unfinished(spark, folder, runs, queue_digests, and_later=True)
    return read_or_empty(spark, f"{folder}/messages", QUEUED_MESSAGE_SCHEMA)


def digest_attachments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    destinations: Sequence[str] = (),
    complete_only: bool = False,
    every_amount: bool = False,
) -> DataFrame:
    """Run the daily cycle and return every attached workbook with its recipient IDs."""
    output_dir = output_dir or create_work_dir(spark, "digest_attachments")
    messages = daily_cycle(
        spark, input_dir, output_dir, destinations, complete_only, every_amount
    )
    recipient_ids = F.sort_array(F.collect_list("row_id")).alias("recipient_ids")
    files = read_or_empty(spark, f"{output_dir}/outbox/attachments", ATTACHMENT_SCHEMA)
    return files.join(
        messages.groupBy(*SNAPSHOT_KEY).agg(recipient_ids), [*SNAPSHOT_KEY]
    ).select(*files.columns[:3], "recipient_ids", *files.columns[3:])
