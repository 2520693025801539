"""Build one personalised message per recipient from today's change reports, without sending it."""

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch import defaults
from ledgerwatch.functions.dates import format_date, to_local_date, report_day
from ledgerwatch.functions.money import display_brl, format_brl, parse_brl, total
from ledgerwatch.functions.text import or_empty
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.plans import outbox
from ledgerwatch.plans.budget_changes import latest_budget_report
from ledgerwatch.plans.commitment_changes import latest_commitment_report
from ledgerwatch.plans.reports import REPORTS, ReportSpec, value_by_report
from ledgerwatch.schemas import TABLE_SCHEMAS
from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources import folders
from ledgerwatch.sources.sinks import rewrite_table, write_table
from ledgerwatch.sources.tables import (
    get_max_row_id,
    read_table,
    read_all_columns_or_empty,
    table_path,
)
from ledgerwatch.sources.workspace import Workspace

REPORT_KEY = ("cnpj", "report")
PENDING_REPORT_TABLES = {
    "budget": "budget_report_rows",
    "commitments": "commitment_report_rows",
}
_LATEST_REPORT_BUILDERS = {
    "budget": latest_budget_report,
    "commitments": latest_commitment_report,
}

# Suffixes for the name of a skipped report, with and without a date.
DATED_TEXT = " com data "
UNDATED_TEXT = " sem data válida"

_MONEY_COLUMNS = ("valor_anterior", "valor_atualizado")
_VIEW_COLUMNS = (
    "sigla_orgao",
    "processo",
    "dotacao",
    "campo_alterado",
    *_MONEY_COLUMNS,
    "detalhes",
)


def _read_pending_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both report types. Blank cells become ''; columns missing from a type are null."""

    def read_report(report: str) -> DataFrame:
        rows = read_table(spark, input_dir, PENDING_REPORT_TABLES[report])
        filled_columns = {
            name: or_empty(name) for name in _VIEW_COLUMNS if name in rows.columns
        }
        return rows.withColumns({"report": F.lit(report), **filled_columns})

    return union_all(map(read_report, PENDING_REPORT_TABLES))


def _compute_report_statuses(rows: DataFrame, today: date) -> DataFrame:
    """Return one status row per report, taking the report date from its first row only."""
    report_date = F.col("report_date")
    status = (
        F.when(report_date.isNull(), "undated")
        .when(report_date == format_date(today), "fresh")
        .otherwise("stale")
    )
    return (
        rows.groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            report_day(F.min_by("data_hora_extracao", "row_id")).alias("report_date"),
        )
        .withColumn("status", status)
    )


def _is_fresh() -> Column:
    return F.col("status") == "fresh"


def _format_fresh_rows(rows: DataFrame, fresh_reports: DataFrame) -> DataFrame:
    """Return the rows of `fresh_reports` with consistent currency formatting."""
    formatted_amounts = {name: display_brl(name) for name in _MONEY_COLUMNS}
    return join_lookup(rows, fresh_reports, REPORT_KEY).withColumns(formatted_amounts)


def clean_recipients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid recipients with defaults applied and a greeting for each."""
    return outbox.get_valid_recipients(read_table(spark, input_dir, "recipients"))


def report_status(
    spark: SparkSession, input_dir: str, today: date = defaults.DIGEST_DATE
) -> DataFrame:
    """Classify each pending report as fresh, stale or undated, and select its attachment."""
    attachment = F.when(
        _is_fresh(), value_by_report(lambda report: F.lit(report.snapshot_file))
    )
    return _compute_report_statuses(
        _read_pending_reports(spark, input_dir), today
    ).withColumn("attachment", attachment)


def digest_gate(
    spark: SparkSession, input_dir: str, today: date = defaults.DIGEST_DATE
) -> DataFrame:
    """Return whether each creditor gets a digest today, with the reason if it is skipped."""
    display_name = value_by_report(lambda report: F.lit(report.display_name))
    date_suffix = F.coalesce(
        F.concat(F.lit(DATED_TEXT), "report_date"), F.lit(UNDATED_TEXT)
    )
    skip_reason = F.when(~_is_fresh(), F.concat(display_name, date_suffix))
    reports = (
        _compute_report_statuses(_read_pending_reports(spark, input_dir), today)
        .groupBy("cnpj")
        .agg(
            F.count_if(_is_fresh()).cast("int").alias("fresh_reports"),
            F.concat_ws(
                "; ",
                *[
                    F.max(F.when(F.col("report") == r.dataset, skip_reason))
                    for r in REPORTS
                ],
            ).alias("ignored"),
        )
    )
    recipients = (
        read_table(spark, input_dir, "recipients")
        .groupBy("cnpj")
        .agg(F.count_if(outbox.has_email_address()).alias("valid_recipients"))
    )
    decision = (
        F.when(F.col("valid_recipients") == 0, "no_recipients")
        .when(F.col("fresh_reports") == 0, "nothing_fresh")
        .otherwise("send")
    )
    return (
        recipients.join(reports, "cnpj", "full")
        .fillna({"valid_recipients": 0, "fresh_reports": 0, "ignored": ""})
        .select(
            "cnpj",
            "valid_recipients",
            "fresh_reports",
            decision.alias("decision"),
            "ignored",
        )
    )


def digest_view(
    spark: SparkSession, input_dir: str, today: date = defaults.DIGEST_DATE
) -> DataFrame:
    """Return the display columns of today's reports with consistent currency formatting."""
    rows = _read_pending_reports(spark, input_dir)
    fresh_rows = _format_fresh_rows(
        rows, _compute_report_statuses(rows, today).filter(_is_fresh())
    )
    view = number_rows(fresh_rows, REPORT_KEY, ["row_id"], "line_no")
    return view.select("report", "row_id", "cnpj", "line_no", *_VIEW_COLUMNS)


def digest_sections(
    spark: SparkSession,
    input_dir: str,
    today: date = defaults.DIGEST_DATE,
    block_rows: int = outbox.BLOCK_ROWS,
) -> DataFrame:
    """Render each fresh report as an HTML table with a title."""
    rows = _read_pending_reports(spark, input_dir)
    section_no = F.row_number().over(Window.partitionBy("cnpj").orderBy("report"))
    fresh_reports = (
        _compute_report_statuses(rows, today)
        .filter(_is_fresh())
        .withColumn("section_no", section_no)
    )
    group_columns = ["cnpj", "section_no", "row_count"]
    blocks = outbox.render_blocks(
        _format_fresh_rows(rows, fresh_reports), group_columns, "row_id", block_rows
    )
    return outbox.concat_blocks(blocks, group_columns).select(
        *REPORT_KEY,
        "section_no",
        value_by_report(lambda report: F.lit(report.title)).alias("title"),
        value_by_report(lambda report: F.lit([*report.digest_headings.values()])).alias(
            "headings"
        ),
        "row_count",
        "html",
    )


def digest_outbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = defaults.DIGEST_TIMESTAMP,
    block_rows: int = outbox.BLOCK_ROWS,
    report_dir: str | None = None,
) -> DataFrame:
    """Queue one message per valid recipient of each creditor with a report from `clock`'s date.

    Each `clock` timestamp has its own outbox, which is overwritten on rerun. Skipped stale and
    undated reports are listed alongside it. Reports are read from `report_dir`, or `input_dir`
    if it is not set.
    """
    output_dir = output_dir or create_work_dir(spark, "digest_outbox")
    today = to_local_date(clock)
    folder = f"{output_dir}/digests/{clock.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}"
    rows = _read_pending_reports(spark, report_dir or input_dir)
    statuses = _compute_report_statuses(rows, today)
    fresh_reports = statuses.filter(_is_fresh())
    messages = outbox.address(
        read_table(spark, input_dir, "recipients"), fresh_reports, ["cnpj"]
    )
    contents = outbox.render_blocks(
        _format_fresh_rows(rows, fresh_reports), ["cnpj"], "row_id", block_rows
    )
    messages, contents, _ = run_concurrently(
        spark,
        lambda: write_table(messages, f"{folder}/messages"),
        lambda: write_table(contents, f"{folder}/contents"),
        lambda: write_table(statuses.filter(~_is_fresh()), f"{folder}/ignored_reports"),
    )
    return outbox.with_html_bodies(messages, contents, ["cnpj"]).select(
        "row_id",
        "cnpj",
        "email",
        "greeting",
        "report_date",
        "subject",
        "attachments",
        "budget_rows",
        "commitment_rows",
        "body",
    )


def _upsert_pending_reports(
    spark: SparkSession, input_dir: str, folder: str, report: ReportSpec
) -> None:
    """Upsert the latest report of each creditor with changes into the pending report table."""
    table = PENDING_REPORT_TABLES[report.dataset]

    def merge_reports() -> DataFrame:
        updates = workspace.stage(
            _LATEST_REPORT_BUILDERS[report.dataset](spark, input_dir)
        )
        pending = read_all_columns_or_empty(spark, input_dir, table)
        if folders.exists(spark, table_path(folder, table)):
            existing = read_all_columns_or_empty(spark, folder, table)
            input_only = join_lookup(
                pending, existing.select("cnpj").distinct(), ["cnpj"], "left_anti"
            )
            input_only = number_rows(
                input_only, [], ["row_id"], "row_id", stage=workspace.stage
            )
            input_only = input_only.withColumn(
                "row_id", F.col("row_id") + get_max_row_id(existing)
            )
            pending = union_all([existing, input_only])
        unchanged = join_lookup(
            pending, updates.select("cnpj").distinct(), ["cnpj"], "left_anti"
        )
        numbered_updates = (
            number_rows(
                updates,
                [],
                ["cnpj", *report.row_order],
                "row_id",
                stage=workspace.stage,
            )
            .withColumn("row_id", F.col("row_id") + get_max_row_id(unchanged))
            .withColumnRenamed(report.key, "dotacao")
        )
        return union_all(
            [
                numbered_updates.select(StructType.fromDDL(TABLE_SCHEMAS[table]).names),
                unchanged,
            ]
        )

    with Workspace(spark) as workspace:
        rewrite_table(spark, table_path(folder, table), merge_reports)


def reports_to_digest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = defaults.REPORTING_TIMESTAMP,
) -> DataFrame:
    """Upsert the latest changes into the pending reports, then queue a digest of the result.

    Both report tables are written to `output_dir/tables`, which may be `input_dir`. A creditor
    without changes keeps its previous report, so a report never mixes old and new rows. The
    previous report comes from an earlier call's output, falling back to `input_dir`.
    """
    output_dir = output_dir or create_work_dir(spark, "reports_to_digest")
    folder = f"{output_dir}/tables"
    tasks = [
        partial(_upsert_pending_reports, spark, input_dir, folder, report)
        for report in REPORTS
    ]
    run_concurrently(spark, *tasks)
    return digest_outbox(spark, input_dir, output_dir, clock, report_dir=folder)


def report_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the pending reports' amounts and sum increases and decreases per creditor and field."""
    change = F.col("change")
    return (
        _read_pending_reports(spark, input_dir)
        .withColumn(
            "change", parse_brl("valor_atualizado") - parse_brl("valor_anterior")
        )
        .groupBy("report", "cnpj", "campo_alterado")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(change.isNull()).alias("unreadable"),
            total(F.when(change > 0, change)).alias("rises"),
            total(F.when(change < 0, change)).alias("falls"),
        )
        .withColumn("net_text", format_brl(F.col("rises") + F.col("falls")))
    )
