"""Render email digests and address them to recipients.

An outbox consists of two tables. `messages` has one row per recipient. `contents` holds each
digest's rendered report rows in numbered parts, stored once regardless of the recipient count. This
way, no task holds a whole report until `with_html_bodies` assembles a message.
"""

from collections.abc import Sequence
from html import escape

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, make_struct
from ledgerwatch.functions.money import or_zero
from ledgerwatch.functions.text import escape_html, trimmed
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.plans.reports import REPORTS, ReportSpec, value_by_report
from ledgerwatch.session import get_shuffle_partitions

BLOCK_ROWS = 1_024

# Spark's maximum row size, minus headroom for the row's other columns.
MAX_CELL_BYTES = 2**31 - 2**20
_BODY_BYTES_PER_TASK = 64 << 20

# Defaults for a missing recipient name or gender, and the salutations.
DEFAULT_NAME = "Destinatário"
DEFAULT_GENDER = "M"
FEMININE_GREETING = "Prezada"
OTHER_GREETING = "Prezado"

SUBJECT = "Mudanças no orçamento acompanhado - "

_STYLE = (
    "body{font-family:sans-serif}table{border-collapse:collapse}"
    "th,td{border:1px solid #bbb;padding:4px 8px;text-align:left}"
)
_BEFORE_GREETING = (
    f'<html><head><meta charset="utf-8"/><style>{_STYLE}</style></head><body><p>'
)
_BEFORE_TABLES = (
    ",</p><p>Estas são as mudanças de hoje. A posição completa vai em anexo.</p>"
)
_AFTER_TABLES = "<p>Mensagem gerada automaticamente.</p></body></html>"


def has_email_address() -> Column:
    """Check that a recipient's `email` contains '@'. No other validation is performed."""
    return F.col("email").contains("@")


def clean_recipient_columns() -> dict[str, Column]:
    """Return cleaned `email`, `nome` and `genero` columns, defaulting null names and genders."""
    return {
        "email": trimmed("email"),
        "nome": F.coalesce(trimmed("nome"), F.lit(DEFAULT_NAME)),
        "genero": F.coalesce(F.upper(trimmed("genero")), F.lit(DEFAULT_GENDER)),
    }


def get_valid_recipients(recipients: DataFrame) -> DataFrame:
    """Filter to recipients with an email address, clean their fields and add a `greeting`."""
    salutation = F.when(F.col("genero") == "F", FEMININE_GREETING).otherwise(
        OTHER_GREETING
    )
    return (
        recipients.filter(has_email_address())
        .withColumns(clean_recipient_columns())
        .withColumn("greeting", F.concat_ws(" ", salutation, "nome"))
    )


def agg_for_report(dataset: str, value: ColumnOrName) -> Column:
    """Aggregate a group to the `value` of its row for the `dataset` report, or null if absent."""
    return F.max_by(value, F.when(F.col("report") == dataset, True))


def _render_table_header(report: ReportSpec) -> Column:
    headings = "".join(
        f"<th>{escape(heading)}</th>" for heading in report.digest_headings.values()
    )
    return F.lit(
        f"<h3>{escape(report.title)}</h3><table><thead><tr>{headings}</tr></thead><tbody>"
    )


def _render_table_row(report: ReportSpec) -> Column:
    cells = F.concat_ws("</td><td>", *map(escape_html, report.digest_headings))
    return F.concat(F.lit("<tr><td>"), cells, F.lit("</td></tr>"))


def render_blocks(
    rows: DataFrame, digest: Sequence[str], order: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Render the outbox `contents`: table rows in `html` per `digest` key, `report` and `part`.

    `order` names an integer column unique within a report. Each part spans `block_rows` values.
    """
    sorted_rows = F.sort_array(
        F.collect_list(
            make_struct(order=order, html=value_by_report(_render_table_row))
        )
    )
    part = F.expr(f"{order} div {block_rows} AS part")
    html = F.array_join(sorted_rows["html"], "\n").alias("html")
    return rows.groupBy(*digest, "report", part).agg(html)


def _validate_block_sizes(blocks: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Add a check that raises if the combined HTML for a `cell` key exceeds `MAX_CELL_BYTES`."""
    within_limit = (
        F.sum(F.octet_length("html") + 1).over(Window.partitionBy(*cell))
        <= MAX_CELL_BYTES
    )
    error = F.raise_error(
        F.format_string("the reports of %s are too long for one text", "cnpj")
    )
    return blocks.withColumn(
        "html", F.when(within_limit, F.col("html")).otherwise(error)
    )


def _table(report: ReportSpec) -> Column:
    """Aggregate a group's blocks for `report` into a titled HTML table, or null if it has none."""
    report_block = F.when(F.col("report") == report.dataset, F.struct("part", "html"))
    rows_html = F.array_join(F.sort_array(F.collect_list(report_block))["html"], "\n")
    table = F.concat(_render_table_header(report), rows_html, F.lit("</tbody></table>"))
    return F.when(F.count(report_block) > 0, table)


def concat_blocks(blocks: DataFrame, digest: Sequence[str]) -> DataFrame:
    """Concatenate blocks into one titled table in `html` per `digest` key and `report`."""
    group_keys = [*digest, "report"]
    html = F.coalesce(*map(_table, REPORTS)).alias("html")
    return _validate_block_sizes(blocks, group_keys).groupBy(*group_keys).agg(html)


def address(
    recipients: DataFrame,
    report_summaries: DataFrame,
    digest: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Build the outbox `messages`: one row per digest and valid recipient of its creditor.

    `report_summaries` has one row per `digest` key and `report`, with its `row_count` and
    `report_date`. `extra_aggs` are additional aggregates over a digest's reports.
    """
    files = [
        agg_for_report(report.dataset, F.lit(report.snapshot_file))
        for report in REPORTS
    ]
    digests = report_summaries.groupBy(*digest, "report_date").agg(
        F.concat(F.lit(SUBJECT), "report_date").alias("subject"),
        F.array_compact(F.array(*files)).alias("attachments"),
        or_zero(agg_for_report("budget", "row_count")).alias("budget_rows"),
        or_zero(agg_for_report("commitments", "row_count")).alias("commitment_rows"),
        *extra_aggs,
    )
    valid_recipients = get_valid_recipients(recipients).select(
        "row_id", "cnpj", "email", "greeting"
    )
    return join_lookup(valid_recipients, digests, ["cnpj"])


def with_html_bodies(
    messages: DataFrame, contents: DataFrame, digest: Sequence[str]
) -> DataFrame:
    """Add the HTML `body` to each message, returning one row per message.

    The join's output scales with recipient count times report size and is far larger than its
    input, so adaptive query execution would not split it. The join is salted instead: large digests
    are replicated and their recipients are hashed across the replicas. The replica count is capped
    at the square root of the recipient count, which balances replication cost against join cost.
    """
    tables = F.concat_ws("\n", *map(_table, REPORTS)).alias("tables")
    recipient_counts = messages.groupBy(*digest).count()
    required_tasks = F.col("count") * F.col("size") / _BODY_BYTES_PER_TASK
    replica_counts = (
        contents.groupBy(*digest)
        .agg(F.sum(F.octet_length("html")).alias("size"))
        .join(recipient_counts, [*digest])
        .select(
            *digest, F.ceil(F.least(required_tasks, F.sqrt("count"))).alias("copies")
        )
    )
    salted_keys = [*digest, "share"]
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    replicated_contents = (
        _validate_block_sizes(contents, digest)
        .groupBy(*digest)
        .agg(tables)
        .join(replica_counts, [*digest])
        .select(
            *digest, "tables", F.explode(F.sequence(F.lit(1), "copies")).alias("share")
        )
        .repartition(num_partitions, *salted_keys)
    )
    salted_messages = (
        join_lookup(messages, replica_counts, digest)
        .withColumn("share", F.pmod(F.xxhash64("row_id"), F.col("copies")) + 1)
        .repartition(num_partitions, *salted_keys)
    )
    body = F.concat(
        F.lit(_BEFORE_GREETING),
        escape_html("greeting"),
        F.lit(_BEFORE_TABLES),
        "tables",
        F.lit(_AFTER_TABLES),
    )
    return (
        salted_messages.join(replicated_contents, salted_keys)
        .withColumn("body", body)
        .drop("tables", "copies", "share")
    )
