"""Tests that rendered digests parse back to their source rows."""

from collections import Counter, defaultdict
from datetime import datetime, timezone
from xml.etree import ElementTree

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgerwatch.plans import digest, digest_sql, outbox
from ledgerwatch.schemas import TABLE_SCHEMAS
from ledgerwatch.sources.tables import read_table
from tests.helpers import collect_dicts, rows, run_sql
from tests.tables import BASE_TIMESTAMP, add_tables

CELL_COLUMNS = {
    "budget": "sigla_orgao dotacao campo_alterado valor_anterior valor_atualizado detalhes",
    "commitments": "sigla_orgao processo dotacao campo_alterado valor_anterior valor_atualizado",
}
DATASET_BY_TITLE = {
    "Mudanças na Execução Orçamentária": "budget",
    "Mudanças nos Empenhos": "commitments",
}
AMOUNT_HEADINGS = ["Dotação", "Campo Alterado", "Valor Anterior", "Valor Atualizado"]
HEADINGS = {
    "budget": ["Sigla Órgão", *AMOUNT_HEADINGS, "Detalhes"],
    "commitments": ["Sigla Órgão", "Processo SEI", *AMOUNT_HEADINGS],
}


def _expected_tables(tables_dir) -> dict[str, dict[str, list]]:
    """Return the expected cell values of each creditor's fresh reports, budget first."""
    tables = defaultdict(dict)
    view_rows = run_sql(tables_dir, digest_sql.DIGEST_VIEW_SQL)
    for row in sorted(view_rows, key=lambda row: (row["report"], row["row_id"])):
        cells = [row[name] for name in CELL_COLUMNS[row["report"]].split()]
        tables[row["cnpj"]].setdefault(row["report"], []).append(cells)
    return dict(tables)


def _parse_html_tables(html: str) -> dict[str, list]:
    page = ElementTree.fromstring(f"<page>{html}</page>")
    tables = {}
    for title, table in zip(page.iter("h3"), page.iter("table"), strict=True):
        headings, *data_rows = [
            [cell.text or "" for cell in row] for row in table.iter("tr")
        ]
        assert headings == HEADINGS[DATASET_BY_TITLE[title.text]]
        tables[DATASET_BY_TITLE[title.text]] = data_rows
    return tables


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sections_contain_all_rows_in_order(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = _expected_tables(tables_dir)
    sections = collect_dicts(digest.digest_sections(spark, tables_dir, block_rows=3))
    assert len(sections) == sum(map(len, expected.values()))
    for section in sections:
        reports = expected[section["cnpj"]]
        report = section["report"]
        assert _parse_html_tables(section["html"]) == {report: reports[report]}
        assert section["section_no"] == [*reports].index(report) + 1
        assert section["row_count"] == len(reports[report])
        assert (DATASET_BY_TITLE[section["title"]], section["headings"]) == (
            report,
            HEADINGS[report],
        )


def test_report_exceeding_max_cell_bytes_raises(spark, input_dir, monkeypatch):
    add_tables(input_dir, budget_report_rows=[{"detalhes": "x" * 1200}] * 4)
    monkeypatch.setattr(outbox, "MAX_CELL_BYTES", 4000)
    with pytest.raises(SparkRuntimeException, match="too long for one text"):
        digest.digest_sections(spark, input_dir, block_rows=1).collect()


def test_single_creditor_messages_are_distributed_across_partitions(
    spark, input_dir, monkeypatch
):
    add_tables(
        input_dir, budget_report_rows=[{}] * 9, recipients=[{"email": "a@x.test"}] * 900
    )
    monkeypatch.setattr(outbox, "_BODY_BYTES_PER_TASK", 1000)
    messages_df = digest.digest_outbox(spark, input_dir).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = Counter(message["task"] for message in collect_dicts(messages_df))
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) < 450


def test_each_valid_recipient_gets_one_message_after_rerun(
    spark, awkward_dir, output_dir
):
    expected = _expected_tables(awkward_dir)
    recipients = {
        recipient["row_id"]: recipient
        for recipient in run_sql(awkward_dir, digest_sql.CLEAN_RECIPIENTS_SQL)
        if recipient["cnpj"] in expected
    }
    digest.digest_outbox(spark, awkward_dir, output_dir)
    messages = collect_dicts(
        digest.digest_outbox(spark, awkward_dir, output_dir, block_rows=2)
    )

    assert sorted(message["row_id"] for message in messages) == sorted(recipients) != []
    attachment_names = {"budget": "execucao.xlsx", "commitments": "empenhos.xlsx"}
    for message in messages:
        recipient, reports = recipients[message["row_id"]], expected[message["cnpj"]]
        assert [*_parse_html_tables(message["body"]).items()] == [*reports.items()]
        assert (
            ElementTree.fromstring(message["body"]).findtext("body/p")
            == recipient["greeting"] + ","
        )
        assert (message["email"], message["greeting"]) == (
            recipient["email"],
            recipient["greeting"],
        )
        assert (
            message["subject"].endswith("05/03/2025")
            and message["report_date"] == "05/03/2025"
        )
        assert message["attachments"] == [
            attachment_names[report] for report in reports
        ]
        assert message["budget_rows"] == len(reports.get("budget", []))
        assert message["commitment_rows"] == len(reports.get("commitments", []))

    ignored_df = spark.read.parquet(
        f"{output_dir}/digests/20250306T013000Z/ignored_reports"
    )
    assert rows(ignored_df, "cnpj", "report") == sorted(
        (report["cnpj"], report["report"])
        for report in run_sql(awkward_dir, digest_sql.REPORT_STATUS_SQL)
        if report["status"] != "fresh"
    )


def test_outbox_is_empty_after_local_midnight(spark, awkward_dir):
    local_midnight = datetime(2025, 3, 6, 3, 0, tzinfo=timezone.utc)
    assert digest.digest_outbox(spark, awkward_dir, clock=local_midnight).isEmpty()


def test_run_without_changes_keeps_daily_report_in_separate_output_dir(
    spark, input_dir, output_dir
):
    budget_row = {"dotacao": "a", "val_disponivel": 1}
    add_tables(
        input_dir, recipients=[{"cnpj": cnpj, "email": "a@x.test"} for cnpj in "AB"]
    )
    for run_id, pending_rows in ((1, []), (2, [{"cnpj": "B"}])):
        add_tables(
            input_dir,
            stored_budget=[{"run_id": run_id, **budget_row}],
            budget_report_rows=pending_rows,
        )
        messages_df = digest.reports_to_digest(
            spark, input_dir, output_dir, BASE_TIMESTAMP
        )
    assert rows(messages_df, "cnpj", "budget_rows") == [("A", 1), ("B", 1)]


def test_latest_changes_replace_pending_reports_and_reach_outbox(spark, output_dir):
    stale_row = {"data_hora_extracao": "04/03/2025 08:00:00", "dotacao": "old"}
    tables_dir = add_tables(
        f"{output_dir}/tables",
        stored_budget=[
            *[{"cnpj": cnpj, "dotacao": "a", "val_disponivel": 1} for cnpj in "AB"],
            {"run_id": 2, "dotacao": "a", "val_disponivel": 2},
            {"run_id": 2, "dotacao": "z"},
            {"run_id": 2, "cnpj": "B", "dotacao": "a", "val_disponivel": 1},
        ],
        stored_commitments=[{"cnpj": "C", "cod_empenho": "7", "dotacao_completa": "d"}],
        budget_report_rows=[
            stale_row,
            stale_row,
            stale_row,
            {"cnpj": "B", **stale_row},
            {"cnpj": "D", "dotacao": "today"},
        ],
        recipients=[{"cnpj": cnpj, "email": "a@x.test"} for cnpj in "ABCD"],
    )
    for _ in range(2):
        messages_df = digest.reports_to_digest(
            spark, tables_dir, output_dir, BASE_TIMESTAMP
        )
        row_counts = rows(messages_df, "cnpj", "budget_rows", "commitment_rows")
        assert row_counts == [("A", 2, 0), ("C", 0, 1), ("D", 1, 0)]
        written_df = read_table(spark, tables_dir, "budget_report_rows")
        assert rows(written_df, "row_id", "cnpj", "dotacao") == [
            (4, "B", "old"),
            (5, "D", "today"),
            (6, "A", "z"),
            (7, "A", "a"),
        ]
    written_df = read_table(spark, tables_dir, "commitment_report_rows")
    assert (
        ", ".join(map(" ".join, written_df.dtypes))
        == TABLE_SCHEMAS["commitment_report_rows"]
    )
    assert rows(written_df, "dotacao", "cod_empenho") == [("d", "7")]
    ignored_df = spark.read.parquet(
        f"{output_dir}/digests/20250305T110000Z/ignored_reports"
    )
    assert rows(ignored_df, "cnpj", "status") == [("B", "stale")]
