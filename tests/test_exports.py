"""Round-trip tests comparing exported workbooks with their source rows."""

import io
import json
import re
import zipfile
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerwatch.functions import sheets
from ledgerwatch.plans import exports, tracing_sql
from ledgerwatch.plans.budget_changes_sql import BUDGET_CHANGE_REPORT_SQL
from ledgerwatch.plans.commitment_changes_sql import COMMITMENT_CHANGE_REPORT_SQL
from ledgerwatch.plans.shared_sql import build_statement
from ledgerwatch.schemas import BUDGET_AMOUNTS, camel_case
from ledgerwatch.sources.endpoints import COMMITMENTS, PAYABLES, SETTLEMENTS
from ledgerwatch.sources.workbooks import SheetSpec, read_sheets, save_workbooks
from ledgerwatch.tasks import workbooks, xlsx
from tests.helpers import (
    collect_dicts,
    evaluate_column_function,
    rows,
    run_sql,
    sheet_rows,
)
from tests.tables import add_tables, body


def _compute_balance(row: dict) -> Decimal | None:
    amounts = row["val_disponivel"], row["val_reservado_liquido"]
    return None if None in amounts else amounts[0] - amounts[1]


def _expected_export_cells(row: dict) -> list:
    flag = {True: "true", False: "false", None: None}[row["dotacao_exclusiva"]]
    extracted_at = row["data_hora_extracao"].astimezone(ZoneInfo("America/Sao_Paulo"))
    cells = [
        *[("text", row[name]) for name in ("contrato_gestao", "secretaria", "dotacao")],
        ("boolean", flag),
        *[
            ("number", amount)
            for amount in (*map(row.get, BUDGET_AMOUNTS), _compute_balance(row))
        ],
        ("text", f"{extracted_at:%d/%m/%Y %H:%M:%S}"),
    ]
    return [
        (i, kind, str(v)) for i, (kind, v) in enumerate(cells, 1) if v not in (None, "")
    ]


@pytest.mark.parametrize("rows_per_sheet, split", [(2, True), (1000, False)])
def test_workbooks_round_trip(spark, awkward_dir, tmp_path, rows_per_sheet, split):
    latest_sql = """
        FROM stored_budget QUALIFY run_id = max(run_id) OVER (PARTITION BY cnpj) ORDER BY row_id"""
    groups = defaultdict(list)
    for row in run_sql(awkward_dir, latest_sql):
        groups[row["cnpj"], row["contrato_gestao"] or ""].append(row)
    expected = [
        (
            *group_key,
            len(part),
            sum(_compute_balance(row) or 0 for row in part),
            [*map(_expected_export_cells, part)],
        )
        for group_key, group_rows in groups.items()
        for part in (
            group_rows[i : i + rows_per_sheet]
            for i in range(0, len(group_rows), rows_per_sheet)
        )
    ]

    output_path = tmp_path / "saída 100%"
    files = collect_dicts(
        exports.export_workbooks(
            spark, awkward_dir, str(output_path), rows_per_sheet, split
        )
    )
    actual = []
    for file in files:
        headings, *data_rows = dict(xlsx.read_first_sheet(file["content"])).values()
        assert [text for _, _, text in headings[4:20]] == [
            *map(camel_case, BUDGET_AMOUNTS)
        ]
        actual.append(
            (
                *map(file.get, ("cnpj", "contrato_gestao", "row_count", "saldo_total")),
                data_rows,
            )
        )
    assert sorted(actual) == sorted(expected)
    assert len(
        {(f["cnpj"], f["contrato_gestao"], f.get("part")) for f in files}
    ) == len(files)
    on_disk = sorted(
        (path.name, path.read_bytes()) for path in Path(output_path).rglob("*.xlsx")
    )
    assert on_disk == sorted((file["file_name"], file["content"]) for file in files)


def test_oversized_group_is_exported_as_one_multi_sheet_workbook(
    spark, input_dir, output_dir
):
    amounts = {"val_disponivel": 3, "val_reservado_liquido": 1}
    add_tables(
        input_dir, stored_budget=[{"dotacao": f"line {n}", **amounts} for n in range(5)]
    )
    (file,) = collect_dicts(
        exports.export_workbooks(spark, input_dir, output_dir, rows_per_sheet=2)
    )
    assert (file["row_count"], file["saldo_total"]) == (5, 10)
    archive = zipfile.ZipFile(io.BytesIO(file["content"]))
    sheets = [
        archive.read(f"xl/worksheets/sheet{number}.xml").decode()
        for number in (1, 2, 3)
    ]
    assert [re.findall(r">(dotacao|line \d)<", sheet) for sheet in sheets] == [
        ["dotacao", "line 0", "line 1"],
        ["dotacao", "line 2", "line 3"],
        ["dotacao", "line 4"],
    ]
    assert archive.read("xl/workbook.xml").count(b"<sheet ") == 3
    oversize_df = spark.read.parquet(f"{output_dir}/workbooks/budget/oversize")
    assert rows(oversize_df, "cnpj", "row_count") == [("A", 5)]


def _read_sheets(files_df) -> dict[tuple[str, str], list[list[str]]]:
    """Return the cell text of each workbook's data rows, keyed by table and creditor."""
    return {
        (file["table_name"], file["cnpj"]): [
            [text for _, _, text in cells]
            for row_number, cells in xlsx.read_first_sheet(file["content"])
            if row_number > 1
        ]
        for file in collect_dicts(files_df)
    }


def _expected_sheets(
    tables_dir, **statements: str
) -> dict[tuple[str, str], list[list[str]]]:
    sheets = defaultdict(list)
    for table, sql in statements.items():
        for row in run_sql(tables_dir, sql):
            values = [
                row[name] for name in row if name not in ("run_id", "cnpj", "position")
            ]
            cells = [
                "true" if v is True else str(v) for v in values if v not in (None, "")
            ]
            sheets[table, row["cnpj"]] += [cells] if cells else []
    return sheets


def _sort_sheet_rows(sheets: dict) -> dict:
    return {key: sorted(data_rows) for key, data_rows in sheets.items()}


def test_commitment_workbooks_preserve_row_order(spark, awkward_dir):
    commitments_sql = """
        SELECT * EXCLUDE (row_id, run_id, data_hora_extracao, stored_at, code, case_digits)
        FROM current_commitments ORDER BY row_id"""
    field_paths = {name: field.path for name, field in COMMITMENTS.fields.items()}
    expected = defaultdict(list)
    for row in run_sql(awkward_dir, build_statement(commitments_sql)):
        creditor_rows = expected[row.pop("cnpj")]
        creditor_rows.append(
            {
                field_paths.get(name, name): str(v)
                for name, v in row.items()
                if v not in (None, "")
            }
        )
    files = rows(
        exports.export_commitment_workbooks(spark, awkward_dir), "cnpj", "content"
    )
    ignored_columns = ("sigla_orgao", "data_hora_extracao")
    assert expected == {
        cnpj: [
            {k: v for k, v in record.items() if k not in ignored_columns}
            for record in sheet_rows(content)[1]
        ]
        for cnpj, content in files
    }


def test_wide_schema_exports_only_each_creditors_own_columns(spark, input_dir):
    fields = {
        f"c{n}": {f"f{n}_{key:03d}": str(key) for key in range(500)} for n in range(40)
    }
    add_tables(
        input_dir,
        stored_commitments=[{"cnpj": cnpj} for cnpj in fields],
        payable_responses=[
            {"cnpj": c, "body": body("lstCompromisso", f)} for c, f in fields.items()
        ],
    )
    declared_columns = [field.path for field in PAYABLES.fields.values()]
    files = rows(exports.export_trace_workbooks(spark, input_dir), "cnpj", "content")
    assert {cnpj: sheet_rows(content) for cnpj, content in files} == {
        cnpj: ([*declared_columns, *extra_fields], [extra_fields])
        for cnpj, extra_fields in fields.items()
    }


def test_fields_exceeding_column_limit_overflow_into_last_column(spark):
    cells_expr = (
        "transform(sequence(1, 16390), n -> struct(lpad(n, 5, '0'), string(id)))"
    )
    sheet_spec = SheetSpec({"id": F.col("id")}, ["id"], further=F.expr(cells_expr))
    df = spark.range(3).withColumn("cnpj", F.lit("A"))
    files_df = save_workbooks(df, ["cnpj"], sheet_spec, rows_per_sheet=2)
    headings, (_, row) = sheet_rows(files_df.first().content)
    overflow = json.loads(row.pop(headings[-1]))
    assert (len(headings), len(overflow)) == (16_384, 8)
    assert row | overflow == dict.fromkeys(
        ["id", *(f"{n:05d}" for n in range(1, 16_391))], "1"
    )
    parsed_df = read_sheets(files_df, "cnpj", continued=True).selectExpr(
        "sheet_row", "cells[0].value AS id"
    )
    assert rows(parsed_df) == [(1, "id"), (2, "0"), (3, "1"), (4, "2")]


def test_report_workbooks_match_reports_and_list_additions_first(spark, awkward_dir):
    expected = _expected_sheets(
        awkward_dir,
        budget_report=BUDGET_CHANGE_REPORT_SQL,
        commitments_report=COMMITMENT_CHANGE_REPORT_SQL,
    )
    actual = _read_sheets(exports.export_report_workbooks(spark, awkward_dir))
    assert _sort_sheet_rows(actual) == _sort_sheet_rows(expected)
    for data_rows in actual.values():
        assert data_rows == sorted(data_rows, key=lambda cells: "MODIFICADA" in cells)


def test_trace_workbooks_contain_settlements_and_payables(spark, awkward_dir):
    expected = _expected_sheets(
        awkward_dir,
        settlements=tracing_sql.SETTLEMENTS_BY_COMMITMENT_SQL,
        payables=tracing_sql.PAYABLES_TRACE_SQL,
    )
    declared_columns = {
        field.path
        for endpoint in (SETTLEMENTS, PAYABLES)
        for field in endpoint.fields.values()
    }
    actual = {}
    for file in collect_dicts(exports.export_trace_workbooks(spark, awkward_dir)):
        data_rows = [
            [
                cell
                for cell in row.items()
                if cell[0] in {*declared_columns, "codEmpenho"}
            ]
            for row in sheet_rows(file["content"])[1]
        ]
        # The reference SQL deduplicates payable versions that differ only in undeclared fields.
        data_rows = (
            set(map(tuple, data_rows))
            if file["table_name"] == "payables"
            else data_rows
        )
        actual[file["table_name"], file["cnpj"]] = [
            [*dict(row).values()] for row in data_rows if row
        ]
    assert _sort_sheet_rows(actual) == _sort_sheet_rows(expected)


def test_trace_workbooks_include_all_fields_in_key_order(spark, input_dir):
    def make_settlement_response(code: str, *records: dict) -> dict:
        return {"cod_empenho": code, "body": body("lstLiquidacoes", *records)}

    payables = [
        {"idCompromisso": "c"},
        {"idCompromisso": "a", "Obs": 1, "obs": {"\x01": 2}},
    ]
    add_tables(
        input_dir,
        stored_commitments=[{"cod_empenho": "8"}, {"cod_empenho": "7"}],
        settlement_responses=[
            make_settlement_response("8", {"conferida": True}),
            make_settlement_response(
                "7", {"codLiquidacao": 2, "retencoes": [1]}, {"codLiquidacao": 1}
            ),
        ],
        payable_responses=[
            {"body": body("lstCompromisso", *payables, {"idCompromisso": "b"})}
        ],
    )
    files = dict(
        rows(exports.export_trace_workbooks(spark, input_dir), "table_name", "content")
    )
    assert sheet_rows(files["settlements"]) == (
        [
            "codEmpenho",
            *(f.path for f in SETTLEMENTS.fields.values()),
            "conferida",
            "retencoes",
        ],
        [
            {"codEmpenho": "7", "codLiquidacao": "2", "retencoes": "[1]"},
            {"codEmpenho": "7", "codLiquidacao": "1"},
            {"codEmpenho": "8", "conferida": "true"},
        ],
    )
    headings, data_rows = sheet_rows(files["payables"])
    assert headings == [
        *(field.path for field in PAYABLES.fields.values()),
        "Obs",
        "obs.\x01",
    ]
    assert [[*row.values()] for row in data_rows] == [["a", "1", "2"], ["b"], ["c"]]


def test_escaping_is_skipped_for_safe_strings(spark, monkeypatch):
    def build_cell(name: str):
        return sheets.build_data_cells([(F.col(name), StringType())])

    def wrap_in_cell_xml(text: str) -> str:
        return xlsx.build_cell_xml_prefix(1) + xlsx.TEXT_START + text + xlsx.TEXT_END

    inputs = [
        "",
        "_x0041_",
        *[f"a{chr(code)}" for code in (*range(256), 0xFFFE, 0xFFFF, 0x1F642)],
    ]
    escaped = evaluate_column_function(
        spark, lambda name: sheets._escaped(F.col(name)), inputs
    )
    assert evaluate_column_function(spark, build_cell, [*inputs, None]) == [
        *map(wrap_in_cell_xml, escaped),
        "",
    ]

    monkeypatch.setattr(sheets, "_escaped", lambda _: F.lit("escaped"))
    assert evaluate_column_function(spark, build_cell, ["ação 1/2", "a<b"]) == [
        wrap_in_cell_xml("ação 1/2"),
        wrap_in_cell_xml("escaped"),
    ]


def test_fixed_headings_are_rendered_once_per_task(monkeypatch):
    rendered, original_escape = [], xlsx.escape
    monkeypatch.setattr(
        xlsx, "escape", lambda text: rendered.append(text) or original_escape(text)
    )
    batch = pa.record_batch(
        {"file_name": [*"abc"], "xml": [""] * 3, "further": pa.nulls(3)}
    )
    (files,) = workbooks.write_files(None, ["x", "y"], 9, [batch])
    assert [sheet_rows(content)[0] for content in files["content"].to_pylist()] == [
        ["x", "y"]
    ] * 3
    assert rendered == ["x", "y"]
