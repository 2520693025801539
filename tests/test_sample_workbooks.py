"""Tests comparing the workbook jobs with an independent reference reader on the sample files."""

import html
import io
import re
import zipfile
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from ledgerwatch.plans import workbooks
from ledgerwatch.schemas import WATCHLIST_CODES
from tests.helpers import assert_same_rows
from tests.tables import read_rows


def _read_cell_grid(content) -> dict[int, dict[int, object]] | None:
    """Return str, Decimal or bool values by row and column, or `None` for an unreadable file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    sheet_rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{sheet_rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    parsers = {
        "": Decimal,
        "b": "1".__eq__,
        "s": lambda i: extract_text(shared_strings[int(i)]),
        "inlineStr": str,
    }
    grid = {1: {}}
    cell_pattern = r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for letter, row, cell_type, xml in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"], re.S
    ):
        if (value := parsers[cell_type](extract_text(xml))) != "":
            grid.setdefault(int(row), {})[ord(letter) - ord("A") + 1] = value
    return grid


@pytest.fixture(scope="module")
def files(large_dir) -> list[dict]:
    """All workbook files, oldest first, each with its parsed cells under `grid`."""
    file_rows = read_rows(large_dir, "workbook_files")
    file_rows.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    return [{**file, "grid": _read_cell_grid(file["content"])} for file in file_rows]


def _get_latest_files_by_creditor(files, folder: str, name: str) -> dict[str, dict]:
    return {
        file["cnpj"]: file
        for file in files
        if (file["folder"], file["file_name"]) == (folder, name)
    }


def _read_data_rows(file):
    """Yield each data row's location and its values keyed by header."""
    grid = file["grid"] or {1: {}}
    for row_number, cells in grid.items():
        if row_number > 1:
            location = {
                "cnpj": file["cnpj"],
                "file_id": file["file_id"],
                "sheet_row": row_number,
            }
            yield location, {
                grid[1][column]: cells.get(column) for column in sorted(grid[1])[::-1]
            }


def test_scan_matches_reference(spark, large_dir, files):
    kind_by_type = {str: "text", Decimal: "number", bool: "boolean"}
    expected = [
        {
            "file_id": file["file_id"],
            "sheet_row": row,
            "sheet_column": column,
            "heading": file["grid"][1].get(column),
            "kind": kind_by_type[type(value)],
            "text_value": {str: value, bool: str(value).lower()}.get(type(value)),
            "number_value": float(value) if isinstance(value, Decimal) else None,
        }
        for file in files
        for row, cells in (file["grid"] or {}).items()
        for column, value in cells.items()
        if row > 1
    ]
    assert_same_rows(workbooks.scan_workbooks(spark, large_dir), expected)


def test_watchlists_match_reference(spark, large_dir, files):
    def format_code(value) -> str:
        return (
            str(int(value))
            if isinstance(value, Decimal) and value % 1 == 0
            else str(value or "")
        )

    pad_widths = {"fonte": 2, "destinacao": 3, "vinculacao": 4}
    required_columns = {
        "contrato_gestao",
        "secretaria",
        "dotacao_exclusiva",
        *WATCHLIST_CODES,
    }
    expected = [
        {
            **location,
            "contrato_gestao": format_code(row["contrato_gestao"]),
            "secretaria": format_code(row["secretaria"]),
            "dotacao": ".".join(
                format_code(row[c]).rjust(pad_widths.get(c, 0), "0")
                for c in WATCHLIST_CODES[:11]
            ),
            "dotacao_exclusiva": int(flag) != 0,
        }
        for file in _get_latest_files_by_creditor(
            files, "inputs", "dotacoes.xlsx"
        ).values()
        for location, row in _read_data_rows(file)
        if required_columns <= row.keys()
        if isinstance(flag := row["dotacao_exclusiva"], Decimal) or str(flag).isdigit()
    ]
    assert_same_rows(workbooks.load_watchlist_workbooks(spark, large_dir), expected)


def test_recipients_match_reference(spark, large_dir, files):
    expected = [
        {
            **location,
            "email": row["email"].strip(),
            "nome": (row.get("nome") or "Destinatário").strip(),
            "genero": (row.get("genero") or "M").strip().upper(),
        }
        for file in _get_latest_files_by_creditor(
            files, "inputs", "emails.xlsx"
        ).values()
        for location, row in _read_data_rows(file)
        if "@" in str(row.get("email"))
    ]
    assert_same_rows(workbooks.load_recipient_workbooks(spark, large_dir), expected)


def test_restore_matches_reference(spark, large_dir, files):
    def summarize_file(file, header) -> dict:
        if file is None:
            return {
                "source": "none",
                "file_id": None,
                "row_count": 0,
                "amount_total": 0,
            }
        cells = [row.get(header) for _, row in _read_data_rows(file)]
        amounts = [cell for cell in cells if isinstance(cell, Decimal)]
        total = sum(
            amount.quantize(Decimal("0.01"), ROUND_HALF_EVEN) for amount in amounts
        )
        return {
            "source": file["folder"],
            "file_id": file["file_id"],
            "row_count": file["grid"] and len(cells),
            "amount_total": file["grid"] and total,
        }

    expected = []
    for name, header in (
        ("execucao.xlsx", "valDisponivel"),
        ("empenhos.xlsx", "valTotalEmpenhado"),
    ):
        selected_files = _get_latest_files_by_creditor(
            files, "local", name
        ) | _get_latest_files_by_creditor(files, "primary", name)
        for cnpj in {file["cnpj"] for file in files}:
            expected.append(
                {
                    "cnpj": cnpj,
                    "file_name": name,
                    **summarize_file(selected_files.get(cnpj), header),
                }
            )
    assert_same_rows(workbooks.restore_snapshot_files(spark, large_dir), expected)
