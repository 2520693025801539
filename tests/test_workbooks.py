"""Tests for parsing hand-built workbooks and round-tripping exported ones."""

import io
import zipfile
from datetime import timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from ledgerwatch.plans import workbooks
from ledgerwatch.plans.monitor import budget_monitor
from ledgerwatch.plans.onboarding import onboard_creditors, store_snapshots
from ledgerwatch.schemas import WATCHLIST_CODES
from ledgerwatch.sources.files import list_files
from ledgerwatch.sources.runs import start_run
from ledgerwatch.sources.sinks import KeyedTable
from ledgerwatch.sources.tables import read_table
from tests.helpers import collect_dicts, rows
from tests.tables import BASE_TIMESTAMP, add_rows, add_tables, body, read_rows

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PREVIOUS_DAY = BASE_TIMESTAMP - timedelta(days=1)


def _build_workbook(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX file whose first sheet is sheet2.xml, with dummy data in sheet1.xml."""

    def build_relationships(**targets):
        relationships = "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{relationships}</Relationships>"

    def build_sheet(rows_xml):
        return f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"

    dummy_row = '<row r="2"><c r="A2"><v>666</v></c></row>'
    parts = {
        "_rels/.rels": build_relationships(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
        '<sheet sheetId="2" r:id="data"/><sheet sheetId="1" r:id="decoy"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            decoy=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": build_sheet(dummy_row),
        "xl/worksheets/sheet2.xml": build_sheet(sheet_rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_workbook_from_rows(*data: list) -> bytes:
    def build_cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        if isinstance(value, bool):
            return f'<c t="b"><v>{value:d}</v></c>'
        return f"<c><v>{value}</v></c>"

    return _build_workbook(
        "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in data)
    )


def _make_file_row(cnpj, folder, file_name, content, **overrides):
    return {
        "cnpj": cnpj,
        "folder": folder,
        "file_name": file_name,
        "content": content,
        **overrides,
    }


def test_scan_preserves_cell_position_type_and_value(spark, input_dir, output_dir):
    valid_workbook = _build_workbook(
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>0</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" t="s"><v>2</v></c><c r="C4"/>'
        '<c r="D4" t="b"><v>0</v></c><c r="AB4"><f>1+1</f><v>2.5E1</v></c></row>',
        "<si><t>h</t></si>"
        "<si><r><t> a</t></r><r><t>&amp;b </t></r><rPh><t>x</t></rPh></si>"
        "<si><t/></si>",
    )
    # All files but the first are intentionally corrupt; the last fails only after a valid row.
    truncated_workbook = _build_workbook('<row r="2"><c r="A2"><v>1</v></c></row><row>')
    contents = [
        valid_workbook,
        None,
        b"",
        b"not a workbook",
        valid_workbook[:-40],
        truncated_workbook,
    ]
    add_tables(
        input_dir,
        workbook_files=[_make_file_row("A", "x", "y", content) for content in contents],
    )

    assert rows(workbooks.scan_workbooks(spark, input_dir, output_dir)) == [
        (1, 4, 1, "h", "text", " a&b ", None),
        (1, 4, 4, None, "boolean", "false", None),
        (1, 4, 28, "h", "number", None, 25.0),
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/workbooks")
    assert rows(quarantine_df, "file_id") == [(2,), (3,), (4,), (5,), (6,)]


def test_sheet_too_large_to_buffer_is_fully_streamed(spark, input_dir):
    large_workbook = _build_workbook_from_rows(
        ["n"], *[[number] for number in range(12_000)]
    )
    add_tables(
        input_dir, workbook_files=[_make_file_row("A", "x", "y", large_workbook)]
    )
    cells = rows(
        workbooks.scan_workbooks(spark, input_dir),
        "sheet_row",
        "heading",
        "number_value",
    )
    assert cells == [(number + 2, "n", number) for number in range(12_000)]


def test_watchlist_load_builds_keys_and_quarantines_invalid_input(
    spark, input_dir, output_dir
):
    headers = [
        "dotacao_exclusiva",
        "secretaria",
        "contrato_gestao",
        *WATCHLIST_CODES,
        "secretaria",
    ]
    codes = [30.0, "010", None, *[1] * 12, "shadowed"]
    flags = [1, "00", 0.9, -1.0, "sim", None, True]
    valid_workbook = _build_workbook_from_rows(
        headers, *[[flag, None, " CG ", *codes] for flag in flags]
    )
    add_tables(
        input_dir,
        workbook_files=[
            _make_file_row("A", "inputs", "dotacoes.xlsx", valid_workbook),
            _make_file_row("B", "inputs", "dotacoes.xlsx", b"damaged"),
            _make_file_row(
                "B", "inputs", "dotacoes.xlsx", valid_workbook, modified_at=PREVIOUS_DAY
            ),
            _make_file_row(
                "C",
                "inputs",
                "dotacoes.xlsx",
                _build_workbook_from_rows(headers[:-2], [1]),
            ),
            _make_file_row("D", "local", "dotacoes.xlsx", valid_workbook),
        ],
    )
    expected_key = "30.010..1.1.1.1.01.1.001.0001"
    assert rows(workbooks.load_watchlist_workbooks(spark, input_dir, output_dir)) == [
        ("A", 1, row_number, " CG ", "", expected_key, flag)
        for row_number, flag in enumerate([True, False, False, True], 2)
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/watchlist_rows")
    assert rows(quarantine_df, "sheet_row", "flag_as_written") == [
        (6, "sim"),
        (7, None),
        (8, "true"),
    ]
    problems = dict(
        rows(
            spark.read.parquet(f"{output_dir}/quarantine/watchlist_files"),
            "cnpj",
            "problem",
        )
    )
    assert problems.pop("B").startswith("file is unreadable")
    assert problems == {"C": "columns are missing: elemento", "D": "file is missing"}


def test_loads_recipient_workbooks_from_directory(spark, tmp_path, output_dir):
    workbooks_by_cnpj = {
        "A": _build_workbook_from_rows(
            ["genero", "email", "nome"],
            [" f", " a@x.test ", " "],
            [],
            [None, "b@x.test", ""],
        ),
        "B": _build_workbook_from_rows(["email"], ["c@x.test"], ["nobody"]),
        "C": _build_workbook_from_rows(["Email"], ["d@x.test"]),
        "D": _build_workbook_from_rows(["email"]),
    }
    for cnpj, content in workbooks_by_cnpj.items():
        (tmp_path / "files" / cnpj / "inputs").mkdir(parents=True)
        (tmp_path / "files" / cnpj / "inputs" / "emails.xlsx").write_bytes(content)
    recipients_df = workbooks.load_recipient_workbooks(
        spark, "unused", output_dir, str(tmp_path / "files")
    )
    assert rows(recipients_df.drop("file_id")) == [
        ("A", 2, "a@x.test", "", "F"),
        ("A", 4, "b@x.test", "Destinatário", "M"),
        ("B", 2, "c@x.test", "Destinatário", "M"),
    ]
    quarantine_df = spark.read.parquet(
        f"{output_dir}/quarantine/creditors_without_recipients"
    )
    assert rows(quarantine_df, "cnpj", "problem") == [
        ("C", "columns are missing: email"),
        ("D", "no row has an address"),
    ]


def test_restore_prefers_primary_file_even_when_corrupt(spark, input_dir, output_dir):
    primary_workbook = _build_workbook_from_rows(
        ["dotacao", "valDisponivel"], ["x", 2.665], [], ["y", "9"], [None, 1e-05]
    )
    fallback_workbook = _build_workbook_from_rows(
        ["valDisponivel", "obs.", "valDisponivel"], [-1.5, "z", 100]
    )
    add_tables(
        input_dir,
        workbook_files=[
            _make_file_row(
                "A",
                "primary",
                "execucao.xlsx",
                primary_workbook,
                modified_at=PREVIOUS_DAY,
            ),
            _make_file_row("A", "local", "execucao.xlsx", fallback_workbook),
            _make_file_row("A", "primary", "empenhos.xlsx", None),
            _make_file_row("A", "local", "empenhos.xlsx", fallback_workbook),
            _make_file_row("B", "local", "execucao.xlsx", fallback_workbook),
            _make_file_row("B", "mirror", "empenhos.xlsx", fallback_workbook),
        ],
    )
    assert rows(workbooks.restore_snapshot_files(spark, input_dir, output_dir)) == [
        ("A", "empenhos.xlsx", "primary", 3, None, None),
        ("A", "execucao.xlsx", "primary", 1, 3, Decimal("2.66")),
        ("B", "empenhos.xlsx", "none", None, 0, 0),
        ("B", "execucao.xlsx", "local", 5, 1, Decimal("-1.5")),
    ]
    restored_df = spark.read.parquet(f"{output_dir}/budget/restored")
    assert rows(restored_df, "cnpj", "sheet_row", "dotacao", "obs.") == [
        ("A", 2, "x", None),
        ("A", 4, "y", None),
        ("A", 5, None, None),
        ("B", 2, None, "z"),
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/quarantine/snapshot_files"), "file_id"
    ) == [(3,)]


def test_replication_continues_when_one_destination_fails(spark, input_dir, tmp_path):
    add_tables(
        input_dir,
        workbook_files=[_make_file_row("A", "local", "execucao.xlsx", b"bytes")],
    )
    (tmp_path / "a file").touch()
    valid_dirs = {"mirror": str(tmp_path / "mirror")}
    with pytest.raises(Py4JJavaError):
        destinations = {"primary": str(tmp_path / "a file" / "primary"), **valid_dirs}
        workbooks.replicate_snapshot_files(
            spark, input_dir, destination_dirs=destinations
        )
    mirror = KeyedTable(spark, valid_dirs["mirror"], ["cnpj", "file_name"])
    assert rows(mirror.read(), "content") == [(b"bytes",)]

    rerun_df = workbooks.replicate_snapshot_files(
        spark, input_dir, destination_dirs=valid_dirs
    )
    assert rows(rerun_df, "action") == [("updated",)]
    assert rows(mirror.read(), "content") == [(b"bytes",)]


def test_onboarded_creditors_use_latest_workbook_as_baseline(
    spark, input_dir, output_dir
):
    headers = ["dotacao_exclusiva", "secretaria", "contrato_gestao", *WATCHLIST_CODES]
    watchlist = _build_workbook_from_rows(
        headers, *[[1, "S", label, *[1] * 15] for label in ("old", "new")]
    )
    budget = _build_workbook_from_rows(
        ["dotacao", "valDisponivel"], ["1.1.1.1.1.1.1.01.1.001.0001", 1e2]
    )
    add_tables(
        input_dir,
        workbook_files=[
            _make_file_row("A", "inputs", "dotacoes.xlsx", watchlist),
            _make_file_row(
                "A",
                "inputs",
                "emails.xlsx",
                _build_workbook_from_rows(["email"], ["a@x.test"]),
            ),
            _make_file_row("A", "local", "execucao.xlsx", budget),
            _make_file_row(
                "B",
                "local",
                "empenhos.xlsx",
                _build_workbook_from_rows(["codEmpenho"], [7.0]),
            ),
        ],
    )
    assert rows(onboard_creditors(spark, input_dir, output_dir)) == [
        ("recipients", "A", 1),
        ("stored_budget", "A", 1),
        ("stored_commitments", "B", 1),
        ("watchlist", "A", 2),
    ]
    tables_dir = f"{output_dir}/tables"
    assert [
        row["cod_empenho"] for row in read_rows(tables_dir, "stored_commitments")
    ] == ["7"]

    start_run(spark, tables_dir, BASE_TIMESTAMP)
    add_rows(
        tables_dir,
        "expense_responses",
        [{"body": body("lstDespesas", {"valDisponivel": 90})}],
    )
    assert rows(budget_monitor(spark, tables_dir), "sigla_orgao", "valor_anterior") == [
        ("new", "R$ 100,00")
    ]


def test_onboarding_preserves_existing_rows_and_quarantines_creditors_with_corrupt_files(
    spark, input_dir, output_dir
):
    headers = ["dotacao_exclusiva", "secretaria", "contrato_gestao", *WATCHLIST_CODES]
    watchlist = _build_workbook_from_rows(headers, [1, "S", "CG", *[1] * 15])
    budget = _build_workbook_from_rows(
        ["dotacao", "saldo_dotacao", "Observação"], ["x", 1.5, "nota"]
    )
    add_tables(
        input_dir,
        extraction_runs=[{}],
        watchlist=[{}],
        expense_responses=[{"body": body("lstDespesas", {"valDisponivel": 5})}],
        workbook_files=[
            *[
                _make_file_row(cnpj, "inputs", "dotacoes.xlsx", watchlist)
                for cnpj in "BC"
            ],
            _make_file_row("B", "local", "execucao.xlsx", budget),
            _make_file_row("C", "local", "execucao.xlsx", b"damaged on purpose"),
        ],
    )
    tables_dir = f"{output_dir}/tables"
    add_rows(tables_dir, "watchlist", [{}])
    add_rows(tables_dir, "recipients", [{"email": "a@x.test"}])
    store_snapshots(spark, input_dir, output_dir)

    def collect_tables() -> dict[str, list]:
        names = ("watchlist", "recipients", "stored_budget")
        return {
            name: collect_dicts(read_table(spark, tables_dir, name).orderBy("row_id"))
            for name in names
        }

    before = collect_tables()
    onboard_creditors(spark, input_dir, output_dir)
    after = collect_tables()
    assert all(before[name][0].items() <= after[name][0].items() for name in before)
    for name, creditors in (
        ("watchlist", "AB"),
        ("recipients", "A"),
        ("stored_budget", "AB"),
    ):
        assert [(row["row_id"], row["cnpj"]) for row in after[name]] == [
            *enumerate(creditors, 1)
        ]
    new_row = after["stored_budget"][1]
    assert (new_row["run_id"], new_row["Observação"], new_row["saldo_dotacao"]) == (
        0,
        "nota",
        1.5,
    )
    assert rows(spark.read.parquet(f"{output_dir}/quarantine/held_back_creditors")) == [
        ("C",)
    ]

    onboard_creditors(spark, input_dir, output_dir)
    assert collect_tables() == after


def test_zero_byte_primary_file_is_treated_as_corrupt_not_missing(
    spark, tmp_path, output_dir
):
    for folder, content in (
        ("primary", b""),
        ("local", _build_workbook_from_rows(["dotacao"], ["x"])),
    ):
        (tmp_path / "é + 100%" / "A" / folder).mkdir(parents=True)
        (tmp_path / "é + 100%" / "A" / folder / "execucao.xlsx").write_bytes(content)
    restored_df = workbooks.restore_snapshot_files(
        spark, "", output_dir, str(tmp_path / "é + 100%")
    )
    assert rows(restored_df, "source", "row_count") == [("none", 0), ("primary", None)]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/snapshot_files")
    assert rows(quarantine_df, "cnpj", "folder") == [("A", "primary")]
    assert workbooks.read_files(spark, "", str(tmp_path / "é + 100%")).count() == 2


def test_file_listing_is_distributed_and_only_requested_files_are_read(spark, tmp_path):
    paths = [
        f"c{n}/inputs/{name}"
        for n in range(30)
        for name in ("emails.xlsx", "other.xlsx")
    ]
    for path in [*paths, "c1/.hidden/emails.xlsx", "c1/inputs/_emails.xlsx"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    listing_df = list_files(spark, str(tmp_path))
    assert listing_df.inputFiles() == []
    assert len(set(rows(listing_df.selectExpr("spark_partition_id()")))) > 1
    files_df = workbooks.read_files(spark, "", str(tmp_path), ["emails.xlsx"])
    assert rows(files_df.filter("modified_at IS NOT NULL"), "path", "content") == [
        (path, path.encode() if "emails" in path else None) for path in sorted(paths)
    ]
    with pytest.raises(FileNotFoundError):
        workbooks.read_files(spark, "", str(tmp_path / "absent"))
