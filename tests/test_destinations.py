"""Tests for workbooks in shared folders: contents, comparison baselines and failure recovery."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from ledgerwatch.plans import destinations
from ledgerwatch.plans.destinations import destination_workbooks
from ledgerwatch.plans.destinations_sql import DESTINATION_TOTALS_SQL
from ledgerwatch.sources.sinks import KeyedTable
from ledgerwatch.tasks import workbooks, xlsx
from tests.helpers import (
    Stopped,
    assert_same_rows,
    collect_dicts,
    rows,
    run_sql,
    sheet_rows,
    stop,
)
from tests.tables import add_rows, add_tables, body, read_rows, run


def _make_page(cnpj: str, run_id: int, **fields) -> dict:
    return {
        "cnpj": cnpj,
        "run_id": run_id,
        "body": body("lstEmpenhos", {"codEmpenho": 7, **fields}),
    }


def _changes(spark, output_dir: str, run_id: int) -> list[tuple]:
    report_df = spark.read.parquet(
        f"{output_dir}/commitments/shared_files/reports/run_id={run_id}"
    )
    return rows(
        report_df, "cnpj", "campo_alterado", "valor_anterior", "valor_atualizado"
    )


def test_incremental_results_match_reference_sql_and_written_files(
    spark, awkward_dir, input_dir, output_dir
):
    first_batch = {
        name: read_rows(awkward_dir, name) for name in ("watchlist", "extraction_runs")
    }
    for name in ("expense_responses", "commitment_pages"):
        first_batch[name] = [
            row for row in read_rows(awkward_dir, name) if row["run_id"] <= 11
        ]
    destination_workbooks(spark, add_tables(input_dir, **first_batch), output_dir)
    result_df = destination_workbooks(spark, awkward_dir, output_dir)

    expected = run_sql(awkward_dir, DESTINATION_TOTALS_SQL)
    assert_same_rows(result_df.select(*expected[0]), expected)
    files = collect_dicts(result_df)
    written_paths = Path(output_dir, "destinations").glob("*/*/*")
    assert sorted(
        (path.parts[-3], path.name, path.read_bytes()) for path in written_paths
    ) == sorted((file["folder"], file["file_name"], file["content"]) for file in files)
    for file in files:
        assert file["filled_headings"] == sorted(
            set().union(*sheet_rows(file["content"])[1])
        )


def test_baseline_is_first_destination_with_fallback_to_local_copy(
    spark, input_dir, output_dir
):
    first_run_pages = [_make_page(cnpj, 1, valRetido=1, valVelho=5) for cnpj in "ABCD"]
    add_tables(
        input_dir,
        extraction_runs=[run(1, 0), run(2, 24)],
        commitment_pages=first_run_pages,
    )
    destination_workbooks(spark, input_dir, output_dir)

    primary_dir = Path(output_dir, "destinations", "primary")
    header_xml = xlsx.build_text_cells_xml(
        enumerate(["codEmpenho", "dotacao_completa", "valRetido"], 1)
    )
    row_xml = xlsx.build_text_cells_xml(enumerate(["7.0", "00......00.", "9.995"], 1))
    (primary_dir / "B" / "empenhos.xlsx").write_bytes(
        xlsx.build_xlsx(header_xml, iter([row_xml]), 9)
    )
    (primary_dir / "C" / "empenhos.xlsx").write_bytes(b"damaged on purpose")
    (primary_dir / "D").rename(primary_dir / "moved away")
    extra_fields = {"valNovo": 3, "ValRetido": 8, "anexos": [{"lote": "x"}]}
    second_run_pages = [
        _make_page("A", 2, valRetido="2.5", **extra_fields),
        *[_make_page(cnpj, 2, valRetido=2) for cnpj in "BC"],
    ]
    add_rows(input_dir, "commitment_pages", second_run_pages)
    result_df = destination_workbooks(spark, input_dir, output_dir).filter(
        "folder = 'primary'"
    )

    assert _changes(spark, output_dir, 2) == [
        ("A", "valRetido", "R$ 1,00", "R$ 2,50"),
        ("B", "valRetido", "R$ 10,00", "R$ 2,00"),
        ("C", "valRetido", "R$ 1,00", "R$ 2,00"),
    ]
    assert rows(result_df, "cnpj", "run_id", "previous_run_id", "changed_fields") == [
        ("A", 2, 1, ["valRetido"]),
        ("B", 2, None, ["valRetido"]),
        ("C", 2, 1, ["valRetido"]),
        ("D", 1, None, ["valEmpenhadoLiquido"]),
    ]
    extra_columns = {
        cnpj: sheet_rows(content)[0][23:]
        for cnpj, content in rows(result_df, "cnpj", "content")
    }
    assert extra_columns["A"] == ["ValRetido", "anexo_lote", "valNovo", "valRetido"]
    assert extra_columns["B"] == ["valRetido"]
    quarantined_df = spark.read.parquet(
        f"{output_dir}/commitments/shared_files/unreadable"
    )
    assert rows(quarantined_df, "cnpj", "content") == [("C", b"damaged on purpose")]


def test_changes_are_reported_exactly_once_despite_job_and_destination_failures(
    spark, input_dir, output_dir, tmp_path, monkeypatch
):
    dest_dirs = [str(tmp_path / "first"), str(tmp_path / "second")]
    add_tables(input_dir, extraction_runs=[run(n, 24 * n) for n in (1, 2, 3)])

    def append_page(run_id: int) -> None:
        add_rows(
            input_dir,
            "commitment_pages",
            [_make_page("A", run_id, valLiquidado=run_id)],
        )

    append_page(1)
    (tmp_path / "a file").touch()
    with pytest.raises(PythonException):
        destination_workbooks(
            spark, input_dir, output_dir, [f"{tmp_path}/a file/x", *dest_dirs]
        )
    assert Path(dest_dirs[1], "A", "empenhos.xlsx").exists()

    append_page(2)
    for target, attr_name in ((KeyedTable, "replace"), (destinations, "deliver_files")):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target, attr_name, stop)
            destination_workbooks(spark, input_dir, output_dir, dest_dirs)
    append_page(3)
    result_df = destination_workbooks(spark, input_dir, output_dir, dest_dirs)
    assert rows(result_df, "folder", "run_id", "previous_run_id") == [
        ("first", 3, 2),
        ("second", 3, 2),
    ]
    for n in (2, 3):
        assert _changes(spark, output_dir, n) == [
            ("A", "valLiquidado", f"R$ {n - 1},00", f"R$ {n},00")
        ]


def test_identical_copies_are_read_once_and_edited_copy_is_read_separately(
    spark, input_dir, output_dir, monkeypatch
):
    read_counts = []
    original_read = destinations.read_sheets

    def spy_read_sheets(files_df, *args, **kwargs):
        read_counts.append(files_df.count())
        return original_read(files_df, *args, **kwargs)

    monkeypatch.setattr(destinations, "read_sheets", spy_read_sheets)
    add_tables(
        input_dir, extraction_runs=[run(1, 0)], commitment_pages=[_make_page("A", 1)]
    )
    result_df = destination_workbooks(spark, input_dir, output_dir)
    assert rows(result_df, "folder", "row_count") == [("mirror", 1), ("primary", 1)]
    assert sum(read_counts) == 1

    cell_xml = xlsx.build_text_cells_xml([(1, "x")])
    edited_path = Path(output_dir, "destinations", "mirror", "A", "empenhos.xlsx")
    edited_path.write_bytes(xlsx.build_xlsx(cell_xml, iter([cell_xml] * 3), 9))
    result_df = destination_workbooks(spark, input_dir, output_dir)
    assert rows(result_df, "folder", "row_count") == [("mirror", 3), ("primary", 1)]


def test_large_sheet_is_parsed_once(monkeypatch):
    calls, original_read = [], xlsx.read_first_sheet
    monkeypatch.setattr(
        xlsx, "read_first_sheet", lambda *args: calls.append(1) or original_read(*args)
    )
    texts = [str(number) for number in range(6_201)]
    xml_rows = (xlsx.build_text_cells_xml([(1, text)]) for text in texts)
    batch = pa.record_batch(
        {"content": [xlsx.build_xlsx(next(xml_rows), xml_rows, 4_000)]}
    )
    result = pa.Table.from_batches(workbooks.read_files(True, [batch]))
    assert [cell["value"] for (cell,) in result["cells"].to_pylist()] == texts
    assert len(calls) == 1
