"""Test that every table matches a full reload after snapshots are corrected or withdrawn."""

from pathlib import Path

import pytest

from ledgerwatch.plans import archive, corrections, items, monitor
from ledgerwatch.plans.corrections import apply_late_responses
from ledgerwatch.plans.items import ItemMaster
from ledgerwatch.plans.onboarding import store_snapshots
from ledgerwatch.plans.publishing import merge_commitment_items
from ledgerwatch.plans.publishing_sql import MERGE_COMMITMENT_ITEMS_SQL
from ledgerwatch.sources.tables import read_table
from tests.helpers import Stopped, assert_same_rows, rows, run_sql, stop
from tests.tables import add_rows, add_tables, body, read_rows, run


def _make_page(
    cnpj: str, run_id: int, amounts: dict, number: int = 1, pages: int = 1
) -> dict:
    records = [
        {"codEmpenho": code, "valTotalEmpenhado": value}
        for code, value in amounts.items()
    ]
    response_body = body("lstEmpenhos", *records, pages=pages)
    return {"cnpj": cnpj, "run_id": run_id, "num_pagina": number, "body": response_body}


ON_TIME_PAGES = [
    *[_make_page("amounts", 1, {7: 10}), _make_page("amounts", 2, {7: 15})],
    *[_make_page("grown", 1, {7: 1}, pages=2), _make_page("same", 2, {7: 3})],
    *[_make_page("emptied", 2, {7: 5, 8: 6}), _make_page("gone", 1, {7: 1})],
]
LATE_PAGES = [
    *[
        _make_page("amounts", 1, {7: 15}),
        _make_page("grown", 1, {8: 2}, number=2),
        _make_page("same", 2, {7: 3}),
    ],
    *[
        _make_page("emptied", 2, {}),
        _make_page("gone", 1, {}),
        _make_page("new", 2, {9: 4}),
    ],
]
PERSISTED_TABLES = (
    "snapshots",
    "reports",
    "archive/rows",
    "archive/register",
    "../mirror/commitments/snapshots",
)


def _read_output_tables(spark, output_path: Path) -> list:
    tables = [
        spark.read.parquet(f"{output_path}/commitments/{name}")
        for name in PERSISTED_TABLES
    ]
    return [
        *map(rows, tables),
        rows(ItemMaster(spark, f"{output_path}/commitments").read()),
    ]


def test_late_responses_match_full_reload_after_failures(
    spark, input_dir, tmp_path, monkeypatch
):
    stored_row = {
        "cnpj": "emptied",
        "run_id": 0,
        "cod_empenho": "7",
        "val_total_empenhado": 4,
    }
    add_tables(
        input_dir,
        extraction_runs=[run(1, 0), run(2, 24)],
        commitment_pages=ON_TIME_PAGES,
        stored_commitments=[{**stored_row, "dotacao_completa": "00......00."}],
    )
    corrected_dir = tmp_path / "corrected"
    reload_dir = tmp_path / "fresh"
    apply_late_responses(spark, input_dir, str(corrected_dir))
    add_rows(input_dir, "commitment_pages", LATE_PAGES)
    for failure_points in (
        [(monitor, "format_report")],
        [(archive, "describe_snapshots"), (items, "join_lookup")],
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            for target, attr_name in failure_points:
                patch.setattr(target, attr_name, stop)
            apply_late_responses(spark, input_dir, str(corrected_dir))

    expected = [
        (1, "amounts", "commitments", "replaced", 1, 1, 1, 1, 15, 0, 0),
        (1, "gone", "commitments", "withdrawn", 1, 0, 1, 0, 0, 0, 0),
        (1, "grown", "commitments", "replaced", 1, 2, 1, 2, 3, 2, 3),
        (2, "amounts", "commitments", "unchanged", 1, 1, 1, 0, 15, 1, 15),
        (2, "emptied", "commitments", "withdrawn", 2, 0, 2, 0, 0, 0, 0),
        (2, "new", "commitments", "created", 0, 1, 0, 1, 4, 1, 4),
        (2, "same", "commitments", "unchanged", 1, 1, 1, 1, 3, 1, 3),
    ]
    assert rows(apply_late_responses(spark, input_dir, str(corrected_dir))) == expected
    paths_before = sorted(corrected_dir.rglob("*"))
    assert rows(apply_late_responses(spark, input_dir, str(corrected_dir))) == expected
    assert sorted(corrected_dir.rglob("*")) == paths_before

    apply_late_responses(spark, input_dir, str(reload_dir))
    assert _read_output_tables(spark, corrected_dir) == _read_output_tables(
        spark, reload_dir
    )
    master_df = ItemMaster(spark, f"{corrected_dir}/commitments").read()
    master_df = master_df.filter("cnpj IN ('emptied', 'gone')")
    assert rows(
        master_df, "last_run_id", "snapshots", "active", "val_total_empenhado"
    ) == [(0, 1, True, 4)]


def test_corrections_update_stored_tables_and_preserve_unchanged_row_ids(
    spark, output_dir
):
    tables_dir = f"{output_dir}/tables"
    inputs = {
        "extraction_runs": [run(1, 0), run(2, 24)],
        "watchlist": [],
        "expense_responses": [],
    }
    for name, table_rows in {
        **inputs,
        "commitment_pages": [*ON_TIME_PAGES, _make_page("gone", 2, {7: 1})],
    }.items():
        add_rows(tables_dir, name, table_rows)

    def read_stored_rows(*columns: str, where: str = "true") -> list:
        return rows(
            read_table(spark, tables_dir, "stored_commitments").filter(where), *columns
        )

    store_snapshots(spark, tables_dir, output_dir)
    ids_before = read_stored_rows("row_id", where="cnpj = 'same'")
    add_rows(tables_dir, "commitment_pages", LATE_PAGES)
    corrections_df = apply_late_responses(spark, tables_dir, output_dir)
    assert rows(corrections_df.filter("cnpj = 'gone'"), "run_id", "changes_after") == [
        (1, 0),
        (2, 1),
    ]
    assert read_stored_rows("row_id", where="cnpj = 'same'") == ids_before
    assert read_stored_rows("cnpj", "run_id", "val_total_empenhado") == [
        *[("amounts", 1, 15), ("amounts", 2, 15), ("gone", 2, 1)],
        *[("grown", 1, 1), ("grown", 1, 2), ("new", 2, 4), ("same", 2, 3)],
    ]


def test_partial_run_and_stale_amounts_are_replaced_in_archive_and_master(
    spark, awkward_dir, input_dir, output_dir
):
    final_rows = read_rows(awkward_dir, "stored_commitments")
    initial_rows = [
        {**row, "val_liquidado": 77} if row["run_id"] == 8 else row
        for index, row in enumerate(final_rows)
        if row["run_id"] != 9 or index % 2
    ]
    initial_rows.append(
        {**initial_rows[0], "row_id": 10**6, "cod_empenho": "only in the first version"}
    )
    for source_dir in (
        add_tables(input_dir, stored_commitments=initial_rows),
        awkward_dir,
    ):
        archive.archive_snapshots(spark, source_dir, output_dir)
        merged_df = merge_commitment_items(spark, source_dir, output_dir)
    assert_same_rows(merged_df, run_sql(awkward_dir, MERGE_COMMITMENT_ITEMS_SQL))
    archived_df = spark.read.parquet(f"{output_dir}/commitments/archive/rows")
    assert_same_rows(archived_df.select(*final_rows[0]), final_rows)


def test_correction_assigns_row_ids_only_to_changed_snapshots(
    spark, input_dir, output_dir, monkeypatch
):
    on_time_pages = [
        _make_page("grown", 1, {7: 1}, pages=2),
        _make_page("same", 1, {7: 3}),
    ]
    stored_rows = [
        {"cnpj": cnpj, "cod_empenho": "9", "val_total_empenhado": 8}
        for cnpj in ("same", "other")
    ]
    add_tables(
        input_dir,
        extraction_runs=[run(1, 0)],
        commitment_pages=on_time_pages,
        stored_commitments=stored_rows,
    )
    apply_late_responses(spark, input_dir, output_dir)
    add_rows(input_dir, "commitment_pages", [_make_page("grown", 1, {7: 2}, number=2)])
    numbered_rows = []
    original_number_rows = corrections.number_rows

    def spy_number_rows(df, *args, **kwargs):
        numbered_rows.extend(rows(df, "cnpj"))
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(corrections, "number_rows", spy_number_rows)
    apply_late_responses(spark, input_dir, output_dir)
    assert numbered_rows == [("grown",), ("grown",)]
    archived_df = spark.read.parquet(f"{output_dir}/commitments/archive/rows")
    assert rows(archived_df, "cnpj", "row_id", "val_total_empenhado") == [
        ("grown", 1, 1),
        ("grown", 2, 2),
        ("other", 2, 8),
        ("same", 1, 3),
    ]
    master_df = ItemMaster(spark, f"{output_dir}/commitments").read()
    assert rows(master_df, "cnpj", "val_total_empenhado") == [
        ("grown", 2),
        ("other", 8),
        ("same", 3),
    ]
