"""Tests that table indexes limit the rows scanned and that results never depend on index state."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwatch.jobs import JOBS
from ledgerwatch.operators.snapshots import content_digest
from ledgerwatch.plans import tracing, upkeep
from ledgerwatch.sources import folders, landed
from ledgerwatch.sources.endpoints import PAYABLES
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.sinks import write_runs, write_snapshots
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import read_table
from tests.helpers import (
    Stopped,
    assert_same_rows,
    rows,
    count_scanned_rows,
    run_sql,
    corrupt_files,
    stop,
)
from tests.tables import BASE_TIMESTAMP, add_rows, add_tables, body, run
from tests.test_results import REFERENCE_QUERIES

RUNS = range(1, 21)


def _write_history(tables_dir) -> str:
    """Write five-row snapshots for 30 creditors, dropping one creditor after each run."""
    snapshots = [
        (f"c{last_run}", run_id) for run_id in RUNS for last_run in range(run_id, 31)
    ]
    records = [
        ({"cnpj": cnpj, "run_id": n}, str(key), n * key)
        for cnpj, n in snapshots
        for key in range(5)
    ]
    return add_tables(
        tables_dir,
        extraction_runs=[run(run_id, run_id) for run_id in RUNS],
        stored_budget=[
            {**snapshot, "dotacao": key, "val_disponivel": v}
            for snapshot, key, v in records
        ],
        stored_commitments=[
            {**snapshot, "cod_empenho": key, "val_liquidado": v}
            for snapshot, key, v in records
        ],
    )


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> tuple[str, str]:
    """Return paths to a history and an indexed copy with all but its last two runs corrupted."""
    unindexed_dir = _write_history(tmp_path_factory.mktemp("plain"))
    output_path = tmp_path_factory.mktemp("indexed")
    upkeep.index_snapshots(spark, unindexed_dir, str(output_path))
    indexed_dir = add_tables(
        output_path / "tables", extraction_runs=[run(n, n) for n in RUNS]
    )
    for run_id in RUNS[:-2]:
        corrupt_files(
            *Path(indexed_dir).glob(f"stored_*.parquet/run_id={run_id}/*.parquet")
        )
    return unindexed_dir, indexed_dir


@pytest.mark.parametrize("view, depth", [("latest", 1), ("recent", 2)])
def test_index_limits_scan_to_twice_required_rows_despite_creditor_churn(
    spark, indexed, view, depth
):
    required_count = 5 * sum(min(last_run, depth) for last_run in range(1, 31))
    unindexed_df, indexed_df = (
        getattr(StoredTable(spark, path, "budget"), view)() for path in indexed
    )
    assert (
        required_count
        <= count_scanned_rows(indexed_df, "dotacao")
        <= 2 * required_count
    )
    assert count_scanned_rows(unindexed_df, "dotacao") > 6 * required_count


@pytest.mark.parametrize(
    "name",
    [
        "budget_change_report",
        "commitment_change_report",
        "probe_keys",
        "previous_snapshot",
    ],
)
def test_latest_snapshot_jobs_skip_older_files(spark, indexed, name):
    unindexed_dir, indexed_dir = indexed
    assert_same_rows(
        JOBS[name](spark, indexed_dir), run_sql(unindexed_dir, REFERENCE_QUERIES[name])
    )


def test_stale_or_partially_refreshed_index_loses_no_rows(
    spark, input_dir, output_dir, monkeypatch
):
    history_df = read_table(spark, _write_history(input_dir), "stored_budget")
    table = StoredTable(spark, output_dir, "budget")

    def assert_recent_rows_complete() -> None:
        all_rows = rows(table.rows(), "cnpj", "run_id", "row_id")
        last_two_runs = {}
        for cnpj, run_id, _ in all_rows:
            last_two_runs[cnpj] = sorted({*last_two_runs.get(cnpj, ()), run_id})[-2:]
        actual = rows(table.recent(), "cnpj", "run_id", "row_id")
        assert len(set(actual)) == len(actual) and set(actual) <= set(all_rows)
        assert {row for row in all_rows if row[1] in last_two_runs[row[0]]} <= set(
            actual
        )

    writes = [
        lambda: write_runs(
            history_df.filter("run_id < 10 AND run_id != 4"), table.path
        ),
        lambda: write_runs(history_df.filter("run_id >= 10 OR run_id = 4"), table.path),
        lambda: write_runs(
            history_df.filter("run_id = 7 AND cnpj != 'c7'"), table.path, [7, 20]
        ),
    ]
    for write in writes:
        write()
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(folders, "write_json", stop)
            table.index().refresh()
        assert_recent_rows_complete()
        table.index().refresh()
        assert_recent_rows_complete()
        assert count_scanned_rows(table.recent(), "dotacao") <= 2 * 5 * 2 * 30


def test_schema_is_merged_from_registry_and_new_footers_only(
    spark, input_dir, output_dir
):
    df = read_table(spark, add_tables(input_dir, stored_budget=[{}]), "stored_budget")
    table = StoredTable(spark, output_dir, "budget")
    table.put(df.withColumn("old.field", F.lit(1.5)), ["row_id"], [1])
    corrupt_files(*Path(table.path).glob("run_id=1/*.parquet"))
    write_snapshots(
        df.withColumns({"run_id": F.lit(2), "new": F.lit("x")}), table.path, [2]
    )
    assert {("old.field", "double"), ("new", "string")} < set(table.rows().dtypes)
    assert rows(table.rows().filter("run_id = 2"), "old.field", "new") == [(None, "x")]


@pytest.mark.parametrize("layout", ["one file", "loose files"])
def test_unpartitioned_tables_are_indexed_in_place(spark, tmp_path, layout):
    tables_dir = Path(_write_history(tmp_path / "é + 100%" / "tables"))
    if layout == "one file":
        (file,) = (
            (tables_dir / "stored_budget.parquet").rename(tmp_path / "aside").iterdir()
        )
        file.rename(tables_dir / "stored_budget.parquet")
    else:
        add_rows(
            tables_dir, "stored_budget", [{"cnpj": "c3", "run_id": 3, "row_id": 10**6}]
        )
    actual_df = upkeep.index_snapshots(spark, str(tables_dir), str(tables_dir.parent))
    assert_same_rows(
        actual_df, run_sql(str(tables_dir), REFERENCE_QUERIES["index_snapshots"])
    )


def test_content_digest_detects_changes_but_ignores_order_and_null_columns(spark):
    def compute_digest(*records, schema: str = "a int, b int"):
        df = spark.createDataFrame(records, schema).coalesce(1)
        return df.agg(content_digest(df.columns)).first()[0]

    baseline = compute_digest((1, None), (2, 3))
    assert baseline == compute_digest(
        (None, 3, 2), (None, None, 1), schema="c int, b int, a int"
    )
    variants = [
        [(None, 1), (2, 3)],
        [(1, 3), (2, None)],
        [(1, None), (2, 3), (2, 3), (2, 3)],
    ]
    assert baseline not in [compute_digest(*variant) for variant in variants]


def test_parsed_response_count_does_not_grow_with_history(
    spark, input_dir, output_dir, monkeypatch
):
    def make_response(day: int, code: int) -> dict:
        payload = body("lstCompromisso", {"idCompromisso": day})
        failures = {0: {"http_status": 503}, 1: {"body": payload[:-5]}}
        overrides = failures.get(code, {}) if day > 3 else {}
        fetched_at = BASE_TIMESTAMP + timedelta(days=day)
        return {
            "numero_empenho": str(code),
            "fetched_at": fetched_at,
            "body": payload,
            **overrides,
        }

    # One search is permanently dropped after each day, and two fail from the fifth day onward.
    searches = [
        (day, code)
        for day in range(30)
        for code in range(100)
        if not 2 <= code < day + 2
    ]
    add_tables(
        input_dir, payable_responses=[make_response(*search) for search in searches]
    )
    responses_df = read_table(spark, input_dir, PAYABLES.table)
    table = LandedTable(spark, output_dir, PAYABLES)
    is_last_day = F.col("fetched_at") >= BASE_TIMESTAMP + timedelta(days=29)
    table.append(responses_df.filter(~is_last_day))
    table.index().refresh()
    table.append(responses_df.filter(is_last_day))
    expected = rows(
        tracing.read_payable_responses(spark, input_dir, "2025").select("response_id")
    )
    actual_df = tracing.read_payable_responses(spark, output_dir, "2025")
    assert rows(actual_df.select("response_id")) == expected

    parsed_counts = []
    original_classify = landed.classify
    monkeypatch.setattr(
        landed,
        "classify",
        lambda df, endpoint: parsed_counts.append(df.count())
        or original_classify(df, endpoint),
    )
    table.index().refresh()
    assert sum(parsed_counts) == 71
    parsed_counts.clear()
    actual_df = tracing.read_payable_responses(spark, output_dir, "2025").select(
        "response_id"
    )
    assert (rows(actual_df), sum(parsed_counts)) == (expected, 100)
    assert count_scanned_rows(table.current(), "body") <= 200
