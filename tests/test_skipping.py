"""Tests that data skipping limits rows scanned per creditor without dropping requested rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.plans.monitor import commitment_monitor
from ledgerwatch.sources.sinks import write_snapshots
from ledgerwatch.sources.skipping import MAX_SCANS, SnapshotScanPlan
from tests.helpers import rows, count_scanned_rows
from tests.tables import add_tables, body, run

RUNS, CREDITORS, ROWS = 12, 2_000, 20
SNAPSHOT_SCHEMA = "cnpj string, run_id bigint"


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> str:
    """Write a snapshot per creditor and run from interleaved rows, and return the table path."""
    path = str(tmp_path_factory.mktemp("history") / "table")
    snapshots_df = spark.range(0, RUNS * CREDITORS * ROWS, 1, RUNS).selectExpr(
        f"string(id % {CREDITORS}) AS cnpj",
        f"id div {CREDITORS * ROWS} AS run_id",
        "id AS amount",
    )
    write_snapshots(snapshots_df, path, range(RUNS))
    return path


def _read(spark, path: str, snapshot_keys: list[tuple], **options):
    plan = SnapshotScanPlan.of(
        spark.createDataFrame(snapshot_keys, SNAPSHOT_SCHEMA), **options
    )
    return plan.read(
        spark.read.schema(f"amount bigint, {SNAPSHOT_SCHEMA}").parquet(path), path
    )


def test_lookup_spanning_all_runs_avoids_full_table_scan(spark, history):
    snapshot_keys = [(str(cnpj), RUNS - 1) for cnpj in range(CREDITORS)]
    snapshot_keys += [(str(150 * run_id), run_id) for run_id in range(RUNS - 1)]
    result_df = _read(spark, history, snapshot_keys)
    assert count_scanned_rows(result_df, "amount") <= 2 * ROWS * len(snapshot_keys)
    row_counts = rows(
        result_df.groupBy("cnpj", "run_id").count(), "cnpj", "run_id", "count"
    )
    assert {(*key, ROWS) for key in snapshot_keys} <= set(row_counts)


def test_single_creditor_lookup_scans_one_parquet_page_per_run(spark, history):
    result_df = _read(spark, history, [("7", run_id) for run_id in range(RUNS)])
    assert count_scanned_rows(result_df, "amount") <= RUNS * CREDITORS * ROWS / 15
    assert result_df.count() == RUNS * ROWS


@pytest.mark.parametrize("by_run", [True, False])
def test_scan_handles_unusual_and_duplicate_keys_and_runs_over_key_limit(
    spark, output_dir, by_run
):
    cnpjs = ["", "it's", "é\n", *map(str, range(27))]
    data = [(cnpj, run_id) for cnpj in cnpjs for run_id in (1, 2, 3, 4)]
    writer = spark.createDataFrame(data, SNAPSHOT_SCHEMA).coalesce(1).write
    writer.parquet(output_dir, partitionBy="run_id" if by_run else None)
    keys = [*((cnpj, 1) for cnpj in cnpjs), *((cnpj, 2) for cnpj in cnpjs[:25])]
    lookups = [*keys, *keys, ("1", None)]
    actual = rows(
        _read(spark, output_dir, lookups, whole_runs=[3], max_names=25),
        "cnpj",
        "run_id",
    )
    full_scan_runs = (1, 3) if by_run else (1, 2, 3)
    assert sorted(actual) == sorted(
        row for row in data if row in keys or row[1] in full_scan_runs
    )
    assert _read(spark, output_dir, []).isEmpty()


@given(
    st.dictionaries(
        st.integers(0, 40), st.sets(st.sampled_from("abcdefghij"), min_size=1)
    )
)
def test_scan_plan_is_bounded_and_reads_each_run_once(cnpjs_by_run):
    plan = SnapshotScanPlan.packed(cnpjs_by_run, [0], max_names=4)
    scanned_runs = [
        *plan.whole_runs,
        *(run_id for scan in plan.named for run_id in scan.run_ids),
    ]
    assert sorted(scanned_runs) == plan.run_ids == sorted({0, *cnpjs_by_run})
    assert len(plan.named) <= MAX_SCANS
    for run_ids, cnpjs in plan.named:
        assert len(cnpjs) <= 4 and all(
            cnpjs_by_run[run_id] <= cnpjs for run_id in run_ids
        )


def test_monitor_compares_returning_creditor_with_its_previous_snapshot(
    spark, input_dir, output_dir
):
    def page(run_id: int, cnpj: str, settled_amount: int) -> dict:
        payload = body("lstEmpenhos", {"codEmpenho": 5, "valLiquidado": settled_amount})
        return {"run_id": run_id, "cnpj": cnpj, "body": payload}

    pages = [page(1, "C", 1), page(1, "B", 1), page(1, "A", 1), page(2, "A", 2)]
    add_tables(
        input_dir,
        extraction_runs=[run(n, n) for n in (1, 2, 3)],
        commitment_pages=pages,
    )
    commitment_monitor(spark, input_dir, output_dir)
    add_tables(
        input_dir, commitment_pages=[page(3, "A", 3), page(3, "B", 3), page(3, "C", 1)]
    )
    report_df = commitment_monitor(spark, input_dir, output_dir).filter("run_id = 3")
    assert sorted(rows(report_df, "cnpj", "valor_anterior")) == [
        ("A", "R$ 2,00"),
        ("B", "R$ 1,00"),
    ]
    files = Path(output_dir).glob("commitments/snapshots/run_id=1/*.parquet")
    cnpjs_per_file = [
        pq.ParquetFile(file).read(["cnpj"])["cnpj"].to_pylist() for file in files
    ]
    assert cnpjs_per_file and all(cnpjs == sorted(cnpjs) for cnpjs in cnpjs_per_file)
