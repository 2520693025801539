"""Test that compaction retains the same responses regardless of batching, target or failures."""

from pathlib import Path

import pytest

from ledgerwatch.jobs import JOBS
from ledgerwatch.plans.upkeep import compact_responses
from ledgerwatch.plans.upkeep_sql import COMPACT_RESPONSES_SQL
from ledgerwatch.schemas import TABLE_SCHEMAS
from ledgerwatch.sources import landed
from ledgerwatch.sources.endpoints import COMMITMENTS, ENDPOINTS, EXPENSES, SETTLEMENTS
from ledgerwatch.sources.landed import LandedTable
from ledgerwatch.sources.runs import landed_runs
from ledgerwatch.sources.sinks import write_table
from ledgerwatch.sources.tables import read_table
from tests.helpers import Stopped, assert_same_rows, rows, run_sql
from tests.tables import add_tables, body, read_rows
from tests.test_results import REFERENCE_QUERIES


def _get_file_mtimes(directory) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture(scope="module")
def compacted(spark, awkward_dir, tmp_path_factory) -> Path:
    """Copy the edge-case tables and compact them in place after a failed attempt truncates them."""
    output_path = tmp_path_factory.mktemp("compacted")
    rows_by_table = {name: read_rows(awkward_dir, name) for name in TABLE_SCHEMAS}
    tables_dir = add_tables(output_path / "tables", **rows_by_table)

    def truncate_and_fail(df, path, *_):
        write_table(
            df.limit(0), path, "response_id" if "body" in df.columns else "row_count"
        )
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(landed, "write_table", truncate_and_fail)
        compact_responses(spark, tables_dir, str(output_path))
    compact_responses(spark, tables_dir, str(output_path))
    return output_path


def test_compaction_recovers_from_failure_and_rerun_writes_nothing(
    spark, awkward_dir, compacted
):
    mtimes_before = _get_file_mtimes(compacted)
    retained_df = compact_responses(spark, f"{compacted}/tables", str(compacted))
    assert_same_rows(retained_df, run_sql(awkward_dir, COMPACT_RESPONSES_SQL))
    assert _get_file_mtimes(compacted) == mtimes_before


@pytest.mark.parametrize(
    "name",
    [
        "budget_snapshot",
        "commitment_snapshot",
        "settlements_by_commitment",
        "payables_trace",
        "stream_settlement_ingest",
    ],
)
def test_compaction_preserves_downstream_job_results(
    spark, awkward_dir, compacted, name
):
    result_df = JOBS[name](spark, f"{compacted}/tables")
    assert_same_rows(result_df, run_sql(awkward_dir, REFERENCE_QUERIES[name]))


def test_monitor_detects_no_changed_runs_after_compaction(
    spark, awkward_dir, compacted
):
    before, after = (
        landed_runs(spark, path, EXPENSES, COMMITMENTS)
        for path in (awkward_dir, f"{compacted}/tables")
    )
    assert before == after != []


def test_batches_are_ingested_once_without_modifying_source(
    spark, awkward_dir, input_dir, output_dir
):
    for offset in (0, 1):
        batch = {
            endpoint.table: read_rows(awkward_dir, endpoint.table)[offset::2]
            for endpoint in ENDPOINTS
        }
        source_mtimes = _get_file_mtimes(add_tables(input_dir, **batch))
        retained_df = compact_responses(spark, input_dir, output_dir)
        assert _get_file_mtimes(input_dir) == source_mtimes
    assert_same_rows(retained_df, run_sql(awkward_dir, COMPACT_RESPONSES_SQL))


def test_partitions_without_new_rows_are_not_rewritten(spark, input_dir, output_dir):
    add_tables(
        input_dir, commitment_pages=[{"run_id": run_id} for run_id in (1, 1, 2, 2, 2)]
    )
    pages_df = read_table(spark, input_dir, COMMITMENTS.table)
    table = LandedTable(spark, output_dir, COMMITMENTS)
    table.append(pages_df.filter("response_id != 3"))
    table.compact()
    first_run_mtimes = _get_file_mtimes(f"{table.path}/run_id=1")
    table.append(pages_df.filter("response_id = 3"))
    table.compact()
    assert _get_file_mtimes(f"{table.path}/run_id=1") == first_run_mtimes
    assert rows(table.rows(), "run_id", "response_id") == [(1, 2), (2, 5)]
    assert rows(table.removed(), "run_id", "row_count") == [(1, 1), (2, 2)]


def test_removed_response_id_is_not_reused(spark, input_dir):
    responses = [{"body": body("lstLiquidacoes")}, {"http_status": 500}]
    add_tables(
        input_dir,
        settlement_responses=[{"cod_empenho": "7", **row} for row in responses],
    )
    table = LandedTable(spark, input_dir, SETTLEMENTS)
    table.compact()
    assert rows(table.rows(), "response_id") == [(1,)]
    assert table.index().highest_id("response_id") == 2
