"""Tests that streams match their reference SQL regardless of arrival order, batching or restarts."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwatch.sources.runs import mark_run_completed
from ledgerwatch.sources.sinks import KeyedTable
from ledgerwatch.streaming import (
    change_feeds,
    change_feeds_sql,
    live_tables,
    live_tables_sql,
)
from tests.helpers import Stopped, assert_same_rows, rows, run_sql
from tests.tables import add_rows, add_tables, body, read_rows

RESPONSE_TABLES = (
    "expense_responses",
    "commitment_pages",
    "settlement_responses",
    "payable_responses",
)


def _crash_after_first_write(monkeypatch, job, *args):
    """Run a job and crash it after a micro-batch's first write, before the batch is committed."""
    original_replace = KeyedTable.replace

    def replace_and_crash(*replace_args, **options):
        original_replace(*replace_args, **options)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(KeyedTable, "replace", replace_and_crash)
        job(*args)


@pytest.mark.parametrize(
    "name",
    [
        "stream_settlement_ingest",
        "stream_current_budget",
        "stream_listing_progress",
        "stream_fetch_health",
        "stream_settlement_payable_match",
    ],
)
def test_stream_matches_sql_after_out_of_order_responses_and_crash(
    spark, awkward_dir, input_dir, output_dir, monkeypatch, name
):
    job = getattr(live_tables, name)
    add_rows(input_dir, "watchlist", read_rows(awkward_dir, "watchlist"))

    def append_responses(offset: int) -> None:
        for table in RESPONSE_TABLES:
            add_rows(input_dir, table, read_rows(awkward_dir, table)[offset::2])

    append_responses(0)
    job(spark, input_dir, output_dir)
    append_responses(1)
    _crash_after_first_write(monkeypatch, job, spark, input_dir, output_dir)
    expected = run_sql(awkward_dir, getattr(live_tables_sql, f"{name.upper()}_SQL"))
    assert_same_rows(job(spark, input_dir, output_dir), expected)


def test_late_response_does_not_restore_rows_deleted_by_empty_response(
    spark, input_dir, output_dir
):
    def response(response_id, *records, **overrides):
        payload = body("lstLiquidacoes", *records)
        return {
            "response_id": response_id,
            "cod_empenho": "7",
            "body": payload,
            **overrides,
        }

    failure = response(9, {}, http_status=500)
    for batch in (
        [response(1, {}), failure],
        [response(5)],
        [response(3, {}), failure],
    ):
        add_rows(input_dir, "settlement_responses", batch)
    settlements_df = live_tables.stream_settlement_ingest(
        spark, input_dir, output_dir, files_per_batch=1
    )
    assert rows(settlements_df) == []
    quarantine = KeyedTable(
        spark, f"{output_dir}/settlement_ingest/quarantine", ["response_id"]
    )
    assert rows(quarantine.read(), "response_id", "reason") == [(9, "error status")]


def test_fetch_health_counts_late_rows_without_state(
    spark, awkward_dir, input_dir, output_dir
):
    responses = sorted(
        read_rows(awkward_dir, "payable_responses"), key=lambda row: row["fetched_at"]
    )
    add_tables(
        input_dir,
        **{table: read_rows(awkward_dir, table) for table in RESPONSE_TABLES[:3]},
    )
    for batch in (responses[100:], responses[:100]):
        add_rows(input_dir, "payable_responses", batch)
    health_df = live_tables.stream_fetch_health(
        spark, input_dir, output_dir, files_per_batch=2
    )
    assert not Path(output_dir, "fetch_health/checkpoint/state").exists()
    assert_same_rows(
        health_df, run_sql(awkward_dir, live_tables_sql.STREAM_FETCH_HEALTH_SQL)
    )


def test_change_feed_defers_incomplete_run(spark, awkward_dir, input_dir, output_dir):
    budget_rows = sorted(
        read_rows(awkward_dir, "stored_budget"), key=lambda row: row["run_id"]
    )
    split_index = [row["run_id"] for row in budget_rows].index(5) + 10
    expected = run_sql(awkward_dir, change_feeds_sql.STREAM_BUDGET_CHANGE_FEED_SQL)
    run_feed = change_feeds.stream_budget_change_feed

    add_rows(input_dir, "stored_budget", budget_rows[:split_index])
    partial_df = run_feed(spark, input_dir, output_dir)
    assert_same_rows(partial_df, [row for row in expected if row["run_id"] < 5])
    add_rows(input_dir, "stored_budget", budget_rows[split_index:])
    mark_run_completed(
        spark, f"{input_dir}/stored_budget.parquet", budget_rows[-1]["run_id"]
    )
    assert_same_rows(run_feed(spark, input_dir, output_dir), expected)


def test_spark_output_is_treated_as_complete_until_data_is_appended(
    spark, awkward_dir, input_dir, output_dir
):
    def read_pending_runs() -> list[tuple]:
        return rows(spark.read.parquet(f"{output_dir}/budget_change_feed/waiting_runs"))

    budget_df = spark.read.parquet(f"{awkward_dir}/stored_budget.parquet")
    budget_df.repartition(3).write.parquet(f"{input_dir}/stored_budget.parquet")
    expected = run_sql(awkward_dir, change_feeds_sql.STREAM_BUDGET_CHANGE_FEED_SQL)
    run_feed = change_feeds.stream_budget_change_feed
    assert_same_rows(
        run_feed(spark, input_dir, output_dir, files_per_batch=2), expected
    )
    assert read_pending_runs() == []

    add_rows(input_dir, "stored_budget", [{"run_id": 50, "dotacao": "half of a run"}])
    assert_same_rows(run_feed(spark, input_dir, output_dir), expected)
    assert read_pending_runs() == [(50,)]
    changes_df = run_feed(spark, input_dir, output_dir, complete_through=50)
    assert (rows(changes_df.filter("run_id = 50"), "dotacao"), read_pending_runs()) == (
        [("half of a run",)],
        [],
    )


def test_late_snapshots_recompute_changes_for_following_snapshots(
    spark, awkward_dir, input_dir, output_dir, monkeypatch
):
    snapshots = defaultdict(list)
    for row in read_rows(awkward_dir, "stored_commitments"):
        snapshots[row["cnpj"], row["run_id"]].append(row)
    sorted_snapshots = [snapshot for _, snapshot in sorted(snapshots.items())]
    run_feed = change_feeds.stream_commitment_change_feed

    add_rows(input_dir, "stored_commitments", sum(sorted_snapshots[1::2], []))
    run_feed(spark, input_dir, output_dir)
    add_rows(input_dir, "stored_commitments", sum(sorted_snapshots[::2], []))
    _crash_after_first_write(monkeypatch, run_feed, spark, input_dir, output_dir)
    expected = run_sql(awkward_dir, change_feeds_sql.STREAM_COMMITMENT_CHANGE_FEED_SQL)
    assert_same_rows(run_feed(spark, input_dir, output_dir), expected)


def test_change_feed_scales_shuffle_partitions_with_row_count(
    spark, input_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(change_feeds, "ROWS_PER_TASK", 50)
    commitments = [{"cnpj": str(number), "cod_empenho": "7"} for number in range(1000)]
    add_rows(input_dir, "stored_commitments", commitments)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    changes_df = change_feeds.stream_commitment_change_feed(
        spark, input_dir, output_dir
    )
    rows_per_task = [
        n for (n,) in rows(changes_df.groupBy("_metadata.file_name").count(), "count")
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) <= 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
