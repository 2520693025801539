"""Query plan checks for large and skewed tables."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerwatch.operators.diff import pair_consecutive_snapshots
from ledgerwatch.operators.labels import label_by_dotted_key
from ledgerwatch.operators.snapshots import get_latest_snapshots
from ledgerwatch.plans.budget_changes import (
    budget_changes,
    latest_budget_report,
    top_budget_moves,
)
from ledgerwatch.plans.commitment_changes import latest_commitment_report
from ledgerwatch.plans.extracts import commitment_extract
from ledgerwatch.plans.responses import json_records
from ledgerwatch.plans.tracing import read_payable_responses, read_current_commitments
from ledgerwatch.schemas import WATCHED_AMOUNTS
from ledgerwatch.sources.endpoints import COMMITMENTS
from ledgerwatch.sources.responses import read_responses, with_typed_records
from ledgerwatch.sources.runs import read_runs
from ledgerwatch.sources.sinks import write_table
from ledgerwatch.sources.tables import read_budget_lines, read_table
from ledgerwatch.tasks import calls, files, workbooks
from tests.helpers import rows, settings
from tests.tables import add_rows, add_tables

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows trigger skew handling.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "job",
    [
        lambda df, _: budget_changes(df, pair_consecutive_snapshots(df)),
        lambda df, _: get_latest_snapshots(df)
        .groupBy("cnpj", "run_id")
        .agg(F.max("dotacao")),
        lambda df, watchlist_df: label_by_dotted_key(df, watchlist_df, "dotacao"),
    ],
    ids=["compare", "latest", "label"],
)
def test_skewed_creditor_triggers_skew_join(spark, sample_dir, plan, job):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'large', string(id % 999)) AS cnpj",
        "if(id < 30, 1L, 2L) AS run_id",
        "concat('7.1.1.1.1.20.', md5(string(id))) AS dotacao",
        "true AS dotacao_exclusiva",
        "timestamp_seconds(0) AS data_hora_extracao",
        *[f"cast(id AS decimal(18,2)) AS {name}" for name in WATCHED_AMOUNTS],
    )
    with settings(spark, LARGE_SCALE_CONF):
        result_df = job(skewed_df, read_table(spark, sample_dir, "watchlist"))
        result_df.toArrow()
        joins = re.findall(r"\w+Join\S*", plan(result_df))
    assert set(joins) == {"SortMergeJoin(skew=true)"}


def test_budget_diff_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, plan
):
    budget_df = read_budget_lines(spark, sample_dir)
    plan_text = plan(
        budget_changes(budget_df, pair_consecutive_snapshots(budget_df)), "formatted"
    )
    assert "partial_max_by" in plan_text
    assert "ReadSchema: struct<run_id:bigint,cnpj:string>" in plan_text
    assert "val_liquidado" not in plan_text and "secretaria" not in plan_text


@pytest.mark.parametrize(
    "job, table, needed",
    [
        (latest_budget_report, "stored_budget", "1,4,5,6"),
        (latest_commitment_report, "stored_commitments", "1,4,5,6"),
        (read_current_commitments, "stored_commitments", "4,6"),
    ],
)
def test_latest_snapshot_jobs_prune_run_partitions(
    spark, input_dir, output_dir, plan, job, table, needed
):
    runs = [("A", run_id) for run_id in range(1, 7)] + [("skips", 1), ("skips", 4)]
    amount_col = "val_disponivel" if table == "stored_budget" else "val_liquidado"
    add_tables(
        input_dir, **{table: [{"cnpj": c, "run_id": r, amount_col: r} for c, r in runs]}
    )
    add_rows(output_dir, "watchlist", [])
    write_table(
        read_table(spark, input_dir, table), f"{output_dir}/{table}.parquet", "run_id"
    )

    result_df = job(spark, output_dir)
    plan_text = plan(result_df, "formatted")
    scans = re.findall(r"PartitionFilters: (.*)\n(?:.*\n)?ReadSchema: (.*)", plan_text)
    assert scans and all(f"IN ({needed})" in filters for filters, _ in scans)
    assert not re.search(r"SortAggregate\n(.+\n)*.*max_by\(val", plan_text)
    assert rows(result_df, "cnpj", "run_id") == [("A", 6), ("skips", 4)]


def test_top_budget_moves_uses_partial_window_group_limit(spark, sample_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan(top_budget_moves(spark, sample_dir))
    )


def test_response_filter_is_pushed_down_and_json_is_parsed_once(
    spark, sample_dir, plan
):
    plan_text = plan(read_payable_responses(spark, sample_dir, "2025"), "formatted")
    assert "EqualTo(ano_empenho,2025)" in plan_text
    assert plan_text.count("parseJson") == 1
    assert "Partial" in plan_text


def test_json_parsing_avoids_python_udfs_and_cross_joins(spark, sample_dir, plan):
    pages_df = with_typed_records(
        read_responses(spark, sample_dir, COMMITMENTS), COMMITMENTS
    )
    watchlist_df = read_table(spark, sample_dir, "watchlist")
    extract_df = commitment_extract(
        pages_df, watchlist_df, read_runs(spark, sample_dir)
    )
    for df in (extract_df, json_records(spark, sample_dir)):
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan(df))


def test_task_functions_unpickle_without_package_installed():
    functions = [
        calls.make_calls,
        calls.over_http,
        files.open_folders,
        files.deliver,
        workbooks.read_files,
        workbooks.write_files,
    ]
    script = "import pickle, sys; sys.modules['ledgerwatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(functions), check=True
    )
