"""Tests for sink behavior on reruns, empty writes and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerwatch.session import run_concurrently, create_work_dir
from ledgerwatch.sources import folders, sinks
from ledgerwatch.sources.sinks import (
    KeyedTable,
    rewrite_table,
    write_runs,
    write_snapshots,
    write_table,
)
from ledgerwatch.sources.workspace import Workspace
from tests.helpers import Stopped, rows, stop


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(
        values, "cnpj string, run_id bigint, value int"
    )


def _read_stored_rows(spark, path):
    return rows(spark.read.parquet(path), "cnpj", "run_id", "value")


def test_write_table_overwrites_with_empty_dataframe(spark, frame, output_dir):
    write_table(frame(("A", 1, 1)), output_dir)
    assert (
        rows(write_table(frame(), output_dir))
        == _read_stored_rows(spark, output_dir)
        == []
    )


def test_write_runs_overwrites_only_written_or_listed_partitions(
    spark, frame, output_dir
):
    write_runs(frame(("A", 1, 1), ("A", 2, 2), ("A", 3, 3)), output_dir)
    write_runs(frame(("B", 2, 4)), output_dir, run_ids=[3, 4])
    assert _read_stored_rows(spark, output_dir) == [("A", 1, 1), ("B", 2, 4)]


def test_write_runs_rejects_unpartitioned_table(frame, output_dir):
    write_table(frame(("A", 1, 1)), output_dir)
    with pytest.raises(ValueError, match="not partitioned"):
        write_runs(frame(("A", 2, 2)), output_dir)


def test_empty_extract_preserves_existing_snapshots(spark, frame, output_dir):
    write_snapshots(
        frame(("A", 1, 1), ("A", 2, 2), ("A", 2, 3), ("B", 2, 4)), output_dir, [1, 2]
    )
    original_files = sorted(Path(output_dir, "run_id=1").iterdir())
    write_snapshots(frame(("A", 2, 5)), output_dir, [2])
    write_snapshots(frame(), output_dir, [2, 3])
    assert _read_stored_rows(spark, output_dir) == [
        ("A", 1, 1),
        ("A", 2, 5),
        ("B", 2, 4),
    ]
    assert sorted(Path(output_dir, "run_id=1").iterdir()) == original_files


def test_interrupted_commit_recovers_without_losing_unchanged_creditors(
    spark, frame, output_dir, monkeypatch
):
    def delete_runs_and_crash(_, path, run_ids, **_options):
        write_runs(frame(), path, run_ids)
        raise Stopped

    write_snapshots(frame(("A", 1, 1), ("B", 1, 2)), output_dir, [1])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(sinks, "write_runs", delete_runs_and_crash)
        write_snapshots(frame(("A", 1, 3)), output_dir, [1])
    assert _read_stored_rows(spark, output_dir) == []
    write_snapshots(frame(("C", 2, 4)), output_dir, [2])
    assert _read_stored_rows(spark, output_dir) == [
        ("A", 1, 3),
        ("B", 1, 2),
        ("C", 2, 4),
    ]
    write_snapshots(
        frame(), output_dir, [1, 2], withdrawn=frame(("B", 1, 0), ("C", 2, 0))
    )
    assert _read_stored_rows(spark, output_dir) == [("A", 1, 3)]


def test_keyed_table_upserts_and_deletes_survive_compaction(spark, frame, output_dir):
    table = KeyedTable(spark, output_dir, ["cnpj"], max_updates=2)
    table.replace(frame(("A", 1, 1), ("A", 1, 2), ("B", 1, 3), ("C", 1, 4)))
    table.replace(frame(("A", 2, 5), ("D", 2, 6)))
    table.replace(
        frame(("A", 3, 7)), cleared=frame(("A", 3, 0), ("B", 3, 0), ("D", 3, 0))
    )
    assert rows(table.read()) == [("A", 3, 7), ("C", 1, 4)]
    assert rows(table.replace(frame(("B", 4, 8)))) == [("B", 4, 8)]
    assert rows(table.read()) == [("A", 3, 7), ("B", 4, 8), ("C", 1, 4)]
    assert (
        sum(name.endswith("full") for name in folders.list_names(spark, output_dir))
        == 2
    )


def test_uncommitted_upsert_is_not_visible(spark, frame, output_dir, monkeypatch):
    table = KeyedTable(spark, output_dir, ["cnpj"])
    table.replace(frame(("A", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folders, "mark", stop)
        table.replace(frame(("A", 2, 2)))
    table.replace(frame(("B", 3, 3)))
    assert rows(table.read()) == [("A", 1, 1), ("B", 3, 3)]


def test_rewrite_table_completes_interrupted_rewrite_first(spark, frame, output_dir):
    def increment_values():
        return spark.read.parquet(output_dir).selectExpr(
            "cnpj", "run_id", "value + 1 AS value"
        )

    def truncate_and_crash(_, path):
        write_table(frame(), path)
        raise Stopped

    write_table(frame(("A", 1, 1)), output_dir)
    with pytest.raises(Stopped):
        rewrite_table(spark, output_dir, increment_values, truncate_and_crash)
    rewrite_table(spark, output_dir, increment_values)
    assert _read_stored_rows(spark, output_dir) == [("A", 1, 3)]


def test_workspace_cleans_up_after_error(spark, frame):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = folders.list_names(spark, checkpoint_dir)
    with pytest.raises(Stopped), Workspace(spark) as workspace:
        assert rows(workspace.stage(frame(("A", 1, 1)))) == [("A", 1, 1)]
        stop()
    assert folders.list_names(spark, checkpoint_dir) == before


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_work_dir(spark, "job")
    second_dir = create_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_create_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_dir(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(Stopped):
        run_concurrently(spark, stop, lambda: results.append(spark.range(3).count()))
    assert results == [3]
