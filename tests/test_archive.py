"""Tests for the snapshot archive: late-arriving runs, expiration and failure recovery."""

from datetime import timedelta
from pathlib import Path

import pytest

from ledgerwatch.plans import archive, archive_sql
from ledgerwatch.sources.sinks import write_runs
from tests.helpers import Stopped, assert_same_rows, rows, run_sql, stop
from tests.tables import BASE_TIMESTAMP, add_tables, read_rows


def test_late_runs_and_failure_before_registration_create_no_duplicates(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch
):
    def write_batch(is_late: bool) -> str:
        tables = {
            name: [
                r
                for r in read_rows(awkward_dir, name)
                if (r["run_id"] in (2, 8)) == is_late
            ]
            for name in ("stored_budget", "stored_commitments")
        }
        return add_tables(tmp_path / str(is_late), **tables)

    on_time_dir = write_batch(False)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(archive, "write_runs", stop)
        archive.archive_snapshots(spark, on_time_dir, output_dir)
    assert [path.name for path in Path(output_dir, "budget/archive").iterdir()] == [
        "rows"
    ]

    archive.archive_snapshots(spark, on_time_dir, output_dir)
    register_df = archive.archive_snapshots(spark, write_batch(True), output_dir)
    assert_same_rows(
        register_df, run_sql(awkward_dir, archive_sql.ARCHIVE_SNAPSHOTS_SQL)
    )
    stored_rows = read_rows(awkward_dir, "stored_budget")
    archived_df = spark.read.parquet(f"{output_dir}/budget/archive/rows")
    assert_same_rows(archived_df.select(*stored_rows[0]), stored_rows)


def test_interrupted_expiration_preserves_retained_snapshots(
    spark, input_dir, output_dir, monkeypatch
):
    # Run 3 is at local midnight, exactly at the start of the retention period.
    offset_hours = {1: -60, 2: -8.01, 3: -8, 4: 0, 5: 9}
    runs = [("A", run_id) for run_id in offset_hours] + [("left", 2), ("left", 2)]
    stored_rows = [
        {
            "cnpj": cnpj,
            "run_id": n,
            "data_hora_extracao": BASE_TIMESTAMP + timedelta(hours=offset_hours[n]),
        }
        for cnpj, n in runs
    ]
    add_tables(input_dir, stored_budget=stored_rows)
    archive_dir = f"{output_dir}/budget/archive"

    def drop_partition_and_fail(df, path, run_ids=()):
        if path.endswith("rows"):
            write_runs(df.limit(0), path, [2])
            raise Stopped
        write_runs(df, path, run_ids)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(archive, "write_runs", drop_partition_and_fail)
        archive.expire_snapshots(spark, input_dir, output_dir, BASE_TIMESTAMP.date())

    for _ in range(2):
        assert rows(
            archive.expire_snapshots(
                spark, input_dir, output_dir, BASE_TIMESTAMP.date()
            )
        ) == [
            *[("budget", "A", run_id, "expired", 1, 0) for run_id in (1, 2)],
            *[("budget", "A", run_id, "recent", 1, 1) for run_id in (3, 4, 5)],
            ("budget", "left", 2, "needed", 2, 2),
        ]
    retained_rows = read_rows(input_dir, "stored_budget")[2:]
    assert_same_rows(
        spark.read.parquet(f"{archive_dir}/rows").select(*retained_rows[0]),
        retained_rows,
    )
    assert (
        rows(spark.read.parquet(f"{archive_dir}/register"), "cnpj", "run_id")
        == runs[2:-1]
    )
