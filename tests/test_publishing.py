"""Tests that persistent tables match across full, incremental, late and repeated loads."""

import pytest

from ledgerwatch.plans import items, publishing, publishing_sql
from tests.helpers import Stopped, assert_same_rows, run_sql, stop
from tests.tables import add_rows, read_rows

IN_ORDER_BATCHES = [(-1, 2, 3), (5, 7, 8, 9), ()]
OUT_OF_ORDER_BATCHES = [(-1, 3, 5, 7, 9), (2, 8), ()]


def _append_runs(source_dir, target_dir, run_ids):
    for name in ("stored_budget", "stored_commitments", "extraction_runs"):
        add_rows(
            target_dir,
            name,
            [row for row in read_rows(source_dir, name) if row["run_id"] in run_ids],
        )


@pytest.mark.parametrize(
    "name, deliveries",
    [
        ("publish_snapshot", OUT_OF_ORDER_BATCHES),
        ("publish_changes", IN_ORDER_BATCHES),
        ("merge_commitment_items", OUT_OF_ORDER_BATCHES),
    ],
)
def test_incremental_loads_match_full_load(
    spark, awkward_dir, tmp_path, output_dir, name, deliveries
):
    """Only the change report needs earlier runs in its input; the other jobs get each run once."""
    for batch_index, run_ids in enumerate(deliveries):
        input_dir = str(
            tmp_path
            / ("all runs" if name == "publish_changes" else str(min(batch_index, 1)))
        )
        _append_runs(awkward_dir, input_dir, run_ids)
        result_df = getattr(publishing, name)(spark, input_dir, output_dir)
    assert_same_rows(
        result_df, run_sql(awkward_dir, getattr(publishing_sql, f"{name.upper()}_SQL"))
    )


@pytest.mark.parametrize("step", ["last_values", "join_lookup"])
def test_merge_interrupted_before_or_after_register_write_does_not_double_count(
    spark, awkward_dir, input_dir, output_dir, monkeypatch, step
):
    _append_runs(awkward_dir, input_dir, OUT_OF_ORDER_BATCHES[0])
    publishing.merge_commitment_items(spark, input_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(items, step, stop)
        publishing.merge_commitment_items(spark, awkward_dir, output_dir)
    merged_df = publishing.merge_commitment_items(spark, awkward_dir, output_dir)
    assert_same_rows(
        merged_df, run_sql(awkward_dir, publishing_sql.MERGE_COMMITMENT_ITEMS_SQL)
    )
