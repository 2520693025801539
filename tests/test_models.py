"""Tests for model accuracy on held-out snapshots and for data leakage from those snapshots."""

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.plans import models
from ledgerwatch.plans.shared_sql import (
    ITEM_JOIN_CONDITION,
    LINE_JOIN_CONDITION,
    WATCHED_AMOUNT_CHANGED,
    build_statement,
)
from tests.helpers import assert_same_rows, collect_dicts, rows, run_sql
from tests.tables import add_rows, add_tables, read_rows


def test_change_probabilities_meet_auc_and_calibration_thresholds(spark, large_dir):
    predictions = pd.DataFrame(
        collect_dicts(models.predict_budget_changes(spark, large_dir))
    )
    n_changed = predictions.changed.sum()
    n_unchanged = (~predictions.changed).sum()
    rank_sum = predictions.probability.rank()[predictions.changed].sum()
    assert (rank_sum - n_changed * (n_changed + 1) / 2) / (
        n_changed * n_unchanged
    ) >= 0.7
    assert predictions.probability.mean() == pytest.approx(
        predictions.changed.mean(), abs=0.05
    )


def test_forecasts_outperform_previous_share_baseline(spark, large_dir):
    forecasts = pd.DataFrame(
        collect_dicts(models.forecast_settled_share(spark, large_dir))
    )
    model_mse, baseline_mse = (
        np.mean((forecasts[name] - forecasts.actual_share) ** 2)
        for name in ("forecast_share", "previous_share")
    )
    assert model_mse <= 0.75 * baseline_mse


def _settled_share_sql(alias: str) -> str:
    return f"least(1, greatest(0, {alias}.val_liquidado::DOUBLE / {alias}.val_total_empenhado::DOUBLE))"


HELD_OUT_LINES_SQL = f"""
    SELECT n.cnpj, n.dotacao, {WATCHED_AMOUNT_CHANGED} AS changed
    FROM budget_lines n JOIN budget_lines o ON {LINE_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    WHERE n.next_run_id IS NULL"""
HELD_OUT_ITEMS_SQL = f"""
    SELECT n.cnpj, n.cod_empenho, n.dotacao_completa, {_settled_share_sql("o")} AS previous_share,
        {_settled_share_sql("n")} AS actual_share
    FROM commitment_items n JOIN commitment_items o ON {ITEM_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    WHERE n.next_run_id IS NULL AND n.val_total_empenhado > 0 AND o.val_total_empenhado > 0
        AND n.val_liquidado IS NOT NULL AND o.val_liquidado IS NOT NULL"""


@pytest.mark.parametrize(
    "job, held_out, table, amount, outcome",
    [
        (
            models.predict_budget_changes,
            HELD_OUT_LINES_SQL,
            "stored_budget",
            "val_congelado",
            "changed",
        ),
        (
            models.forecast_settled_share,
            HELD_OUT_ITEMS_SQL,
            "stored_commitments",
            "val_liquidado",
            "actual_share",
        ),
    ],
    ids=["changes", "shares"],
)
def test_held_out_amounts_do_not_leak_into_predictions(
    spark, awkward_dir, input_dir, job, held_out, table, amount, outcome
):
    original_df = job(spark, awkward_dir)
    prediction_col = original_df.columns[-1]
    assert_same_rows(
        original_df.drop(prediction_col),
        run_sql(awkward_dir, build_statement(held_out)),
    )
    assert all(0 <= value <= 1 for (value,) in rows(original_df, prediction_col))

    stored_rows = sorted(read_rows(awkward_dir, table), key=lambda row: row["run_id"])
    latest_run_ids = {row["cnpj"]: row["run_id"] for row in stored_rows}
    for row in stored_rows:
        if row["run_id"] == latest_run_ids[row["cnpj"]] and row[amount] is not None:
            row[amount] = "0.77"
    add_rows(input_dir, table, stored_rows)
    modified_df = job(spark, input_dir)
    assert rows(modified_df.drop(outcome)) == rows(original_df.drop(outcome))
    assert rows(modified_df) != rows(original_df)


def test_anomalies_are_relative_to_each_budget_line_history(spark, input_dir):
    deltas_by_line = {
        "always large": [
            90_000,
            110_000,
            100_000,
            95_000,
            105_000,
            99_000,
            101_000,
            100_000,
        ],
        "jumps": [10, 12, 9, 11, 10, 12, 9, 20_000],
        **{f"steady {n}": [10, 12, 9, 11, 10, 12, 9, 11] for n in range(8)},
    }
    budget_rows = [
        {"run_id": run_id, "dotacao": key, "val_disponivel": sum(deltas[:run_id])}
        for key, deltas in deltas_by_line.items()
        for run_id in range(len(deltas) + 1)
    ]
    new_creditor_rows = [
        {"cnpj": "B", "cod_empenho": None, "val_total_empenhado": None}
    ]
    add_tables(
        input_dir, stored_budget=budget_rows, stored_commitments=new_creditor_rows
    )
    actual = rows(
        models.unusual_changes(spark, input_dir),
        "cnpj",
        "digest_rank",
        "dotacao",
        "unusual",
    )
    assert actual[0] == ("A", 1, "jumps", True)
    assert [rank for cnpj, rank, _, _ in actual if cnpj == "A"] == [*range(1, 11)]
    assert actual[-1] == ("B", 1, "", False)
    assert not any(unusual for *_, unusual in actual[1:])
