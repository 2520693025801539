"""Compare sketch estimates with exact results on datasets large enough to trigger sampling."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ledgerwatch.plans import estimates
from tests.helpers import collect_dicts, rows
from tests.tables import add_rows

LARGE_COUNT = 40_000


def test_request_volume_counts_distinct_searches(spark, input_dir):
    edge_case_rows = [
        *[
            {"cod_empenho": code, "cod_processo": "1.2"}
            for code in ("007.0", " 7", "", None)
        ],
        {"cnpj": "B", "cod_empenho": "7", "cod_processo": "./-"},
    ]
    bulk_rows = [
        {"run_id": 2, "cod_empenho": str(n), "cod_processo": "1-2"}
        for n in range(LARGE_COUNT)
    ]
    shifted_rows = [
        {"run_id": 3, "cod_empenho": f"{n + LARGE_COUNT // 2}.0"}
        for n in range(LARGE_COUNT)
    ]
    add_rows(input_dir, "stored_commitments", edge_case_rows + bulk_rows + shifted_rows)
    actual = rows(estimates.approx_request_volume(spark, input_dir))
    approx_counts = {n: pytest.approx(n * LARGE_COUNT, rel=0.03) for n in (1, 1.5)}
    assert actual == [
        (1, 5, 2, 1, 2, 1),
        (2, LARGE_COUNT, approx_counts[1], 1, approx_counts[1], 1),
        (3, LARGE_COUNT, approx_counts[1], 0, approx_counts[1.5], 1),
    ]

    add_rows(input_dir, "stored_commitments", bulk_rows[::-3])
    with_duplicates = rows(estimates.approx_request_volume(spark, input_dir))
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]


def test_snapshot_overlap_estimates_key_and_content_similarity(spark, input_dir):
    def make_rows(run_id, keys, amount_fn):
        return [
            {"run_id": run_id, "dotacao": f" {n}", "val_reduzido": amount_fn(n)}
            for n in keys
        ]

    superseded_rows = make_rows(2, range(LARGE_COUNT // 2), lambda n: 5)
    equivalent_runs = (
        make_rows(1, range(LARGE_COUNT), lambda n: None)
        + superseded_rows
        + make_rows(2, range(LARGE_COUNT), lambda n: 0)
    )
    shifted_rows = make_rows(
        3, range(LARGE_COUNT // 2, LARGE_COUNT * 3 // 2), lambda n: n % 2
    )
    add_rows(
        input_dir,
        "stored_budget",
        equivalent_runs + shifted_rows + make_rows(4, [-1], lambda n: 0),
    )
    partial_overlap = (pytest.approx(1 / 3, abs=0.02), pytest.approx(1 / 7, abs=0.02))
    assert rows(estimates.approx_snapshot_overlap(spark, input_dir)) == [
        (1, 2, 1.0, 1.0),
        (1, 3, *partial_overlap),
        (1, 4, 0.0, 0.0),
        (2, 3, *partial_overlap),
        (2, 4, 0.0, 0.0),
        (3, 4, 0.0, 0.0),
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, input_dir):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randrange(1, 10 ** rng.randrange(2, 18))) / 100
        for _ in range(LARGE_COUNT)
    ]
    before = [
        {"run_id": 1, "cod_empenho": str(n), "val_liquidado": amount}
        for n, amount in enumerate(amounts)
    ]
    after = [
        {**row, "run_id": 2, "val_liquidado": 0, "val_pago_restos": 1} for row in before
    ]
    add_rows(input_dir, "stored_commitments", before + after)

    (actual,) = collect_dicts(estimates.approx_change_quantiles(spark, input_dir))
    amounts.sort()
    assert [*actual.values()][:3] == ["valLiquidado", LARGE_COUNT, amounts[-1]]
    for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        lower_rank = bisect_left(amounts, actual[name])
        upper_rank = bisect_right(amounts, actual[name])
        assert lower_rank < upper_rank
        assert (
            lower_rank / LARGE_COUNT - 0.005
            <= quantile
            <= upper_rank / LARGE_COUNT + 0.005
        )
