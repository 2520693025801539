"""Keyed comparison of snapshots.

Every comparison has two steps. First, a small pairs table maps each snapshot (`cnpj`, `run_id`) to
its baseline (`previous_run_id`). Then `align_snapshots` puts both sides of every key on one row.
The latest report, backfills, catch-up runs and late-arriving data differ only in their pairs.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.base import make_struct
from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    run_order_window,
    collect_run_ids,
    build_snapshot_index,
)
from ledgerwatch.sources.sinks import stage


def pair_consecutive_snapshots(
    df: DataFrame, optional_measures: Sequence[str] = (), latest_only: bool = False
) -> DataFrame:
    """Pair every snapshot, or only each creditor's latest, with the previous snapshot.

    An optional measure is all null in a snapshot whose sheet lacked the column. Each pair flags
    which `optional_measures` are present on both sides; see `is_measure_comparable`.
    """
    index = build_snapshot_index(
        df, **{f"has_{name}": F.count(name) > 0 for name in optional_measures}
    )
    comparable_flags = [
        (
            F.col(f"has_{name}")
            & F.lag(f"has_{name}", 1, False).over(run_order_window())
        ).alias(f"both_have_{name}")
        for name in optional_measures
    ]
    pairs = index.select(
        *SNAPSHOT_KEY, "previous_run_id", "next_run_id", *comparable_flags
    )
    if latest_only:
        pairs = pairs.filter(F.col("next_run_id").isNull())
    return pairs.drop("next_run_id")


def collect_paired_run_ids(pairs: DataFrame) -> list[int]:
    """Collect the run IDs on either side of any pair. Only these run partitions need to be read."""
    return collect_run_ids(pairs, "run_id", "previous_run_id")


def get_previous_snapshots(pairs: DataFrame) -> DataFrame:
    """Return the `cnpj` and `run_id` of each pair's previous snapshot, where one exists."""
    return pairs.select("cnpj", F.col("previous_run_id").alias("run_id")).dropna()


def filter_to_paired_runs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter to the runs in `pairs`. The predicate is pushed down for partition pruning."""
    return df.filter(F.col("run_id").isin(collect_paired_run_ids(pairs)))


def prepare_latest_comparison(
    df: DataFrame, optional_measures: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and pairs needed to compare each creditor's last two snapshots.

    Only `cnpj` and `run_id` are read from the rest of the history.
    """
    pairs = pair_consecutive_snapshots(df, latest_only=True)
    if optional_measures:
        df = filter_to_paired_runs(df, pairs)
        return df, stage(
            pair_consecutive_snapshots(df, optional_measures, latest_only=True)
        )
    pairs = stage(pairs)
    return filter_to_paired_runs(df, pairs), pairs


def align_snapshots(
    df: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = (),
    context_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair and key found on either side, deduplicated by highest `row_id`.

    The output has the pair's columns, the keys, `in_old` and `in_new`, the new row's `row_id`,
    `measures` and `context_cols`, and the old row's measures; see `old`.

    The snapshots are never joined with each other. Each row is tagged with its side of the pair,
    and a single aggregation deduplicates keys and combines the sides, so a key with millions of
    duplicates is reduced before the shuffle. No sort is needed as long as `measures` and
    `context_cols` are fixed-width; join string columns back on `row_id` instead.
    """
    sides = F.array(
        make_struct(_side_run_id="run_id", _is_new=F.lit(True)),
        make_struct(_side_run_id="previous_run_id", _is_new=F.lit(False)),
    )
    projected = df.select(
        "cnpj",
        F.col("run_id").alias("_side_run_id"),
        "row_id",
        *keys,
        *measures,
        *context_cols,
    )
    tagged = join_lookup(
        projected, pairs.select("*", F.inline(sides)), ["cnpj", "_side_run_id"]
    )
    is_new = F.col("_is_new")
    new_row_id = F.when(is_new, F.col("row_id"))
    old_row_id = F.when(~is_new, F.col("row_id"))
    return tagged.groupBy(*keys, *pairs.columns).agg(
        F.bool_or(~is_new).alias("in_old"),
        F.bool_or(is_new).alias("in_new"),
        F.max(new_row_id).alias("row_id"),
        *[F.max_by(name, old_row_id).alias(f"old_{name}") for name in measures],
        *[
            F.max_by(name, new_row_id).alias(name)
            for name in (*measures, *context_cols)
        ],
    )


def old(measure: str) -> Column:
    """Return a measure's value in the old snapshot."""
    return F.col(f"old_{measure}")


def delta(measure: str) -> Column:
    """Return new minus old, treating a null amount or a missing side as 0."""
    return or_zero(measure) - or_zero(old(measure))


def any_measure_changed(*measures: str) -> Column:
    """Check whether any measure changed, treating a null amount or a missing side as 0."""
    return reduce(
        operator.or_, (or_zero(name) != or_zero(old(name)) for name in measures)
    )


def is_measure_comparable(measure: str) -> Column:
    """Check whether an optional measure is present in both snapshots of the pair."""
    return F.col(f"both_have_{measure}")
