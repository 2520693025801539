"""Index and select the snapshots in a table. A snapshot is all rows for one creditor and run.

Windows here operate on one row per snapshot, so a creditor's window size is bounded by the number
of runs, regardless of how many rows the creditor has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch.functions.base import exact_column
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import last_values
from ledgerwatch.operators.shaping import order_columns
from ledgerwatch.schemas import SNAPSHOT_KEY
from ledgerwatch.sources.sinks import stage

DIGEST_TYPE = "decimal(38,0)"


def run_order_window(*partition_cols: str) -> WindowSpec:
    """Return a window over a creditor's runs, with optional `partition_cols` such as a line key."""
    return Window.partitionBy("cnpj", *partition_cols).orderBy("run_id")


def content_digest(columns: Sequence[str], *extra_cols: Column) -> Column:
    """Aggregate rows into an order-independent checksum of their values.

    The digest is a sum of row hashes, so duplicate rows count and partial digests add up to the
    full digest. Values are hashed with their column name and nulls are skipped, so neither column
    order nor all-null columns affect the result.
    """
    values = [(name, exact_column(name)) for name in sorted(columns)]
    hash_inputs = [
        part
        for name, value in values
        for part in (F.when(value.isNotNull(), name), value)
    ]
    return F.sum(F.xxhash64(*hash_inputs, *extra_cols).cast(DIGEST_TYPE))


def find_changed_snapshots(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `incoming` snapshots that are new or whose `row_count` or `digest` has changed."""
    version_cols = [*SNAPSHOT_KEY, "row_count", "digest"]
    return incoming.select(*version_cols).join(
        existing.select(*version_cols), version_cols, "left_anti"
    )


def find_withdrawn_snapshots(
    existing: DataFrame, incoming: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Return `existing` snapshots of the redelivered `run_ids` that are missing from `incoming`."""
    existing_keys = existing.filter(F.col("run_id").isin(*run_ids)).select(
        *SNAPSHOT_KEY
    )
    return existing_keys.join(
        incoming.select(*SNAPSHOT_KEY), [*SNAPSHOT_KEY], "left_anti"
    )


def summarize_snapshots(
    df: DataFrame, measures: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per snapshot with `row_count`, each measure's maximum and the `aggregates`.

    A measure is null only if it is null in every row of the snapshot, so comparison pairs can be
    built from either the summaries or the original rows.
    """
    agg_exprs = {
        "row_count": F.count("*"),
        **{name: F.max(name) for name in measures},
        **aggregates,
    }
    return df.groupBy(*SNAPSHOT_KEY).agg(
        *[value.alias(name) for name, value in agg_exprs.items()]
    )


def build_snapshot_index(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per snapshot with `row_count`, the `aggregates` and its sequence position.

    `run_seq` starts at 1 for each creditor. `previous_run_id` is null for the creditor's first
    snapshot, and `next_run_id` for the last.
    """
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    return (
        df.groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("row_count"), *agg_exprs)
        .select(
            "*",
            F.row_number().over(run_order_window()).alias("run_seq"),
            F.lag("run_id").over(run_order_window()).alias("previous_run_id"),
            F.lead("run_id").over(run_order_window()).alias("next_run_id"),
        )
    )


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the `run_id` of each creditor's latest snapshot."""
    return df.groupBy("cnpj").agg(F.max("run_id").alias("run_id"))


def collect_run_ids(df: DataFrame, *columns: str) -> list[int]:
    """Collect the distinct run IDs in `columns`. The list grows with time, not with data volume."""
    runs = df.select(F.explode(F.array(*columns)).alias("run_id"))
    return sorted(runs.agg(F.collect_set("run_id")).first()[0])


def filter_to_snapshots(
    df: DataFrame, snapshots: DataFrame, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Filter to the given snapshots, scanning only their runs. Pass `run_ids` if already known."""
    run_ids = collect_run_ids(snapshots, "run_id") if run_ids is None else run_ids
    pruned = df.filter(F.col("run_id").isin(*run_ids))
    matched = join_lookup(
        pruned, snapshots.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"
    )
    return order_columns(matched, df.columns)


def get_latest_snapshots(df: DataFrame) -> DataFrame:
    """Return all rows of each creditor's latest snapshot.

    Snapshots are selected using only `cnpj` and `run_id`; other columns are read for those runs only.
    """
    return filter_to_snapshots(df, stage(get_latest_runs(df)))


def build_key_history(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the last row per snapshot and key, with `run_seq` and `next_run_id`."""
    index = build_snapshot_index(df).select(*SNAPSHOT_KEY, "run_seq", "next_run_id")
    return join_lookup(
        last_values(df, [*SNAPSHOT_KEY, *keys], columns), index, SNAPSHOT_KEY
    )


def join_preceding_snapshot(
    df: DataFrame, snapshots: DataFrame, *partition_cols: str
) -> DataFrame:
    """As-of join each row of `df` to the creditor's latest snapshot before its run.

    Both inputs have one row per creditor, `partition_cols` and run. The `preceding` struct holds
    the matched row of `snapshots`, and `own` holds the row for the same run; each is null if absent.
    """
    snapshot_structs = snapshots.select(
        *SNAPSHOT_KEY, *partition_cols, F.struct("*").alias("_snapshot")
    )
    latest = F.last("_snapshot", ignorenulls=True)
    window = run_order_window(*partition_cols)
    return (
        df.unionByName(snapshot_structs, allowMissingColumns=True)
        .withColumns(
            {
                "preceding": latest.over(
                    window.rangeBetween(Window.unboundedPreceding, -1)
                ),
                "own": latest.over(
                    window.rangeBetween(Window.currentRow, Window.currentRow)
                ),
            }
        )
        .filter(F.col("_snapshot").isNull())
        .drop("_snapshot")
    )
