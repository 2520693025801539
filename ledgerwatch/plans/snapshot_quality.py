"""Snapshot normalization and data quality checks for issues that a snapshot diff would miss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.base import exact_column, make_struct
from ledgerwatch.functions.money import is_plain_number, or_zero, total, two_decimals
from ledgerwatch.functions.text import clean_text, null_if_empty, trimmed
from ledgerwatch.operators.diff import align_snapshots
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import (
    get_columns_with_prefix,
    measure_columns,
    union_all,
)
from ledgerwatch.operators.snapshots import (
    SNAPSHOT_KEY,
    run_order_window,
    build_snapshot_index,
)
from ledgerwatch.schemas import ATTACHMENT_PREFIX, ITEM_IDENTIFIERS
from ledgerwatch.sources.tables import (
    ITEM_KEY,
    LINE_KEY,
    read_budget_lines,
    read_commitment_items,
    read_table,
)


def _is_number(column_name: str) -> Column:
    return is_plain_number(trimmed(exact_column(column_name)))


def numeric_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the numeric, blank and text values in each attachment column per snapshot.

    A single numeric value makes `normalize_snapshot` treat a column as numeric and coerce its
    text values to zero.
    """
    commitments_df = read_table(spark, input_dir, "stored_commitments")
    profiles = [
        make_struct(
            column_name=F.lit(name),
            numbers=F.count_if(_is_number(name)),
            blanks=F.count_if(clean_text(exact_column(name)) == ""),
        )
        for name in get_columns_with_prefix(commitments_df, ATTACHMENT_PREFIX)
    ]
    return (
        commitments_df.groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("row_count"), F.array(*profiles).alias("profiles"))
        .select(*SNAPSHOT_KEY, "row_count", F.inline("profiles"))
        .selectExpr(
            "*", "row_count - numbers - blanks AS texts", "numbers > 0 AS is_numeric"
        )
        .drop("row_count")
    )


def normalize_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize stored commitments for comparison: clean identifiers and zero-fill null amounts.

    Attachment columns have no declared type, so it is inferred per snapshot. If a column contains
    any number, all its values are formatted with two decimals and non-numeric values become
    '0.00'. Otherwise the values are cleaned as text.
    """
    commitments_df = read_table(spark, input_dir, "stored_commitments")
    attachment_columns = get_columns_with_prefix(commitments_df, ATTACHMENT_PREFIX)
    numeric_flags_df = commitments_df.groupBy(*SNAPSHOT_KEY).agg(
        F.array(*[F.bool_or(_is_number(name)) for name in attachment_columns]).alias(
            "is_numeric"
        )
    )

    def normalize_attachment(index: int, name: str) -> Column:
        value = exact_column(name)
        as_number = F.when(_is_number(name), two_decimals(trimmed(value))).otherwise(
            "0.00"
        )
        as_text = null_if_empty(clean_text(value))
        return (
            F.when(F.col("is_numeric")[index], as_number).otherwise(as_text).alias(name)
        )

    return join_lookup(commitments_df, numeric_flags_df, SNAPSHOT_KEY).select(
        "row_id",
        *SNAPSHOT_KEY,
        *[clean_text(name).alias(name) for name in ITEM_IDENTIFIERS],
        *[or_zero(name).alias(name) for name in measure_columns(commitments_df)],
        *[
            normalize_attachment(index, name)
            for index, name in enumerate(attachment_columns)
        ],
    )


def last_row_per_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the last row per snapshot and commitment item, and summarize the dropped duplicates."""
    items_df = read_commitment_items(spark, input_dir)
    amount_column = "val_empenhado_liquido"
    latest_amount = F.max_by(amount_column, "row_id")
    conflict_checks = [
        F.min(or_zero(name)) != F.max(or_zero(name))
        for name in measure_columns(items_df)
    ]
    return items_df.groupBy(*SNAPSHOT_KEY, *ITEM_KEY).agg(
        F.concat_ws("_", *ITEM_KEY).alias("item_key"),
        F.max("row_id").alias("row_id"),
        latest_amount.alias(amount_column),
        (F.count("*") - 1).alias("hidden_rows"),
        (total(amount_column) - or_zero(latest_amount)).alias("hidden_amount"),
        F.greatest(*conflict_checks).alias("conflicting"),
    )


def _compute_key_churn(df: DataFrame, keys: tuple[str, ...], dataset: str) -> DataFrame:
    pairs_df = build_snapshot_index(df).select(
        *SNAPSHOT_KEY, "previous_run_id", "row_count"
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    return (
        align_snapshots(df, pairs_df, keys)
        .groupBy(F.lit(dataset).alias("dataset"), *pairs_df.columns)
        .agg(
            F.count_if(in_new).alias("key_count"),
            F.count_if(~in_old).alias("added"),
            F.count_if(in_old & in_new).alias("common"),
            F.count_if(~in_new).alias("removed"),
        )
    )


def key_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count added, retained and removed keys per snapshot to detect truncated extracts."""
    return union_all(
        [
            _compute_key_churn(read_budget_lines(spark, input_dir), LINE_KEY, "budget"),
            _compute_key_churn(
                read_commitment_items(spark, input_dir), ITEM_KEY, "commitments"
            ),
        ]
    )


def measure_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find amount columns added or dropped between commitment snapshots, which the diff skips."""
    commitments_df = read_table(spark, input_dir, "stored_commitments")
    measure_stats = [
        make_struct(
            column_name=F.lit(name), filled_rows=F.count(name), total=total(name)
        )
        for name in measure_columns(commitments_df)
    ]
    is_new = F.col("now.filled_rows") > 0
    populated_stats = F.when(is_new, F.col("now")).otherwise(F.col("before"))
    return (
        build_snapshot_index(commitments_df, now=F.array(*measure_stats))
        .withColumn("before", F.lag("now").over(run_order_window()))
        .select(
            *SNAPSHOT_KEY, "previous_run_id", F.inline(F.arrays_zip("now", "before"))
        )
        .filter(is_new != (F.col("before.filled_rows") > 0))
        .select(
            *SNAPSHOT_KEY,
            "now.column_name",
            "previous_run_id",
            F.when(is_new, "new").otherwise("dropped").alias("drift"),
            populated_stats["filled_rows"].alias("filled_rows"),
            populated_stats["total"].alias("total"),
        )
    )
