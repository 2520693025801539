"""Approximate aggregates using mergeable sketches, which shuffle kilobytes instead of every key.

A theta sketch retains the smallest hashes of a set. It is exact for small sets and is unaffected
by row order or duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import canonical_code, unmask_case
from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.ranking import last_values
from ledgerwatch.operators.shaping import with_columns_evaluated_once
from ledgerwatch.plans.commitment_changes import (
    detect_commitment_changes,
    pair_commitment_snapshots,
)
from ledgerwatch.schemas import DELTA_TYPE, WATCHED_AMOUNTS
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.tables import (
    LINE_KEY,
    read_budget_lines,
    read_commitment_items,
    read_table,
)

# 2^14 hashes per set give a standard error of 0.8%.
THETA_LOG_SIZE = 14
# This size keeps the quantile rank error within about 0.05%.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _theta_sketch(column: Column) -> Column:
    return F.theta_sketch_agg(column, THETA_LOG_SIZE)


def _size(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch)


def approx_request_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct searches tracing would need, per run and cumulatively."""
    keys = {
        "commitments": canonical_code("cod_empenho"),
        "cases": unmask_case("cod_processo"),
    }
    per_run = (
        with_columns_evaluated_once(
            read_table(spark, input_dir, "stored_commitments"), **keys
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("row_count"),
            *[
                _theta_sketch(
                    F.when(F.col(name) != "", F.xxhash64("cnpj", name))
                ).alias(name)
                for name in keys
            ],
        )
    )
    run_window = Window.orderBy("run_id")
    cumulative_sketches = {
        f"{name}_so_far": F.theta_union_agg(name, THETA_LOG_SIZE).over(run_window)
        for name in keys
    }
    estimates = {name: _size(name) for name in (*keys, *cumulative_sketches)}
    return per_run.withColumns(cumulative_sketches).withColumns(estimates)


def approx_snapshot_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each pair of runs.

    Uses two sketches per run: one of budget line keys, and one of keys with their amounts.
    """
    lines = read_budget_lines(spark, input_dir).select(
        "run_id",
        "row_id",
        F.xxhash64("cnpj", *LINE_KEY).alias("key"),
        F.xxhash64("cnpj", *LINE_KEY, *map(or_zero, WATCHED_AMOUNTS)).alias("content"),
    )
    per_run = (
        last_values(lines, ["run_id", "key"], ["content"])
        .groupBy("run_id")
        .agg(*[_theta_sketch(F.col(name)).alias(name) for name in ("key", "content")])
    )

    def jaccard(name: str) -> Column:
        a, b = F.col(name), F.col("later")[name]
        union = F.theta_union(a, b, THETA_LOG_SIZE)
        intersection = F.theta_intersection(F.theta_intersection(a, b), union)
        return (_size(intersection) / _size(union)).alias(f"{name}_overlap")

    later_runs = Window.orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    sketches = stage(per_run)
    pairs = (
        sketches.select(
            "run_id", F.collect_list("run_id").over(later_runs).alias("later_ids")
        )
        .select("run_id", F.explode("later_ids").alias("run_b"))
        .join(sketches, "run_id")
        .join(
            sketches.selectExpr("run_id AS run_b", "struct(key, content) AS later"),
            "run_b",
        )
    )
    return pairs.select(
        F.col("run_id").alias("run_a"), "run_b", jaccard("key"), jaccard("content")
    )


def approx_change_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of absolute commitment changes per amount field, to tune alert thresholds.

    Changes are sketched as integer cents, so every quantile is an observed value.
    """
    items = read_commitment_items(spark, input_dir)
    abs_delta = F.abs(F.col("new_amount") - F.col("old_amount"))
    sketch = F.kll_sketch_agg_bigint(
        (abs_delta * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )

    def get_quantile(probability: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability))
        return (cents.cast("decimal(19,0)") / 100).cast(DELTA_TYPE)

    return (
        detect_commitment_changes(items, pair_commitment_snapshots(items))
        .filter(~F.col("added"))
        .groupBy("campo_alterado")
        .agg(
            F.count("*").alias("changes"),
            F.max(abs_delta).alias("largest"),
            sketch.alias("sketch"),
        )
        .withColumns(
            {name: get_quantile(probability) for name, probability in QUANTILES.items()}
        )
        .drop("sketch")
    )
