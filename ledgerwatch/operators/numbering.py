"""Row numbers and running totals over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName
from ledgerwatch.sources import sinks


def number_rows(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    weight: Column | int = 1,
    stage: Callable[[DataFrame], DataFrame] = sinks.stage,
) -> DataFrame:
    """Number the rows of each group from 1, or compute a running total of `weight` if given.

    Rows are range-partitioned and numbered within each partition, so a large group is spread over
    many tasks. A group that spans partitions is then offset by its total in the earlier ones. Range
    boundaries are sampled, which costs an extra scan of `frame`, and are pinned by `stage`.
    """

    def running_total(
        partition_cols: Sequence[str], *order_cols: ColumnOrName
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("_size").over(window.rowsBetween(Window.unboundedPreceding, 0))

    partitioned = frame.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = stage(partitioned).withColumns(
        {"_group": F.struct(F.lit(0), *group), "_size": F.lit(weight)}
    )
    segment_keys = ["_group", "_range"]
    # Only a partition's first group can need an offset, so this has at most one row per partition.
    offsets = (
        staged.groupBy(*segment_keys)
        .agg(F.sum("_size").alias("_size"))
        .select(
            *segment_keys,
            (running_total(["_group"], "_range") - F.col("_size")).alias("_before")
        )
        .filter(F.col("_before") != 0)
    )
    return (
        staged.withColumn(name, running_total(segment_keys, *order))
        .join(F.broadcast(offsets), segment_keys, "left")
        .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0)))
        .drop(*segment_keys, "_size", "_before")
    )
