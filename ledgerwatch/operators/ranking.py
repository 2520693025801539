"""Select rows within groups without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task applies the limit
    before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def last_row_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the full row with the highest `order_by` value in each group."""
    return top_n_per_group(
        df, group_cols, [as_column(key).desc() for key in order_by], 1
    ).drop("place")


def last_values(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    order_by: ColumnOrName = "row_id",
) -> DataFrame:
    """Return `columns` from the row with the highest `order_by` in each group, including nulls.

    Unlike `last_row_per_group`, this needs no sort as long as the columns are fixed-width.
    """
    return df.groupBy(*group_cols).agg(
        *[F.max_by(name, order_by).alias(name) for name in columns]
    )
