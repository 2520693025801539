"""Joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` with few rows per key.

    Lookups grow with the data, so there is no broadcast hint: Spark broadcasts one only while its
    size is below the threshold. Above that, AQE skew handling splits a hot key across tasks, but
    only if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. A lookup that was just aggregated by `join_keys` breaks the first condition, and
    a downstream aggregation breaks the second. Adding the key hash to the join satisfies both.
    """
    key_hash = F.xxhash64(*join_keys)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *join_keys], how
    )
    return joined.drop(_KEY_HASH)
