"""Helpers to select and reorder columns, union DataFrames and expand map columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from ledgerwatch.functions.base import ColumnOrName, exact_column, make_struct
from ledgerwatch.schemas import MEASURE_PREFIX

# Far wider than any real schema: exceeding this means values are being sent as field names.
MAX_COLUMNS = 100_000


def get_columns_with_prefix(frame: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with `prefix`, in schema order."""
    return [name for name in frame.columns if name.startswith(prefix)]


def measure_columns(frame: DataFrame) -> list[str]:
    """Return the names of the numeric columns that start with `MEASURE_PREFIX`."""
    names = get_columns_with_prefix(frame, MEASURE_PREFIX)
    return [
        name for name in names if isinstance(frame.schema[name].dataType, NumericType)
    ]


def order_columns(frame: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Reorder columns so that any `leading_cols` present come first, followed by the rest."""
    rank = {name: position for position, name in enumerate(leading_cols)}
    names = sorted(frame.columns, key=lambda name: rank.get(name, len(rank)))
    return frame.select(*map(exact_column, names))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown duplicates an ordinary computed column's expression into any filter on it.
    A generator's output is not inlined that way.
    """
    for name, column in columns.items():
        frame = frame.withColumn(name, F.explode(F.array(column)))
    return frame


def find_top_map_keys(
    frame: DataFrame, map_cols: Iterable[str], limit: int
) -> list[tuple[str, str]]:
    """Find the `limit` most frequent (map column, key) pairs in a single pass."""
    key_lists = F.array(
        *[make_struct(map=F.lit(name), keys=F.map_keys(name)) for name in map_cols]
    )
    keys = frame.select(F.inline(key_lists)).select(
        "map", F.explode("keys").alias("key")
    )
    top_keys = (
        keys.groupBy("map", "key")
        .count()
        .orderBy(F.desc("count"), "map", "key")
        .take(limit)
    )
    return [(map_col, key) for map_col, key, _ in top_keys]


def expand_map_columns(
    frame: DataFrame, prefixes: Mapping[str, str], commonest: int | None = None
) -> DataFrame:
    """Replace map columns with one column per key, named by the map's prefix and the key.

    Each column adds overhead to every row. With `commonest`, only that many of the most frequent
    keys are expanded, and any others remain in the maps. Expanding the result again completes it,
    even if it is a union of DataFrames that expanded different keys.

    Discovering the keys scans `frame`. Unless `spark.sql.caseSensitive` is on, Spark cannot store
    names that differ only in case; the later name then gets a suffix like `__2`, and `full_name`
    returns the original.
    """
    if not prefixes:
        return frame
    limit = MAX_COLUMNS if commonest is None else commonest
    top_keys = find_top_map_keys(frame, prefixes, limit + 1)
    if len(top_keys) > limit and commonest is None:
        raise ValueError(
            f"the records have over {MAX_COLUMNS} field names, too many for a table"
        )

    is_case_sensitive = frame.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    normalize_case = str if is_case_sensitive else str.lower
    columns = {
        name: exact_column(name) for name in frame.columns if name not in prefixes
    }
    used_names = set(
        map(normalize_case, columns if commonest is None else frame.columns)
    )
    existing_cols = {
        (field.metadata.get("map"), full_name(field)): field.name
        for field in frame.schema
    }
    selected_keys = sorted(top_keys[:limit])
    for map_col, key in selected_keys:
        base_name = prefixes[map_col] + key
        value = F.col(map_col)[key]
        if (name := existing_cols.get((map_col, base_name))) is not None:
            value = F.coalesce(columns[name], value)
        else:
            name, suffix = base_name, 1
            while normalize_case(name) in used_names:
                suffix += 1
                name = f"{base_name}__{suffix}"
            used_names.add(normalize_case(name))
        columns[name] = value.alias(name, metadata={"map": map_col, "name": base_name})
    if len(top_keys) > limit:
        for name in prefixes:
            expanded_keys = [key for map_col, key in selected_keys if map_col == name]
            columns[name] = drop_map_keys(name, expanded_keys).alias(name)
    return frame.select(*columns.values())


def full_name(field: StructField) -> str:
    """Return a column's name without any `expand_map_columns` suffix, even after write and read."""
    return field.metadata.get("name", field.name)


def get_expanded_columns(frame: DataFrame, map_col: str) -> list[str]:
    """Return the names of the columns that `expand_map_columns` created from `map_col`."""
    return [
        field.name for field in frame.schema if field.metadata.get("map") == map_col
    ]


def drop_map_keys(map_col: ColumnOrName, keys: Sequence[str]) -> Column:
    """Remove the given keys from a map."""
    return F.map_filter(map_col, lambda key, _: ~key.isin(*keys))
