"""List, read and write files on shared storage as DataFrames, using Arrow on the executors."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources import folders
from ledgerwatch.tasks import files

_FILE_ENTRY_SCHEMA = "path string, is_folder boolean, modified_at timestamp"


def safe_name(*parts: ColumnOrName) -> Column:
    """Build a path-safe slug with a hash suffix to avoid collisions."""
    string_parts = [as_column(part).cast("string") for part in parts]
    slug = F.left(
        F.regexp_replace(F.concat_ws("-", *string_parts), "[^A-Za-z0-9]+", "-"),
        F.lit(80),
    )
    digest = F.left(F.sha2(F.to_json(F.array(*string_parts)), 256), F.lit(24))
    return F.ltrim(F.concat_ws("-", slug, digest), F.lit("-"))


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition with an explicit partition count, since path rows are tiny but I/O-bound."""
    return paths.repartition(get_shuffle_partitions(paths.sparkSession), "path")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-hidden files with their relative `path` and `modified_at`.

    One task lists the top level, then its entries are repartitioned and traversed in parallel.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = folders.resolve_arrow_uri(spark, folder)
    root = spark.sql(
        "SELECT '' AS path, true AS is_folder, timestamp(NULL) AS modified_at"
    )
    root_entries = root.mapInArrow(
        partial(files.open_folders, uri, False), _FILE_ENTRY_SCHEMA
    )
    return (
        _repartition_paths(root_entries)
        .mapInArrow(partial(files.open_folders, uri, True), _FILE_ENTRY_SCHEMA)
        .drop("is_folder")
    )


def _schema_with_content(df: DataFrame) -> str:
    return ", ".join([*map(" ".join, df.drop("content").dtypes), "content binary"])


def with_file_content(df: DataFrame, folder: str) -> DataFrame:
    """Add a `content` column read from each row's `path` under `folder`; null if unreadable."""
    fetch = partial(files.fetch, folders.resolve_arrow_uri(df.sparkSession, folder))
    return _repartition_paths(df).mapInArrow(fetch, _schema_with_content(df))


def deliver_files(df: DataFrame, folder: str) -> DataFrame:
    """Write files to their `path` under `folder` and return the rows with the stored `content`.

    Writes are lazy: evaluating the result atomically writes each file that is missing or `is_due`.
    """
    deliver = partial(files.deliver, folders.resolve_arrow_uri(df.sparkSession, folder))
    return df.mapInArrow(deliver, _schema_with_content(df))
