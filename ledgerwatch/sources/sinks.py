"""Parquet sinks that are safe to retry after an interruption. Each table has a single writer."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.base import exact_column
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import order_columns, union_all
from ledgerwatch.schemas import SNAPSHOT_KEY
from ledgerwatch.session import create_work_dir
from ledgerwatch.sources import folders

# A page is the smallest unit Parquet reads, so small pages let creditor filters skip more data.
_SHORT_PAGES = {"parquet.page.row.count.limit": "2000"}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the `schema` columns of a table, or return an empty DataFrame if it does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).parquet(path)
    if df.columns == schema.names:
        return df
    return df.select(*map(exact_column, schema.names))


def list_stored_run_ids(spark: SparkSession, path: str) -> set[int]:
    """Return the partition values of a table partitioned by `run_id`."""
    names = [
        name for name in folders.list_names(spark, path) if not folders.is_hidden(name)
    ]
    if not all(name.startswith("run_id=") for name in names):
        raise ValueError(f"{path} is not partitioned by run_id")
    return {int(name.removeprefix("run_id=")) for name in names}


def read_all_columns(
    spark: SparkSession, path: str, run_ids: Iterable[int]
) -> DataFrame:
    """Read the given run partitions, merging their schemas."""
    partition_paths = [f"{path}/run_id={run_id}" for run_id in sorted(run_ids)]
    df = spark.read.option("basePath", path).parquet(*partition_paths, mergeSchema=True)
    return df.withColumn("run_id", F.col("run_id").cast("bigint"))


def write_table(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the whole table, even if `frame` is empty, and read it back."""
    writer = frame.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by or None)
    return read_or_empty(frame.sparkSession, path, frame.schema)


def write_runs(
    frame: DataFrame, path: str, run_ids: Iterable[int] = (), **options: str
) -> None:
    """Overwrite the run partitions in `frame`, and truncate any others listed in `run_ids`.

    A partition is truncated only after the write confirms it has no new rows. `options` are passed
    to the writer.
    """
    spark = frame.sparkSession
    partition_paths = [
        f"{path}/run_id={run_id}"
        for run_id in list_stored_run_ids(spark, path).intersection(run_ids)
    ]
    files_before_write = {
        folder: folders.list_names(spark, folder) for folder in partition_paths
    }
    writer = frame.write.options(partitionOverwriteMode="dynamic", **options)
    writer.parquet(path, mode="overwrite", partitionBy="run_id")
    for folder, file_names in files_before_write.items():
        if folders.list_names(spark, folder) == file_names:
            write_table(create_empty_df(spark, frame.drop("run_id").schema), folder)


def write_snapshots(
    rows: DataFrame,
    path: str,
    run_ids: Iterable[int],
    withdrawn: DataFrame | None = None,
) -> None:
    """Upsert snapshots into a table partitioned by run. All `rows` must belong to `run_ids`.

    Other runs are not touched. In a rewritten run, a creditor with no new rows keeps its snapshot
    unless it is listed in `withdrawn`. Existing runs go through `rewrite_table`, so an interruption
    loses no data. Files are sorted by creditor, so a creditor filter skips most row groups.
    """
    spark = rows.sparkSession
    recover_pending_rewrites(spark, path, write_clustered)
    if not (existing_run_ids := list_stored_run_ids(spark, path).intersection(run_ids)):
        write_clustered(rows, path)
        return
    replaced_keys_df = rows.select(*SNAPSHOT_KEY)
    if withdrawn is not None:
        replaced_keys_df = replaced_keys_df.union(withdrawn.select(*SNAPSHOT_KEY))
    existing_df = read_all_columns(spark, path, existing_run_ids)
    rows = union_all(
        [
            rows,
            join_lookup(
                existing_df, replaced_keys_df.distinct(), SNAPSHOT_KEY, "left_anti"
            ),
        ]
    )
    rewrite_table(
        spark, path, lambda: rows, partial(write_clustered, run_ids=existing_run_ids)
    )


def write_clustered(rows: DataFrame, path: str, run_ids: Iterable[int] = ()) -> None:
    """Call `write_runs` with rows clustered by creditor to enable data skipping."""
    write_runs(
        rows.sortWithinPartitions("run_id", "cnpj"), path, run_ids, **_SHORT_PAGES
    )


def stage(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of `frame` by writing it to the shared work directory.

    This also gives Spark accurate size statistics, so it can broadcast a small result in joins.
    """
    return write_table(frame, create_work_dir(frame.sparkSession, "stage"))


def recover_pending_rewrites(
    spark: SparkSession, path: str, write: Callable = write_table
) -> None:
    """Complete any interrupted `rewrite_table` call for the table."""
    staging_dir = f"{path}.drafts"
    names = folders.list_names(spark, staging_dir)
    for name in names:
        if f"{name}.ready" in names and f"{name}.done" not in names:
            write(spark.read.parquet(f"{staging_dir}/{name}"), path)
            folders.mark(spark, f"{staging_dir}/{name}.done")


def rewrite_table(
    spark: SparkSession,
    path: str,
    rows: Callable[[], DataFrame],
    write: Callable = write_table,
) -> None:
    """Overwrite a table (or some runs, with `write_runs`) with `rows()` derived from that table.

    Overwrites are not atomic and the data has no other copy, so it is first staged next to the
    table. An interrupted rewrite is recovered from staging before the next one reads anything.
    """
    recover_pending_rewrites(spark, path, write)
    staging_path = f"{path}.drafts/{uuid.uuid4().hex}"
    write_table(rows(), staging_path)
    folders.mark(spark, f"{staging_path}.ready")
    recover_pending_rewrites(spark, path, write)
    folders.remove(spark, staging_path)


class KeyedTable:
    """A merge-on-read table in which all rows of a key, such as a creditor, are replaced together.

    Each upsert writes a numbered version directory that becomes visible once marked complete, so
    its cost scales with the rows replaced and partial writes are never read. Reads take each key
    from the latest version that contains it. After `max_updates` upserts the table is compacted and
    sorted by key, so key filters skip most of the data. Superseded versions are not read again and
    can be left to the storage retention policy.

    Keys must not be null. If `schema` is given, the table can be read before the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_updates: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = schema
        self._max_updates = max_updates

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Return the current rows by merging updates into the latest full version."""
        version_dfs = [
            self._spark.read.parquet(f"{self._path}/{name}")
            for name in self._versions()
        ]
        if not version_dfs and self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        base_df, *update_dfs = version_dfs or [
            create_empty_df(self._spark, self._schema)
        ]
        if not update_dfs:
            return base_df
        changes_df = union_all(
            df.withColumn("_update", F.lit(i)) for i, df in enumerate(update_dfs)
        )
        latest_df = changes_df.groupBy(*self._keys).agg(
            F.max("_update").alias("_update")
        )
        unchanged_df = join_lookup(base_df, latest_df, self._keys, "left_anti")
        upserted_df = join_lookup(
            changes_df.filter("_is_row"), latest_df, latest_df.columns, "left_semi"
        )
        return order_columns(
            union_all([unchanged_df, upserted_df.drop("_update", "_is_row")]),
            base_df.columns,
        )

    def replace(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert `rows` by key and read the written rows back.

        Existing rows for keys in `cleared` are deleted even if they have no replacements.
        """
        update_count = len(self._versions()) - 1
        if update_count < 0:
            return self._add_version(rows, "full")
        if update_count >= self._max_updates:
            self._add_version(self.read().orderBy(*self._keys), "full")
        change_dfs = [rows.withColumn("_is_row", F.lit(True))]
        if cleared is not None:
            change_dfs.append(
                cleared.select(*self._keys, F.lit(False).alias("_is_row"))
            )
        return (
            self._add_version(union_all(change_dfs), "update")
            .filter("_is_row")
            .drop("_is_row")
        )

    def _versions(self) -> list[str]:
        """List the latest committed full version, followed by its committed updates."""
        versions = []
        for name in reversed(folders.list_names(self._spark, self._path)):
            if folders.exists(self._spark, f"{self._path}/{name}/_COMPLETE"):
                versions.insert(0, name)
                if name.endswith("full"):
                    break
        return versions

    def _add_version(self, rows: DataFrame, kind: str) -> DataFrame:
        names = folders.list_names(self._spark, self._path)
        next_version = (
            max((int(name[:10]) for name in names if name[:10].isdigit()), default=0)
            + 1
        )
        version_dir = f"{self._path}/{next_version:010d}-{kind}"
        written_df = write_table(rows, version_dir)
        folders.mark(self._spark, f"{version_dir}/_COMPLETE")
        return written_df
