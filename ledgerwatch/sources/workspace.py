"""Temporary storage for intermediate tables, cleaned up when an operator finishes."""

import itertools
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import temporarily_enable_conf, create_work_dir
from ledgerwatch.sources import folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep tables with large values splittable and limit reader buffer sizes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace(ExitStack):
    """A new folder under `spark.checkpoint.dir` that is removed at the end of a `with` block.

    Inside the block, Spark also frees the shuffle files of every finished action: what they led
    to is in a table that survives the loss of executors. Whatever is to be read after the block
    must be written elsewhere, for instance by `sinks.stage`.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._root = create_work_dir(spark, "workspace")
        self._numbers = itertools.count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        self.enter_context(temporarily_enable_conf(self._spark, _SHUFFLE_CLEANUP_CONF))
        self.callback(folders.remove, self._spark, self._root)
        return self

    def new_folder(self) -> str:
        """Return an unused path inside the workspace."""
        return f"{self._root}/{next(self._numbers)}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Truncate the lineage of `df` by writing it to the workspace and reading it back."""
        path = self.new_folder()
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[staged_df] = path
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete staged tables that will not be read again."""
        for df in staged_dfs:
            folders.remove(self._spark, self._paths.pop(df))
