"""Input table readers. Each table is a `NAME.parquet` file or directory in the input directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.codes import normalize_key, item_code
from ledgerwatch.schemas import TABLE_SCHEMAS
from ledgerwatch.sources import folders
from ledgerwatch.sources.segments import SegmentedTable
from ledgerwatch.sources.sinks import create_empty_df, read_or_empty

STORED_TABLES = {"budget": "stored_budget", "commitments": "stored_commitments"}

# Partition column for responses whose request has no run ID. Not part of the table schema.
LANDING_DATE_COLUMN = "fetched_on"

LINE_KEY = ("dotacao",)
ITEM_KEY = ("cod_empenho", "dotacao_completa")


def table_path(folder: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{folder}/{name}.parquet"


def load_segmented_table(spark: SparkSession, folder: str, name: str) -> SegmentedTable:
    """Return a `SegmentedTable` over the current files. Snapshot tables may have extra columns."""
    allow_extra_columns = name in STORED_TABLES.values()
    return SegmentedTable(
        spark, table_path(folder, name), TABLE_SCHEMAS[name], allow_extra_columns
    )


def require_table(spark: SparkSession, folder: str, name: str) -> None:
    """Raise the same error as `read_table` if the table is missing."""
    if not folders.exists(spark, table_path(folder, name)):
        read_table(spark, folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a table, raising an error if it is missing or unreadable.

    Stored snapshots may have different extra columns. These are merged from the table's manifest
    and from the Parquet footers of any files the manifest does not cover.
    """
    path = table_path(folder, name)
    if name in STORED_TABLES.values() and not folders.is_file(spark, path):
        if (segmented_table := load_segmented_table(spark, folder, name)).segments:
            return segmented_table.read()
    try:
        df = spark.read.parquet(path).drop(LANDING_DATE_COLUMN)
    except AnalysisException as error:
        # An empty table partitioned by run contains only marker files.
        is_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if is_empty and folders.list_names(spark, path):
            return create_empty_df(spark, TABLE_SCHEMAS[name])
        raise
    if dict(df.dtypes).get("run_id") == "int":
        # When run_id is a partition column, Spark infers its type from the directory names.
        return df.withColumn("run_id", F.col("run_id").cast("bigint"))
    return df


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns, or return an empty DataFrame if it does not exist."""
    return read_or_empty(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def read_all_columns_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a table; if missing, return an empty DataFrame with its declared schema."""
    entry_names = folders.list_names(spark, table_path(folder, name))
    return (
        read_table(spark, folder, name)
        if entry_names
        else create_empty_df(spark, TABLE_SCHEMAS[name])
    )


def get_max_row_id(df: DataFrame) -> int:
    """Return the highest `row_id`, or 0 if there is none. New row IDs start after it."""
    return df.agg(F.max("row_id")).first()[0] or 0


def with_line_key(budget: DataFrame) -> DataFrame:
    """Normalize the `LINE_KEY` of budget rows for comparison."""
    return budget.withColumn("dotacao", normalize_key("dotacao"))


def with_item_key(commitments: DataFrame) -> DataFrame:
    """Normalize the `ITEM_KEY` of commitment rows for comparison."""
    return commitments.withColumns(
        {
            "cod_empenho": item_code("cod_empenho"),
            "dotacao_completa": normalize_key("dotacao_completa"),
        }
    )


def read_budget_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored budget rows with normalized keys."""
    return with_line_key(read_table(spark, folder, "stored_budget"))


def read_commitment_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored commitment rows with normalized keys."""
    return with_item_key(read_table(spark, folder, "stored_commitments"))
