"""Helpers for reading input tables as streams and processing all available data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.schemas import TABLE_SCHEMAS
from ledgerwatch.sources import folders
from ledgerwatch.sources.sinks import KeyedTable, create_empty_df, write_table
from ledgerwatch.sources.tables import LANDING_DATE_COLUMN, table_path

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream using its declared schema, regardless of file age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(input_dir, name)
    # A streaming source path must be a directory or a glob, so match a single file with a glob.
    if folders.is_file(spark, path):
        path = table_path(input_dir, f"{{{name}}}")
    return reader.parquet(path).drop(LANDING_DATE_COLUMN)


def process_available_batches(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call `process_batch` on each micro-batch of changes since the checkpoint in `folder`.

    The last batch may be replayed after an interruption, so `process_batch` must be idempotent.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, but the batch's joins need it to handle skew.
        conf = batch_df.sparkSession.conf
        previous_value = conf.get(_AQE_ENABLED_CONF)
        conf.set(_AQE_ENABLED_CONF, "true")
        try:
            process_batch(batch_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_CONF, previous_value)

    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process_batch_with_aqe)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def materialize_batch(batch_df: DataFrame, folder: str) -> DataFrame:
    """Write out a stateful stream's micro-batch so it can be read partially or more than once.

    Evaluating a batch commits the stream's state, which must happen once for every partition.
    """
    return write_table(batch_df, f"{folder}/last_batch")


def filter_by_keys(table: KeyedTable, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `table` that match a row of `keys_df` on all of its columns.

    The min/max range of the keys is pushed down to skip files and row groups outside it. A batch
    touches recent runs, windows and codes, so most of the history is not read.
    """
    df = table.read()
    bounds_df = keys_df.agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in keys_df.columns]
    )
    for name, (low, high) in bounds_df.toArrow().to_pylist()[0].items():
        df = df.filter(F.col(name).between(F.lit(low), F.lit(high)))
    return join_lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")


def maintain_summary_table(
    details_df: DataFrame,
    folder: str,
    group_columns: Sequence[str],
    detail_columns: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    merge_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Incrementally update and return a summary table keyed by `group_columns`.

    `details_df` is a streaming aggregate by `group_columns` and `detail_columns`. State stays at
    this finer grain, so no state row grows with its group. Each batch upserts the changed detail
    rows and recomputes the summaries of their groups.

    If `merge_aggs` is given, the stream is unaggregated and stateless: each batch is merged with
    the stored details using those aggregates, which must be idempotent.
    """
    spark = details_df.sparkSession
    keys = [*group_columns, *detail_columns]
    summary_schema = summarize(create_empty_df(spark, details_df.schema)).schema
    details_table = KeyedTable(spark, f"{folder}/details", keys, details_df.schema)
    summary_table = KeyedTable(
        spark, f"{folder}/summary", group_columns, summary_schema
    )

    def upsert_batch(changes_df: DataFrame, _: int) -> None:
        if merge_aggs:
            incoming_df = materialize_batch(
                changes_df.groupBy(*keys).agg(*merge_aggs), folder
            )
            combined_df = incoming_df.unionByName(
                filter_by_keys(details_table, incoming_df.select(*keys))
            )
            changes_df = combined_df.groupBy(*keys).agg(*merge_aggs)
        affected_groups_df = details_table.replace(changes_df).select(*group_columns)
        summary_table.replace(
            summarize(filter_by_keys(details_table, affected_groups_df))
        )

    process_available_batches(details_df, folder, upsert_batch)
    return summary_table.read()
