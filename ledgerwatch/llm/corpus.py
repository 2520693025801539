"""Shared corpus helpers for reading, deduplicating by id, sampling and adding computed columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.base import exact_column
from ledgerwatch.llm.arrays import BATCH_BYTES, split_batches_by_size
from ledgerwatch.llm.transfer import map_batches
from ledgerwatch.sources.tables import table_path

NUM_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a job's input table and cap the session's Arrow batch size, since texts are large."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(input_dir, table_name))


def assign_fold(id_column: str = "doc_id") -> Column:
    """Deterministically assign each document to one of `NUM_FOLDS` folds for holdout splits."""
    return F.crc32(F.col(id_column).cast("string")) % NUM_FOLDS


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def one_per_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest `content`.

    If there are no duplicate ids, only the id column is shuffled.
    """
    rows = rows.filter(F.col(id_column).isNotNull())
    if rows.select(id_column).groupBy(id_column).count().filter("count > 1").isEmpty():
        return rows
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content, F.to_json(row)))
    return rows.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (never null) and `extra_columns`, deduplicated with `one_per_id`."""
    return one_per_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_columns)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and drop those in `excluded`, preserving all columns."""
    docs = one_per_id(docs)
    excluded = excluded.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(excluded, docs["doc_id"] == excluded["dropped_id"], "left_anti")


def sample_by_hash(rows: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to `max_rows` rows by hash, so the result is independent of partitioning."""
    return rows.orderBy(F.xxhash64(*rows.columns, F.lit(seed))).limit(max_rows)


def with_computed_columns(
    rows: DataFrame,
    source_column: str,
    output_ddl: str,
    compute_columns: Callable[[pa.Array], Sequence],
    keep_source: bool = False,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, computed per batch from a string or binary column.

    `compute_columns` maps a batch's `source_column` values to the new columns. Other columns pass
    through unless a new column has the same name, in which case they are replaced.
    """
    new_fields = StructType.fromDDL(output_ddl)
    passthrough_columns = rows.drop(
        *new_fields.names, *([] if keep_source else [source_column])
    ).columns
    # Use positional names inside the task, since `mapInArrow` does not support all column names.
    input_df = rows.select(*map(exact_column, [*passthrough_columns, source_column]))
    input_df = input_df.toDF(
        *(f"_{i}" for i in range(len(passthrough_columns))), "cells"
    )
    schema = StructType([*input_df.schema[:-1], *new_fields])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "cells"):
            *passthrough, source_array = batch.columns
            yield pa.record_batch(
                [*passthrough, *compute_columns(source_array)], names=schema.names
            )

    return map_batches(input_df, process_batches, schema).toDF(
        *passthrough_columns, *new_fields.names
    )
