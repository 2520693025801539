"""Exact deduplication using an extendible hash index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import select_document_texts, exclude_documents
from ledgerwatch.llm.hash_index import HashIndex
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, index: HashIndex) -> DataFrame:
    """Add documents to `index`, and return `doc_id`, `keep_id`, `group_size` and `kept` for each.

    Texts are compared after `collapse_whitespace`, without trimming, and null is treated as empty.
    The smallest id in each duplicate group is kept, unless an earlier batch indexed the text.
    `group_size` counts only documents in this batch. Ids must be unique across batches.

    Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Other columns
    are ignored, and empty input returns an empty result. Texts are hashed and compared in full,
    regardless of length.
    """
    keep_ids = index.add(
        select_document_texts(docs).withColumn("text", collapse_whitespace("text"))
    )
    group_sizes = keep_ids.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return join_lookup(keep_ids, group_sizes, ["keep_id"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with `find_exact_duplicates` and a temporary index, preserving all columns."""
    with Workspace(docs.sparkSession) as workspace:
        flagged = find_exact_duplicates(
            docs, HashIndex(docs.sparkSession, workspace.new_folder())
        )
        duplicate_ids = stage(flagged.filter(~F.col("kept")).select("doc_id"))
    return exclude_documents(docs, duplicate_ids)
