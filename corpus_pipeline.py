"""Pipeline that turns raw documents into the token IDs of a training mixture.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, whatever the schema, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.bpe import ByteBpe, encode_documents
from ledgerwatch.llm.corpus import read_corpus_table
from ledgerwatch.llm.exact_dedup import drop_exact_duplicates
from ledgerwatch.llm.jaccard import drop_near_duplicates
from ledgerwatch.llm.jobs import build_standard_mix, train_toxicity_model
from ledgerwatch.llm.toxicity import drop_toxic
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that a nearest-neighbour classifier flags as toxic. Null text counts as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest ID. Null text counts as empty.

    Rows with a null ID are dropped. If rows share an ID, the text that sorts last is used.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, plus all documents with no words.

    Rows with a null ID are dropped. If rows share an ID, the text that sorts last is used.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, emitting each one zero, one or two times.

    Rows with no words or a null ID are dropped. A null source is treated as a separate source.
    """
    return build_standard_mix(docs).documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, replacing its text with `n_tokens` and `ids`."""
    return encode_documents(docs, ByteBpe.from_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage_fn) = STAGES
    source_docs = docs = read_corpus_table(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage_fn in cleaning_stages:
            previous_docs, docs = docs, workspace.stage(stage_fn(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                workspace.release(previous_docs)
        return stage(final_stage_fn(spark, docs, sf_dir))
