"""Jobs that each run one operator over a full table from an input directory.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `toxic`) and
`embeddings` (`vec_id`, `embedding`, `label`). When an operator outputs text or token ids, its job
reports their SHA-256 digest so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.bpe import ByteBpe, decode_documents, encode_documents
from ledgerwatch.llm.collocations import mine_collocations, top_collocations
from ledgerwatch.llm.corpus import assign_fold, read_corpus_table
from ledgerwatch.llm.embedding_dedup import find_near_duplicate_vectors
from ledgerwatch.llm.exact_dedup import find_exact_duplicates
from ledgerwatch.llm.hard_negatives import mine_hard_negatives
from ledgerwatch.llm.hash_index import HashIndex
from ledgerwatch.llm.jaccard import find_near_duplicates
from ledgerwatch.llm.language_model import score_documents
from ledgerwatch.llm.mixing import Mix, mix_sources
from ledgerwatch.llm.pii import detect_and_mask_pii, train_tagger
from ledgerwatch.llm.pii_examples import bootstrap_examples
from ledgerwatch.llm.pii_rules import PII_KINDS
from ledgerwatch.llm.quality import assess_quality
from ledgerwatch.llm.suffix_dedup import remove_repeated_passages
from ledgerwatch.llm.token_shards import write_token_shards
from ledgerwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import order_columns
from ledgerwatch.session import create_work_dir

TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` and their labels, excluding the test fold."""
    labels = read_corpus_table(spark, input_dir, "labels")
    return fit_toxicity(docs, labels.filter(assign_fold() != TOXICITY_TEST_FOLD))


def exact_dedup(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to its first exact occurrence, including earlier runs in `index_dir`."""
    index = HashIndex(spark, index_dir or create_work_dir(spark, "hash-index"))
    duplicates = find_exact_duplicates(read_corpus_table(spark, input_dir), index)
    digests = index.entries().select(
        "keep_id", F.sha2("text", 256).alias("text_sha256")
    )
    return join_lookup(duplicates, digests, ["keep_id"]).select(
        *duplicates.columns, "text_sha256"
    )


def embedding_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each embedding's links and component within its label, at cosine similarity 0.98."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings")
    )


def suffix_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; report removal counts and a digest of the rest."""
    return remove_repeated_passages(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return build_standard_mix(read_corpus_table(spark, input_dir)).words_taken()


def language_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's log-probability under a trigram model trained without the test fold."""
    return score_documents(
        read_corpus_table(spark, input_dir), assign_fold() == LANGUAGE_TEST_FOLD
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and then decode each document; `n_chars` is the end offset of its last token."""
    bpe = ByteBpe.from_ranks(ranks)
    docs = read_corpus_table(spark, input_dir).select("doc_id", "text")
    encoded = encode_documents(docs, bpe, offsets=True, packed=True)
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long")
    encoded = encoded.select("doc_id", "n_tokens", "ids", last_end.alias("n_chars"))
    return decode_documents(encoded, bpe).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chars",
    )


def token_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    ranks: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled binary shards of token ids, and list every sequence."""
    shard_dir = output_dir or create_work_dir(spark, "token-shards")
    docs = read_corpus_table(spark, input_dir)
    return write_token_shards(docs, ByteBpe.from_ranks(ranks), shard_dir)


def jaccard_join(
    spark: SparkSession, input_dir: str, count_links: bool = False
) -> DataFrame:
    """Find each document's component at a Jaccard threshold of 0.8 on five-word shingles."""
    components = find_near_duplicates(
        read_corpus_table(spark, input_dir), count_links=count_links
    )
    return order_columns(components, ["doc_id", "n_shingles", "component_id"])


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that contributed to it."""
    docs = read_corpus_table(spark, input_dir).select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(spark, docs, input_dir)).select(
        "doc_id",
        (assign_fold() == TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
        "evidence",
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of rule-based matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, input_dir).select("doc_id", "text")
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return detect_and_mask_pii(docs, train_tagger(bootstrap_examples(docs))).select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def phrase_collocations(
    spark: SparkSession, input_dir: str, count: int = 2000
) -> DataFrame:
    """Return each language's top collocations of 2-5 words that occur at least 100 times."""
    return top_collocations(
        mine_collocations(read_corpus_table(spark, input_dir)), count
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts, compression ratios and whether it passes the quality rules."""
    return assess_quality(read_corpus_table(spark, input_dir).select("doc_id", "text"))


def hard_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the five positives of every hundredth embedding."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


_JOBS = (
    exact_dedup,
    embedding_dedup,
    suffix_dedup,
    source_mix,
    language_scores,
    bpe_round_trip,
    token_shards,
    jaccard_join,
    toxicity_scores,
    personal_data,
    phrase_collocations,
    quality_rules,
    hard_negatives,
)

JOBS = {job.__name__: job for job in _JOBS}
