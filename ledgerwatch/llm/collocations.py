"""Collocation mining: find phrases whose parts co-occur more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.base import make_struct
from ledgerwatch.llm.corpus import text_or_empty
from ledgerwatch.llm.ngram_counts import SHARD_WORDS, NgramCounts, count_ngrams
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.ranking import top_n_per_group
from ledgerwatch.session import configured
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

UNKNOWN_LANGUAGE = "und"

# 38-digit decimals keep the products exact for corpora of up to 10^17 words.
_SCORE_EXPR = "(cast(a AS decimal(19,0)) * n * 1000) div (cast(l AS decimal(19,0)) * r)"


def _split_candidates(counts: NgramCounts, workspace: Workspace) -> DataFrame:
    """Split each candidate `phrase` at every `cut`, returning each part's `gram` and `count`."""
    split_pos = F.col("cut")
    n_words = F.size("phrase")
    parts = F.array(
        make_struct(is_left=F.lit(True), gram=F.slice("phrase", 1, split_pos)),
        make_struct(
            is_left=F.lit(False),
            gram=F.slice("phrase", split_pos + 1, n_words - split_pos),
        ),
    )
    candidate_parts = (
        counts.frequent.toDF("phrase", "a")
        .filter(n_words > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
        .select("*", F.inline(parts))
    )
    return workspace.stage(counts.look_up(candidate_parts, workspace))


def _find_subsumed_phrases(parts: DataFrame, min_percent: int) -> DataFrame:
    """Find phrases with at least `min_percent` percent of their count in a single longer phrase.

    A phrase is never more frequent than its parts, so checking one-word extensions is sufficient.
    """
    is_one_word_shorter = F.size("gram") == F.size("phrase") - 1
    is_subsumed = 100 * F.col("a") >= min_percent * F.col("count")
    return (
        parts.filter(is_one_word_shorter & is_subsumed)
        .selectExpr("gram AS phrase")
        .distinct()
    )


def _decode_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode each `phrase` from word labels to its `lang` and `text`."""
    labels = phrases.select("phrase", F.posexplode("phrase").alias("place", "label"))
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    return (
        join_lookup(labels, vocabulary, ["label"])
        .groupBy("phrase", "lang")
        .agg(F.array_join(ordered_words["word"], " ").alias("text"))
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_percent: int = 100,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times in a `lang`.

    Texts are lowercased (A-Z only), split into segments on `.,;:!?` and line breaks, then split
    into words on spaces and tabs. Phrases never cross segments, and occurrences may overlap.

    Each output row has `lang`, `phrase`, the phrase count `a` and the language's word count `n`.
    Each two-way split of a phrase has left and right counts `l` and `r`, and an exact `score` of
    floor(1000 a n / (l r)). The lowest-scoring split is reported, with ties going to the earliest.
    A phrase is dropped if a longer phrase containing it has at least `subsumption_percent` percent
    of its count.

    All rows are counted, including duplicates, and only `text` and `lang` are read. Null text is
    treated as empty and a null language as `und`. Long texts are counted in full using overlapping
    shards of `shard_words` words, which bounds task memory without affecting results. Empty input
    produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase has at least two words and occurs at least once")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = docs.select(lang, text_or_empty())
    is_left = F.col("is_left")
    with Workspace(docs.sparkSession) as workspace:
        counts = count_ngrams(texts, min_count, max_words, shard_words, workspace)
        parts = _split_candidates(counts, workspace)
        splits = workspace.stage(
            parts.join(
                _find_subsumed_phrases(parts, subsumption_percent),
                "phrase",
                "left_anti",
            )
            .groupBy("phrase", "a", "cut")
            .agg(
                F.max(F.when(is_left, F.col("count"))).alias("l"),
                F.max(F.when(~is_left, F.col("count"))).alias("r"),
            )
        )
        phrases = _decode_phrases(splits.filter("cut = 1"), counts.words)
        phrases = join_lookup(phrases, counts.totals, ["lang"])
        min_score_split = F.min(
            make_struct(score=F.expr(_SCORE_EXPR), cut="cut", l="l", r="r")
        )
        return stage(
            splits.join(phrases, "phrase")
            .groupBy("phrase", "lang", "text", "a", "n")
            .agg(min_score_split.alias("cut"))
            .selectExpr(
                "lang", "text AS phrase", "a", "cut.l", "cut.r", "n", "cut.score"
            )
        )


def top_collocations(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` phrases per language, ranked by score, then count, then UTF-8 byte order.

    `rank` is 1-based. Each task applies the limit locally before the shuffle.
    """
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = top_n_per_group(phrases, ["lang"], order_by, top_n).select(
        "lang", F.col("place").cast("long").alias("rank"), *phrases.drop("lang").columns
    )
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    threshold = max(top_n, int(phrases.sparkSession.conf.get(conf_key)))
    with configured(phrases.sparkSession, conf_key, str(threshold)):
        return stage(ranked)
