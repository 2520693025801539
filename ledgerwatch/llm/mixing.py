"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source is treated as a stream of words: its documents are shuffled and repeated for as many
epochs as its target requires. The stream is split into fixed-size blocks. The schedule is a
sequence of slots, and slot i is assigned to the source whose share of the unit interval contains
the i-th van der Corput point. A source's r-th slot gets its r-th block. As a result, any contiguous
range of the schedule matches the target proportions to within a few blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import select_document_texts, one_per_id
from ledgerwatch.llm.words import WORD_PATTERN
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.workspace import Workspace

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_WORDS = 2048

# Bin points into cells of 2^_CELL_BITS so the range join to source intervals runs as an equi-join.
_CELL_BITS = 6


@dataclass(frozen=True)
class Mix:
    """The result of `mix_sources`, as three DataFrames.

    `sizes` has `doc_id`, `source` and `size` per document, and `sources` has `source`,
    `source_size`, `weight` and `target`. `pieces` lists the document segments in each `slot`:
    `n_words` words starting at the zero-based `first_word`, with their `epoch` and block `offset`.
    Training order is by `slot`, then `offset`. Slot numbers are not contiguous.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each document with its source's size and target and its count of words `taken`."""
        taken = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        doc_usage = _join_by_source(self.sizes, self.sources).join(
            taken, "doc_id", "left"
        )
        return doc_usage.withColumn("taken", F.coalesce("taken", F.lit(0))).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents in full, with all columns and one row per occurrence.

        The document truncated at a source's target is included if at least half of it is sampled.
        """
        docs = one_per_id(docs)
        usage = self.words_taken().filter("taken > 0")
        usage = usage.select(
            F.col("doc_id").alias("used_id"),
            F.round(F.col("taken") / F.col("size")).cast("int").alias("times"),
        )
        doc_structs = docs.select("doc_id", F.struct("*").alias("row"))
        joined = doc_structs.join(usage, F.col("doc_id") == F.col("used_id"))
        return joined.select(F.inline(F.array_repeat("row", F.col("times"))))

    def scheduled(self, docs: DataFrame) -> DataFrame:
        """Return the id, text and starting `slot` and `offset` of each row of `documents`.

        Sort by `slot` and `offset` to get the training order.
        """
        occurrences = self.pieces.groupBy("doc_id", "epoch").agg(
            F.min(F.struct("slot", "offset")).alias("start"),
            F.sum("n_words").alias("taken"),
        )
        included = occurrences.join(self.sizes, "doc_id").filter("2 * taken >= size")
        return select_document_texts(docs).join(
            included.select("doc_id", "start.*"), "doc_id"
        )


def _join_by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on `source`, wrapping the join key in a struct to make it null-safe."""
    join_key = {"source_key": F.struct("source")}
    lookup = sources.withColumns(join_key).drop("source")
    return join_lookup(df.withColumns(join_key), lookup, ["source_key"]).drop(
        "source_key"
    )


def _assign_weights(
    sources: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    """Add `weight` and `source_no`, numbering sources in code-point order with nulls last."""
    order = [F.col("source").asc_nulls_last()]
    numbered = number_rows(sources, [], order, "source_no", stage=workspace.stage)
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        values = F.lit([float(weights[name]) for name in names]).cast("array<double>")
        by_name = F.map_from_arrays(F.lit(names).cast("array<string>"), values)[
            F.col("source")
        ]
        weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(by_name)
        return numbered.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight_index = ((F.col("source_no") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess of capped sources until all fit."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        capped = capacity <= weight * scale
        total, allocated, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, capacity)),
            F.sum(F.when(~capped, weight)),
        ).first()
        new_scale = (
            (budget * total - (allocated or 0)) / active_weight
            if active_weight
            else scale
        )
        if new_scale <= scale:
            return sources.withColumn("target", F.least(capacity, weight * scale))
        scale = new_scale


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the index-th van der Corput point scaled by 2^bits, i.e. the bit-reversed index."""
    return sum(
        F.shiftleft(F.getbit(index, F.lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )


def schedule_blocks(quotas: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign a `slot` to each zero-based `block` of each `source_no`, given its `blocks` quota.

    The first 2^k points cover every multiple of 2^-k exactly once, so mapping quotas to adjacent
    intervals on that grid gives each source exactly its quota. Slots whose point falls past the
    last interval are unused.
    """
    quotas = quotas.select("source_no", "blocks").filter("blocks > 0")
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    start = F.col("end") - F.col("blocks")
    end = F.col("end")
    point = F.col("point")
    cells = F.sequence(
        F.shiftright(start, _CELL_BITS), F.shiftright(end - 1, _CELL_BITS)
    )
    intervals = number_rows(
        quotas, [], ["source_no"], "end", F.col("blocks"), workspace.stage
    )
    points = (
        quotas.sparkSession.range(1 << bits)
        .select(
            F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
        )
        .withColumn("cell", F.shiftright(point, _CELL_BITS))
    )
    slots = (
        points.join(intervals.withColumn("cell", F.explode(cells)), "cell")
        .filter((point >= start) & (point < end))
        .select("source_no", "slot")
    )
    ranked = number_rows(slots, ["source_no"], ["slot"], "block", stage=workspace.stage)
    return ranked.withColumn("block", F.col("block") - 1)


def _blocks(
    docs: DataFrame, block_words: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Split each source's stream of `words` words into numbered blocks of document segments."""
    size, word_quota = F.col("size"), F.col("words")
    last_epoch = F.expr("(words - 1) div source_size").cast("int")
    doc_epochs = docs.filter((size > 0) & (word_quota > 0)).select(
        "source_no",
        "source",
        "doc_id",
        "size",
        "words",
        F.explode(F.sequence(F.lit(0), last_epoch)).alias("epoch"),
    )
    shuffle_order = ["epoch", F.xxhash64("doc_id", "epoch", F.lit(seed)), "doc_id"]
    doc_offsets = (
        number_rows(
            doc_epochs, ["source_no"], shuffle_order, "end", size, workspace.stage
        )
        .withColumns({"start": F.col("end") - size, "end": F.least("end", word_quota)})
        .filter(F.col("start") < word_quota)
    )
    block_ids = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    return doc_offsets.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "offset": segment_start - block_start,
            "first_word": segment_start - F.col("start"),
            "n_words": F.least("end", block_start + block_words) - segment_start,
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Mix documents so that each `source` contributes its target, rounded to a whole word.

    A total of `budget` times the corpus word count is allocated by weight, with each source capped
    at `max_epochs` times its own size. `weights` maps sources to weights (0 if absent), or is a
    list cycled over the sources in code-point order. The mix is deterministic for a given input
    and `seed`.

    Null is treated as one source and sorts last. Null and empty texts have size 0 and are never
    sampled. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored, and empty input gives empty output. A very long text spans many blocks.
    """
    texts = select_document_texts(docs, F.col("source").cast("string"))
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    with Workspace(docs.sparkSession) as workspace:
        sizes = stage(texts.select("doc_id", "source", word_count.alias("size")))
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _allocate_targets(
            stage(_assign_weights(totals, weights, workspace)), budget, max_epochs
        )
        max_words = F.floor(F.col("source_size") * float(max_epochs))
        quotas = sources.withColumn(
            "words", F.least(F.round("target").cast("long"), max_words)
        )
        num_blocks = F.expr(f"(words + {block_words - 1}) div {block_words}")
        slots = schedule_blocks(quotas.withColumn("blocks", num_blocks), workspace)
        segments = _blocks(_join_by_source(sizes, quotas), block_words, seed, workspace)
        scheduled_segments = segments.join(slots, ["source_no", "block"]).select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        )
        return Mix(sizes, sources.drop("source_no"), stage(scheduled_segments))
