"""Exact counts of all frequent n-grams of a corpus, per language.

Each text shard sorts its n-grams and counts them into one automaton per sort-key range. The
automata from all shards are then merged by range. Range boundaries (splitters) are sampled n-grams,
so n-grams starting with a common word or bigram are spread over many ranges. Only the few prefixes
of a splitter are counted in more than one range, and their partial counts are summed afterwards.

An n-gram can be frequent only if its words and bigrams are (Apriori pruning). Words are therefore
counted first, then bigrams of frequent words, and finally only runs of frequent bigrams.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    distinct,
    run_start_mask,
    splitmix64,
    split_batches_by_size,
)
from ledgerwatch.llm.automata import (
    PACKED_SCHEMA,
    Automaton,
    union_automata,
    lexicographic_argsort,
    pack_by_range,
    encode_sort_keys,
)
from ledgerwatch.llm.corpus import sample_by_hash
from ledgerwatch.llm.transfer import Batches, map_batches
from ledgerwatch.llm.words import HASH_MULTIPLIER, build_byte_lookup, iter_word_chunks
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.session import get_shuffle_partitions
from ledgerwatch.sources.workspace import Workspace

SHARD_WORDS = 1 << 19

# Limit broadcast data to a 32 MB hash filter and an eighth of the sampled n-grams.
MAX_SIEVE_BITS = 28
MAX_SAMPLES = 1 << 21

# Tokenizing and labelling a chunk takes about 20 times its size in memory.
_STRETCH_BYTES = 1 << 20

_SAMPLES_PER_RANGE = 8
_GRAMS_PER_BATCH = 1 << 15
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS_A_PIECE = build_byte_lookup(_PIECE_ENDS)
_IN_WORD = ~build_byte_lookup(_PIECE_ENDS + b" \t")
_LABEL_MASK = 2**64 - 1
_COUNTED = "gram array<long>, count long"


class _TextChunk(NamedTuple):
    """A text chunk encoded as word `labels`, with 0 ending each segment, and counts of `words`."""

    labels: np.ndarray
    words: dict[str, pa.Array | np.ndarray]


def _hash_values(cells: pa.Array, seed: int) -> np.ndarray:
    values = cells.to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh3_64_intdigest, values, itertools.repeat(seed))
    return np.fromiter(hashes, np.uint64, len(cells))


def _build_labelled_chunk(
    texts: RaggedArray,
    langs: pa.Array,
    seed: int,
    span: slice,
    starts: RaggedArray,
    words: pa.Array,
) -> _TextChunk:
    words = words.dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy().astype(np.int64), starts.lengths())
    keys, _, inverse = distinct(lang << 32 | words.indices.to_numpy())
    lang, word = keys >> 32, keys & 0xFFFFFFFF
    hashes = (
        _hash_values(langs.dictionary, seed)[lang],
        _hash_values(words.dictionary, seed)[word],
    )
    labels = np.maximum(_hash_bigrams(*hashes) & _LABEL_MASK, 1)

    segment_ends = span.start + np.flatnonzero(_ENDS_A_PIECE[texts.values[span]])
    text_ends = texts.bounds[(texts.bounds > span.start) & (texts.bounds <= span.stop)]
    boundaries = np.unique(
        np.searchsorted(starts.values, np.append(segment_ends, text_ends))
    )
    word_counts = {
        "label": labels.view(np.int64),
        "lang": langs.dictionary.take(lang),
        "word": words.dictionary.take(word),
        "count": np.bincount(inverse, minlength=len(keys)),
    }
    return _TextChunk(np.insert(labels[inverse], boundaries, 0), word_counts)


def _iter_text_chunks(batches: Batches, seed: int) -> Iterator[_TextChunk]:
    """Yield bounded-size chunks from rows of `lang` and `text`. A segment may span chunks."""
    for batch in split_batches_by_size(batches, "text"):
        texts = RaggedArray.from_binary(pc.ascii_lower(batch["text"]))
        encode = partial(
            _build_labelled_chunk,
            texts,
            batch["lang"].cast(pa.binary()).dictionary_encode(),
            seed,
        )
        yield from itertools.starmap(
            encode, iter_word_chunks(texts, _IN_WORD, _STRETCH_BYTES)
        )


def _hash_bigrams(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left * HASH_MULTIPLIER + right)


def _to_padded_matrix(cells: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    ngrams = RaggedArray.from_lists(cells)
    matrix = np.zeros((len(ngrams), width), np.uint64)
    matrix[np.arange(width) < ngrams.lengths()[:, None]] = ngrams.values.view(np.uint64)
    return matrix


def _to_list_array(ngrams: np.ndarray) -> pa.Array:
    has_word = ngrams != 0
    return RaggedArray(
        ngrams[has_word].view(np.int64), lengths_to_offsets(has_word.sum(axis=1))
    ).to_lists()


@dataclass(frozen=True)
class _FrequentHashFilter:
    """A single-hash Bloom filter of frequent words or frequent bigrams.

    False positives only add work, so a saturated filter slows counting but never changes a count.
    """

    bits: np.ndarray
    shift: int
    words: int

    @classmethod
    def of(cls, frequent: DataFrame, words: int) -> Self:
        hash_bits = min(max((32 * frequent.count()).bit_length(), 6), MAX_SIEVE_BITS)

        def set_bits(batches: Batches) -> Batches:
            for batch in batches:
                ngrams = _to_padded_matrix(batch["gram"], words)
                indices = (
                    ngrams[:, 0] if words == 1 else _hash_bigrams(*ngrams.T)
                ) >> 64 - hash_bits
                indices = indices.view(np.int64)
                yield pa.record_batch(
                    {"cell": indices >> 6, "bits": 1 << (indices & 63)}
                )

        bitmasks = map_batches(
            frequent.select("gram"), set_bits, "cell long, bits long"
        )
        bitmasks = (
            bitmasks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        bits = np.zeros(1 << hash_bits - 6, np.int64)
        bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits, 64 - hash_bits, words)

    def links(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent word pairs that may be part of a frequent n-gram."""
        if self.words == 1:
            is_candidate = self._has(labels) & (labels != 0)
            return is_candidate[..., :-1] & is_candidate[..., 1:]
        left, right = labels[..., :-1], labels[..., 1:]
        return self._has(_hash_bigrams(left, right)) & (left != 0) & (right != 0)

    def _has(self, keys: np.ndarray) -> np.ndarray:
        indices = (keys >> self.shift).view(np.int64)
        return (self.bits.take(indices >> 6) >> (indices & 63) & 1).astype(bool)


def _extract_ngrams(
    labels: np.ndarray, links: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Extract the n-grams at `starts`, truncating each at its first false entry in `links`."""
    ngrams = np.zeros((width, len(starts)), np.uint64)
    is_active = np.ones(len(starts), bool)
    ngrams[0] = labels[starts]
    for depth in range(1, width):
        is_active &= links[starts + depth - 1]
        ngrams[depth] = labels[starts + depth] * is_active
    return ngrams.T


def _count_words(seed: int, width: int, sample_step: int, batches: Batches) -> Batches:
    """Yield each chunk's word counts, plus a sample of its n-grams as rows with a null `word`."""
    for labels, word_counts in _iter_text_chunks(batches, seed):
        rng = np.random.default_rng(int(labels.sum()))
        starts = np.flatnonzero(
            (rng.random(len(labels)) < 1 / sample_step) & (labels != 0)
        )
        padded = np.pad(labels, (0, width))
        sample = _to_list_array(_extract_ngrams(padded, padded[1:] != 0, starts, width))
        tables = [pa.table(word_counts), pa.table({"gram": sample})]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _shards(
    chunks: Iterator[_TextChunk], size: int, overlap: int
) -> Iterator[np.ndarray]:
    """Split labels into shards of at most `size`, each extended by the next `overlap` labels."""
    buffer = np.empty(0, np.uint64)
    for chunk in chunks:
        buffer = np.concatenate([buffer, chunk.labels])
        while len(buffer) >= size + overlap:
            yield buffer[: size + overlap]
            buffer = buffer[size:]
    yield np.pad(buffer, (0, overlap))


def _build_shard_automata(
    labels: np.ndarray, hash_filter: _FrequentHashFilter, splitters: np.ndarray
) -> Batches:
    """Build and yield a shard's automata, one batch of sorted n-grams at a time.

    Automata take several times the memory of their n-grams, both here and in the receiving JVM.
    """
    links = hash_filter.links(labels)
    width = splitters.shape[1]
    ngrams = _extract_ngrams(
        labels, links, np.flatnonzero(links[: len(labels) - width + 1]), width
    )
    order = lexicographic_argsort(ngrams)
    for start in range(0, len(order), _GRAMS_PER_BATCH):
        batch_indices = order[start : start + _GRAMS_PER_BATCH]
        yield pack_by_range(ngrams.T.take(batch_indices, axis=1).T, splitters)


def _count_shards(seed: int, size: int, shared: Broadcast, batches: Batches) -> Batches:
    filter_fields, splitters = shared.value
    hash_filter = _FrequentHashFilter(**filter_fields)
    width = splitters.shape[1]
    for labels in _shards(_iter_text_chunks(batches, seed), size, width - 1):
        yield from _build_shard_automata(labels, hash_filter, splitters)


def _merge_ranges(min_count: int, shared: Broadcast, batches: Batches) -> Batches:
    """Merge each range's automata and yield n-grams that are frequent in it or may span ranges."""
    _, splitters = shared.value

    def split_by_range() -> Batches:
        for batch in batches:
            range_starts = np.flatnonzero(run_start_mask(batch["range"].to_numpy()))
            for start, end in itertools.pairwise([*range_starts, len(batch)]):
                yield batch.slice(start, end - start)

    for range_id, parts in itertools.groupby(
        split_by_range(), lambda part: part["range"][0].as_py()
    ):
        merged = union_automata(map(Automaton.unpack, parts))
        keep_mask = merged.weights >= min_count
        for splitter in splitters[max(range_id - 1, 0) : range_id + 1]:
            keep_mask[merged.arcs_along(splitter)] = True
        arcs = np.flatnonzero(keep_mask & (merged.depths > 1))
        ngrams = merged.paths(arcs, splitters.shape[1])
        yield pa.record_batch(
            {"gram": _to_list_array(ngrams), "count": merged.weights[arcs]}
        )


def _choose_splitters(sample: np.ndarray) -> np.ndarray:
    candidates = sample[
        lexicographic_argsort(sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]
    return candidates[run_start_mask(encode_sort_keys(candidates))]


@dataclass(frozen=True)
class NgramCounts:
    """The result of `count_ngrams`. Its DataFrames are valid until their workspace is closed.

    `totals` has the word count `n` per `lang`, and `words` has the `label`, `lang` and `word` of
    each frequent word. `frequent` has every frequent `gram` (an array of labels) with its `count`.
    """

    totals: DataFrame
    words: DataFrame
    frequent: DataFrame
    splitters: np.ndarray
    lookups_per_task: int

    def look_up(self, wanted: DataFrame, workspace: Workspace) -> DataFrame:
        """Add the `count` of each row's `gram`, which must be frequent.

        The rows of a range become an acceptor, which is composed with the range's transducer.
        To handle skew, such as a common word's range, queries are salted and the range's counts
        are replicated for each salt value.
        """
        splitter_keys = wanted.sparkSession.sparkContext.broadcast(
            encode_sort_keys(self.splitters)
        )
        width = self.splitters.shape[1]
        columns = wanted.columns

        @F.arrow_udf("long")
        def get_range_id(ngrams: pa.Array) -> pa.Array:
            keys = encode_sort_keys(_to_padded_matrix(ngrams, width))
            return pa.array(np.searchsorted(splitter_keys.value, keys, "right"))

        def add_counts(queries: pa.Table, counts: pa.Table) -> pa.Table:
            automaton = Automaton.of_counts(
                _to_padded_matrix(counts["gram"], width), counts["count"].to_numpy()
            )
            matched_counts = automaton.counts(_to_padded_matrix(queries["gram"], width))
            return queries.select(columns).append_column(
                "count", pa.array(matched_counts)
            )

        queries = workspace.stage(wanted.withColumn("range", get_range_id("gram")))
        salt_counts = queries.groupBy("range").agg(
            F.ceil(F.count("*") / self.lookups_per_task)
        )
        salt_counts = workspace.stage(salt_counts.toDF("range", "copies"))
        salt = F.pmod(F.xxhash64(*columns), "copies").alias("copy")
        queries = join_lookup(queries, salt_counts, ["range"]).select(
            *columns, "range", salt
        )
        # Stage before joining, or the join's null check reruns `get_range_id` in a second Python
        # worker per task. Executors keep those workers, and each grows as large as the first.
        counts = workspace.stage(
            self.frequent.withColumn("range", get_range_id("gram"))
        )
        counts = join_lookup(counts, salt_counts, ["range"])
        explode_salts = "explode(sequence(0, copies - 1)) AS copy"
        counts = counts.selectExpr("gram", "count", "range", explode_salts)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in [*wanted.dtypes, ("count", "long")]
        )
        cogrouped = queries.groupBy("range", "copy").cogroup(
            counts.groupBy("range", "copy")
        )
        return cogrouped.applyInArrow(add_counts, schema)


def _build_vocabulary(
    texts: DataFrame, min_count: int, width: int, shard_words: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return word counts with sampled n-grams, and a seed with no collisions on frequent labels."""
    schema = "label long, lang binary, word binary, count long, gram array<long>"
    for seed in itertools.count():
        count_words = partial(
            _count_words, seed, width, shard_words / 2 / _SAMPLES_PER_RANGE
        )
        counts = workspace.stage(
            map_batches(texts, count_words, schema)
            .groupBy("label", "lang", "word", "gram")
            .agg(F.sum(F.coalesce("count", F.lit(1))).alias("count"))
        )
        labels = counts.filter("gram IS NULL").groupBy("label")
        collisions = labels.agg(
            ((F.count("*") > 1) & (F.sum("count") >= min_count)).alias("clash")
        )
        if collisions.filter("clash").isEmpty():
            return counts, seed
        workspace.release(counts)


def count_ngrams(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    shard_words: int,
    workspace: Workspace,
) -> NgramCounts:
    """Count n-grams of up to `max_words` words that occur at least `min_count` times per `lang`.

    A shard has at most `shard_words` words and a range about half as many n-grams, because merging
    an n-gram's arcs takes more memory than sorting it.
    """
    spark = texts.sparkSession
    counts, seed = _build_vocabulary(
        texts, min_count, max_words, shard_words, workspace
    )
    vocabulary = counts.filter("gram IS NULL").selectExpr(
        "label", "string(lang) AS lang", "string(word) AS word", "count"
    )
    frequent_words = vocabulary.filter(F.col("count") >= min_count)
    sampled = counts.filter("gram IS NOT NULL").selectExpr(
        "gram", "explode(sequence(1, count))"
    )
    sample = _to_padded_matrix(
        sample_by_hash(sampled, MAX_SAMPLES).toArrow()["gram"], max_words
    )

    def count_frequent(hash_filter: _FrequentHashFilter, width: int) -> DataFrame:
        linked = np.logical_and.accumulate(hash_filter.links(sample[:, :width]), axis=1)
        candidates = sample[:, :width] * np.column_stack([linked[:, 0], linked])
        splitters = _choose_splitters(candidates[linked[:, 0]])
        shared = spark.sparkContext.broadcast((vars(hash_filter), splitters))
        count_shards = partial(_count_shards, seed, shard_words, shared)
        automata = (
            map_batches(texts, count_shards, PACKED_SCHEMA)
            .repartition(
                max(get_shuffle_partitions(spark), len(splitters) // 16), "range"
            )
            .sortWithinPartitions("range")
        )
        return workspace.stage(
            map_batches(automata, partial(_merge_ranges, min_count, shared), _COUNTED)
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= min_count)
        )

    unigrams = frequent_words.select(F.array("label").alias("gram"), "count")
    higher_order = count_frequent(_FrequentHashFilter.of(unigrams, 1), 2)
    if max_words > 2:
        higher_order = count_frequent(
            _FrequentHashFilter.of(higher_order, 2), max_words
        )
    return NgramCounts(
        totals=vocabulary.groupBy("lang").agg(F.sum("count").alias("n")),
        words=frequent_words.drop("count"),
        frequent=unigrams.union(higher_order),
        splitters=_choose_splitters(sample),
        lookups_per_task=max(shard_words // 2, 1),
    )
