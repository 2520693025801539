"""Score toxicity with k-nearest neighbours, using exact TF-IDF cosine similarity over all words.

With plain TF-IDF, a text's neighbours would share its topic or boilerplate rather than its few
offensive words, so terms associated with toxic labels are boosted. No terms are dropped: a text
without any boosted terms is scored from the examples that are nearest on its other words.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    BATCH_BYTES,
    RaggedArray,
    lengths_to_offsets,
    distinct,
    split_batches_by_size,
)
from ledgerwatch.llm.block_max import BlockMaxIndex, SparseVectors
from ledgerwatch.llm.corpus import (
    sample_by_hash,
    select_document_texts,
    with_computed_columns,
)
from ledgerwatch.llm.transfer import Batches, broadcast, map_batches
from ledgerwatch.llm.words import hash_slices, iter_word_chunks
from ledgerwatch.sources.workspace import Workspace

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 96 << 20
NUM_NEIGHBOURS = 9

# A term is boosted if most examples containing it are toxic and its log-likelihood ratio exceeds
# this threshold (p < 0.001). The boost is quadratic in that ratio, so spurious associations have
# little effect, and is capped at the point where one such term outweighs a page of other words.
MIN_ASSOCIATION = 10.83
MAX_TERM_BOOST = 30

# Weights are quantized to this step, so dot products are exact regardless of summation order.
_WEIGHT_STEP = 2.0**-24
_TEXT_BATCH_BYTES = BATCH_BYTES // 2
_WORDS_PER_CELL = 1 << 12
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

SCORE_SCHEMA = "score double, predicted int, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"


def _sum_word_counts(
    rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray | None
) -> list[np.ndarray]:
    words, _, inverse = distinct(hashes)
    pairs, _, inverse = distinct(rows * len(words) + inverse)
    rows, word_indices = np.divmod(pairs, max(len(words), 1))
    return [rows, words[word_indices], np.bincount(inverse, counts, len(pairs))]


def count_words(texts: pa.Array) -> SparseVectors:
    """Return the hashes and counts of each text's distinct lowercased words."""
    lowercased = RaggedArray.from_binary(pc.utf8_lower(texts))
    chunk_counts = []
    for _, starts, words in iter_word_chunks(lowercased, _IS_WORD_BYTE):
        words = RaggedArray.from_binary(words)
        hashes = hash_slices(words.values, words.bounds[:-1], words.lengths())
        chunk_counts.append(_sum_word_counts(starts.row_numbers(), hashes, None))
    if len(chunk_counts) != 1:
        empty_arrays = [np.empty(0, dtype) for dtype in (np.int64, np.uint64, np.int64)]
        chunk_counts = [
            _sum_word_counts(*map(np.concatenate, zip(empty_arrays, *chunk_counts)))
        ]
    rows, hashes, counts = chunk_counts[0]
    return SparseVectors(
        RaggedArray(hashes, np.searchsorted(rows, np.arange(len(lowercased) + 1))),
        counts,
    )


def _lookup_term_ids(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each word's index in the sorted vocabulary, or `len(vocabulary)` if it is missing."""
    words, _, inverse = distinct(hashes)
    term_ids = np.searchsorted(vocabulary, words)
    in_bounds = np.flatnonzero(term_ids < len(vocabulary))
    term_ids[in_bounds[vocabulary[term_ids[in_bounds]] != words[in_bounds]]] = len(
        vocabulary
    )
    return term_ids[inverse]


@dataclass(frozen=True)
class Vocabulary:
    """The examples' word hashes and `weights`; the last weight is for out-of-vocabulary words."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors, with the square root of a count as term frequency.

        Out-of-vocabulary words contribute to the norm but are omitted from the vectors.
        """
        words, counts = count_words(texts)
        term_ids = _lookup_term_ids(self.vocabulary, words.values)
        weights = np.sqrt(counts) * self.weights[term_ids]
        weights /= np.repeat(np.sqrt(words.sums(weights**2)), words.lengths())
        in_vocab = term_ids < len(self.vocabulary)
        weights = (np.round(weights[in_vocab] / _WEIGHT_STEP) * _WEIGHT_STEP).astype(
            np.float32
        )
        bounds = lengths_to_offsets(words.sums(in_vocab))
        return SparseVectors(
            RaggedArray(term_ids[in_vocab].astype(np.int32), bounds), weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over an index of labelled examples, sorted by `doc_ids`.

    The calibrated score is the sigmoid of `slope * vote + intercept`.
    """

    space: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -10.0

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the fraction of toxic neighbours, weighted by inverse squared distance."""
        weights = (rows >= 0) / (2 - 2 * np.minimum(cosines, 1) + 0.01)
        toxic_weight = (weights * np.append(self.toxic, 0)[rows]).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)

    def score(self, texts: pa.Array) -> list:
        """Compute the `SCORE_SCHEMA` columns for a batch of texts."""
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _TEXT_BATCH_BYTES
        )
        query_batches = (self.space.vectors(batch["text"]) for batch in batches)
        results = [
            self.index.search(queries, self.neighbours) for queries in query_batches
        ]
        rows, cosines = map(np.vstack, zip(*results))
        scores = _sigmoid(self.slope * self.vote(rows, cosines) + self.intercept)
        is_match = rows >= 0
        matches = pa.StructArray.from_arrays(
            [
                self.doc_ids[rows[is_match]],
                cosines[is_match],
                self.toxic[rows[is_match]],
            ],
            ["doc_id", "cosine", "toxic"],
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(is_match.sum(axis=1)).astype(np.int32), matches
        )
        return [scores, (scores >= 0.5).astype(np.int32), evidence]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to Platt's smoothed targets and return its slope and intercept.

    If the slope is not positive, fall back to a constant score at the base rate of toxic examples.
    """
    n_toxic = labels.sum()
    n_clean = (1 - labels).sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(features @ coefs)
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        coefs -= np.clip(
            np.linalg.solve(hessian, features.T @ (scores - targets)), -2, 2
        )
    if coefs[0] <= 0:
        return 0.0, float(np.log(targets.sum() / (1 - targets).sum()))
    return float(coefs[0]), float(coefs[1])


def _sample_examples(
    texts_df: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Sample labelled examples, deduplicated by text so that copies do not inflate term boosts."""
    labelled_df = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id", F.octet_length("text").alias("size")), "doc_id")
    )
    candidates = sample_by_hash(labelled_df, max_examples).toArrow()
    fits_budget = []
    remaining_bytes = max_bytes
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = candidates.filter(pa.array(fits_budget, pa.bool_()))
    selected = texts_df.sparkSession.createDataFrame(selected, labelled_df.schema)
    return workspace.stage(
        texts_df.join(F.broadcast(selected), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _count_labels_per_term(batches: Batches) -> Batches:
    """Count the total and toxic examples that contain each word, per batch."""
    for batch in split_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
        doc_terms = count_words(batch["text"]).terms
        words, _, inverse = distinct(doc_terms.values)
        is_toxic = np.repeat(batch["toxic"].to_numpy() == 1, doc_terms.lengths())
        yield pa.record_batch(
            {
                "word": words.view(np.int64),
                "examples": np.bincount(inverse, minlength=len(words)),
                "toxic": np.bincount(inverse[is_toxic], minlength=len(words)),
            }
        )


def _log_likelihood(n_toxic: Column, n_examples: Column) -> Column:
    def class_log_likelihood(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count / n_examples)).otherwise(0.0)

    return class_log_likelihood(n_toxic) + class_log_likelihood(n_examples - n_toxic)


def _build_vocabulary(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all words in the examples, and each word's boost factor."""
    total, total_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    n_toxic = F.sum("toxic")
    n_examples = F.sum("examples")
    association = 2 * (
        _log_likelihood(n_toxic, n_examples)
        + _log_likelihood(total_toxic - n_toxic, total - n_examples)
        - _log_likelihood(F.lit(total_toxic), F.lit(total))
    )
    strength = F.when(
        2 * n_toxic > n_examples, association / MIN_ASSOCIATION
    ).otherwise(0.0)
    term_stats = (
        map_batches(
            sample_df, _count_labels_per_term, "word long, examples long, toxic long"
        )
        .groupBy("word")
        .agg(strength.alias("strength"))
        .toArrow()
    )
    words = term_stats["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], np.clip(
        term_stats["strength"].to_numpy()[order] ** 2, 1, MAX_TERM_BOOST
    )


def _count_document_frequencies(
    texts_df: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each word's corpus-wide document frequency, and the total document count."""
    vocabulary_bc = texts_df.sparkSession.sparkContext.broadcast(vocabulary)
    size = len(vocabulary) + 1
    bounds = np.append(np.arange(0, size, _WORDS_PER_CELL), size)

    def count_partition(batches: Batches) -> Batches:
        doc_freqs = np.zeros(size, np.int32)
        for batch in split_batches_by_size(batches, "text", _TEXT_BATCH_BYTES):
            term_ids = _lookup_term_ids(
                vocabulary_bc.value, count_words(batch["text"]).terms.values
            )
            doc_freqs[:-1] += np.bincount(term_ids, minlength=size)[:-1]
            doc_freqs[-1] += len(batch)
        buckets = RaggedArray(doc_freqs, bounds)
        yield pa.record_batch(
            {"cell": np.arange(len(buckets)), "counts": buckets.to_binary()}
        )

    def merge_counts(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            counts = RaggedArray.from_binary(batch["counts"], np.int32)
            for bucket, bucket_counts in zip(batch["cell"].to_pylist(), counts):
                sums[bucket] = sums.get(bucket, 0) + bucket_counts.astype(np.int64)
        for bucket, bucket_counts in sums.items():
            yield pa.record_batch(
                {"cell": [bucket], "counts": [bucket_counts.tobytes()]}
            )

    schema = "cell long, counts binary"
    doc_freqs = np.zeros(size, np.int64)
    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, schema
    ).repartition("cell")
    for bucket, counts in map_batches(
        partial_counts_df, merge_counts, schema
    ).collect():
        doc_freqs[bounds[bucket] : bounds[bucket + 1]] = np.frombuffer(counts, np.int64)
    return doc_freqs[:-1], doc_freqs[-1]


def _serialize_vectors(vectors: SparseVectors) -> list[pa.Array]:
    return [
        vectors.terms.to_binary(),
        RaggedArray(vectors.weights, vectors.terms.bounds).to_binary(),
    ]


def _deserialize_vectors(batch: pa.RecordBatch) -> SparseVectors:
    weights = RaggedArray.from_binary(batch["weights"], np.float32)
    return SparseVectors(
        RaggedArray.from_binary(batch["terms"], np.int32), weights.values
    )


def _build_indexed_model(
    examples_df: DataFrame, vocab: Vocabulary, neighbours: int
) -> ToxicityModel:
    table = examples_df.orderBy("doc_id").toArrow()
    vector_batches = list(
        map(
            _deserialize_vectors,
            split_batches_by_size(table.to_batches(), "terms", BATCH_BYTES // 8),
        )
    )
    index = BlockMaxIndex(vector_batches, len(vocab.vocabulary))
    doc_ids, labels = (table[name].to_numpy().copy() for name in ("doc_id", "toxic"))
    return ToxicityModel(vocab, index, doc_ids, labels, neighbours)


def _compute_leave_one_out_votes(shared: Broadcast, batches: Batches) -> Batches:
    model = shared.value
    for batch in split_batches_by_size(batches, "terms", BATCH_BYTES // 4):
        rows, cosines = model.index.search(
            _deserialize_vectors(batch), model.neighbours + 1
        )
        is_excluded = (
            rows == np.searchsorted(model.doc_ids, batch["doc_id"].to_numpy())[:, None]
        )
        is_excluded[:, -1] |= ~is_excluded.any(axis=1)
        votes = model.vote(np.where(is_excluded, -1, rows), cosines)
        yield pa.record_batch({"doc_id": batch["doc_id"], "vote": votes})


def _calibrate_model(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling on the examples' leave-one-out votes."""
    if not len(model.toxic):
        return model
    model_bc = broadcast(examples_df.sparkSession, model)
    votes = map_batches(
        examples_df,
        partial(_compute_leave_one_out_votes, model_bc),
        "doc_id long, vote double",
    )
    votes = votes.toArrow().sort_by("doc_id")["vote"].to_numpy()
    model_bc.destroy()
    slope, intercept = _fit_platt_scaling(votes, model.toxic)
    return replace(model, slope=slope, intercept=intercept)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Up to `max_examples` documents are sampled by hash, and each is kept if its full text fits in
    what remains of the `max_example_bytes` budget. This bounds the size of the broadcast model,
    which for prose is about as large as those texts. Document frequencies are computed over all of
    `docs`, and out-of-vocabulary words are given a document frequency of 1.

    Null labels and labels with no matching document are ignored. A document with multiple labels is
    toxic if any of them is. Examples are deduplicated by text. With no examples, every text scores
    close to 0.
    """
    texts_df = select_document_texts(docs).withColumn("text", _valid_utf8_text())
    with Workspace(docs.sparkSession) as workspace:
        sample_df = _sample_examples(
            texts_df, labels, max_examples, max_example_bytes, workspace
        )
        word_hashes, boosts = _build_vocabulary(sample_df)
        doc_freqs, n_docs = _count_document_frequencies(texts_df, word_hashes)
        weights = np.log((1 + n_docs) / (1 + np.append(doc_freqs, min(n_docs, 1)))) + 1
        weights[:-1] *= boosts
        vocab = Vocabulary(word_hashes, weights)
        vocab_bc = broadcast(docs.sparkSession, vocab)
        vector_schema = "terms binary, weights binary"
        examples_df = workspace.stage(
            with_computed_columns(
                sample_df,
                "text",
                vector_schema,
                lambda texts: _serialize_vectors(vocab_bc.value.vectors(texts)),
            )
        )
        vocab_bc.destroy()
        workspace.release(sample_df)
        return _calibrate_model(
            _build_indexed_model(examples_df, vocab, neighbours), examples_df
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace `text` with its `score` from 0 to 1, `predicted` (score >= 0.5) and `evidence`.

    `evidence` lists the neighbouring examples, nearest first, each with its id, cosine similarity
    and label. Scoring uses only the text and requires no shuffle.

    Each row is scored independently, including duplicates. Null is treated as empty text; like any
    text that shares no word with an example, it has no neighbours and gets the lowest score. Ties
    in similarity are broken by the smaller id. Long texts are processed in full, a few megabytes at
    a time, into a single vector. Other columns pass through unless an output column replaces them.
    Empty input produces empty output.
    """
    texts_df = docs.withColumn("text", _valid_utf8_text())
    model_bc = broadcast(docs.sparkSession, model)
    return with_computed_columns(
        texts_df, "text", SCORE_SCHEMA, lambda texts: model_bc.value.score(texts)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, leaving columns unchanged."""
    model_bc = broadcast(docs.sparkSession, model)

    @F.arrow_udf("int")
    def predict_toxic(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.score(texts)[1])

    return docs.filter(predict_toxic(_valid_utf8_text()) == 0)
