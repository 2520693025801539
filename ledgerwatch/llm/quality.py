"""Quality filtering for short, repetitive and incompressible texts.

Prose of a given length has a narrow band of compression ratios. Text below its band is repetitive,
and text above it is noise, such as encoded data. The whole-text ratio detects long-range
repetition. Per-chunk ratios detect bad sections masked by otherwise normal text, as well as
repetitive and noisy sections that cancel out in the overall ratio.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from ledgerwatch.llm.corpus import text_or_empty, with_computed_columns
from ledgerwatch.llm.text_counts import COUNT_COLUMNS, compute_text_counts


class CompressionBand(NamedTuple):
    """The minimum and maximum compression ratio allowed for a text of `n_bytes`."""

    n_bytes: int
    low: float
    high: float


# Calibrated for Latin-script prose at level 3: about a fifth below the typical ratio to a third above.
# Short texts vary more and can grow due to the frame header; long texts reuse more of their words.
PROSE_BANDS = (
    CompressionBand(32, 0.60, 1.60),
    CompressionBand(128, 0.52, 1.15),
    CompressionBand(512, 0.45, 0.78),
    CompressionBand(1 << 10, 0.42, 0.72),
    CompressionBand(1 << 12, 0.37, 0.64),
    CompressionBand(1 << 14, 0.32, 0.58),
    CompressionBand(1 << 17, 0.26, 0.54),
    CompressionBand(1 << 20, 0.20, 0.52),
)

REJECTION_REASONS = (
    "too few words",
    "repeated words",
    "repetitive",
    "incompressible",
    "repetitive chunks",
    "incompressible chunks",
)

_ASSESSMENT_SCHEMA = (
    f"{', '.join(f'{name} long' for name in COUNT_COLUMNS)}, base_failed boolean, kept boolean, "
    "reason string, n_bytes long, ratio double, n_chunks long, low_chunks long, high_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated n-grams of `repeat_window` words. The zstandard compression ratio must also be within
    the band for the text's length, and at most `max_bad_chunk_percent` of its `chunk_bytes` chunks
    may be outside theirs. Limits are interpolated between `bands` on log length, and clamped at
    both ends.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 30
    level: int = 3

    def __post_init__(self):
        if not self.bands or any(
            a.n_bytes >= b.n_bytes for a, b in pairwise(self.bands)
        ):
            raise ValueError("there must be bands, in order of their length")

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratio for each length."""
        sizes, lows, highs = np.array(self.bands).T
        log_length = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_length, np.log(sizes), lows), np.interp(
            log_length, np.log(sizes), highs
        )

    def ratios(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compress each byte slice independently and return compressed size / original size."""
        compress = zstandard.ZstdCompressor(self.level).compress
        view = memoryview(data)
        slices = map(slice, starts.tolist(), (starts + lengths).tolist())
        sizes = np.fromiter(
            (len(compress(view[part])) for part in slices), np.int64, len(starts)
        )
        return sizes / np.maximum(lengths, 1)

    def chunks(self, texts: RaggedArray) -> RaggedArray:
        """Return chunk start offsets per text. The last chunk is end-aligned so all sizes match."""
        lengths = texts.lengths()
        counts = np.where(
            lengths > self.chunk_bytes, -(-lengths // self.chunk_bytes), 0
        )
        starts = np.repeat(
            texts.bounds[:-1], counts
        ) + self.chunk_bytes * concat_ranges(0, counts)
        max_starts = np.repeat(texts.bounds[1:] - self.chunk_bytes, counts)
        return RaggedArray(np.minimum(starts, max_starts), lengths_to_offsets(counts))

    def assess(self, text_array: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the columns that `assess_quality` adds for a batch of texts."""
        texts = RaggedArray.from_binary(text_array)
        counts = dict(
            zip(COUNT_COLUMNS, compute_text_counts(texts, self.repeat_window))
        )
        n_bytes = texts.lengths()
        ratio = self.ratios(texts.values, texts.bounds[:-1], n_bytes)
        low, high = self.limits(n_bytes)

        chunks = self.chunks(texts)
        chunk_ratios = self.ratios(texts.values, chunks.values, self.chunk_bytes)
        chunk_low, chunk_high = self.limits(self.chunk_bytes)
        n_low = chunks.sums(chunk_ratios < chunk_low)
        n_high = chunks.sums(chunk_ratios > chunk_high)
        too_many_bad_chunks = (
            100 * (n_low + n_high) > self.max_bad_chunk_percent * chunks.lengths()
        )
        failed_checks = np.array(
            [
                counts["n_words"] < self.min_words,
                100 * counts["n_repeat_words"]
                > self.max_repeat_percent * counts["n_words"],
                ratio < low,
                ratio > high,
                too_many_bad_chunks & (n_low >= n_high),
                too_many_bad_chunks,
            ]
        )
        passed = ~failed_checks.any(axis=0)
        return counts | {
            "base_failed": failed_checks[:2].any(axis=0),
            "kept": passed,
            "reason": pa.array(REJECTION_REASONS).take(
                pa.array(failed_checks.argmax(axis=0), mask=passed)
            ),
            "n_bytes": n_bytes,
            "ratio": pa.array(ratio, mask=n_bytes == 0),
            "n_chunks": chunks.lengths(),
            "low_chunks": n_low,
            "high_chunks": n_high,
        }


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Replace `text` with quality metrics, a `kept` flag and a rejection `reason`.

    The reason is the first of `REJECTION_REASONS` that applies. Words are delimited by ASCII
    whitespace. The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (any of
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words`; `base_failed` flags texts that fail the base rules. The compression metrics
    are `n_bytes`, `ratio`, `n_chunks`, and the out-of-band counts `low_chunks` and `high_chunks`.

    Rows are evaluated independently, including duplicates, with no shuffle. Limits are inclusive.
    Null is treated as empty text, which has a null ratio and is always rejected. Very long texts
    are evaluated in full, with every chunk, using up to about ten times their size in memory. Other
    columns pass through unless an output column has the same name. Empty input gives empty output.
    """
    texts = docs.withColumn("text", text_or_empty())
    return with_computed_columns(
        texts,
        "text",
        _ASSESSMENT_SCHEMA,
        lambda text_array: rules.assess(text_array).values(),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""

    @F.arrow_udf("boolean")
    def passes_quality_checks(text_array: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": text_array})], "text")
        return pa.array(
            np.concatenate([rules.assess(batch["text"])["kept"] for batch in batches])
        )

    return docs.filter(passes_quality_checks(F.col("text").cast("string")))


def fit_bands(
    assessed_df: DataFrame,
    low_factor: float = 0.8,
    high_factor: float = 1.3,
    min_texts: int = 30,
) -> tuple[CompressionBand, ...]:
    """Fit compression bands for another script or genre from unfiltered `assess_quality` output.

    Texts that pass the base rules are bucketed by length to the nearest power of two. Each bucket
    with at least `min_texts` texts gets a band from `low_factor` to `high_factor` times its median
    ratio, with ratios rounded to three decimals. Only the histogram is collected to the driver, so
    the amount collected does not depend on corpus size.
    """
    size_bucket = F.round(F.log2("n_bytes")).cast("int")
    histogram = assessed_df.filter("NOT base_failed AND n_bytes > 0").groupBy(
        size_bucket, F.round("ratio", 3)
    )
    counts_by_bucket = defaultdict(dict)
    for log2_size, ratio, count in sorted(histogram.count().collect()):
        counts_by_bucket[log2_size][ratio] = count
    bands = []
    for log2_size, counts in counts_by_bucket.items():
        cumulative_counts = list(accumulate(counts.values()))
        if cumulative_counts[-1] >= min_texts:
            median = list(counts)[
                bisect_left(cumulative_counts, cumulative_counts[-1] / 2)
            ]
            bands.append(
                CompressionBand(
                    1 << log2_size, low_factor * median, high_factor * median
                )
            )
    return tuple(bands)
