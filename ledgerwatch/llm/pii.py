"""Detect and mask PII using rules and a trained character-level tagger."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import tagger as tagging
from ledgerwatch.llm.arrays import RaggedArray
from ledgerwatch.llm.corpus import sample_by_hash, text_or_empty, with_computed_columns
from ledgerwatch.llm.pii_rules import PII_KINDS, Span, find_validated_spans
from ledgerwatch.llm.tagger import Tagger

MAX_WINDOWS = 8_000

_CHUNK_SIZE = 256
_TRAINING_WINDOW = 80
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


def train_tagger(
    examples: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_windows: int = MAX_WINDOWS,
    seed: int = 0,
    **train_kwargs,
) -> Tagger | None:
    """Fit a tagger to rows of `text` and `spans` (`kind`, `start`, `end`, in code points).

    Texts are split into chunks, and up to `max_windows` are sampled by hash and collected to the
    driver. Each yields one training window, around one of its spans if it has any. Spans not in
    `kinds` are ignored. Returns None if there is no text. `train_kwargs` are passed to
    `tagger.train`.
    """
    offset = F.col("at")
    chunk_spans = F.filter(
        "spans",
        lambda span: (span["end"] > offset) & (span["start"] < offset + _CHUNK_SIZE),
    )
    chunks = (
        examples.filter(F.length("text") > 0)
        .withColumn(
            "at", F.explode(F.expr(f"sequence(0, length(text) - 1, {_CHUNK_SIZE})"))
        )
        .select(
            F.substring("text", offset + 1, F.lit(_CHUNK_SIZE)), chunk_spans, offset
        )
        .toDF("text", "spans", "at")
    )
    sample = sample_by_hash(chunks, max_windows, seed).collect()
    if not sample:
        return None

    rng = np.random.default_rng(seed)
    width = _TRAINING_WINDOW
    half_width = _TRAINING_WINDOW // 2
    texts = tagging.encode_characters(
        RaggedArray.from_binary(pa.array([row.text for row in sample]))
    )
    windows = np.empty((2, width, len(sample)), np.int64)
    for i, (row, text) in enumerate(zip(sample, texts)):
        codes = np.pad(text, width, constant_values=tagging.PADDING_CODE)
        tags = np.zeros(len(codes), np.int64)
        midpoints = []
        for span in row.spans or []:
            if span.kind in kinds:
                start = span.start - row.at
                end = min(span.end - row.at, len(text))
                tags[width + max(start, 0) : width + end] = (
                    2 * kinds.index(span.kind) + 2
                )
                tags[width + max(start, 0)] -= 0 <= start < end
                midpoints.append((max(start, 0) + end) // 2)
        midpoint = rng.choice(midpoints) if midpoints else len(text) // 2
        left = (
            min(midpoint, len(text))
            + half_width
            + rng.integers(-half_width // 2, half_width // 2)
        )
        windows[:, :, i] = codes[left : left + width], tags[left : left + width]
    return tagging.train(kinds, *windows, seed=seed, **train_kwargs)


def _merge_spans(rule_spans: list[Span], tagger_spans: list[Span]) -> list[tuple]:
    """Return all rule spans plus the uncovered parts of tagger spans, sorted by start and kind."""
    rule_spans = sorted(
        rule_spans, key=lambda span: (span.start, PII_KINDS.index(span.kind))
    )
    starts = [span.start for span in rule_spans]
    max_ends = [0, *accumulate((span.end for span in rule_spans), max)]
    uncovered = []
    for kind, start, end in tagger_spans:
        for rule_span in rule_spans[
            bisect_right(max_ends, start) - 1 : bisect_left(starts, end)
        ]:
            uncovered.append(Span(kind, start, rule_span.start))
            start = max(start, rule_span.end)
        uncovered.append(Span(kind, start, end))
    uncovered = [span for span in uncovered if span.start < span.end]
    spans = [(*span, True) for span in rule_spans] + [
        (*span, False) for span in uncovered
    ]
    return sorted(spans, key=lambda span: span[1])


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_and_mask(tagger: Tagger | None, cells: pa.Array) -> list:
    texts = RaggedArray.from_binary(cells)
    tagger_spans = defaultdict(list)
    for row, kind, start, end in (
        tagger.spans(tagging.encode_characters(texts)) if tagger else []
    ):
        tagger_spans[row].append(Span(kind, start, end))

    # Prefilter rows: every rule requires a digit or an at sign.
    data = texts.values
    hit_offsets = np.flatnonzero(
        (data >= ord("0")) & (data <= ord("9")) | (data == ord("@"))
    )
    candidate_rows = np.unique(
        np.searchsorted(texts.bounds, hit_offsets, "right") - 1
    ).tolist()
    spans = [[]] * len(texts)
    masked = [None] * len(texts)
    for row in {*candidate_rows, *tagger_spans}:
        text = cells[row].as_py()
        spans[row] = _merge_spans(find_validated_spans(text), tagger_spans[row])
        masked[row] = _mask_spans(text, spans[row])
    return [
        pa.array(spans, _SPANS_TYPE),
        pc.coalesce(pa.array(masked, cells.type), cells),
    ]


def detect_and_mask_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add each text's PII `spans`, and mask them in `text` with their kind, such as `[EMAIL]`.

    A span has a `kind`, `start` and `end` offsets in code points, and a `by_rule` flag. All rule
    spans are kept, even where kinds overlap. The tagger scans every character, and its spans are
    added regardless of length, excluding any parts covered by rule spans. Spans are sorted by
    start, then in `PII_KINDS` order.

    Rows, including duplicates, are processed independently with no shuffle. Null is treated as
    empty text, and invalid UTF-8 is replaced with U+FFFD. Other columns pass through, except an
    existing `spans` column. Empty input gives empty output. A very long text is decoded in full
    using overlapping windows, which takes about ten times its size in memory, and more for the
    characters in its spans.
    """
    span_type = "struct<kind: string, start: long, end: long, by_rule: boolean>"
    output_schema = f"spans array<{span_type}>, text string"
    texts = docs.withColumn("text", F.make_valid_utf8(text_or_empty()))
    return with_computed_columns(
        texts, "text", output_schema, partial(_detect_and_mask, tagger)
    )
