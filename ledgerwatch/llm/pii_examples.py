"""Generate labelled PII training examples from an unannotated corpus.

The rules provide weak labels for PII already in the corpus. To teach the tagger what the rules
miss, passages are augmented with synthetic PII in other formats, and with non-PII numbers as
negative examples.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import sample_by_hash, select_document_texts
from ledgerwatch.llm.pii_rules import Span, is_valid, find_pattern_spans

MAX_DOCUMENTS = 1_000
NUM_EXAMPLES = 8_000


def _build_digit_templates(groupings: str, separators: str, *formats: str) -> list[str]:
    """Combine every digit grouping (334 means groups of 3, 3 and 4), separator and format."""
    return [
        fmt.format(separator.join("D" * int(size) for size in sizes))
        for sizes, separator, fmt in product(
            groupings.split(), separators, formats or ["{}"]
        )
    ]


def _build_email_templates(at_signs: str, dots: str) -> list[str]:
    parts = product(
        ["W", "W.W", "WDD", "W_W"], at_signs.split("|"), dots.split("|"), ["com", "W"]
    )
    return [
        f"{local_part}{at_sign}W{dot}{tld}" for local_part, at_sign, dot, tld in parts
    ]


# Template placeholders: D is a digit, B a number up to 255, X a hex digit, W a word, Y a year,
# M a month, day or hour, and R a long run of one character. Templates are arranged in groups,
# which are sampled uniformly.
PII_TEMPLATES = {
    "email": (
        [*_build_email_templates("@", "."), "W.DD@WD.W.com", "W_W@W-W.org"],
        _build_email_templates("[at]|(at)|{at}", ".|[dot]|(dot)"),
        _build_email_templates(" [at] | (at) | @ ", ".| [dot] | (dot) | dot "),
    ),
    "ip": (["B.B.B.B"], ["B[.]B[.]B[.]B", "B.B.B[.]B", ":".join(["XXXX"] * 8)]),
    "card": (["D" * 16, "D" * 15, *_build_digit_templates("4444 4444 465", " -")],),
    "phone": (
        [
            "+D (DDD) DDD-DDDD",
            "+DDDDDDDDDDD",
            *_build_digit_templates("244 334 333 12222", " -.", "+DD {}"),
        ],
        _build_digit_templates("34 44 54 33", " -", "(DD) {}", "(DDD) {}", "(0DD) {}"),
        [
            *_build_digit_templates("334 1334", "-"),
            *_build_digit_templates("333 343 244 3322 234", " .-", "{}", "0{}"),
        ],
    ),
}
NON_PII_TEMPLATES = (
    ["D" * size for size in range(1, 11)],
    [
        "(Y)",
        "D.D",
        "DD.DD",
        "D,DDD.DD",
        "D,DDD,DDD",
        "D.DDD,DD",
        "DD%",
        "+DD",
        "Y-Y",
        "DD-DD",
    ],
    [
        separator.join(order)
        for order, separator in product(["YMM", "MMY", "MMM"], "-./")
    ],
    [*map("".join, product(["Y-M-M", "M/M/Y", "M.M.Y"], [" M:DD", "TM:DD:DDZ"]))],
    ["M:DD", "M:DD:DD", "M:DD:DD.DDD", "Y/M/M M:DD:DD", "YMM-MDDDD"],
    ["D.D.D", "vD.DD.D", "D.D.DDDD", "DD.D.DDDD.DDD", "D.DD.DDDDD.DD", "D.D.D-rcD"],
    ["978-DD-DDD-DDDD-D", "979-D-DDDD-DDDD-D", "ISBN D-DDD-DDDDD-D", "ISSN DDDD-DDDD"],
    [
        "#DDDDDDDD",
        "W-DDDDDD",
        "W-Y-DDDDD",
        "WDDDDDDDDD",
        "#DDD-DDDDDDD",
        "W=DDDDDDDDDD",
    ],
    ["X" * 7, "X" * 12, "X" * 32, "XXXXXXXX-XXXX-4XXX-XXXX-XXXXDDDDDDDD", "0xXXXXXXXX"],
    ["W.com", "https://W.org/W", "@W", "[W]", "(W)", "W-W", "W_W", "W at W", "W.W"],
    ["W" * 5, "W" * 20, "R", "RR"],
)

_CONTEXT_CHARS = 96
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def render_template(template: str, rng: random.Random) -> str:
    """Fill the template's placeholders with random values."""
    generators = {
        "D": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(256)),
        "X": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))),
        "R": lambda: rng.choice(string.ascii_lowercase + "-=._") * rng.randint(10, 120),
        "Y": lambda: str(rng.randint(1950, 2035)),
        "M": lambda: f"{rng.randint(1, 23):02d}",
    }
    return re.sub("(?<!IS)[DBXWYMR]", lambda match: generators[match[0]](), template)


def made_up(kind: str | None, rng: random.Random) -> str:
    """Generate a synthetic PII value of the given kind, or a non-PII value for `None`."""
    return render_template(
        rng.choice(rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES))), rng
    )


def _weak_labels(text: str) -> list[Span]:
    """Return non-overlapping rule spans, preferring the leftmost, then longest match.

    Card numbers skip the Luhn check because the tagger cannot learn a checksum.
    """
    spans, prev_end = [], 0
    for span in sorted(
        find_pattern_spans(text), key=lambda span: (span.start, -span.end)
    ):
        value = text[span.start : span.end]
        is_card = span.kind == "card" and 12 <= sum(map(str.isdigit, value)) <= 19
        adjacent_chars = (
            text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
        )
        is_standalone = not any(map(str.isalpha, adjacent_chars))
        if (
            span.start >= prev_end
            and is_standalone
            and (is_card or is_valid(span.kind, value))
        ):
            spans.append(span)
            prev_end = span.end
    return spans


def _sample_passages(
    text: str, count: int, rng: random.Random
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random passages and their spans, some with a synthetic value inserted between words."""
    labels = _weak_labels(text)
    anchors = [match.start() for match in re.finditer(r"[0-9]+|[^\w\s.,]+", text)]
    for _ in range(count):
        draw = rng.random()
        pos = (
            rng.choice(anchors) if anchors and draw < 0.5 else rng.randint(0, len(text))
        )
        value, kind = "", None
        if draw >= (0.5 if anchors else 0.1):
            kind = rng.choice([*PII_TEMPLATES, "phone", *[None] * 5])
            value = made_up(kind, rng)
            value = value.upper() if rng.random() < 0.1 else value
            pos = text.rfind(" ", 0, pos) + 1
            pos = next(
                (span.start for span in labels if span.start < pos < span.end), pos
            )
        inserted = value and value + rng.choice([" ", " ", " ", ". ", ", ", "\n", "! "])
        start = max(pos - _CONTEXT_CHARS, 0)
        spans = [Span(kind, pos - start, pos - start + len(value))] if kind else []
        for span in labels:
            if span.end > start and span.start < pos + _CONTEXT_CHARS:
                shift = len(inserted) * (span.start >= pos) - start
                spans.append(Span(span.kind, span.start + shift, span.end + shift))
        yield text[start:pos] + inserted + text[pos : pos + _CONTEXT_CHARS], spans


def bootstrap_examples(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    num_examples: int = NUM_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Generate about `num_examples` rows of `text` and `spans`.

    Passages come from up to `max_documents` documents, sampled by hash.
    """
    texts = select_document_texts(docs)
    doc_ids = [
        row.doc_id
        for row in sample_by_hash(texts.select("doc_id"), max_documents).collect()
    ]
    per_doc = -(-num_examples // max(len(doc_ids), 1))

    def generate_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            passages, spans = zip(
                *(
                    example
                    for doc_id, text in zip(
                        batch["doc_id"].to_pylist(), batch["text"].to_pylist()
                    )
                    for example in _sample_passages(
                        text, per_doc, random.Random(f"{seed}:{doc_id}")
                    )
                )
            )
            yield pa.record_batch(
                {"text": list(passages), "spans": pa.array(spans, _SPANS_TYPE)}
            )

    ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    sample = texts.join(F.broadcast(ids), "doc_id").withColumn(
        "text", F.make_valid_utf8("text")
    )
    return sample.mapInArrow(
        generate_examples,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
