"""Test the PII rules (against reference regexes) and tagger. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import jobs, pii
from ledgerwatch.llm.arrays import RaggedArray
from ledgerwatch.llm.pii import detect_and_mask_pii, train_tagger
from ledgerwatch.llm.pii_examples import (
    NON_PII_TEMPLATES,
    PII_TEMPLATES,
    bootstrap_examples,
    made_up,
    render_template,
)
from ledgerwatch.llm.pii_rules import Span, find_validated_spans
from ledgerwatch.llm.tagger import PADDING_CODE, Tagger, encode_characters
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    read_documents,
    create_dirty_documents_df,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.-+_ ()aé07\n",
    "255.",
    "256",
    "1.2.",
    "0000",
    "4111 1111 1111 1111",
    "a@b.c",
    "+1",
]


def _reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_rules_match_reference_regexes(text):
    assert sorted(find_validated_spans(text)) == sorted(_reference_pii_spans(text))


def _random_tagger(seed: int) -> Tagger:
    rng = np.random.default_rng(seed)
    weights = Tagger.untrained(["kind"], 3, 2, rng).weights()
    return Tagger(["kind"], *(rng.normal(0, 0.7, param.shape) for param in weights))


def _path_score(tagger: Tagger, scores: np.ndarray, path) -> float:
    return (
        scores[range(len(path)), path].sum()
        + tagger.transitions[path[:-1], path[1:]].sum()
    )


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    tagger = _random_tagger(1)
    rng = np.random.default_rng(2)
    codes, tags = rng.integers(3, size=(2, 5, 1))
    loss, gradients = tagger.gradients(codes, tags)
    scores = tagger.emissions(codes)[:, :, 0]
    path_scores = [
        _path_score(tagger, scores, path) for path in product(range(3), repeat=5)
    ]
    gold_score = _path_score(tagger, scores, tags[:, 0])
    assert loss == pytest.approx(np.logaddexp.reduce(path_scores) - gold_score)
    for param, gradient in zip(tagger.weights(), gradients):
        step = 1e-7 * rng.normal(size=param.shape)
        param += step
        loss_delta = tagger.gradients(codes, tags)[0] - loss
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)
        param -= step


@pytest.mark.parametrize("seed", range(8))
def test_tags_match_highest_scoring_path(seed):
    tagger = _random_tagger(seed)
    tagger = replace(tagger, output=tagger.output * (1 + 5 * seed))
    texts = encode_characters(
        RaggedArray.from_binary(pa.array(["a1.é b2", "", "@", "xy 90"]))
    )
    for codes, tags in zip(
        texts, RaggedArray(tagger.tag(texts, window=12, margin=2), texts.bounds)
    ):
        window = np.full(12, PADDING_CODE)
        window[2 : 2 + len(codes)] = codes
        scores = np.pad(
            tagger.emissions(window[:, None], 2)[: len(codes), :, 0], [(1, 1), (0, 0)]
        )
        paths = product(range(3), repeat=len(codes))
        assert tuple(tags) == max(
            paths, key=lambda p: _path_score(tagger, scores, (0, *p, 0))
        )


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(
        bootstrap_examples(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_detects_held_out_values_across_window_boundaries(spark, large_dir, tagger):
    rng, texts, expected = random.Random(1), {}, {}
    unseen_texts = [
        text
        for text in read_documents(large_dir).values()
        if not re.search("[0-9]", text)
    ]
    for doc_id, text in enumerate(unseen_texts[-800:]):
        kind = rng.choice([*PII_TEMPLATES, None])
        value = made_up(kind, rng)
        prefix = text[: rng.randint(225, 260)] + " "
        texts[doc_id] = f"{prefix}{value} {text}"
        expected[doc_id] = [(kind, len(prefix), len(prefix + value))] if kind else []
    actual = collect_by_id(
        detect_and_mask_pii(create_documents_df(spark, texts), tagger), "spans"
    )
    is_correct = {
        i: [tuple(span)[:3] for span in actual[i]] == expected[i] for i in texts
    }
    missed_by_rules = [
        i for i in texts if expected[i] and not _reference_pii_spans(texts[i])
    ]
    assert len(missed_by_rules) > 250
    assert np.mean([is_correct[i] for i in missed_by_rules]) >= 0.9
    assert np.mean([is_correct[i] for i in texts if not expected[i]]) >= 0.95


# None of these formats appear in the training data.
UNSEEN_FORMATS = {
    "phone": [
        "DDD DDD DDDD",
        "0DDD DDDD DDDD",
        "DDD.DDD.DDDD",
        "(DDDD) DDD DDD",
        "0DDD-DDD-DDDD",
    ],
    "email": ["W-W {at} W dot edu", "W.W.DD[at]W.co.uk"],
    "card": ["DDDD DDDDDD DDDD"],
    None: [
        "Y-M-M M:DD:DD",
        "M/M/Y, M:DD:DD",
        "978-D-DD-DDDDDD-D",
        "W-DDDD-DDDDDD",
        "17DDDDDDDD",
        "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
        "DD.D.DDDDD.DDDD",
        "$DD,DDD,DDD.DD",
    ],
}


def test_tagger_generalizes_to_unseen_formats(spark, large_dir, tagger):
    training_templates = {
        template
        for groups in (*PII_TEMPLATES.values(), NON_PII_TEMPLATES)
        for group in groups
        for template in group
    }
    formats = [
        (kind, template) for kind, group in UNSEEN_FORMATS.items() for template in group
    ]
    assert not training_templates & {template for _, template in formats}
    rng = random.Random(3)
    texts = {}
    pii_positions = {}
    clean_texts = [
        text
        for text in read_documents(large_dir).values()
        if not re.search("[0-9]", text)
    ]
    for doc_id, (text, (kind, template)) in enumerate(zip(clean_texts, formats * 50)):
        prefix = f"{text[:150]} "
        value = render_template(template, rng)
        texts[doc_id] = f"{prefix}{value} {text[:300]}"
        pii_positions[doc_id] = (
            set(range(len(prefix), len(prefix + value))) if kind else set()
        )
    actual = collect_by_id(
        detect_and_mask_pii(create_documents_df(spark, texts), tagger), "spans"
    )
    masked_positions = {
        i: {pos for span in actual[i] for pos in range(span.start, span.end)}
        for i in texts
    }
    assert (
        np.mean(
            [pii_positions[i] <= masked_positions[i] for i in texts if pii_positions[i]]
        )
        >= 0.8
    )
    assert (
        np.mean(
            [
                all(span.by_rule for span in actual[i])
                for i in texts
                if not pii_positions[i]
            ]
        )
        >= 0.95
    )


def test_merge_adds_tagger_ranges_not_covered_by_rules():
    rule_spans = [
        Span("ip", 4, 8),
        Span("email", 2, 10),
        Span("card", 12, 14),
        Span("ip", 30, 40),
    ]
    tagger_spans = [Span("phone", 0, 15), Span("card", 20, 21), Span("ip", 30, 35)]
    added = [
        span[:3] for span in pii._merge_spans(rule_spans, tagger_spans) if not span[3]
    ]
    assert added == [
        ("phone", 0, 2),
        ("phone", 10, 12),
        ("phone", 14, 15),
        ("card", 20, 21),
    ]


def test_job_preserves_rule_spans_and_does_not_flag_clean_texts(
    spark, sample_dir, tagger, monkeypatch
):
    monkeypatch.setattr(jobs, "train_tagger", lambda examples: tagger)
    texts = read_documents(sample_dir)
    actual = jobs.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = _reference_pii_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not [
        row for row in actual if row.spans and not re.search("[0-9]", texts[row.doc_id])
    ]


def test_masks_pii_and_handles_edge_case_rows(spark):
    long_text = "7" * 300_000 + " " + "a" * 300_000 + "@"
    expected_masked = {
        "🙂é a.b@example.com, 10.0.0.1": "🙂é [EMAIL], [IP]",
        "4111111111111111@example.com": "[EMAIL]",
        f"{long_text} +1 555 010 0199.": f"{long_text} [PHONE].",
    }
    docs = create_dirty_documents_df(
        spark, assign_doc_ids([*EDGE_CASE_TEXTS, *expected_masked])
    )
    actual = detect_and_mask_pii(
        docs.withColumn("original", docs["text"]), None
    ).collect()
    assert len(actual) == docs.count()
    assert all(
        row.text == expected_masked.get(row.original, row.original or "")
        for row in actual
    )
    kinds = {tuple(span.kind for span in row.spans) for row in actual}
    assert kinds == {(), ("email", "ip"), ("email", "card"), ("phone",)}


def test_tagger_does_not_flag_edge_case_texts(spark, tagger):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, "plain words " * 100_000])
    assert collect_by_id(
        detect_and_mask_pii(create_documents_df(spark, texts), tagger), "spans"
    ) == {i: [] for i in texts}


def test_empty_input(spark):
    docs = create_documents_df(spark, {})
    assert (
        detect_and_mask_pii(docs, train_tagger(bootstrap_examples(docs))).collect()
        == []
    )
