"""Test BPE encoding against tiktoken, offsets against the tokenizers library, and round trips."""

import hashlib
import struct
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm import jobs
from ledgerwatch.llm.arrays import RaggedArray
from ledgerwatch.llm.bpe import CachingEncoder, decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    read_documents,
    create_dirty_documents_df,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c \u0085 　'.1aé日🙂©—",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=6,
)


def _to_ragged_bytes(texts: list) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(texts, pa.string()))


@given(batches=st.lists(TEXTS, max_size=3))
@settings(deadline=None, max_examples=300)
def test_arbitrary_texts_round_trip_with_correct_ids_and_offsets(
    bpe, plain_ids, batches
):
    encoder = CachingEncoder(bpe)
    for texts in batches:
        ids = encoder.encode(_to_ragged_bytes(texts))
        assert [row.tolist() for row in ids] == list(map(plain_ids, texts))
        assert [row.tobytes().decode() for row in bpe.decode(ids)] == texts
        offsets = [
            list(zip(*bounds))
            for bounds in zip(*bpe.offsets(_to_ragged_bytes(texts), ids))
        ]
        assert offsets == [bpe.tokenizer.encode(text).offsets for text in texts]


def test_tokenization_matches_tiktoken_across_code_points(bpe, plain_ids):
    code_points = [
        code_point for code_point in range(0x33480) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in chunk)
        for chunk in batched(code_points, 64)
    ]
    ids = CachingEncoder(bpe).encode(_to_ragged_bytes(texts))
    assert [
        text for text, row in zip(texts, ids) if row.tolist() != plain_ids(text)
    ] == []


def test_edge_case_rows_round_trip(spark, bpe, plain_ids):
    docs_df = create_dirty_documents_df(
        spark, assign_doc_ids([*EDGE_CASE_TEXTS, "many wörds " * 500_000])
    )
    docs_df = docs_df.withColumn("original", docs_df["text"])
    actual = decode_documents(encode_documents(docs_df, bpe), bpe).toArrow().to_pylist()
    assert len(actual) == docs_df.count()
    for row in actual:
        assert row["ids"] == plain_ids(row["original"]) and row["n_tokens"] == len(
            row["ids"]
        )
        assert (row["text"], row["a.b"]) == (row["original"] or "", "extra")


def test_decodes_ids_split_inside_multibyte_character(spark, bpe, plain_ids):
    ids = plain_ids("a🙂b")
    parts = [(1, ids[:2]), (2, [None, *ids[2:]]), (3, None)]
    decoded_df = decode_documents(
        spark.createDataFrame(parts, "part int, ids array<int>"), bpe
    )
    actual = collect_by_id(decoded_df, "decoded", "text")
    assert actual[1][0] + actual[2][0] == "a🙂b".encode()
    assert (actual[1][1], actual[3]) == ("a�", (b"", ""))


def test_decode_rejects_unknown_token_id(bpe):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.decode(RaggedArray(np.array([bpe.size], np.uint32), np.array([0, 1])))


def test_round_trip_job_matches_reference_on_sample_data(spark, sample_dir, plain_ids):
    def build_expected_row(text: str) -> tuple:
        ids = plain_ids(text)
        digests = map(
            hashlib.sha256, [struct.pack(f"<{len(ids)}I", *ids), text.encode()]
        )
        return len(ids), *(digest.hexdigest() for digest in digests), len(text)

    result_df = jobs.bpe_round_trip(spark, sample_dir)
    texts = read_documents(sample_dir)
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        i: build_expected_row(text) for i, text in texts.items()
    }


def test_empty_input(spark, bpe):
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, {}), bpe, True), bpe
        ).collect()
        == []
    )
