"""Shared fixtures for the BPE tokenizer and a tiktoken reference with the same vocabulary."""

import base64
import os

import pytest
import tiktoken

from ledgerwatch.llm.bpe import DEFAULT_RANKS_FILE, ByteBpe

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe.from_ranks()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference function that encodes a text to token IDs with tiktoken."""
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
