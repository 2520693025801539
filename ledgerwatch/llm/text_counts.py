"""Exact counts of the words, symbols, repeated lines and repeated words of a batch of texts."""

import numpy as np
import pyarrow as pa

from ledgerwatch.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_start_mask,
    sort_with_indices,
)
from ledgerwatch.llm.words import build_byte_lookup, iter_word_chunks

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_WORD_BYTE = ~build_byte_lookup(b" \t\n\v\f\r")
_IS_LINE_BYTE = ~build_byte_lookup(b"\n")
_IS_SYMBOL = build_byte_lookup(b"#*$%&|<>")
# Exclude UTF-8 continuation bytes so that each character is counted once.
_IS_WORD_CHAR_START = _IS_WORD_BYTE & ~build_byte_lookup(bytes(range(0x80, 0xC0)))


def _count_matching_bytes(texts: RaggedArray, byte_lookup: np.ndarray) -> np.ndarray:
    """Count each text's bytes in `byte_lookup`, using the complement when most bytes match."""
    is_match = byte_lookup[texts.values]
    if 2 * np.count_nonzero(is_match) > len(is_match):
        return texts.lengths() - np.diff(
            np.searchsorted(np.flatnonzero(~is_match), texts.bounds)
        )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), texts.bounds))


def _factorize_runs(
    texts: RaggedArray, byte_lookup: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Dictionary-encode runs of matching bytes; return each text's codes and the dictionary."""
    counts = np.zeros(len(texts), np.int64)
    chunks = []
    for _, starts, runs in iter_word_chunks(texts, byte_lookup):
        counts += starts.lengths()
        chunks.append(runs)
    encoded = pa.chunked_array(chunks, pa.binary()).combine_chunks().dictionary_encode()
    codes = RaggedArray(encoded.indices.to_numpy(), lengths_to_offsets(counts))
    return codes, RaggedArray.from_binary(encoded.dictionary)


def _label_duplicate_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Label duplicates of each pair with a shared positive id, and unique pairs with 0."""
    keys, order = sort_with_indices(
        first.astype(np.int64) * (second.max(initial=0) + 1) + second
    )
    is_first = run_start_mask(keys)
    is_unique = is_first & np.append(is_first[1:], True)
    labels = np.empty(len(keys), np.int32)
    labels[order] = np.cumsum(is_first, dtype=np.int32) * ~is_unique
    return labels


def _count_repeated_words(words: RaggedArray, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text.

    Uses prefix doubling: an n-gram is a pair of shorter ones, and can repeat only if both do.
    """
    rows = np.repeat(np.arange(len(words), dtype=np.int32), words.lengths())
    labels = _label_duplicate_pairs(rows, words.values)
    length = 1
    while length < ngram_size:
        step = min(length, ngram_size - length)
        halves_repeat = (labels[:-step] > 0) & (labels[step:] > 0)
        starts = np.flatnonzero(halves_repeat & (rows[:-step] == rows[step:])).astype(
            np.int32
        )
        next_labels = _label_duplicate_pairs(labels[starts], labels[starts + step])
        labels[:] = 0
        labels[starts] = next_labels
        length += step
    starts = np.flatnonzero(labels)
    newly_covered = np.minimum(np.diff(starts, prepend=-ngram_size), ngram_size)
    return RaggedArray(starts, np.searchsorted(starts, words.bounds)).sums(
        newly_covered
    )


def _count_duplicate_lines(texts: RaggedArray) -> np.ndarray:
    line_codes, distinct_lines = _factorize_runs(texts, _IS_LINE_BYTE)
    has_word = (_count_matching_bytes(distinct_lines, _IS_WORD_BYTE) > 0)[
        line_codes.values
    ]
    keys = np.sort((line_codes.row_numbers() << 32 | line_codes.values)[has_word])
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def compute_text_counts(texts: RaggedArray, ngram_size: int) -> list[np.ndarray]:
    """Compute `COUNT_COLUMNS` for each text, comparing words and lines by bytes, not by hashes."""
    words, _ = _factorize_runs(texts, _IS_WORD_BYTE)
    return [
        words.lengths(),
        _count_matching_bytes(texts, _IS_WORD_CHAR_START),
        _count_matching_bytes(texts, _IS_SYMBOL),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, ngram_size),
    ]
