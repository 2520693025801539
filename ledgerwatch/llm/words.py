"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwatch.llm.arrays import (
    BATCH_BYTES,
    RaggedArray,
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_words(
    texts: RaggedArray, in_word: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Find runs of `in_word` bytes. Return their flat buffer offsets per text, and their lengths."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.bounds)), lengths


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def iter_word_chunks(
    texts: RaggedArray, is_word_byte: np.ndarray, chunk_size: int = BATCH_BYTES
) -> Iterator[tuple[slice, RaggedArray, pa.Array]]:
    """Tokenize texts of any length by `is_word_byte`, about `chunk_size` bytes at a time.

    Yields each chunk's slice of the flat buffer, its word start offsets in that buffer per text,
    and the words themselves. Words are never split across chunks.
    """
    start, total = 0, len(texts.values)
    while start < total:
        end, step = min(start + chunk_size, total), 64
        while (
            end < total
            and (lookahead := is_word_byte.take(texts.values[end : end + step])).all()
        ):
            end, step = min(end + step, total), 2 * step
        if end < total:
            end += int(lookahead.argmin())
        data = texts.values[start:end]
        in_word = is_word_byte[data]
        starts, lengths = find_words(
            RaggedArray(data, texts.bounds.clip(start, end) - start), in_word
        )
        words = RaggedArray(data[in_word], lengths_to_offsets(lengths)).to_binary()
        yield slice(start, end), RaggedArray(
            starts.values + start, starts.bounds
        ), words
        start = end


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice's full contents, reading eight bytes at a time."""
    chunks = sliding_uint64(data)
    hashes = splitmix64(chunks[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * HASH_MULTIPLIER
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    masks = BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_slices], tail_counts) - offsets, 8)
    ]
    tail_hashes = splitmix64(
        chunks[np.repeat(starts[long_slices], tail_counts) + offsets] & masks
    )
    tail_hashes = splitmix64(tail_hashes + offsets.astype(np.uint64) * HASH_MULTIPLIER)
    hashes[long_slices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return splitmix64(hashes)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's `WORD_PATTERN` matches after ASCII lowercasing. Nulls count as empty."""
    lowered = RaggedArray.from_binary(pc.ascii_lower(texts))
    data = lowered.values
    starts, lengths = find_words(
        lowered, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    return RaggedArray(hash_slices(data, starts.values, lengths), starts.bounds)
