"""Split very long texts into overlapping chunks that can be processed by different tasks.

The overlap is just enough for every window of bytes or words to belong to exactly one chunk, so
aggregating a document's per-chunk results is equivalent to processing the whole text.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


class Chunk(NamedTuple):
    """A slice of text starting at byte `offset`, prefixed with `lead` context-only words."""

    text: bytes
    offset: int = 0
    lead: int = 0
    is_last: bool = True


@dataclass(frozen=True)
class ByteChunker:
    """Splits binary text into chunks of `size` bytes plus `window - 1` bytes of overlap."""

    window: int
    size: int = CHUNK_BYTES

    def of(self, text: bytes) -> Iterator[Chunk]:
        """Yield the chunks of `text`."""
        for start in range(0, len(text), self.size):
            end = start + self.size
            yield Chunk(
                text[start : end + self.window - 1], start, is_last=end >= len(text)
            )


@dataclass(frozen=True)
class WordChunker:
    """Splits text on word boundaries into chunks of about `size` bytes.

    Each chunk is prefixed with up to `context` preceding words.
    """

    context: int
    size: int = CHUNK_BYTES

    def of(self, text: bytes) -> Iterator[Chunk]:
        """Yield the chunks of `text`."""
        start, context_words = 0, []
        while start < len(text):
            whitespace = _WHITESPACE_PATTERN.search(text, start + self.size)
            end = whitespace.start() if whitespace else len(text)
            chunk_text = b" ".join([*context_words, text[start:end]])
            yield Chunk(chunk_text, start, len(context_words), end == len(text))
            words = chunk_text.rsplit(None, self.context)
            start = end
            context_words = words[max(len(words) - self.context, 0) :]


Chunker = ByteChunker | WordChunker


def _build_chunk_batch(
    rows: pa.RecordBatch, texts: pa.Array, chunk: Chunk
) -> pa.RecordBatch:
    metadata = {
        name: pa.repeat(getattr(chunk, name), len(rows))
        for name in Chunk._field_defaults
    }
    return pa.record_batch(
        {**dict(zip(rows.column_names, rows.columns)), "text": texts, **metadata}
    )


def split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Yield the rows with `Chunk` fields added. Each chunk of a long `text` gets its own batch."""
    if chunker.size < 1:
        raise ValueError("a piece has at least one byte")
    for batch in batches:
        is_long = pc.fill_null(
            pc.greater(pc.binary_length(batch["text"]), chunker.size), False
        )
        short_rows = batch.filter(pc.invert(is_long)) if is_long.true_count else batch
        yield _build_chunk_batch(short_rows, short_rows["text"], Chunk(b""))
        for row in pc.indices_nonzero(is_long).to_pylist():
            for chunk in chunker.of(batch["text"][row].as_buffer().to_pybytes()):
                text = pa.array([chunk.text], pa.binary()).cast(
                    batch["text"].type, safe=False
                )
                yield _build_chunk_batch(batch.slice(row, 1), text, chunk)
