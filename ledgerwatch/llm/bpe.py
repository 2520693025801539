"""Byte-level BPE encoding and decoding over Arrow batches, with optional character offsets.

The `tokenizers` library operates on text, so each byte is mapped to a printable character and
tokens are stored as strings of those characters. Decoding applies the inverse mapping.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerwatch.llm.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from ledgerwatch.llm.corpus import text_or_empty, with_computed_columns

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 24
_BYTES_PER_CALL = 1024
_CALLS_PER_BATCH = 128

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)


def build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    latin1_chars = (chr(byte) for byte in range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )


def _find_whitespace_splits(texts: RaggedArray) -> np.ndarray:
    """Return a mask of whitespace bytes followed by non-whitespace within the same text.

    The pre-tokenizer regex always starts a match at these positions and splits the preceding text
    as if it ended there. The segments can therefore be encoded separately or next to other ones.
    """
    data = texts.values
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_non_space = np.append(
        ~(is_space | np.isin(data, _MULTIBYTE_SPACE_LEAD_BYTES, kind="sort")), False
    )
    is_non_space[texts.bounds] = False
    return is_space & is_non_space[1:]


def _find_punctuation_splits(data: np.ndarray) -> np.ndarray:
    """Return the positions of commas and periods that follow a-z.

    A pre-tokenizer match ends at these positions, so they are also safe split points.
    """
    prev_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return prev_idx[(data[prev_idx] >= ord("a")) & (data[prev_idx] <= ord("z"))] + 1


class ByteBpe:
    """A byte-level BPE vocabulary with no special tokens, using the library's pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.size = tokenizer.get_vocab_size()
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(build_byte_alphabet())
        }
        tokens = map(tokenizer.id_to_token, range(self.size))
        self._tokens = pa.array(
            [token.translate(char_to_byte).encode("latin-1") for token in tokens]
        )
        self._lengths = pc.binary_length(self._tokens).to_numpy()

    @classmethod
    def from_ranks(cls, path: str | None = None) -> Self:
        """Load base64 tokens and ranks, by default from `DEFAULT_RANKS_FILE` in `$TOKENIZER_DIR`.

        Adjacent tokens are merged if their concatenation is a token, lowest rank first.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        alphabet = build_byte_alphabet()
        with open(path, "rb") as ranks_file:
            ranks = {
                base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
                for token, rank in map(bytes.split, ranks_file)
            }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer)

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the total length."""
        return lengths_to_offsets(self._lengths[ids])

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        if len(ids.values) and ids.values.max() >= self.size:
            raise ValueError(f"token id {ids.values.max()} is not in the vocabulary")
        token_bytes = RaggedArray.from_binary(self._tokens.take(ids.values))
        return RaggedArray(token_bytes.values, token_bytes.bounds[ids.bounds])

    def offsets(
        self, texts: RaggedArray, ids: RaggedArray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Return each token's start and exclusive end offset in its text, in code points.

        If a character is split across tokens, each token's span includes the whole character.
        """
        char_counts = np.cumsum(texts.values & 0xC0 != 0x80, dtype=np.int32)
        byte_offsets = self.byte_bounds(ids.values)
        starts = char_counts[byte_offsets[:-1]] - 1
        ends = char_counts[byte_offsets[1:] - 1]
        text_starts = starts[np.repeat(ids.bounds[:-1], ids.lengths())]
        return RaggedArray(starts - text_starts, ids.bounds), RaggedArray(
            ends - text_starts, ids.bounds
        )


class CachingEncoder:
    """An encoder that caches token ids across batches, so most words are tokenized only once."""

    def __init__(self, bpe: ByteBpe):
        # A Spark task gets one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.bpe = bpe
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text to token ids. Texts must be valid UTF-8."""
        is_boundary = np.append(_find_whitespace_splits(texts), True)
        is_boundary[_find_punctuation_splits(texts.values)] = is_boundary[
            texts.bounds
        ] = True
        words = RaggedArray(texts.values, np.flatnonzero(is_boundary))
        dict_array = pc.dictionary_encode(words.to_binary())
        ids = RaggedArray.from_binary(
            self._ids_of(dict_array.dictionary).take(dict_array.indices), TOKEN_ID_DTYPE
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(words.bounds, texts.bounds)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._remembered.get, cache_keys)), pa.binary())
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_words = RaggedArray.from_binary(words.filter(is_miss))
        new_ids = self._encode_words(new_words).to_binary()
        free_slots = _MAX_CACHED_WORDS - len(self._remembered)
        cacheable = np.flatnonzero(new_words.lengths() <= _MAX_CACHED_WORD_BYTES)[
            :free_slots
        ]
        self._remembered.update(
            zip(
                cache_keys[is_miss][cacheable],
                new_ids.to_numpy(zero_copy_only=False)[cacheable],
            )
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words, concatenating them at safe split points to reduce per-call overhead."""
        starts = words.bounds[:-1]
        is_chunk_start = ~_find_whitespace_splits(words)[starts] | run_start_mask(
            starts // _BYTES_PER_CALL
        )
        chunks = RaggedArray(
            words.values, np.append(starts[is_chunk_start], words.bounds[-1])
        )
        strings = chunks.to_binary().cast(pa.string()).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self._encode_strings(strings)), TOKEN_ID_DTYPE
        )
        return RaggedArray(
            ids, np.searchsorted(self.bpe.byte_bounds(ids), words.bounds)
        )

    def _encode_strings(self, strings: Sequence[str]) -> Iterator[list[int]]:
        for batch in batched(strings, _CALLS_PER_BATCH):
            for encoding in self.bpe.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def make_encoder_provider(
    spark: SparkSession, bpe: ByteBpe
) -> Callable[[], CachingEncoder]:
    """Return a function that gets or creates the encoder for the current Python worker.

    Workers reuse their copy of a broadcast variable, so the encoder's cache persists across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": bpe.tokenizer})

    def get_encoder() -> CachingEncoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(ByteBpe(worker_state["tokenizer"]))
        return worker_state["encoder"]

    return get_encoder


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, offsets: bool = False, packed: bool = False
) -> DataFrame:
    """Tokenize documents without a shuffle, replacing `text` with `n_tokens` and `ids`.

    `ids` is an array, or a binary column of little-endian uint32 values if `packed` is set. If
    `offsets` is set, the `starts` and `ends` arrays hold each token's span in code points.

    Rows are encoded independently, including duplicates. Null text is treated as empty and has no
    tokens, and invalid UTF-8 is replaced with U+FFFD. Other columns pass through unless an output
    column has the same name. Empty input produces empty output. Each text is encoded in full by a
    single task, regardless of length.
    """
    get_encoder = make_encoder_provider(docs.sparkSession, bpe)

    def encode_batch(text_array: pa.Array) -> list:
        texts = RaggedArray.from_binary(text_array)
        ids = get_encoder().encode(texts)
        signed_ids = RaggedArray(ids.values.view(np.int32), ids.bounds)
        spans = get_encoder().bpe.offsets(texts, ids) if offsets else ()
        encoded = ids.to_binary() if packed else signed_ids.to_lists()
        return [ids.lengths(), encoded, *(positions.to_lists() for positions in spans)]

    output_ddl = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    if offsets:
        output_ddl += ", starts array<int>, ends array<int>"
    texts = docs.withColumn("text", F.make_valid_utf8(text_or_empty()))
    return with_computed_columns(texts, "text", output_ddl, encode_batch)


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode `ids` (array or packed binary), adding the raw bytes as `decoded` and their `text`.

    A character can span tokens, so bytes are concatenated before UTF-8 decoding. If a row's ids
    start or end mid-character, `text` contains U+FFFD there, while `decoded` preserves the bytes
    and can be concatenated with the adjacent row's. Null `ids` decode to an empty string, null
    elements are skipped, and out-of-vocabulary ids raise an error.
    """
    get_encoder = make_encoder_provider(encoded_df.sparkSession, bpe)

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.from_lists(id_lists)
        return RaggedArray(ids.values.astype(TOKEN_ID_DTYPE), ids.bounds).to_binary()

    def decode_batch(packed_ids: pa.Array) -> list:
        return [
            get_encoder()
            .bpe.decode(RaggedArray.from_binary(packed_ids, TOKEN_ID_DTYPE))
            .to_binary()
        ]

    if dict(encoded_df.dtypes)["ids"] == "binary":
        decoded_df = with_computed_columns(
            encoded_df, "ids", "decoded binary", decode_batch, True
        )
    else:
        packed_df = encoded_df.withColumn("decoded", pack_ids(F.array_compact("ids")))
        decoded_df = with_computed_columns(
            packed_df, "decoded", "decoded binary", decode_batch
        )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
