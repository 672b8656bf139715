"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches and without a shuffle."""

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ringplan.llm.batches import (
    to_binary_array,
    list_offsets,
    derive_columns,
    flatten_list_array,
    slice_batches,
    to_list_array,
)
from ringplan.llm.corpus import sanitize_text

# Pre-tokenization regex for contractions, letters, digits, symbols and whitespace. Merges never cross pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# `tokenizers` merges characters, so map bytes to Unicode: visible Latin-1 to itself, the rest to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARACTERS = "".join(
    chr(256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
)

_MAY_END_WHITE_SPACE = np.isin(
    range(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)
_WORDS_PER_CALL = 2048
_TEXT_BYTES_PER_SLICE = 2**23
_IDS_PER_SLICE = 2**18


class ByteBpe:
    """A byte-level BPE vocabulary whose token ids are merge ranks: the lowest-ranked adjacent pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ids = {
            token.decode("latin-1").translate(BYTE_CHARACTERS): rank
            for token, rank in ranks.items()
        }
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        bytes_by_rank = {
            rank: token.translate(byte_decoder).encode("latin-1")
            for token, rank in self._ids.items()
        }
        self._unknown = max(bytes_by_rank) + 1
        tokens = [
            bytes_by_rank.get(rank) or "\N{REPLACEMENT CHARACTER}".encode()
            for rank in range(self._unknown + 1)
        ]
        self._bytes = pa.array(tokens, pa.large_binary())
        self._n_bytes = np.array([len(token) for token in tokens], np.int32)
        self._n_characters = np.array(
            [sum(byte >> 6 != 2 for byte in token) for token in tokens], np.int32
        )
        self._starts_mid_character = np.array([token[0] >> 6 == 2 for token in tokens])

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load a file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, built lazily in the task. Its cache is disabled because words are deduplicated."""
        vocab = self._ids
        pairs = (
            (token[:i], token[i:])
            for token in sorted(vocab, key=vocab.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in pairs if left in vocab and right in vocab
        ]
        tokenizer = Tokenizer(
            models.BPE(vocab, merges, cache_capacity=0, ignore_merges=True)
        )
        splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        byte_encoder = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_encoder])
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened token ids and the token count of each text.

        No pre-token spans a transition from non-whitespace to whitespace, so texts can safely be split there. Each
        distinct word in the batch is then tokenized only once.
        """
        data, text_offsets = _flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_indices = 1 + np.flatnonzero(
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary[whitespace_indices] = ~_MAY_END_WHITE_SPACE[
            data[whitespace_indices - 1]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL).cast(pa.large_string()).to_pylist()
            )
            (encoding,) = self.tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    list_offsets(self._n_bytes[ids]), _flatten_bytes(words)[1]
                )
            ),
        )

    def offsets(
        self, ids: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's [start, end) code point offsets. Tokens that share a character all include it."""
        char_counts = self._n_characters[ids]
        cumulative_chars = np.cumulative_sum(
            char_counts, dtype=np.int32, include_initial=True
        )
        ends = cumulative_chars[1:] - np.repeat(
            cumulative_chars[list_offsets(n_tokens)[:-1]], n_tokens
        )
        return ends - char_counts - self._starts_mid_character[ids], ends

    def decode(self, ids: np.ndarray, n_tokens: np.ndarray) -> pa.Array:
        """Decode each token sequence to bytes. Concatenating before UTF-8 decoding reassembles split characters."""
        lookup_ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, token_offsets = _flatten_bytes(self._bytes.take(lookup_ids))
        return to_binary_array(data, token_offsets[list_offsets(n_tokens)])


def encode_documents(
    docs: DataFrame, vocabulary: ByteBpe, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Replace `text` with `n_tokens`, `token_ids`, and the code point offsets `token_starts` and `token_ends`.

    `token_ids` is an array or, if `packed`, a binary value of little-endian uint32s, the format training data loaders
    expect. Special token strings are encoded as ordinary text. With `round_trip`, the same task also decodes the ids
    into `decoded_bytes`, avoiding the second Python worker that `decode_documents` would need.

    Null and empty texts produce no tokens, and text is never truncated. Rows are encoded independently, so document
    ids, ties and duplicates have no effect. Existing columns with the output names are overwritten and all others pass
    through. Empty input produces empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        # Large input slices deduplicate more words, but the output is several times larger, so emit it in chunks.
        encoded = batch.drop_columns("source").append_column(
            "source", to_list_array(*vocabulary.encode(batch["source"]))
        )
        for chunk in slice_batches([encoded], "source", _IDS_PER_SLICE):
            ids, n_tokens = flatten_list_array(chunk["source"])
            spans = (
                to_list_array(offsets, n_tokens)
                for offsets in vocabulary.offsets(ids, n_tokens)
            )
            token_ids = (
                _pack_token_ids(ids, n_tokens)
                if packed
                else to_list_array(ids, n_tokens)
            )
            decoded = [_decode_token_ids(vocabulary, token_ids)] if round_trip else []
            yield [
                *chunk.drop_columns("source").columns,
                pa.array(n_tokens, pa.int64()),
                token_ids,
                *spans,
                *decoded,
            ]

    ids_type = "binary" if packed else "array<int>"
    derived_schema = f"n_tokens long, token_ids {ids_type}, token_starts array<int>, token_ends array<int>"
    derived_schema += ", decoded_bytes binary" if round_trip else ""
    return derive_columns(
        docs, sanitize_text(), encode_batch, derived_schema, _TEXT_BYTES_PER_SLICE
    )


def decode_documents(tokens_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode `token_ids` (array or packed binary), adding `decoded_bytes` and `text` columns.

    A truncated sequence may start or end mid-character. Its bytes are still exact, but `text` uses the replacement
    character there, as it does for null or unknown ids. Null sequences are treated as empty. Rows and other columns
    are handled as in `encode_documents`.
    """

    def decode_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        yield [
            *batch.drop_columns("source").columns,
            _decode_token_ids(vocabulary, batch["source"]),
        ]

    decoded_df = derive_columns(
        tokens_df,
        col("token_ids"),
        decode_batch,
        "decoded_bytes binary",
        _IDS_PER_SLICE,
    )
    return decoded_df.withColumn(
        "text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _decode_token_ids(vocabulary: ByteBpe, token_ids: pa.Array) -> pa.Array:
    return vocabulary.decode(*_unpack_token_ids(token_ids)).cast(pa.binary())


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack_token_ids(ids: np.ndarray, n_tokens: np.ndarray) -> pa.Array:
    return to_binary_array(ids.astype("<u4"), 4 * list_offsets(n_tokens)).cast(
        pa.binary()
    )


def _unpack_token_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(token_ids.type):
        return (
            token_ids.flatten().fill_null(-1).to_numpy(),
            pc.list_value_length(token_ids).fill_null(0).to_numpy(),
        )
    rows = [
        np.frombuffer(row, "<i4", len(row) // 4)
        for row in token_ids.fill_null(b"").to_pylist()
    ]
    return np.concatenate(rows), np.array([len(row) for row in rows])
