"""SentencePiece encoding that tells, for every piece, which bytes of the original text it stands for.

`normalization` rewrites the texts by the model's character map, and keeps each byte's origin. The sentencepiece
library, with its own normalization switched off, then cuts the result into pieces. The pieces' lengths place them in
the normalized bytes, and the origins project them onto the original ones. Nothing is shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from io import BytesIO
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from ringplan.llm.batches import (
    to_binary_array,
    list_offsets,
    derive_columns,
    list_parent_indices,
    list_positions,
    to_list_array,
)
from ringplan.llm.corpus import sanitize_text
from ringplan.llm.normalization import (
    END_SENTINEL,
    SPACE_MARK,
    CharacterMap,
    Normalizer,
    starts_with,
)

# Field numbers in a model file, which is a protocol buffer: of the model, a piece, the trainer's and the normalizer's
# settings. Then the values that stand for a kind of model and a kind of piece.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _SPACE_SETTINGS = 2, (3, 4, 5)
_BPE, _USER_DEFINED = 2, 4
# A normalizer with an empty map and all three settings off. Appended to a model, it overrides the model's own.
_NO_NORMALIZATION = bytes.fromhex("1a08 1200 1800 2000 2800")

_TEXT_BYTES_PER_SLICE = 2**20
_IDS_PER_SLICE = 2**19


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """The values of a protocol buffer by field number: integers for varints, and bytes for everything else."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (varint() << 7)

    while stream.tell() < len(message):
        number, wire_type = divmod(varint(), 8)
        fields[number].append(
            stream.read({1: 8, 5: 4}.get(wire_type) or varint())
            if wire_type
            else varint()
        )
    return fields


class PieceModel:
    """A SentencePiece model of any kind whose pieces begin with their space. Instances can be sent to tasks."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        model = _parse_protobuf_fields(serialized)
        trainer, settings = (
            _parse_protobuf_fields(b"".join(model[number]))
            for number in (_TRAINER, _NORMALIZER)
        )
        if [0, *trainer[_SPACE_AS_SUFFIX]][-1]:
            raise ValueError("Models whose pieces end in their space aren't supported.")
        pieces = list(map(_parse_protobuf_fields, model[_PIECES]))
        texts = [piece[_PIECE_TEXT][-1] for piece in pieces]
        self._normalize = Normalizer(
            CharacterMap([b"", *settings[_CHARACTER_MAP]][-1]),
            [
                text
                for text, piece in zip(texts, pieces)
                if _USER_DEFINED in piece[_PIECE_KIND]
            ],
            *(bool([1, *settings[number]][-1]) for number in _SPACE_SETTINGS),
        )
        is_byte = SentencePieceProcessor(model_proto=serialized).is_byte
        self._widths = np.array(
            [1 if is_byte(number) else len(text) for number, text in enumerate(texts)]
        )
        # Where no merge reaches across the start of a word, each distinct word needs cutting only once.
        spans_words = any(
            SPACE_MARK in text.decode().lstrip(SPACE_MARK.decode()).encode()
            for text in texts
        )
        self._cuts_words = (
            trainer[_MODEL_KIND][-1:] == [_BPE]
            and SPACE_MARK in texts
            and not spans_words
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        return cls(Path(path).read_bytes())

    @cached_property
    def _cutter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZATION)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the bytes of its own text at which each starts and ends, and the number of ids in each text."""
        originals = texts.cast(pa.binary()).to_pylist()
        data, origins = self._normalize(
            b"".join(text + bytes([END_SENTINEL]) for text in originals)
        )
        text_ends = np.flatnonzero(data == END_SENTINEL) - np.arange(len(texts))
        ids, widths = self._cut(data[data != END_SENTINEL], text_ends)
        edges = list_offsets(widths)
        n_tokens = np.diff(edges.searchsorted(text_ends), prepend=0)
        owner = list_parent_indices(n_tokens)
        # Each earlier text has left its closing byte in the origins.
        text_starts = list_offsets([len(text) + 1 for text in originals])[owner]
        return (
            ids,
            *(origins[edge + owner] - text_starts for edge in (edges[:-1], edges[1:])),
            n_tokens,
        )

    def decode(self, ids: np.ndarray, n_tokens: np.ndarray) -> pa.Array:
        """The text of each list of ids. An id that the model doesn't have counts as its unknown piece."""
        known = np.where(
            (ids < 0) | (ids >= len(self._widths)), self._decoder.unk_id(), ids
        )
        lists = [
            known[start:end].tolist() for start, end in pairwise(list_offsets(n_tokens))
        ]
        return pa.array([self._decoder.decode(own) for own in lists], pa.string())

    def _cut(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalized texts that lie end to end, and the number of bytes that each covers."""
        is_edge = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_space = starts_with(data, SPACE_MARK)
            is_edge[:-1] = is_space & ~np.roll(is_space, len(SPACE_MARK))
        is_edge[[0, *text_ends]] = True
        words = to_binary_array(data, np.flatnonzero(is_edge)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        chosen = words.indices.to_numpy()
        encoded = self._cutter.encode(distinct, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        lengths = np.fromiter(map(len, encoded), int)
        widths = self._widths[ids]
        starts = list_offsets(lengths)
        # Without byte pieces to fall back on, the unknown piece covers any number of bytes.
        for word in np.unique(
            list_parent_indices(lengths)[ids == self._cutter.unk_id()]
        ):
            pieces = self._cutter.encode(distinct[word].decode(), out_type=str)
            widths[starts[word] : starts[word + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        places = np.repeat(starts[chosen], lengths[chosen]) + list_positions(
            lengths[chosen]
        )
        return ids[places], widths[places]


def encode_pieces(
    docs: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Replace `text` by `n_tokens`, `token_ids`, and each piece's UTF-8 bytes from `token_starts` to `token_ends`.

    There are no begin or end ids, and the spellings of control pieces are ordinary text. Spans follow each other
    without gaps. Where several pieces come from one character or one rule's match, the last has its span and the others
    an empty one at its start, as has a leading space that the model adds. With `round_trip`, the same task also decodes
    the ids into `decoded_text`.

    Null and empty texts have no pieces, and texts of any length are encoded whole. Each row stands alone, so ids, ties
    and repeats don't matter. Columns with the names of the results are replaced and all others pass through. An empty
    table gives an empty one.
    """

    def encode(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        ids, starts, ends, n_tokens = model.encode(batch["source"])
        lists = (
            to_list_array(values.astype(np.int32), n_tokens)
            for values in (ids, starts, ends)
        )
        decoded = [model.decode(ids, n_tokens)] if round_trip else []
        yield [
            *batch.drop_columns("source").columns,
            pa.array(n_tokens),
            *lists,
            *decoded,
        ]

    added = "n_tokens long, token_ids array<int>, token_starts array<int>, token_ends array<int>"
    added += ", decoded_text string" if round_trip else ""
    return derive_columns(docs, sanitize_text(), encode, added, _TEXT_BYTES_PER_SLICE)


def decode_pieces(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Add the `text` that `token_ids` spell, which is the original one in its normalized form.

    A null sequence is empty, and a null or foreign id is the unknown piece. Byte pieces that make up no character give
    the replacement character. Rows and other columns are treated as in `encode_pieces`.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        lists = batch["source"]
        ids = lists.flatten().fill_null(-1)
        n_tokens = pc.list_value_length(lists).fill_null(0)
        yield [
            *batch.drop_columns("source").columns,
            model.decode(ids.to_numpy(), n_tokens.to_numpy()),
        ]

    return derive_columns(
        tokens, col("token_ids"), decode, "text string", _IDS_PER_SLICE
    )
