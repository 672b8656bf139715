"""SentencePiece text normalization that tracks the source offset of every output byte.

Texts are concatenated as UTF-8, each terminated by `END_SENTINEL`. That byte never occurs in a text, so no rule matches
across it, and its own source offset marks the end of the text's last piece.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ringplan.llm.batches import list_positions

END_SENTINEL = 0xFF
# The symbol that represents a space inside pieces.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

_SPACE = ord(" ")


def starts_with(data: np.ndarray, prefix: bytes) -> np.ndarray:
    """Return a mask of the byte positions where `prefix` starts."""
    padded = np.pad(data, (0, len(prefix)))
    return np.logical_and.reduce(
        [
            padded[offset : offset + len(data)] == byte
            for offset, byte in enumerate(prefix)
        ]
    )


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or -1 if there is none."""
    return np.maximum.accumulate(
        np.where(mask, np.arange(len(mask), dtype=np.int32), -1)
    )


class CharacterMap:
    """A model's precompiled rules: the trie size, a double-array trie of byte sequences, and their replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack each unit's bit fields. Value units have the top bit set, so their label never matches a byte.
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 > 0
        self._offsets = (units >> 10) << np.where(units & 0x200, 8, 0)
        self.replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return, per byte, the length of the longest rule match starting there and its replacement's start and end.

        The trie is traversed for all `positions` at once, one byte per step. The length is 0 at other positions and
        where no rule matches.
        """
        matches = np.zeros((3, len(data)), np.int32)
        depth = 0
        nodes = np.repeat(self._offsets[:1], len(positions))
        while len(nodes):
            labels = data[positions + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self._labels.take(nodes, mode="clip") == labels
            positions = positions[has_transition]
            nodes = nodes[has_transition]
            is_match = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            starts = self._values[nodes[is_match]]
            ends = self._terminators[self._terminators.searchsorted(starts)]
            matches[:, positions[is_match]] = np.full(len(starts), depth), starts, ends
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Normalizes text using a model's character map, protected symbols and whitespace options."""

    character_map: CharacterMap
    protected: Sequence[bytes] = ()
    adds_first_space: bool = True
    drops_extra_spaces: bool = True
    marks_spaces: bool = True

    def __call__(self, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes and, for each, the offset in `texts` of its source character or rule match."""
        source = np.frombuffer(texts, np.uint8)
        data, offsets = self._mapped(texts)
        if self.drops_extra_spaces:
            # In a run of spaces, keep only those produced by the same match as the first. Drop all leading spaces.
            last_non_space = _last_marked_index(data != _SPACE)
            is_extra = (data == _SPACE) & (
                (data[last_non_space] == END_SENTINEL)
                | (offsets.take(last_non_space + 1, mode="clip") != offsets)
            )
            data = data[~is_extra]
            offsets = offsets[~is_extra]
        if self.adds_first_space:
            has_text = np.diff(np.flatnonzero(source == END_SENTINEL), prepend=-1) > 1
            text_starts = np.flatnonzero(np.roll(data == END_SENTINEL, 1))[has_text]
            data = np.insert(data, text_starts, _SPACE)
            offsets = np.insert(offsets, text_starts, offsets[text_starts])
        space = SPACE_MARK if self.marks_spaces else b" "
        widths = np.where(data == _SPACE, len(space), 1)
        data = np.repeat(data, widths)
        offsets = np.repeat(offsets, widths)
        np.place(data, data == _SPACE, list(space))
        return (
            self._without_last_spaces(data, offsets, space)
            if self.drops_extra_spaces
            else (data, offsets)
        )

    def _mapped(self, texts: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Apply the rules from left to right by longest-prefix match. Unmatched characters are unchanged."""
        data = np.frombuffer(texts, np.uint8)
        replacements = self.character_map.replacements
        is_char_start = data & 0xC0 != 0x80
        offsets = _last_marked_index(is_char_start)
        if not len(replacements) and not self.protected:
            return data, offsets

        # Each replacement is a span of one buffer: the map's replacements followed by the input texts.
        buffer = np.concatenate([replacements, data])
        matches = self.character_map.longest_rules(data, np.flatnonzero(is_char_start))
        pattern = b"|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        for start, end in (
            (match.span(1) for match in re.finditer(b"(?=(%b))" % pattern, texts))
            if pattern
            else ()
        ):
            matches[:, start] = (
                end - start,
                len(replacements) + start,
                len(replacements) + end,
            )
        positions = np.flatnonzero(matches[0])
        ends = positions + matches[0, positions]
        is_selected = np.ones(len(positions), bool)
        for match in np.flatnonzero(ends[:-1] > positions[1:]):
            if is_selected[match]:
                is_selected[match + 1 : positions.searchsorted(ends[match])] = False
        positions = positions[is_selected]
        lengths, starts, ends = matches[:, positions]

        widths = np.ones(len(data), int)
        buffer_starts = np.arange(len(replacements), len(buffer))
        widths[np.repeat(positions, lengths) + list_positions(lengths)] = 0
        widths[positions], buffer_starts[positions] = ends - starts, starts
        return buffer[
            np.repeat(buffer_starts, widths) + list_positions(widths)
        ], np.repeat(offsets, widths)

    @staticmethod
    def _without_last_spaces(
        data: np.ndarray, offsets: np.ndarray, space: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        is_space_start = starts_with(data, space)
        is_space = np.logical_or.reduce(
            [np.roll(is_space_start, shift) for shift in range(len(space))]
        )
        ends = np.flatnonzero(data == END_SENTINEL)
        trimmed_ends = np.append(0, _last_marked_index(~is_space) + 1)[ends]
        offsets[ends] = offsets[trimmed_ends]
        trailing_indices = np.repeat(
            trimmed_ends, ends - trimmed_ends
        ) + list_positions(ends - trimmed_ends)
        return np.delete(data, trailing_indices), np.delete(offsets, trailing_indices)
