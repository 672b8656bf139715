"""Detect periodic runs (verbatim consecutive repeats) in text, as produced by looping generators and broken scrapers.

A run of period q matches itself at a shift of q words for at least q words. So if a text is split into blocks of at
most q / 2 words, one full block recurs at distance q. At each dyadic scale, blocks of b words are located in the
following window, at distances from 2b up to 4b, by exact convolution. Each match is a seed, which is extended in both
directions to the maximal span with that period. This takes O(n log^2 n) time for n words and needs no shuffle.

Each task concatenates the texts of a slice and dictionary-encodes their words, so that equal ids mean equal words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringplan.llm import ntt
from ringplan.llm.batches import (
    list_offsets,
    derive_columns,
    list_parent_indices,
    list_positions,
    to_list_array,
)
from ringplan.llm.corpus import sanitize_text

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
_TEXT_BYTES_PER_SLICE = 2**21
# Windows are transformed in chunks of this many words, to fit in the CPU cache.
_WORDS_PER_CHUNK = 2**15


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Replace `text` with `n_words`, `runs` (sorted by start, then period) and `collapsed_text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span, reported
    with its smallest period, that is at least `min_length` words and two periods long. Runs may overlap. The collapsed
    text drops each run's words after its first period and joins the remaining words with single spaces.

    Null and empty texts have no words. There is no limit on text or period length. Rows are processed independently, so
    ids, ties and duplicates don't matter. Existing output columns are overwritten and all other columns pass through.
    Empty input produces empty output.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        tokens = pc.ascii_split_whitespace(batch["source"])
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word)
        n_words = np.bincount(
            tokens.value_parent_indices().filter(is_word), minlength=len(batch)
        )
        starts, ends, periods = compute_runs(
            words.dictionary_encode().indices.to_numpy(), n_words, min_length
        )

        text_ids = list_parent_indices(n_words)
        fields = {
            "start": starts - list_offsets(n_words)[text_ids[starts]],
            "length": ends - starts,
            "period": periods,
        }
        runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        n_starts, n_ends = (
            np.bincount(bounds, minlength=len(words) + 1)
            for bounds in (starts + periods, ends)
        )
        keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
        collapsed = pc.binary_join(
            to_list_array(
                words.filter(keep_mask),
                np.bincount(text_ids[keep_mask], minlength=len(batch)),
            ),
            " ",
        )
        n_runs = np.bincount(text_ids[starts], minlength=len(batch))
        yield [
            *batch.drop_columns("source").columns,
            pa.array(n_words),
            to_list_array(runs, n_runs),
            collapsed,
        ]

    return derive_columns(
        docs, sanitize_text(), process_batch, _RESULT_SCHEMA, _TEXT_BYTES_PER_SLICE
    )


def compute_runs(words: np.ndarray, n_words: np.ndarray, min_length: int) -> np.ndarray:
    """Return all runs in the concatenated texts as three rows (starts, ends, periods), sorted by start and period."""
    offsets = list_offsets(n_words)
    text_ids = list_parent_indices(n_words)
    matcher = ntt.BlockMatcher()
    runs = np.empty((3, 0), int)
    for size, distances in _search_scales(n_words.max(initial=0)):
        n_blocks = (
            (n_words - distances.start)
            // size
            * (n_words >= max(min_length, 2 * distances.start))
        )
        blocks = np.repeat(offsets[:-1], n_blocks) + size * list_positions(n_blocks)
        starts, ends, periods = _find_seeds(
            words, blocks, np.repeat(offsets[1:], n_blocks), size, distances, matcher
        )
        min_starts = offsets[text_ids[starts]]
        max_ends = offsets[text_ids[starts] + 1] - periods
        starts, ends = _skip_short_periods(starts, ends, periods, size, runs)
        starts -= _match_lengths(
            words, starts - 1, periods, starts - min_starts, direction=-1
        )
        ends += (
            _match_lengths(words, ends, periods, max_ends - ends, direction=1) + periods
        )
        is_long_enough = ends - starts >= np.maximum(min_length, 2 * periods)
        runs = np.hstack([runs, np.array([starts, ends, periods])[:, is_long_enough]])
        # Deduplicate by span, keeping the first: multiples of a run's period find the same span again later.
        runs = runs[
            :, np.unique(runs[0] * (len(words) + 1) + runs[1], return_index=True)[1]
        ]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _search_scales(max_words: int) -> Iterator[tuple[int, range]]:
    """Yield block sizes with the periods to search. At the transform size limit, add windows instead of growing."""
    size, distances = 1, range(1, 4)
    while 2 * distances.start <= max_words:
        yield size, distances
        size = min(distances.stop // 2, ntt.MAX_SIZE // 4)
        distances = range(distances.stop, distances.stop + 2 * size)


def _find_seeds(
    words: np.ndarray,
    blocks: np.ndarray,
    text_ends: np.ndarray,
    size: int,
    distances: range,
    matcher: ntt.BlockMatcher,
) -> tuple[np.ndarray, ...]:
    """Return the start, end and distance of each series of adjacent blocks recurring at one distance, nearest first."""
    matches = np.zeros((len(distances), len(blocks)), bool)
    steps = np.arange(4 * size)[:, None]
    chunk_size = max(_WORDS_PER_CHUNK // len(steps), 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(blocks), chunk_size)
    ):
        windows = words.take(blocks[chunk] + distances.start + steps, mode="clip")
        matches[:, chunk] = matcher.occurrences(
            words[blocks[chunk] + steps[:size]], windows, len(distances)
        )
    matches &= distances.start + steps[: len(distances)] <= text_ends - blocks - size
    adjacent = np.pad(
        matches[:, 1:] & matches[:, :-1] & (np.diff(blocks) == size), ((0, 0), (1, 1))
    )
    (offsets, first), (_, last) = np.nonzero(matches & ~adjacent[:, :-1]), np.nonzero(
        matches & ~adjacent[:, 1:]
    )
    return blocks[first], blocks[last] + size, distances.start + offsets


def _skip_short_periods(
    starts: np.ndarray,
    ends: np.ndarray,
    periods: np.ndarray,
    size: int,
    runs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend seeds whose boundary block and its match both lie in known runs, up to the nearer run boundary.

    Only a block that is itself periodic can match many times in one window, so this keeps total extension work linear.
    """
    run_starts, run_ends, _ = runs[
        :, (2 * runs[2] <= size) & (runs[1] - runs[0] >= size)
    ]
    if not len(run_starts):
        return starts, ends

    def compute_extensions(blocks: np.ndarray) -> np.ndarray:
        positions = np.array([blocks, blocks + periods])
        run_ids = np.searchsorted(run_starts, positions, side="right") - 1
        extensions = np.array(
            [positions - run_starts[run_ids], run_ends[run_ids] - positions - size]
        ).min(axis=1)
        return extensions * (extensions >= 0).all(axis=0)

    return (
        starts - compute_extensions(starts)[0],
        ends + compute_extensions(ends - size)[1],
    )


def _match_lengths(
    words: np.ndarray,
    starts: np.ndarray,
    periods: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive words from `starts` that equal the word one period later, up to `max_lengths`."""
    lengths = np.zeros(len(starts), int)
    active = np.arange(len(starts))
    stride = 1
    while len(active):
        steps = lengths[active, None] + np.arange(stride)
        positions = starts[active, None] + direction * steps
        is_equal = words.take(positions, mode="clip") == words.take(
            positions + periods[active, None], mode="clip"
        )
        n_matched = np.logical_and.accumulate(
            is_equal & (steps < max_lengths[active, None]), axis=1
        ).sum(axis=1)
        lengths[active] += n_matched
        active = active[n_matched == stride]
        stride = 2 * stride
    return lengths
