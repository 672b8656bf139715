"""Helpers for the NumPy code that runs inside tasks.

Lists of different lengths travel as one flat array of values and one array of lengths.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ringplan.operators.columns import named


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2**18
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column holds about `size` bytes or list items. No row is ever cut."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        parts = np.cumsum(measure(batch[column]).fill_null(0).to_numpy()) // size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(parts, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def derive_columns(
    table: DataFrame,
    source: Column,
    derive: Callable[[pa.RecordBatch], Iterator[list[pa.Array]]],
    schema: str,
    slice_size: int,
) -> DataFrame:
    """Replace `text` by the columns of `schema`.

    `derive` gets slices of the other columns and `source`, and yields those columns followed by the new ones.
    """
    added = StructType.fromDDL(schema)
    carried = table.drop("text", *added.names).columns
    numbered = table.select(
        *(named(name).alias(f"carried_{n}") for n, name in enumerate(carried)),
        source.alias("source"),
    )
    result = StructType([*numbered.drop("source").schema, *added])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source", slice_size):
            yield from (
                pa.record_batch(columns, names=result.names)
                for columns in derive(batch)
            )
            pa.default_memory_pool().release_unused()

    return numbered.mapInArrow(apply, result).toDF(*carried, *added.names)


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_positions(lengths: np.ndarray) -> np.ndarray:
    """For each value, its place within its list."""
    starts = list_offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(list_offsets(lengths), pa.int32()), values)


def to_binary_array(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes between each edge and the next, without copying them."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(edges) - 1,
        [None, pa.py_buffer(edges), pa.py_buffer(data)],
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and lengths of lists without null items. A null list is empty."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one onto unsigned ones that look random (the SplitMix64 step)."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words in each text.

    A word is a run of letters, marks and digits in any script, without regard to case.
    """
    lowered = [f"{text.lower()} " for text in texts.to_pylist()]
    points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    is_letter = np.bincount(points) > 0
    for point in np.flatnonzero(is_letter).tolist():
        is_letter[point] = unicodedata.category(chr(point))[0] in "LMN"
    in_word = is_letter[points]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    placed_letters = splitmix64(points[in_word] | list_positions(ends - starts) << 32)
    hashes = splitmix64(
        np.add.reduceat(placed_letters, list_offsets(ends - starts)[:-1])
    )
    return hashes.view(np.int64), np.diff(
        np.searchsorted(starts, list_offsets([len(text) for text in lowered]))
    )
