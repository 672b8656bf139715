"""Subtractable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to three cells of a sketch. A cell holds a count, the sum of its digests and the sum of
their checksums. Subtracting two sketches cancels all shared paragraphs. The difference is decoded by peeling: a digest
is recovered from a pure cell (one that holds a single digest) and removed from its other cells, which may make them
pure too. If peeling stalls, the difference exceeded the sketch's capacity and is retried with a larger sketch.

A paragraph is a non-blank line with surrounding whitespace trimmed. Order and duplicates are ignored.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, split, transform, xxhash64

from ringplan.llm.batches import (
    flatten_list_array,
    list_parent_indices,
    splitmix64,
    to_list_array,
)
from ringplan.llm.corpus import stripped, unique_column_name, sanitize_text

DEFAULT_CELLS = 18
_CELLS_PER_DIGEST = 3
_DIFFERENCE_SCHEMA = "struct<decoded: boolean, cells: int, removed: array<long>, added: array<long>, likeness: double>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct `xxhash64` values of the text's paragraphs."""
    paragraphs = F.filter(
        transform(split(text, "\n"), stripped), lambda paragraph: paragraph != ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def compare_versions(
    df: DataFrame,
    base_col: str,
    version_cols: Sequence[str],
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Fingerprint the text columns `base_col` and `version_cols`, and diff each version against the base.

    Adds `<name>_fingerprint` for each of these columns: its serialized sketch of `cells` cells. Also adds
    `<name>_difference` for each version: the digests of the `removed` and `added` paragraphs, `likeness` (the Jaccard
    similarity of the paragraph sets), and the number of `cells` at which the difference was `decoded`. The sketch size
    doubles until decoding succeeds.

    Null, empty and blank texts have no paragraphs, and a similarity of 1 to each other. Texts are never truncated.
    Rows are processed independently, so ids, ties and duplicates have no effect. Existing columns with the output
    names are overwritten and all others pass through. Empty input produces empty output.
    """
    if cells < 1 or cells % _CELLS_PER_DIGEST:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_CELLS_PER_DIGEST}."
        )

    @arrow_udf("binary")
    def fingerprint(digests: pa.Array) -> pa.Array:
        return pa.array(
            [sketch.tobytes() for sketch in _build_sketches(digests, cells)],
            pa.binary(),
        )

    @arrow_udf(_DIFFERENCE_SCHEMA)
    def reconcile(old: pa.Array, new: pa.Array) -> pa.Array:
        return _reconcile_digests(old, new, cells)

    digest_cols = {
        name: unique_column_name(df, f"digests_{i}")
        for i, name in enumerate([base_col, *version_cols])
    }
    return (
        df.withColumns(
            {
                digest_col: paragraph_digests(sanitize_text(name))
                for name, digest_col in digest_cols.items()
            }
        )
        .withColumns(
            {
                f"{name}_fingerprint": fingerprint(digest_col)
                for name, digest_col in digest_cols.items()
            }
        )
        .withColumns(
            {
                f"{name}_difference": reconcile(
                    digest_cols[base_col], digest_cols[name]
                )
                for name in version_cols
            }
        )
        .drop(*digest_cols.values())
    )


def subtract_fingerprints(
    old: Column, new: Column, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints of `cells` cells without their source texts. Null is treated as an empty text.

    Decoding cannot be retried with a larger sketch. When `decoded` is false, the digest lists are incomplete and
    `likeness` is null.
    """

    def deserialize(fingerprints: pa.Array) -> np.ndarray:
        empty_sketch = np.zeros((cells, 3), "<i8").tobytes()
        buffer = b"".join(fingerprints.fill_null(empty_sketch).to_pylist())
        return np.frombuffer(buffer, "<i8").reshape(len(fingerprints), cells, 3)

    @arrow_udf(_DIFFERENCE_SCHEMA)
    def subtract(left: pa.Array, right: pa.Array) -> pa.Array:
        return _diff_sketches(deserialize(left), deserialize(right))

    return subtract(old, new)


def _checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests).view(np.int64)


def _update_sketches(
    sketches: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Add each signed digest to one cell in each of the three subtables of its row's sketch. Sums wrap on overflow."""
    width = sketches.shape[1] // _CELLS_PER_DIGEST
    deltas = np.stack([signs, signs * digests, signs * _checksums(digests)], axis=1)
    for subtable in range(_CELLS_PER_DIGEST):
        np.add.at(
            sketches,
            (rows, subtable * width + splitmix64(digests + subtable + 1) % width),
            deltas,
        )


def _build_sketches(digest_lists: pa.Array, cells: int) -> np.ndarray:
    digests, lengths = flatten_list_array(digest_lists)
    sketches = np.zeros((len(lengths), cells, 3), "<i8")
    _update_sketches(
        sketches, list_parent_indices(lengths), digests, np.ones_like(digests)
    )
    return sketches


def _peel_sketches(sketches: np.ndarray) -> np.ndarray:
    """Remove all recoverable digests from the sketches in place and return their rows, values and signs, sorted."""
    peeled = []
    for _ in range(sketches.shape[1]):
        rows, cells = np.nonzero(np.abs(sketches[:, :, 0]) == 1)
        signs, sums, checksums = sketches[rows, cells].T
        is_pure = _checksums(signs * sums) == signs * checksums
        recovered = np.stack([rows, signs * sums, signs])[:, is_pure]
        recovered = recovered[:, np.lexsort(recovered[::-1])]
        # Deduplicate, since the same digest can be recovered from several pure cells in one pass.
        peeled.append(recovered[:, np.diff(recovered, prepend=-1).any(axis=0)])
        if not is_pure.any():
            break
        rows, digests, signs = peeled[-1]
        _update_sketches(sketches, rows, digests, -signs)
    recovered = np.concatenate(peeled, axis=1)
    return recovered[:, np.lexsort(recovered[::-1])]


def _diff_sketches(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    residual = old - new
    rows, digests, signs = _peel_sketches(residual)
    decoded = ~residual.any(axis=(1, 2))
    n_old = old[:, :, 0].sum(axis=1) // _CELLS_PER_DIGEST
    n_removed, n_added = (
        np.bincount(rows[signs == sign], minlength=len(old)) for sign in (1, -1)
    )
    similarity = np.divide(
        n_old - n_removed,
        n_old + n_added,
        out=np.ones(len(old)),
        where=n_old + n_added > 0,
    )
    fields = {
        "decoded": pa.array(decoded),
        "cells": pa.array(np.full(len(old), old.shape[1], np.int32)),
        "removed": to_list_array(digests[signs > 0], n_removed),
        "added": to_list_array(digests[signs < 0], n_added),
        "likeness": pa.array(similarity, mask=~decoded),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _reconcile_digests(old: pa.Array, new: pa.Array, cells: int) -> pa.StructArray:
    """Diff two columns of digest lists. Only rows that fail to decode are retried, at double the sketch size."""
    diffs = _diff_sketches(_build_sketches(old, cells), _build_sketches(new, cells))
    failed = np.flatnonzero(~diffs.field("decoded").to_numpy(zero_copy_only=False))
    if not len(failed):
        return diffs
    indices = np.arange(len(diffs))
    indices[failed] = len(diffs) + np.arange(len(failed))
    return pa.concat_arrays(
        [diffs, _reconcile_digests(old.take(failed), new.take(failed), 2 * cells)]
    ).take(indices)
