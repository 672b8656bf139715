"""Compress embeddings to one byte per subvector with product quantization (Jégou et al. 2011) in integer arithmetic.

Nearest-centroid search uses slicing (Nene and Nayar 1997). Centroids are sorted along each dimension, with a bitmask
for every prefix of the sort order. A search radius selects a range in that order, whose mask is the XOR of two prefix
masks. ANDing the range masks gives the centroids in a hypercube around the subvector, and distances are computed only
for those candidates.

Each training iteration is a single pass in which tasks sum their subvectors per centroid. Vectors are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from ringplan.llm.batches import (
    flatten_list_array,
    list_parent_indices,
    list_positions,
    to_list_array,
)
from ringplan.llm.corpus import unique_column_name
from ringplan.operators.reduction import reduce_batches

_MASK_BITS = 64
_COMPONENTS_PER_SLICE = 2**20
_CODEBOOKS_SCHEMA = "scale long, shape array<int>, components array<long>"


class SlicedCodebook:
    """Exact nearest-neighbour index over the centroids of one subspace."""

    def __init__(self, entries: np.ndarray):
        order = np.argsort(entries.T, axis=1)
        self._entries = entries
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)
        word_idx, bit_idx = np.divmod(order[..., None], _MASK_BITS)
        bits = (word_idx == np.arange(word_idx.max() + 1)).astype(
            np.uint64
        ) << bit_idx.astype(np.uint64)
        self._prefix_masks = np.pad(
            np.bitwise_or.accumulate(bits, axis=1), ((0, 0), (1, 0), (0, 0))
        )
        # A subvector is usually closer to a centroid than centroids are to their nearest neighbours.
        neighbour_sq_distances = [
            np.sort(np.sum((entries - entry) ** 2, axis=1))[:2].max()
            for entry in entries
        ]
        self._first_radius = math.isqrt(int(np.median(neighbour_sq_distances)))

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return, for each point, bitmasks of the centroids within its radius in every dimension."""
        masks = ~np.uint64(0)
        for values, coordinates, prefixes in zip(
            points.T, self._coordinates, self._prefix_masks
        ):
            low = coordinates.searchsorted(values - radius)
            high = coordinates.searchsorted(values + radius, "right")
            masks = masks & (prefixes[high] ^ prefixes[low])
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        best, errors = np.empty((2, len(points)), np.int64)
        pending = np.arange(len(points))
        radius = np.full(len(points), self._first_radius)
        while len(pending):
            best[pending], errors[pending] = self._closest(
                points[pending], self.candidates(points[pending], radius)
            )
            # A centroid outside the hypercube can be as close as one in its corner. If it is empty, double the radius.
            required = np.where(
                best[pending] < 0,
                2 * radius + 1,
                np.ceil(np.sqrt(errors[pending])).astype(np.int64),
            )
            pending = pending[required > radius]
            radius = required[required > radius]
        return best, errors

    def _closest(
        self, points: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(points), -1)
        errors = np.full(len(points), np.iinfo(np.int64).max)
        for word_idx, bits in enumerate(masks.T):
            rows = np.arange(len(points))
            while len(rows := rows[bits > 0]):
                bits = bits[bits > 0]
                entry_ids = word_idx * _MASK_BITS + np.bitwise_count(
                    ~bits & (bits - 1)
                ).astype(int)
                sq_distances = np.sum(
                    (points[rows] - self._entries[entry_ids]) ** 2, axis=1
                )
                is_closer = sq_distances < errors[rows]
                best[rows[is_closer]], errors[rows[is_closer]] = (
                    entry_ids[is_closer],
                    sq_distances[is_closer],
                )
                bits &= bits - 1
        return best, errors


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids (`entries`) of shape (n_parts, n_entries, subvector_dim), with `scale` steps per unit.

    A component x is quantized to floor(scale * x). Components are clipped so that squared distances cannot overflow
    64 bits; the limit is about 700,000 for 64 dimensions at scale 256. Missing components are padded with 0.
    """

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as one Parquet row. Fails if the path exists, because stored codes depend on them."""
        row = self.scale, list(self.entries.shape), self.entries.ravel().tolist()
        spark.createDataFrame([row], _CODEBOOKS_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by `save`, to encode new vectors or decode stored codes in a later job."""
        rows = spark.read.schema(_CODEBOOKS_SCHEMA).parquet(path).take(2)
        if len(rows) != 1 or None in tuple(rows[0]):
            raise ValueError(f"{path} doesn't hold one set of codebooks.")
        scale, shape, components = rows[0]
        return cls(np.array(components, np.int64).reshape(shape), scale)

    def on_grid(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantize vectors to a fixed-point array of shape (n_parts, n_vectors, subvector_dim)."""
        (values, lengths), (n_parts, _, subvector_dim) = (
            flatten_list_array(vectors),
            self.entries.shape,
        )
        width = n_parts * subvector_dim
        if lengths.max(initial=0) > width:
            raise ValueError(
                f"The codebooks are for vectors of up to {width} components, not {lengths.max()}."
            )
        limit = math.isqrt((2**63 - 1) // width) // 2 - 1
        quantized = np.zeros((len(lengths), width), np.int64)
        clipped = values.astype(float).clip(-limit / self.scale, limit / self.scale)
        quantized[list_parent_indices(lengths), list_positions(lengths)] = np.floor(
            clipped * self.scale
        )
        return quantized.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield quantized subvectors, nearest centroid indices and squared distances for each slice of `vectors`.

        All three arrays are indexed by subspace, then by vector.
        """
        codebooks = list(map(SlicedCodebook, self.entries))
        rows_per_slice = max(_COMPONENTS_PER_SLICE // self.entries[:, 0].size, 1)
        for start in range(0, len(vectors), rows_per_slice):
            subvectors = self.on_grid(vectors.slice(start, rows_per_slice))
            yield subvectors, *np.stack(
                [cb.nearest(points) for cb, points in zip(codebooks, subvectors)],
                axis=1,
            )

    def member_sums(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return, per subspace and centroid, the count of assigned subvectors followed by their component sums."""
        n_parts, n_entries, subvector_dim = self.entries.shape
        sums = np.zeros((n_parts, n_entries, 1 + subvector_dim), np.int64)
        for subvectors, nearest, _ in self.assign(batch["embedding"]):
            np.add.at(
                sums,
                (np.arange(n_parts)[:, None], nearest),
                np.insert(subvectors, 0, 1, axis=2),
            )
        return sums


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(forall("embedding", lambda value: F.abs(value) < math.inf))


def train_codebooks(
    embeddings: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train a k-means codebook for each of `n_parts` equal, contiguous subspaces on all (`vec_id`, `embedding`) rows.

    Centroids are initialized from the vectors with the smallest ids, up to `n_entries` of them. Null ids sort last,
    ties are broken by vector, and rows are not deduplicated. Each iteration assigns every subvector to its nearest
    centroid, then updates each non-empty cluster's centroid to its mean, rounded down.

    Vectors that are null or contain a null, NaN or infinity are excluded. The rest, including empty ones, are
    zero-padded to the maximum length, rounded up to a multiple of `n_parts`. Other columns are ignored. Empty input
    produces empty codebooks.
    """
    if min(n_parts, scale, rounds + 1) < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "Codebooks need a part, a positive scale, and from 1 to 256 entries, which one byte numbers."
        )
    valid_df = _filter_valid_embeddings(embeddings.select("vec_id", "embedding"))
    subvector_dim = math.ceil(
        (valid_df.agg(F.max(size("embedding"))).first()[0] or 1) / n_parts
    )
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()["embedding"]
    )
    codebooks = Codebooks(np.zeros((n_parts, 0, subvector_dim), np.int64), scale)
    codebooks = replace(codebooks, entries=codebooks.on_grid(seeds))
    vectors = valid_df.select("embedding")
    for _ in range(rounds if len(seeds) else 0):
        counts, sums = np.split(
            reduce_batches(vectors, codebooks.member_sums), [1], axis=2
        )
        codebooks = replace(
            codebooks,
            entries=np.where(counts > 0, sums // counts.clip(1), codebooks.entries),
        )
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code` (one byte per subvector) and `error` (squared quantization error in fixed-point units) columns.

    Ties go to the lowest centroid index. Rows with vectors that `train_codebooks` would exclude are dropped, and a
    vector longer than the codebooks support raises an error. Rows are encoded independently, so ids and duplicates
    have no effect. Existing `code` and `error` columns are overwritten and all others are preserved. Empty input
    produces an empty DataFrame.
    """

    @arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        nearest, errors = np.concatenate(
            [assignments for _, *assignments in codebooks.assign(vectors)], axis=2
        )
        codes = pa.array([code.tobytes() for code in nearest.T.astype(np.uint8)])
        return pa.StructArray.from_arrays(
            [codes, errors.sum(axis=0)], ["code", "error"]
        )

    temp_column = unique_column_name(embeddings, "encoded")
    encoded = _filter_valid_embeddings(embeddings).withColumn(
        temp_column, encode("embedding")
    )
    return encoded.withColumns(
        {name: col(temp_column)[name] for name in ("code", "error")}
    ).drop(temp_column)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a `decoded` column with the vector reconstructed from `code`, using the midpoint of each quantization step.

    The result is null if the code is null or invalid for these codebooks.
    """
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    @arrow_udf("array<double>")
    def decode(packed: pa.Array) -> pa.Array:
        raw_codes = packed.fill_null(b"").to_pylist()
        is_valid = np.array(
            [len(code) == n_parts and max(code) < n_entries for code in raw_codes]
        )
        entry_ids = np.frombuffer(
            b"".join(packed.filter(is_valid).to_pylist()), np.uint8
        ).reshape(-1, n_parts)
        values = (
            codebooks.entries[np.arange(n_parts), entry_ids] + 0.5
        ) / codebooks.scale
        vectors = to_list_array(values.ravel(), is_valid * n_parts * subvector_dim)
        return pa.ListArray.from_arrays(
            vectors.offsets, vectors.values, mask=pa.array(~is_valid)
        )

    return codes.withColumn("decoded", decode("code"))
