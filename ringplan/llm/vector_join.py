"""Exact range self-join of embeddings on cosine similarity.

On the unit sphere, a cosine similarity of at least t is equivalent to a distance of at most r = sqrt(2 - 2t). Each
vector is assigned to the Voronoi cell of its nearest pivot (its home cell). If two neighbours fall in different cells,
the triangle inequality puts at least one within r / 2 of the boundary between them, so a vector is replicated only to
cells within that distance. Each cell is then joined independently, with large cells split into tiles. If two neighbours
are replicated to each other's cells, only the cell with the lower index emits the edge.

Pruning effectiveness depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed
high-dimensional vectors lie near many boundaries, so a fraction of all pairs is compared. That fraction decreases as
the number of pivots grows.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from ringplan.llm.batches import (
    list_offsets,
    flatten_list_array,
    list_parent_indices,
    list_positions,
    to_list_array,
)
from ringplan.llm.corpus import digest, row_key
from ringplan.llm.link_graph import (
    TILE_LINKS_SCHEMA,
    collapse_exact_duplicates,
    assign_duplicate_clusters,
    summarize_tile_edges,
)
from ringplan.workspace import materialize

# Pads the replication bounds by far more than any rounding error. Not applied to the final similarity check.
_TOLERANCE = 1e-6
_ROWS_PER_PRODUCT = 256
# Large blocks reduce replication in the shuffle. They are compared in chunks to keep the adjacency matrix small.
_PARTS_PER_BLOCK = 4
# Blocks of longer vectors get fewer rows, so that their size in bytes is also bounded.
_COMPONENTS_PER_ROW = 256
# Spread even a single-block table across several cells, so that it runs on several tasks.
_MIN_PIVOTS = 8
# Partition longer vectors on this many leading components. This bounds the pivot size without missing any matches.
_PIVOT_COMPONENTS = 2048


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_size: int = 16_384,
    max_pivots: int = 4096,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows into connected components by cosine similarity.

    Returns one row per input row, with `vec_id`, `n_links`, `component_id`, `kept` and `component_size`. `n_links`
    counts all other rows whose double-precision cosine similarity meets the threshold. `component_id` is the smallest
    id in the component, and `kept` flags that vector. `block_size` is the number of vectors on each side of a tile,
    and `max_pivots` limits how much data is collected and broadcast. Neither affects the result.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, match nothing. Vectors of different
    lengths never match. Very long vectors are compared in full, using smaller blocks. Null ids sort last, and distinct
    vectors with the same id are ordered by hash. Duplicate rows match each other and get the same result. Other
    columns are ignored. Empty input produces an empty DataFrame.
    """
    if not -1 <= threshold <= 1 or min(block_size, max_pivots) < 1:
        raise ValueError(
            "The threshold must be a cosine, and the block size and number of pivots positive."
        )
    vector = col("embedding")
    df = embeddings.select(row_key(col("vec_id"), vector).alias("key"), vector)
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    # Hashing skips nulls, so identify invalid vectors by row key rather than by value.
    df = df.withColumn(
        "digest",
        when(is_valid, digest(vector)).otherwise(digest(lit("unusable"), col("key"))),
    )
    nodes = collapse_exact_duplicates(df.filter(is_valid))

    chunk_size = math.ceil(block_size / _PARTS_PER_BLOCK)
    n_pivots = min(max(math.ceil(nodes.count() / chunk_size), _MIN_PIVOTS), max_pivots)
    prefixes = nodes.select(
        "digest", F.slice(vector, 1, _PIVOT_COMPONENTS).alias("head")
    )
    sample, norms = _to_scaled_matrix(
        prefixes.orderBy("digest").limit(n_pivots).toArrow()["head"]
    )
    radius = math.sqrt(2 - 2 * threshold)
    assignments = materialize(
        _with_cell_assignments(
            nodes,
            select_separated_pivots(sample / np.where(norms > 0, norms, 1), radius),
            radius,
        ),
        "routes",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold, chunk_size)

    tiles = _build_tiles(assignments, block_size).groupBy(
        "length", "cell", "low_block", "high_block"
    )
    return assign_duplicate_clusters(
        df, nodes, tiles.applyInArrow(join_tile, TILE_LINKS_SCHEMA)
    ).select(
        col("key.id").alias("vec_id"),
        "n_links",
        col("leader.id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
        col("class_size").alias("component_size"),
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a float64 matrix, padded or truncated to `width`, and a column of their untruncated norms.

    Each vector is scaled by a power of two, which is exact and prevents overflow or underflow when squaring.
    """
    values, lengths = flatten_list_array(vectors)
    starts = list_offsets(lengths)[:-1]
    rows = list_parent_indices(lengths)
    columns = list_positions(lengths)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values.astype(np.float64), -exponents[rows])
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if width is None else width)
    )
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix, np.sqrt(np.add.reduceat(values**2, starts))[:, None]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def select_separated_pivots(candidates: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select pivots that are more than `radius` from all previously selected pivots.

    Boundaries through a cluster of near-duplicates would prune nothing, so it stays in one cell and is tiled instead.
    """
    selected = np.zeros(len(candidates), bool)
    for i, candidate in enumerate(candidates):
        selected[i] = (
            _pairwise_distances(candidate[None], candidates[selected]) > radius
        ).all()
    return candidates[selected]


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a point-by-cell mask of the other cells it is replicated to."""
    distances = _pairwise_distances(points, pivots)
    home = distances.argmin(axis=1)
    nearest = distances.min(axis=1, keepdims=True)
    is_replica = distances - nearest <= radius + _TOLERANCE
    # Euclidean space allows a tighter bound: the boundary is the hyperplane midway between the two pivots.
    is_replica &= (
        distances**2 - nearest**2
        <= radius * _pairwise_distances(pivots[home], pivots) + _TOLERANCE
    )
    is_replica[np.arange(len(points)), home] = False
    return home, is_replica


def covered_by_lower_cell(
    cell: int, replica_cells: pa.Array | pa.ChunkedArray, home_cells: np.ndarray
) -> np.ndarray:
    """Return a mask of the (home vector, replica) pairs in `cell` that also occur in a cell with a lower index.

    `replica_cells` lists the cells each home vector is replicated to. `home_cells` gives each replica's home cell.
    """
    cells, n_cells = flatten_list_array(replica_cells)
    is_replica = np.zeros((len(n_cells), cell + 1), bool)
    is_replica[list_parent_indices(n_cells)[cells < cell], cells[cells < cell]] = True
    return is_replica[:, np.minimum(home_cells, cell)]


def _with_cell_assignments(
    nodes: DataFrame, pivots: np.ndarray, radius: float
) -> DataFrame:
    """Add each node's home cell (`home`) and the cells it is replicated to (`visits`)."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = broadcast_pivots.value
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                chunk = batch.slice(start, _ROWS_PER_PRODUCT)
                # Truncating longer vectors to the pivot length is safe because it can only reduce their distances.
                home, is_replica = assign_cells(
                    np.divide(*_to_scaled_matrix(chunk["embedding"], centres.shape[1])),
                    centres,
                    radius,
                )
                replica_cells = to_list_array(
                    is_replica.nonzero()[1].astype(np.int32), is_replica.sum(axis=1)
                )
                yield chunk.append_column(
                    "home", pa.array(home, pa.int32())
                ).append_column("visits", replica_cells)

    vectors = nodes.select(
        "node", "copies", "embedding", size("embedding").alias("length")
    )
    return vectors.mapInArrow(
        assign, f"{vectors.schema.toDDL()}, home int, visits array<int>"
    )


def _build_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Hash each cell's home vectors and replicas into separate blocks, and pair every block with each home block."""
    members = assignments.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_home = col("cell") == col("home")
    block_rows = ceil(block_size / ceil(col("length") / _COMPONENTS_PER_ROW))
    block_counts = members.groupBy("length", "cell").agg(
        ceil(count_if(is_home) / block_rows).alias("home_blocks"),
        ceil(count_if(~is_home) / block_rows).alias("guest_blocks"),
    )
    home_blocks = col("home_blocks")
    replica_blocks = col("guest_blocks")
    node_hash = xxhash64("node")
    block = when(is_home, pmod(node_hash, home_blocks)).otherwise(
        home_blocks + pmod(node_hash, replica_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_home, home_blocks + replica_blocks).otherwise(home_blocks) - 1
    )
    return (
        members.join(
            materialize(block_counts.filter(home_blocks > 0), "cells"),
            ["length", "cell"],
        )
        .withColumns(
            {
                "block": block,
                "visits": when(
                    is_home, F.filter("visits", lambda cell: cell < col("home"))
                ),
            }
        )
        .withColumn("other", explode(paired_blocks))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("other")
    )


def _join_tile(tile: pa.Table, threshold: float, chunk_size: int) -> pa.Table:
    """Prefilter the tile's two blocks against each other, then join the remaining candidates in chunks."""
    length, cell, low, high = (
        tile[name][0].as_py() for name in ("length", "cell", "low_block", "high_block")
    )
    left, right = (
        tile.filter(tile["block"].to_numpy() == block) for block in (low, high)
    )

    def split_chunks(side: pa.Table) -> list[pa.Table]:
        return [
            side.slice(start, chunk_size) for start in range(0, len(side), chunk_size)
        ] or [side]

    def normalize(side: pa.Table) -> np.ndarray:
        return np.vstack(
            [
                np.divide(*_to_scaled_matrix(chunk["embedding"], length)).astype(
                    np.float32
                )
                for chunk in split_chunks(side)
            ]
        )

    left_mask, right_mask = _prefilter_candidates(
        normalize(left), normalize(right), threshold, same=low == high
    )
    left_chunks = split_chunks(left.filter(left_mask))
    right_chunks = split_chunks(right.filter(right_mask))
    summaries = []
    for (i, left_chunk), (j, right_chunk) in product(
        enumerate(left_chunks), enumerate(right_chunks)
    ):
        if low == high and j < i:
            continue
        matches = _meets_cosine_threshold(
            left_chunk["embedding"], right_chunk["embedding"], length, threshold
        )
        matches &= ~covered_by_lower_cell(
            cell, left_chunk["visits"], right_chunk["home"].to_numpy()
        )
        summaries.append(
            summarize_tile_edges(
                left_chunk,
                right_chunk,
                np.triu(matches, 1) if (low, i) == (high, j) else matches,
            )
        )
    return pa.concat_tables(summaries)


def _prefilter_candidates(
    left: np.ndarray, right: np.ndarray, threshold: float, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the unit vectors on each side that may have a match, using float32 with a worst-case rounding margin."""
    relaxed_threshold = threshold - (left.shape[1] + 4) * np.finfo(np.float32).eps
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    for start in range(0, len(left), _ROWS_PER_PRODUCT):
        chunk = slice(start, start + _ROWS_PER_PRODUCT)
        is_candidate = left[chunk] @ right.T >= relaxed_threshold
        if same:
            np.fill_diagonal(is_candidate[:, chunk], False)
        left_mask[chunk] = is_candidate.any(axis=1)
        right_mask |= is_candidate[left_mask[chunk]].any(axis=0)
    return left_mask, left_mask if same else right_mask


def _meets_cosine_threshold(
    left: pa.ChunkedArray, right: pa.ChunkedArray, length: int, threshold: float
) -> np.ndarray:
    """Return a left-by-right mask of the pairs whose double-precision cosine similarity meets the threshold."""
    (rows, row_norms), (columns, column_norms) = _to_scaled_matrix(
        left, length
    ), _to_scaled_matrix(right, length)
    matches = np.empty((len(rows), len(columns)), bool)
    for start in range(0, len(rows), _ROWS_PER_PRODUCT):
        chunk = slice(start, start + _ROWS_PER_PRODUCT)
        matches[chunk] = (
            rows[chunk] @ columns.T / (row_norms[chunk] * column_norms.T) >= threshold
        )
    return matches
