"""Build duplicate clusters from a similarity graph without materializing the full edge list.

A similarity join collapses exact duplicates into nodes, then compares nodes in tiles of bounded size so that each pair
is compared in exactly one tile. A tile emits one row per linked node, regardless of how many edges it contains. Summing
those rows gives exact edge counts, and their connected components are the clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from ringplan.workspace import materialize, release

TILE_LINKS_SCHEMA = "node long, links long, root long"


def collapse_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return one row per `digest`, with a `node` id, the minimum `key`, the number of `copies` and the other columns.

    The other columns must be functionally dependent on the digest. Duplicates are partially aggregated before the
    shuffle, so very large groups are cheap.
    """
    passthrough = (
        first(name).alias(name)
        for name in rows.columns
        if name not in ("key", "digest")
    )
    nodes = rows.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("copies"), *passthrough
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()), "nodes")


def summarize_tile_edges(
    left: pa.Table, right: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Reduce a tile's adjacency matrix to each node's linked row count and the minimum node id reachable in the tile.

    Both sides have the columns `node` and `copies`. A node may appear on both sides, but each edge is marked only once.
    """
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    nodes = np.concatenate(
        [left["node"].to_numpy()[row_mask], right["node"].to_numpy()[column_mask]]
    )
    left_degrees = np.einsum(
        "ij,j->i", adjacency, right["copies"].to_numpy()[column_mask]
    )
    right_degrees = np.einsum("ij,i->j", adjacency, left["copies"].to_numpy()[row_mask])
    labels = _label_bipartite_components(adjacency)
    roots = np.full(len(adjacency), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, nodes)
    return pa.table(
        {
            "node": nodes,
            "links": np.concatenate([left_degrees, right_degrees]),
            "root": roots[labels],
        }
    )


def _label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Return a component label for each row and then each column of the matrix, using breadth-first search."""
    row_labels, column_labels = (np.full(size, -1) for size in adjacency.shape)
    for seed in range(len(adjacency)):
        rows = [seed] if row_labels[seed] < 0 else []
        while len(rows):
            row_labels[rows] = seed
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_labels < 0))
            column_labels[columns] = seed
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_labels < 0))
    return np.concatenate([row_labels, column_labels])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component`, the minimum reachable node id.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent, and every other edge to the parents of its endpoints, until only star graphs remain (based on Liu
    and Tarjan, 2019). The edge count never grows, and path lengths halve in each iteration. Both sides of every join
    are materialized, so adaptive execution can split the skewed partition of a high-degree node.
    """
    edges = _orient_edges(edges, *map(col, edges.columns))
    while True:
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
        has_children = bool_or(isnull("lower"))
        needs_update = (has_children | (F.min("lower") != F.max("lower"))).alias(
            "unsettled"
        )
        neighbourhoods = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), needs_update
        )
        node_states = materialize(neighbourhoods.filter(isnotnull("parent")), "parents")
        parents = node_states.drop("unsettled")
        if node_states.filter("unsettled").isEmpty():
            release(edges)
            return parents.toDF("node", "component")
        joined = edges.join(parents.toDF("high", "parent"), "high").join(
            parents.toDF("low", "next"), "low", "left"
        )
        new_src = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        next_edges = materialize(
            _orient_edges(joined, new_src, coalesce("next", "low")), "edges"
        )
        release(edges, node_states)
        edges = next_edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).filter("high != low")


def assign_duplicate_clusters(
    rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each row's `key` and `n_links`, with the `leader` (minimum key) and `class_size` of its cluster.

    `nodes` comes from `collapse_exact_duplicates` and `links` from `summarize_tile_edges`. A row whose `digest` has no
    node forms a singleton cluster.
    """
    links = materialize(links, "links")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_nodes = materialize(
        nodes.join(degrees, "node", "left")
        .filter(n_links > 0)
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            "digest",
            "key",
            "copies",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("component"),
        ),
        "related",
    )
    clusters = linked_nodes.groupBy("component").agg(
        F.min("key").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = linked_nodes.drop("key").join(
        materialize(clusters, "classes"), "component"
    )
    return (
        rows.select("key", "digest")
        .join(clusters_by_digest, "digest", "left")
        .select(
            "key",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("leader", "key").alias("leader"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )
    )
