"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Compute one hash per band of each text's MinHash signature, and collapse exact duplicates into one node.
2. Shuffle the band hashes. Texts that share a bucket are candidates.
3. Group buckets by their anchor (lowest node), so a text that collides with a near duplicate in every band is shuffled
   only once. Large groups are split into blocks, and each pair of blocks forms a tile that is processed independently.
4. Verify each tile's candidate pairs on their full n-gram sets. Buckets are not capped and no pair list is built.

Cost is linear rather than quadratic in the size of a large group of near duplicates. To count edges, members are
compared with the group's centroid, and those close to it form a clique that needs no pairwise verification.
Deduplication needs only the clusters, so it skips all pairs that are already connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ringplan.llm.batches import (
    list_offsets,
    list_parent_indices,
    list_positions,
    splitmix64,
    slice_batches,
    to_list_array,
    word_hashes,
)
from ringplan.llm.corpus import (
    digest,
    document_key,
    fetch_rows_by_key,
    select_keyed_texts,
    unique_column_name,
)
from ringplan.llm.link_graph import (
    TILE_LINKS_SCHEMA,
    collapse_exact_duplicates,
    connected_components,
    assign_duplicate_clusters,
    summarize_tile_edges,
)
from ringplan.workspace import materialize

# A text counts as one row of a block per this many n-grams, which bounds blocks in bytes as well as in rows.
_NGRAMS_PER_SEAT = 1024
_NGRAMS_PER_PRODUCT = 4096
# Approximate sample size for a large group's centroid: the set of n-grams found in a majority of sampled members.
_WITNESSES = 15


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a MinHash signature into `bands` of `rows` hashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band, to minimize false positives, then the fewest bands that reach `recall`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and search settings for near-duplicate detection.

    `recall` is the probability of finding a pair exactly at `threshold`; it rises steeply above that. `block_size`
    is the number of texts on each side of a tile. It bounds task memory without affecting which edges are found.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_size: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
            or min(self.ngram_words, self.block_size) < 1
        ):
            raise ValueError(f"Out of range: {self}")


def cluster_by_jaccard(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `class_id`, `n_links`, `class_size` and `kept` for each input row.

    `n_links` counts the other rows that meet the threshold, including exact duplicates. A cluster is a connected
    component of the similarity graph; `class_id` is its smallest id, and `kept` marks that document.

    Words are case-insensitive runs of letters and digits. A text shorter than an n-gram is treated as one n-gram. Texts
    without words, including null and empty ones, match only their exact duplicates. Texts are never truncated.
    Null ids sort last, and different texts with the same id are ordered by hash. Duplicate rows match each other
    and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_texts(select_keyed_texts(docs), similarity, _find_all_edges).select(
        col("key.id").alias("doc_id"),
        col("leader.id").alias("class_id"),
        "n_links",
        "class_size",
        (col("key") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_jaccard` cluster, preserving all columns regardless of their names.

    The representative is the `kept` document. If several rows share its id and text, only one is retained. `earlier`
    supplies a previous `text` for some documents, by `key`. Such a document is retained only if it is the
    representative of both texts' clusters.
    """
    key_col = unique_column_name(docs, "key")
    texts = select_keyed_texts(docs)
    clusters = _cluster_texts(
        texts if earlier is None else texts.unionByName(earlier),
        similarity,
        _find_spanning_edges,
    )
    duplicate_keys = clusters.filter("key != leader").select(col("key").alias(key_col))
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _cluster_texts(
    texts: DataFrame,
    similarity: SimilarityConfig,
    find_edges: Callable[[DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    texts = texts.withColumn("digest", digest(col("text")))
    signatures = materialize(_compute_signatures(texts, similarity), "signatures")
    nodes = collapse_exact_duplicates(signatures)
    candidates = materialize(
        fetch_rows_by_key(_find_candidates(nodes), texts, ["key", "digest"]),
        "candidate-texts",
    )
    return assign_duplicate_clusters(
        signatures, nodes, find_edges(candidates, similarity)
    )


def _find_all_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count each edge once, deriving counts within a clique from its size and verifying all other pairs."""
    members = _assign_blocks(candidates, similarity.block_size)
    clique_edges = _find_clique_edges(members, candidates, similarity)
    rooted = _with_roots(candidates, clique_edges.select("node", "root"))
    return clique_edges.unionByName(
        _verified(
            _build_cross_component_tiles(
                _explode_anchors(rooted), similarity.block_size
            ),
            similarity,
        )
    )


def _find_spanning_edges(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges that produce the same clusters as `_find_all_edges`, but not the same edge counts.

    Comparing an anchor's first block with all its blocks connects most of a large group. A remaining pair can merge
    two components only if it includes a member outside the anchor's largest component so far.
    """
    members = _assign_blocks(candidates, similarity.block_size)
    initial_tiles = _build_tiles(
        members, n_partners=when(col("block") == 0, col("n_blocks")).otherwise(1)
    )
    edges = _verified(initial_tiles.withColumn("root", col("node")), similarity)
    remaining = members.filter("block > 0")
    if remaining.isEmpty():
        return edges
    edges = materialize(edges, "first-links")
    components = connected_components(edges.select("node", "root"))
    cross_edges = _verified(
        _build_cross_component_tiles(
            _with_roots(remaining, components), similarity.block_size
        ),
        similarity,
    )
    return _with_roots(edges, components).unionByName(cross_edges)


def _with_roots(table: DataFrame, roots: DataFrame) -> DataFrame:
    """Set `root` from a node-to-root lookup table, defaulting to the node itself."""
    joined = table.join(roots.toDF("node", "found"), "node", "left")
    return joined.withColumn("root", coalesce("found", "node")).drop("found")


def _find_clique_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the edges among members of each large group that are close enough to its centroid to be pairwise similar.

    A node is evaluated only in its largest group. Sampled members (`is_witness`) are replicated to every block so that
    all blocks compute the same centroid.
    """

    def filter_near_centroid(block: pa.Table) -> pa.Table:
        is_near = _is_near_centre(
            block["text"], block["is_witness"].to_numpy(), similarity
        )
        in_own_block = block["block"].to_numpy() == block["place"].to_numpy()
        return block.filter(is_near & in_own_block).select(["anchor", "node", "copies"])

    largest_group = F.max(struct("n_members", "anchor", "n_blocks", "block")).alias(
        "group"
    )
    assignments = (
        members.filter("n_blocks > 1")
        .groupBy("node")
        .agg(largest_group)
        .select("node", "group.*")
    )
    sample_hash = pmod(xxhash64("node", "anchor"), "n_members")
    is_sampled = (col("block") == 0) & (sample_hash < _WITNESSES * col("n_blocks"))
    target_blocks = when(is_sampled, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array("block")
    )
    replicated = assignments.join(candidates, "node").select(
        "anchor",
        "block",
        "node",
        "copies",
        "text",
        is_sampled.alias("is_witness"),
        explode(target_blocks).alias("place"),
    )
    near_centroid = replicated.groupBy("anchor", "place").applyInArrow(
        filter_near_centroid, "anchor long, node long, copies long"
    )
    clique_members = materialize(near_centroid, "near-centre")
    cliques = clique_members.groupBy("anchor").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return clique_members.join(materialize(cliques, "cliques"), "anchor").selectExpr(
        "node", "size - copies AS links", "root"
    )


def _is_near_centre(
    texts: pa.ChunkedArray, is_sampled: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the texts close enough to the sample's centroid that any two of them meet the threshold.

    The intersection of two texts is at least the centroid minus the n-grams missing from each, and their union is at
    most the centroid plus the extra n-grams in each. It is therefore sufficient that each text would meet the
    threshold against another with the same missing and extra counts.
    """
    ngram_ids, text_ids = _ngram_sets(*_ngram_hashes(texts, similarity.ngram_words))
    in_centroid = 2 * np.bincount(ngram_ids, is_sampled[text_ids]) > is_sampled.sum()
    n_missing = in_centroid.sum() - np.bincount(text_ids, in_centroid[ngram_ids])
    n_extra = np.bincount(text_ids, ~in_centroid[ngram_ids])
    return in_centroid.sum() - 2 * n_missing > similarity.threshold * (
        in_centroid.sum() + 2 * n_extra
    )


def _ngram_hashes(
    texts: pa.Array | pa.ChunkedArray, ngram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram, and the number of n-grams in each text."""
    words, n_words = word_hashes(texts)
    n_grams = np.maximum(n_words - ngram_words + 1, n_words > 0)
    starts = np.repeat(list_offsets(n_words)[:-1], n_grams) + list_positions(n_grams)
    text_lengths = np.repeat(n_words, n_grams)
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(ngram_words):
        hashes = splitmix64(
            hashes + words.take(starts + offset, mode="clip") * (offset < text_lengths)
        ).view(np.int64)
    return hashes, n_grams


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace `text` with its n-gram count (`n_grams`) and band hashes (`bands`). Texts without words have no bands."""
    banding = Banding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        splitmix64(np.arange(banding.bands * banding.rows)).astype(np.uint32) | 1
    )

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2**19):
            hashes, n_grams = _ngram_hashes(batch["text"], similarity.ngram_words)
            hashes32, starts = (
                hashes.astype(np.uint32) | 1,
                list_offsets(n_grams[n_grams > 0])[:-1],
            )
            minhashes = np.stack(
                [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in multipliers
                ],
                axis=1,
            )
            salted_hashes = splitmix64(minhashes | np.arange(len(multipliers)) << 32)
            bands = salted_hashes.reshape(-1, banding.rows).sum(axis=1).view(np.int64)
            output_batch = batch.drop_columns("text").append_column(
                "n_grams", pa.array(n_grams)
            )
            yield output_batch.append_column(
                "bands", to_list_array(bands, banding.bands * (n_grams > 0))
            )

    return texts.mapInArrow(
        minhash_batches,
        f"{texts.drop('text').schema.toDDL()}, n_grams long, bands array<long>",
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with the `band` and `anchor` of each such bucket collected in `shared`.

    Aggregates are materialized before being joined back so that adaptive execution can split a skewed bucket or anchor.
    """
    entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    members = entries.join(
        materialize(buckets.filter("size > 1").drop("size"), "shared-buckets"), "bucket"
    )
    shared = members.groupBy("node").agg(
        collect_list(struct("band", "anchor")).alias("shared")
    )
    return materialize(shared.join(nodes.drop("bands"), "node"), "candidates")


def _weighted_row_count() -> Column:
    return F.sum(ceil(col("n_grams") / _NGRAMS_PER_SEAT))


def _explode_anchors(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into one row per distinct `anchor`."""
    return candidates.withColumn("anchor", explode(array_distinct("shared.anchor")))


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each anchor's candidates, adding `block`, `n_blocks` and, for multi-block groups, `n_members`."""
    members = _explode_anchors(candidates)
    n_blocks = ceil(_weighted_row_count() / block_size).alias("n_blocks")
    large_groups = (
        members.groupBy("anchor")
        .agg(n_blocks, count("*").alias("n_members"))
        .filter("n_blocks > 1")
    )
    with_sizes = members.join(
        materialize(large_groups, "crowds"), "anchor", "left"
    ).fillna({"n_blocks": 1})
    return with_sizes.withColumn("block", pmod(xxhash64("node"), "n_blocks"))


def _build_tiles(members: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each member to the tiles (`low_block`, `high_block`) pairing its block with the first `n_partners`."""
    paired = members.withColumn("other", explode(sequence(lit(0), n_partners - 1)))
    return paired.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )


def _build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair of members with the same anchor and a different `root`.

    If the largest component exceeds one block, it is assigned the last blocks. These are paired only with the blocks
    of the minor components (`stray_blocks`).
    """
    component_sizes = members.groupBy("anchor", "root").agg(
        _weighted_row_count().alias("seats")
    )
    main_size = when(F.max("seats") > block_size, F.max("seats")).otherwise(0)
    anchor_stats = component_sizes.groupBy("anchor").agg(
        count("*").alias("n_roots"),
        max_by("root", "seats").alias("main_root"),
        ceil(main_size / block_size).alias("main_blocks"),
        ceil((F.sum("seats") - main_size) / block_size).alias("stray_blocks"),
    )
    main_blocks = col("main_blocks")
    minor_blocks = col("stray_blocks")
    node_hash = xxhash64("node", "anchor")
    is_minor = (col("root") != col("main_root")) | (main_blocks == 0)
    block = when(is_minor, pmod(node_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(node_hash, main_blocks)
    )
    unresolved = members.join(
        materialize(anchor_stats.filter("n_roots > 1"), "unsettled-crowds"), "anchor"
    )
    return _build_tiles(
        unresolved.withColumn("block", block),
        minor_blocks + when(is_minor, main_blocks).otherwise(0),
    )


def _verified(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, similarity)

    tile_key = ["anchor", "low_block", "high_block"]
    rows = tiles.select(*tile_key, "block", "node", "root", "copies", "shared", "text")
    return rows.groupBy(*tile_key).applyInArrow(verify_tile, TILE_LINKS_SCHEMA)


def _verify_candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Summarize the edges for the candidate pairs that this tile owns and that meet the threshold."""
    blocks = tile["block"].to_numpy()
    roots = tile["root"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    pair_mask = _owned_pair_mask(tile, left, right) & (
        roots[left, None] != roots[right]
    )
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    pair_mask = pair_mask[row_mask][:, col_mask]
    if pair_mask.size:
        active_rows = np.union1d(left, right)
        ngrams = _ngram_hashes(tile["text"].take(active_rows), similarity.ngram_words)
        pair_mask &= (
            _pairwise_jaccard(
                *ngrams, active_rows.searchsorted(left), active_rows.searchsorted(right)
            )
            >= similarity.threshold
        )
    nodes = tile.select(["node", "copies"])
    return summarize_tile_edges(nodes.take(left), nodes.take(right), pair_mask)


def _owned_pair_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Mark, once each, the row pairs that share a bucket under this tile's anchor and none under a lower anchor."""
    shared = tile["shared"].combine_chunks()
    tile_anchor = tile["anchor"][0].as_py()
    bands, anchors = (field.to_numpy() for field in shared.flatten().flatten())
    # Use a unique negative sentinel per row for the bands in which it shares no bucket.
    by_band = np.tile(-1 - np.arange(len(tile)), (bands.max() + 1, 1))
    by_band[bands, list_parent_indices(shared.value_lengths().to_numpy())] = anchors
    pair_mask = (by_band[:, left] == tile_anchor).T.astype(np.float32) @ (
        by_band[:, right] == tile_anchor
    ) > 0
    for band in by_band[np.unique(bands[anchors < tile_anchor])]:
        pair_mask &= (band[left, None] != band[right]) | (band[right] >= tile_anchor)
    return np.triu(pair_mask, 1) if np.array_equal(left, right) else pair_mask


def _ngram_sets(
    hashes: np.ndarray, n_grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram id, text id) pairs as two parallel arrays, sorted by n-gram and then by text."""
    entries = np.sort(
        np.unique(hashes, return_inverse=True)[1] * len(n_grams)
        + list_parent_indices(n_grams)
    )
    return np.divmod(entries[np.diff(entries, prepend=-1) > 0], len(n_grams))


def _pairwise_jaccard(
    hashes: np.ndarray, n_grams: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each left-right pair by multiplying text-by-n-gram indicator matrices."""
    ngram_ids, text_ids = _ngram_sets(hashes, n_grams)
    set_sizes = np.bincount(text_ids)
    doc_freqs = np.bincount(ngram_ids)
    text_ids = text_ids[doc_freqs[ngram_ids] > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = list_offsets(doc_freqs)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _NGRAMS_PER_PRODUCT):
        chunk_freqs = doc_freqs[start : start + _NGRAMS_PER_PRODUCT]
        indicators = np.zeros((len(n_grams), len(chunk_freqs)), np.float32)
        indicators[
            text_ids[offsets[start] : offsets[start + len(chunk_freqs)]],
            list_parent_indices(chunk_freqs),
        ] = 1
        intersection_sizes += indicators[left] @ indicators[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
