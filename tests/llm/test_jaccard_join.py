import random
import re

import pytest

from ringplan.llm import jaccard_join
from ringplan.llm.jaccard_join import (
    Banding,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from ringplan.llm.queries import ngram_jaccard_join
from tests.llm.corpora import (
    brute_force_components,
    collect_by_id,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, data_dir, collect_rows, run_sql


def expected_components(
    texts: dict, ngram_size: int = 5, threshold: float = 0.8
) -> dict:
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return (
            {
                tuple(tokens[i : i + ngram_size])
                for i in range(max(len(tokens) - ngram_size + 1, 1))
            }
            if tokens
            else {text or ""}
        )

    def is_similar(a, b):
        return (
            min(len(a), len(b)) >= 0.99 * threshold * max(len(a), len(b))
            and len(a & b) / len(a | b) >= threshold
        )

    return brute_force_components(
        {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}, is_similar
    )


def collect_components(df) -> dict:
    rows = collect_by_id(df)
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows.items()
    )
    return {doc_id: (row["n_links"], row["class_id"]) for doc_id, row in rows.items()}


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(5)

    def replace_words(original, n_edits):
        positions = set(rng.sample(range(len(original)), n_edits))
        return [
            f"x{rng.random()}"[3:] if i in positions else word
            for i, word in enumerate(original)
        ]

    cluster_base = words(rng, 120)
    shared_prefix = words(rng, 60)
    boundary_words = words(rng, 13)
    chain = [words(rng, 150)]
    for _ in range(8):
        chain.append(replace_words(chain[-1], 2))
    word_lists = (
        [replace_words(cluster_base, rng.randrange(4)) for _ in range(70)]
        + chain
        + [words(rng, 40) for _ in range(30)]
    )
    word_lists += [shared_prefix + words(rng, rng.randrange(1, 40)) for _ in range(30)]
    # Boundary cases: a Jaccard similarity of 4/5 is exactly at the threshold, and 7/9 is just below it.
    word_lists += [
        boundary_words[:8],
        boundary_words[:9],
        boundary_words[::-1],
        boundary_words[::-1][:11],
        ["echo"] * 6,
        ["echo"] * 600,
    ]
    texts = [*map(" ".join, word_lists), None, "", "?!", "?!", "..."]
    texts += ["Two words", "two, WORDS!", "two words more", "Ärger", "ärger"]
    return dict(zip(rng.sample(range(-50, 10**6), len(texts)), texts))


@pytest.mark.parametrize("block_size", [1024, 7])
def test_link_counts_and_clusters_match_brute_force(corpus, block_size):
    clusters_df = cluster_by_jaccard(
        make_documents(corpus.items()), SimilarityConfig(block_size=block_size)
    )
    assert collect_components(clusters_df) == expected_components(corpus)


def test_supports_custom_ngram_size_and_threshold(corpus):
    clusters_df = cluster_by_jaccard(
        make_documents(corpus.items()),
        SimilarityConfig(ngram_words=2, threshold=0.6, recall=0.999999),
    )
    assert collect_components(clusters_df) == expected_components(corpus, 2, 0.6)


def test_sample_corpus_matches_brute_force(spark):
    texts = dict(
        collect_rows(run_sql(data_dir("sf0.01"), "SELECT doc_id, text FROM documents"))
    )
    assert collect_components(
        ngram_jaccard_join(spark, data_dir("sf0.01"))
    ) == expected_components(texts)


def test_selects_strictest_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(192 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_compares_long_texts_without_truncation():
    rng = random.Random(6)
    head = words(rng, 60_000)
    tail = words(rng, 60_000)
    word_lists = [head + tail, ["new"] + head + tail[:-100], head + words(rng, 60_000)]
    clusters_df = cluster_by_jaccard(
        make_documents(enumerate(map(" ".join, word_lists))),
        SimilarityConfig(block_size=100),
    )
    assert collect_components(clusters_df) == {0: (1, 0), 1: (1, 0), 2: (0, 2)}


EDGE_CASE_ROWS = [
    (None, "a b"),
    (4, "a b"),
    (4, "a b"),
    (4, "c d"),
    (None, "e f"),
    (9, None),
    (8, ""),
    (7, "g"),
    (7, "g"),
]


def test_clustering_preserves_rows_with_null_and_duplicate_ids():
    pairs = [
        (9, 8, 1, 2, False),
        (8, 8, 1, 2, True),
        (7, 7, 1, 2, True),
        (7, 7, 1, 2, True),
    ]
    triple = [(None, 4, 2, 3, False), (4, 4, 2, 3, True), (4, 4, 2, 3, True)]
    singletons = [(4, 4, 0, 1, True), (None, None, 0, 1, True)]
    assert_rows_equal(
        cluster_by_jaccard(with_clashing_columns(make_documents(EDGE_CASE_ROWS))),
        pairs + triple + singletons,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns():
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents(EDGE_CASE_ROWS))
    )
    expected_df = with_clashing_columns(
        make_documents([(4, "a b"), (4, "c d"), (None, "e f"), (8, ""), (7, "g")])
    )
    assert deduplicated_df.columns == expected_df.columns
    assert_rows_equal(deduplicated_df, collect_rows(expected_df))


def test_handles_empty_input():
    assert_rows_equal(cluster_by_jaccard(make_documents([])), [])


def make_variants(
    rng: random.Random, original: list[str], count: int, n_edits: int
) -> list[str]:
    edit_positions = (rng.sample(range(len(original)), n_edits) for _ in range(count))
    return [
        " ".join(
            words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(original)
        )
        for positions in edit_positions
    ]


def test_deduplication_finds_links_missed_by_first_block_of_large_bucket():
    rng = random.Random(4)
    original = words(rng, 200)
    # Outliers share LSH buckets with the main cluster but are too dissimilar to link. Each has one near-duplicate.
    outliers = make_variants(rng, original, 15, n_edits=6)
    texts = dict(
        enumerate(
            [
                *make_variants(rng, original, 40, n_edits=1),
                *outliers,
                *(f"{x} end" for x in outliers),
            ]
        )
    )
    component_ids = {
        component_id for _, component_id in expected_components(texts).values()
    }
    deduplicated_df = drop_near_duplicates(
        make_documents(texts.items()), SimilarityConfig(block_size=12)
    )
    assert (
        len(component_ids) > 10
        and collect_by_id(deduplicated_df).keys() == component_ids
    )


@pytest.fixture
def shipped(monkeypatch) -> list:
    """Record the (anchor, node) of every document shuffled to a tile for verification."""
    rows = []
    original_verified = jaccard_join._verified

    def record_and_verify(tiles, similarity):
        rows.extend(tiles.select("anchor", "node").collect())
        return original_verified(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_verified", record_and_verify)
    return rows


def test_deduplication_shuffles_each_near_duplicate_about_twice_per_anchor(shipped):
    rng = random.Random(5)
    near_duplicates_df = make_documents(
        enumerate(make_variants(rng, words(rng, 400), 600, n_edits=1))
    )
    assert list(
        collect_by_id(
            drop_near_duplicates(near_duplicates_df, SimilarityConfig(block_size=30))
        )
    ) == [0]
    assert len(shipped) < 3 * len(set(shipped))


def test_link_counting_is_exact_and_shuffles_clique_only_for_outlier_comparisons(
    shipped,
):
    rng = random.Random(6)
    original = words(rng, 200)
    clique = make_variants(rng, original, 400, n_edits=1)
    # Outliers are too far from the centre to join the clique. Some link to all of its members, others to a subset.
    outliers = [
        *make_variants(rng, original, 4, n_edits=3),
        *make_variants(rng, original, 6, n_edits=4),
    ]
    texts = dict(enumerate([*clique, *clique[:50], *outliers]))
    expected = expected_components(texts)
    assert len({n_links for n_links, _ in expected.values()}) > 5
    assert (
        collect_components(
            cluster_by_jaccard(
                make_documents(texts.items()), SimilarityConfig(block_size=30)
            )
        )
        == expected
    )
    assert len(shipped) < 1.5 * len(set(shipped))
