import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ringplan.llm import link_graph
from ringplan.llm.batches import slice_batches, word_hashes
from ringplan.llm.link_graph import connected_components, summarize_tile_edges
from tests.llm.corpora import brute_force_components
from tests.support import assert_rows_equal, make_df


def test_connected_components_converge_quickly_on_chains_stars_and_random_graph(
    monkeypatch,
):
    rng = random.Random(1)
    shuffled = rng.sample(range(200, 300), 100)
    edges = [(node, node + 1) for node in range(127)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(399, leaf) for leaf in range(300, 399)] + [(7, 7), (1, 0)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    materialized_names = []
    materialize = link_graph.materialize
    monkeypatch.setattr(
        link_graph,
        "materialize",
        lambda df, name: materialized_names.append(name) or materialize(df, name),
    )

    undirected_edges = {*edges, *((b, a) for a, b in edges)}
    expected = brute_force_components(
        {node: node for node in range(600)}, lambda a, b: (a, b) in undirected_edges
    )
    components_df = connected_components(make_df("a long, b long", edges))
    assert_rows_equal(
        components_df,
        [(node, root) for node, (_, root) in expected.items() if node != root],
    )
    assert materialized_names.count("parents") <= 12


def test_fully_connected_tile_summary_is_linear_in_node_count():
    block = pa.table({"node": np.arange(500) + 10, "copies": np.full(500, 2)})
    summary = summarize_tile_edges(block, block, np.triu(np.ones((500, 500), bool), 1))
    assert len(summary) < 1000 and set(summary["root"].to_pylist()) == {10}
    assert set(
        summary.group_by("node").aggregate([("links", "sum")])["links_sum"].to_pylist()
    ) == {998}


@settings(deadline=None)
@given(st.lists(st.text("aAbé É,.\n—’7漢😀\0", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_normalized_words_are_equal(texts):
    expected = [
        "".join(c if c.isalnum() else " " for c in text.lower()).split()
        for text in texts
    ]
    hashes, counts = word_hashes(pa.array(texts, pa.string()))
    all_words = [word for words in expected for word in words]
    assert counts.tolist() == [len(words) for words in expected]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_slice_batches_preserves_all_rows():
    texts = ["a" * 30, None, "", "b" * 500, "c", "d" * 60]
    batches = [
        pa.record_batch({"text": texts}),
        pa.record_batch({"text": pa.array([], pa.string())}),
    ]
    slices = [batch["text"].to_pylist() for batch in slice_batches(batches, "text", 50)]
    assert len(slices) == 3 and sum(slices, []) == texts
