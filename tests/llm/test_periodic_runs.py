"""Tests for periodic run detection. The repetitive texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from ringplan.llm import ntt
from ringplan.llm.periodic_runs import find_periodic_runs, compute_runs
from ringplan.sources.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, data_dir, physical_plan


def brute_force_runs(tokens: list, min_length: int = 12) -> tuple[list[tuple], str]:
    """Try every period and return the runs as (start, length, period), along with the collapsed text."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(tokens) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            spans[:, 1] - spans[:, 0] >= max(min_length, 2 * period)
        ].tolist():
            min_periods.setdefault((start, end - start), period)
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        str(token) for pos, token in enumerate(tokens) if pos not in removed_positions
    )


def assert_same_runs(texts: list[list[int]], min_length: int = 12) -> None:
    lengths = np.array([len(text) for text in texts], int)
    actual = compute_runs(np.array(sum(texts, []), np.int32), lengths, min_length)
    expected = [
        [offset + start, offset + start + length, period]
        for text, offset in zip(texts, (np.cumsum(lengths) - lengths).tolist())
        for start, length, period in brute_force_runs(text, min_length)[0]
    ]
    assert actual.T.tolist() == expected


def collect_periodic_runs(df) -> dict[int, tuple]:
    return {
        doc_id: ([tuple(run.values()) for run in row["runs"]], row["collapsed_text"])
        for doc_id, row in collect_by_id(find_periodic_runs(df)).items()
    }


@pytest.mark.parametrize("prime", ntt.PRIMES)
@pytest.mark.parametrize("size", [4, 32, 64, 2048])
def test_ntt_sums_squared_differences_exactly(prime, size):
    rng = np.random.default_rng(size)
    blocks, windows = (
        rng.integers(0, 2**31, (length, 2)) for length in (size // 4, size)
    )
    blocks[:, 1], windows[:, 1] = prime // 2, prime // 2 + 1
    differences = (sliding_window_view(windows, len(blocks), axis=0) - blocks.T) % prime
    actual = ntt.NumberTheoreticTransform(size, prime).squared_differences(
        blocks, windows
    )
    assert (actual % prime == (differences**2 % prime).sum(axis=2) % prime).all()


def test_nonzero_sum_divisible_by_ntt_prime_is_not_a_match():
    windows = np.array([[ntt.PRIMES[0]], [0], [ntt.PRIMES[1]], [1]])
    assert ntt.BlockMatcher().occurrences(
        np.array([[0]]), windows, 4
    ).ravel().tolist() == [False, True, False, False]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=8),
    lambda children: st.tuples(children, st.integers(1, 7), children).map(
        lambda parts: parts[0] * parts[1] + parts[2]
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(NESTED_REPEATS, max_size=4), st.sampled_from([0, 5, 12, 40]))
def test_nested_runs_match_brute_force(texts, min_length):
    assert_same_runs(texts, min_length)


@pytest.mark.parametrize("max_size", [ntt.MAX_SIZE, 16])
def test_highly_repetitive_sequences_match_brute_force(monkeypatch, max_size):
    monkeypatch.setattr(ntt, "MAX_SIZE", max_size)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [i.bit_count() % 2 for i in range(1024)]
    growing_runs = [token for length in range(45) for token in [0] * length + [1]]
    assert_same_runs(
        [
            fibonacci,
            thue_morse,
            growing_runs,
            ([0] * 150 + [1]) * 4,
            ([0, 1, 2] * 40 + [0]) * 3,
            [7] * 11,
            [7],
        ]
    )


def test_handles_long_texts_with_long_and_short_periods():
    passage = words(random.Random(1), 70_000, vocabulary=10**9)
    texts = [
        (1, " ".join(["first", *passage * 2, "last"])),
        (2, "a " * 100_000 + "b " + "a " * 100_000),
    ]
    assert collect_periodic_runs(make_documents(texts)) == {
        1: ([(1, 140_000, 70_000)], " ".join(["first", *passage, "last"])),
        2: ([(0, 100_000, 1), (100_001, 100_000, 1)], "a b a"),
    }


def test_handles_edge_case_texts_duplicate_rows_clashing_columns_and_empty_input():
    texts = [
        None,
        "",
        " \t\n",
        "x\vy\fx\r\ny " * 3,
        "x\u00a0" * 12,
        "x X " * 5 + "x x",
        "\x1c " * 12,
    ]
    assert collect_periodic_runs(make_documents(enumerate(texts))) == {
        **dict.fromkeys(range(3), ([], "")),
        3: ([(0, 12, 2)], "x y"),
        4: ([], texts[4]),
        5: ([], texts[5]),
        6: ([(0, 12, 1)], "\x1c"),
    }
    result_df = find_periodic_runs(
        with_clashing_columns(make_documents([(None, "a a b")] * 2)), min_length=2
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "collapsed_text", "start"),
        [(None, 3, "a b", "mine")] * 2,
    )
    assert "Exchange" not in physical_plan(result_df)
    assert collect_periodic_runs(make_documents([])) == {} and collect_periodic_runs(
        make_documents([(1, None)])
    ) == {1: ([], "")}


def test_sample_corpus_runs_match_brute_force(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    tokenize = re.compile(r"[^ \t-\r]+").findall
    assert collect_periodic_runs(docs) == {
        doc_id: brute_force_runs(tokenize(row["text"] or ""))
        for doc_id, row in collect_by_id(docs).items()
    }
