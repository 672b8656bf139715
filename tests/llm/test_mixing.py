import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ringplan.llm import mixing
from ringplan.llm.mixing import Margin, count_tokens, sample_mixture, rake
from ringplan.llm.queries import MIXTURE, MIXTURE_FRACTION, raked_mixture
from tests.llm.corpora import (
    make_documents,
    hash_to_unit_interval,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    physical_plan,
    collect_rows,
    list_scratch_tables,
    settings,
)

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def compute_shares(df, column: str, weight_expr: str) -> dict:
    totals = dict(
        collect_rows(df.groupBy(column).agg(F.sum(col("n_tokens") * expr(weight_expr))))
    )
    return {level: total / sum(totals.values()) for level, total in totals.items()}


def test_sampling_rates_match_dense_raking_reference():
    tokens = np.random.default_rng(10).integers(500, 2000, size=(3, 2, 2))
    targets = [np.array([0.5, 0.3, 0.2]), np.array([0.3, 0.7]), np.array([0.6, 0.4])]
    fitted = tokens.astype(float)
    for _ in range(100):
        for axis, target in enumerate(targets):
            view = np.moveaxis(fitted, axis, -1)
            view *= 0.1 * tokens.sum() * target / view.sum(axis=(0, 1))
    df = make_df(
        "a int, b int, c int, n_tokens long",
        [(*cell, int(count)) for cell, count in np.ndenumerate(tokens)],
    )
    margins = [
        Margin(column, dict(enumerate(target * 7)))
        for column, target in zip("abc", targets)
    ]
    rates = {
        row[:3]: row[4] for row in collect_rows(rake(df, margins, 0.1, tolerance=1e-6))
    }
    assert rates == pytest.approx(dict(np.ndenumerate(fitted / tokens)), rel=1e-5)


def test_sample_matches_correlated_margins_with_exhausted_cell(spark):
    source = when(col("id") % 3 == 0, "rare").otherwise("hot")
    lang = when(col("id") % 10 < when(source == "rare", 2).otherwise(4), "de")
    df = spark.range(60_000).select(
        col("id").alias("doc_id"), source.alias("source"), lang.alias("lang")
    )
    df = df.withColumn("n_tokens", 1 + col("doc_id") % 7)
    margins = [
        Margin("source", {"rare": 1, "hot": 1, "absent": 5}),
        Margin("lang", exponent=0),
    ]
    mixture_df = sample_mixture(df, margins, 0.4)
    assert compute_shares(mixture_df, "source", "probability") == pytest.approx(
        {"rare": 0.5, "hot": 0.5}, abs=1e-3
    )
    assert compute_shares(mixture_df, "lang", "int(sampled)") == pytest.approx(
        {"de": 0.5, None: 0.5}, abs=0.01
    )
    assert compute_shares(mixture_df, "sampled", "1")[True] == pytest.approx(
        0.4, abs=0.01
    )
    assert mixture_df.agg(F.max("probability")).first()[
        0
    ] == 1 and "Python" not in physical_plan(mixture_df)


def test_fully_samples_undersized_level_and_excludes_unlisted_level():
    df = make_df(
        SCHEMA,
        [(1, "small", "en", 10), (2, "large", "en", 890), (3, "unlisted", "en", 100)],
    )
    mixture_df = sample_mixture(
        df, [Margin("source", {"small": 1, "large": 1})], 0.5, report=True
    )
    assert_rows_equal(
        mixture_df.select("doc_id", "probability", "source_target", "source_reached"),
        [(1, 1.0, 0.5, 10 / 500), (2, 250 / 890, 0.5, 0.5), (3, 0.0, 0.0, 0.0)],
    )


def test_samples_rows_with_hash_below_probability():
    df = make_df(
        SCHEMA, [(doc_id, "b" if doc_id % 4 else "a", "en", 1) for doc_id in range(400)]
    )
    mixture_df = sample_mixture(df, [Margin("source", exponent=0)], 0.3, seed=7)
    hashes = {
        n: hash_to_unit_interval((7).to_bytes(4, "little"), n.to_bytes(8, "little"))
        for n in range(400)
    }
    assert_rows_equal(
        mixture_df.select("doc_id", "sampled"),
        [(n, hashes[n] < (0.2 if n % 4 else 0.6)) for n in hashes],
    )


def test_rake_leaves_one_scratch_table_and_raises_if_not_converged():
    df = make_df(
        SCHEMA,
        [
            (1, "a", "en", 900),
            (2, "a", "de", 100),
            (3, "b", "en", 300),
            (4, "b", "de", 300),
        ],
    )
    margins = [Margin("source", exponent=0), Margin("lang", exponent=0)]
    tables_before = list_scratch_tables()
    rake(df, margins, 0.1, tolerance=0.01)
    assert len(list_scratch_tables() - tables_before) == 1
    with pytest.raises(RuntimeError, match="not settled"):
        rake(df, margins, 0.1, max_sweeps=1)


def test_edge_case_sampling_is_independent_of_partitioning_and_join_strategy(
    monkeypatch,
):
    rows = [
        (None, None, None, 5),
        (1, "a", "en", None),
        (2, "b", None, -3),
        (3, "c", "en", 10**12),
    ]
    df = with_clashing_columns(
        make_df(SCHEMA, rows + [(doc_id, "c", "de", 4) for doc_id in range(10, 40)] * 2)
    )
    margins = [Margin("source"), Margin("lang"), Margin("a.b")]
    mixture_df = sample_mixture(df, margins, 0.5)
    assert_rows_equal(
        mixture_df.drop("probability", "sampled"),
        collect_rows(df.drop("probability", "sampled")),
    )
    assert_rows_equal(mixture_df.select("probability"), [(0.5,)] * 64)
    assert mixture_df.select("doc_id", "sampled").distinct().count() == 34
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 2)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            sample_mixture(df.repartition(5), margins, 0.5), collect_rows(mixture_df)
        )


def test_handles_empty_input_and_rejects_invalid_arguments():
    assert_rows_equal(sample_mixture(make_df(SCHEMA, []), [Margin("source")], 0.5), [])
    with pytest.raises(ValueError, match="fraction"):
        sample_mixture(make_df(SCHEMA, []), [Margin("source")], 0)
    with pytest.raises(ValueError, match="negative"):
        Margin("source", {"a": -1})


def test_count_tokens_handles_edge_case_texts():
    df = make_documents(enumerate([None, "", " a\tcat\n dog ", f"{'x ' * 500_000}dog"]))
    assert_rows_equal(
        df.select(count_tokens(col("text"))), [(0,), (0,), (3,), (500_001,)]
    )


def test_query_matches_all_three_target_margins(spark):
    mixture_df = raked_mixture(spark, data_dir("sf0.01"))
    for margin in MIXTURE:
        smoothed = {
            level: share**margin.exponent
            for level, share in compute_shares(mixture_df, margin.column, "1").items()
        }
        targets = {
            level: weight / sum(smoothed.values()) for level, weight in smoothed.items()
        }
        actual_shares = compute_shares(mixture_df, margin.column, "probability")
        assert len(targets) > 3 and actual_shares == pytest.approx(targets, rel=2e-3)
        for suffix, expected in (("target", targets), ("reached", actual_shares)):
            assert dict(
                collect_rows(
                    mixture_df.select(margin.column, f"{margin.column}_{suffix}")
                )
            ) == pytest.approx(expected)
    assert max(compute_shares(mixture_df, "topic", "1").values()) < 0.3
    expected = mixture_df.agg(
        F.sum(col("n_tokens") * col("probability")) / F.sum("n_tokens")
    ).first()[0]
    assert expected == pytest.approx(MIXTURE_FRACTION, rel=1e-3)
