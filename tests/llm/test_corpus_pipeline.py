"""Corpus pipeline tests on synthetic text: numbered filler words, with `rude<n>` as a placeholder for toxic content."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from ringplan.llm.queries import ngram_jaccard_join
from ringplan.sources.tables import read_table
from ringplan.workspace import materialize
from tests.llm.corpora import collect_by_id, with_clashing_columns, words
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    data_dir,
    make_df,
    collect_rows,
    list_scratch_tables,
    stop,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_RNG = random.Random(11)
PASSAGE = "first line\nsecond line\nthird line"
SHORT = " ".join(words(_RNG, 100))
ARTICLE = "\n".join(" ".join(words(_RNG, 20)) for _ in range(9))
TEXTS = [
    (doc_id, " ".join(words(_RNG, 30)) + " rude1 rude2" * (doc_id % 5 == 0))
    for doc_id in range(1, 301)
]
TEXTS += [
    (401, f"{PASSAGE}\none"),
    (402, f"two\n{PASSAGE}"),
    (403, PASSAGE),
    (404, SHORT),
    (405, f"{SHORT} more"),
]
TEXTS += [
    (406, None),
    (407, ""),
    (None, "no id"),
    (408, "twice"),
    (408, "twice"),
    (409, " ".join(words(_RNG, 20_000))),
]
TEXTS += [(410, f"{ARTICLE}\nthe end"), (411, f"{ARTICLE}\nanother end")]
ROWS = [
    (
        n,
        text,
        _RNG.choice(["en", "de", None]),
        _RNG.choice(["a", "a", "b", None]),
        len(text or ""),
    )
    for n, text in TEXTS
]


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    with_clashing_columns(make_df(SCHEMA, ROWS)).coalesce(2).write.parquet(
        str(folder / "documents.parquet")
    )
    labels_df = make_df(
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1, 201)],
    )
    labels_df.coalesce(1).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_runs_once_on_previous_output_across_restart(
    spark, warehouse, tmp_path, monkeypatch
):
    stage_inputs = []
    scratch_before = list_scratch_tables()

    def spy_on(stage):
        def run(spark, docs_df, sf_dir):
            assert docs_df.dtypes == with_clashing_columns(make_df(SCHEMA, [])).dtypes
            stage_inputs.append(collect_rows(docs_df))
            return stage(spark, docs_df, sf_dir)

        return run

    stages = {name: spy_on(stage) for name, stage in corpus_pipeline.STAGES}
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list((stages | {"mixing": stop}).items())
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, warehouse, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    decoded_hashes = collect_rows(
        corpus_pipeline.run(spark, warehouse, str(tmp_path)).select(
            "doc_id", "decoded_sha256"
        )
    )
    assert list_scratch_tables() == scratch_before
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "mixing",
        "near_duplicates",
    ]

    _, non_toxic, line_deduped, doc_deduped, mixed = stage_inputs
    assert {row[5:] for row in mixed} == {("mine",) * len(mixed[0][5:])}
    assert sorted(repr(row[:5]) for row in non_toxic) == sorted(
        repr(row) for row in ROWS if "rude" not in (row[1] or "")
    )
    modified = {(row[0], row[1], row[4]) for row in set(line_deduped) - set(non_toxic)}
    assert modified == {(402, "two", 3), (411, "another end", 11)}
    assert {row[0] for row in set(non_toxic) - set(line_deduped)} == {
        402,
        403,
        411,
    } and len(line_deduped) == len(non_toxic) - 1
    assert sorted(
        row[0] for row in (Counter(line_deduped) - Counter(doc_deduped)).elements()
    ) == [405, 407, 408, 411]
    assert set(mixed) < set(doc_deduped) and len(mixed) > 50
    assert dict(decoded_hashes) == {
        row[0]: sha256((row[1] or "").encode()).hexdigest() for row in mixed
    }


def test_keeps_at_most_one_document_per_cluster_in_sample_corpus(spark):
    sample_dir = data_dir("sf0.1")
    line_deduped_df = corpus_pipeline.deduplicate_lines(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    doc_deduped_df = corpus_pipeline.deduplicate_documents(
        spark, materialize(line_deduped_df, "shortened"), sample_dir
    )
    clusters = collect_by_id(ngram_jaccard_join(spark, sample_dir))
    docs_per_cluster = Counter(
        clusters[doc_id]["class_id"]
        for (doc_id,) in collect_rows(doc_deduped_df.select("doc_id"))
    )
    assert max(docs_per_cluster.values()) == 1
    assert len(docs_per_cluster) > 0.99 * len(
        {row["class_id"] for row in clusters.values()}
    )


def test_mixing_downsamples_large_source_to_target_share(spark, warehouse):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"),
        expr("concat('word', id % 101, ' word', id % 103)").alias("text"),
        lit("en").alias("lang"),
        expr("if(id % 5 = 0, 'small', 'large')").alias("source"),
    )
    source_counts = dict(
        collect_rows(
            corpus_pipeline.mix_sources(spark, docs_df, warehouse)
            .groupBy("source")
            .count()
        )
    )
    assert source_counts == pytest.approx(
        {"small": 10_000 / 3, "large": 20_000 / 3}, rel=0.03
    )


def test_tokenize_handles_null_empty_long_and_duplicate_texts(spark, warehouse):
    tokens_df = corpus_pipeline.tokenize(
        spark, read_table(spark, warehouse, "documents"), warehouse
    )
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest(), bool(text))
        for doc_id, text in TEXTS
    ]
    assert_rows_equal(
        tokens_df.selectExpr("doc_id", "decoded_sha256", "n_tokens > 0"), expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, warehouse, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, make_df(SCHEMA, []), warehouse
    ).isEmpty()
