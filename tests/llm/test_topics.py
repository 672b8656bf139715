"""Tests for topic clustering. The synthetic texts mix language-specific filler words with subject-specific terms."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ringplan.llm.topics import N_BUCKETS, fit_topics, word_counts
from ringplan.workspace import materialize
from tests.llm.corpora import make_documents, with_clashing_columns
from tests.support import assert_rows_equal, make_df, physical_plan, collect_rows


def make_word_counts_df(rows):
    df = make_df("subject string, lang string, text string", rows).coalesce(3)
    return materialize(
        df.select("subject", "lang", word_counts(col("text")).alias("word_counts")),
        "counts",
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(10)

    def make_text(subject, lang):
        filler = [
            f"{lang}word{i}"
            for i in rng.choices(range(40), [1 / n for n in range(1, 41)], k=120)
        ]
        return " ".join(filler + [f"{subject}{rng.randrange(12)}," for _ in range(60)])

    subject_lang_pairs = [
        (rng.choice(["Sport", "Court", "Cooking"]), rng.choice(["en", "de", None]))
        for _ in range(600)
    ]
    return make_word_counts_df((*pair, make_text(*pair)) for pair in subject_lang_pairs)


@pytest.fixture(scope="module")
def topics(corpus):
    return fit_topics(corpus)


def test_topics_cluster_by_subject_not_language(corpus, topics):
    assigned_df = topics.assign(corpus)
    rows = collect_rows(assigned_df)
    subject_counts = {
        topic: Counter(subject for subject, _, row_topic in rows if row_topic == topic)
        for _, _, topic in rows
    }
    assert sum(max(counts.values()) for counts in subject_counts.values()) > 0.97 * len(
        rows
    )
    largest_topic = max(subject_counts, key=lambda topic: subject_counts[topic].total())
    assert len({lang for _, lang, topic in rows if topic == largest_topic}) == 3
    assert not any(node in physical_plan(assigned_df) for node in ("Python", "Arrow"))


def test_assigns_centroid_with_highest_cosine_similarity(corpus, topics):
    _, langs, counts, actual = zip(
        *collect_rows(topics.assign(corpus.withColumn("counts", col("word_counts"))))
    )
    residuals = np.array(counts, float)
    for lang in set(langs):
        lang_mask = np.array([row_lang == lang for row_lang in langs])
        baseline = residuals[lang_mask].sum(axis=0)
        residuals[lang_mask] -= np.outer(residuals[lang_mask] @ baseline, baseline) / (
            baseline @ baseline
        )
    assert (residuals @ np.transpose(topics.centres)).argmax(axis=1).tolist() == list(
        actual
    )


def test_word_counts_handles_edge_case_texts_without_truncation():
    texts = [
        None,
        "",
        "a an the",
        "Ärger, ÄRGER! ärger",
        f"{'x ' * 500_000}last",
        "a𝒜" * 200_000,
    ]
    rows = collect_rows(
        make_documents(enumerate(texts)).select("doc_id", word_counts(col("text")))
    )
    summaries = [(len(counts), sum(counts), max(counts)) for _, counts in sorted(rows)]
    assert summaries == [
        (N_BUCKETS, n_words, n_words) for n_words in (0, 0, 0, 3, 1, 1)
    ]


def test_handles_empty_texts_unseen_languages_and_clashing_columns(topics):
    rows = [("none", "en", None), ("none", "en", None), ("none", "new", "")]
    df = with_clashing_columns(make_word_counts_df(rows)).withColumn(
        "usual", lit("mine")
    )
    assert_rows_equal(topics.assign(df).select("topic", "usual"), [(0, "mine")] * 3)


def test_empty_input_yields_one_topic():
    topics = fit_topics(make_word_counts_df([]), rounds=1)
    assert len(topics.centres) == 1
    assert_rows_equal(topics.assign(make_word_counts_df([])), [])
