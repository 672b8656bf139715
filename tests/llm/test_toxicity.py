"""Tests for toxicity scoring. The synthetic texts use numbered filler words, with `rude<n>` in place of abusive terms."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ringplan.llm import ordinal, word_lasso
from ringplan.llm.ordinal import CumulativeLink, Indicators
from ringplan.llm.queries import toxicity_severity
from ringplan.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ringplan.sources.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, data_dir, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, severity int"


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(7)
    grades = rng.choices(range(4), [6, 1, 1, 1], k=1500)
    toxic_words = [
        [f"Rude{i}!" for i in rng.sample(range(12), 2 * grade)] for grade in grades
    ]
    return [
        (n, " ".join(words(rng, rng.randrange(200), 800) + toxic_words[n]), grades[n])
        for n in range(len(grades))
    ]


@pytest.fixture(scope="module")
def docs(examples):
    return make_documents(example[:2] for example in examples)


@pytest.fixture(scope="module")
def model(examples, docs):
    return fit_toxicity(
        docs,
        make_df(LABELS_SCHEMA, [example[::2] for example in examples[:1000]]),
        "severity",
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(7)
    indicators = rng.random((30_000, 4)) < 0.4
    weights = np.array([2, -1, 0.5, 0])
    thresholds = np.array([-0.5, 1, 2.5])
    grades = np.searchsorted(
        thresholds, indicators @ weights + rng.logistic(size=len(indicators))
    )
    features = Indicators(*indicators.nonzero(), indicators.shape)
    link = CumulativeLink.fit(features, np.array([0, 1, 2, 5])[grades], penalty=0.01)
    assert link.weights == pytest.approx(
        weights, abs=0.06
    ) and link.thresholds == pytest.approx(thresholds, abs=0.06)
    probs = link.probabilities(features)
    assert (
        link.grades.tolist() == [0, 1, 2, 5]
        and probs.min() > 0
        and np.allclose(probs.sum(axis=1), 1)
    )


def test_predicts_held_out_grades(examples, docs, model):
    predictions = collect_by_id(score_toxicity(docs, model))
    for doc_id, _, grade in examples[1000:]:
        assert (predictions[doc_id]["grade"], predictions[doc_id]["toxic"]) == (
            grade,
            grade > 0,
        )
        assert predictions[doc_id]["expected_severity"] == pytest.approx(grade, abs=0.2)


def test_binary_labels_yield_ordered_grades(examples, docs):
    binary_labels = make_df(
        LABELS_SCHEMA, [(doc_id, min(grade, 1)) for doc_id, _, grade in examples[:1000]]
    )
    predictions = collect_by_id(
        score_toxicity(
            docs,
            fit_toxicity(
                docs, binary_labels, "severity", TrainingConfig(toxic_grades=6)
            ),
        )
    )
    means = [
        np.mean(
            [
                predictions[n]["expected_severity"]
                for n, _, label in examples[1000:]
                if label == grade
            ]
        )
        for grade in range(4)
    ]
    assert np.diff(means).min() > 0.5 and all(
        predictions[n]["toxic"] == (grade > 0) for n, _, grade in examples
    )


def test_handles_edge_case_texts_and_clashing_columns(model):
    filler = " ".join(words(random.Random(1), 300_000, 800))
    clean = [(1, None), (2, ""), (3, filler), (None, "w1"), (None, "w1")]
    toxic = [(4, f"{filler} RUDE1, rude2 rude3")]
    df = with_clashing_columns(make_documents(clean + toxic))
    scored_df = score_toxicity(df, model).select("doc_id", "toxic", "severity")
    assert_rows_equal(
        scored_df, [(doc_id, doc_id == 4, "mine") for doc_id, _ in clean + toxic]
    )
    assert_rows_equal(
        drop_toxic(df, model),
        collect_rows(with_clashing_columns(make_documents(clean))),
    )
    assert_rows_equal(score_toxicity(make_documents([]), model), [])


def test_fit_ignores_invalid_labels_and_duplicate_rows(examples, docs, model):
    edge_case_labels = [
        (None, 3),
        (1200, None),
        (1201, -1),
        (10**9, 3),
        *((doc_id, 0) for doc_id in range(1000)),
    ]
    labels = with_clashing_columns(
        make_df(
            LABELS_SCHEMA,
            [example[::2] for example in examples[:1000]] + edge_case_labels,
        )
    )
    refit_model = fit_toxicity(
        with_clashing_columns(docs.union(docs).repartition(5)), labels, "severity"
    )
    assert refit_model.link.weights.tolist() == model.link.weights.tolist()


def test_max_examples_limits_collected_rows(examples, docs, monkeypatch):
    sizes, fit = set(), CumulativeLink.fit
    monkeypatch.setattr(
        CumulativeLink,
        "fit",
        lambda features, *args: sizes.add(features.shape[0]) or fit(features, *args),
    )
    labels = make_df(LABELS_SCHEMA, [example[::2] for example in examples])
    fit_toxicity(
        docs, labels, "severity", TrainingConfig(max_examples=400, strictness=30)
    )
    assert sizes == {400}


def compute_reference_probabilities(
    indicators: np.ndarray, grades: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit all features jointly by accelerated proximal gradient descent and return probabilities for three grades."""
    correlations = np.corrcoef(indicators.T, grades > 0)[-1, :-1]
    l1_penalties = np.append(
        (config.strictness / (len(grades) * correlations**2)) ** 4, [0, 0]
    )
    params = lookahead = np.append(np.zeros(indicators.shape[1]), [0.0, 1.0])
    for _ in range(6000):
        cumulative_probs = 1 / (
            1 + np.exp((indicators @ lookahead[:-2])[:, None] - lookahead[-2:])
        )
        probs = np.diff(cumulative_probs, prepend=0, append=1)
        threshold_grad = (
            np.diff(np.eye(3)[grades] / probs)
            * cumulative_probs
            * (1 - cumulative_probs)
        )
        weight_grad = config.penalty * lookahead[
            :-2
        ] - indicators.T @ threshold_grad.sum(axis=1)
        updated = lookahead - 1e-3 * np.append(weight_grad, threshold_grad.sum(axis=0))
        soft_thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - 1e-3 * l1_penalties, 0
        )
        params, lookahead = soft_thresholded, soft_thresholded + 0.98 * (
            soft_thresholded - params
        )
    return probs


def test_fit_matches_dense_reference_with_few_words_per_pass(monkeypatch):
    monkeypatch.setattr(word_lasso, "_WORDS_PER_PASS", 8)
    rng = np.random.default_rng(8)
    config = TrainingConfig(strictness=2)
    indicators = rng.random((300, 80)) < 0.15
    weights = np.append([3, 3, 2, 2, -3, -3], np.zeros(74))
    grades = np.searchsorted([0.5, 2.5], indicators @ weights + rng.logistic(size=300))
    docs = make_documents(
        (doc_id, " ".join(f"w{i}" for i in np.flatnonzero(row)))
        for doc_id, row in enumerate(indicators)
    )
    model = fit_toxicity(
        docs, make_df(LABELS_SCHEMA, enumerate(grades.tolist())), "severity", config
    )
    assert 8 < len(model.words) < 40 and model.link.weights.min() < -2
    actual = [
        row["grade_probabilities"]
        for _, row in sorted(collect_by_id(score_toxicity(docs, model)).items())
    ]
    assert np.array(actual) == pytest.approx(
        compute_reference_probabilities(indicators.astype(float), grades, config),
        abs=1e-3,
    )


@pytest.mark.parametrize("n_labels", [10, 28])
def test_fits_separable_data_with_few_labels(n_labels):
    rng = random.Random(9)
    docs = make_documents(
        (doc_id, " ".join(words(rng, 20)) + " rude1" * (doc_id % 2))
        for doc_id in range(60)
    )
    model = fit_toxicity(
        docs,
        make_df(LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(n_labels)]),
        "severity",
    )
    assert_rows_equal(
        score_toxicity(docs, model).select("doc_id", "toxic"),
        [(n, n % 2 == 1) for n in range(60)],
    )


def test_fit_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr(ordinal, "_MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="optimum"):
        CumulativeLink.fit(
            Indicators(np.arange(5), np.zeros(5, int), (10, 1)),
            np.arange(10) // 5,
            penalty=0.01,
        )


def test_probability_at_threshold_is_not_toxic():
    uniform_model = ToxicityModel(
        np.empty(0, np.int64), CumulativeLink(np.arange(2), np.empty(0), np.zeros(1))
    )
    docs = make_documents([(1, "w1")])
    assert_rows_equal(
        score_toxicity(docs, uniform_model).select("toxic_probability", "toxic"),
        [(0.5, False)],
    )
    assert_rows_equal(drop_toxic(docs, uniform_model), [(1, "w1")])


@pytest.mark.parametrize(
    ("labels", "grade"),
    [([], 0), ([(1, 0)], 0), ([(1, 2), (2, 2)], 2), ([(1, 0), (2, 0), (3, 1)], 0)],
)
def test_insufficient_labels_yield_constant_model_and_warning(labels, grade, caplog):
    df = make_documents([(1, "a"), (2, None), (3, "b")])
    scored_df = score_toxicity(
        df, fit_toxicity(df, make_df(LABELS_SCHEMA, labels), "severity")
    )
    assert_rows_equal(scored_df.select("grade", "toxic"), [(grade, grade > 0)] * 3)
    assert "score alike" in caplog.text


def test_held_out_accuracy_on_sample_corpus(spark, tmp_path):
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    is_held_out = col("doc_id") % 4 == 0
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dir('sf0.1')}/documents.parquet"
    )
    labels.filter(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    predictions = collect_by_id(toxicity_severity(spark, str(tmp_path)))
    ground_truth = collect_by_id(labels.filter(is_held_out))
    recall, specificity = (
        np.mean(
            [
                predictions[n]["toxic"] == label
                for n in ground_truth
                if ground_truth[n]["toxic"] == label
            ]
        )
        for label in (1, 0)
    )
    assert recall > 0.85 and specificity > 0.99
