"""Toxicity grading by ordinal regression on binary bag-of-words features.

Spark takes a bounded sample of labelled documents and builds an inverted index from words to examples. `word_lasso`
fits a sparse model over the full vocabulary, keeping weights only for predictive words. All documents are then scored
in a single pass, without truncation or a shuffle.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode_outer,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from ringplan.llm.batches import (
    list_parent_indices,
    slice_batches,
    to_list_array,
    word_hashes,
)
from ringplan.llm.corpus import unique_column_name, sanitize_text
from ringplan.llm.ordinal import CumulativeLink, Indicators
from ringplan.llm.word_lasso import WordLasso
from ringplan.workspace import temporary_table

_LOG = logging.getLogger(__name__)

_SEVERITY_SCHEMA = "expected_severity double, grade int, toxic_probability double, grade_probabilities array<double>"
# A word with a positive weight is a toxicity marker if at least this fraction of the examples containing it are toxic.
_MARKER_PRECISION = 0.8


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents, sampled by a hash of their id. All their words are used.
        strictness: Controls how predictive a word must be to get a low L1 penalty; see `word_penalties`. If unset, it
            is chosen by cross-validation with `n_folds` folds.
        penalty: L2 coefficient on half the sum of squared weights, which spreads weight across co-occurring words.
        toxic_grades: If greater than 1, labels are treated as binary and toxic examples are binned into this many
            grades of roughly equal size by their number of distinct toxicity markers.
    """

    max_examples: int = 50_000
    strictness: float | None = None
    n_folds: int = 3
    penalty: float = 0.1
    toxic_grades: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected words and the ordinal regression model fitted on their indicator features."""

    words: np.ndarray
    link: CumulativeLink

    def severity(self, texts: pa.Array) -> pa.StructArray:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        probabilities = np.concatenate(
            [
                self.link.probabilities(
                    _word_indicators(*word_hashes(batch["text"]), self.words)
                )
                for batch in batches
            ]
        )
        grades = self.link.grades
        fields = {
            "expected_severity": probabilities @ grades,
            "grade": grades[
                (probabilities.cumsum(axis=1) >= 0.5).argmax(axis=1)
            ].astype(np.int32),
            "toxic_probability": np.minimum(probabilities @ (grades > 0), 1),
            "grade_probabilities": to_list_array(
                probabilities.ravel(), np.full(len(texts), len(grades))
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on `labels`, which map `doc_id` to an integer in `grade_col`: 0 is clean, higher is more severe.

    Labels with a null id, a null or negative grade, or no matching document are ignored. Each id forms one example,
    using its highest grade and the words of all its texts. With only one distinct grade, the model always predicts it;
    with no examples, it always predicts clean. Logs a warning if no word gets a nonzero weight.
    """
    graded = labels.select("doc_id", col(grade_col).cast("int").alias("grade")).filter(
        "grade >= 0"
    )
    matched = (
        graded.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = (
        matched.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
        .toArrow()
    )
    grades = sample["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        link = CumulativeLink(
            np.array([grades.max(initial=0)]), np.empty(0), np.empty(0)
        )
        model = ToxicityModel(np.empty(0, np.int64), link)
    else:
        with temporary_table(
            _postings(docs, sample["doc_id"]), "toxicity-words"
        ) as postings:
            model = _fit_word_model(
                WordLasso(postings, len(grades), config.penalty), grades, config
            )
    if not len(model.words):
        _LOG.warning(
            "No word tells the grades of the %d examples apart, so all texts will score alike.",
            len(grades),
        )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add `expected_severity`, the median `grade`, `toxic_probability`, `grade_probabilities` and `toxic`.

    A document is `toxic` if the probability of a grade above 0 is strictly greater than `cutoff`. Null and empty texts
    have no words and are scored from the model's thresholds alone. Texts are never truncated, and surrounding clean
    text doesn't dilute toxic content. Rows are scored independently, so ids and duplicates have no effect. Existing
    output columns are overwritten and all others pass through. Empty input produces empty output.
    """
    severity_col = unique_column_name(docs, "severity")
    fields = {
        name: col(severity_col)[name]
        for name in StructType.fromDDL(_SEVERITY_SCHEMA).names
    }
    scored = docs.withColumn(severity_col, _predict_severity(model))
    return scored.withColumns(
        {**fields, "toxic": fields["toxic_probability"] > cutoff}
    ).drop(severity_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out rows that `score_toxicity` would flag as toxic. All columns are preserved regardless of name."""
    return docs.filter(_predict_severity(model)["toxic_probability"] <= cutoff)


def _predict_severity(model: ToxicityModel) -> Column:
    @arrow_udf(_SEVERITY_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return model.severity(texts)

    return score_texts(sanitize_text())


def _words(text_col: str) -> Column:
    @arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [to_list_array(*word_hashes(batch["text"])) for batch in batches]
        )

    return hash_words(text_col)


def _word_indicators(
    hashes: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray
) -> Indicators:
    """Build a sparse binary document-term matrix over `vocabulary`."""
    col_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    flat_indices = np.unique(
        (list_parent_indices(lengths) * len(vocabulary) + col_indices)[col_indices >= 0]
    )
    return Indicators(
        *np.divmod(flat_indices, len(vocabulary)), (len(lengths), len(vocabulary))
    )


def _postings(docs: DataFrame, ids: pa.ChunkedArray) -> DataFrame:
    """Build an inverted index from each `word` to `examples`, the positions in `ids` of the documents containing it."""
    id_index = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": ids, "example": np.arange(len(ids), dtype="i4")})
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(id_index), "doc_id"
    )
    # A plain explode would make Spark evaluate the UDF twice, first to filter out texts with no words.
    occurrences = texts.select(
        "example", explode_outer(array_distinct(_words("text"))).alias("word")
    ).dropna()
    return occurrences.groupBy("word").agg(
        sort_array(collect_set("example")).alias("examples")
    )


def _fit_word_model(
    lasso: WordLasso, grades: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    binary_labels = (grades > grades.min()).astype(int)
    strictness = config.strictness or lasso.best_strictness(
        binary_labels, config.n_folds
    )
    if config.toxic_grades > 1:
        has_positive_weight = lasso.fit(binary_labels, strictness).weights > 0
        grades = _infer_grades_from_markers(
            lasso.features, has_positive_weight, grades > 0, config.toxic_grades
        )
    link = lasso.fit(grades, strictness)
    return ToxicityModel(
        lasso.words[link.weights != 0],
        replace(link, weights=link.weights[link.weights != 0]),
    )


def _infer_grades_from_markers(
    features: Indicators, is_candidate: np.ndarray, is_toxic: np.ndarray, n_grades: int
) -> np.ndarray:
    is_precise = features.column_sums(
        is_toxic
    ) >= _MARKER_PRECISION * features.column_sums(np.ones(len(is_toxic)))
    marker_counts = features.row_sums(is_candidate & is_precise)[is_toxic]
    grades = np.zeros(len(is_toxic), int)
    grades[is_toxic] = 1 + np.searchsorted(
        np.sort(marker_counts), marker_counts
    ) * n_grades // len(marker_counts)
    return grades
