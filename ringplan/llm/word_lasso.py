"""Ordinal regression over the full vocabulary, with an adaptive lasso (Zou, 2006) to select a sparse set of words.

The vocabulary stays in Spark as an inverted index from words to examples, and the driver fits only a working set.
Tasks then compute the likelihood gradient for every other word, and words whose gradient exceeds their L1 penalty
(KKT violations) are added to the set. When none remain, the fit is optimal over the whole vocabulary, at any size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ringplan.llm.batches import flatten_list_array, list_parent_indices, slice_batches
from ringplan.llm.ordinal import TOLERANCE, CumulativeLink, Indicators

_WORDS_PER_PASS = 1024
# Words whose gradient exceeds this fraction of their penalty are added along with the violators, to save passes.
_NEAR_MISS = 0.5
# About one word in fifty million reaches this chi-squared statistic by chance, so the strictness search starts here.
_STRICTEST = 32.0
# A less regularized model has more words, so it is preferred only if it reduces validation loss by this fraction.
_WORTHWHILE_GAIN = 0.02


def word_penalties(
    features: Indicators, labels: np.ndarray, strictness: float
) -> np.ndarray:
    """Return the adaptive L1 penalty for each word.

    The penalty is 1 when the word's chi-squared statistic (lowest label versus the rest) equals `strictness`. It falls
    steeply for words that are more predictive on their own, so a rare insult keeps its weight alongside common ones.
    """
    is_positive = labels > labels.min()
    doc_freq = features.column_sums(np.ones(len(labels)))
    variance = doc_freq * (1 - doc_freq / len(labels)) * is_positive.var()
    chi_squared = features.column_sums(
        is_positive - is_positive.mean()
    ) ** 2 / variance.clip(1e-9)
    return (strictness / chi_squared.clip(1e-3)) ** 4


class WordLasso:
    """Adaptive lasso solver over `postings`, a materialized table mapping each `word` to sorted `examples` indices.

    Attributes:
        words, features: The working set and its example-by-word indicator matrix. Model weights use the same order.
    """

    def __init__(self, postings: DataFrame, n_examples: int, penalty: float):
        self._postings, self._penalty = postings, penalty
        self.words = np.empty(0, np.int64)
        self.features = Indicators(np.empty(0, int), np.empty(0, int), (n_examples, 0))

    def fit(self, labels: np.ndarray, strictness: float) -> CumulativeLink:
        """Fit the model on all examples."""
        return self._fit_samples(
            labels, [np.ones(len(labels), bool)], strictness, [None]
        )[0]

    def best_strictness(self, labels: np.ndarray, n_folds: int) -> float:
        """Select the strictness by cross-validation on binary labels, halving it while the loss clearly improves.

        If either class has fewer examples than folds, cross-validation is not possible and the maximum is returned.
        """
        if np.bincount(labels, minlength=2).min() < n_folds:
            return _STRICTEST
        folds = np.argsort(np.argsort(labels, kind="stable")) % n_folds
        train_masks, links = [folds != fold for fold in range(n_folds)], [
            None
        ] * n_folds
        # The chi-squared statistic can't exceed the number of examples.
        best = strictness = min(_STRICTEST, len(labels) / 4)
        best_loss = np.inf
        while strictness >= 1:
            links = self._fit_samples(labels, train_masks, strictness, links)
            loss = sum(
                link.loss(self.features.only(~mask), labels[~mask])
                for link, mask in zip(links, train_masks)
            )
            if loss > (1 - _WORTHWHILE_GAIN) * best_loss:
                break
            if any(link.weights.any() for link in links):
                best, best_loss = strictness, loss
            strictness /= 2
        return best

    def _fit_samples(
        self,
        labels: np.ndarray,
        train_masks: list[np.ndarray],
        strictness: float,
        links: Sequence[CumulativeLink | None],
    ) -> list[CumulativeLink]:
        """Fit one model per training mask, warm-starting from `links`. All models share each vocabulary scan."""
        while True:
            warm_starts, links, residuals = links, [], []
            for mask, warm_start in zip(train_masks, warm_starts):
                train_features = self.features.only(mask)
                train_labels = labels[mask]
                l1_penalties = word_penalties(train_features, train_labels, strictness)
                links.append(
                    CumulativeLink.fit(
                        train_features,
                        train_labels,
                        self._penalty,
                        l1_penalties,
                        warm_start,
                    )
                )
                residuals.append(links[-1].residuals(train_features, train_labels))
            candidates = self._strongest_outsiders(
                labels, train_masks, residuals, strictness
            )
            if not (candidates["pull"].to_numpy() > 1).any():
                return links
            self._admit(candidates)

    def _strongest_outsiders(
        self,
        labels: np.ndarray,
        train_masks: list[np.ndarray],
        residuals: list[np.ndarray],
        strictness: float,
    ) -> pa.Table:
        """Return postings for the words outside the working set with the highest gradient-to-penalty ratio (`pull`)."""
        working_set = self.words

        def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "examples", 2**20):
                example_ids, doc_freq = flatten_list_array(batch["examples"])
                features = Indicators(
                    example_ids,
                    list_parent_indices(doc_freq),
                    (len(labels), len(batch)),
                )
                scores = np.zeros(len(batch))
                for mask, train_residuals in zip(train_masks, residuals):
                    train_features = features.only(mask)
                    l1_penalties = word_penalties(
                        train_features, labels[mask], strictness
                    )
                    scores = np.maximum(
                        scores,
                        np.abs(train_features.column_sums(train_residuals))
                        / (l1_penalties + TOLERANCE),
                    )
                is_candidate = (scores > _NEAR_MISS) & ~np.isin(
                    batch["word"].to_numpy(), working_set
                )
                yield batch.append_column("pull", pa.array(scores)).filter(is_candidate)

        candidates = self._postings.mapInArrow(
            score_words, "word long, examples array<int>, pull double"
        )
        return candidates.orderBy(desc("pull"), "word").limit(_WORDS_PER_PASS).toArrow()

    def _admit(self, postings: pa.Table) -> None:
        example_ids, doc_freq = flatten_list_array(postings["examples"])
        columns = np.append(
            self.features.columns, len(self.words) + list_parent_indices(doc_freq)
        )
        self.words = np.append(self.words, postings["word"].to_numpy())
        shape = (self.features.shape[0], len(self.words))
        self.features = Indicators(
            np.append(self.features.rows, example_ids), columns, shape
        )
