"""Linear classifiers trained on positive and unlabelled (PU) examples only.

Unlabelled data is a mixture in which a fraction ``prior`` is positive. The loss on negatives is
therefore the loss on unlabelled examples minus ``prior`` times the loss on positives, so no
negative labels are needed. On a finite sample, overfitting can push this estimate below zero. The
non-negative estimator clamps it at zero, and training takes a gradient ascent step on that term
whenever it goes negative.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator", 2017, and for the prior Garg et al., "Mixture proportion estimation and PU learning",
2021.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.llm.arrays import SparseRows
from tritally.llm.lookups import lookup_join
from tritally.llm.sampling import sample_ids
from tritally.operators.joins import union_by_name
from tritally.storage.scratch import ScratchTable, materialize

Features = np.ndarray | SparseRows
_LABEL_COLUMNS = ("is_positive", "is_unlabelled")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _wilson_lower_bound(hits: float, n_trials: int) -> float:
    """Return the lower bound of the Wilson score interval for a proportion, with z = 2.

    Overestimating the prior makes the clamp let negatives through, while slightly underestimating
    it is harmless.
    """
    return (hits + 2 - 2 * math.sqrt(hits * (n_trials - hits) / n_trials + 1)) / (
        n_trials + 4
    )


@dataclass(frozen=True)
class TrainingExamples:
    """An in-memory training set that holds features instead of texts."""

    features: pa.ChunkedArray
    is_positive: np.ndarray
    is_unlabelled: np.ndarray


@dataclass(frozen=True)
class TrainingSet:
    """Materialized examples ``doc_id, text, is_positive, is_unlabelled``. Both flags may be true.

    ``prior`` is estimated from the fraction of labelled documents that are positive. It is None if
    there are no negative labels, and must then be estimated from the texts.
    """

    examples: ScratchTable
    prior: float | None

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
    ) -> "TrainingSet":
        """Sample up to ``max_examples`` positives and ``max_examples`` documents of any label.

        A document is positive if any row of ``labels`` has its ``doc_id`` and a 1 in
        ``label_column``. Null labels and null ids are ignored. Examples are deduplicated by id.
        """
        require_positive(max_examples=max_examples)
        labelled = materialize(
            labels.select(
                "doc_id", (F.col(label_column).cast("int") == 1).alias("is_positive")
            )
            .dropna()
            .groupBy("doc_id")
            .agg(F.bool_or("is_positive").alias("is_positive")),
            n_positive=F.count_if("is_positive"),
        )
        positive_ids = sample_ids(labelled.rows.where("is_positive"), max_examples)
        sampled_ids = materialize(
            union_by_name(
                positive_ids.withColumn("is_positive", F.lit(True)),
                sample_ids(docs, max_examples).withColumn("is_unlabelled", F.lit(True)),
            )
            .groupBy("doc_id")
            .agg(*((F.count(name) > 0).alias(name) for name in _LABEL_COLUMNS))
        )
        examples = materialize(
            lookup_join(docs.select("doc_id", "text"), sampled_ids, ["doc_id"])
            .groupBy("doc_id", *_LABEL_COLUMNS)
            .agg(F.max("text").alias("text")),
            n_positive=F.count_if("is_positive"),
            n_unlabelled=F.count_if("is_unlabelled"),
        )
        n_positive = labelled.stats["n_positive"]
        n_labelled = labelled.n_rows
        has_negatives = n_positive < n_labelled
        return cls(
            examples,
            _wilson_lower_bound(n_positive, n_labelled) if has_negatives else None,
        )

    @property
    def is_usable(self) -> bool:
        return all(self.examples.stats.values())

    def collect(self, features: Column) -> TrainingExamples:
        """Compute ``features`` on the executors, collect them and drop the materialized texts."""
        features_df = self.examples.rows.select(
            "doc_id", *_LABEL_COLUMNS, features.alias("features")
        )
        table = features_df.toArrow().sort_by("doc_id")
        self.examples.discard()
        return TrainingExamples(
            table["features"], *(table[name].to_numpy() for name in _LABEL_COLUMNS)
        )


def non_negative_risk(
    scores: np.ndarray, is_positive: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss and the per-score training gradient."""
    positive_weights = prior * is_positive / max(is_positive.sum(), 1)
    negative_weights = is_unlabelled / max(is_unlabelled.sum(), 1) - positive_weights
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = negative_weights @ scores
    if negative_risk < 0:
        return positive_risk, -negative_weights
    return positive_risk + negative_risk, negative_weights - positive_weights


def estimate_prior(
    scores: np.ndarray, is_positive: np.ndarray, is_unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of unlabelled examples that are positive.

    Any scores that rank positives high will work. Above a threshold that only positives reach, the
    fraction of unlabelled examples is ``prior`` times the fraction of positive ones. The threshold
    that minimizes the upper confidence bound on that ratio is used.
    """
    positive = np.sort(scores[is_positive])
    unlabelled = np.sort(scores[is_unlabelled])
    positive_tail = 1 - np.searchsorted(positive, positive) / len(positive)
    unlabelled_tail = 1 - np.searchsorted(unlabelled, positive) / len(unlabelled)
    # With 95% confidence, an empirical CDF is within 1.36 / sqrt(n) of the true CDF everywhere.
    margin = 1.36 * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    best_idx = np.argmin((unlabelled_tail + margin) / positive_tail)
    proportion = min(unlabelled_tail[best_idx] / positive_tail[best_idx], 1.0)
    return _wilson_lower_bound(max(proportion * len(unlabelled), 1.0), len(unlabelled))


@dataclass(frozen=True)
class LinearScorer:
    """A linear model that outputs scores from 0 to 1, with the class ``prior`` used to train it."""

    weights: np.ndarray
    bias: float
    prior: float

    def __call__(self, features: Features) -> np.ndarray:
        return sigmoid(features @ self.weights + self.bias).astype(np.float64)


@dataclass(frozen=True)
class Trainer:
    """Minimizes the non-negative risk plus the L2 penalty ``decay / 2 * ||w||^2`` using Adam."""

    decay: float
    min_weight: float = -math.inf
    steps: int = 400
    rate: float = 0.05

    def fit(
        self,
        features: Features,
        is_positive: np.ndarray,
        is_unlabelled: np.ndarray,
        prior: float | None,
    ) -> LinearScorer:
        """Train a scorer. If ``prior`` is None, it is first estimated from the examples."""
        if prior is None:
            ranks = self._unbiased_ranks(features, is_positive, is_unlabelled)
            prior = estimate_prior(ranks, is_positive, is_unlabelled)
        parameters = np.zeros(features.shape[1] + 1)
        first_moment, second_moment = np.zeros((2, len(parameters)))
        weights = parameters[:-1]
        for step in range(1, self.steps + 1):
            scores = sigmoid(features @ weights + parameters[-1])
            _, output_grads = non_negative_risk(
                scores, is_positive, is_unlabelled, prior
            )
            output_grads *= scores * (1 - scores)
            gradient = np.append(
                output_grads @ features + self.decay * weights, output_grads.sum()
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            parameters -= self.rate * first_moment / (1 - 0.9**step) / gradient_rms
            np.maximum(weights, self.min_weight, out=weights)
        return LinearScorer(weights, float(parameters[-1]), prior)

    def _unbiased_ranks(
        self, features: Features, *label_masks: np.ndarray
    ) -> np.ndarray:
        """Return out-of-fold ranks: each of two folds is ranked by a scorer fit on the other."""
        ranks = np.empty(features.shape[0])
        fold_mask = np.random.default_rng(0).permutation(len(ranks)) % 2 == 1
        for holdout in (fold_mask, ~fold_mask):
            scorer = self.fit(
                features, *(mask & ~holdout for mask in label_masks), prior=0.5
            )
            logits = (features @ scorer.weights)[holdout]
            ranks[holdout] = np.searchsorted(np.sort(logits), logits)
        return ranks
