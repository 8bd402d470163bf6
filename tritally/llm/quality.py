"""A quality classifier trained on trusted documents and unlabelled web text.

Each text is represented by surface statistics, such as word class ratios and n-gram repetition, so
the classifier does not favor a language or a topic. The features measure how far each statistic
falls outside its typical range. Their weights are fitted with positive-unlabelled learning
(:mod:`tritally.llm.pu_learning`), which needs no negative examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import Ragged, ngram_sets, mix64, split_words
from tritally.llm.pu_learning import LinearScorer, Trainer, TrainingSet
from tritally.llm.tasks import map_texts

_WORD_CLASS_PATTERNS = {
    "plain": r"^\pP?[\pL\pM]+\pP?$",
    "capitalized": r"^\p{Lu}",
    "shouted": r"^\p{Lu}{2}",
    "numeric": r"\pN",
    "symbols only": r"^[\pP\pS]+$",
    "piled symbols": r"[\pP\pS]{2}",
    "sentence end": r"[.!?。]$",
    "short": r"^.{1,3}$",
}
_REPEAT_WIDTHS = (1, 3, 8)
# Added to the word count to smooth the ratios, since short texts give noisy estimates.
_DAMPING_WORDS = 10
_QUANTILE_RANGES = ((0.25, 0.75), (0.02, 0.98))
_TRAINER = Trainer(decay=1e-4)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of statistics per text, computed over the full text."""
    words, vocabulary = split_words(texts)
    n_words = words.lengths
    n_classes = len(_WORD_CLASS_PATTERNS)
    masks = np.zeros(len(vocabulary), np.int64)
    for bit, pattern in enumerate(_WORD_CLASS_PATTERNS.values()):
        masks += pc.match_substring_regex(vocabulary, pattern).to_numpy(False) << bit
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    mask_counts = np.zeros(len(words) << n_classes, np.int64)
    adjacent_repeats, n_characters = np.zeros((2, len(words)))
    for chunk, n_overlap in words.chunks(overlap=1):
        rows = chunk.row_numbers[n_overlap:]
        word_ids = chunk.values[n_overlap:]
        mask_counts += np.bincount(
            rows << n_classes | masks[word_ids], minlength=len(mask_counts)
        )
        row_word_keys = chunk.row_numbers * len(vocabulary) + chunk.values
        adjacent_repeats += chunk.row_sums(np.diff(row_word_keys, prepend=-1) == 0)
        n_characters += np.bincount(rows, word_lengths[word_ids], len(words))
    mask_to_classes = np.arange(2**n_classes)[:, None] >> np.arange(n_classes) & 1
    class_counts = mask_counts.reshape(len(words), -1) @ mask_to_classes

    hashes = mix64(np.arange(len(vocabulary), dtype=np.uint64) + 1)
    ngram_repeats = [
        np.maximum(n_words - width + 1 - ngram_sets(words, hashes, width).lengths, 0)
        for width in _REPEAT_WIDTHS
    ]
    line_breaks = pc.count_substring(texts, "\n").to_numpy()
    counts = np.column_stack(
        [class_counts, adjacent_repeats, *ngram_repeats, line_breaks]
    )

    log_lengths = np.log1p([n_words, n_characters / np.maximum(n_words, 1)]).T
    return np.hstack([counts / (n_words[:, None] + _DAMPING_WORDS), log_lengths])


def _range_deviations(statistics: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return how far each statistic falls below and above each range, scaled to [0, 1]."""
    scale = ranges[-1, 1] - ranges[-1, 0] + 0.1
    gaps = [
        gap for low, high in ranges for gap in (low - statistics, statistics - high)
    ]
    return np.hstack([np.tanh(np.maximum(gap, 0) / scale) for gap in gaps])


@dataclass(frozen=True)
class QualityModel:
    """Scores texts by their deviation from ``usual``, the quantile ranges of trusted texts."""

    usual: np.ndarray | None = None
    scorer: LinearScorer | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        max_examples: int = 6000,
    ) -> "QualityModel":
        """Train on the documents labelled 1 as positives and on ``docs`` as unlabelled data.

        At most ``max_examples`` of each are sampled; see :meth:`TrainingSet.draw`. Labels of 0 are
        only used to estimate the class prior. With no positive examples, every text scores 0.5.
        """
        training_set = TrainingSet.draw(docs, labels, column, max_examples)
        if not training_set.is_usable:
            return cls()

        def featurize(texts: pa.Array) -> pa.Array:
            return Ragged.of_matrix(text_statistics(texts)).to_lists()

        examples = training_set.collect(
            map_texts(docs.sparkSession, featurize, "array<double>")
        )
        statistics = Ragged.of_lists(examples.features).to_matrix()
        ranges = np.quantile(statistics[examples.is_positive], _QUANTILE_RANGES, axis=0)
        scorer = _TRAINER.fit(
            _range_deviations(statistics, ranges),
            examples.is_positive,
            examples.is_unlabelled,
            training_set.prior,
        )
        return cls(ranges, scorer)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1 for the full text, where higher means better quality.

        The score depends only on the text, so duplicate rows get the same score. Null is scored as
        an empty string.
        """
        if self.scorer is None:
            return docs.withColumn("score", F.lit(0.5))

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.scorer(_range_deviations(text_statistics(texts), self.usual))
            )

        return docs.withColumn(
            "score", map_texts(docs.sparkSession, score_batch, "double")
        )
