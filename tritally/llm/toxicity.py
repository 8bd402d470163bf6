"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

There is no built-in word list. The *terms* of a text are its lowercased words and their stems.
Terms with a higher density in confirmed toxic texts than in the corpus form a lexicon, and are
graded by their evidence of toxicity. A text's features are its term densities for each grade,
weighted by positive-unlabelled learning (:mod:`tritally.llm.pu_learning`). Weights are
non-negative, so benign words cannot offset toxic ones.

With one weight per term, a classifier would overfit to the confirmed texts and score unlabelled
toxic texts as clean. The model therefore uses few features, and computes them leave-one-out for
training texts, excluding each text's own counts.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.arrays import Ragged, SparseRows, split_words
from tritally.llm.pu_learning import LinearScorer, Trainer, TrainingSet
from tritally.llm.tasks import map_texts

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Densities are per 100 words. Adding this to the word count smooths noisy short-text estimates.
_DAMPING_WORDS = 50
# Each grade is a pair of thresholds on a term: (minimum evidence in nats, minimum precision).
_GRADES = tuple(product((1, 2, 4, 8, 16, 32), (0.0, 0.7)))
# Fallback when the class prior is not yet estimated. Grades only bin terms, so it can be rough.
_TOXIC_PRIOR = 0.1
_TRAINER = Trainer(decay=1e-4, min_weight=0.0, rate=0.1)


def _words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into lowercased alphanumeric words. Return their indices and the vocabulary."""
    tokens, distinct_tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(distinct_tokens), r"[^\pL\pM\pN]+", " "
    )
    words_by_token, vocabulary = split_words(normalized)
    words = Ragged.of_chunks(
        chunk.expand(words_by_token) for chunk, _ in tokens.chunks()
    )
    return words, vocabulary


def _build_terms(vocabulary: pa.Array) -> pa.Array:
    """Return all words, then their stems by increasing length. Only whole words end in a space."""
    words = pc.binary_join_element_wise(vocabulary.cast(pa.string()), "", " ")
    return pa.concat_arrays(
        [words, *(pc.utf8_slice_codeunits(words, 0, n) for n in _STEM_LENGTHS)]
    )


def _sum_counts_by_row(
    keys: np.ndarray, counts: np.ndarray, n_rows: int
) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values and their total counts, given keys ``row << 32 | value``."""
    keys, inverse = np.unique(keys, return_inverse=True)
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) << 32)
    return Ragged(keys & 0xFFFF_FFFF, offsets), np.bincount(inverse, counts)


def _compute_term_densities(
    words: Ragged, term_ids: pa.Array, n_terms: int
) -> SparseRows:
    """Compute the density of each term in each text, from 0 to 1.

    ``term_ids`` holds an id for each term from :func:`_build_terms`, or null to exclude the term.
    """
    ids = term_ids.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    ids = np.sort(ids.T, axis=1)
    terms_by_word = Ragged.of_matrix(ids).where(
        np.diff(ids, axis=1, prepend=-1).ravel() > 0
    )
    # Count words first, so each distinct word is expanded into its terms only once per text.
    filtered = (
        chunk.where(terms_by_word.lengths[chunk.values] > 0)
        for chunk, _ in words.chunks()
    )
    chunk_counts = (
        np.unique(chunk.row_numbers << 32 | chunk.values, return_counts=True)
        for chunk in filtered
    )
    bags, counts = _sum_counts_by_row(
        *map(np.concatenate, zip(*chunk_counts, strict=True)), len(words)
    )
    hits = bags.expand(terms_by_word)
    counts = np.repeat(counts, terms_by_word.lengths[bags.values])
    terms, counts = _sum_counts_by_row(
        hits.row_numbers << 32 | hits.values, counts, len(words)
    )
    densities = np.tanh(
        100 * counts / (words.lengths[terms.row_numbers] + _DAMPING_WORDS)
    )
    return SparseRows(terms, densities.astype(np.float32), n_terms)


def _compute_density_maps(texts: pa.Array) -> pa.Array:
    words, vocabulary = _words(texts)
    terms = _build_terms(vocabulary).dictionary_encode()
    densities = _compute_term_densities(words, terms.indices, len(terms.dictionary))
    keys = terms.dictionary.take(densities.columns.values)
    return pa.MapArray.from_arrays(densities.columns.offsets, keys, densities.values)


@dataclass(frozen=True)
class Lexicon:
    """Candidate toxic terms, with their summed densities in the positive and unlabelled examples.

    ``balance`` is the ratio of positive to unlabelled examples. A term's expected sum over the
    positives is ``balance`` times its unlabelled sum if it is neutral, and ``balance / prior``
    times if it occurs only in toxic texts. Its evidence is the Poisson log-likelihood ratio of
    these two hypotheses.
    """

    terms: pa.Array
    in_positives: np.ndarray
    in_unlabelled: np.ndarray
    balance: float
    prior: float

    @classmethod
    def of(cls, training: TrainingSet) -> "Lexicon":
        """Build a lexicon of all terms that meet the lowest grade's evidence threshold.

        A text's densities sum to less than 600 regardless of its length, so the lexicon has fewer
        than ``600 * ln(1 / prior)`` terms per positive example.
        """
        examples = training.examples
        balance = examples.stats["n_positive"] / examples.stats["n_unlabelled"]
        prior = training.prior or _TOXIC_PRIOR
        densities = map_texts(
            examples.rows.sparkSession, _compute_density_maps, "map<string, float>"
        )
        evidence = _evidence_score(
            F.col("positive"), F.col("unlabelled"), balance, prior
        )
        sum_exprs = (
            F.sum(F.col("density") * F.col(f"is_{role}").cast("float"))
            .cast("float")
            .alias(role)
            for role in ("positive", "unlabelled")
        )
        term_stats = (
            examples.rows.select("*", F.explode(densities).alias("term", "density"))
            .groupBy("term")
            .agg(*sum_exprs)
            .where(evidence >= _GRADES[0][0])
            .toArrow()
            .sort_by("term")
        )
        terms, *sums = (column.combine_chunks() for column in term_stats.columns)
        return cls(
            terms.cast(pa.string()),
            *(column.to_numpy() for column in sums),
            balance,
            prior,
        )

    def densities(self, texts: pa.Array) -> SparseRows:
        words, vocabulary = _words(texts)
        return _compute_term_densities(
            words, pc.index_in(_build_terms(vocabulary), self.terms), len(self.terms)
        )

    def features(self, densities: SparseRows, *masks: np.ndarray) -> np.ndarray:
        """Return each text's log-scaled term density for each grade.

        For training texts, ``masks`` flag the positive and the unlabelled examples, so that each
        text's own contribution can be subtracted from the corresponding sums.
        """
        terms = densities.columns.values
        rows = densities.columns.row_numbers
        sums = [self.in_positives[terms], self.in_unlabelled[terms]]
        for density_sum, mask in zip(sums, masks):
            density_sum -= densities.values * mask[rows]
        evidence = _evidence_score(*sums, self.balance, self.prior)
        precision = self.prior * sums[0] / (self.balance * (sums[1] + 1))
        grade_densities = (
            densities.columns.row_sums(
                densities.values
                * (evidence >= min_evidence)
                * (precision >= min_precision)
            )
            for min_evidence, min_precision in _GRADES
        )
        return np.log1p(np.column_stack(list(grade_densities)))


def _evidence_score(in_positives, in_unlabelled, balance: float, prior: float):
    """Compute the evidence defined in :class:`Lexicon`, from Spark columns or NumPy arrays."""
    return in_positives * -math.log(prior) - in_unlabelled * (balance / prior - balance)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a linear scorer over its per-grade features."""

    lexicon: Lexicon | None = None
    scorer: LinearScorer | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "toxic",
        max_examples: int = 8000,
    ) -> "ToxicityModel":
        """Train with the documents labelled 1 as positives and all of ``docs`` as unlabelled data.

        At most ``max_examples`` of each are sampled; see :meth:`TrainingSet.draw`. Labels of 0 are
        used only to estimate the class prior. With no positive examples, every text scores 0.
        """
        training = TrainingSet.draw(docs, labels, column, max_examples)
        if not training.is_usable:
            return cls()
        lexicon = Lexicon.of(training)

        def compute_densities(texts: pa.Array) -> pa.Array:
            return lexicon.densities(texts).to_structs()

        examples = training.collect(
            map_texts(docs.sparkSession, compute_densities, SparseRows.TYPE)
        )
        masks = examples.is_positive, examples.is_unlabelled
        densities = SparseRows.of_structs(examples.features, len(lexicon.terms))
        features = lexicon.features(densities, *masks)
        return cls(lexicon, _TRAINER.fit(features, *masks, training.prior))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, where higher means more likely toxic.

        The score depends only on the text, so duplicate rows get the same score. A null or empty
        text has no terms and gets the lowest possible score.
        """
        if self.scorer is None:
            return docs.withColumn("score", F.lit(0.0))

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.scorer(self.lexicon.features(self.lexicon.densities(texts)))
            )

        return docs.withColumn(
            "score", map_texts(docs.sparkSession, score_texts, "double")
        )
