"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting of linear SVMs over hashed byte n-grams. The SVM for two closely
related languages is trained on that pair only, so its weights focus on the features that
distinguish them, and no SVM is needed for a pair of languages from different families.

See Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.arguments import require_positive
from tritally.functions.numeric import total
from tritally.llm.arrays import Ragged, SparseRows
from tritally.llm.lookups import lookup_join
from tritally.llm.pu_learning import sigmoid
from tritally.llm.sampling import uniform
from tritally.llm.tasks import map_texts
from tritally.storage.scratch import materialize

UNDETERMINED = "und"
# Families of closely related languages, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_SVM_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Lookup table that maps every ASCII byte other than a lowercase letter to a space.
_LETTER_BYTES = np.array(
    [x if x >= 0x80 or chr(x).islower() else 0x20 for x in range(256)], "u1"
)


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Return each text as lowercase bytes, with one space around and between runs of letters."""

    def collapse_spaces(chunk: Ragged, n_overlap: int) -> Ragged:
        letters = _LETTER_BYTES[chunk.values]
        keep_mask = (letters != 0x20) | (np.roll(letters, 1) != 0x20)
        keep_mask[chunk.starts] = True
        keep_mask[:n_overlap] = False
        return Ragged(letters, chunk.offsets).where(keep_mask)

    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    return Ragged.of_chunks(
        starmap(collapse_spaces, Ragged.of_bytes(padded).chunks(overlap=1))
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    normalized = _normalize_letters(texts)
    row_offsets = np.arange(len(normalized), dtype=np.uint32) << _FEATURE_BITS
    counts = np.zeros(len(normalized) << _FEATURE_BITS, np.float32)
    for chunk, n_overlap in normalized.chunks(overlap=_MAX_NGRAM_LENGTH - 1):
        row_starts = np.repeat(row_offsets, chunk.lengths)
        base = row_starts[0]
        ngrams = np.zeros(len(chunk.values), np.uint32)
        for n_preceding in range(_MAX_NGRAM_LENGTH):
            # One n-gram ends at each byte. N-grams are truncated at the start of a text.
            ngrams[1:] = ngrams[:-1] << 8
            ngrams[chunk.starts] = 0
            ngrams |= chunk.values
            if n_preceding:
                buckets = (
                    row_starts | ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
                )
                chunk_counts = np.bincount(buckets[n_overlap:] - base)
                counts[base : base + len(chunk_counts)] += chunk_counts
    counts = counts.reshape(len(normalized), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_linear_svm(
    features: SparseRows, rows: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent; return its weights."""
    weights = np.zeros(features.width)
    alphas = np.zeros(len(rows))
    examples = [features[row] for row in rows]
    ridge = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            columns, values = examples[i]
            gradient = signs[i] * (weights[columns] @ values) - 1 + ridge * alphas[i]
            if step := max(-gradient / (1 + ridge), -alphas[i]):
                alphas[i] += step
                weights[columns] += step * signs[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one linear SVM classifier.

    ``weights`` has one column per pair of ``classes``. A positive margin favors the first class.
    """

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, labels: np.ndarray, rows: np.ndarray
    ) -> "OneVersusOne":
        classes = np.unique(labels[rows])
        pairs = list(combinations(classes, 2))
        weights = np.zeros((features.width, len(pairs)), np.float32)
        for column, (first, second) in enumerate(pairs):
            pair_rows = rows[(labels[rows] == first) | (labels[rows] == second)]
            signs = np.where(labels[pair_rows] == first, 1, -1)
            weights[:, column] = _fit_linear_svm(features, pair_rows, signs)
        return cls(classes, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its minimum margin.

        Ties are broken by minimum margin, then by class order.
        """
        n_classes = len(self.classes)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        i, j = np.triu_indices(n_classes, 1)
        margins[:, i, j] = np.einsum("rf,pf->rp", features, self.weights.T.copy())
        margins[:, j, i] = -margins[:, i, j]
        confidence = sigmoid(4 * margins.min(axis=2))
        best_idx = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return self.classes[best_idx], confidence[np.arange(len(features)), best_idx]


def _examples(docs: DataFrame, max_examples: int) -> pa.Table:
    """Return ``lang, features`` for up to ``max_examples`` texts, balanced across languages."""
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    counts = materialize(
        labelled.groupBy("lang").count(), n_bytes=total(F.octet_length("lang"))
    )
    # Expected rank of a document within its language under a random ordering.
    rank = (uniform("doc_id") * F.col("count")).alias("place")

    def featurize(texts: pa.Array) -> pa.Array:
        return SparseRows.of_matrix(ngram_features(texts)).to_structs()

    features = map_texts(docs.sparkSession, featurize, SparseRows.TYPE).alias(
        "features"
    )
    sampled = materialize(
        lookup_join(labelled, counts, ["lang"])
        .where((rank * counts.n_rows < max_examples) & F.col("text").rlike(r"\p{L}"))
        .select("lang", features, rank, F.xxhash64("text").alias("text_hash"))
    )
    examples = (
        sampled.rows.orderBy("place", "lang", "text_hash").limit(max_examples).toArrow()
    )
    sampled.discard()
    return examples


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier with a family classifier and one language classifier per family."""

    families: OneVersusOne | None = None
    languages: Mapping[str, OneVersusOne] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 4000,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of up to ``max_examples`` documents.

        Rows with a null language or no letters are ignored. A language not listed in ``families``
        forms its own family. If there are no training examples, the model always predicts ``und``.
        """
        require_positive(max_examples=max_examples)
        examples = _examples(docs, max_examples)
        if not len(examples):
            return cls()
        features = SparseRows.of_structs(examples["features"], 2**_FEATURE_BITS)
        family_by_lang = {
            code: family for family, codes in families.items() for code in codes
        }
        langs = examples["lang"].to_numpy()
        family_ids = np.array(
            [family_by_lang.get(code, f"only {code}") for code in langs], object
        )
        classifiers = {
            family: OneVersusOne.fit(
                features, langs, np.flatnonzero(family_ids == family)
            )
            for family in set(family_ids)
        }
        return cls(
            OneVersusOne.fit(features, family_ids, np.arange(len(family_ids))),
            classifiers,
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.families and len(valid_idx):
            features = ngram_features(texts.take(valid_idx))
            family_preds, family_confidence = self.families.predict(features)
            for family, classifier in self.languages.items():
                rows = np.flatnonzero(family_preds == family)
                langs[valid_idx[rows]], confidence = classifier.predict(features[rows])
                scores[valid_idx[rows]] = family_confidence[rows] * confidence
        columns = [pa.array(langs, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the document-level ``lang_pred`` and its confidence ``score``, from 0 to 1.

        Predictions depend only on the text, so duplicate rows get the same result. A text that is
        null or has no letters gets ``und`` with a score of 0.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_texts(
            docs.sparkSession,
            lambda texts: broadcast_model.value.classify(texts),
            "lang_pred string, score double",
        )
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )
