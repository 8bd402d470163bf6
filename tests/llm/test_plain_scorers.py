"""Tests that classifier scores match per-document reference implementations using the same weights."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex

from tests.llm.corpora import (
    create_corpus_df,
    rows_from_texts,
    random_text,
    split_on_whitespace,
)
from tests.llm.test_classifiers import SYLLABLES, insulting, junk, create_label_df
from tritally.llm import language, quality, toxicity

TEXTS = [
    *(None, "", " \n", "One", "12 + 34 = 46", "Été ÉTÉ straße, 日本語。 😀\nx x x"),
    *(make_text(seed) for make_text in (junk, insulting) for seed in range(5000, 5006)),
    *(
        random_text(1, n_words, syllables)
        for syllables in SYLLABLES.values()
        for n_words in (2, 300)
    ),
]


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


def plain_quality(model, text):
    words = split_on_whitespace(text)
    counts = [
        sum(bool(regex.search(pattern, w)) for w in words)
        for pattern in quality._WORD_CLASS_PATTERNS.values()
    ]
    counts.append(sum(first == second for first, second in pairwise(words)))
    for width in quality._REPEAT_WIDTHS:
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        counts.append(len(ngrams) - len(set(ngrams)))
    statistics = [count / (len(words) + 10) for count in [*counts, text.count("\n")]]
    statistics += [
        math.log1p(len(words)),
        math.log1p(len("".join(words)) / max(len(words), 1)),
    ]

    scales = model.usual[-1, 1] - model.usual[-1, 0] + 0.1
    features = []
    for lower_bounds, upper_bounds in model.usual:
        for deviations in (lower_bounds - statistics, statistics - upper_bounds):
            features += [
                math.tanh(max(deviation, 0) / scale)
                for deviation, scale in zip(deviations, scales)
            ]
    return sigmoid(np.dot(features, model.scorer.weights) + model.scorer.bias)


def plain_toxicity(model, text):
    lexicon = model.lexicon
    words = regex.findall(r"[\pL\pM\pN]+", text.lower())
    term_counts = Counter(
        term
        for word in words
        for term in {f"{word} "[:n] for n in (3, 4, 5, 6, 7, None)}
    )
    features = dict.fromkeys(toxicity._GRADES, 0.0)
    lexicon_entries = zip(
        lexicon.terms.to_pylist(), lexicon.in_positives, lexicon.in_unlabelled
    )
    for term, n_positive, n_unlabelled in lexicon_entries:
        neutral_rate = lexicon.balance * n_unlabelled
        toxic_rate = lexicon.balance * n_unlabelled / lexicon.prior
        evidence = n_positive * math.log(1 / lexicon.prior) - toxic_rate + neutral_rate
        precision = lexicon.prior * n_positive / (neutral_rate + lexicon.balance)
        for min_evidence, min_precision in features:
            if evidence >= min_evidence and precision >= min_precision:
                features[min_evidence, min_precision] += math.tanh(
                    100 * term_counts[term] / (len(words) + 50)
                )
    return sigmoid(
        np.log1p(list(features.values())) @ model.scorer.weights + model.scorer.bias
    )


def reference_predict_language(model, text):
    if not any(map(str.isalpha, text)):
        return "und", 0
    normalized = regex.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    counts = np.zeros(2**13)
    for end in range(1, len(normalized) + 1):
        for width in (2, 3, 4):
            ngram = int.from_bytes(normalized[max(end - width, 0) : end])
            counts[ngram * 0x9E3779B1 % 2**32 >> 19] += 1

    def predict_one_vs_one(classifier):
        margins = {label: [math.inf] for label in classifier.classes}
        for (first, second), weights in zip(
            combinations(classifier.classes, 2), classifier.weights.T
        ):
            margins[first].append(np.sqrt(counts / counts.sum()) @ weights)
            margins[second].append(-margins[first][-1])
        best_label = max(
            margins, key=lambda x: (sum(m > 0 for m in margins[x]), min(margins[x]))
        )
        return best_label, sigmoid(4 * min(margins[best_label]))

    family, family_confidence = predict_one_vs_one(model.families)
    lang, confidence = predict_one_vs_one(model.languages[family])
    return lang, family_confidence * confidence


@pytest.mark.parametrize(
    ("model_type", "unusual", "label_of_unusual", "plain"),
    [
        (quality.QualityModel, junk, 0, plain_quality),
        (toxicity.ToxicityModel, insulting, 1, plain_toxicity),
    ],
)
def test_scores_match_reference(spark, model_type, unusual, label_of_unusual, plain):
    rows = rows_from_texts(
        unusual(n) if n % 7 == 0 else random_text(n, 40 + n % 90) for n in range(700)
    )
    labels = [(n, int((n % 7 == 0) == label_of_unusual)) for n in range(0, 700, 2)]
    model = model_type.fit(
        create_corpus_df(spark, rows), create_label_df(spark, labels), "mark"
    )
    for text, score in model.score(create_corpus_df(spark, rows_from_texts(TEXTS)))[
        "text", "score"
    ].collect():
        assert score == pytest.approx(plain(model, text or ""), rel=1e-4, abs=1e-9)


def test_language_predictions_match_reference(spark):
    rows = [
        (n, random_text(n, 25, SYLLABLES[lang]), lang, "a")
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    model = language.LanguageModel.fit(create_corpus_df(spark, rows))
    predictions_df = model.predict(create_corpus_df(spark, rows_from_texts(TEXTS)))
    for text, lang_pred, score in predictions_df[
        "text", "lang_pred", "score"
    ].collect():
        assert (
            lang_pred,
            pytest.approx(score, rel=1e-4),
        ) == reference_predict_language(model, text or "")
