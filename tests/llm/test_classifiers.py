"""Test held-out accuracy of the three classifiers on synthetic languages, junk text and insults."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows, get_executed_plan, frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    rows_from_texts,
    random_text,
)
from tritally.llm.language import LanguageModel
from tritally.llm.pu_learning import Trainer, TrainingSet, non_negative_risk
from tritally.llm.quality import QualityModel
from tritally.llm.queries import toxicity_scores
from tritally.llm.toxicity import Lexicon, ToxicityModel

SYLLABLES = {
    "de": "sch ung ein ver ich keit ü st en",
    "nl": "sch ing een ver ij heid oe st en",
    "es": "ción ado ll que os ñ la de ra",
    "pt": "ção ado lh que os nh da de ra",
    "xx": "ка ро ми те су ла",
}
INSULTS = ["zorgle", "Blarf!", "snerkish", "snerkling"]


def create_label_df(spark, labels):
    return frame(spark, labels, "doc_id bigint, mark int")


def junk(seed):
    words = random_text(seed, 80).split()
    styles = [
        [words[0]] * 80,
        [f"{x.upper()}!!!" for x in words],
        [f"{x} |" for x in words],
    ]
    return " ".join(styles[seed % 3])


def insulting(seed):
    rng = random.Random(seed)
    words = random_text(seed, 80).split()
    for position in rng.sample(range(80), 2):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def test_risk_is_clamped_and_gradient_reverses_below_zero():
    is_positive = np.array([True, False, False])
    risk, gradients = non_negative_risk(
        np.array([0.8, 0.8, 0.2]), is_positive, ~is_positive, 0.5
    )
    assert (risk, *gradients) == pytest.approx((0.2, -1, 0.5, 0.5))
    risk, gradients = non_negative_risk(
        np.array([0.8, 0.1, 0.1]), is_positive, ~is_positive, 0.5
    )
    assert (risk, *gradients) == pytest.approx((0.1, 0.5, -0.5, -0.5))


@pytest.mark.parametrize("prior", [0.1, 0.8])
def test_learns_classes_and_prior_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = np.arange(5000) < 1000
    true_labels = is_positive | (rng.random(5000) < prior)
    features = rng.standard_normal((5000, 4)) + 3 * (true_labels[:, None] - 0.5)
    scorer = Trainer(decay=1e-4).fit(features, is_positive, ~is_positive, prior=None)
    assert scorer.prior == pytest.approx(prior, abs=0.05)
    assert np.mean((scorer(features) >= 0.5) == true_labels) > 0.98


def test_training_set_is_bounded_and_ignores_invalid_labels(spark):
    docs = create_corpus_df(
        spark,
        rows_from_texts(map(str, range(500)))
        + [(7, "7", None, None)] * 500
        + EDGE_CASE_ROWS,
    )
    labels = [*((n, 1) for n in range(200)), (7, 0), (7, 1), (None, 1), (300, None)]
    training_set = TrainingSet.draw(
        docs, create_label_df(spark, labels), "mark", max_examples=20
    )
    assert all(10 <= size <= 20 for size in training_set.examples.stats.values())
    assert training_set.prior is None


@pytest.mark.parametrize(
    "with_negatives", [True, False], ids=["reviewed", "positives only"]
)
@pytest.mark.parametrize(
    ("model_type", "unusual", "label_of_unusual", "threshold"),
    [(QualityModel, junk, 0, 0.3), (ToxicityModel, insulting, 1, 0.5)],
)
def test_classifies_held_out_texts_accurately(
    spark, model_type, unusual, label_of_unusual, threshold, with_negatives
):
    rows = rows_from_texts(
        unusual(n) if n % 7 == 0 else random_text(n, 40 + n % 90) for n in range(2000)
    )
    true_labels = [int((n % 7 == 0) == label_of_unusual) for n in range(2000)]
    labels = [
        (n, true_labels[n])
        for n in range(0, 1500, 2)
        if with_negatives or true_labels[n]
    ]
    model = model_type.fit(
        create_corpus_df(spark, rows[:1500]), create_label_df(spark, labels), "mark"
    )
    scored = (
        model.score(create_corpus_df(spark, rows[1500:]))
        .select("doc_id", "score")
        .collect()
    )
    assert (
        sum((score >= threshold) == true_labels[doc_id] for doc_id, score in scored)
        >= 495
    )


def test_toxicity_query_has_high_recall_and_precision_on_held_out_texts(
    spark, tmp_path
):
    rows = rows_from_texts(
        insulting(n) if n % 7 == 0 else random_text(n, 40 + n % 90) for n in range(2500)
    )
    create_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = create_label_df(spark, [(n, int(n % 7 == 0)) for n in range(0, 2500, 2)])
    labels.toDF("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    held_out = toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    toxic_ids = {row.doc_id for row in held_out if row.doc_id % 7 == 0}
    flagged_ids = {row.doc_id for row in held_out if row.predicted}
    assert len(toxic_ids) >= 50 and len(toxic_ids & flagged_ids) >= 0.9 * max(
        len(toxic_ids), len(flagged_ids)
    )


def test_large_lexicon_includes_all_candidate_terms(spark):
    words = [[f"suspect{n}x{i}" for i in range(25)] for n in range(1000)]
    docs = create_corpus_df(
        spark, rows_from_texts([*map(" ".join, words), *["harmless"] * 9000])
    )
    labels = create_label_df(spark, [(n, int(n < 1000)) for n in range(10_000)])
    lexicon = Lexicon.of(TrainingSet.draw(docs, labels, "mark", max_examples=20_000))
    assert set(lexicon.terms.to_pylist()) >= {
        f"{word} " for text in words for word in text
    }


@pytest.mark.parametrize(
    ("model_type", "untrained"), [(QualityModel, 0.5), (ToxicityModel, 0.0)]
)
def test_scores_edge_case_rows_with_or_without_training_data(
    spark, model_type, untrained
):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    empty_df = create_corpus_df(spark, [])
    model = model_type.fit(
        docs, create_label_df(spark, [(1, 1), (8, 1), (11, 0), (None, 1)]), "mark"
    )
    scored = model.score(docs).select("text", "score").collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert len({(text or "", score) for text, score in scored}) == len(
        {x or "" for x, _ in scored}
    )
    assert model.score(empty_df).collect() == []
    untrained_model = model_type.fit(empty_df, create_label_df(spark, []), "mark")
    assert_rows(
        untrained_model.score(docs).select("score"),
        [(untrained,)] * len(EDGE_CASE_ROWS),
    )


def test_distinguishes_similar_languages_within_families(spark):
    languages = list(SYLLABLES) * 200
    rows = [
        (n, random_text(n, 25, SYLLABLES[lang]), lang, "a")
        for n, lang in enumerate(languages)
    ]
    model = LanguageModel.fit(create_corpus_df(spark, rows[:800]), max_examples=300)
    families = {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    }
    assert families == {
        "germanic": ["de", "nl"],
        "romance": ["es", "pt"],
        "only xx": ["xx"],
    }
    # Texts are not truncated, so the long Portuguese suffix outweighs the German prefix.
    mixed_text = f"{random_text(1, 2000, SYLLABLES['de'])} {random_text(2, 20_000, SYLLABLES['pt'])}"
    predictions_df = model.predict(
        create_corpus_df(spark, [*rows[800:], (0, mixed_text, "pt", "a")])
    )
    predictions = predictions_df.select("lang", "lang_pred", "score").collect()
    assert all(
        lang == lang_pred and 0.5 < score <= 1 for lang, lang_pred, score in predictions
    )
    assert get_executed_plan(predictions_df).count("over_texts(") == 1


@pytest.mark.parametrize(
    "training", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:4], []], ids=["odd", "one", "none"]
)
def test_language_is_undetermined_without_letters_or_training_data(spark, training):
    model = LanguageModel.fit(create_corpus_df(spark, training))
    predictions = (
        model.predict(create_corpus_df(spark, EDGE_CASE_ROWS))
        .select("text", "lang_pred", "score")
        .collect()
    )
    assert Counter(row.text for row in predictions) == Counter(
        row[1] for row in EDGE_CASE_ROWS
    )
    for text, lang_pred, score in predictions:
        if training and any(map(str.isalpha, text or "")):
            assert lang_pred in {row[2] for row in training} and 0 < score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)
    assert model.predict(create_corpus_df(spark, [])).collect() == []
