"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import re
import string
import tracemalloc
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, frame, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    rows_from_texts,
    random_text,
    string_array,
)
from tritally.llm import importance
from tritally.llm.importance import (
    SamplingConfig,
    NgramFeatures,
    rank_documents,
    resample,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TARGET_SYLLABLES = "zu xi qa wo"
TARGET_TEXTS = [random_text(seed, 40, TARGET_SYLLABLES) for seed in range(20)] + [
    None,
    "",
    "Été, ONE",
]


def words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def expected_buckets(text, features):
    tokens = words(text)
    widths = range(1, features.max_words + 1)
    ngrams = (tokens[i : i + n] for n in widths for i in range(len(tokens) - n + 1))
    return [
        zlib.crc32(" ".join(ngram).encode()) % features.n_buckets for ngram in ngrams
    ]


def expected_ranks(rows, target_texts, config=SamplingConfig()):
    n_buckets = config.features.n_buckets

    def get_buckets(text):
        return expected_buckets(text, config.features)

    source_counts = Counter(bucket for row in rows for bucket in get_buckets(row[1]))
    target_counts = Counter(
        bucket for text in target_texts for bucket in get_buckets(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    def score_document(doc_id, text):
        buckets = get_buckets(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        return [doc_id, len(buckets), weight, score, None, len(words(text))]

    results = [score_document(*row[:2]) for row in rows]
    eligible = [row for row in results if row[5] >= config.min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(
        eligible[: len(eligible) * config.percent // 100], start=1
    ):
        row[4] = rank
    return list(map(tuple, results))


def create_target_df(spark, texts):
    return frame(spark, [(text,) for text in texts], "text string")


@given(st.text("az09 ,_\x00\x7f\né日😀 "), st.integers(1, 9))
def test_word_offsets_are_independent_of_chunk_boundaries(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "_CHUNK_BYTES", chunk_bytes)
        offsets = importance.word_offsets(text.encode())
    assert offsets.tolist() == [
        list(match.span()) for match in re.finditer(WORD.encode(), text.encode())
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aZ9 ,\né日😀"), min_size=1), st.integers(1, 12), st.integers(1, 4)
)
def test_features_are_independent_of_section_boundaries(
    texts, section_bytes, max_words
):
    features = NgramFeatures(max_words)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(importance, "_SECTION_BYTES", section_bytes)
        n_words, packed = features._extract(string_array(texts)).flatten()
    assert n_words.to_pylist() == [len(words(text)) for text in texts]
    for text, buckets in zip(texts, features.unpack(packed), strict=True):
        assert sorted(buckets) == sorted(expected_buckets(text, features))


def test_feature_extraction_memory_is_bounded_for_long_text():
    texts = string_array([f"{random_text(1, 5000)} " * 200])
    tracemalloc.start()
    try:
        n_words, _ = NgramFeatures()._extract(texts).flatten()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_words.to_pylist() == [1_000_000]
    assert peak < 2 * texts.nbytes


@pytest.mark.parametrize(
    ("rows", "target", "draw"),
    [
        (EDGE_CASE_ROWS, TARGET_TEXTS, SamplingConfig(percent=50)),
        (
            EDGE_CASE_ROWS,
            TARGET_TEXTS,
            SamplingConfig(100, min_words=0, seed=7, features=NgramFeatures(3, 70_001)),
        ),
        (EDGE_CASE_ROWS, [], SamplingConfig(percent=0, features=NgramFeatures(2, 5))),
        (rows_from_texts([None, "", "..."]), TARGET_TEXTS, SamplingConfig()),
        ([], TARGET_TEXTS, SamplingConfig()),
    ],
    ids=["odd", "three words", "no target", "no words", "empty"],
)
def test_ranks_match_reference(spark, rows, target, draw):
    ranked_df = rank_documents(
        create_corpus_df(spark, rows), create_target_df(spark, target), draw
    )
    assert {dtype for _, dtype in ranked_df.dtypes} == {"bigint"}
    assert_rows(ranked_df, expected_ranks(rows, target, draw))


def test_score_ties_are_broken_by_smallest_id(spark):
    rows = rows_from_texts([random_text(1, 20)] * 3000)
    expected = expected_ranks(rows, TARGET_TEXTS)
    sampled_scores = [score for *_, score, rank, _ in expected if rank]
    assert len(set(sampled_scores)) < len(sampled_scores) == 300
    assert_rows(
        rank_documents(
            create_corpus_df(spark, rows), create_target_df(spark, TARGET_TEXTS)
        ),
        expected,
    )


def test_resample_favors_target_distribution_and_preserves_schema(spark):
    target_like_texts = [
        random_text(seed, 60, TARGET_SYLLABLES) for seed in range(100, 130)
    ]
    rows = rows_from_texts(
        target_like_texts + [random_text(seed, 60) for seed in range(270)]
    )
    docs = create_corpus_df(spark, rows)
    sampled_df = resample(docs, create_target_df(spark, TARGET_TEXTS))
    ids = [doc_id for (doc_id,) in sorted_rows(sampled_df.select("doc_id"))]
    assert sampled_df.dtypes == docs.dtypes
    assert ids == [row[0] for row in expected_ranks(rows, TARGET_TEXTS) if row[4]]
    # Uniform sampling would select three target-like documents on average.
    assert sum(doc_id < len(target_like_texts) for doc_id in ids) >= 10


def test_rejects_invalid_config():
    for make_config in (
        lambda: SamplingConfig(percent=101),
        lambda: NgramFeatures(max_words=0),
    ):
        with pytest.raises(ValueError):
            make_config()
