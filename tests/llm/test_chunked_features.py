"""Test that chunked feature extraction limits task memory without changing results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    rows_from_texts,
    random_text,
    string_array,
)
from tritally.llm import arrays, jaccard, language, quality, shingles, toxicity

EXTRACTORS = {
    "shingles": lambda texts: shingles._compute_profiles(texts, 5).to_pylist(),
    "language": lambda texts: language.ngram_features(texts).tobytes(),
    "quality": lambda texts: quality.text_statistics(texts).tolist(),
    "toxicity": lambda texts: toxicity._compute_density_maps(texts).to_pylist(),
}
PARTS = [
    "a",
    "a ",
    "b ",
    "Été ",
    "İ",
    "x-y ",
    "日本語。",
    "😀",
    "12 ",
    " ",
    "\n",
    "?! ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=30).map("".join), min_size=1, max_size=9
)


@pytest.mark.parametrize("name", EXTRACTORS)
@settings(deadline=None, max_examples=60)
@given(texts=TEXTS, size=st.integers(1, 12))
@example(texts=["", " ", ""], size=1)
@example(texts=["a b c d e f g"] * 9 + ["a b", "", "a b c d e"], size=3)
def test_features_are_independent_of_chunk_boundaries(name, texts, size):
    expected = EXTRACTORS[name](string_array(texts))
    with patch.object(arrays, "_CHUNK_VALUES", size):
        assert EXTRACTORS[name](string_array(texts)) == expected


@pytest.mark.parametrize("name", EXTRACTORS)
def test_peak_memory_is_small_multiple_of_text_size(name):
    words = np.random.default_rng(1).choice(random_text(1, 3000).split(), 2_000_000)
    texts = string_array([" ".join(words.tolist())])
    tracemalloc.start()
    try:
        EXTRACTORS[name](texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * texts.nbytes


def test_jaccard_compares_full_sets_across_postings_chunks(spark):
    n_words = shingles._POSTINGS_CHUNK_SIZE + 100_000
    words = list(map(str, np.random.default_rng(1).integers(1000, size=n_words)))
    # Jaccard similarity to the first text is 0.81 for the second and 0.79 for the third.
    texts = [words, words[: n_words * 81 // 100], words[-(n_words * 79 // 100) :]]
    deduplicated_df = jaccard.drop_near_duplicates(
        create_corpus_df(spark, rows_from_texts(map(" ".join, texts)))
    )
    assert sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect()) == [
        0,
        2,
    ]
