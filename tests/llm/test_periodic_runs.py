"""Tests for periodic run detection against a brute-force search over all periods and positions."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    rows_from_texts,
    random_text,
    sha256,
    string_array,
    split_on_whitespace,
)
from tritally.llm.arrays import Ragged, split_words
from tritally.llm.periodic_runs import (
    RunCriteria,
    earlier_occurrences,
    find_runs,
    iter_diagonal_runs,
)
from tritally.llm.queries import summarize_runs


def expected_runs(words, criteria=RunCriteria()):
    codes = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // criteria.min_repeats + 1):
        is_match = np.concatenate(([False], codes[period:] == codes[:-period], [False]))
        spans = np.flatnonzero(np.diff(is_match)).reshape(-1, 2) + (0, period)
        is_long = np.diff(spans).ravel() >= max(
            criteria.min_length, criteria.min_repeats * period
        )
        for start, stop in spans[is_long].tolist():
            periods.setdefault((start, stop - start), period)
    return sorted(
        ((*span, min_period) for span, min_period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def expected_summary(doc_id, words):
    runs = expected_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(collapsed(words, runs)),
    )


def detect_runs(text, criteria=RunCriteria()):
    words, _ = split_words(string_array([text]))
    runs = iter_diagonal_runs(earlier_occurrences(words, criteria), criteria)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def fibonacci_words(n_words):
    previous, words = ["a"], ["a", "b"]
    while len(words) < n_words:
        previous, words = words, words + previous
    return words[:n_words]


nested_repeats = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=5),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 7)), max_size=3).map(
        lambda parts: [word for part, n_repeats in parts for word in part * n_repeats][
            :600
        ]
    ),
)


@settings(max_examples=400, deadline=None)
@given(nested_repeats, st.integers(1, 30), st.integers(3, 5))
def test_finds_all_nested_runs(words, min_length, min_repeats):
    criteria = RunCriteria(min_length, min_repeats)
    assert detect_runs(" ".join(words), criteria) == expected_runs(words, criteria)


@pytest.mark.parametrize("period", [1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 500])
def test_minimum_run_length_boundary(period):
    length = max(24, 3 * period)
    words = [f"w{i % period}" for i in range(length)]
    assert detect_runs(" ".join(["x", *words, "y"])) == [(1, length, period)]
    assert detect_runs(" ".join(["x", *words[:-1], "y"])) == []


@pytest.mark.parametrize(
    "words",
    [["a"] * 20_000, (["a"] * 199 + ["b"]) * 100, fibonacci_words(20_000)],
    ids=["one word", "broken", "fibonacci"],
)
def test_candidate_count_is_bounded_for_repetitive_texts(words):
    text = " ".join(words)
    n_candidates = sum(
        1
        for _ in earlier_occurrences(
            split_words(string_array([text]))[0], RunCriteria()
        )
    )
    assert n_candidates <= len(words) * np.log2(len(words))
    assert detect_runs(text) == expected_runs(words)


@pytest.mark.parametrize(
    "period", [1, 1000, 300_000], ids=["one word", "loop", "no loop"]
)
def test_earlier_occurrences_memory_is_bounded_for_long_text(period):
    n_words = 300_000
    pattern = np.random.default_rng(1).integers(3000, size=period, dtype=np.int32)
    words = Ragged.of_matrix(np.resize(pattern, (1, n_words)))
    tracemalloc.start()
    try:
        earlier_occurrences(words, RunCriteria())
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 55 * n_words


REPETITIVE_TEXTS = [
    "go " * 23,
    "go " * 23,
    "go " * 24,
    "Go go\t" * 12 + "\r\n end",
    "a " * 30 + "x " + "b " * 30,
    "a b " * 24 + "c " * 24,
    ("a " * 25 + "b ") * 4,
    "a " * 30 + "b a " * 20,
    "é é 日本 😀 " * 9,
    f"{random_text(7, 9000)} " * 4,
    *(
        " ".join(random.Random(seed).choices("ab", [12, 1], k=300))
        for seed in range(20)
    ),
]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + rows_from_texts(REPETITIVE_TEXTS), []],
    ids=["odd", "empty"],
)
def test_runs_and_summaries_match_reference(spark, rows):
    docs = create_corpus_df(spark, rows)
    result_df = find_runs(docs)
    assert set(result_df.columns) == {*docs.columns, "n_words", "runs", "collapsed"}
    for row in result_df.select("text", "n_words", "runs", "collapsed").collect():
        words = split_on_whitespace(row.text)
        assert (row.n_words, list(map(tuple, row.runs))) == (
            len(words),
            expected_runs(words),
        )
        assert row.collapsed == collapsed(words, row.runs)
    assert_rows(
        summarize_runs(docs),
        [expected_summary(row[0], split_on_whitespace(row[1])) for row in rows],
    )


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RunCriteria(min_repeats=2)
