"""Tests for substring deduplication against a reference that tracks every window seen so far."""

import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, get_executed_plan, session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    rows_from_texts,
    random_text,
    string_array,
    split_on_whitespace,
)
from tritally import settings
from tritally.llm import substring_dedup
from tritally.llm.anchors import Shard
from tritally.llm.substring_dedup import remove_duplicate_substrings


def expected_dedup_rows(rows, window=20):
    """Yield ``doc_id, text, n_words, n_removed`` plus the starts and lengths of the removed spans."""

    def sort_key(row):
        hash_key = ":".join(
            str(part) for part in (row[0], row[1] or "") if part is not None
        )
        return -(2**63) if row[0] is None else row[0], zlib.crc32(hash_key.encode())

    seen = set()
    for doc_id, text, *_ in sorted(rows, key=sort_key):
        words = split_on_whitespace(text)
        is_removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                is_removed[start : start + window] = [True] * window
            seen.add(passage)
        deduped_text = " ".join(
            word for word, removed in zip(words, is_removed) if not removed
        )
        spans = [
            list(run)
            for removed, run in groupby(range(len(words)), is_removed.__getitem__)
            if removed
        ]
        yield doc_id, deduped_text, len(words), sum(is_removed), [
            span[0] for span in spans
        ], list(map(len, spans))


def assert_dedup_result(spark, rows, window=20, **options):
    result_df = remove_duplicate_substrings(
        create_corpus_df(spark, rows), window, **options
    )
    flattened_df = result_df.select(
        *result_df.columns[:4], "removed.start", "removed.length"
    )
    assert_rows(flattened_df, expected_dedup_rows(rows, window))


def unique_words(prefix, n_words):
    return " ".join(f"{prefix}.{i}" for i in range(n_words))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "blank", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    assert_dedup_result(spark, rows)


@pytest.mark.parametrize("n_shards", [1, 8])
def test_removes_only_duplicates_of_at_least_window_length_at_any_offset(
    spark, n_shards
):
    texts = []
    for length in (19, 20, 21, 45):
        for i, j in np.ndindex(11, 4):
            case_id = f"{length}.{i}.{j}"
            for side, offset in (("a", i), ("b", 3 * j)):
                prefix = unique_words(side + case_id, offset)
                suffix = unique_words(case_id + side, offset % 3)
                texts.append(f"{prefix}\n{unique_words(case_id, length)}\t{suffix}")
    with session_settings(spark, {settings.SHUFFLE_PARTITIONS: n_shards}):
        assert_dedup_result(spark, rows_from_texts(texts))


@pytest.mark.parametrize("window", [1, 2, 7, 12, 20])
def test_handles_two_word_vocabulary_with_many_anchors_per_block(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randrange(90))) for _ in range(150)
    ]
    rows = [(rng.randrange(-60, 60), text, None, None) for text in texts]
    assert_dedup_result(spark, rows, window, shard_bytes=400)


def test_handles_duplicates_near_duplicates_boilerplate_and_periodic_text(spark):
    original = random_text(1, 300)
    line = random_text(2, 15)
    passage = random_text(3, 60)
    texts = [original] * 100 + [
        replace_random_words(original, 4, seed) for seed in range(100)
    ]
    texts += [
        f"{random_text(n, n % 23)} {line} {random_text(-n, 9)} {passage}"
        for n in range(10, 210)
    ]
    texts += ["a " * 50_000, "a b c " * 500, original.upper(), f"{passage} x {passage}"]
    random.Random(0).shuffle(texts)
    assert_dedup_result(spark, rows_from_texts(texts), shard_bytes=20_000)


def test_preserves_requested_columns_and_shuffles_texts_once(spark, tmp_path):
    create_corpus_df(spark, rows_from_texts([random_text(1, 30)] * 2)).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    result_df = remove_duplicate_substrings(docs, keep=docs.columns)
    assert sorted(result_df.columns) == sorted(
        {*docs.columns, "n_words", "n_removed", "removed"}
    )
    selected_df = result_df.selectExpr(
        "doc_id", "n_removed", "source", "`odd.name`", "score[1]"
    )
    assert_rows(selected_df, [(0, 0, "a", 1, "extra"), (1, 30, "a", 1, "extra")])
    assert get_executed_plan(result_df).count("ReusedExchange") == 3


def test_false_positive_match_removes_nothing():
    shard = Shard(string_array([unique_words("x", 40)]), window=20)
    excerpts = shard.in_own_codes(
        string_array([f"{unique_words('x', 19)} y {unique_words('x', 9)}"])
    )
    assert not shard.extend(np.array([5]), np.array([5]), excerpts).any()


def test_shard_deduplicates_postings_and_merges_periodic_seeds():
    def get_postings_bytes(n_copies):
        ids = list(range(n_copies))
        docs = pa.table(
            {
                "lookup_id": ids,
                "checksum": ids,
                "text": [random_text(1, 100)] * n_copies,
            }
        )
        return (
            substring_dedup._DedupStages(20, 4)
            .post_blocks((pa.scalar(0),), docs)
            .nbytes
        )

    assert get_postings_bytes(1000) == get_postings_bytes(1)
    assert (
        len(Shard(string_array(["a b c " * 10_000]), window=20).own_seeds().start) == 1
    )
