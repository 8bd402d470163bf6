"""Tests for fuse filters, snapshots and exact deduplication against a dict-based reference."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, rows_from_texts
from tritally.llm.exact_dedup import (
    Batch,
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    group_duplicates,
)
from tritally.llm.fuse_filter import FuseFilter


def expected_groups(rows):
    normalized = [(doc_id, (text or "").encode().lower()) for doc_id, text, *_ in rows]
    groups = defaultdict(list)
    for doc_id, text in normalized:
        groups[text].append(doc_id)
    kept_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (
            doc_id,
            kept_ids[text],
            len(groups[text]),
            doc_id == kept_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in normalized
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(n_keys) - n_keys // 2
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys]))
    assert fuse_filter.may_contain(keys).all()
    absent_keys = np.arange(100_000) + 10**12
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert n_keys < 200_000 or len(fuse_filter.fingerprints) < 1.2 * n_keys


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_groups_all_rows_and_keeps_one_per_group(spark, rows):
    docs = create_corpus_df(spark, rows)
    expected = expected_groups(rows)
    assert_rows(find_exact_duplicates(docs), expected)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_rows = {row for row, (*_, is_kept, _) in zip(rows, expected) if is_kept}
    assert_rows(deduped_df.select("doc_id", "text", "lang", "source"), expected_rows)


@pytest.mark.usefixtures("shuffled_joins")
def test_grouping_is_exact_with_key_collisions_and_skew(spark):
    rows = rows_from_texts(
        "Hot" if n % 3 == 0 else f"text {n % 700}" for n in range(1500)
    )
    batches = [
        Batch.digest(create_corpus_df(spark, rows[n::2]), key_bytes=1) for n in range(2)
    ]
    assert_rows(group_duplicates(batches), expected_groups(rows))


def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path):
    rows = rows_from_texts(
        [*map(str, range(3000)), *map(str, range(2990, 6000)), "new", "NEW"]
    )
    history_df = create_corpus_df(spark, rows[:3000])
    new_batch = Batch.digest(create_corpus_df(spark, rows[3000:]))
    Batch.digest(history_df, str(tmp_path)).seal(keys_per_filter=300)
    snapshot = Snapshot.open(history_df, str(tmp_path))
    assert 10 <= snapshot.screen(new_batch).count() <= 40
    assert snapshot.known_keys(new_batch).count() == 10
    assert_rows(
        group_duplicates([new_batch], history=[snapshot]), expected_groups(rows)[3000:]
    )
