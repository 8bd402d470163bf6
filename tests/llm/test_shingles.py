"""Tests for shingle set ID assignment and partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    get_executed_plan,
    frame,
    sorted_rows,
    session_settings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    rows_from_texts,
    random_text,
)
from tritally import settings
from tritally.llm.shingles import ShingledCorpus, _hash_set_ids


def test_set_id_hash_matches_between_spark_and_numpy(spark):
    ids = [-(2**63), -(2**33) - 1, -1, 0, 1, 2**31 - 1, 2**63 - 1]
    hashed_df = frame(spark, zip(ids), "id bigint").select(
        "id", _hash_set_ids(F.col("id"))
    )
    assert_rows(hashed_df, zip(ids, _hash_set_ids(np.array(ids)).tolist()))


@pytest.mark.parametrize("step", [1, -1, 10, 1000, 2**33])
@pytest.mark.parametrize("n_buckets", [2, 5, 64, 100])
def test_evenly_spaced_ids_do_not_skew_buckets(step, n_buckets):
    bucket_sizes = np.bincount(
        _hash_set_ids(np.arange(100_000) * step) % n_buckets, minlength=n_buckets
    )
    assert bucket_sizes.max() < 1.2 * bucket_sizes.mean()


def test_set_ids_are_unique_regardless_of_doc_ids(spark):
    sets = ShingledCorpus.of(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (-1, "minus one", "en", "a")]), 5
    ).sets
    ids = [set_id for (set_id,) in sorted_rows(sets.rows.select("set_id"))]
    assert len(set(ids)) == len(ids) == 12
    assert [set_id for set_id in ids if set_id >= 0] == [6, 7, 8, 9, 2**63 - 1]


def test_corpus_above_broadcast_limit_avoids_shuffle_with_few_duplicates(spark):
    texts = [random_text(n, 20) for n in range(500)]
    low_broadcast_conf = {
        settings.MAX_BROADCAST_VALUES: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, low_broadcast_conf):
        examples_df = ShingledCorpus.of(
            create_corpus_df(spark, rows_from_texts(texts + texts[:3])), 5
        )._examples()
        assert "hashpartitioning(lookup_id" not in get_executed_plan(examples_df)
        assert_rows(examples_df.select("text"), zip(texts))
