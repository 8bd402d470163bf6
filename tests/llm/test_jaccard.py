"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    rows_from_texts,
    random_text,
)
from tritally import settings
from tritally.llm import jaccard
from tritally.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tritally.llm.shingles import HASH_BITS, ShingledCorpus
from tritally.llm.signatures import PrefixScheme


def expected_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_components(rows, width=5, percent=80):
    shingle_sets = [expected_shingles(row[1], width) for row in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def generate_near_duplicate_texts(seed):
    """Generate edit chains that cross the similarity threshold and texts that share only a long passage."""
    rng = random.Random(seed)
    passage = random_text(99, 60)
    texts = [random_text(n, rng.choice([3, 8, 20, 60, 300])) for n in range(30)]
    texts += [f"{passage} {random_text(100 + n, n % 20)}" for n in range(60)]
    for n in range(400):
        words = replace_random_words(rng.choice(texts), rng.randint(0, 1), n).split()
        texts.append(" ".join(words[: max(1, len(words) - rng.randint(0, 4))]))
    return texts


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold):
    rng = np.random.default_rng(1)
    scheme = PrefixScheme(threshold, (2, 4))
    for _ in range(600):
        n_common = int(2 ** rng.uniform(0, 8))
        n_differing = int(n_common / threshold) - n_common
        magnitudes = rng.integers(rng.integers(1, 5), 6, n_common + n_differing)
        tokens = magnitudes << HASH_BITS | rng.integers(
            0, 2**HASH_BITS, len(magnitudes)
        )
        # In the worst case, the differing tokens are the rarest ones.
        tokens = np.sort(tokens) if rng.random() < 0.7 else tokens
        exclusive_parts = np.split(
            tokens[:n_differing], [rng.integers(0, n_differing + 1)]
        )
        sizes = [n_common + len(exclusive) for exclusive in exclusive_parts]
        eligible_signatures = []
        for exclusive, size, other_size in zip(exclusive_parts, sizes, reversed(sizes)):
            shared_tokens = np.sort(
                [*exclusive[rng.integers(0, 3) :], *tokens[n_differing:]]
            )
            signatures, max_sizes = scheme.signatures(shared_tokens, size)
            eligible_signatures.append(set(signatures[max_sizes >= other_size]))
        assert eligible_signatures[0] & eligible_signatures[1]


def test_signature_count_is_linear_for_frequent_tokens():
    tokens = np.sort(
        20 << HASH_BITS | np.random.default_rng(1).integers(0, 2**HASH_BITS, 60_000)
    )
    signatures, _ = PrefixScheme(Fraction(4, 5)).signatures(tokens, len(tokens))
    assert len(tokens) / 5 < len(signatures) < 5 * len(tokens)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_labels_all_rows_and_keeps_one_per_component(spark, rows):
    docs = create_corpus_df(spark, rows)
    expected = expected_components(rows)
    assert_rows(find_near_duplicates(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_rows(deduped_df.select("doc_id", "text", "lang", "source"), expected_rows)


def test_handles_edit_chains_and_shared_passages(spark):
    rows = rows_from_texts(generate_near_duplicate_texts(1))
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(bucket_shingles=5000)
    )
    assert_rows(result_df, expected_components(rows))


def test_each_bucket_gets_its_own_partition(spark):
    rows = rows_from_texts(f"{random_text(1, 30)} {n}" for n in range(400))
    shingled = ShingledCorpus.of(create_corpus_df(spark, rows), 5)
    for n_buckets in (5, settings.get_shuffle_partitions(spark)):
        shingles_per_bucket = shingled.sets.stats["n_shingles"] // n_buckets + 1
        sets_df = shingled.shared_tokens(Fraction(4, 5), shingles_per_bucket)
        partition_sizes = [
            count
            for _, count in sets_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (len(partition_sizes), sum(partition_sizes)) == (n_buckets, len(rows))


@pytest.mark.usefixtures("shuffled_joins")
def test_finds_edges_missed_by_pivot_comparisons(spark, monkeypatch):
    label_components_spy = Mock(wraps=jaccard.label_components)
    monkeypatch.setattr(jaccard, "label_components", label_components_spy)
    rng = random.Random(2)
    rows = rows_from_texts(
        " ".join(map(str, rng.sample(range(26), 9 + n % 4))) for n in range(500)
    )
    config = SimilarityConfig(width=1, threshold=0.7, class_magnitudes=(2, 7))
    result_df = find_near_duplicates(create_corpus_df(spark, rows), config)
    assert_rows(result_df, expected_components(rows, width=1, percent=70))
    assert label_components_spy.call_count == 2


def test_avoids_all_pairs_comparison_of_large_similar_clusters(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    # The two originals have a similarity of 0.74, so their near-duplicates share many signatures.
    originals = [f"{random_text(1, 172)} {random_text(seed, 29)}" for seed in (2, 3)]
    rows = rows_from_texts(
        [
            *originals,
            *(replace_random_words(originals[n % 2], 2, n) for n in range(3000)),
        ]
    )
    result_df = find_near_duplicates(create_corpus_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, [(n, n % 2) for n in range(len(rows))])
    assert sum(candidate_counts) < 10 * len(rows)
