"""Tests for per-source target sizes and the samples that approximate them."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.helpers import assert_rows, get_executed_plan, sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df
from tritally.llm.mixing import MixConfig, allocate_copies, mix
from tritally.llm.sampling import uniform


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes, weights, budget=1.0):
    """Allocate the budget by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        over_cap = {
            x: 3 * sizes[x]
            for x, weight in uncapped.items()
            if scale * weight > 3 * sizes[x]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def cycled_weights(sources):
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle((1, 2, 3)))
    )


def assert_near_targets(allocation, weights, budget=1.0):
    by_source = defaultdict(list)
    for row in allocation:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes, weights, budget).items():
        rows = by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2
        base_copies = int(target // sizes[source]) if sizes[source] else 0
        assert {row.copies for row in rows} <= {base_copies, min(base_copies + 1, 3)}


def generate_mixed_length_rows(docs_per_source):
    sources = (name for name, n in docs_per_source.items() for _ in range(n))
    return [
        (n, "w " * (5 + n % 2 * 75), "en", source) for n, source in enumerate(sources)
    ]


@pytest.mark.usefixtures("shuffled_joins")
def test_allocation_redistributes_capped_budget_and_is_deterministic(spark):
    docs_per_source = {"hot": 2000, "B": 3, "a": 150, "￮": 400, "😀": 30, None: 90}
    docs = create_corpus_df(spark, generate_mixed_length_rows(docs_per_source))
    config = MixConfig((1, 2, 3))
    allocation = allocate_copies(docs, config)
    assert_near_targets(allocation.collect(), cycled_weights(docs_per_source))
    assert_rows(
        allocate_copies(docs.drop(*docs.columns[4:]).repartition(5), config),
        sorted_rows(allocation),
    )


@pytest.mark.parametrize("budget", [0.5, 9])
def test_supports_named_weights_and_custom_budgets(spark, budget):
    docs = create_corpus_df(
        spark, generate_mixed_length_rows({"a": 300, "b": 50, "unlisted": 20, None: 80})
    )
    weights = {"a": 0.25, "b": 1.5, None: 1, "absent": 4}
    allocation = allocate_copies(docs, MixConfig(weights, budget)).collect()
    assert_near_targets(allocation, weights | {"unlisted": 0}, budget)


def test_sampling_rates_match_inclusion_probabilities(spark):
    config = MixConfig([1], budget=0.2, size_exponent=-0.5)
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "'a' AS source", "repeat('w ', 5 + id % 2 * 75) AS text"
    )
    rate_by_size = dict(
        allocate_copies(docs, config).groupBy("size").avg("copies").collect()
    )
    scale = 0.2 * (5 + 80) / (5**0.5 + 80**0.5)
    for size in (5, 80):
        assert rate_by_size[size] == pytest.approx(scale / size**0.5, abs=0.01)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_mix_replicates_rows_according_to_allocation(spark, rows):
    docs = create_corpus_df(spark, rows)
    config = MixConfig((1, 2, 3))
    allocation = allocate_copies(docs, config).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in allocation) == Counter(
        (doc_id, source, count_words(text)) for doc_id, text, _, source in rows
    )
    assert_near_targets(allocation, cycled_weights({row[3] for row in rows}))
    mixed_df = mix(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in allocation for _ in range(row.copies)],
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(mixed_df))


@pytest.mark.parametrize("arguments", [([],), ([1, -1],), ([1], -1), ([1], 1, 0)])
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)


def test_sample_matches_reference_pareto_sampling(spark):
    allocation = allocate_copies(
        create_corpus_df(
            spark, generate_mixed_length_rows({"a": 300, "b": 200, "c": 150})
        ),
        MixConfig([1, 2]),
    )
    rows = allocation.withColumn("draw", uniform("doc_id", "size")).collect()
    for source in "abc":
        source_rows = [row for row in rows if row.source == source and row.size]
        base_copies, remainder = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        scale = remainder / sum(row.size**0.75 for row in source_rows)
        odds = {row: 1 / (row.size**0.25 / scale - 1) for row in source_rows}
        for row in sorted(
            source_rows, key=lambda row: row.draw / (1 - row.draw) / odds[row]
        ):
            assert row.copies == base_copies + (row.size / 2 <= remainder)
            remainder -= row.size
