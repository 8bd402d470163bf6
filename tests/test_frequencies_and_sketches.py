"""Tests for exact frequency statistics and sketches, using small, hand-checkable streams."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame, create_item_df, sorted_rows, run_sql
from tritally.arguments import MAX_LONG, MIN_LONG, ItemRange
from tritally.functions.hashing import MAX_PRIME
from tritally.jobs import summaries
from tritally.operators import frequencies, ranges, sketch_accuracy
from tritally.operators.sketch_uses import estimate_join_sizes
from tritally.operators.sketches import Sketch, SketchSpec, merge_sketches
from tritally.sources.tables import SCHEMAS

ITEMS = [1, 2, 1, 3, 9, 1, 2, 4, 3, 1, 0, 5, None]
BUCKET_PAIRS = ((1, 0), (3001, 5), (5003, 17))
SIGN_PAIRS = ((4099, 123), (757, 6007), (7333, 42))


@pytest.fixture
def freqs(spark):
    """Return a DataFrame of items 1 to 5 with frequencies 4, 2, 2, 1 and 1."""
    in_range_df = frequencies.filter_items_in_range(
        create_item_df(spark, ITEMS), ItemRange(1, 5)
    )
    return frequencies.count_frequencies(in_range_df)


def build_sketch(spark, items, spec):
    return Sketch.build(frequencies.to_unit_counts(create_item_df(spark, items)), spec)


@pytest.mark.parametrize(
    ("bounds", "expected"), [((1, 5), (12, 10, 5)), ((100, 200), (12, 0, 0))]
)
def test_stream_lengths_use_inclusive_range_bounds(spark, bounds, expected):
    freqs_df = frequencies.count_frequencies_with_overflow(
        create_item_df(spark, ITEMS), ItemRange(*bounds)
    )
    assert_rows(frequencies.lengths(freqs_df), [expected])


def test_heavy_hitters_include_ties_but_top_items_do_not(freqs):
    assert_rows(frequencies.find_heavy_hitters(freqs, 2), [(1, 4), (2, 2), (3, 2)])
    assert_rows(frequencies.top_items(freqs, 2), [(1, 1, 4), (2, 2, 2)])
    kth_largest_df = frequencies.get_kth_largest_frequencies(freqs, [1, 2, 3, 4, 10])
    assert_rows(kth_largest_df, [(1, 4), (2, 2), (3, 2), (4, 1), (10, 1)])


@pytest.mark.parametrize(
    ("depth", "signed", "counters", "estimates", "error"),
    [
        (2, True, [-2, 3, 3, 3, -4, 1], [3, 3.5, 3, -1, 0], 1 / 2),
        (3, True, [-2, 3, 3, 3, -4, 1, -1, -6, -3], [3, 3, 4, 1, 1], 7 / 12),
        (2, False, [2, 5, 3, 5, 4, 1], [5, 3, 2, 1, 3], 1 / 4),
        (3, False, [2, 5, 3, 5, 4, 1, 1, 6, 3], [5, 3, 2, 1, 1], 1 / 4),
    ],
)
def test_small_sketches_match_hand_computed_values(
    freqs, depth, signed, counters, estimates, error
):
    spec = SketchSpec(3, BUCKET_PAIRS[:depth], SIGN_PAIRS[:depth] if signed else ())
    sketch = Sketch.build(freqs, spec)
    assert [counter for *_, counter in sorted_rows(sketch.cells)] == counters
    assert [
        estimate for *_, estimate in sorted_rows(sketch.with_estimate(freqs))
    ] == estimates
    report_df = sketch_accuracy.accuracy(freqs, sketch, k=2).drop("f2_point")
    assert_rows(report_df, [(error, 26, 0.26, sum(x * x for x in estimates) / 100)])
    cell_sum_df = sketch_accuracy.estimate_f2_from_cells(sketch).select("f2_cell_sum")
    assert_rows(cell_sum_df, [(sum(x * x for x in counters),)])


def test_second_moments_are_exact_beyond_64_bits(spark):
    large_freq = 10**14 + 1
    freqs_df = frame(spark, [(7, large_freq)], frequencies.COUNT_SCHEMA)
    specs = SketchSpec.count_sketch(5, 8), SketchSpec.count_min(5, 8)
    moments_df = sketch_accuracy.compare_second_moments(freqs_df, *specs)
    assert_rows(
        moments_df, [(large_freq**2, large_freq**2, large_freq**2, 5 * large_freq**2)]
    )


def test_larger_prime_avoids_hash_collisions_of_default_prime(spark):
    items = [5] * 9 + [5 + 8191]
    probes_df = create_item_df(spark, [5, 5 + 8191, 5 + 8191, None])
    for prime, (first_estimate, second_estimate) in (
        (8191, (10, 10)),
        (MAX_PRIME, (9, 1)),
    ):
        sketch = build_sketch(spark, items, SketchSpec.count_min(7, 64, prime=prime))
        expected = [
            (5, first_estimate),
            (8196, second_estimate),
            (8196, second_estimate),
            (None, None),
        ]
        assert_rows(sketch.with_estimate(probes_df), expected)


def test_merging_stored_sketches_matches_sketch_of_combined_items(spark, tmp_path):
    spec = SketchSpec.count_sketch(3, 4, seed=1)
    paths = [str(tmp_path / name) for name in ("first", "second")]
    for path, items in zip(paths, (ITEMS[:5], ITEMS[5:]), strict=True):
        summaries.save_sketch(build_sketch(spark, items, spec), path)
    merged = summaries.merge_stored_sketches(spark, *paths)
    assert merged.spec == spec
    assert_rows(merged.cells, sorted_rows(build_sketch(spark, ITEMS, spec).cells))


@pytest.mark.parametrize(
    "other",
    [
        SketchSpec.count_sketch(3, 5),
        SketchSpec.count_sketch(2, 4),
        SketchSpec.count_sketch(3, 4, seed=1),
        SketchSpec.count_min(3, 4),
    ],
    ids=["width", "depth", "hashes", "kind"],
)
def test_merge_rejects_sketches_with_different_parameters(spark, tmp_path, other):
    sketches = [
        build_sketch(spark, [1], spec)
        for spec in (SketchSpec.count_sketch(3, 4), other)
    ]
    with pytest.raises(ValueError, match="cannot merge"):
        merge_sketches(*sketches)
    paths = [str(tmp_path / name) for name in ("first", "second")]
    for sketch, path in zip(sketches, paths, strict=True):
        summaries.save_sketch(sketch, path)
    with pytest.raises(ValueError, match="cannot merge"):
        summaries.merge_stored_sketches(spark, *paths)


def test_power_law_fit_recovers_exponent(spark):
    rows = [(1, rank, 3600 // rank**2) for rank in range(1, 7)]
    rows += [(2, item, 7) for item in range(500)] + [(3, 0, 9)]
    freqs_df = frame(spark, rows, f"port bigint, {frequencies.COUNT_SCHEMA}")
    expected = [(1, 6, 2, math.log(3600)), (2, 500, 0, math.log(7))]
    assert_rows(frequencies.fit_power_law(freqs_df, ["port"]), expected)


@pytest.mark.parametrize("query", ["distinct_items_approximate"])
def test_distinct_estimates_are_within_five_percent(data_dir, result):
    exact_sql = """
        SELECT port, count(*), count(DISTINCT item)
        FROM item_feed WHERE item IS NOT NULL GROUP BY port"""
    estimates = sorted_rows(result)
    for actual, expected in zip(
        estimates, sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= 0.05 * expected[2] + 2


def test_disjoint_streams_have_zero_join_size(spark):
    freqs_df = frame(
        spark,
        [(1, 1, 2), (2, 1, 3), (3, 2, 5)],
        "port bigint, item bigint, freq bigint",
    )
    join_sizes_df = estimate_join_sizes(
        freqs_df, SketchSpec.count_sketch(3, 4096), "port"
    )
    assert_rows(join_sizes_df, [(1, 2, 6, 6), (1, 3, 0, 0), (2, 3, 0, 0)])


def test_range_counts_are_exact_at_power_of_two_boundaries(spark):
    boundaries = [sign * 2**bits for sign in (-1, 1) for bits in (0, 4, 5, 32, 60)]
    items = sorted(
        {MIN_LONG, MAX_LONG, *(x + offset for x in boundaries for offset in (-1, 0, 1))}
    )
    index_ranges = list(itertools.combinations_with_replacement(range(len(items)), 2))
    rows = [
        (request_id, 1, items[first], items[last], 1)
        for request_id, (first, last) in enumerate(index_ranges)
    ]
    feed_df = create_item_df(spark, items).withColumn("port", F.lit(1))
    reports_df = ranges.build_range_reports(
        feed_df, frame(spark, rows, SCHEMAS["range_requests"])
    )
    expected = [
        (request_id, last - first + 1)
        for request_id, (first, last) in enumerate(index_ranges)
    ]
    assert_rows(reports_df.select("request_id", "n_distinct"), expected)


@pytest.mark.parametrize("query", ["range_counts_approximate"])
def test_range_estimate_error_is_within_one_percent_of_port_total(data_dir, result):
    exact_sql = """
        SELECT request_id, count(item), count(*) FILTER (item BETWEEN range_left AND range_right)
        FROM range_requests LEFT JOIN item_feed USING (port)
        WHERE port IS NOT NULL AND range_left <= range_right GROUP BY request_id"""
    estimates = sorted_rows(result)
    for actual, expected in zip(
        estimates, sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert 0 <= actual[2] <= expected[1]
        assert abs(actual[2] - expected[2]) <= 0.01 * expected[1] + 1


def test_range_summaries_stay_compact_and_resolve_hot_item_with_large_id(spark):
    hot_item, n_rows = 2**60 + 1, 900_000
    item_col = F.when(F.col("id") % 3 == 0, hot_item).otherwise(hot_item + F.col("id"))
    summaries_df = ranges.summarize_ports(
        spark.range(n_rows).select(F.lit(1), item_col).toDF("port", "item")
    )
    assert summaries_df.select(F.length("summary")).first()[0] < 150_000
    query_ranges = [(0, hot_item - 1), (hot_item, hot_item), (hot_item + 1, 2**62)]
    rows = [
        (request_id, 1, *bounds, 1) for request_id, bounds in enumerate(query_ranges)
    ]
    estimates_df = ranges.estimate_range_counts(
        summaries_df, frame(spark, rows, SCHEMAS["range_requests"])
    )
    estimates = [estimate for *_, estimate in sorted_rows(estimates_df)]
    assert estimates == pytest.approx([0, 300_000, 600_000], abs=0.01 * n_rows)
