"""Tests for hashing, parsing and exact arithmetic against pure Python reference implementations."""

import math
import re
import statistics
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame, create_item_df, sorted_rows
from tests.invented_tables import INVALID_INTEGERS, EDGE_CASE_INTEGERS
from tritally.arguments import MAX_LONG, MIN_LONG, ItemRange, require_positive
from tritally.functions import hashing, numeric, parsing

LONGS = st.integers(MIN_LONG, MAX_LONG)
# Generated strings that match or nearly match the accepted integer format.
INTEGER_LIKE_STRINGS = st.one_of(
    st.text("0123456789+-.,e \t\r\n\x0b\x0c\x00\x1f\x7f\x85", max_size=6),
    st.from_regex(r"\s?[+-]?0{0,3}92233720368547758[0-9]{2}\s?", fullmatch=True),
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def reference_parse_integer(text):
    if text is None or not re.fullmatch(r"\s*[+-]?0*\d{1,19}\s*", text, re.ASCII):
        return None
    return int(text) if MIN_LONG <= int(text) <= MAX_LONG else None


@few_examples
@given(
    st.lists(LONGS, max_size=50),
    st.sampled_from([8191, hashing.MAX_PRIME]),
    st.integers(0, 99),
)
@example(EDGE_CASE_INTEGERS, hashing.MAX_PRIME, 0)
def test_affine_hash_is_exact_for_all_64_bit_values(spark, values, prime, seed):
    (hash_fn,) = hashing.affine_colorings(32, 1, seed, prime)
    expected = [(x, (hash_fn.a * x + hash_fn.b) % prime % 32) for x in values]
    assert_rows(create_item_df(spark, values).select("item", hash_fn("item")), expected)


def test_random_hash_is_uniform_on_values_that_collide_under_affine_hash(spark):
    buckets_df = spark.range(4000).select(hashing.RandomHash(4)(F.col("id") * 8191 * 4))
    bucket_sizes = Counter(sorted_rows(buckets_df))
    assert len(bucket_sizes) == 4
    assert all(abs(size - 1000) < 3 * math.sqrt(4000) for size in bucket_sizes.values())


def test_coefficients_are_deterministic_and_extend_standard_pairs():
    pairs = hashing.generate_coefficient_pairs(9)
    assert pairs[:5] == hashing.STANDARD_BUCKET_PAIRS
    assert pairs == hashing.generate_coefficient_pairs(12)[:9]
    assert len(set(pairs)) == 9


def test_coefficients_differ_by_seed_and_between_bucket_and_sign_hashes():
    bucket_pairs = hashing.generate_coefficient_pairs(5, seed=1)
    sign_pairs = hashing.generate_coefficient_pairs(
        5, seed=1, standard=hashing.STANDARD_SIGN_PAIRS
    )
    assert (
        len(
            {*bucket_pairs, *sign_pairs, *hashing.generate_coefficient_pairs(5, seed=2)}
        )
        == 15
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: hashing.AffineHash(0, 1, 4),
        lambda: hashing.AffineHash(1, 8191, 4),
        lambda: hashing.AffineHash(1, 1, 4, prime=2**61 - 1),
        lambda: hashing.AffineHash(1, 1, 4, prime=8192),
        lambda: hashing.affine_colorings(4, 5, prime=1),
        lambda: hashing.affine_colorings(0, 5),
        lambda: hashing.independent_colorings(4, 0),
        lambda: require_positive(k=1.5),
        lambda: require_positive(k=True),
        lambda: ItemRange(3, 2),
        lambda: ItemRange(0, 2**63),
    ],
)
def test_invalid_arguments_are_rejected(make):
    with pytest.raises(ValueError):
        make()


@few_examples
@given(st.lists(INTEGER_LIKE_STRINGS, min_size=40, max_size=80))
@example(
    [
        None,
        *INVALID_INTEGERS,
        " +007\r",
        "-0",
        "0" * 3000 + "1",
        str(MIN_LONG),
        str(MAX_LONG),
    ]
)
def test_parse_integer_accepts_only_64_bit_integers_with_optional_padding(spark, texts):
    lines_df = frame(spark, [(text,) for text in texts], "line string")
    parsed_df = lines_df.select("line", parsing.parse_integer(F.col("line")))
    assert_rows(parsed_df, [(text, reference_parse_integer(text)) for text in texts])


@pytest.mark.parametrize("values", [[7], [2, 1], [-3, 9, 0], [4, -1, -2, 8]])
def test_array_median_averages_two_middle_values(spark, values):
    median_df = spark.range(1).select(numeric.array_median(F.lit(values)))
    assert_rows(median_df, [(statistics.median(values),)])


def test_sum_of_squares_is_exact_beyond_64_bits(spark):
    values = [MAX_LONG, 10**15 + 1, 3]
    result_df = create_item_df(spark, values).agg(numeric.sum_of_squares("item"))
    assert_rows(result_df, [(sum(x * x for x in values),)])


def test_pair_count_is_exact_up_to_largest_64_bit_result(spark):
    sizes = [0, 1, 2, 3, 4, 5, 2**32 - 1, 2**32]
    pair_counts_df = create_item_df(spark, sizes).select(
        "item", numeric.pair_count("item")
    )
    assert_rows(pair_counts_df, [(size, math.comb(size, 2)) for size in sizes])
