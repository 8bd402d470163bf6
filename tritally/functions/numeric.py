"""Aggregates and array statistics with exact arithmetic and defined results on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def integer_divide(value: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", _to_column(value), F.lit(divisor))


def wide_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two integers as decimals, so the product stays exact beyond 64 bits."""
    return _to_column(left).cast(WIDE_INTEGER_TYPE) * _to_column(right)


def sum_of_squares(value: Column | str) -> Column:
    """Return the exact sum of squared integers, or 0 for empty input."""
    return total(wide_product(value, value))


def pair_count(size: Column | str) -> Column:
    """Return the number of unordered pairs, ``size`` choose 2."""
    size = _to_column(size)
    # Halve the even factor first, so the product cannot overflow if the result fits.
    return F.shiftright(size, 1) * (size - 1).bitwiseOR(1)


def normalize_second_moment(
    moment: Column | str, stream_length: Column | str
) -> Column:
    """Divide a second moment by the squared stream length. Returns null for an empty stream."""
    return F.try_divide(_to_column(moment).cast("double"), F.pow(stream_length, 2))


def relative_error(actual: Column | str, estimate: Column | str) -> Column:
    """Return ``|actual - estimate| / actual``, or null if ``actual`` is 0."""
    return F.try_divide(F.abs(_to_column(actual) - _to_column(estimate)), actual)


def array_median(values: Column | str) -> Column:
    """Return the median of a non-empty array, averaging the middle two if its length is even."""
    sorted_values = F.sort_array(values)
    length = F.size(values)
    lower = F.get(sorted_values, F.shiftright(length - 1, 1))
    upper = F.get(sorted_values, F.shiftright(length, 1))
    return (lower + upper) / 2
