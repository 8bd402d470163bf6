"""Strict parsing of integers in text.

A plain cast also accepts control characters as padding, and the CSV reader skips blank lines and
turns missing fields into nulls. Text is therefore validated with a regex before it is cast. The
patterns use possessive quantifiers, so matching stays linear even on lines with thousands of digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, with optional surrounding ASCII whitespace.
_INTEGER_PATTERN = r"\s*+[+-]?+[0-9]++\s*+"


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("long"))


def parse_integer_pair(text: Column) -> tuple[Column, Column]:
    """Parse ``first,second`` into two integers. At least one is null if the text is invalid."""
    is_well_formed = text.rlike(rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN}\z")
    return (
        F.when(is_well_formed, F.substring_index(text, ",", 1).try_cast("long")),
        F.when(is_well_formed, F.substring_index(text, ",", -1).try_cast("long")),
    )


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"\A\s*+\z")


def has_two_fields(text: Column) -> Column:
    """Return true if the text contains exactly one comma."""
    return text.rlike(r"\A[^,]*+,[^,]*+\z")
