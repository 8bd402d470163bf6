"""Parse integer items from text lines. Supports both batch and streaming DataFrames.

Parsing replaces the ``line`` column with one row per ``token``. The ``item`` column is null if the
token is not a valid 64-bit integer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.parsing import parse_integer

LINE_SCHEMA = "line_id bigint, batch_id bigint, line string"


def parse_tokens(lines: DataFrame, packed: bool = False) -> DataFrame:
    """Parse each line as a single token or, if ``packed``, as space-delimited tokens.

    Packed tokens get a 0-based ``token_index``. An invalid token does not affect the rest of its
    line.
    """
    if packed:
        token_cols = F.posexplode_outer(F.split("line", " ")).alias(
            "token_index", "token"
        )
        tokens = lines.select("*", token_cols).drop("line")
    else:
        tokens = lines.withColumnRenamed("line", "token")
    # Use a generator to block predicate pushdown, which would otherwise parse each token again.
    return tokens.withColumn("item", F.explode(F.array(parse_integer(F.col("token")))))


def get_valid_items(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.col("item").isNotNull()).drop("token")


def get_invalid_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.col("item").isNull()).drop("item")


def parse_items(lines: DataFrame, packed: bool = False) -> DataFrame:
    """Parse lines into one row per ``item``, dropping invalid tokens."""
    return get_valid_items(parse_tokens(lines, packed))
