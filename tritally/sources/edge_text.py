"""Read and validate headerless text files with one edge ``u,v`` per line."""

import re
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.parsing import has_two_fields, is_blank, parse_integer_pair
from tritally.operators.graph import has_both_endpoints
from tritally.operators.joins import skew_safe_join, union_by_name
from tritally.storage.folders import Location
from tritally.storage.layouts import TextFolders
from tritally.storage.scratch import materialize
from tritally.storage.store import Store

# Parse errors in order of precedence. An invalid line is labeled with the first match.
PARSE_ERROR_TYPES = ("blank", "wrong_fields", "bad_number")


@dataclass(frozen=True)
class EdgeFiles:
    """Edge text files at a path or glob pattern.

    Each file is a separate dataset, named by its path relative to the input directory (for a glob,
    the last directory before any wildcard), so files with the same name do not collide. If
    ``dataset`` is set, all files are read as a single graph with that name. The files in a
    ``name=<dataset>.parts`` directory also form a single graph; compacted graphs use this layout.
    """

    path: str
    dataset: str | None = None


@dataclass(frozen=True)
class LoadedEdges:
    """The output directory of a load job, whose tables are read instead of the original text."""

    path: str


# Either class above, a file path, or a DataFrame with columns ``line_id, dataset, line``.
EdgeInput = EdgeFiles | LoadedEdges | str | DataFrame


def read_validated_lines(spark: SparkSession, source: EdgeInput) -> DataFrame:
    """Apply :func:`validate_edge_lines` to the input, raising an error if the input is missing.

    The text is read and parsed once, then materialized for reuse by all outputs. For invalid lines
    read from a ``file``, ``line_id`` is the 1-based line number.
    """
    if isinstance(source, LoadedEdges):
        store = Store(spark, source.path)
        return union_by_name(
            store.read("edges").select("dataset", "u", "v"), store.read("quarantine")
        )
    if isinstance(source, DataFrame):
        return materialize(
            validate_edge_lines(source.select("line_id", "dataset", "line"))
        ).rows
    files = source if isinstance(source, EdgeFiles) else EdgeFiles(source)
    return _add_invalid_line_numbers(
        materialize(validate_edge_lines(_scan(spark, files))).rows
    )


def _common_path_depth(location: Location) -> int:
    """Return the number of leading path segments shared by all input files."""
    segments = (
        location.file_system.makeQualified(location.hadoop_path)
        .toUri()
        .getPath()
        .split("/")
    )
    literal_prefix = list(
        takewhile(
            lambda segment: not re.search(r"[*?[{\\]", segment), filter(None, segments)
        )
    )
    return len(literal_prefix) - (
        location.is_file() and len(literal_prefix) == len(segments) - 1
    )


def _scan(spark: SparkSession, files: EdgeFiles) -> DataFrame:
    """Read each line with its ``file``, ``block`` and ``position`` (consecutive within a block)."""
    if not files.path or not (location := Location(spark, files.path)).has_matches():
        raise FileNotFoundError(f"no edge files at {files.path!r}")
    path = F.col("_metadata.file_path")
    prefix_pattern = rf"^[^/]*(//[^/]*)?(/+[^/]+){{{_common_path_depth(location)}}}/"
    # Paths are percent-encoded, but plus signs are literal and must be escaped before decoding.
    dataset_name = F.url_decode(
        F.replace(F.regexp_replace(path, prefix_pattern, ""), F.lit("+"), F.lit("%2B"))
    )
    grandparent_dir = F.regexp_replace(dataset_name, "([^/]*/)?[^/]*$", "")
    partition_key = TextFolders.key_of(path)
    dataset_name = F.when(partition_key.isNull(), dataset_name).otherwise(
        F.concat(grandparent_dir, partition_key)
    )
    return spark.read.text(str(files.path)).select(
        path.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        (dataset_name if files.dataset is None else F.lit(files.dataset)).alias(
            "dataset"
        ),
        F.col("value").alias("line"),
    )


def _add_invalid_line_numbers(validated_df: DataFrame) -> DataFrame:
    """Convert the positions of invalid lines to line numbers using per-block line counts."""
    block_keys = ["file", "block"]
    cumulative_window = Window.partitionBy("file").orderBy("block")
    offsets = materialize(
        validated_df.groupBy(*block_keys)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last"))
        .select(
            *block_keys,
            (F.sum("n_lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    is_invalid = F.col("problem").isNotNull()
    invalid_df = skew_safe_join(
        validated_df.where(is_invalid),
        offsets.rows,
        block_keys,
        table_rows=offsets.n_rows,
    )
    numbered_df = invalid_df.withColumn("line_id", F.col("position") + F.col("shift"))
    return union_by_name(validated_df.where(~is_invalid), numbered_df).drop(
        "block", "position", "shift"
    )


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``u, v`` or set its ``problem``. Only invalid lines keep their text."""
    line = F.col("line")
    u, v = parse_integer_pair(line)
    blank, wrong_fields, bad_number = PARSE_ERROR_TYPES
    error_type = F.when(is_blank(line), blank).when(~has_two_fields(line), wrong_fields)
    is_invalid = ~has_both_endpoints()
    # Use a generator to block predicate pushdown, which would otherwise parse each line again.
    parsed_df = lines.select(
        "*", F.inline(F.array(F.struct(u.alias("u"), v.alias("v"))))
    )
    return parsed_df.withColumns(
        {
            "problem": F.when(is_invalid, error_type.otherwise(bad_number)),
            "line": F.when(is_invalid, line),
        }
    )


def get_valid_edges(validated_df: DataFrame) -> DataFrame:
    """Return valid ``dataset, u, v`` rows, including duplicates, reversed edges and self-loops."""
    return validated_df.where(F.col("problem").isNull()).select("dataset", "u", "v")


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source location and error type."""
    invalid_df = validated_df.where(F.col("problem").isNotNull())
    source_cols = ["file"] if "file" in validated_df.columns else []
    return invalid_df.select("dataset", "line_id", "line", "problem", *source_cols)


def verdicts(validated_df: DataFrame) -> DataFrame:
    """Count valid lines and errors by type per dataset, marking error-free ones ``accepted``."""
    error_col = F.col("problem")
    return validated_df.groupBy("dataset").agg(
        F.count("*").alias("n_lines"),
        F.count_if(error_col.isNull()).alias("n_edges"),
        *(
            F.count_if(error_col == error_type).alias(f"n_{error_type}")
            for error_type in PARSE_ERROR_TYPES
        ),
        F.min(F.when(error_col.isNotNull(), F.col("line_id"))).alias(
            "first_bad_line_id"
        ),
        (F.count(error_col) == 0).alias("accepted"),
    )
