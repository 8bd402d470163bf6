"""Run a corpus query from the command line and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tritally.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tritally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("``", "")
        )
        query_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        query_parser.add_argument("output", help="a new folder for the result")
        query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"tritally {args.query.__name__}"
    ).getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
