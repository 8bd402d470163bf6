"""Command-line interface for running jobs and predefined queries.

The Spark session is configured by the environment, so pass cluster settings to ``spark-submit``.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import DEFAULT_PRIME, DEFAULT_SEED
from tritally.jobs import edge_compaction, edge_loading, triangle_counts
from tritally.plans.catalog import get_all_queries
from tritally.sources.edge_text import EdgeFiles, EdgeInput, LoadedEdges
from tritally.sources.item_text import LINE_SCHEMA
from tritally.sources.replay import Replay
from tritally.sources.streams import StreamSource
from tritally.storage.folders import Location
from tritally.storage.store import Store, save_table
from tritally.streaming import frequency_job
from tritally.streaming.ingest import ItemIngest

_MAX_PRINTED_ROWS = 50


def _select_args(args: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(args, name) for name in names}


def _show(df: DataFrame, vertical: bool = False) -> None:
    df.show(_MAX_PRINTED_ROWS, truncate=False, vertical=vertical)


def _print_row_counts(store: Store) -> None:
    for table in store.tables:
        print(f"{table}: {store.read(table).count()} rows")


def _get_edge_input(args: argparse.Namespace) -> EdgeInput:
    return (
        LoadedEdges(args.input) if args.loaded else EdgeFiles(args.input, args.dataset)
    )


def _load_edges(spark: SparkSession, args: argparse.Namespace) -> None:
    load_fn = (
        edge_loading.load_edges_strictly if args.strict else edge_loading.load_edges
    )
    store = load_fn(spark, _get_edge_input(args), args.output, args.partitions)
    if args.strict:
        _show(store.read("verdicts"))
    _print_row_counts(store)


def _compact_edges(spark: SparkSession, args: argparse.Namespace) -> None:
    store = edge_compaction.compact_edges(spark, _get_edge_input(args), args.output)
    _print_row_counts(store)
    print("edge files:", *store.folders("edges"))


def _run_triangles(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _select_args(args, "colors", "runs", "exact", "seed")
    _show(
        triangle_counts.report_triangles(
            spark, _get_edge_input(args), args.output, **options
        )
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _select_args(args, "colors", "runs", "balanced", "seed")
    _show(
        triangle_counts.report_colors_and_buckets(
            spark, _get_edge_input(args), args.output, **options
        )
    )


def _buckets(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _select_args(args, "buckets", "seed")
    _show(
        triangle_counts.report_buckets(
            spark, _get_edge_input(args), args.output, **options
        )
    )


def _run_four_cycles(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(triangle_counts.report_four_cycles(spark, _get_edge_input(args), args.output))


def _run_four_cliques(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(
        triangle_counts.report_four_cliques(spark, _get_edge_input(args), args.output)
    )


def _open_line_source(spark: SparkSession, args: argparse.Namespace) -> StreamSource:
    if not args.replay:
        return StreamSource.open(
            spark, args.format, args.source, LINE_SCHEMA, args.interval
        )
    if args.format in ("text", "socket") or args.interval:
        raise ValueError(
            "--replay needs a finished table with batch ids, such as --format parquet"
        )
    if not Location(spark, args.source).has_matches():
        raise FileNotFoundError(f"no recording at {args.source!r}")
    replay_df = spark.read.format(args.format).schema(LINE_SCHEMA).load(args.source)
    return Replay.of(replay_df, f"{args.output}/replay", name=args.source)


def _ingest_items(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ItemIngest(spark, args.output, args.packed)
    _print_row_counts(job.run(_open_line_source(spark, args), args.keep_commits).store)


def _run_sketch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _select_args(
        args, "depth", "width", "left", "right", "k", "threshold", "seed", "prime"
    )
    source = _open_line_source(spark, args)
    store = args.job(source, args.output, keep_commits=args.keep_commits, **options)
    _show(store.read("report"), vertical=True)
    if "top_items" in store.tables:
        _show(store.read("top_items").orderBy("place"))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_all_queries()[args.name](spark, args.data_dir)
    _show(save_table(result, args.output, args.name) if args.output else result)


def _read(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.output)
    if args.table:
        _show(store.read(args.table))
    elif store.tables:
        _print_row_counts(store)
    else:
        raise FileNotFoundError(f"no tables at {args.output!r}")


def _add_edge_commands(subparsers: argparse._SubParsersAction) -> None:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "input", help="a file, folder or glob of text files with one u,v per line"
    )
    io_parser.add_argument("output", help="the folder for the job's tables")
    input_group = io_parser.add_mutually_exclusive_group()
    input_group.add_argument(
        "--dataset", help="take all files as parts of one graph with this name"
    )
    input_group.add_argument(
        "--loaded", action="store_true", help="the input is what load-edges wrote"
    )
    coloring_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    coloring_parser.add_argument(
        "--colors", type=int, default=4, help="default: %(default)s"
    )
    coloring_parser.add_argument(
        "--runs", type=int, default=5, help="default: %(default)s"
    )

    load_parser = subparsers.add_parser(
        "load-edges", parents=[io_parser], help="load edge files into a table"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse every file with a bad line"
    )
    load_parser.add_argument(
        "--partitions",
        type=int,
        nargs="?",
        const=edge_loading.DEFAULT_PARTITIONS,
        help="store the edges in so many partitions by first vertex (without a number: %(const)s)",
    )
    load_parser.set_defaults(run=_load_edges)

    compact_parser = subparsers.add_parser(
        "compact-edges", parents=[io_parser], help="clean and renumber files"
    )
    compact_parser.set_defaults(run=_compact_edges)

    triangles_parser = subparsers.add_parser(
        "triangles", parents=[coloring_parser], help="count or estimate triangles"
    )
    triangles_parser.add_argument(
        "--exact", type=int, default=1, help="1 to count (default), 0 to estimate"
    )
    triangles_parser.add_argument(
        "--seed", type=int, help="draw other colorings than the standard ones"
    )
    triangles_parser.set_defaults(run=_run_triangles)

    compare_parser = subparsers.add_parser(
        "compare", parents=[coloring_parser], help="compare two estimators"
    )
    compare_parser.add_argument(
        "--random-buckets",
        dest="balanced",
        action="store_false",
        help="let each edge draw its bucket, instead of dealing equal buckets",
    )
    compare_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    compare_parser.set_defaults(run=_compare)

    buckets_parser = subparsers.add_parser(
        "buckets", parents=[io_parser], help="estimate by equal buckets"
    )
    buckets_parser.add_argument(
        "--buckets", type=int, default=8, help="default: %(default)s"
    )
    buckets_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    buckets_parser.set_defaults(run=_buckets)

    cycles_parser = subparsers.add_parser(
        "four-cycles", parents=[io_parser], help="count cycles of four edges"
    )
    cycles_parser.set_defaults(run=_run_four_cycles)

    cliques_parser = subparsers.add_parser(
        "four-cliques", parents=[io_parser], help="count cliques of four"
    )
    cliques_parser.set_defaults(run=_run_four_cliques)


def _add_stream_commands(subparsers: argparse._SubParsersAction) -> None:
    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument("source", help="a path, or host:port for a socket")
    stream_parser.add_argument(
        "output", help="the folder for tables and state; reuse it to resume"
    )
    stream_parser.add_argument(
        "--format",
        default="text",
        help="text (default), socket, or a table format with columns line_id, batch_id and line",
    )
    stream_parser.add_argument(
        "--interval", help='keep polling the source, for example every "1 second"'
    )
    stream_parser.add_argument(
        "--replay", action="store_true", help="play a table in batch_id order"
    )
    stream_parser.add_argument(
        "--keep-commits",
        type=int,
        help="remove what this run wrote once none of its last so many commits needs it",
    )

    ingest_parser = subparsers.add_parser(
        "ingest-items", parents=[stream_parser], help="load items into a table"
    )
    ingest_parser.add_argument(
        "--packed", action="store_true", help="split each line at spaces"
    )
    ingest_parser.set_defaults(run=_ingest_items)

    for name, job in (
        ("count-sketch", frequency_job.run_count_sketch_job),
        ("count-min", frequency_job.run_count_min_job),
    ):
        sketch_parser = subparsers.add_parser(
            name, parents=[stream_parser], help=inspect.getdoc(job)
        )
        sketch_parser.add_argument(
            "--depth", type=int, required=True, help="rows of the sketch"
        )
        sketch_parser.add_argument(
            "--width", type=int, required=True, help="buckets per row"
        )
        sketch_parser.add_argument(
            "--left", type=int, required=True, help="smallest item to count"
        )
        sketch_parser.add_argument(
            "--right", type=int, required=True, help="largest item to count"
        )
        sketch_parser.add_argument(
            "--k", type=int, required=True, help="number of top items"
        )
        sketch_parser.add_argument(
            "--threshold",
            type=int,
            default=frequency_job.DEFAULT_THRESHOLD if name == "count-sketch" else None,
            help="stop once this many items have come (default: %(default)s)",
        )
        sketch_parser.add_argument(
            "--seed", type=int, help="draw other hashes than the standard ones"
        )
        sketch_parser.add_argument(
            "--prime", type=int, default=DEFAULT_PRIME, help="hash modulus"
        )
        sketch_parser.set_defaults(run=_run_sketch_job, job=job)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tritally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    _add_edge_commands(subparsers)
    _add_stream_commands(subparsers)

    subparsers.add_parser("list", help="list the ready-made queries")
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    query_parser.add_argument(
        "--output", help="also store the whole result in this folder"
    )
    query_parser.set_defaults(run=_query)

    read_parser = subparsers.add_parser(
        "read", help="show the tables in an output folder"
    )
    read_parser.add_argument("output", help="the output folder of any job")
    read_parser.add_argument(
        "table", nargs="?", help="the table to print; without it, all are listed"
    )
    read_parser.set_defaults(run=_read)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0].replace('``', '')}")
        return
    spark = SparkSession.builder.appName(f"tritally {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
