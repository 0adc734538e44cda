"""Command-line interface to list queries, run a query or import raw text files."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from evenhand.census import FIELDS
from evenhand.queries import QUERIES
from evenhand.runtime import build_session
from evenhand.sources import deliveries
from evenhand.sources.outputs import Outputs
from evenhand.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="evenhand", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what each query does").set_defaults(
        command=_print_listing
    )

    run_parser = subparsers.add_parser("run", help="run a query or job")
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument(
        "--output", help="folder for the result and all else that the job stores"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a further argument of the query, such as keep_one=0.8",
    )
    run_parser.set_defaults(command=_run)

    import_parser = subparsers.add_parser(
        "import-files", help="make census_lines from .csv and .data files"
    )
    import_parser.add_argument("files", help="a file, or a folder of files")
    import_parser.add_argument(
        "--records", action="store_true", help="also make census_records of them"
    )
    import_parser.set_defaults(command=_import_files)

    for subparser in (run_parser, import_parser):
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
    return parser


def _print_listing(arguments: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    print("\n".join(f"{name}: {summary}" for name, summary in summaries.items()))


def _run(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    query = QUERIES[arguments.query]
    option_pairs = (option.split("=", 1) for option in arguments.option)
    options = {name: json.loads(value) for name, value in option_pairs}
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = arguments.output
    result = query(spark, arguments.tables, **options)
    if arguments.output is not None:
        result = Outputs(spark, arguments.output).write("result", result)
    result.orderBy(*result.columns).show(arguments.show, truncate=60)


def _import_files(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    tables_dir = arguments.tables
    lines = deliveries.read_delivery_files(spark, arguments.files)
    lines.write.parquet(f"{tables_dir}/census_lines.parquet")
    if arguments.records:
        validated = deliveries.check_lines(
            read_table(spark, tables_dir, "census_lines")
        )
        typed = deliveries.typed_records(deliveries.parsed_lines(validated))
        records = typed.selectExpr("line_id AS row_id", *FIELDS, "now() AS recorded_at")
        records.write.parquet(f"{tables_dir}/census_records.parquet")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(**dict(setting.split("=", 1) for setting in arguments.conf))
