"""Command-line interface: ``python -m vialflow QUERY DATA_DIR [options]``.

Each query's options are generated from its function's keyword parameters.
"""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from vialflow.catalog import Query, get_all_queries
from vialflow.session import build_session
from vialflow.sources.sinks import publish


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Run a query from ``queries`` (default: the catalog), optionally save the result, and show the first rows."""
    options = vars(_build_parser(queries or get_all_queries()).parse_args(argv))
    query = options.pop("query")
    save_dir = options.pop("save_in")
    num_rows = options.pop("rows")
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    result = query(spark, options.pop("data_dir"), **options)
    if save_dir:
        result = publish(result, save_dir, query.__name__)
    result.show(num_rows, truncate=40)


def _build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vialflow", description="Analytics for a medicine supply chain."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        _add_query_options(subparser, query)
        subparser.add_argument(
            "--save-in",
            metavar="FOLDER",
            help="write the result as Parquet into FOLDER/QUERY",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has set one"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"nargs": "+", "type": type(default[0])}
        elif isinstance(default, date):
            kwargs = {"type": date.fromisoformat}
        else:
            kwargs = {"type": str if default is None else type(default)}
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )
