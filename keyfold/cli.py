"""Command-line runner for queries and jobs. Their keyword parameters are exposed as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.writers import write_table

Query = Callable[..., DataFrame]


def add_options(parser: argparse.ArgumentParser, query: Query) -> None:
    """Add the input and output options, plus one per ``query`` parameter after the session and input directory."""
    parser.add_argument(
        "--input", required=True, help="folder that holds the collections"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result; only resumable jobs reuse one",
    )
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        if name == "output":
            continue
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        option_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if param_type is bool
            else {"type": param_type}
        )
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs,
        )


def run(query: Query, options: dict) -> None:
    """Run ``query`` and write its result. Master, memory and shuffle partitions are set through ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(f"keyfold {query.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    parameters = {
        name: value
        for name, value in options.items()
        if name not in ("input", "output")
    }
    if "output" in inspect.signature(query).parameters:
        query(spark, options["input"], output=options["output"], **parameters)
    else:
        write_table(query(spark, options["input"], **parameters), options["output"])


def run_query_cli(query: Query, argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run a single query."""
    parser = argparse.ArgumentParser(description=inspect.getdoc(query))
    add_options(parser, query)
    run(query, vars(parser.parse_args(argv)))


def run_multi_query_cli(
    queries: Mapping[str, Query], program: str, argv: Sequence[str] | None = None
) -> None:
    """Expose each query as a subcommand and run the selected one."""
    parser = argparse.ArgumentParser(
        prog=program, description="Runs a query and writes its result as Parquet."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            query,
        )
    options = vars(parser.parse_args(argv))
    run(queries[options.pop("name")], options)
