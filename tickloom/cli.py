"""Run Tickloom's jobs and queries.

Each command maps to a library function. Required parameters become positional arguments,
parameters with defaults become options, and the docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from typing import Any, get_args

from pyspark.sql import SparkSession

from tickloom import commands
from tickloom.catalog import find_queries
from tickloom.session import build_session
from tickloom.sources.streams import StreamJob
from tickloom.streaming import alerts, cleaning, layers, notices, ticks

COMMANDS = (
    commands.run_layers,
    commands.run_system,
    commands.run_live,
    commands.repair,
    commands.check_alerts,
    commands.log_deliveries,
    commands.store_alerts,
    commands.store_silver,
    commands.store_gold,
    commands.merge,
    commands.backfill,
    commands.rebuild,
    commands.compact,
    commands.consolidate,
    commands.mend,
    commands.expire,
    commands.sql,
)

STREAMS = (
    layers.start_publisher,
    layers.start_bronze,
    layers.start_silver,
    layers.start_gold,
    cleaning.start_clean_silver,
    cleaning.start_measured_gold,
    cleaning.start_dedup,
    notices.start_notices,
    alerts.start_alerts,
    alerts.start_spaced_alerts,
    alerts.start_alerts_in_context,
    ticks.start_sliding_ranges,
    ticks.start_sessions,
    ticks.start_latest_prices,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser, subparsers = create_parser("tickloom", __doc__.splitlines()[0])

    def add_group(name: str, summary: str) -> argparse.Action:
        return subparsers.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )

    add_commands(
        add_group("query", "Run a query on a data folder."), find_queries().values()
    )
    add_commands(add_group("stream", "Run one streaming job."), STREAMS)
    add_commands(subparsers, COMMANDS)
    run_command(parser.parse_args(argv))


def create_parser(
    program: str, summary: str
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Return a parser with the Spark session options, and its empty subparsers action."""
    parser = argparse.ArgumentParser(prog=program, description=summary)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    return parser, parser.add_subparsers(required=True, metavar="COMMAND")


def add_commands(subparsers: argparse.Action, functions: Iterable[Callable]) -> None:
    for function in functions:
        help_text = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.removeprefix("start_"),
            help=help_text.splitlines()[0].replace("%", "%%"),
            description=help_text,
        )
        subparser.set_defaults(function=function)
        _add_arguments(subparser, function)


def run_command(parsed: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in parsed.conf)
    run = _run_stream if parsed.function in STREAMS else _run_batch
    run(build_session(parsed.master, spark_conf), parsed)


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = _get_cli_parameters(function)
    if function in STREAMS:
        parameters += _get_cli_parameters(StreamJob)
    elif inspect.signature(function).return_annotation is not None:
        parser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        parser.add_argument(
            "--output-format", default="parquet", help="parquet, json or csv"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )

    for param in parameters:
        arg_type = (get_args(param.annotation) or [param.annotation])[0]
        option = "--" + param.name.replace("_", "-")
        if param.default is param.empty:
            parser.add_argument(param.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            convert = _instant if arg_type is datetime else arg_type
            default = param.default
            parser.add_argument(
                option, type=convert, default=default, help=f"default: {default}"
            )


def _run_batch(spark: SparkSession, parsed: argparse.Namespace) -> None:
    result = parsed.function(spark, **_values(parsed.function, parsed))
    if result is None:
        return
    if parsed.output:
        result.write.save(parsed.output, parsed.output_format)
    else:
        result.show(parsed.rows, truncate=False)


def _run_stream(spark: SparkSession, parsed: argparse.Namespace) -> None:
    job = StreamJob(**_values(StreamJob, parsed))
    parsed.function(spark, job, **_values(parsed.function, parsed)).awaitTermination()


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters whose values come from the command line."""
    parameters = inspect.signature(function).parameters.values()
    return [
        param
        for param in parameters
        if param.annotation not in (SparkSession, StreamJob)
    ]


def _values(function: Callable, parsed: argparse.Namespace) -> dict[str, Any]:
    return {
        param.name: getattr(parsed, param.name)
        for param in _get_cli_parameters(function)
    }


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
