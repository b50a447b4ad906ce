"""Command-line interface with one subcommand per batch or streaming job.

Each command is a function. Its parameters, except ``spark``, define its options and their
defaults, and its docstring is used as the help text. It may return an exit code.
"""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wellpulse.cli import batch, streams, tools
from wellpulse.cli.options import add_option
from wellpulse.session import build_session

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *tools.COMMANDS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse ``argv``, run the selected command and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="wellpulse",
        description="Production forecasts and service monitoring on Spark.",
    )
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    parser.add_argument(
        "--master",
        default=None if is_spark_submit else "local[*]",
        help="Spark master URL; by default that of spark-submit, or else this machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        _add_command(subparsers, command)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark or build_session(master, spark_conf)
    return command(**options) or 0


def _add_command(subparsers, command: Callable) -> None:
    doc = inspect.getdoc(command)
    name = command.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=doc.partition("\n")[0], description=doc)
    parser.set_defaults(command=command)
    for parameter in inspect.signature(command).parameters.values():
        if parameter.name != "spark":
            add_option(parser, parameter)
