"""Command-line interface. Run ``python -m leaselens --help`` to list the jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leaselens.cli.commands import COMMANDS
from leaselens.cli.options import OPTIONS, Invocation
from leaselens.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="leaselens", description="Work out who is behind each IP address."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command in the given Spark session, or in a new one with the recommended settings."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("leaselens").setLevel(logging.INFO)
    COMMANDS[args.command].run(
        Invocation(spark or build_session(f"leaselens {args.command}"), args)
    )
