"""Air-quality jobs on Spark. Specify tables as a Parquet file or directory, or as jdbc:<url>#<table>."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hazeline.cli import batch, live, models, reports
from hazeline.cli.commands import Command
from hazeline.schemas import SchemaError
from hazeline.session import build_session
from hazeline.streaming.traffic import MessageLossError

log = logging.getLogger("hazeline")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (batch, live, models, reports):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, creating a Spark session if none is provided."""
    args = vars(build_parser().parse_args(argv))
    subcommand = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            subcommand.run(
                spark or build_session(f"hazeline {subcommand.name}"), **args
            )
            or 0
        )
    except (
        SchemaError,
        MessageLossError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        log.error("%s", error)
        return 1
