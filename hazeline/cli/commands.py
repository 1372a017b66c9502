"""Helpers for defining CLI subcommands, and their shared options."""

import argparse
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.alerting import THRESHOLD_VARIABLE, WINDOW_VARIABLE, parse_span
from hazeline.functions.aqi import ALERT_AQI
from hazeline.functions.parsing import to_json_string
from hazeline.functions.screening import Box
from hazeline.sources.catalog import replace_table
from hazeline.sources.feeds import ALL_SOURCES


class Option(NamedTuple):
    """A CLI argument's name and argparse settings."""

    name: str
    settings: dict[str, Any]


@dataclass(frozen=True)
class Command:
    """A subcommand. ``run`` takes a session and options and may return an exit code; its docstring is the help text."""

    run: Callable[..., int | None]
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name: the handler's name in kebab case."""
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        """Register this command as an argparse subcommand."""
        parser = subparsers.add_parser(
            self.name, help=self.run.__doc__, description=self.run.__doc__
        )
        parser.set_defaults(command=self)
        for name, settings in self.options:
            parser.add_argument(name, **settings)


def command(*options: Option) -> Callable[[Callable[..., int | None]], Command]:
    """Return a decorator that wraps a function in a ``Command`` with the given options."""
    return lambda handler: Command(handler, options)


def option(
    name: str,
    help_text: str,
    parse: Callable[[str], Any] | None = None,
    **settings: Any,
) -> Option:
    """Define a CLI argument. If ``parse`` raises a ``ValueError``, its message is shown to the user."""

    def parse_argument(text: str) -> Any:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return Option(
        name,
        {"help": help_text, **({"type": parse_argument} if parse else {}), **settings},
    )


def names(text: str) -> list[str]:
    """Split a comma-separated string into trimmed, non-empty entries."""
    return [entry.strip() for entry in text.split(",") if entry.strip()]


def print_metrics(metrics: Any) -> None:
    """Print job metrics (a mapping or dataclass) as one line of JSON."""
    print(json.dumps(metrics if isinstance(metrics, Mapping) else asdict(metrics)))


def deliver(df: DataFrame, num_rows: int, output: str | None = None) -> None:
    """Overwrite the ``output`` table with ``df`` if set; otherwise print the first ``num_rows`` rows as JSON lines."""
    if output:
        print_metrics({"rows_written": replace_table(df, output)})
        return
    for (line,) in df.select(to_json_string(F.struct("*"))).take(num_rows):
        print(line)


ROWS_OPTION = option("--rows", "how many rows to print (default: 20)", int, default=20)
OUTPUT_OPTION = option(
    "--output", "write all rows to this table instead of printing some"
)
RESPONSES_OPTION = option(
    "responses",
    "a folder of saved feed responses, or a table of them ending in .parquet",
)
READINGS_OPTION = option("readings", "the readings table")
TOPIC_OPTION = option(
    "topic",
    "kafka://<servers>/<topic>, a folder of JSON lines, or a retained table ending in .parquet",
)
DESTINATION_OPTION = option("destination", "the table to write")
SOURCES_OPTION = option(
    "--sources", "a comma list of feeds (default: all)", names, default=ALL_SOURCES
)
BBOX_OPTION = option(
    "--box", "keep only this area, written --box=minlon,minlat,maxlon,maxlat", Box.parse
)
DATABASE_OPTION = option("--database", "also copy the rows to jdbc:<url>#<table>")
THRESHOLD_OPTION = option(
    "--threshold",
    f"the least AQI that alerts (default: ${THRESHOLD_VARIABLE} or {ALERT_AQI})",
    int,
)
WINDOW_OPTION = option(
    "--window",
    f"how long a repeat stays quiet (default: ${WINDOW_VARIABLE} or '1 hour')",
    parse_span,
)
