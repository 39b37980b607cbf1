"""Helpers for declaring CLI commands, and options shared between commands."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, Namespace], DataFrame | None]


@dataclass(frozen=True)
class Option:
    """A CLI flag and its ``argparse`` settings, plus whether it is a path and whether the command overwrites it."""

    flag: str
    details: dict[str, Any]
    is_location: bool = False
    is_replaced: bool = False

    def value(self, args: Namespace) -> Any:
        """Return this option's value from the parsed arguments."""
        return getattr(args, self.flag.lstrip("-").replace("-", "_"))


@dataclass(frozen=True)
class Command:
    """A job function and its options. The function's name and docstring become the command's name and help text."""

    run: Job
    options: Sequence[Option]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Job], Command]:
    """Declare a function as a CLI command. Its result is printed, or written to the ``OUTPUT_OPTION`` path."""
    return lambda func: Command(func, options)


def cli_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Create a general CLI option. Use ``path_option`` for required paths."""
    return Option(flag, {"help": help_text, **kwargs})


def path_option(flag: str, help_text: str, replaced: bool = False) -> Option:
    """Create a required path or URI option. Set ``replaced`` if the command overwrites the path."""
    return Option(
        flag,
        {"help": help_text, "required": True},
        is_location=True,
        is_replaced=replaced,
    )


CSV_OPTION = path_option("--csv", "a CSV file, a folder of them or a pattern")
TOPIC_OPTION = path_option("--topic", "kafka://host:port/name or a folder")
STORE_OPTION = path_option("--store", "the prediction store")
TEXTS_OPTION = path_option(
    "--texts", "Parquet files with text_id, posted_at, body and sentiment"
)
SAVED_MODEL_OPTION = path_option("--model", "the folder of a saved model")
TARGET_OPTION = path_option(
    "--target",
    "the folder to write; an earlier output there is replaced",
    replaced=True,
)
TABLE_OPTION = path_option("--table", "the folder of the table that is kept up to date")
METRICS_OPTION = path_option(
    "--metrics", "the folder for the metrics as JSON", replaced=True
)
OUTPUT_OPTION = cli_option(
    "--output", "write the result to this new Parquet folder instead of printing it"
)
