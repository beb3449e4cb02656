"""Shared helpers for CLI commands."""

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from fxtally.session import local_session_builder, session_builder


def add_command(
    subparsers, name: str, handler: Callable[[argparse.Namespace], None]
) -> argparse.ArgumentParser:
    """Add a subcommand that calls ``handler`` and uses its docstring as help text."""
    parser = subparsers.add_parser(
        name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
    )
    parser.set_defaults(command=handler, refuse=parser.error)
    return parser


def add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    """Add a repeatable ``NAME=VALUE`` option."""
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=help_text,
    )


def parameters(pairs: list[tuple[str, str]]) -> dict[str, object]:
    """Convert pairs to keyword arguments, parsing each value as JSON and falling back to the raw string."""
    return {name: _parse_value(text) for name, text in pairs}


def session(arguments: argparse.Namespace) -> SparkSession:
    return (
        local_session_builder(arguments.local) if arguments.local else session_builder()
    ).getOrCreate()


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
