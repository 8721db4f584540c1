"""Command-line interface with one subcommand per function in ``commands`` and one option per parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from loadstone import commands
from loadstone.session import build_session

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Exceptions propagate so that the scheduler marks the run as failed."""
    options = vars(build_parser().parse_args(argv))
    options.pop("command")(spark or build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="loadstone", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(param.name)}",
                **kwargs,
                **_get_argument_options(param.annotation),
            )
    return parser


def _get_argument_options(annotation: type) -> dict:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    return (
        {"nargs": "+"}
        if origin is list
        else {"type": _ARGUMENT_PARSERS.get(annotation, annotation)}
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
