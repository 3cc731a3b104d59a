"""Command-line interface. Arguments and help are generated from function signatures and docstrings."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from enum import EnumType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException

import tillworks
from tillworks.commands import COMMANDS, COMMAND_GROUPS
from tillworks.session import get_session

Commands = Mapping[str, Callable]


def build_parser(
    commands: Commands, menus: Mapping[str, Commands]
) -> argparse.ArgumentParser:
    """Build a parser with one subparser per command. Keyword-only parameters become options."""
    parser = argparse.ArgumentParser(prog="tillworks", description=tillworks.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        group = menus.get(name, {})
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function).replace("``", "'"),
            epilog="\n".join(
                f"{choice:28}{_get_docstring_summary(group[choice])}"
                for choice in group
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    commands: Commands = COMMANDS,
    menus: Mapping[str, Commands] = COMMAND_GROUPS,
) -> int:
    """Run a command. On an expected error, such as existing output, print the message and return 1."""
    options = vars(build_parser(commands, menus).parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(tillworks.__name__).setLevel(logging.INFO)
    try:
        commands[name](get_session(name), **options)
    except (FileExistsError, FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"tillworks {name}: {error}", file=sys.stderr)
        return 1
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _get_argument_options(parameter.annotation)
    if parameter.kind is parameter.KEYWORD_ONLY:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = "default: %(default)s" if parameter.default else None
        parser.add_argument(flag, default=parameter.default, help=help_text, **options)
    else:
        choices_help = "see below" if parser.epilog else "one of: %(choices)s"
        help_text = choices_help if "choices" in options else None
        parser.add_argument(
            parameter.name, metavar=parameter.name, help=help_text, **options
        )


def _get_argument_options(annotation) -> dict:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if isinstance(annotation, EnumType):
        return {"type": annotation, "choices": list(annotation)}
    if origin is Literal:
        return {"choices": type_args}
    if origin in (list, Sequence):
        return {"type": type_args[0], "nargs": "+"}
    return {"type": type_args[0] if type_args else annotation}
