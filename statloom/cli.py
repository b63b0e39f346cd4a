"""The command line: list the jobs and queries, run a job, or show or save a query's result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException

from statloom.session import build_session
from statloom.sources.outputs import Outputs

_DOMAINS = (
    "housing",
    "funding",
    "engagement",
    "riders",
    "feeds",
    "reviews",
    "customers",
)
_MODULES = {
    "job": [
        *(f"plans.{domain}.jobs" for domain in (*_DOMAINS, "club")),
        "streaming.jobs",
    ],
    "query": [f"plans.{domain}.queries" for domain in (*_DOMAINS, "vectors")],
}


def get_entry_points(kind: str) -> dict[str, Callable]:
    """Return the public functions of all `jobs` modules (kind "job") or `queries` modules (kind "query"), by name."""
    modules = [import_module(f"statloom.{name}") for name in _MODULES[kind]]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job and query")
    for kind, help_text in {
        "job": "run a job and save its outputs",
        "query": "show or save one result",
    }.items():
        subparser = subparsers.add_parser(kind, help=help_text)
        subparser.add_argument("name", choices=get_entry_points(kind), metavar="NAME")
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument(
            "output", nargs=None if kind == "job" else "?", help="the folder to write"
        )
        subparser.add_argument(
            "--set",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter, JSON or text",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def _validate_options(function: Callable, paths: Sequence[str], options: dict) -> dict:
    """Validate options against the function's signature and wrap scalar values for list parameters in a list."""
    signature = inspect.signature(function)
    signature.bind(None, *paths, **options)
    list_params = {
        name
        for name, parameter in signature.parameters.items()
        if isinstance(parameter.default, tuple)
    }
    return options | {
        name: [options[name]]
        for name in list_params & set(options)
        if not isinstance(options[name], list)
    }


def _run(
    args: argparse.Namespace, function: Callable, paths: Sequence[str], options: dict
) -> None:
    spark = build_session(args.master)
    result = function(spark, *paths, **options)
    if args.command == "job":
        print(f"Saved {', '.join(result)} in {args.output}")
    elif args.output:
        outputs = Outputs(spark, args.output)
        outputs.publish(args.name, result)
        print(f"Saved {outputs.path(args.name)}")
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for kind in _MODULES:
            for name, function in get_entry_points(kind).items():
                print(f"{kind:6}{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return

    function = get_entry_points(args.command)[args.name]
    paths = [args.input, args.output] if args.command == "job" else [args.input]
    try:
        options = _validate_options(function, paths, dict(args.set))
    except TypeError as error:
        parser.error(f"{args.name}: {error}")
    try:
        _run(args, function, paths, options)
    except (AnalysisException, FileNotFoundError) as error:
        parser.exit(1, f"{args.name}: {error}\n")
