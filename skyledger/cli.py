"""CLI that exposes each job, stream, report and model as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from skyledger.jobs import (
    consolidation,
    housekeeping,
    ingest,
    maintenance,
    marts,
    processing,
    raw,
    star,
)
from skyledger.models import clusters, faults, forecast, rain, seasons
from skyledger.reports import (
    adhoc,
    audits,
    comparisons,
    dashboards,
    feed,
    history,
    patterns,
)
from skyledger.session import ScratchScope, build_session
from skyledger.streaming import loads, monitors
from skyledger.streaming import marts as mart_streams
from skyledger.streaming.runner import Pace

Command = Callable[..., DataFrame]

MODULES = (
    *(ingest, raw, processing, star, marts, maintenance, consolidation, housekeeping),
    *(loads, mart_streams, monitors),
    *(history, patterns, comparisons, dashboards, feed, audits, adhoc),
    *(seasons, forecast, clusters, rain, faults),
)

# Option parsers in priority order: the first type that the parameter accepts is used.
_ARG_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def discover_commands(modules: Sequence[ModuleType] = MODULES) -> dict[str, Command]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:1] == ["spark"]
    }


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="An hourly weather warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in discover_commands(modules).items():
        doc = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.split("\n\n")[0], description=doc
        )
        hints = typing.get_type_hints(func)
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            help="the format for --save (default: parquet)",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print the first rows of the result",
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    accepted_types = typing.get_args(hint) or (hint,)
    if hint is Pace:
        parser.add_argument(
            "--interval",
            help="keep running, and look for new files this often, as in '5 minutes'",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
    elif hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        converter = next(
            converter
            for arg_type, converter in _ARG_PARSERS.items()
            if arg_type in accepted_types
        )
        if parameter.default is parameter.empty or parameter.name == "output_dir":
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run a command. By default, preview the result unless it is saved or written to a warehouse."""
    args = vars(build_parser(modules).parse_args(argv))
    name, save_path, file_format, show_rows = (
        args.pop(key) for key in ("command", "save", "format", "show")
    )
    if "interval" in args:
        args["pace"] = Pace(args.pop("interval"), args.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    with ScratchScope():
        result = discover_commands(modules)[name](
            build_session(f"skyledger {name}"), **args
        )
        if save_path:
            result.write.format(file_format).option("header", True).save(save_path)
        if show_rows or not (save_path or "output_dir" in args):
            result.show(show_rows or 20, truncate=False)
