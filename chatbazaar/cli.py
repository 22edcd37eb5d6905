"""Command-line interface: `python -m chatbazaar <job> <data folder> [options]`.

Each job function becomes a subcommand, with its parameters as arguments and its docstring as help.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import ModuleType

from pyspark.sql import DataFrame

from chatbazaar.analytics import queries as analytics
from chatbazaar.graph import queries as graph
from chatbazaar.maintenance import jobs as maintenance
from chatbazaar.models import jobs as models
from chatbazaar.plans import (
    backfill,
    browse,
    cycle,
    documents,
    etl,
    export,
    extract,
    ingest,
    insights,
    transform,
)
from chatbazaar.quality import queries as quality
from chatbazaar.serving import queries as serving
from chatbazaar.session import build_session
from chatbazaar.streaming import jobs as streaming

_PLAN_MODULES = (
    etl,
    extract,
    transform,
    backfill,
    insights,
    ingest,
    export,
    documents,
    cycle,
    browse,
)
_JOB_MODULES = (
    *_PLAN_MODULES,
    analytics,
    serving,
    maintenance,
    quality,
    streaming,
    graph,
    models,
)


def discover_commands(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the modules' public functions that take a Spark session and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without a default are positional."""
    parser = argparse.ArgumentParser(
        prog="chatbazaar", description="Run a job or report on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, function in discover_commands(modules).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        type_hints = typing.get_type_hints(function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        subparser.set_defaults(job=function)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the requested job and print or save its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatbazaar").setLevel(logging.INFO)
    result = job(build_session(f"chatbazaar {job.__name__}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    arg_type = next(
        (arg for arg in typing.get_args(type_hint) if arg is not type(None)), type_hint
    )
    kwargs = {
        "type": {date: date.fromisoformat, datetime: _instant}.get(arg_type, arg_type)
    }
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
