"""Run a job from the command line. Arguments and help text are generated from its signature and docstring."""

import argparse
import importlib
import inspect
import json
import pkgutil
import tempfile
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from types import ModuleType

from clickloom import analytics, models, plans
from clickloom.session import build_session
from clickloom.sources.scratch import set_local_scratch_folder
from clickloom.streaming import alerts, ingest, metrics, users

_ARGUMENT_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    time: time.fromisoformat,
    dict: json.loads,
}


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    """Return the public functions in ``modules`` (default: all job modules) whose first parameter is ``spark``."""
    batch_modules = (
        importlib.import_module(module_info.name)
        for package in (plans, analytics, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules or (*batch_modules, ingest, metrics, alerts, users)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL, unless spark-submit gives one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    arguments = vars(build_parser(modules).parse_args(argv))
    job_name, master, num_rows, output_dir = (
        arguments.pop(key) for key in ("job", "master", "show", "output")
    )
    set_local_scratch_folder(tempfile.gettempdir())
    result = discover_jobs(modules)[job_name](build_session(master), **arguments)
    if result is None:
        return
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, type=_ARGUMENT_PARSERS.get(arg_type, arg_type)
        )
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option,
            type=_ARGUMENT_PARSERS.get(arg_type, arg_type),
            default=parameter.default,
            help=help_text,
        )
