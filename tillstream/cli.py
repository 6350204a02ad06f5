"""Command-line interface: `python -m tillstream COMMAND --help`.

Every public function in `plans` whose first parameter is `spark` is exposed as a subcommand, with
its remaining parameters as options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from types import ModuleType
from typing import get_args

from tillstream import plans
from tillstream.session import build_session
from tillstream.sinks.tables import compact_table, read_table
from tillstream.streaming.options import RunOptions

CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}

OPTION_HELP = {
    "data_dir": "the folder that holds the input tables as <table>.parquet",
    "source": "the input file, or a folder in which input files arrive",
    "topic": "a folder of messages, or kafka://host:port/name",
    "output": "the folder for the results; a job that is run on it again resumes",
    "interval": "keep running, with a micro-batch at this interval, such as '1 minute'",
    "files_per_batch": "take at most this many input files per micro-batch",
    "more_to_come": "the input goes on after this run: keep back results that are not yet due",
    "text_files": "the input is plain text files; needed only while their folder is empty",
    "console": "also print each change of the results",
}


def discover_commands(package: ModuleType = plans) -> dict[str, Callable]:
    """Return the functions exposed as CLI commands, keyed by command name."""
    functions = []
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        if not module_info.name.endswith((".rules", ".sql")):
            members = vars(importlib.import_module(module_info.name)).values()
            functions += [
                member for member in members if _is_command(member, module_info.name)
            ]
    return {
        function.__name__.replace("_", "-"): function
        for function in [*functions, read_table, compact_table]
    }


def build_parser(package: ModuleType = plans) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Run a job or a report."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(package).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.split("\n\n")[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    """Run a command from `package`, then save its result or show the first rows."""
    args = build_parser(package).parse_args(argv)
    spark = build_session(args.function.__name__, args.master)
    result_df = args.function(spark, **_build_arguments(args.function, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _is_command(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and next(iter(inspect.signature(member).parameters), None) == "spark"
    )


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping `T | None` to `T`."""
    return (get_args(parameter.annotation) or [parameter.annotation])[0]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        add_option = partial(parser.add_argument, f"--{name.replace('_', '-')}")
        param_type = _get_parameter_type(parameter)
        help_text = OPTION_HELP.get(name)
        if param_type is RunOptions:
            _add_options(parser, RunOptions)
        elif param_type is bool:
            add_option(action="store_true", help=help_text)
        elif param_type in CONVERTERS and parameter.default is parameter.empty:
            add_option(type=CONVERTERS[param_type], required=True, help=help_text)
        elif param_type in CONVERTERS:
            help_text = help_text or "default: %(default)s"
            add_option(
                type=CONVERTERS[param_type], default=parameter.default, help=help_text
            )


def _build_arguments(function: Callable, args: argparse.Namespace) -> dict:
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if _get_parameter_type(parameter) is RunOptions:
            kwargs[name] = RunOptions(**_build_arguments(RunOptions, args))
        elif name in args:
            kwargs[name] = getattr(args, name)
    return kwargs
