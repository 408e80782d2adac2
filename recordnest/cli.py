"""Run any job, stream or query from the command line.

Every public function in ``recordnest.plans`` and ``recordnest.streaming`` that takes a SparkSession followed by
parameters of supported types is exposed as a command of the same name, with those parameters as its options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordnest import plans, streaming
from recordnest.catalog import feed_named
from recordnest.sources.delimited import Feed
from recordnest.sources.streams import Pace


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


class _FeedPaths(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            paths = {
                feed_named(name): path
                for name, path in (value.split("=", 1) for value in values)
            }
        except ValueError as error:
            raise argparse.ArgumentError(
                self, f"expected FEED=PATH ({error})"
            ) from error
        setattr(namespace, self.dest, paths)


# Keyword arguments passed to ``add_argument`` for each supported parameter type.
OPTION_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": _instant, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Feed: {"type": feed_named},
    Mapping[Feed, str]: {"nargs": "+", "action": _FeedPaths, "metavar": "FEED=PATH"},
    Pace: {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every INTERVAL ('5 minutes')",
    },
}


def _get_option_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _is_command(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters
    return (
        not function.__name__.startswith("_")
        and next(iter(parameters), None) == "spark"
        and all(
            option.annotation in OPTION_KWARGS_BY_TYPE
            and option.kind is not option.VAR_POSITIONAL
            for option in _get_option_parameters(function)
        )
    )


def discover_commands(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    """Return the jobs, streams and queries keyed by name, searching only ``modules`` if provided."""
    modules = modules or [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_command(function)
    }


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    kwargs = dict(OPTION_KWARGS_BY_TYPE[option.annotation])
    if option.default is option.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = option.default
        if option.default:
            kwargs.setdefault("help", "default: %(default)s")
    subparser.add_argument(f"--{option.name.replace('_', '-')}", **kwargs)


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="recordnest", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        for option in _get_option_parameters(function):
            _add_option(subparser, option)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result to a new Parquet table"
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                help="print the first rows of the result",
            )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or the Spark defaults."""
    options = vars(build_parser(modules).parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save", None)
    show_rows = options.pop("show", None)
    spark = SparkSession.builder.appName(
        f"recordnest {function.__name__}"
    ).getOrCreate()
    result = function(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if save_path:
        result.write.parquet(save_path)
    if show_rows or not (save_path or "output" in options):
        result.show(show_rows or 20, truncate=120)
