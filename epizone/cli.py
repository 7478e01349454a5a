"""Command-line interface: ``python -m epizone JOB DATA_DIR [options]``. Options are derived from job parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from epizone.catalog import JOBS
from epizone.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# ``add_argument`` settings for each supported parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    datetime: {"type": _parse_timestamp},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, Any] | None: {"type": json.loads, "metavar": "JSON"},
}


def _get_optional_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each optional parameter of a job or config dataclass."""
    type_hints = typing.get_type_hints(target)
    params = inspect.signature(target).parameters.values()
    return [
        (param.name, type_hints[param.name], param.default)
        for param in params
        if param.default is not param.empty
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, param_type, default in _get_optional_parameters(target):
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type in _ARGPARSE_KWARGS_BY_TYPE:
            help_text = None if default is None else "default: %(default)s"
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )


def _build_kwargs(args: argparse.Namespace, target: Callable) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(args, param_type))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, name, default)
        )
        for name, param_type, default in _get_optional_parameters(target)
    }


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="epizone", description="Runs one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result",
            help="write the returned rows to this new Parquet folder, not the screen",
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job and show the first rows of its result, or write the full result to Parquet if ``--result`` is set."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("epizone").setLevel(logging.INFO)
    job = jobs[args.job]
    result_df: DataFrame = job(
        build_session(), args.data_dir, **_build_kwargs(args, job)
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)
