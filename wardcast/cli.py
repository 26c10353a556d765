"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from wardcast.plans import (
    cohorts,
    features,
    learning,
    loading,
    monitoring,
    outcomes,
    quality,
    reports,
    risk_run,
    seeding,
    sharing,
    streams,
    upkeep,
    wards,
)
from wardcast.session import build_session

_JOB_MODULES = [
    risk_run,
    loading,
    quality,
    features,
    cohorts,
    learning,
    sharing,
    reports,
    outcomes,
    monitoring,
    wards,
    seeding,
    streams,
    upkeep,
]
JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_HELP = {
    "data_dir": "folder of the input tables",
    "out_dir": "folder of the tables that the job writes; without it they are discarded at exit",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    job = JOBS[args.job]
    result = job(build_session(f"wardcast {args.job}"), **_build_kwargs(job, args))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardcast", description="Hospital readmission risk jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        name, default = parameter.name, parameter.default
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        flag = "--" + name.replace("_", "-")
        if default is parameter.empty:
            parser.add_argument(name, help=_HELP.get(name))
        elif dataclasses.is_dataclass(param_type):
            _add_parameters(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            help_text = _HELP.get(name, "default: %(default)s")
            parser.add_argument(flag, type=converter, default=default, help=help_text)


def _build_kwargs(function: Callable, args: argparse.Namespace) -> dict:
    def get_value(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_kwargs(parameter.annotation, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_cli_parameters(function)
    }
