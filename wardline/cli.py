"""Command-line interface: ``wardline JOB DATA_DIR [options]``. A job's keyword-only parameters become options."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wardline.plans import (
    adverse_events,
    archives,
    bmi,
    cohort_history,
    copies,
    deliveries,
    inventory,
    opioids,
    patients,
    prediction,
    prescriptions,
    registry,
    scoring,
    scripts,
    study,
)
from wardline.scratch import discarding_intermediates
from wardline.session import build_session
from wardline.sources.csv_tables import QUARANTINE_SETTING, write_csv
from wardline.sources.store import Store
from wardline.streaming import adverse_events as adverse_event_streams
from wardline.streaming import dispensing as dispensing_streams
from wardline.streaming import opioids as opioid_streams

JOB_MODULES = (
    bmi,
    cohort_history,
    archives,
    adverse_events,
    registry,
    study,
    patients,
    prediction,
    scoring,
    prescriptions,
    opioids,
    inventory,
    deliveries,
    copies,
    scripts,
    dispensing_streams,
    opioid_streams,
    adverse_event_streams,
)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose only positional parameters are ``spark`` and ``data_dir``."""

    def is_job(function: object) -> bool:
        function = inspect.unwrap(function)
        return inspect.isfunction(function) and inspect.getfullargspec(
            function
        ).args == ["spark", "data_dir"]

    members = (member for module in modules for member in vars(module).items())
    return {
        name: function
        for name, function in members
        if is_job(function) and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="wardline", description="Run one of these jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            nargs="?",
            default=".",
            help="the folder that holds the input tables",
        )
        subparser.add_argument("--output", help="the folder to commit the results to")
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="also write the result as CSV to this new folder",
        )
        subparser.add_argument(
            "--quarantine",
            metavar="FOLDER",
            help="set bad CSV records aside here instead of failing",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        for parameter in _get_job_options(job).values():
            if parameter.name != "output":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argparse_kwargs(parameter),
                )
    return parser


@discarding_intermediates()
def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job, optionally write its result, and print the first rows."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)

    job = discover_jobs(modules)[args.job]
    spark = build_session(args.master)
    if args.quarantine:
        spark.conf.set(QUARANTINE_SETTING, args.quarantine)
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    result = job(spark, args.data_dir, **options)
    if args.output and "output" not in options:
        with Store(spark, args.output).commit() as commit:
            result = commit.write("result", result)
    if args.csv:
        write_csv(result, args.csv)
    if args.show:
        result.show(args.show, truncate=40)


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return ``add_argument`` kwargs: sequences take multiple values, mappings take JSON, and booleans are flags."""
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        default_text = json.dumps(parameter.default, default=dict).replace("%", "%%")
        kwargs = {"default": parameter.default, "help": f"default: {default_text}"}
    origin = typing.get_origin(parameter.annotation)
    type_args = typing.get_args(parameter.annotation)
    if origin is Mapping:
        return kwargs | {"type": json.loads, "metavar": "JSON"}
    if origin is Sequence:
        return kwargs | {
            "type": json.loads if typing.get_origin(type_args[0]) else type_args[0],
            "nargs": "*",
        }
    if parameter.annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    return kwargs | {"type": type_args[0] if type_args else parameter.annotation}
