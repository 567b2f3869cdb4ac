"""Command-line interface with one subcommand per job and arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward import catalog
from tallyward.plans import load
from tallyward.plans.workflow import run_workflow
from tallyward.quality.profile import profile_columns
from tallyward.session import build_session
from tallyward.sources.dump import read_tuples_from_folder

Jobs = dict[str, Callable[..., DataFrame]]

ARGUMENT_TYPES = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


def load_tables(
    spark: SparkSession, source: str, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Load the five raw tables from a Parquet or CSV directory and profile their columns.

    The format is parquet, csv, or flat-csv for large files without multiline values.
    """
    return profile_columns(
        load.load_tables(spark, source, target, file_format).tables()
    )


def load_dumps(spark: SparkSession, dumps: str, target: str) -> DataFrame:
    """Load a directory of SQL dump files into the raw tables and count the tuples by outcome."""
    return load.load_dump(read_tuples_from_folder(spark, dumps), target)


def get_commands() -> Jobs:
    file_jobs = (run_workflow, load_dumps, load_tables)
    return {**{job.__name__: job for job in file_jobs}, **catalog.get_all_jobs()}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyward", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_commands()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new path"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = ARGUMENT_TYPES[parameter.annotation.removesuffix(" | None")]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    else:
        option = "--" + parameter.name.replace("_", "-")
        help_text = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig()
    logging.getLogger("tallyward").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
