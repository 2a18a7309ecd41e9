"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from cohortkit.errors import CohortKitError
from cohortkit.jobs import JOBS
from cohortkit.session import build_session


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving help text and options from each job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="cohortkit", description="Run a cohort analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the returned rows to a new Parquet table",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job and return the exit code: 0 on success, 1 for invalid input or configuration."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, result_path, n_rows_to_show = (
        options.pop(key) for key in ("job", "save_result", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)

    spark = build_session(f"cohortkit {job_name}")
    try:
        result_df = jobs[job_name](spark, **options)
    except (CohortKitError, ValueError) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if result_path is not None:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=60)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = {
        "type": arg_type,
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, **kwargs, required=True)
    else:
        parser.add_argument(
            flag,
            **kwargs,
            default=parameter.default,
            help=f"default: {parameter.default}",
        )
