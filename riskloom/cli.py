"""Command-line interface with one subcommand per job and options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Any

from riskloom.jobs import all_jobs
from riskloom.options import OPTION_GROUPS
from riskloom.session import build_session
from riskloom.sources import files


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.result and files.exists(spark, args.result):
            raise FileExistsError(
                f"{args.result} exists; name a new folder for the result"
            )
        result_df = all_jobs()[args.job](spark, **get_job_arguments(args))
    except (OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.show, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_cli_parameters(name):
            OPTION_GROUPS[parameter.annotation].declare(subparser, parameter)
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    """Return the keyword arguments for the selected job."""
    return {
        parameter.name: OPTION_GROUPS[parameter.annotation].read(args, parameter)
        for parameter in _get_cli_parameters(args.job)
    }


def _get_cli_parameters(job_name: str) -> list[inspect.Parameter]:
    parameters = inspect.signature(all_jobs()[job_name]).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in OPTION_GROUPS
    ]
