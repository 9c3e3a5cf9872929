"""Command-line interface: `tallyhouse JOB --input FOLDER [--output FOLDER] [options]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhouse.catalog import get_all_jobs, options, get_job_summary, writes_tables
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import build_session
from tallyhouse.sources.output import OutputFolder
from tallyhouse.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        _run_job(build_session(args.master), args)
    except (TallyhouseError, AnalysisException) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = args.job
    arg_values = vars(args)
    if "pace" in options(job):
        arg_values["pace"] = Pace(
            *(arg_values[field.name] for field in dataclasses.fields(Pace))
        )
    job_kwargs = {name: arg_values[name] for name in options(job)}

    if writes_tables(job):
        result = job(spark, args.input, args.output, **job_kwargs)
    else:
        result = job(spark, args.input, **job_kwargs)
        if args.output:
            with OutputFolder(spark, args.output).publish() as transaction:
                result = transaction.replace(job.__name__, result)
    if args.show:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Back-office data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        output_help = (
            "the job's tables; without it nothing is kept"
            if writes_tables(job)
            else "the result"
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", help=f"folder in which to publish {output_help}"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        for option, default in options(job).items():
            _add_option(subparser, option, default)
    return parser


def _add_option(subparser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, Pace):
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="most files in one batch (default: all new ones)",
        )
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    elif isinstance(default, bool):
        subparser.add_argument(flag, action="store_true")
    else:
        converters = {
            date: date.fromisoformat,
            datetime: datetime.fromisoformat,
            Decimal: _decimal,
        }
        converter = converters.get(type(default), type(default))
        subparser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is no number") from None
