"""Command-line interface that exposes each job as a subcommand and its parameters as arguments.

The exit status is 0 on success, 1 if the job aborts or its report contains a failed check,
and 2 for a usage error.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import TablewardenError
from tablewarden.functions.times import to_naive_utc
from tablewarden.plans import (
    access,
    attacks,
    audit,
    backups,
    directories,
    drift,
    encryption,
    forecasts,
    hospital_reports,
    incidents,
    loads,
    logins,
    operations,
    quality,
    recoveries,
    security_run,
    seeding,
    streams,
    writes,
)
from tablewarden.session import build_session

Job = Callable[..., DataFrame]

JOB_MODULES = (
    operations,
    loads,
    quality,
    writes,
    backups,
    recoveries,
    drift,
    incidents,
    audit,
    encryption,
    access,
    logins,
    attacks,
    security_run,
    streams,
    hospital_reports,
    directories,
    seeding,
    forecasts,
)

# SQL predicate per job. The command fails if any report row matches it.
FAILED_CHECKS = {
    backups.verify_backup: "status = 'fail'",
    operations.check_backup: "verdict <> 'ok'",
}

logger = logging.getLogger(__name__)


def key_file(path: str) -> bytes:
    """Read a hex-encoded secret key from a file, which keeps it out of process listings."""
    try:
        return bytes.fromhex(Path(path).read_text())
    except (OSError, ValueError):
        raise argparse.ArgumentTypeError(
            f"{path} is not a readable file of hex digits"
        ) from None


def utc_time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Parameters whose type is not listed here can only be set from Python.
_ARGPARSE_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": utc_time, "metavar": "UTC_TIME"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    bytes: {"type": key_file, "metavar": "KEY_FILE"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``JOB_MODULES`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--report",
            metavar="FOLDER",
            help="write the whole report into a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=40,
            help="rows to print (default: 40)",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job, report_dir, rows_to_show = (
        arguments.pop(name) for name in ("job", "report", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewarden").setLevel(logging.INFO)
    try:
        report_df = job(spark or build_session(), **arguments)
    except (TablewardenError, ValueError) as error:
        logger.error("%s: %s", job.__name__, error)
        return 1
    if report_dir:
        report_df.write.parquet(report_dir)
    else:
        report_df.show(rows_to_show, truncate=60)
    return int(
        job in FAILED_CHECKS and not report_df.where(FAILED_CHECKS[job]).isEmpty()
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    hint = parameter.annotation
    options = _ARGPARSE_OPTIONS_BY_TYPE.get(
        typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
    )
    if options is None:
        return
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **options)
        return
    required = parameter.default is parameter.empty
    help_text = (
        None
        if required or parameter.default in (None, ())
        else f"default: {parameter.default}"
    )
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=help_text, **options
    )
