"""Run a job by name from the command line or with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from daybook.ordering import apply_default_sort, sort_by_keys
from daybook.params import DEFAULTS, Params
from daybook.plans import Job, discover_jobs
from daybook.reports.health import HealthCheckError
from daybook.session import build_session
from daybook.sources import exports

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or export its result. Return exit code 1 if its health check fails."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_arguments(
            subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0], description=job.__doc__
            ),
            job,
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "params" in inspect.signature(job).parameters:
        try:
            options["params"] = Params(
                **{field.name: getattr(args, field.name) for field in fields(Params)}
            )
        except ValueError as error:
            parser.error(str(error))
    try:
        result = job(build_session(), args.data_dir, **options)
    except HealthCheckError as health_error:
        print(health_error, file=sys.stderr)
        return 1
    if args.where:
        result = result.filter(args.where)
    if args.sort:
        result = sort_by_keys(result, args.sort)
    elif args.sort is None and "query" not in options:
        result = apply_default_sort(args.job, result)
    if args.export:
        exports.export_report(result, args.export, args.format)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    common_params = ("spark", "data_dir", "params")
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.name not in common_params
    ]


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the raw tables")
    parser.add_argument(
        "--where", metavar="CONDITION", help="keep only some rows, as in 'book_id = 7'"
    )
    parser.add_argument(
        "--sort",
        nargs="*",
        metavar="COLUMN[:desc]",
        help="another order than the usual, or none",
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result here instead of showing its start",
    )
    parser.add_argument(
        "--format",
        choices=exports.FORMAT_OPTIONS,
        default="csv",
        help="format of the export",
    )
    if "params" in inspect.signature(job).parameters:
        parser.add_argument(
            "--today",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="default: now",
        )
        parser.add_argument(
            "--from",
            dest="start",
            type=date.fromisoformat,
            help="default: twelve months ago",
        )
        parser.add_argument(
            "--to", dest="end", type=date.fromisoformat, help="default: today"
        )
        parser.add_argument(
            "--base", default=DEFAULTS.base, help="currency to report in"
        )
        parser.add_argument(
            "--pivot",
            default=DEFAULTS.pivot,
            help="currency that the cached rates are quoted into",
        )
        parser.add_argument(
            "--spot-rates",
            action="store_true",
            help="convert with the books' spot quotes too",
        )
        parser.add_argument(
            "--rate-table",
            metavar="FOLDER",
            help="convert with this stored full rate table",
        )
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        if option.default is False:
            parser.add_argument(flag, action="store_true")
        else:
            is_string = option.default is None or isinstance(option.default, str)
            parser.add_argument(
                flag, type=str if is_string else json.loads, default=option.default
            )
