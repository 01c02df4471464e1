"""Command-line interface for running a job by name: `python -m highseason JOB SOURCE [options]`."""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from highseason.catalog import JOBS
from highseason.session import start_session
from highseason.settings import DEFAULTS, Settings
from highseason.sources.outputs import publish_table
from highseason.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = JOBS[args.job]
    job_kwargs = _build_job_kwargs(job, args)
    result_df = job(start_session(args.master), args.source, **job_kwargs)
    if getattr(args, "where", None):
        result_df = result_df.filter(args.where)
    if args.output and "output" not in job_kwargs:
        result_df = publish_table(args.output, args.job, result_df)
    if args.show:
        (result_df.orderBy(*args.order_by) if args.order_by else result_df).show(
            args.show, truncate=40
        )


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="highseason", description="Seasonal tourism statistics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        add_argument = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        ).add_argument
        add_argument(
            "source",
            nargs="+",
            help="folders of input tables or of earlier outputs; the first with a table wins",
        )
        add_argument("--output", help="the folder to publish to")
        add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows of the result to print",
        )
        add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN",
            help="the order in which to print them",
        )
        add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        if "focus" in job_params:
            add_argument(
                "--focus",
                type=int,
                metavar="REGION_KEY",
                help="the one region to report on",
            )
        if "output" not in job_params:
            add_argument(
                "--where",
                metavar="CONDITION",
                help="the rows to publish and print, such as 'region_key = 2'",
            )
        if "settings" in job_params:
            add_argument("--base-year", type=int, default=DEFAULTS.base_year)
            add_argument("--report-year", type=int, default=DEFAULTS.report_year)
        if "against" in job_params:
            add_argument("--against", type=int, metavar="REGION_KEY")
        if "year" in job_params:
            add_argument("--year", type=int)
        if "moment" in job_params:
            add_argument(
                "--moment",
                type=datetime.fromisoformat,
                help="a time such as 2026-07-01T00:00Z",
            )
        if "statements" in job_params:
            add_argument(
                "--sql",
                action="append",
                dest="statements",
                help="statements with semicolons between them",
            )
        if "script" in job_params:
            add_argument(
                "--script",
                type=lambda path: Path(path).read_text(encoding="utf-8"),
                metavar="FILE",
            )
        if "measures" in job_params:
            add_argument("--measures", nargs="+")
            add_argument("--by", nargs="*", metavar="ATTRIBUTE")
        if "filters" in job_params:
            add_argument(
                "--filter",
                action="append",
                default=[],
                metavar="ATTRIBUTE=VALUE",
                help="repeat for several",
            )
        if "pace" in job_params:
            add_argument("--files-per-batch", type=int)
            add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, with a batch every '10 minutes', say",
            )
    return parser


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    job_params = inspect.signature(job).parameters
    job_kwargs = {name: getattr(args, name, None) for name in list(job_params)[2:]}
    if "settings" in job_params:
        job_kwargs["settings"] = Settings(args.base_year, args.report_year)
    if "pace" in job_params:
        job_kwargs["pace"] = TriggerConfig(args.files_per_batch, args.every)
    if "filters" in job_params and args.filter:
        job_kwargs["filters"] = defaultdict(list)
        for attribute, _, value in (
            filter_arg.partition("=") for filter_arg in args.filter
        ):
            job_kwargs["filters"][attribute].append(value)
    return {name: value for name, value in job_kwargs.items() if value is not None}
