"""Command-line interface with one subcommand per job. Job parameters of supported types become options."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType

from tallyhouse.registry import Job, discover_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.store import Store
from tallyhouse.streaming.runner import Pace


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _instant,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one of the shop's data jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output-dir",
            help="folder for the job's tables; its result goes to results/JOB there",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, hint in typing.get_type_hints(job).items():
        if name in ("data_dir", "output_dir"):
            continue
        if isinstance(hint, UnionType):
            hint = next(arg for arg in typing.get_args(hint) if arg is not NoneType)
        option = f"--{name.replace('_', '-')}"
        if hint is Pace:
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="input files per batch; all by default",
            )
            parser.add_argument(
                "--trigger-seconds",
                type=int,
                help="keep running, with a batch this often",
            )
        elif hint is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=argparse.SUPPRESS
            )
        elif hint in _ARG_PARSERS:
            parser.add_argument(
                option, type=_ARG_PARSERS[hint], default=argparse.SUPPRESS
            )
        elif (
            typing.get_origin(hint) is Sequence
            and typing.get_args(hint)[0] in _ARG_PARSERS
        ):
            parser.add_argument(
                option,
                type=_ARG_PARSERS[typing.get_args(hint)[0]],
                nargs="*",
                default=argparse.SUPPRESS,
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its result if an output directory is given, and show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("trigger_seconds")
        )
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    spark = build_session()
    result = job(spark, **options)
    if output_dir:
        result = Store(spark, output_dir).publish(f"results/{job.__name__}", result)
    result.show(truncate=40)
