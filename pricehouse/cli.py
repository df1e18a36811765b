"""Run a price warehouse job. Its keyword-only arguments are exposed as command-line options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from pricehouse import analytics, plans, streaming
from pricehouse.plans.retries import with_retries
from pricehouse.session import build_session

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_HELP = {
    "target": "the warehouse folder to write to; default: a new one in the scratch space",
    "landing": "the folder of landed responses; default: land the archived ones first",
}


def discover_jobs() -> dict[str, Job]:
    """Return the job packages' public functions that take (spark, data_dir), keyed by name."""
    jobs = {}
    for package in (plans, analytics, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    job.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(job).args == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = job
    return jobs


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    defaults = job.__kwdefaults__ or {}
    for name in inspect.getfullargspec(job).kwonlyargs:
        flag = "--" + name.replace("_", "-")
        hint = hints[name]
        default = defaults.get(name)
        if hint is bool:
            parser.add_argument(flag, action="store_true")
            continue
        arg_type = (typing.get_args(hint) or [hint])[0]
        parser.add_argument(
            flag,
            type=_PARSERS.get(arg_type, arg_type),
            nargs="+" if typing.get_origin(hint) is Sequence else None,
            default=default,
            required=name not in defaults,
            help=_HELP.get(name, None if default is None else "default: %(default)s"),
        )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pricehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=doc,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="a folder of Parquet tables, or an earlier target"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--retries", type=int, default=0, help="default: %(default)s"
        )
        subparser.add_argument(
            "--retry-pause", type=float, default=300, help="in seconds"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result or show its first rows."""
    jobs = discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, output, retries, delay = map(
        options.pop, ("job", "output", "retries", "retry_pause")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricehouse").setLevel(logging.INFO)
    spark = build_session()
    result = with_retries(lambda: jobs[name](spark, **options), retries, delay)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
