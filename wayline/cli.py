"""Command-line interface: `python -m wayline <job> <data_dir> [options]`.

Every public function of `wayline.plans` and `wayline.streaming` that takes
`(spark, data_dir)` is a job, and its other parameters are the job's options.

Default dates in job signatures refer to the 2022 reporting year. The CLI never
uses them: a date option is either required or defaults relative to the current time.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame

from wayline import plans, streaming
from wayline.errors import ConcurrentWrite, RefusedInput, StepFailed
from wayline.functions.dates import utc_now
from wayline.session import get_session

log = logging.getLogger("wayline")

Job = Callable[..., DataFrame]

_TIME_OPTION_DEFAULTS = {
    "as_of": "today",
    "cutoff": "yesterday",
    "last": "today",
    "replay_time": "now",
    "run_date": "today",
    "run_time": "now",
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        has_job_signature = list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
        if (
            has_job_signature
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    jobs = {}
    for package in plans, streaming:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def day(text: str) -> date:
    """Parse an ISO date, or 'today' or 'yesterday' in UTC."""
    days_ago = {"today": 0, "yesterday": 1}.get(text)
    return (
        date.fromisoformat(text)
        if days_ago is None
        else utc_now().date() - timedelta(days=days_ago)
    )


def moment(text: str) -> datetime:
    """Parse an ISO timestamp in UTC, or 'now'."""
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        hint = hints[parameter.name]
        option_type = (typing.get_args(hint) or [hint])[0]
        default = parameter.default
        if isinstance(default, date):
            default = _TIME_OPTION_DEFAULTS.get(parameter.name, parameter.empty)
        if option_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag,
                type={date: day, datetime: moment}.get(option_type, option_type),
                nargs="+" if typing.get_origin(hint) is Sequence else None,
                required=default is parameter.empty,
                default=default,
                help=(
                    None
                    if default in (None, parameter.empty)
                    else "default: %(default)s"
                ),
            )
    if "require_answer" in hints:
        # The exit code is a scheduler's only signal that there was nothing to load.
        parser.set_defaults(require_answer=True)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wayline", description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 for a retryable failure, 3 for invalid input."""
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(get_session(), **options)
    except RefusedInput as error:
        log.error("%s", error)
        return 3
    except (StepFailed, ConcurrentWrite):
        log.exception("%s failed", job.__name__)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    return 0
