"""Command-line interface: `python -m cohortloom <job> [options]`. Options are derived from each job's parameters."""

import argparse
import datetime as dt
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cohortloom import plans, streaming
from cohortloom.session import build_session

OPTIONS = {
    "input_dir": {"help": "folder of raw extracts or delivered files"},
    "output_dir": {"help": "folder for what the job publishes or keeps"},
    "run_date": {
        "type": dt.date.fromisoformat,
        "help": "date that names the outputs (default: today)",
    },
    "snapshot_date": {
        "type": dt.date.fromisoformat,
        "help": "date of the snapshots to read",
    },
    "csv_destinations": {"nargs": "+", "help": "folders that each receive a CSV copy"},
    "grace_days": {
        "type": int,
        "help": "days after first treatment within which a specimen still counts",
    },
    "outside_carriers": {
        "action": argparse.BooleanOptionalAction,
        "help": "count mutation carriers who are not in the study (default: yes)",
    },
    "blood_only": {
        "action": "store_true",
        "help": "take only blood samples that yield germline DNA",
    },
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions that take a SparkSession and CLI options and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_jobs_in_module(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def find_jobs_in_module(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one of `jobs` (the study's jobs by default), then preview the result or write it as Parquet."""
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = jobs[name](build_session(f"cohortloom {name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and signature.return_annotation is DataFrame
        and signature.parameters.keys() - OPTIONS.keys() == {"spark"}
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=is_required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--result-dir", help="new folder to write the whole result to, as Parquet"
        )
    return parser
