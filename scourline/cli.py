"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

import scourline
from scourline import plans, streaming
from scourline.plans import JOBS
from scourline.session import get_session


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# argparse options for each type annotation. Parameters of other types can only be set from Python.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[OnConflict]": {"nargs": "+", "choices": ["update", "ignore"]},
    "Sequence[date]": {"nargs": "+", "type": date.fromisoformat},
    "Mapping[str, str]": {"nargs": "+", "action": _StorePairs, "metavar": "NAME=VALUE"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, which defaults to all jobs in the package."""
    parser = argparse.ArgumentParser(prog="scourline", description=scourline.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job_fn in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            arg_options = _ARGUMENT_OPTIONS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if arg_options is not None:
                required = parameter.default is parameter.empty
                help_text = (
                    None
                    if required or parameter.default is None
                    else f"default: {parameter.default}"
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                    **arg_options,
                )
        subparser.add_argument(
            "--result",
            help="write the returned rows to this new Parquet folder instead of showing some",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = get_session(f"scourline {job_name}")
    result_df = jobs[job_name](spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
