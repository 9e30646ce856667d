"""Command-line entry point for running the built-in jobs, for example from a scheduler.

python -m tallycast.jobs --help
python -m tallycast.jobs rolling_backtest --data-dir warehouse --test-years 2 --result-dir reports
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallycast.plans import (
    cleaning,
    end_to_end,
    evaluation,
    features,
    forecasting,
    profiles,
    published,
    sites,
    streams,
    training,
    updates,
    uploads,
)
from tallycast.session import build_session
from tallycast.sources.exports import write_tables

Job = Callable[..., DataFrame]

JOB_MODULES = (
    end_to_end,
    cleaning,
    uploads,
    profiles,
    features,
    training,
    forecasting,
    sites,
    evaluation,
    published,
    updates,
    streams,
)
MAX_DISPLAY_ROWS = 20


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "tallycast-job", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--result-dir",
            help=f"write the result here as {name}.parquet, instead of showing it",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified in ``argv``, then write its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    name, data_dir, result_dir = (
        options.pop(key) for key in ("job", "data_dir", "result_dir")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)

    result_df = discover_jobs(modules)[name](build_session(), data_dir, **options)
    if result_dir:
        write_tables(result_dir, **{f"{name}.parquet": result_df})
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each keyword-only str, int or float parameter of the job, or sequence of those.

    Model size settings can only be configured from Python.
    """
    for parameter in inspect.signature(job, eval_str=True).parameters.values():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = get_args(param_type)[0]
        is_list = get_origin(param_type) is Sequence
        if is_list:
            (param_type,) = get_args(param_type)
        if parameter.kind is parameter.KEYWORD_ONLY and param_type in (str, int, float):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=param_type,
                nargs="+" if is_list else None,
                default=parameter.default,
                help="default: %(default)s",
            )


if __name__ == "__main__":
    main()
