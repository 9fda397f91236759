"""Command-line interface for running jobs by name."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from nextbuy.plans import (
    baselines,
    catalog,
    events,
    exploration,
    factors,
    ingest,
    interactions,
    markets,
    scoring,
    search,
    submission,
    text,
    tuning,
)
from nextbuy.session import build_session
from nextbuy.sources.outputs import store
from nextbuy.streaming import jobs as streaming

JOB_MODULES = (
    ingest,
    catalog,
    events,
    interactions,
    exploration,
    baselines,
    factors,
    text,
    search,
    scoring,
    tuning,
    submission,
    markets,
    streaming,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters), None) == "spark"
    }


def _parse_value(written: str) -> object:
    try:
        return json.loads(written)
    except json.JSONDecodeError:
        return written


def _setting(written: str) -> tuple[str, str]:
    key, separator, value = written.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{written!r} isn't of the form KEY=VALUE")
    return key, value


def _parse_job_arguments(
    raw_args: Sequence[str],
) -> tuple[list[str], dict[str, object]]:
    """Split arguments into positional values and ``name=value`` pairs. A path like ``raw/day=3`` is positional."""
    args, kwargs = [], {}
    for arg in raw_args:
        name, separator, value = arg.partition("=")
        if separator and name.isidentifier():
            kwargs[name] = _parse_value(value)
        else:
            args.append(arg)
    return args, kwargs


def _format_usage(name: str, job: Callable) -> str:
    parameters = list(inspect.signature(job).parameters.values())[1:]
    placeholders = [
        (
            "[NAME=VALUE ...]"
            if p.kind is p.VAR_KEYWORD
            else p.name.upper() if p.default is p.empty else f"[{p.name}=...]"
        )
        for p in parameters
    ]
    return " ".join([name, *placeholders])


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name:<34}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="nextbuy",
        description="Clickstream analytics and next-purchase recommendation on Spark.",
        epilog=f"jobs:\n{summaries.replace('``', '')}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", help="one of the jobs below")
    parser.add_argument(
        "arguments",
        nargs="*",
        metavar="ARG",
        help="its paths, then NAME=VALUE with JSON or text",
    )
    parser.add_argument("--save", metavar="PATH", help="store the returned table here")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print (20)",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Look up the requested job in ``modules``, run it and print the first rows of its result."""
    jobs = find_jobs(modules)
    parser = _build_parser(jobs)
    options = parser.parse_intermixed_args(argv)
    if options.job not in jobs:
        parser.error(f"there is no job {options.job!r}; --help lists them")
    job, (args, kwargs) = jobs[options.job], _parse_job_arguments(options.arguments)
    try:
        inspect.signature(job).bind(None, *args, **kwargs)
    except TypeError as error:
        parser.error(
            f"{error}; the job is called as: {_format_usage(options.job, job)}"
        )

    try:
        result = job(build_session(options.master, dict(options.conf)), *args, **kwargs)
    except FileNotFoundError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.save:
        result = store(result, options.save)
    result.show(options.show, truncate=48)
