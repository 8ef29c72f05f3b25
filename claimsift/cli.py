"""Run one job from the command line: ``python -m claimsift JOB DATA_DIR [name=value ...]``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from claimsift.plans import (
    bayes,
    challengers,
    datasets,
    error_analysis,
    evaluation,
    experiments,
    features,
    ingest,
    networks,
    sampling,
    saved_models,
    selection,
    sentiment,
    sequences,
    stored_networks,
    stores,
    svm,
    text,
)
from claimsift.session import build_session
from claimsift.streaming import jobs as streams
from claimsift.streaming import uploads

_PREPARATION_MODULES = (
    ingest,
    uploads,
    stores,
    text,
    sampling,
    features,
    datasets,
    sequences,
)
_MODELING_MODULES = (
    sentiment,
    bayes,
    svm,
    saved_models,
    selection,
    networks,
    stored_networks,
    experiments,
)
_MONITORING_MODULES = (evaluation, challengers, error_analysis, streams)
JOBS = {
    name: getattr(module, name)
    for module in (*_PREPARATION_MODULES, *_MODELING_MODULES, *_MONITORING_MODULES)
    for name in module.__all__
}


def _parse_option(argument: str) -> tuple[str, Any]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {argument!r}")
    try:
        return name, ast.literal_eval(
            {"true": "True", "false": "False"}.get(value, value)
        )
    except (ValueError, SyntaxError):
        return name, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="claimsift",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="arguments of the job",
    )
    parser.add_argument(
        "--result",
        help="write the job's result as Parquet to this new folder instead of showing it",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Validate the arguments, then start Spark and run the job."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.options)
    try:
        inspect.signature(job).bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(50, truncate=80)
