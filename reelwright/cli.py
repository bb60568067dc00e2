"""Run any job from the command line: `python -m reelwright JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reelwright.operators.facets import Selection
from reelwright.plans import (
    backups,
    cleaning,
    clouds,
    dashboard,
    evaluation,
    hybrid,
    ingest,
    lexical,
    modelling,
    pages,
    plots,
    refresh,
    reports,
)
from reelwright.session import build_session
from reelwright.sources.store import StoredTable
from reelwright.streaming import backfills

_JOB_MODULES = (
    ingest,
    cleaning,
    modelling,
    refresh,
    backups,
    dashboard,
    pages,
    reports,
    clouds,
    lexical,
    hybrid,
    evaluation,
    plots,
    backfills,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def json_text(text: str) -> object:
    """Parse a JSON list or mapping."""
    return json.loads(text)


def selection(text: str) -> Selection:
    """Parse a `Selection` from a JSON object with the optional lists `years`, `mpaas` and `genres`."""
    return Selection(**json.loads(text))


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


# Argument parsers, keyed by the first word of the type annotation. Other types can only be passed from Python.
_ARG_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "datetime": timestamp,
    "Mapping": json_text,
    "Sequence": json_text,
    "tuple": json_text,
    "Selection": selection,
}


def _format_default(default: object) -> str:
    return (
        default.isoformat()
        if isinstance(default, datetime)
        else json.dumps(default, default=vars)
    )


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a positional argument for the job's input directory and an option for each parameter of a supported type."""
    _, input_dir_param, *parameters = inspect.signature(job).parameters.values()
    subparser.add_argument(input_dir_param.name, help="the folder to read")
    for parameter in parameters:
        if arg_parser := _ARG_PARSERS.get(re.match(r"\w+", parameter.annotation)[0]):
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=arg_parser,
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or parameter.default is None
                    else f"default: {_format_default(parameter.default)}"
                ),
            )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser("reelwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result there instead of showing its top",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_dir = options.pop("save")
    spark = build_session()
    result = job(spark, **options)
    if output_dir:
        StoredTable(spark, output_dir).replace(result)
    else:
        result.show(truncate=60)
