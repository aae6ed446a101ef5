"""Command-line interface with one subcommand per job, exposing job parameters as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from daybook.functions.rules import StatusRules
from daybook.jobs import JOBS
from daybook.session import build_session
from daybook.sources.inputs import InputError
from daybook.sources.stored import StoredTable

_CORRECTION_FLAGS = ("count_last_day_exams", "full_residency")


def iso_date(text: str) -> date:
    return (
        datetime.now(timezone.utc).date()
        if text == "today"
        else date.fromisoformat(text)
    )


def corrections(text: str) -> StatusRules:
    flags = text.split(",")
    if not set(flags) <= set(_CORRECTION_FLAGS):
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_CORRECTION_FLAGS)}")
    return StatusRules(**dict.fromkeys(flags, True))


# Parameters whose type is not listed here get no CLI option and can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": iso_date, "metavar": "YYYY-MM-DD|today"},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str | None: {"metavar": "FOLDER"},
    Collection[int]: {"type": int, "nargs": "*", "metavar": "N"},
    Collection[str]: {"nargs": "*", "metavar": "NAME"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
    Sequence[str]: {"nargs": "+", "metavar": "COLUMN"},
    StatusRules: {"type": corrections, "metavar": ",".join(_CORRECTION_FLAGS)},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = spark or build_session(f"daybook {job_name}")
    if job_name == "compact":
        for table_path in options["tables"]:
            StoredTable(spark, table_path).compact()
        return 0
    source = options.pop("source")
    result_path = options.pop("save_result")
    try:
        result_df = JOBS[job_name](spark, source, **options)
    except InputError as error:
        print(f"Unusable input:\n{error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Daily history from version logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    compact_parser = subparsers.add_parser(
        "compact", help="Folds the patches of stored tables into them."
    )
    compact_parser.add_argument(
        "tables", nargs="+", metavar="TABLE", help="the folder of a stored table"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "source", help="the folder of the input tables, or catalog:NAMESPACE"
    )
    parser.add_argument(
        "--save-result",
        metavar="FOLDER",
        help="write the result to this new folder, instead of showing its first rows",
    )
    for parameter in inspect.signature(job).parameters.values():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
        ):
            help_default = (
                None if parameter.annotation is StatusRules else parameter.default
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=f"default: {help_default}" if help_default else None,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
