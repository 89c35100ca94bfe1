"""Command-line interface with one subcommand per job."""

import argparse
import ast
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from cohortlens.domain import DEFAULTS
from cohortlens.plans import (
    catalog,
    cohort,
    comparisons,
    cross_validation,
    database,
    deliveries,
    enrolments,
    evaluation,
    exploration,
    features,
    pass_fail,
    predictions,
    scoring,
    segments,
    study,
)
from cohortlens.runtime import build_session
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.database import Database, DatabaseUnavailable
from cohortlens.sources.inputs import Locations
from cohortlens.streaming import click_files
from cohortlens.streaming import enrolments as enrolment_streams
from cohortlens.streaming import predictions as prediction_streams
from cohortlens.streaming.runner import AVAILABLE_NOW, Pace

JOB_MODULES = (
    database,
    deliveries,
    catalog,
    enrolments,
    cohort,
    exploration,
    features,
    predictions,
    scoring,
    pass_fail,
    segments,
    comparisons,
    cross_validation,
    evaluation,
    study,
    enrolment_streams,
    click_files,
    prediction_streams,
)

# Per-job predicates that return True when the job's result indicates failed data validation.
FAILURE_CHECKS: dict[Callable, Callable[[DataFrame], bool]] = {
    database.validate_database: lambda checks: checks.first().n_problems > 0,
    study.staged_study: lambda best_models: best_models.isEmpty(),
}
EXIT_VALIDATION_FAILED = 1
EXIT_NO_DATABASE = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    job = args.job
    job_kwargs = _build_job_kwargs(args)
    if "out_dir" in job_kwargs:
        job_kwargs["out_dir"] = OutputFolder.open(
            spark, args.out_dir, job.__name__
        ).root
        print(f"writing to {job_kwargs['out_dir']}", file=sys.stderr)
    try:
        result = job(spark, _build_locations(args), **job_kwargs)
    except DatabaseUnavailable as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_NO_DATABASE
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.rows, truncate=False)
    return (
        EXIT_VALIDATION_FAILED
        if job in FAILURE_CHECKS and FAILURE_CHECKS[job](result)
        else 0
    )


def _build_locations(args: argparse.Namespace) -> Locations:
    connection = None
    if args.jdbc_url:
        jdbc_options = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        )
        connection = Database(args.jdbc_url, jdbc_options, args.connections)
    folders = args.csv_folder, args.workbook_folder
    return Locations(args.data, connection, *folders, args.catalog)


def _build_job_kwargs(args: argparse.Namespace) -> dict:
    arg_values = vars(args)
    passthrough_names = ("out_dir", "model_dir", "stage", "database")
    job_kwargs = {
        name: arg_values[name] for name in passthrough_names if name in arg_values
    }
    if "set" in arg_values:
        job_kwargs["settings"] = replace(DEFAULTS, **dict(args.set))
    if "interval" in arg_values:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.interval)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortlens", description="Learning analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (job for module in JOB_MODULES for job in module.JOBS):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_shared_options(subparser)
        _add_job_options(subparser, inspect.signature(job))
    return parser


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("input").add_argument
    add("--data", help="folder of <table>.parquet tables")
    add("--jdbc-url", help="database that holds the seven source tables")
    add(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    add(
        "--connections",
        type=int,
        default=Database.connections,
        help="parallel reads per table",
    )
    add(
        "--catalog",
        help="database in Spark's catalog that holds the seven source tables",
    )
    add("--csv-folder", help="folder of delivered <table>.csv files")
    add("--workbook-folder", help="folder of the second cohort's .xlsx files")
    add = parser.add_argument_group("session").add_argument
    add("--master", help="Spark master, unless spark-submit sets it")
    add("--conf", type=_assignment, action="append", default=[], metavar="NAME=VALUE")
    add = parser.add_argument_group("result").add_argument
    add("--rows", type=int, default=100, help="rows to print")
    add("--save", help="new folder that receives the whole result as Parquet")


def _add_job_options(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    add = parser.add_argument
    params = signature.parameters
    if "stage" in params:
        add("stage", choices=study.STAGES)
    if "out_dir" in params:
        required = params["out_dir"].default is inspect.Parameter.empty
        add(
            "--out",
            dest="out_dir",
            required=required,
            help="folder for the job's outputs",
        )
    if "database" in params:
        add(
            "--database",
            default=params["database"].default,
            help="name of the database to set up",
        )
    if "model_dir" in params:
        add("--model-dir", help="stored model to score with, instead of training one")
    if "settings" in params:
        names = ", ".join(vars(DEFAULTS))
        add(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=names,
        )
    if "pace" in params:
        add("--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch)
        add(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _setting(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    if name not in vars(DEFAULTS):
        raise argparse.ArgumentTypeError(f"there is no setting {name!r}")
    return name, ast.literal_eval(value)
