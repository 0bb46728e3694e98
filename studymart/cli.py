"""Command-line interface: ``python -m studymart``, or ``spark-submit studymart/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from studymart.catalog import JOBS, Job
from studymart.ingest.page_files import read_json_pages, read_parquet_pages
from studymart.marts.store import RefreshMode
from studymart.model.documents import API_RESPONSE_SCHEMA
from studymart.plans.nightly import Stage, Warehouse
from studymart.session import build_session
from studymart.sources.folders import Folder

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_PROBLEM_READERS = {
    "bad-replies": lambda warehouse: warehouse.landing.bad_replies(),
    "rejects": lambda warehouse: warehouse.landing.rejects(),
    "skipped": lambda warehouse: warehouse.staging.skipped_documents(),
    "late-pages": Warehouse.late_pages,
}
_SAVE_HELP = "write the result to this new Parquet folder instead of showing it"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.command(build_session(), arguments) or 0


def _run_nightly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, arguments.warehouse))
    if arguments.history:
        warehouse.staging.adopt_history(arguments.history)
    warehouse.run(
        arguments.stages,
        _read_responses(spark, arguments),
        arguments.run_time,
        RefreshMode(arguments.refresh),
        arguments.load_late_pages,
        spark.read.parquet(arguments.holidays) if arguments.holidays else None,
    )


def _run_landing(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, arguments.warehouse))
    warehouse.arrivals.run(
        _read_responses(spark, arguments, streaming=True), arguments.interval
    )


def _read_responses(
    spark: SparkSession, arguments: argparse.Namespace, streaming: bool = False
) -> DataFrame | None:
    if arguments.replies:
        return (
            (spark.readStream if streaming else spark.read)
            .schema(API_RESPONSE_SCHEMA)
            .parquet(arguments.replies)
        )
    return (
        read_json_pages(Folder(spark, arguments.json_pages), streaming)
        if arguments.json_pages
        else None
    )


def _import_pages(spark: SparkSession, arguments: argparse.Namespace) -> None:
    shards_df = read_parquet_pages(Folder(spark, arguments.archive))
    Warehouse(Folder(spark, arguments.warehouse)).compacted.replace(shards_df)


def _run_checks(spark: SparkSession, arguments: argparse.Namespace) -> int:
    failed_checks = sorted(
        Warehouse(Folder(spark, arguments.warehouse))
        .check()
        .filter("NOT passed")
        .collect()
    )
    for check in failed_checks:
        print(
            f"{check.model}: {check.check_name} of {check.column_name} has {check.failures} failures"
        )
    return 1 if failed_checks else 0


def _report_problems(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(Folder(spark, arguments.warehouse))
    _output(_PROBLEM_READERS[arguments.kind](warehouse), arguments)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse(Folder(spark, arguments.warehouse)).marts.create_views()
    _output(spark.sql(arguments.statement), arguments)


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in Warehouse(Folder(spark, arguments.warehouse)).unused_folders():
        print(folder)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    _output(
        job(
            spark,
            arguments.data_dir,
            **{name: getattr(arguments, name) for name in _get_job_options(job)},
        ),
        arguments,
    )


def _output(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _get_job_options(job: Job) -> dict[str, dict]:
    """Return the argparse type and default for each optional job parameter that can be parsed from a string."""
    options = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = (
            get_args(parameter.annotation)[0]
            if parameter.default is None
            else parameter.annotation
        )
        if param_type in _PARSERS:
            options[name] = {"type": _PARSERS[param_type], "default": parameter.default}
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "studymart", description="A Spark warehouse for clinical-study registries."
    )
    commands = parser.add_subparsers(required=True)

    def add_warehouse_command(
        name: str, handler, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.add_argument("warehouse", help="the folder that holds all layers")
        subparser.set_defaults(command=handler)
        return subparser

    nightly = add_warehouse_command(
        "nightly",
        _run_nightly,
        "Land and compact pages, load staging and refresh the marts.",
    )
    stages = [stage.value for stage in Stage]
    nightly.add_argument("--stages", nargs="+", choices=stages, default=stages)
    nightly.add_argument(
        "--history", help="a data folder whose staging tables precede this warehouse"
    )
    nightly.add_argument(
        "--holidays",
        help="a Parquet table with the column holiday_date, to rebuild dim_date with",
    )
    nightly.add_argument(
        "--load-late-pages",
        action="store_true",
        help="reload days that got pages after their load",
    )
    nightly.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="default: the stamp of the newest load",
    )
    nightly.add_argument(
        "--refresh",
        choices=[mode.value for mode in RefreshMode],
        default=RefreshMode.STANDARD.value,
        help="standard rebuilds the dimensions and upserts the facts; full rebuilds all; incremental upserts all",
    )

    land = add_warehouse_command(
        "land",
        _run_landing,
        "Land pages as a stream, continuing where the last run stopped.",
    )
    land.add_argument(
        "--interval",
        help='keep polling, for example every "1 minute"; default: stop when caught up',
    )
    for subparser in (nightly, land):
        source_group = subparser.add_mutually_exclusive_group(
            required=subparser is land
        )
        source_group.add_argument(
            "--replies", help="a folder of Parquet files with fetched replies"
        )
        source_group.add_argument(
            "--json-pages", help="a folder of <date>/<page number>.json files"
        )

    archive = add_warehouse_command(
        "import-pages",
        _import_pages,
        "Compact an archive of Parquet pages, ready to load.",
    )
    archive.add_argument(
        "archive", help="a folder of <date>/<page number>.parquet files"
    )
    add_warehouse_command(
        "check",
        _run_checks,
        "Run the declared checks on the marts. Exits with 1 if any fails.",
    )
    problems = add_warehouse_command(
        "problems",
        _report_problems,
        "List what was fetched but has not reached staging.",
    )
    problems.add_argument("kind", choices=list(_PROBLEM_READERS))
    query = add_warehouse_command(
        "sql", _run_sql, "Run a Spark SQL statement that reads the marts by name."
    )
    query.add_argument("statement")
    for subparser in (problems, query):
        subparser.add_argument("--save", help=_SAVE_HELP)
    add_warehouse_command(
        "unused",
        _list_unused_folders,
        "List the folders that failed runs and replaced versions have left.",
    )

    job_parsers = commands.add_parser(
        "run", help="Run one job on a data folder."
    ).add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job)
        subparser = job_parsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("--save", help=_SAVE_HELP)
        for option, settings in _get_job_options(job).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help="default: %(default)s", **settings
            )
        subparser.set_defaults(command=_run_job)
    return parser
