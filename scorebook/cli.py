"""Command-line interface. See `python -m scorebook --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.catalogue import JOBS
from scorebook.reports.adhoc import run_sql
from scorebook.session import create_session
from scorebook.warehouse.compaction import (
    MAX_ROWS_PER_FILE,
    compact,
    compaction_report,
    measure_table_sizes,
)
from scorebook.warehouse.refresh import loaded_archives, refresh
from scorebook.warehouse.store import TableStore, open_tables
from scorebook.warehouse.vacuum import leftovers


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return
    try:
        result_df = options.command(create_session(options.master), options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"scorebook: {error}") from error
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archives = open_tables(spark, options.archives).match_archives
    return loaded_archives(
        refresh(TableStore(spark, options.tables), archives, options.strict)
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return open_tables(spark, options.tables).read(options.table)


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, options.tables)
    uncompacted = store.latest()
    sizes = measure_table_sizes(uncompacted)
    return compaction_report(
        uncompacted, compact(store, options.file_rows, sizes), sizes
    )


def _list_unused_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return leftovers(TableStore(spark, options.tables))


def _run_sql_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_sql(
        open_tables(spark, options.tables), options.statement, dict(options.parameters)
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, text in options.parameters:
        if name not in job_params:
            raise SystemExit(
                f"{options.job} has no parameter {name!r}; it has {list(job_params)}"
            )
        job_kwargs[name] = int(text) if job_params[name].annotation is int else text
    return job(spark, options.tables, **job_kwargs)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scorebook", description="Ball-by-ball cricket data on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows").set_defaults(
        command=None
    )

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument("tables", help="the folder of the tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write all rows as Parquet instead"
        )
        return subparser

    load_parser = add_command(
        "load", _load, "replace the tables by the matches in ZIP archives"
    )
    load_parser.add_argument("archives", help="a .zip file, or a folder of them")
    load_parser.add_argument(
        "--strict", action="store_true", help="skip archives with a bad document"
    )
    add_command("show", _show, "print a table").add_argument("table")
    compact_parser = add_command(
        "compact",
        _run_compaction,
        "rewrite the tables in key order, merging small files",
    )
    compact_parser.add_argument(
        "--file-rows",
        type=int,
        default=MAX_ROWS_PER_FILE,
        help="the most rows in a file",
    )
    add_command(
        "unused",
        _list_unused_files,
        "list what replaced tables and killed loads have left on disk",
    )
    sql_parser = add_command("sql", _run_sql_command, "run Spark SQL over the tables")
    sql_parser.add_argument("statement", help="with parameters written as :NAME")
    run_parser = add_command("run", _run_job, "run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    for command_parser in (sql_parser, run_parser):
        command_parser.add_argument(
            "parameters", nargs="*", type=_parse_assignment, metavar="NAME=VALUE"
        )
    return parser
