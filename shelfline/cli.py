"""Command-line interface. See ``python -m shelfline --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import (
    analyses,
    cascades,
    daily_sales,
    intake,
    loading,
    merges,
    migrations,
    repair,
    scripts,
    statements,
)
from shelfline.models import demand, inactivity, ratings, recommendations
from shelfline.plans import (
    catalogue,
    customers,
    estimates,
    payments,
    promotions,
    rekeying,
    sales,
    tables,
    views,
)
from shelfline.quality import incoming, stored
from shelfline.replay import job as replay
from shelfline.session import build_session
from shelfline.shop import STORED_TABLES
from shelfline.sources.database import Database, open_for_write
from shelfline.sources.scratch import temporary_results
from shelfline.streaming import orders, screening, summaries

_MODULES = (
    *(
        catalogue,
        customers,
        sales,
        payments,
        promotions,
        estimates,
        rekeying,
        tables,
        views,
    ),
    *(incoming, stored),
    *(
        loading,
        migrations,
        intake,
        merges,
        daily_sales,
        cascades,
        statements,
        scripts,
        repair,
        analyses,
        replay,
    ),
    *(summaries, orders, screening),
    *(ratings, recommendations, inactivity, demand),
)


def _is_task_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


# Registry of reports and jobs: every function with the signature (spark, source, ...) -> DataFrame.
TASKS = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_task_function(function)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, task in TASKS.items():
            print(f"{name:32}{inspect.getdoc(task).splitlines()[0].replace('``', '')}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        arguments.master, _parse_key_value_pairs(arguments.conf)
    )
    logger = logging.getLogger("shelfline")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        with temporary_results(spark):
            return arguments.action(spark, arguments) or 0
    finally:
        logger.setLevel(previous_level)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfline", description="Reports, changes and checks for a book shop's tables."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports and jobs that `run` takes.")

    def add_command(
        name: str,
        action: Callable,
        output_help: str | None = None,
        output_optional: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("--input", required=True, metavar="FOLDER")
        if output_help:
            subparser.add_argument(
                "--output",
                required=not output_optional,
                metavar="FOLDER",
                help=output_help,
            )
        return subparser

    dry_run_help = "where changes go: another folder, or the input itself; without it the run is a trial"
    run_parser = add_command("run", _run, dry_run_help, output_optional=True)
    run_parser.add_argument("task", choices=TASKS, metavar="TASK")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the task",
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--as-of", type=_time, help="the present for the views, instead of the clock"
    )
    for result_parser in (run_parser, sql_parser):
        result_parser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result there as Parquet"
        )
        result_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise, the rows to print",
        )

    add_command(
        "statements", _statements, dry_run_help, output_optional=True
    ).add_argument("script", metavar="FILE")
    add_command(
        "upgrade",
        _upgrade,
        "where the upgraded tables go, which may be the input itself",
    )
    add_command("setup", _setup, "the database to build")
    add_command("export", _export, "a new folder for the files")
    add_command("analyses", _analyses, "the folder for the results")
    add_command(
        "audit",
        _audit,
        "where the report and the offending rows go",
        output_optional=True,
    )
    load_parser = add_command("load", _load, "the database to load into")
    load_parser.add_argument("table", choices=[spec.name for spec in STORED_TABLES])
    load_parser.add_argument("--mode", choices=["replace", "append"], default="append")
    add_command("compact", _compact).add_argument("tables", nargs="*")
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report or job by name."""
    task = TASKS[arguments.task]
    overrides = _parse_key_value_pairs(arguments.set)
    if arguments.output:
        overrides["output"] = arguments.output
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(task).parameters.items())[2:]
    }
    if unknown := sorted(overrides.keys() - defaults.keys()):
        supported = ", ".join(defaults) or "nothing"
        raise SystemExit(
            f"{arguments.task} takes no {', '.join(unknown)}; it takes: {supported}"
        )
    parameters = {
        name: _parse_param(defaults[name], text) for name, text in overrides.items()
    }
    _save_or_show(task(spark, arguments.input, **parameters), arguments)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables and the reporting views."""
    db = Database(spark, arguments.input)
    for spec in STORED_TABLES:
        db[spec.name].createOrReplaceTempView(spec.name)
    views.publish_views(spark, db, arguments.as_of)
    _save_or_show(spark.sql(arguments.query), arguments)


def _statements(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the inserts and deletes in a JSON file; the exit status is 1 if any is rolled back."""
    script = json.loads(Path(arguments.script).read_text(encoding="utf-8"))
    report = scripts.run_guarded_statements(
        spark, arguments.input, arguments.output, script
    )
    report.sort("seq").show(len(script), truncate=False)
    return 0 if report.filter("NOT committed").isEmpty() else 1


def _upgrade(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Migrate a database to the latest schema."""
    migrations.upgrade(open_for_write(spark, arguments.input, arguments.output))


def _setup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build a database from delimited files, one folder per table."""
    loading.database_setup(spark, arguments.input, arguments.output).show()


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the stored tables as delimited files."""
    loading.export_tables(spark, arguments.input, arguments.output)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Bulk load a batch of delimited files into one table."""
    table = loading.bulk_load(
        spark, arguments.input, arguments.output, arguments.table, arguments.mode
    )
    print(f"{arguments.table} has {table.count()} rows")


def _analyses(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the predefined analytical queries, writing each result to its own folder."""
    analyses.run_analytical_queries(spark, arguments.input, arguments.output).show(
        truncate=False
    )


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check the stored tables against all constraints; the exit status is 1 if any is violated."""
    report = stored.integrity_audit(spark, arguments.input, arguments.output)
    if stored.is_clean(report):
        print("every rule holds")
        return 0
    report.filter("n_rows > 0").sort(report.columns).show(
        report.count(), truncate=False
    )
    return 1


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the named tables into fewer files and list the folders that are no longer in use."""
    db = Database(spark, arguments.input)
    for table in arguments.tables:
        migrations.compact(db, table)
    for folder in db.unused_folders():
        print(folder)


def _save_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)


def _parse_key_value_pairs(settings: Sequence[str]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (setting.partition("=") for setting in settings)
    }


def _time(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


def _parse_param(default: object, text: str) -> object:
    """Parse a parameter based on the type of its default: a string, an ISO timestamp or date, or JSON."""
    if default is None or isinstance(default, str):
        return text
    if isinstance(default, date):
        return (
            _time(text) if isinstance(default, datetime) else date.fromisoformat(text)
        )
    return json.loads(text)
