"""The command line: ``python -m speedspan COMMAND``."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from speedspan.jobs.extracts import extract_by_sql, run_statement
from speedspan.jobs.loads import load_volume_files
from speedspan.jobs.publishing import convert_reports, run_report
from speedspan.plans import catalog
from speedspan.session import build_session
from speedspan.settings import (
    SettingsError,
    load_settings,
    parse_source,
    read_settings_file,
)
from speedspan.sinks.folders import preview, write_table
from speedspan.sources.database import Database, DatabaseUnavailable, check_connection
from speedspan.sources.delimited import (
    RELATION_FILE,
    REPORT_FILE,
    VOLUME_FILE,
    read_lines,
)
from speedspan.sources.headers import read_with_file_header
from speedspan.sources.schemas import SchemaError
from speedspan.sources.tables import Tables

LAYOUTS = {"relation": RELATION_FILE, "volumes": VOLUME_FILE, "report": REPORT_FILE}


def report(arguments: argparse.Namespace) -> None:
    """Compute the exceedance report and publish it as a CSV file named by the time of the run."""
    settings = load_settings(arguments.settings)
    print(
        run_report(build_session(settings.spark), settings, previews=arguments.preview)
    )


def check_database(arguments: argparse.Namespace) -> None:
    """Log in to the source database and print its version."""
    settings = load_settings(arguments.settings)
    if not isinstance(settings.readings, Database):
        raise SettingsError("section [readings] names no database")
    print(check_connection(build_session(settings.spark), settings.readings))


def csv_to_json(arguments: argparse.Namespace) -> None:
    """Convert published CSV reports to JSON lines."""
    convert_reports(
        build_session(), arguments.source, arguments.target, arguments.preview
    )


def load_volumes(arguments: argparse.Namespace) -> None:
    """Load semicolon files of vehicle counts into a typed table and quarantine their bad lines."""
    load = load_volume_files(build_session(), arguments.source, arguments.target)
    print(f"{load.loaded.count()} lines loaded, {load.quarantined.count()} quarantined")


def show(arguments: argparse.Namespace) -> None:
    """Show the first rows of a relation, volume or report file under the headings that it really has."""
    preview(
        arguments.source,
        read_with_file_header(
            build_session(), arguments.source, LAYOUTS[arguments.layout]
        ),
    )


def land(arguments: argparse.Namespace) -> None:
    """Store raw text files as a table with one row per line."""
    write_table(read_lines(build_session(), arguments.source), arguments.target)


def plans(arguments: argparse.Namespace) -> None:
    """List the plans that can be run."""
    for name, plan in sorted(catalog().items()):
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def run(arguments: argparse.Namespace) -> None:
    """Run a plan over a folder of tables."""
    plan = catalog()[arguments.plan]
    given = {"work_dir": arguments.work_dir, "last_run": arguments.last_run}
    options = {
        name: value
        for name, value in given.items()
        if value and name in inspect.signature(plan).parameters
    }
    _write_or_preview(
        plan(build_session(), arguments.data_dir, **options), arguments.output
    )


def sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement over the readings, as the view readings_baseline or by their table's own name."""
    request = (
        arguments.statement,
        arguments.output,
        arguments.preview or not arguments.output,
    )
    if os.path.isfile(arguments.origin):
        spark = build_session(parse_source(read_settings_file(arguments.origin)).spark)
        extract_by_sql(spark, f"file://{os.path.abspath(arguments.origin)}", *request)
    else:
        spark = build_session()
        run_statement(
            spark, Tables(spark, arguments.origin).path("speed_readings"), *request
        )


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (SettingsError, SchemaError, DatabaseUnavailable, FileExistsError) as error:
        print(f"speedspan: {error}", file=sys.stderr)
        return 1
    return 0


def _write_or_preview(result: DataFrame, output: str | None) -> None:
    if output:
        write_table(result, output)
    else:
        preview("Result", result)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "settings": {"help": "an INI file like settings.example.ini"},
        "source": {"help": "a file, a folder or a glob pattern"},
        "target": {"help": "the folder to write; earlier output in it is replaced"},
        "layout": {"choices": LAYOUTS},
        "plan": {
            "choices": catalog(),
            "metavar": "plan",
            "help": "one of the names that 'plans' lists",
        },
        "data_dir": {"help": "the folder that holds the input tables"},
        "origin": {
            "help": "a settings file that names the readings, or the folder that holds the input tables"
        },
        "statement": {"help": "Spark SQL"},
        "--preview": {
            "action": "store_true",
            "help": "also show the first rows of each stage",
        },
        "--work-dir": {
            "help": "where the plan keeps its tables; give it again to resume"
        },
        "--last-run": {
            "type": date.fromisoformat,
            "help": "the date of the last nightly report to publish",
        },
        "--output": {
            "help": "replace this Parquet table with the result instead of showing its first rows"
        },
    }
    parser = argparse.ArgumentParser(
        prog="speedspan", description="Road-speed analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[argparse.Namespace], None], *names: str) -> None:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in names:
            subparser.add_argument(name, **options[name])

    add(report, "settings", "--preview")
    add(check_database, "settings")
    add(csv_to_json, "source", "target", "--preview")
    add(load_volumes, "source", "target")
    add(show, "layout", "source")
    add(land, "source", "target")
    add(plans)
    add(run, "plan", "data_dir", "--work-dir", "--last-run", "--output")
    add(sql, "origin", "statement", "--output", "--preview")
    return parser
