"""Command-line interface: ``shoptrail {report,job,stream} NAME --source SOURCE [options]``.

Each command's options are derived from the signature of the function it runs.
"""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shoptrail import reports
from shoptrail.functions.times import HOUR_MS
from shoptrail.jobs import ad_tables, category_tables, loads, rankings
from shoptrail.parameters import JobParameters
from shoptrail.session import build_session
from shoptrail.sinks.databases import (
    CatalogDatabase,
    Database,
    FolderDatabase,
    JdbcDatabase,
)
from shoptrail.sources.streams import FILES_PER_BATCH, stream_click_topic
from shoptrail.sources.tables import CATALOG_PREFIX
from shoptrail.streaming import launch
from shoptrail.streaming.job import make_console_publisher

# Read credentials from the environment to keep them out of process listings.
JDBC_ENV_VARS = {"user": "SHOPTRAIL_JDBC_USER", "password": "SHOPTRAIL_JDBC_PASSWORD"}

Command = Callable[..., DataFrame]


def _get_module_functions(module: ModuleType) -> list[Command]:
    functions = filter(inspect.isfunction, vars(module).values())
    return [
        function for function in functions if function.__module__ == module.__name__
    ]


COMMANDS: dict[str, list[Command]] = {
    "report": _get_module_functions(reports),
    "job": [
        rankings.hot_categories_top10,
        rankings.hot_category_top_sessions,
        loads.warehouse_tables_replace,
        loads.action_clean_load,
        loads.actions_date_range_export,
        loads.ad_click_lines_parse,
        category_tables.daily_category_metrics_load,
        category_tables.approx_category_weekly_visitors,
        ad_tables.ad_user_counts_merge,
        ad_tables.area_top_ads_backfill,
    ],
    "stream": _get_module_functions(launch),
}

# CLI options, keyed by the function parameter they populate.
_OPTIONS = {
    "parameters": {
        "--parameters": {
            "type": JobParameters.from_json,
            "metavar": "JSON",
            "help": "an object with the strings startDate, endData and targetPageFlow",
        }
    },
    "seed": {"--seed": {"type": int, "help": "the same seed draws the same sample"}},
    "cutoff": {
        "--cutoff": {"metavar": "DATE", "help": "learn from the days before this one"}
    },
    "output": {
        "--output": {"required": True, "metavar": "FOLDER", "help": "where to write"}
    },
    "load_name": {
        "--load-name": {"required": True, "help": "a load of this name counts once"}
    },
    "database": {
        "--database": {"required": True, "help": "the catalog database to write"}
    },
    "results": {
        "--results": {
            "required": True,
            "help": "a folder, catalog:DATABASE or a JDBC URL",
        },
        "--jdbc-option": {
            "action": "append",
            "metavar": "KEY=VALUE",
            "help": "for the writer",
        },
    },
    "launch": {
        "--output": {
            "required": True,
            "metavar": "FOLDER",
            "help": "checkpoint and tables",
        },
        "--catch-up": {
            "action": "store_true",
            "help": "stop once all present input is done",
        },
        "--files-per-batch": {
            "type": int,
            "metavar": "N",
            "help": f"{FILES_PER_BATCH} by default",
        },
        "--print-rows": {
            "type": int,
            "metavar": "N",
            "help": "print N changed rows of each batch",
        },
        "--lateness-hours": {
            "type": int,
            "metavar": "N",
            "help": "drop older state and rows",
        },
        "--kafka": {
            "nargs": 2,
            "metavar": ("SERVERS", "TOPIC"),
            "help": "read clicks from here",
        },
        "--kafka-option": {
            "action": "append",
            "metavar": "KEY=VALUE",
            "help": "for the reader",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save or print its result."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.command.__name__, options.hive)
    result = options.command(
        spark, options.source, **_build_command_kwargs(spark, options)
    )
    if options.save:
        result.write.parquet(options.save)
    elif options.show:
        result.show(options.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per report, job and stream."""
    parser = argparse.ArgumentParser(prog="shoptrail", fromfile_prefix_chars="@")
    group_parsers = parser.add_subparsers(required=True)
    for group, commands in COMMANDS.items():
        subparsers = group_parsers.add_parser(group).add_subparsers(
            required=True, metavar="NAME"
        )
        for command in commands:
            summary = inspect.getdoc(command).partition("\n")[0]
            _add_options(subparsers.add_parser(command.__name__, help=summary), command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    parser.description = inspect.getdoc(command)
    parser.set_defaults(command=command)
    parser.add_argument(
        "--source", required=True, help="folder of tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=100, metavar="N", help="or print N rows of it"
    )
    for parameter in _get_command_parameters(command):
        for flag, definition in _OPTIONS[parameter].items():
            parser.add_argument(flag, **definition)


def _get_command_parameters(command: Command) -> list[str]:
    """Return the command's parameter names, excluding the leading session and source."""
    return list(inspect.signature(command).parameters)[2:]


def _build_command_kwargs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    builders = {"database": _database, "results": _results, "launch": _launch}
    kwargs = {
        name: (
            builders[name](spark, options)
            if name in builders
            else getattr(options, name)
        )
        for name in _get_command_parameters(options.command)
    }
    return {name: value for name, value in kwargs.items() if value is not None}


def _database(spark: SparkSession, options: argparse.Namespace) -> CatalogDatabase:
    return CatalogDatabase(spark, options.database)


def _results(spark: SparkSession, options: argparse.Namespace) -> Database:
    if options.results.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, options.results.removeprefix(CATALOG_PREFIX))
    if not options.results.startswith("jdbc:"):
        return FolderDatabase(spark, options.results)
    credentials = {
        key: os.environ[var] for key, var in JDBC_ENV_VARS.items() if var in os.environ
    }
    jdbc_options = credentials | _parse_key_value_pairs(options.jdbc_option)
    return JdbcDatabase(options.results, jdbc_options, rankings.JDBC_COLUMN_MAPPINGS)


def _launch(spark: SparkSession, options: argparse.Namespace) -> launch.Launch:
    if options.kafka and options.files_per_batch:
        raise ValueError(
            "a topic has no files; use --kafka-option maxOffsetsPerTrigger=N"
        )
    if options.kafka_option and not options.kafka:
        raise ValueError("--kafka-option needs --kafka")
    lateness_hours = options.lateness_hours
    print_rows = options.print_rows
    kafka_options = _parse_key_value_pairs(options.kafka_option)
    click_log = (
        stream_click_topic(spark, *options.kafka, kafka_options)
        if options.kafka
        else None
    )
    return launch.Launch(
        output=options.output,
        live=not options.catch_up,
        click_log=click_log,
        files_per_batch=options.files_per_batch or FILES_PER_BATCH,
        lateness_ms=None if lateness_hours is None else lateness_hours * HOUR_MS,
        publish=None if print_rows is None else make_console_publisher(print_rows),
    )


def _parse_key_value_pairs(pairs: Sequence[str] | None) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs or ())
