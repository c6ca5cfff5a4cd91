"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally import schemas
from daytally.catalogue import discover_queries
from daytally.functions.dates import report_day
from daytally.plans import erasure, history, ingest, landing
from daytally.plans.nightly import fetch_extracts, run_nightly
from daytally.plans.profiles import ProfileTable
from daytally.plans.repair import repair_reports
from daytally.plans.targets import ReportTables
from daytally.session import get_or_create_session
from daytally.sinks import CatalogTable, DatabaseTable, DayTable, FolderTable
from daytally.sources import deliveries
from daytally.sources.database import Connection, run_query
from daytally.sources.database_logs import DatabaseLogs
from daytally.sources.logs import Logs
from daytally.storage import Workspace
from daytally.streaming.activity import (
    FeedActivityStream,
    MessageActivityStream,
    ReportStream,
)
from daytally.streaming.dashboard import DashboardStream
from daytally.streaming.deliveries import DeliveryStream
from daytally.streaming.messages import DeduplicationStream, ReminderStream
from daytally.streaming.sessions import SessionStream
from daytally.streaming.sources import stream_events, stream_feed, stream_messages

_DELIVERIES = {
    "feed": (deliveries.validate_feed_lines, schemas.FEED_LOG),
    "messages": (deliveries.validate_message_lines, schemas.MESSAGE_LOG),
}

# Streaming job name -> (job class, source reader, CLI options that specify its input directories).
_STREAMS = {
    "reports": (ReportStream, stream_events, ("feed", "messages")),
    "dashboard": (DashboardStream, stream_events, ("feed", "messages")),
    "feed-activity": (FeedActivityStream, stream_feed, ("feed",)),
    "sessions": (SessionStream, stream_feed, ("feed",)),
    "deliveries": (DeliveryStream, deliveries.stream_lines, ("feed",)),
    "message-activity": (MessageActivityStream, stream_messages, ("messages",)),
    "deduplicate": (DeduplicationStream, stream_messages, ("messages",)),
    "reminders": (ReminderStream, stream_messages, ("messages",)),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is _list:
        _list()
    else:
        args.run(get_or_create_session(f"daytally {args.command}"), args)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both reports for the day before the run date."""
    source = (
        _load_database_logs(spark, args)
        if args.source_database
        else _load_logs(spark, args)
    )
    day = run_nightly(
        source,
        _get_report_tables(spark, args),
        args.run_date,
        zone=args.zone,
        replace=args.replace,
    )
    print(f"loaded {day}")


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the day before the run date per user in the source database, and write both extracts."""
    fetch_extracts(
        _load_database_logs(spark, args), args.output, args.run_date, args.zone
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on a database, and show the first rows or write the full result."""
    _write_or_show(
        run_query(spark, args.database, args.text, args.connections), args.output
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill both reports for a date range, resuming from any saved progress."""
    logs = _load_logs(spark, args).between(args.first_day, args.last_day, args.zone)
    loaded = history.backfill(logs, _get_report_tables(spark, args), args.progress)
    print(f"loaded {', '.join(loaded) or 'nothing'}")


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the completed days that have no successful run."""
    runs = schemas.enforce_schema(
        _read_source(spark, args, args.runs), schemas.RUN_HISTORY, "run history"
    )
    logs = _load_logs(spark, args).between(
        args.first_day, report_day(zone=args.zone), args.zone
    )
    days = history.catch_up(logs, runs, _get_report_tables(spark, args), args.first_day)
    print(f"caught up on {len(days)} days")


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate the completed days that received new events since a given time."""
    last_day = report_day(zone=args.zone)
    changes = history.restate(
        _load_logs(spark, args),
        _get_report_tables(spark, args),
        args.since,
        last_day,
        args.zone,
    )
    print(f"changed {changes.count()} rows of the wide report")


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the latest valid load per day of both stored reports, and list the days that need a rerun."""
    result = repair_reports(
        _read_source(spark, args, args.wide),
        _read_source(spark, args, args.long),
        args.output,
    )
    print(
        f"run again: {', '.join(map(str, sorted(result.days_to_rerun))) or 'nothing'}"
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the listed users from the landed logs, and restate the affected report days."""
    erased = erasure.erase_users(
        spark.read.parquet(args.users),
        args.logs,
        _get_report_tables(spark, args),
        args.zone,
    )
    print(f"deleted {erased.groupBy().sum('rows_deleted').first()[0] or 0} rows")


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy both logs into tables partitioned by event date, inserting only missing rows."""
    landing.land_logs(_load_logs(spark, args), args.output)


def _profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert one batch of events into the user profile table."""
    is_new = ProfileTable(spark, args.output).upsert(
        _load_logs(spark, args), args.load_id
    )
    print("merged" if is_new else "already merged")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a directory of delivered text files into a log table, and quarantine invalid lines."""
    validate, schema = _DELIVERIES[args.service]
    log = FolderTable(spark, args.log, schema)
    quarantine = FolderTable(spark, args.quarantine, ingest.QUARANTINE_SCHEMA)
    with Workspace(spark, "ingest") as workspace:
        ingest.ingest(
            validate(deliveries.read_lines(spark, args.inbox)),
            log,
            quarantine,
            args.skip_known,
            workspace,
        )


def _report_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load both reports directly from directories of delivered text files."""
    ingest.run_report_from_deliveries(
        spark,
        args.feed,
        args.messages,
        args.quarantine,
        _get_report_tables(spark, args),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in the input directories."""
    job_class, reader, options = _STREAMS[args.job]
    input_dirs = [getattr(args, option) for option in options]
    if None in input_dirs:
        raise SystemExit(
            f"{args.job} needs {' and '.join(f'--{option}' for option in options)}"
        )
    job_class(spark, args.output).start(
        reader(spark, *input_dirs, args.files_per_batch), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory, and show the first rows or write the full result."""
    query = discover_queries()[args.name]
    _write_or_show(
        query(
            spark,
            args.data,
            **dict(_parse_query_param(query, param) for param in args.set),
        ),
        args.output,
    )


def _list() -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{_get_doc_summary(query)}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _read_source(
    spark: SparkSession, args: argparse.Namespace, source: str
) -> DataFrame:
    return (
        spark.table(source)
        if args.source_format == "catalog"
        else spark.read.load(source, args.source_format)
    )


def _load_logs(spark: SparkSession, args: argparse.Namespace) -> Logs:
    return Logs.checked(
        _read_source(spark, args, args.feed), _read_source(spark, args, args.messages)
    )


def _load_database_logs(spark: SparkSession, args: argparse.Namespace) -> DatabaseLogs:
    return DatabaseLogs(
        spark,
        args.source_database,
        args.feed,
        args.messages,
        args.receiver_column,
        args.connections,
    )


def _get_report_tables(spark: SparkSession, args: argparse.Namespace) -> ReportTables:
    def get_table(name: str, schema: StructType) -> DayTable:
        if args.target_database:
            return DatabaseTable(spark, name, schema, args.target_database)
        return (CatalogTable if args.target_catalog else FolderTable)(
            spark, name, schema
        )

    return ReportTables(
        get_table(args.wide, schemas.WIDE_REPORT),
        get_table(args.long, schemas.LONG_REPORT),
    )


def _connection(path: str) -> Connection:
    """Load connection settings from a JSON file, which keeps passwords out of process lists and shell history."""
    return Connection(**json.loads(Path(path).read_text(encoding="utf-8")))


def _parse_query_param(
    query: Callable[..., DataFrame], assignment: str
) -> tuple[str, Any]:
    name, _, value = assignment.partition("=")
    parsers = {
        str: str,
        int: int,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    param_types = {
        key: type(param.default)
        for key, param in inspect.signature(query).parameters.items()
    }
    if param_types.get(name) not in parsers:
        raise SystemExit(f"{query.__name__} has no setting called {name}")
    return name, parsers[param_types[name]](value)


def _get_doc_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    log_options = argparse.ArgumentParser(add_help=False)
    log_options.add_argument(
        "--feed", required=True, help="path or table of the feed log"
    )
    log_options.add_argument(
        "--messages", required=True, help="path or table of the message log"
    )
    log_options.add_argument(
        "--source-format",
        default="parquet",
        help="a file format, or 'catalog' for tables",
    )

    report_options = argparse.ArgumentParser(add_help=False)
    report_options.add_argument(
        "--wide", required=True, help="folder or table of the wide report"
    )
    report_options.add_argument(
        "--long", required=True, help="folder or table of the long report"
    )
    target = report_options.add_mutually_exclusive_group()
    target.add_argument(
        "--target-catalog", action="store_true", help="the reports are catalog tables"
    )
    target.add_argument(
        "--target-database",
        type=_connection,
        metavar="JSON_FILE",
        help="they are database tables",
    )

    zone_options = argparse.ArgumentParser(add_help=False)
    zone_options.add_argument(
        "--zone", default="UTC", help="the time zone whose midnight ends a day"
    )

    run_options = argparse.ArgumentParser(add_help=False, parents=[zone_options])
    run_options.add_argument(
        "--run-date", type=date.fromisoformat, help="today by default"
    )
    run_options.add_argument(
        "--receiver-column",
        default=schemas.SOURCE_RECEIVER_COLUMN,
        help="its name in the source database",
    )
    run_options.add_argument(
        "--connections", type=int, default=1, help="to the source database, per log"
    )

    parser = argparse.ArgumentParser(
        prog="daytally", description="Engagement reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> Callable[..., Any]:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("nightly", _nightly, log_options, report_options, run_options)
    add_arg(
        "--source-database",
        type=_connection,
        metavar="JSON_FILE",
        help="the logs are database tables",
    )
    add_arg(
        "--replace",
        action="store_true",
        help="replace the day rather than append, so that a retry is safe",
    )

    add_arg = add_command("extract", _extract, run_options)
    add_arg("--source-database", type=_connection, metavar="JSON_FILE", required=True)
    add_arg("--feed", default=DatabaseLogs.feed_table, metavar="TABLE")
    add_arg("--messages", default=DatabaseLogs.message_table, metavar="TABLE")
    add_arg("--output", required=True, help="a new Parquet folder")

    add_arg = add_command("sql", _sql)
    add_arg("text", help="a query in the database's own dialect")
    add_arg("--database", type=_connection, metavar="JSON_FILE", required=True)
    add_arg("--connections", type=int, default=1)
    add_arg("--output", help="a new Parquet folder")

    add_arg = add_command(
        "backfill", _backfill, log_options, report_options, zone_options
    )
    add_arg("--first-day", type=date.fromisoformat, required=True)
    add_arg("--last-day", type=date.fromisoformat, required=True)
    add_arg(
        "--progress",
        required=True,
        help="a folder of this backfill's own; pass it again to resume",
    )

    add_arg = add_command(
        "catch-up", _catch_up, log_options, report_options, zone_options
    )
    add_arg("--runs", required=True, help="path or table of the run history")
    add_arg("--first-day", type=date.fromisoformat, required=True)

    add_arg = add_command(
        "restate", _restate, log_options, report_options, zone_options
    )
    add_arg(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="in UTC, unless it has an offset",
    )

    add_arg = add_command("repair", _repair)
    for flag in ("--wide", "--long"):
        add_arg(
            flag,
            required=True,
            help="path or table of the report, with the column extracted_at",
        )
    add_arg(
        "--source-format",
        default="parquet",
        help="a file format, or 'catalog' for tables",
    )
    add_arg(
        "--output",
        required=True,
        help="the folder of the repaired tables and the quarantine",
    )

    add_arg = add_command("erase", _erase, report_options, zone_options)
    add_arg("--users", required=True, help="a Parquet table with the column user_id")
    add_arg("--logs", required=True, help="the output folder of land")

    add_arg = add_command("land", _land, log_options)
    add_arg("--output", required=True)

    add_arg = add_command("profiles", _profiles, log_options)
    add_arg(
        "--load-id",
        required=True,
        help="a load that is merged again under the same id counts once",
    )
    add_arg("--output", required=True)

    add_arg = add_command("ingest", _ingest)
    add_arg("service", choices=_DELIVERIES)
    for flag in ("--inbox", "--log", "--quarantine"):
        add_arg(flag, required=True, metavar="FOLDER")
    add_arg(
        "--skip-known",
        action="store_true",
        help="insert only events that the log lacks, once each",
    )

    add_arg = add_command("report-deliveries", _report_deliveries, report_options)
    for flag in ("--feed", "--messages", "--quarantine"):
        add_arg(flag, required=True, metavar="FOLDER")

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=_STREAMS)
    add_arg("--feed", metavar="FOLDER")
    add_arg("--messages", metavar="FOLDER")
    add_arg(
        "--output",
        required=True,
        help="the folder of the job's checkpoint, state and tables",
    )
    add_arg(
        "--every",
        help="such as '5 minutes'; by default, take what has arrived and stop",
    )
    add_arg("--files-per-batch", type=int)

    add_arg = add_command("query", _query)
    add_arg("name", choices=discover_queries(), metavar="NAME")
    add_arg("--data", required=True, help="the folder of the raw Parquet tables")
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    add_arg("--output", help="a new Parquet folder")

    add_command("list", _list)
    return parser
