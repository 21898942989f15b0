"""Command-line interface with one subcommand per job, plus ``query`` to run any named query."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spokewatch.catalog import all_queries
from spokewatch.dashboard.views import create_master_view, create_summary_views
from spokewatch.models.recovery import score_recovery, train_recovery_model
from spokewatch.plans.analysis import AnalysisSettings, run_reports
from spokewatch.plans.archive import archive_runs, read_archive
from spokewatch.plans.cleaner import clean_into, merge_exports
from spokewatch.plans.database import ReportingDatabase
from spokewatch.plans.end_to_end import run_pipeline
from spokewatch.plans.group_consumer import GroupConsumer
from spokewatch.plans.history import (
    extend_history,
    history_table,
    refresh_division_view,
)
from spokewatch.plans.producer import publish_exports
from spokewatch.plans.reporting_table import ReportingTable
from spokewatch.schema import STUDY_YEARS, TABLE_NAME, YearRange
from spokewatch.session import build_session
from spokewatch.sources import files
from spokewatch.sources.dataset import read_path
from spokewatch.sources.table import DistinctTable, Table
from spokewatch.sources.topic import FolderTopic, open_topic
from spokewatch.streaming import monitors, records
from spokewatch.streaming.consumer import (
    DEFAULT_GROUP,
    DEFAULT_IDLE_SECONDS,
    CleaningConsumer,
)
from spokewatch.streaming.export_watch import ExportWatcher
from spokewatch.streaming.replay import ReplayDeduplicator

_STREAMING_JOBS = {
    "replays": ReplayDeduplicator,
    "ingest": monitors.IngestStats,
    "bursts": monitors.ProducerBursts,
    "valuables": monitors.HighValueWindows,
    "latest": records.LatestRecords,
    "recovery": records.LiveDivisionRecovery,
    "statuses": records.StatusChanges,
}

_ARGUMENT_HELP = {
    "exports": "a CSV file, a folder or pattern of them, or a .parquet table of their texts",
    "topic": "kafka://host:port/name, or a folder that stands in for the topic",
    "output": "the folder that the job writes to",
    "table": "the reporting table",
    "database": "the name of the database in Spark's catalog",
    "staged": "cleaned records with run_id and line_no",
    "records": "the records to read",
    "commits": "a table of the offsets that consumer groups have committed",
    "model": "the folder of the recovery model",
    "data_dir": "a folder with the input tables as <name>.parquet",
    "statement": "a Spark SQL query",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, query in all_queries().items():
            print(f"{query.area:<10} {name:<28} {query.summary}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spokewatch").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        args.action(spark, args)
        while getattr(args, "every", None):
            time.sleep(args.every)
            args.action(spark, args)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"spokewatch: {error}", file=sys.stderr)
        return 1
    return 0


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every record in the CSV exports to the topic."""
    publish_exports(spark, args.exports, open_topic(args.topic))


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume and clean new messages from the topic, writing to a table and a CSV copy."""
    consumer = CleaningConsumer(
        spark,
        args.output,
        args.group,
        csv_output=args.csv_output,
        keep_unknown=args.keep_unknown,
        free_form_dates=args.free_form_dates,
    )
    topic = open_topic(args.topic)
    if args.idle and isinstance(topic, FolderTopic):
        files.make_folder(spark, topic.path)
    consumer.run_until_idle(topic, args.idle)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume consuming and cleaning messages from a consumer group's committed offsets."""
    consumer = GroupConsumer(spark, args.output, args.group)
    _show(consumer.run(open_topic(args.topic), read_path(spark, args.commits)), args)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Clean and log the CSV exports that haven't been loaded yet."""
    ExportWatcher(spark, args.output).run(args.exports)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new messages from the topic and show the updated result."""
    job = _STREAMING_JOBS[args.job](spark, args.output)
    job.run(open_topic(args.topic))
    _show(job.result(), args)


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for bikes reported as recovered in the topic but marked stolen in the table."""
    job = records.RecoveryAlerts(read_path(spark, args.table), args.output)
    job.run(open_topic(args.topic))
    _show(job.result(), args)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw text records and write them to a table."""
    table = Table(spark, args.output)
    if args.csv:
        merge_exports(args.records, table, args.free_form_dates)
    else:
        clean_into(read_path(spark, args.records), table, args.free_form_dates)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive staged runs as CSV files."""
    archive_runs(read_path(spark, args.staged), args.output)


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create the reporting table from existing theft records."""
    ReportingTable(spark, args.table, by_year=args.by_year).create(
        read_path(spark, args.records)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append cleaned records that are not already in the reporting table."""
    cleaned = (
        read_archive(spark, args.records)
        if args.archive
        else read_path(spark, args.records)
    )
    table = ReportingTable(spark, args.table, by_year=args.by_year)
    print(f"added {table.load(cleaned).count()} records")


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert staged runs into the reporting table by record number; write rejects to the output."""
    table = ReportingTable(spark, args.table)
    table.upsert(
        read_path(spark, args.staged), rejects=DistinctTable(spark, args.output)
    )


def _database(spark: SparkSession, args: Namespace) -> None:
    """Create the thefts table and the seven views in the catalog if missing, then load records."""
    database = ReportingDatabase(spark, args.database)
    database.set_up(args.output, read_path(spark, args.table))
    if args.load:
        database.load(read_path(spark, args.load))
    _show(database.contents(), args)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Update the record version history from staged runs."""
    extend_history(read_path(spark, args.staged), history_table(spark, args.output))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the materialized division metrics to reflect the staged runs."""
    thefts = read_path(spark, args.table)
    staged = read_path(spark, args.staged)
    _show(refresh_division_view(thefts, staged, Table(spark, args.output)), args)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Generate and save the fifteen standard reports."""
    fields = dataclasses.fields(AnalysisSettings)
    options = {field.name: getattr(args, field.name) for field in fields}
    settings = AnalysisSettings(**options | {"years": YearRange(*args.years)})
    _show(run_reports(read_path(spark, args.table), args.output, settings), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the reporting table and the dashboard views."""
    read_path(spark, args.table).createOrReplaceTempView(TABLE_NAME)
    create_master_view(spark)
    create_summary_views(spark)
    _show(spark.sql(args.statement), args)


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline from CSV exports to dashboard totals."""
    topic = open_topic(args.topic) if args.topic else None
    options = {
        "keep_unknown": args.keep_unknown,
        "free_form_dates": args.free_form_dates,
    }
    _show(run_pipeline(spark, args.exports, args.output, topic, **options).totals, args)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model that predicts bike recovery."""
    train_recovery_model(read_path(spark, args.table), args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score thefts with a saved model and write them with their recovery probability."""
    Table(spark, args.output).replace(
        score_recovery(read_path(spark, args.table), args.model)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    result = all_queries()[args.name].run(spark, args.data_dir)
    _show(Table(spark, args.output).replace(result) if args.output else result, args)


def _show(result: DataFrame, args: Namespace) -> None:
    result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokewatch", description="Stolen-bike reports on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(action)
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for positional in positionals:
            if positional == "job":
                sub.add_argument("job", choices=_STREAMING_JOBS)
            elif positional == "name":
                sub.add_argument(
                    "name", choices=all_queries(), metavar="name", help="see 'list'"
                )
            else:
                sub.add_argument(positional, help=_ARGUMENT_HELP[positional])
        return sub

    chain = add_command("chain", _chain, "exports", "output")
    chain.add_argument("--topic", help=_ARGUMENT_HELP["topic"])
    add_command("publish", _publish, "exports", "topic")

    consume = add_command("consume", _consume, "topic", "output")
    consume.add_argument("--group", default=DEFAULT_GROUP, help="the consumer group")
    consume.add_argument(
        "--csv-output", help="where the CSV copy goes, such as an object store"
    )
    consume.add_argument(
        "--idle",
        type=float,
        nargs="?",
        default=0,
        const=DEFAULT_IDLE_SECONDS,
        help="wait for messages, and stop after so many seconds without one (%(const)s)",
    )
    resume = add_command("resume", _resume, "topic", "commits", "output")
    resume.add_argument("--group", required=True, help="the consumer group")
    watch = add_command("watch", _watch, "exports", "output")
    follow = add_command("follow", _follow, "job", "topic", "output")
    alert = add_command("alert", _alert, "topic", "table", "output")
    for stream in (consume, watch, follow, alert):
        stream.add_argument(
            "--every", type=float, help="run again after so many seconds, for good"
        )

    clean = add_command("clean", _clean, "records", "output")
    clean.add_argument(
        "--csv", action="store_true", help="read CSV exports instead of Parquet"
    )
    for cleaner in (chain, consume, clean):
        flag_kwargs = {
            "action": argparse.BooleanOptionalAction,
            "default": cleaner is consume,
        }
        cleaner.add_argument(
            "--free-form-dates", help="read human dates too", **flag_kwargs
        )
        if cleaner is not clean:
            cleaner.add_argument(
                "--keep-unknown", help="store unknown keys as columns", **flag_kwargs
            )
    add_command("archive", _archive, "staged", "output")
    create = add_command("create", _create, "records", "table")
    load = add_command("load", _load, "records", "table")
    load.add_argument(
        "--archive", action="store_true", help="read the records from a CSV archive"
    )
    add_command("upsert", _upsert, "staged", "table", "output")
    for writer in (create, load):
        writer.add_argument(
            "--by-year", action="store_true", help="partition a new table by year"
        )
    database = add_command("database", _database, "database", "table", "output")
    database.add_argument(
        "--load", help="cleaned records to append to the database's table"
    )
    add_command("history", _history, "staged", "output")
    add_command("refresh", _refresh, "staged", "table", "output")

    reports = add_command("reports", _reports, "table", "output")
    reports.add_argument(
        "--years", type=int, nargs=2, default=STUDY_YEARS, metavar=YearRange._fields
    )
    for field in dataclasses.fields(AnalysisSettings):
        if field.name != "years":
            option = "--" + field.name.replace("_", "-")
            reports.add_argument(
                option, type=int, default=field.default, help="(%(default)s)"
            )
    add_command("sql", _sql, "table", "statement")
    add_command("train", _train, "table", "model")
    add_command("score", _score, "table", "model", "output")

    query = add_command("query", _query, "name", "data_dir")
    query.add_argument("--output", help="store the whole result as a table there")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )
    return parser
