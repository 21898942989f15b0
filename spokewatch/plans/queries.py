"""Run the batch jobs on the tables in a data directory, writing to fresh scratch paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokewatch.operators.fields import with_extra_fields
from spokewatch.plans import analysis, archive, cleaner, history, producer
from spokewatch.plans.database import ReportingDatabase
from spokewatch.plans.end_to_end import run_pipeline
from spokewatch.plans.group_consumer import GroupConsumer
from spokewatch.plans.reporting_table import ReportingTable
from spokewatch.schema import RECORD_TYPES, ddl
from spokewatch.sources.dataset import (
    read_export_rows,
    read_table,
    read_thefts,
    table_path,
)
from spokewatch.sources.scratch import scratch_path
from spokewatch.sources.table import DistinctTable, Table
from spokewatch.sources.topic import FolderTopic, dataset_topic


def publish_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a topic, and return the messages in it."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    producer.publish_exports(spark, table_path(data_dir, "export_files"), topic)
    return producer.describe_published(spark, topic).selectExpr(
        "bigint(origin) AS file_id",
        "payload",
        "record_id",
        "field_count",
        "value_chars",
    )


def consume_from_group_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the group ``cleaner-main`` from its commits, and return its progress."""
    consumer = GroupConsumer(spark, scratch_path(spark, "group"), group="cleaner-main")
    return consumer.run(
        dataset_topic(data_dir), read_table(spark, data_dir, "group_commits")
    )


def clean_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, write them to a table, and return it."""
    table = Table(spark, scratch_path(spark, "cleaned"), ddl(RECORD_TYPES))
    cleaner.clean_into(read_export_rows(spark, data_dir), table)
    return table.read()


def merge_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge CSV exports with differing headers into one table with all their columns."""
    table = Table(spark, scratch_path(spark, "merged"), ddl(RECORD_TYPES))
    cleaner.merge_exports(table_path(data_dir, "export_files"), table)
    return with_extra_fields(table.read())


def archive_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the staged runs as CSV, and return the records read back from the archive."""
    path = scratch_path(spark, "archive")
    archive.archive_runs(read_table(spark, data_dir, "staged_thefts"), path)
    return archive.read_archive(spark, path)


def load_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged runs into a copy of the reporting table, and return the inserted records."""
    table = ReportingTable(spark, scratch_path(spark, "reporting"))
    table.create(read_thefts(spark, data_dir))
    return _with_plain_cost(table.load(read_table(spark, data_dir, "staged_thefts")))


def upsert_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged runs into a copy of the reporting table by record ID, and return it."""
    table = ReportingTable(spark, scratch_path(spark, "reporting"))
    rejects = DistinctTable(spark, scratch_path(spark, "rejects"))
    staged = read_table(spark, data_dir, "staged_thefts")
    return _with_plain_cost(
        table.upsert(staged, rejects, initial=read_thefts(spark, data_dir))
    )


def create_reporting_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a database, and return pre- and post-load stats read from another session."""
    database = ReportingDatabase(spark, f"bike_reports_{uuid.uuid4().hex}")

    def snapshot_from_new_session(stage: str) -> DataFrame:
        stats = ReportingDatabase(spark.newSession(), database.name).contents()
        return spark.createDataFrame(
            stats.selectExpr(f"'{stage}' AS stage", "*").toArrow()
        )

    database.set_up(scratch_path(spark, "database"), read_thefts(spark, data_dir))
    initial_stats = snapshot_from_new_session("created")
    database.load(read_table(spark, data_dir, "staged_thefts"))
    return initial_stats.union(snapshot_from_new_session("loaded"))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of the records in the staged runs."""
    table = history.history_table(spark, scratch_path(spark, "history"))
    history.extend_history(read_table(spark, data_dir, "staged_thefts"), table)
    return table.read()


def refresh_division_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the division view, and return its metrics after each staged run."""
    view = Table(spark, scratch_path(spark, "division-view"))
    staged = read_table(spark, data_dir, "staged_thefts")
    return history.refresh_division_view(read_thefts(spark, data_dir), staged, view)


def run_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fifteen standard reports, and return the row and theft counts of each."""
    return analysis.run_reports(
        read_thefts(spark, data_dir), scratch_path(spark, "reports")
    )


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV exports, and return the dashboard totals."""
    exports_path = table_path(data_dir, "export_files")
    return run_pipeline(spark, exports_path, scratch_path(spark, "chain")).totals


def _with_plain_cost(thefts: DataFrame) -> DataFrame:
    return thefts.withColumn("bike_cost", thefts["bike_cost"].cast("double"))
