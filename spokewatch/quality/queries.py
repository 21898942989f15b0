"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.operators.cleaning import clean, profile_missing_values
from spokewatch.quality import (
    consistency,
    drift,
    feeds,
    free_dates,
    geometry,
    lag,
    losses,
    repair,
)
from spokewatch.schema import REQUIRED_COLUMNS
from spokewatch.sources.dataset import read_export_rows, read_table, read_thefts
from spokewatch.sources.scratch import scratch_path
from spokewatch.sources.table import Table
from spokewatch.sources.topic import dataset_topic


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV export for header problems and malformed records."""
    return feeds.audit_exports(read_table(spark, data_dir, "export_files"))


def message_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in the topic's messages and the columns they map to."""
    return feeds.profile_message_keys(dataset_topic(data_dir).read(spark))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's unread message count and oldest unread message age."""
    messages = read_table(spark, data_dir, "topic_messages")
    return lag.group_lag(messages, read_table(spark, data_dir, "group_commits"))


def staged_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each staged run and the reporting table."""
    staged = read_table(spark, data_dir, "staged_thefts")
    return drift.compute_run_drift(staged, read_thefts(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and empty strings in each column after cleaning."""
    return profile_missing_values(clean(read_export_rows(spark, data_dir)))


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns after each cleaning stage."""
    return losses.stage_counts(read_export_rows(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records rejected by cleaning and return them with the reason."""
    quarantine = Table(spark, scratch_path(spark, "quarantine"))
    rejected = quarantine.replace(
        losses.find_rejected_records(read_export_rows(spark, data_dir))
    )
    rejection_columns = ("failed_column", "reason", "failed_fields")
    return rejected.select(
        "_id", "event_unique_id", *REQUIRED_COLUMNS, *rejection_columns
    )


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected records whose date or coordinates can be derived from other fields."""
    return repair.repair_records(
        losses.find_rejected_records(read_export_rows(spark, data_dir))
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable dates and numbers that cleaning sets to null."""
    return losses.find_unreadable_values(read_export_rows(spark, data_dir))


def read_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's occurrence and report dates, allowing free-form text."""
    return free_dates.read_free_form_dates(read_export_rows(spark, data_dir))


def read_desk_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered occurrence and report dates in front desk reports."""
    return free_dates.read_free_form_dates(
        read_table(spark, data_dir, "desk_reports"), "entry_id"
    )


def date_field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored date parts that do not match their record's dates."""
    return consistency.find_date_field_mismatches(read_thefts(spark, data_dir))


def geometry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records whose coordinates do not match their GeoJSON."""
    return geometry.geometry_mismatches(read_export_rows(spark, data_dir))


def reconcile_export_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an export with the table to find new, missing, duplicate or changed records."""
    return consistency.reconcile(
        read_export_rows(spark, data_dir), read_thefts(spark, data_dir)
    )
