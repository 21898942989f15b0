"""Run each streaming job over all input in a data directory, from a fresh checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.operators.fields import with_extra_fields
from spokewatch.sources.dataset import read_thefts, table_path
from spokewatch.sources.scratch import scratch_path
from spokewatch.sources.topic import dataset_topic
from spokewatch.streaming import monitors, records
from spokewatch.streaming.consumer import CleaningConsumer
from spokewatch.streaming.export_watch import ExportWatcher
from spokewatch.streaming.job import TopicJob
from spokewatch.streaming.replay import ReplayDeduplicator


def consume_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the cleaned table, and return that table."""
    consumer = CleaningConsumer(spark, scratch_path(spark, "consumer"))
    return with_extra_fields(_run_to_completion(consumer, data_dir))


def stream_new_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV export once, and return the load log."""
    watcher = ExportWatcher(spark, scratch_path(spark, "exports"))
    watcher.run(table_path(data_dir, "export_files"))
    return watcher.result()


def stream_replay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct payload with its delivery count."""
    return _run_to_completion(
        ReplayDeduplicator(spark, scratch_path(spark, "replays")), data_dir
    )


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message counts by validation outcome."""
    return _run_to_completion(
        monitors.IngestStats(spark, scratch_path(spark, "ingest")), data_dir
    )


def stream_producer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's message bursts, split on gaps of over 30 seconds."""
    return _run_to_completion(
        monitors.ProducerBursts(spark, scratch_path(spark, "bursts")), data_dir
    )


def stream_high_value_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes worth over 1000 per division, in sliding one-hour windows."""
    return _run_to_completion(
        monitors.HighValueWindows(spark, scratch_path(spark, "valuables")), data_dir
    )


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each record in the topic."""
    return _run_to_completion(
        records.LatestRecords(spark, scratch_path(spark, "latest")), data_dir
    )


def stream_division_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the division recovery report, based on the latest version of each record."""
    return _run_to_completion(
        records.LiveDivisionRecovery(spark, scratch_path(spark, "recovery")), data_dir
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message that changes the status of its record."""
    return _run_to_completion(
        records.StatusChanges(spark, scratch_path(spark, "statuses")), data_dir
    )


def stream_recovery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bikes reported as recovered in the topic but still stolen in the thefts table."""
    job = records.RecoveryAlerts(
        read_thefts(spark, data_dir), scratch_path(spark, "alerts")
    )
    return _run_to_completion(job, data_dir)


def _run_to_completion(job: TopicJob | CleaningConsumer, data_dir: str) -> DataFrame:
    job.run(dataset_topic(data_dir))
    return job.result()
