"""Entry points that run each approximate query with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.sketches import bikes, distinct
from spokewatch.sources.dataset import read_thefts
from spokewatch.sources.scratch import scratch_path
from spokewatch.sources.table import Table


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store event sketches by division and year, and estimate distinct event counts from them."""
    summary_table = Table(spark, scratch_path(spark, "event-summaries"))
    summary_table.append(distinct.summarize_events(read_thefts(spark, data_dir)))
    return distinct.estimate_events(summary_table.read())


def approx_active_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct theft locations per division over a trailing 12-month window."""
    return distinct.estimate_active_locations(read_thefts(spark, data_dir))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bike cost percentiles by type and year."""
    return bikes.cost_percentiles(read_thefts(spark, data_dir))


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models estimated to account for at least 0.1% of thefts."""
    return bikes.frequent_models(read_thefts(spark, data_dir))
