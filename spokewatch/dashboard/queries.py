"""Named dashboard queries that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.dashboard import charts, filters, views
from spokewatch.schema import TABLE_NAME
from spokewatch.sources.dataset import read_table, read_thefts
from spokewatch.sources.scratch import scratch_path
from spokewatch.sources.table import Table


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six summary views and return the union of their rows."""
    read_thefts(spark, data_dir).createOrReplaceTempView(TABLE_NAME)
    return views.stack_views(views.create_summary_views(spark))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the master view and return its rows."""
    read_thefts(spark, data_dir).createOrReplaceTempView(TABLE_NAME)
    return views.create_master_view(spark)


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent unsolved evening and night thefts of adult bikes in three divisions."""
    return filters.drill_down(
        read_thefts(spark, data_dir),
        occ_years=[2022, 2023, 2024],
        divisions=["DV01", "DV03", "DV08"],
        bike_types=["MOUNTAIN", "ROAD", "HYBRID", "ELECTRIC"],
        statuses=["STOLEN"],
        seasons=["Summer", "Fall"],
        times_of_day=["Evening", "Night"],
    )


def dashboard_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for each dashboard request's filter selection."""
    requests = read_table(spark, data_dir, "dashboard_requests")
    return filters.compute_request_totals(read_thefts(spark, data_dir), requests)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the cube of totals for every filter combination."""
    cube = Table(spark, scratch_path(spark, "cube"))
    return cube.replace(filters.build_filter_cube(read_thefts(spark, data_dir)))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts per month from 2014 to 2024 for the trend chart."""
    return charts.monthly_series(read_thefts(spark, data_dir))


def dashboard_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts for the division, premises and bike type bar charts."""
    return charts.count_by_dimension(read_thefts(spark, data_dir))


def brand_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the theft share and recovery rate for each canonical brand."""
    return charts.brand_shares(read_thefts(spark, data_dir))


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare theft counts by season and time of day with the winter baseline."""
    return charts.season_comparison(read_thefts(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts and recoveries by bike type and price band."""
    return charts.price_bands(read_thefts(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts by hour and weekday."""
    return charts.weekday_hour_heatmap(read_thefts(spark, data_dir))
