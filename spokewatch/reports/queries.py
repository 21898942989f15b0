"""Entry points that run each report with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.reports import bikes, divisions, findings, patterns, places, temporal
from spokewatch.sources.dataset import read_thefts


def thefts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts per year from 2014 to 2024, with each year's share of all thefts."""
    return temporal.thefts_by_year(read_thefts(spark, data_dir))


def thefts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theft count and average bike value per month name."""
    return temporal.thefts_by_month(read_thefts(spark, data_dir))


def thefts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theft count and share per day of the week."""
    return temporal.thefts_by_weekday(read_thefts(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hours of the day by theft count."""
    return temporal.peak_hours(read_thefts(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in theft count."""
    return temporal.year_over_year(read_thefts(spark, data_dir))


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reporting delays in days, by premises and year."""
    return temporal.report_delays(read_thefts(spark, data_dir))


def top_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 premises by theft count."""
    return places.top_premises(read_thefts(spark, data_dir))


def location_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theft count and average bike value per location type."""
    return places.location_type_risk(read_thefts(spark, data_dir))


def time_location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 (day/night, location type) groups by theft count."""
    return places.time_location_risk(read_thefts(spark, data_dir))


def seasonal_premises_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (premises, month) groups with more than 50 thefts."""
    return places.seasonal_premises_risk(read_thefts(spark, data_dir))


def recovery_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (location type, division) groups by recovery rate."""
    return places.recovery_factors(read_thefts(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 bike makes by theft count."""
    return bikes.top_makes(read_thefts(spark, data_dir))


def top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 bike colours by theft count."""
    return bikes.top_colours(read_thefts(spark, data_dir))


def bike_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the value of stolen bikes by bike type."""
    return bikes.bike_type_values(read_thefts(spark, data_dir))


def high_value_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive bikes valued over 1000."""
    return bikes.high_value_thefts(read_thefts(spark, data_dir))


def top_models_per_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 models by theft count per division and year."""
    return bikes.top_models_per_division(read_thefts(spark, data_dir))


def multi_bike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in which more than one bike was stolen."""
    return bikes.multi_bike_events(read_thefts(spark, data_dir))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thefts whose reported cost is a high outlier for the bike type."""
    return bikes.cost_outliers(read_thefts(spark, data_dir))


def division_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions by recovery rate."""
    return divisions.division_recovery(read_thefts(spark, data_dir))


def division_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theft count, percent change and recovery rank per division and year."""
    return divisions.division_scorecard(read_thefts(spark, data_dir))


def adjusted_division_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each division's observed recoveries with those expected from its case mix."""
    return divisions.adjusted_division_recovery(read_thefts(spark, data_dir))


def daily_division_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily theft counts per division, with moving averages and a spike flag."""
    return divisions.daily_division_trend(read_thefts(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six headline metrics."""
    return findings.key_findings(read_thefts(spark, data_dir))


def frequent_theft_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of theft attributes and compute their lift."""
    return patterns.frequent_theft_patterns(read_thefts(spark, data_dir))
