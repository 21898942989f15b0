"""Reports on theft timing and reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spokewatch.functions.classify import time_period
from spokewatch.functions.measures import percent
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.totals import SHARE, get_measures, count_by_group
from spokewatch.schema import STUDY_YEARS, YearRange


def thefts_by_year(thefts: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Compute theft count and share per year. The denominator includes thefts outside ``years``."""
    return (
        count_by_group(thefts, ["occ_year"], shown=years.cover("occ_year"))
        .select(
            "occ_year", *aliased_columns(total_thefts="theft_count", percentage=SHARE)
        )
        .orderBy("occ_year")
    )


def thefts_by_month(thefts: DataFrame) -> DataFrame:
    """Compute theft count and average bike cost per month name across all years, highest count first."""
    measures = get_measures(thefts)
    return (
        thefts.filter("occ_month IS NOT NULL")
        .groupBy("occ_month")
        .agg(
            *aliased_columns(
                theft_count=measures.thefts, avg_bike_value=measures.average_cost
            )
        )
        .orderBy(desc("theft_count"), "occ_month")
    )


def thefts_by_weekday(thefts: DataFrame) -> DataFrame:
    """Compute theft count and share per day of the week, excluding null days, highest count first."""
    return (
        count_by_group(
            thefts.filter("occ_dow IS NOT NULL"), aliased_columns(day_of_week="occ_dow")
        )
        .select("day_of_week", "theft_count", *aliased_columns(percentage=SHARE))
        .orderBy(desc("theft_count"), "day_of_week")
    )


def peak_hours(thefts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top hours by theft count, each with its period of the day."""
    measures = get_measures(thefts)
    return (
        thefts.filter("occ_hour IS NOT NULL")
        .groupBy(*aliased_columns(hour_of_day="occ_hour"))
        .agg(*aliased_columns(theft_count=measures.thefts))
        .select("*", *aliased_columns(time_period=time_period("hour_of_day")))
        .orderBy(desc("theft_count"), "hour_of_day")
        .limit(limit)
    )


def year_over_year(thefts: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Compute each year's change in theft count from the previous year with data, skipping gaps."""
    measures = get_measures(thefts)
    change = "thefts - previous"
    return (
        thefts.filter(years.cover("occ_year"))
        .groupBy("occ_year")
        .agg(*aliased_columns(thefts=measures.thefts))
        # An unpartitioned window is safe here: there is only one row per year.
        .select("*", *aliased_columns(previous="lag(thefts) OVER (ORDER BY occ_year)"))
        .select(
            "occ_year",
            "thefts",
            *aliased_columns(
                change_from_previous_year=change,
                percent_change=percent(change, "previous"),
            ),
        )
        .orderBy("occ_year")
    )


def report_delays(thefts: DataFrame) -> DataFrame:
    """Compute the median, 90th percentile and maximum reporting delay in days per premises and year.

    Records with a null or negative delay are counted but excluded from the delay statistics.
    Percentiles are exact and computed from a histogram with one row per delay value, so each
    group's sort size is bounded by the date range rather than the number of thefts.
    """
    keys = aliased_columns(
        theft_year="year(occ_date)", delay="datediff(report_date, occ_date)"
    )
    histogram = thefts.filter("premises IS NOT NULL").groupBy("premises", *keys).count()
    valid_count = "sum(IF(delay >= 0, count, 0))"
    partition_by = "PARTITION BY premises, theft_year"
    window_counts = aliased_columns(
        through=f"{valid_count} OVER ({partition_by} ORDER BY delay)",
        total=f"{valid_count} OVER ({partition_by})",
    )

    def build_percentile_expr(percentile: int) -> str:
        return f"min(delay) FILTER (WHERE delay >= 0 AND through * 100 >= total * {percentile})"

    return (
        histogram.select("*", *window_counts)
        .groupBy("premises", "theft_year")
        .agg(
            *aliased_columns(
                theft_count="sum(count)",
                undated="sum(IF(delay IS NULL, count, 0))",
                backwards="sum(IF(delay < 0, count, 0))",
                median_days=build_percentile_expr(50),
                p90_days=build_percentile_expr(90),
                max_days="max(delay) FILTER (WHERE delay >= 0)",
                same_day_percent=percent("sum(IF(delay = 0, count, 0))", valid_count),
            )
        )
    )
