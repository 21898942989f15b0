"""Aggregations for the dashboard's time series, bar charts and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokewatch.functions.classify import (
    WEEKDAYS,
    brand,
    month_number,
    price_band,
    season,
    time_of_day,
)
from spokewatch.functions.measures import (
    RECOVERED,
    RECOVERY_RATE,
    THEFT_COUNT,
    percent,
    ratio,
)
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import normalize_text
from spokewatch.operators.totals import SHARE, count_by_group
from spokewatch.schema import STUDY_YEARS, YearRange

BAR_DIMENSIONS = ("division", "premises", "bike_type")


def monthly_series(thefts: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Count thefts per month in ``years``, with year-to-date totals and year-over-year change.

    Uses the stored year and month name rather than the date. Months without thefts are zero-filled.
    """
    monthly_counts = (
        thefts.filter(years.cover("occ_year"))
        .groupBy("occ_year", "occ_month")
        .count()
        .select("occ_year", *aliased_columns(month_no=month_number()), "count")
    )
    calendar = thefts.sparkSession.range(
        12 * years.first, 12 * (years.last + 1), numPartitions=1
    )
    zero_counts = calendar.selectExpr("int(id div 12)", "int(id % 12) + 1", "0L")
    prior_year_count = "lag(theft_count) OVER (PARTITION BY month_no ORDER BY occ_year)"
    trend_columns = aliased_columns(
        year_to_date="sum(theft_count) OVER (PARTITION BY occ_year ORDER BY month_no)",
        change_from_last_year=f"theft_count - {prior_year_count}",
    )
    return (
        monthly_counts.filter("month_no > 0")
        .union(zero_counts)
        .groupBy("occ_year", "month_no")
        .agg(*aliased_columns(theft_count="sum(count)"))
        .select("*", *trend_columns)
        .orderBy("occ_year", "month_no")
    )


def count_by_dimension(
    thefts: DataFrame, dimensions: Sequence[str] = BAR_DIMENSIONS
) -> DataFrame:
    """Return the theft count, percentage and rank for each dimension value, including null."""
    total = "sum(theft_count) OVER (PARTITION BY dimension)"
    rank = "rank() OVER (PARTITION BY dimension ORDER BY theft_count DESC)"
    return (
        thefts.select(*dimensions)
        .unpivot([], None, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(*aliased_columns(theft_count=THEFT_COUNT))
        .select(
            "*",
            *aliased_columns(percentage=percent("theft_count", total), bar_rank=rank),
        )
    )


def brand_shares(thefts: DataFrame) -> DataFrame:
    """Return the theft share, recovery rate and distinct spelling count per canonical brand."""
    return (
        count_by_group(thefts, ["bike_make"], recovered=RECOVERED)
        .groupBy(*aliased_columns(bike_make_clean=brand()))
        .agg(
            *aliased_columns(
                theft_count="sum(theft_count)",
                spellings="count(bike_make)",
                percentage=percent("sum(theft_count)", "max(total)"),
                recovered="sum(recovered)",
                recovery_rate=percent("sum(recovered)", "sum(theft_count)"),
            )
        )
    )


def season_comparison(thefts: DataFrame) -> DataFrame:
    """Count thefts by season and time of day, with the ratio to the matching winter count.

    Each season also gets a subtotal row whose ``time_of_day`` is ``All``.
    """
    counts = count_by_group(
        thefts, aliased_columns(season=season(), part=time_of_day())
    )
    winter_count = (
        "max(IF(season = 'Winter', theft_count, NULL)) OVER (PARTITION BY time_of_day)"
    )
    return (
        counts.selectExpr("*", "explode(array(part, 'All')) AS time_of_day")
        .groupBy("season", "time_of_day")
        .agg(*aliased_columns(theft_count="sum(theft_count)", total="max(total)"))
        .select(
            "*",
            *aliased_columns(
                percentage=SHARE, ratio_to_winter=ratio("theft_count", winter_count)
            ),
        )
        .drop("total")
    )


def price_bands(thefts: DataFrame) -> DataFrame:
    """Count thefts by bike type and price band, with percentage within type and recovery rate."""
    percentage_of_type = percent(
        "theft_count", "sum(theft_count) OVER (PARTITION BY bike_type)"
    )
    return (
        thefts.groupBy("bike_type", *aliased_columns(price_band=price_band()))
        .agg(
            *aliased_columns(
                theft_count=THEFT_COUNT,
                recovered=RECOVERED,
                recovery_rate=RECOVERY_RATE,
            )
        )
        .select(
            "bike_type",
            "price_band",
            "theft_count",
            *aliased_columns(percentage_of_type=percentage_of_type),
            "recovered",
            "recovery_rate",
        )
    )


def weekday_hour_heatmap(thefts: DataFrame) -> DataFrame:
    """Pivot hourly theft counts by weekday and add the peak day, breaking ties by earliest day."""
    days = [day.lower() for day in WEEKDAYS]
    counts = (
        thefts.filter("occ_hour BETWEEN 0 AND 23")
        .groupBy("occ_hour", "occ_dow")
        .count()
    )
    zero_counts = thefts.sparkSession.range(0, 24, numPartitions=1).selectExpr(
        "int(id)", "''", "0L"
    )
    day_sums = {
        day: f"sum(IF({normalize_text('occ_dow')} = '{day.upper()}', count, 0))"
        for day in days
    }
    when_clauses = " ".join(f"WHEN {day} THEN '{day}'" for day in days)
    peak_day = f"CASE greatest({', '.join(days)}) WHEN 0 THEN NULL {when_clauses} END"
    return (
        counts.union(zero_counts)
        .groupBy("occ_hour")
        .agg(*aliased_columns(**day_sums))
        .select("*", *aliased_columns(peak_day=peak_day))
    )
