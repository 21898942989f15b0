"""Theft reports by premises and location type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from spokewatch.functions.classify import day_or_night, season
from spokewatch.functions.sql import all_not_null, aliased_columns
from spokewatch.operators.totals import SHARE, get_measures, count_by_group


def top_premises(thefts: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top premises by theft count, with recoveries and share of thefts with non-null premises."""
    measures = get_measures(thefts)
    with_premises = thefts.filter("premises IS NOT NULL")
    keys = aliased_columns(neighborhood="premises")
    return (
        count_by_group(
            with_premises,
            keys,
            recovered=measures.recovered,
            recovery_rate=measures.recovery_rate,
        )
        .withColumn("percentage", expr(SHARE))
        .select(
            "neighborhood", "theft_count", "percentage", "recovered", "recovery_rate"
        )
        .orderBy(desc("theft_count"), "neighborhood")
        .limit(limit)
    )


def location_type_risk(thefts: DataFrame) -> DataFrame:
    """Compute theft count, share and average bike cost per location type, highest count first."""
    measures = get_measures(thefts)
    with_location_type = thefts.filter("location_type IS NOT NULL")
    return (
        count_by_group(
            with_location_type, ["location_type"], avg_bike_value=measures.average_cost
        )
        .select(
            "location_type",
            "theft_count",
            *aliased_columns(percentage=SHARE),
            "avg_bike_value",
        )
        .orderBy(desc("theft_count"), "location_type")
    )


def time_location_risk(thefts: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top (day/night, location type) groups by theft count, with their share of all thefts."""
    time_of_day = aliased_columns(
        time_of_day=f"IF(occ_hour IS NULL, NULL, {day_or_night()})"
    )
    keys = ("time_of_day", "location_type")
    return (
        count_by_group(
            thefts, [*time_of_day, "location_type"], shown=all_not_null(keys)
        )
        .select(*keys, "theft_count", *aliased_columns(percentage=SHARE))
        .orderBy(desc("theft_count"), *keys)
        .limit(limit)
    )


def seasonal_premises_risk(thefts: DataFrame, count_threshold: int = 50) -> DataFrame:
    """Return (premises, month) groups above ``count_threshold``. Unrecognized months count as fall."""
    measures = get_measures(thefts)
    keys = ("premises", "occ_month")
    return (
        thefts.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*aliased_columns(theft_count=measures.thefts))
        .filter(col("theft_count") > count_threshold)
        .select("*", *aliased_columns(season=season(otherwise="Fall")))
        .orderBy(desc("theft_count"), *keys)
    )


def recovery_factors(
    thefts: DataFrame, count_threshold: int = 50, limit: int = 20
) -> DataFrame:
    """Return the top (location type, division) groups by recovery rate, among those above ``count_threshold``."""
    measures = get_measures(thefts)
    keys = ("location_type", "division")
    return (
        thefts.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                total_thefts=measures.thefts,
                recovered=measures.recovered,
                recovery_rate=measures.recovery_rate,
            )
        )
        .filter(col("total_thefts") > count_threshold)
        .orderBy(desc("recovery_rate"), *keys)
        .limit(limit)
    )
