"""Reports on the attributes and value of stolen bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from spokewatch.functions.measures import RECOVERED, THEFT_COUNT
from spokewatch.functions.sql import case_when, aliased_columns
from spokewatch.functions.text import all_non_empty
from spokewatch.operators.joins import join_lookup
from spokewatch.operators.ranks import values_at_ranks
from spokewatch.operators.totals import SHARE, get_measures, count_by_group
from spokewatch.schema import STUDY_YEARS, YearRange


def top_makes(thefts: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most stolen makes with average value and recoveries. Make codes are not mapped."""
    measures = get_measures(thefts)
    return (
        thefts.filter("bike_make NOT IN ('', 'UNKNOWN')")
        .groupBy("bike_make")
        .agg(
            *aliased_columns(
                times_stolen=measures.thefts,
                avg_value=measures.average_cost,
                recovered=measures.recovered,
                recovery_rate=measures.recovery_rate,
            )
        )
        .orderBy(desc("times_stolen"), "bike_make")
        .limit(limit)
    )


def top_colours(thefts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most stolen colours. Empty strings count only in the percentage denominator."""
    thefts_with_colour = thefts.filter("bike_colour IS NOT NULL")
    return (
        count_by_group(thefts_with_colour, ["bike_colour"], shown="bike_colour <> ''")
        .select("bike_colour", "theft_count", *aliased_columns(percentage=SHARE))
        .orderBy(desc("theft_count"), "bike_colour")
        .limit(limit)
    )


def bike_type_values(thefts: DataFrame) -> DataFrame:
    """Return the count and average, min and max value per type for bikes with a valid price."""
    measures = get_measures(thefts)
    return (
        thefts.filter(f"bike_type IS NOT NULL AND {measures.is_priced}")
        .groupBy("bike_type")
        .agg(
            *aliased_columns(
                theft_count=measures.thefts,
                avg_value=measures.average_cost,
                min_value=f"double({measures.lowest_cost})",
                max_value=f"double({measures.highest_cost})",
            )
        )
        .orderBy(desc("theft_count"), "bike_type")
    )


def high_value_thefts(
    thefts: DataFrame, cost_threshold: int = 1000, limit: int = 20
) -> DataFrame:
    """Return the most valuable stolen bikes, breaking ties by record ID."""
    output_columns = (
        "bike_make",
        "bike_model",
        "bike_type",
        "bike_cost",
        "occ_year",
        "premises",
        "status",
    )
    return (
        thefts.filter(col("bike_cost") > cost_threshold)
        .orderBy(desc("bike_cost"), *map(asc_nulls_last, ("_id", *output_columns)))
        .limit(limit)
        .select(*output_columns)
        .withColumn("bike_cost", expr("double(bike_cost)"))
        .withColumnRenamed("premises", "location")
    )


def top_models_per_division(
    thefts: DataFrame, years: YearRange = STUDY_YEARS, limit: int = 5
) -> DataFrame:
    """Return the most stolen make and model pairs for each division and year.

    Spark applies the limit within each task before the window shuffle, so the long tail of
    free-text models is never sent to a single partition.
    """
    sort_order = "theft_count DESC, bike_make, bike_model"
    rank_expr = (
        f"row_number() OVER (PARTITION BY division, occ_year ORDER BY {sort_order})"
    )
    return (
        thefts.filter(f"division IS NOT NULL AND {years.cover('occ_year')}")
        .filter(all_non_empty("bike_make", "bike_model"))
        .groupBy("division", "occ_year", "bike_make", "bike_model")
        .agg(
            *aliased_columns(
                theft_count=THEFT_COUNT, total_value="double(sum(bike_cost))"
            )
        )
        .withColumn("place", expr(rank_expr))
        .filter(col("place") <= limit)
        .select(
            "division",
            "occ_year",
            "place",
            "bike_make",
            "bike_model",
            "theft_count",
            "total_value",
        )
    )


def multi_bike_events(thefts: DataFrame) -> DataFrame:
    """Return incidents involving multiple bikes, with their total value and recovery count.

    Bikes are deduplicated by record ID within each incident. Each bike takes the maximum cost
    across its rows and counts as recovered if any row is marked recovered.
    """
    bikes = (
        thefts.filter(f"_id IS NOT NULL AND {all_non_empty('event_unique_id')}")
        .groupBy("event_unique_id", "_id")
        .agg(
            *aliased_columns(
                value="max(bike_cost)",
                is_back=f"{RECOVERED} > 0",
                stolen_at="min(occ_date)",
            )
        )
    )
    outcome_conditions = {
        "all": "recovered_bikes = bikes",
        "none": "recovered_bikes = 0",
    }
    return (
        bikes.groupBy("event_unique_id")
        .agg(
            *aliased_columns(
                bikes="count(*)",
                recovered_bikes="count_if(is_back)",
                total_value="double(sum(value))",
                first_day="date(min(stolen_at))",
            )
        )
        .filter("bikes >= 2")
        .select("*", *aliased_columns(outcome=case_when(outcome_conditions, "some")))
    )


def cost_outliers(thefts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return bikes whose cost exceeds ``Q3 + iqr_multiplier * IQR`` for their bike type.

    Quartiles are exact (nearest rank): the lowest costs at or above 25% and 75% of the values.
    """
    priced_thefts = thefts.filter("bike_type IS NOT NULL AND bike_cost > 0")

    def contains_quartile(quartile: int) -> str:
        return f"(below * 4 < total * {quartile} AND through * 4 >= total * {quartile})"

    quartiles = values_at_ranks(
        priced_thefts,
        keys=["bike_type"],
        order=["bike_cost"],
        bucket="floor(ln(bike_cost) * 128)",
        wanted=f"{contains_quartile(1)} OR {contains_quartile(3)}",
    )
    upper_fences = (
        quartiles.groupBy("bike_type")
        .agg(*aliased_columns(q1="min(bike_cost)", q3="max(bike_cost)"))
        .select(
            "*", *aliased_columns(upper_fence=f"q3 + {iqr_multiplier:d} * (q3 - q1)")
        )
    )
    cast_exprs = {
        name: f"double({name})" for name in ("bike_cost", "q1", "q3", "upper_fence")
    }
    return (
        join_lookup(priced_thefts, upper_fences, ["bike_type"])
        .filter("bike_cost > upper_fence")
        .select("_id", "bike_type", "bike_make", *aliased_columns(**cast_exprs))
    )
