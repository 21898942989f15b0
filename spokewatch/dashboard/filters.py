"""The dashboard's six filters: year, division, bike type, status, season and time of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spokewatch.functions.classify import season, time_of_day
from spokewatch.functions.measures import THEFT_COUNT, ratio
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import digest
from spokewatch.operators.joins import join_lookup

# Maps each filter column to the request field that holds its selected values.
FILTERS = {
    "occ_year": "occ_years",
    "division": "divisions",
    "bike_type": "bike_types",
    "status": "statuses",
    "season": "seasons",
    "time_of_day": "times_of_day",
}

_SUMS = {
    name: f"sum({name})"
    for name in ("theft_count", "recovered", "costed", "total_cost")
}

_DRILL_DOWN_COLUMNS = (
    "event_unique_id",
    "occ_date",
    "occ_year",
    "division",
    "premises",
    "bike_type",
    "double(bike_cost) AS bike_cost",
    "status",
    "latitude",
    "longitude",
    "season",
    "time_of_day",
)


def drill_down(
    thefts: DataFrame,
    *,
    occ_years: Sequence[int] | None = None,
    divisions: Sequence[str] | None = None,
    bike_types: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    times_of_day: Sequence[str] | None = None,
) -> DataFrame:
    """Return the thefts that match all filters. Empty or ``None`` filters are ignored."""
    filter_values = (occ_years, divisions, bike_types, statuses, seasons, times_of_day)
    df = _add_time_labels(thefts)
    for column, values in zip(FILTERS, filter_values):
        if values:
            df = df.filter(col(column).isin(list(values)))
    return df.selectExpr(*_DRILL_DOWN_COLUMNS)


def build_filter_cube(thefts: DataFrame) -> DataFrame:
    """Build a cube of theft totals over all filter dimensions.

    A rolled-up dimension is null, and ``open_mask`` (the grouping id) distinguishes it from a null
    in the data. Thefts are pre-aggregated, so only distinct combinations of filter values are
    expanded into the 64 grouping sets.
    """
    totals = (
        _aggregate_by_filters(thefts)
        .cube(*FILTERS)
        .agg(*aliased_columns(open_mask="int(grouping_id())", **_SUMS))
    )
    return totals.select("open_mask", *FILTERS, *_SUMS).withColumn(
        "total_cost", expr("double(total_cost)")
    )


def compute_request_totals(thefts: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the theft count, recovery count and average bike value for each request's filters.

    Requests are never joined to individual thefts, and identical selections are computed once.
    Each selection is joined to pre-aggregated totals on year, then filtered on its other value
    lists. This avoids expanding the lists into their Cartesian product, so the work per selection
    is bounded by the combinations present in the data.
    """
    # An unset filter becomes null. An all-null list becomes empty and matches nothing.
    filter_exprs = {
        field: f"IF(size({field}) > 0, sort_array(array_distinct(array_compact({field}))), NULL)"
        for field in FILTERS.values()
    }
    normalized = requests.select("request_id", *aliased_columns(**filter_exprs))
    normalized = normalized.select(
        "*",
        *aliased_columns(
            selection=digest(f"to_json(struct({', '.join(filter_exprs)}))")
        ),
    )
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    selections = (
        normalized.drop("request_id")
        .distinct()
        .repartition(num_partitions, "selection")
    )
    selections_by_year = selections.selectExpr(
        "*", "explode(coalesce(occ_years, array(NULL))) AS year"
    )

    # Count each group under its own year, and under a null year for selections with no year filter.
    non_year_columns = [column for column in FILTERS if column != "occ_year"]
    totals_by_year = (
        _aggregate_by_filters(thefts)
        .selectExpr("*", "explode(array_distinct(array(occ_year, NULL))) AS year")
        .groupBy("year", *non_year_columns)
        .agg(*aliased_columns(**_SUMS))
    )
    predicates = (
        f"({FILTERS[c]} IS NULL OR array_contains({FILTERS[c]}, {c}))"
        for c in non_year_columns
    )
    selection_totals = (
        join_lookup(selections_by_year, totals_by_year, ["year"], null_safe=True)
        .filter(" AND ".join(predicates))
        .groupBy("selection")
        .agg(*aliased_columns(**_SUMS))
    )
    return join_lookup(normalized, selection_totals, ["selection"], "left").select(
        "request_id",
        *aliased_columns(
            theft_count="coalesce(theft_count, 0)",
            recovered="coalesce(recovered, 0)",
            avg_bike_value=ratio("total_cost", "costed"),
        ),
    )


def _add_time_labels(thefts: DataFrame) -> DataFrame:
    return thefts.withColumns(
        {"season": expr(season()), "time_of_day": expr(time_of_day())}
    )


def _aggregate_by_filters(thefts: DataFrame) -> DataFrame:
    """Aggregate thefts by each combination of filter values present in the data."""
    return (
        _add_time_labels(thefts)
        .groupBy(*FILTERS)
        .agg(
            *aliased_columns(
                theft_count=THEFT_COUNT,
                costed="count(bike_cost)",
                total_cost="sum(bike_cost)",
            )
        )
        .select(
            "*", *aliased_columns(recovered="IF(status = 'RECOVERED', theft_count, 0)")
        )
    )
