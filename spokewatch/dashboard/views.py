"""Named SQL views that back the dashboard.

The views reference the reporting table by name rather than by path, so they resolve to whatever is
registered under that name at query time. Row order is not guaranteed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spokewatch.functions.classify import brand, season, time_of_day
from spokewatch.functions.measures import (
    AVERAGE_COST,
    RECOVERED,
    RECOVERY_RATE,
    THEFT_COUNT,
    percent,
)
from spokewatch.functions.sql import identifier, literal, aliased_columns
from spokewatch.schema import STUDY_YEARS, TABLE_NAME, YearRange

MASTER_VIEW = "vw_master_table"

# Reporting table columns passed through to the master view.
MASTER_COLUMNS = (
    "event_unique_id",
    "occ_date",
    "occ_year",
    "occ_month",
    "occ_dow",
    "occ_hour",
    "division",
    "premises",
    "location_type",
    "bike_make",
    "bike_model",
    "bike_type",
    "bike_speed",
    "bike_colour",
    "bike_cost",
    "status",
    "latitude",
    "longitude",
)

# Column names used for the theft count across the summary views.
THEFT_COUNT_COLUMNS = ("theft_count", "total_thefts", "times_stolen")

# Common measure schema for the union of the views, and the renames that align each view with it.
_STACKED_TYPES = {
    "theft_count": "bigint",
    "percentage": "double",
    "avg_value": "double",
    "recovered": "bigint",
    "recovery_rate": "double",
}
_STACKED_COLUMN_RENAMES = {
    "total_thefts": "theft_count",
    "times_stolen": "theft_count",
    "avg_bike_value": "avg_value",
}


def create_master_view(
    spark: SparkSession, table: str = TABLE_NAME, database: str | None = None
) -> DataFrame:
    """Create or replace the view of all thefts with their canonical brand, season and time of day.

    The view is temporary unless ``database`` is given, in which case ``table`` must also be in that
    database.
    """
    columns = {name: name for name in MASTER_COLUMNS} | {
        "bike_cost": "double(bike_cost)",
        "bike_make_clean": brand(),
        "season": season(),
        "time_of_day": time_of_day(),
    }
    query = (
        f"SELECT {_build_select_list(columns)} FROM {_qualify_name(table, database)}"
    )
    return _create_view(spark, MASTER_VIEW, query, database)


def create_summary_views(
    spark: SparkSession,
    table: str = TABLE_NAME,
    database: str | None = None,
    years: YearRange = STUDY_YEARS,
) -> dict[str, DataFrame]:
    """Create or replace the six summary views and return them keyed by name."""

    def summary_sql(key: str, condition: str = "true", **measures: str) -> str:
        return (
            f"SELECT {key}, {_build_select_list(measures)} FROM {_qualify_name(table, database)}"
            f" WHERE {key} IS NOT NULL AND {condition} GROUP BY {key}"
        )

    by_premises = summary_sql("premises", theft_count=THEFT_COUNT, recovered=RECOVERED)
    # Sum both counts so Spark can reuse one aggregation for the subquery and the outer query.
    totals = "(SELECT struct(sum(theft_count) AS thefts, sum(recovered) AS found) FROM by_premises)"
    queries = {
        "vw_hourly_thefts": summary_sql("occ_hour", theft_count=THEFT_COUNT),
        "vw_top_locations": (
            f"WITH by_premises AS ({by_premises}) SELECT premises, theft_count,"
            f" {percent('theft_count', f'{totals}.thefts')} AS percentage, recovered"
            " FROM by_premises"
        ),
        "vw_yearly_trends": summary_sql(
            "occ_year", years.cover("occ_year"), total_thefts=THEFT_COUNT
        ),
        "vw_monthly_patterns": summary_sql(
            "occ_month", theft_count=THEFT_COUNT, avg_bike_value=AVERAGE_COST
        ),
        "vw_bike_brands": summary_sql(
            "bike_make",
            "bike_make NOT IN ('', 'UNKNOWN')",
            times_stolen=THEFT_COUNT,
            avg_value=AVERAGE_COST,
            recovered=RECOVERED,
        ),
        "vw_division_performance": summary_sql(
            "division",
            total_thefts=THEFT_COUNT,
            recovered=RECOVERED,
            recovery_rate=RECOVERY_RATE,
        ),
    }
    return {
        name: _create_view(spark, name, query, database)
        for name, query in queries.items()
    }


def stack_views(views: dict[str, DataFrame]) -> DataFrame:
    """Union the summary views, casting each view's grouping key to a string ``label``."""
    aligned_views = []
    for name, view in views.items():
        view = view.withColumnsRenamed(_STACKED_COLUMN_RENAMES)
        measures = {
            measure: (
                measure if measure in view.columns else f"CAST(NULL AS {data_type})"
            )
            for measure, data_type in _STACKED_TYPES.items()
        }
        label = f"string({view.columns[0]})"
        aligned_views.append(
            view.select(
                *aliased_columns(view_name=literal(name), label=label, **measures)
            )
        )
    return reduce(DataFrame.union, aligned_views)


def _create_view(
    spark: SparkSession, name: str, query: str, database: str | None
) -> DataFrame:
    name = _qualify_name(name, database)
    spark.sql(
        f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {name} AS {query}"
    )
    return spark.table(name)


def _build_select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in columns.items())


def _qualify_name(name: str, database: str | None) -> str:
    return ".".join(map(identifier, [database, name] if database else name.split(".")))
