"""Run the fifteen standard reports together and write each to its own table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from spokewatch.functions.sql import array_literal, literal, aliased_columns
from spokewatch.operators.totals import preaggregate
from spokewatch.reports import bikes, divisions, places, temporal
from spokewatch.schema import STUDY_YEARS, YearRange, require_columns
from spokewatch.sources import files
from spokewatch.sources.table import Table

NEEDED_COLUMNS = (
    "_id",
    "occ_year",
    "occ_month",
    "occ_dow",
    "occ_hour",
    "division",
    "location_type",
    "premises",
    "bike_make",
    "bike_model",
    "bike_type",
    "bike_colour",
    "bike_cost",
    "status",
)

# Column names that reports use for theft counts. A report without one has a row per theft.
_COUNT_COLUMNS = ("theft_count", "total_thefts", "times_stolen", "thefts")

# Each report ends in a few tiny stages, so run reports concurrently to keep the cluster busy.
_CONCURRENT_REPORTS = 8


@dataclass(frozen=True)
class AnalysisSettings:
    """Year range, top-N limits and thresholds for the reports."""

    years: YearRange = STUDY_YEARS
    top_hours: int = 10
    top_premises: int = 15
    top_makes: int = 15
    top_colours: int = 10
    top_values: int = 20
    top_risks: int = 15
    top_recoveries: int = 20
    high_value: int = 1000
    small_group: int = 50


def standard_reports(
    thefts: DataFrame, settings: AnalysisSettings
) -> dict[str, DataFrame]:
    """Build the fifteen standard reports, keyed by name.

    The fourteen aggregate reports share one scan of the thefts, which runs eagerly in this call.
    Only the high-value thefts report scans the table again.
    """
    require_columns(thefts, NEEDED_COLUMNS)
    by_calendar, by_location, by_premises, by_make = preaggregate(
        thefts,
        ["occ_year", "occ_dow", "bike_colour"],
        ["occ_hour", "location_type", "division", "status"],
        ["occ_month", "premises", "status", "bike_type", "is_priced"],
        ["bike_make", "status"],
    )
    return {
        "thefts_by_year": temporal.thefts_by_year(by_calendar, settings.years),
        "thefts_by_month": temporal.thefts_by_month(by_premises),
        "thefts_by_weekday": temporal.thefts_by_weekday(by_calendar),
        "peak_hours": temporal.peak_hours(by_location, settings.top_hours),
        "top_premises": places.top_premises(by_premises, settings.top_premises),
        "location_type_risk": places.location_type_risk(by_location),
        "division_recovery": divisions.division_recovery(by_location),
        "top_makes": bikes.top_makes(by_make, settings.top_makes),
        "top_colours": bikes.top_colours(by_calendar, settings.top_colours),
        "bike_type_values": bikes.bike_type_values(by_premises),
        "high_value_thefts": bikes.high_value_thefts(
            thefts, settings.high_value, settings.top_values
        ),
        "time_location_risk": places.time_location_risk(
            by_location, settings.top_risks
        ),
        "seasonal_premises_risk": places.seasonal_premises_risk(
            by_premises, settings.small_group
        ),
        "year_over_year": temporal.year_over_year(by_calendar, settings.years),
        "recovery_factors": places.recovery_factors(
            by_location, settings.small_group, settings.top_recoveries
        ),
    }


def run_reports(
    thefts: DataFrame, output: str, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Overwrite each report's table under ``output``, and return its row and theft counts.

    All reports read the file listing captured when ``thefts`` was opened, so a concurrent load is
    not visible to any of them.
    """
    spark = thefts.sparkSession
    reports = standard_reports(thefts, settings)

    def write_report(name: str) -> DataFrame:
        report_df = Table(spark, files.join(output, name)).replace(reports[name])
        count_expr = next(
            (column for column in _COUNT_COLUMNS if column in report_df.columns), "1L"
        )
        return report_df.select(
            *aliased_columns(
                report=literal(name), row_count="1L", thefts_covered=count_expr
            )
        )

    with ThreadPoolExecutor(_CONCURRENT_REPORTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in reports
        ]
        results = [future.result() for future in futures]
    zero_counts = spark.sql(f"SELECT explode({array_literal(reports)}), 0L, 0L")
    return (
        reduce(DataFrame.union, [*results, zero_counts])
        .groupBy("report")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)", thefts_covered="sum(thefts_covered)"
            )
        )
    )
