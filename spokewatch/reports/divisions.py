"""Reports comparing police divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spokewatch.functions.measures import RECOVERED, RECOVERY_RATE, THEFT_COUNT, percent
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.totals import get_measures
from spokewatch.schema import STUDY_YEARS, YearRange

# A day is a spike if it has at least SPIKE_MINIMUM thefts and exceeds the mean of the
# preceding BASELINE_DAYS days by more than SPIKE_DEVIATIONS standard deviations.
BASELINE_DAYS = 28
SPIKE_MINIMUM = 3
SPIKE_DEVIATIONS = 3


def division_recovery(thefts: DataFrame) -> DataFrame:
    """Count recovered and still-stolen bikes per division, highest recovery rate first."""
    measures = get_measures(thefts)
    return (
        thefts.filter("division IS NOT NULL")
        .groupBy("division")
        .agg(
            *aliased_columns(
                total_thefts=measures.thefts,
                recovered=measures.recovered,
                still_stolen=measures.still_stolen,
                recovery_rate_percent=measures.recovery_rate,
            )
        )
        .orderBy(desc("recovery_rate_percent"), "division")
    )


def division_scorecard(thefts: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Compute theft count, annual share, percent change, recovery rate and recovery rank per division and year."""
    previous_count = "lag(theft_count) OVER (PARTITION BY division ORDER BY occ_year)"
    year_total = "sum(theft_count) OVER (PARTITION BY occ_year)"
    return (
        thefts.filter(f"division IS NOT NULL AND {years.cover('occ_year')}")
        .groupBy("division", "occ_year")
        .agg(*aliased_columns(theft_count=THEFT_COUNT, recovery_rate=RECOVERY_RATE))
        .select(
            "division",
            "occ_year",
            "theft_count",
            *aliased_columns(
                share_of_year=percent("theft_count", year_total),
                percent_change=percent(
                    f"theft_count - {previous_count}", previous_count
                ),
                recovery_rate="recovery_rate",
                recovery_rank="rank() OVER (PARTITION BY occ_year ORDER BY recovery_rate DESC)",
            ),
        )
    )


def adjusted_division_recovery(thefts: DataFrame) -> DataFrame:
    """Compare observed and expected recoveries per division, stratified by premises and bike type.

    Some thefts are easier to solve than others, so raw rates favour divisions that get more of
    them. Expected recoveries use the city-wide rate of each (premises, bike type) stratum.
    """
    stratum_window = "OVER (PARTITION BY premises, bike_type)"
    expected = (
        f"thefts * (sum(recovered) {stratum_window} / sum(thefts) {stratum_window})"
    )
    return (
        thefts.filter("division IS NOT NULL")
        .groupBy("division", "premises", "bike_type")
        .agg(*aliased_columns(thefts=THEFT_COUNT, recovered=RECOVERED))
        .select("*", *aliased_columns(expected=expected))
        .groupBy("division")
        .agg(
            *aliased_columns(
                total_thefts="sum(thefts)",
                recovered="sum(recovered)",
                expected_recovered="sum(expected)",
                recovery_ratio="try_divide(sum(recovered), sum(expected))",
            )
        )
    )


def daily_division_trend(
    thefts: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Return gap-filled daily theft counts per division, with moving averages and a spike flag.

    Windows run over daily counts, so partition size is bounded by the date range. They include a
    lookback period before the first output date.
    """
    first_date = f"make_date({years.first:d}, 1, 1)"
    last_date = f"make_date({years.last:d}, 12, 31)"
    lookback_start = f"date_sub({first_date}, {BASELINE_DAYS})"
    # Group out-of-range thefts under a null day so their division still appears in the series.
    day = f"IF(date(occ_date) BETWEEN {lookback_start} AND {last_date}, date(occ_date), NULL)"
    daily_counts = (
        thefts.filter("division IS NOT NULL")
        .groupBy("division", *aliased_columns(day=day))
        .count()
    )

    # Fill date gaps: expand each row up to the next one, and the first back to the lookback start.
    day_window = "OVER (PARTITION BY division ORDER BY day)"
    fill_bounds = aliased_columns(
        since=f"IF(row_number() {day_window} = 1, {lookback_start}, day)",
        until=f"coalesce(date_sub(lead(day) {day_window}, 1), {last_date})",
    )
    series = (
        daily_counts.select("*", *fill_bounds)
        .filter("since <= until")
        .selectExpr("*", "explode(sequence(since, until)) AS theft_day")
        .select(
            "division",
            "theft_day",
            *aliased_columns(theft_count="IF(theft_day = day, count, 0)"),
        )
    )

    def trailing_window(start_offset: int, end_offset: int) -> str:
        frame = f"ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"OVER (PARTITION BY division ORDER BY theft_day {frame})"

    rolling_stats = aliased_columns(
        avg_7=f"sum(theft_count) {trailing_window(6, 0)} / 7",
        avg_28=f"sum(theft_count) {trailing_window(27, 0)} / 28",
        total=f"CAST(sum(theft_count) {trailing_window(BASELINE_DAYS, 1)} AS decimal(18, 0))",
        squares=f"CAST(sum(theft_count * theft_count) {trailing_window(BASELINE_DAYS, 1)} AS decimal(20, 0))",
    )
    # Scale the z-score test by the number of days and square it to use only integer arithmetic.
    scaled_deviation = f"({BASELINE_DAYS} * theft_count - total)"
    scaled_variance = f"({BASELINE_DAYS} * squares - total * total)"
    is_spike = (
        f"theft_count >= {SPIKE_MINIMUM} AND {scaled_deviation} > 0"
        f" AND {scaled_deviation} * {scaled_deviation} > {SPIKE_DEVIATIONS**2} * {scaled_variance}"
    )
    return (
        series.select("*", *rolling_stats)
        .filter(f"theft_day >= {first_date}")
        .select(*series.columns, "avg_7", "avg_28", *aliased_columns(is_spike=is_spike))
    )
