"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.geo import VALID_POINT
from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.schema import STUDY_YEARS, YearRange
from spokewatch.sources.scratch import materialize

# 2**14 registers: at most 16 kB per sketch, for a standard error of about 0.8%.
_REGISTER_BITS = 14

_ESTIMATE = "hll_sketch_estimate(hll_union_agg(sketch, true))"


def summarize_events(thefts: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Aggregate thefts into a count and an HLL sketch of event IDs per division and year.

    Summaries from incremental loads can be appended to stored ones; :func:`estimate_events` merges them.
    """
    sketch = f"hll_sketch_agg(nullif(event_unique_id, ''), {_REGISTER_BITS})"
    return (
        thefts.filter(f"division IS NOT NULL AND {years.cover('occ_year')}")
        .groupBy("division", "occ_year")
        .agg(*aliased_columns(theft_count=THEFT_COUNT, sketch=sketch))
    )


def estimate_events(summaries: DataFrame) -> DataFrame:
    """Estimate distinct events per division and year, per division, per year and overall.

    A null key marks a subtotal, in which an event that appears in several groups is counted once.
    """
    totals = aliased_columns(theft_count="sum(theft_count)", approx_events=_ESTIMATE)
    return summaries.cube("division", "occ_year").agg(*totals)


def estimate_active_locations(
    thefts: DataFrame, years: YearRange = STUDY_YEARS, window_months: int = 12
) -> DataFrame:
    """Count thefts and estimate distinct locations over a trailing window, per division and month.

    Sketches are built once per month, then merged for each window of ``window_months`` months.
    """
    first_month = 12 * years.first
    last_month = 12 * years.last + 11
    month_index = "year(occ_date) * 12 + month(occ_date) - 1"
    # Group out-of-range thefts under a null month so their division still appears in the result.
    month_key = f"IF({month_index} BETWEEN {first_month - window_months + 1} AND {last_month}, {month_index}, NULL)"
    sketch = f"hll_sketch_agg(xxhash64(latitude, longitude), {_REGISTER_BITS})"
    monthly_sketches = materialize(
        thefts.filter(f"division IS NOT NULL AND {VALID_POINT}")
        .groupBy("division", *aliased_columns(month=month_key))
        .agg(*aliased_columns(thefts=THEFT_COUNT, sketch=sketch))
    )
    windowed_sketches = monthly_sketches.selectExpr(
        "division",
        f"explode(sequence(month, month + {window_months - 1})) AS ending",
        "thefts",
        "sketch",
    )
    month_spine = (
        monthly_sketches.select("division")
        .distinct()
        .selectExpr(
            "division", f"explode(sequence({first_month}, {last_month}))", "0L", "NULL"
        )
    )
    return (
        windowed_sketches.filter(f"ending BETWEEN {first_month} AND {last_month}")
        .union(month_spine)
        .groupBy(
            "division",
            *aliased_columns(
                month_start="make_date(ending div 12, ending % 12 + 1, 1)"
            ),
        )
        .agg(*aliased_columns(theft_count="sum(thefts)", approx_spots=_ESTIMATE))
    )
