"""Count thefts by group, from either individual records or pre-aggregated totals."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from spokewatch.functions.measures import (
    AVERAGE_COST,
    RECOVERED,
    STOLEN_COUNT,
    THEFT_COUNT,
    percent,
    ratio,
)
from spokewatch.functions.sql import aliased_columns
from spokewatch.sources.scratch import materialize

# A group's percentage of all rows, computed from the columns that ``count_by_group`` returns.
SHARE = percent("theft_count", "total")


class Measures(NamedTuple):
    """SQL aggregate expressions for the standard reports, plus the predicate for a valid price."""

    thefts: str
    recovered: str
    still_stolen: str
    average_cost: str
    lowest_cost: str
    highest_cost: str
    is_priced: str

    @property
    def recovery_rate(self) -> str:
        """SQL expression for the percentage of thefts recovered."""
        return percent(self.recovered, self.thefts)


_RAW_MEASURES = Measures(
    thefts=THEFT_COUNT,
    recovered=RECOVERED,
    still_stolen=STOLEN_COUNT,
    average_cost=AVERAGE_COST,
    lowest_cost="min(bike_cost)",
    highest_cost="max(bike_cost)",
    is_priced="bike_cost > 0",
)
_PREAGGREGATED_MEASURES = Measures(
    thefts="sum(condensed_thefts)",
    recovered="sum(IF(status = 'RECOVERED', condensed_thefts, 0))",
    still_stolen="sum(IF(status = 'STOLEN', condensed_thefts, 0))",
    average_cost=ratio("sum(total_cost)", "sum(costed)"),
    lowest_cost="min(lowest_cost)",
    highest_cost="max(highest_cost)",
    is_priced="is_priced",
)


def get_measures(df: DataFrame) -> Measures:
    """Return the measures for ``df``, which holds theft records or :func:`preaggregate` output."""
    return (
        _PREAGGREGATED_MEASURES if "condensed_thefts" in df.columns else _RAW_MEASURES
    )


def preaggregate(thefts: DataFrame, *grouping_sets: Sequence[str]) -> list[DataFrame]:
    """Compute partial aggregates of the thefts for each grouping set in a single scan.

    A report gives the same result on these as on the individual records, provided the grouping set
    includes every column the report groups or filters by. ``is_priced`` may be used as a key.
    """
    keys = sorted({key for grouping_set in grouping_sets for key in grouping_set})
    totals = materialize(
        thefts.select("*", *aliased_columns(is_priced=_RAW_MEASURES.is_priced))
        .groupingSets(grouping_sets, *keys)
        .agg(
            *aliased_columns(
                key_set="grouping_id()",
                condensed_thefts=THEFT_COUNT,
                costed="count(bike_cost)",
                total_cost="sum(bike_cost)",
                lowest_cost="min(bike_cost)",
                highest_cost="max(bike_cost)",
            )
        )
    )

    def select_grouping_set(grouping_set: Sequence[str]) -> DataFrame:
        excluded_key_bits = {
            key: 1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        }
        return totals.filter(f"key_set = {sum(excluded_key_bits.values())}").drop(
            "key_set", *excluded_key_bits
        )

    return [select_grouping_set(grouping_set) for grouping_set in grouping_sets]


def grand_totals(aggregated: DataFrame, *measures: str) -> Column:
    """Return a scalar subquery with a struct of the sums of ``measures`` over all groups.

    Pass every aggregate column of ``aggregated``. Spark then sees the same aggregation in the
    subquery and the outer query, and reuses one scan and one shuffle for both.
    """
    sums = ", ".join(f"sum({name}) AS {name}" for name in measures)
    return aggregated.selectExpr(f"struct({sums})").scalar()


def count_by_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    shown: str | None = None,
    **measures: str,
) -> DataFrame:
    """Return one row per group with ``theft_count``, ``measures`` and the overall count ``total``.

    Groups that fail the ``shown`` predicate are filtered out but still count toward the total.
    """
    aggregated = df.groupBy(*keys).agg(
        *aliased_columns(theft_count=get_measures(df).thefts, **measures)
    )
    total = grand_totals(aggregated, "theft_count", *measures)["theft_count"]
    aggregated = aggregated.withColumn("total", total)
    if shown is None:
        return aggregated
    # The count is never 0. Referencing it prevents predicate pushdown below the shared aggregation.
    return aggregated.filter(f"({shown}) OR theft_count = 0")
