"""Approximate cost percentiles and frequent bike models, each computed in a single pass."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import all_non_empty
from spokewatch.schema import STUDY_YEARS, YearRange

PERCENTILES = (25, 50, 75, 90, 99)

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def cost_percentiles(
    thefts: DataFrame, years: YearRange = STUDY_YEARS, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of positive costs per bike type and year; a null year marks a subtotal.

    Each estimate is an observed cost whose rank error is at most ``rank_error`` times the group size.
    """
    fractions = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    estimates = f"percentile_approx(double(bike_cost), array({fractions}), {round(1 / rank_error)})"
    percentile_cols = {
        f"p{percentile}": f"costs[{i}]" for i, percentile in enumerate(PERCENTILES)
    }
    return (
        thefts.filter(
            f"bike_type IS NOT NULL AND bike_cost > 0 AND {years.cover('occ_year')}"
        )
        .groupingSets(
            [["bike_type", "occ_year"], ["bike_type"]], "bike_type", "occ_year"
        )
        .agg(*aliased_columns(costed=THEFT_COUNT, costs=estimates))
        .select("bike_type", "occ_year", "costed", *aliased_columns(**percentile_cols))
    )


def frequent_models(thefts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find (make, model) pairs with at least ``min_share`` of the thefts where both are non-empty.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of free text is never
    shuffled. Counts are never underestimated, and shares are overestimated by less than half of
    ``min_share``.
    """
    share = Fraction(str(min_share))
    max_tracked = math.ceil(10 / share)
    top_k = math.ceil(2 / share)
    model_key = "concat(length(bike_make), ':', bike_make, bike_model)"
    make_length = "int(substring_index(item, ':', 1))"
    make_start = "instr(item, ':') + 1"
    return (
        thefts.filter(all_non_empty("bike_make", "bike_model"))
        .groupBy(
            *aliased_columns(merge_group=f"spark_partition_id() % {_MERGE_GROUPS}")
        )
        .agg(
            *aliased_columns(
                thefts=THEFT_COUNT,
                sketch=f"approx_top_k_accumulate({model_key}, {max_tracked})",
            )
        )
        # Use a single-valued grouping key, because Spark fails to combine sketches in an empty task.
        .groupBy(*aliased_columns(everything=f"merge_group div {_MERGE_GROUPS}"))
        .agg(
            *aliased_columns(
                total_rows="sum(thefts)",
                sketch=f"approx_top_k_combine(sketch, {max_tracked})",
            )
        )
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"count * {share.denominator} >= total_rows * {share.numerator}")
        .select(
            *aliased_columns(
                bike_make=f"substr(item, {make_start}, {make_length})",
                bike_model=f"substr(item, {make_start} + {make_length})",
                approx_count="count",
            ),
            "total_rows",
        )
    )
