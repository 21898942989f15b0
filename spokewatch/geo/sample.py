"""Downsample theft points for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.geo import VALID_POINT
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.ranks import values_at_ranks

_POINT_COLUMNS = ("_id", "occ_date", "latitude", "longitude")


def sample_points(
    thefts: DataFrame, per_division: int = 500, seed: int = 42
) -> DataFrame:
    """Sample up to ``per_division`` points from each division, with sampling weights.

    Uses systematic sampling: each division's rows are ordered by a seeded hash and selected at
    regular intervals from a seeded offset. Every row is equally likely, duplicates count separately,
    and input order doesn't matter. Only hash buckets that contain a sampled rank are sorted.
    """
    points = thefts.filter(VALID_POINT).select(
        "division",
        *_POINT_COLUMNS,
        *aliased_columns(lot=f"xxhash64({seed:d}, {', '.join(_POINT_COLUMNS)})"),
    )
    sample_size = f"least(total, {per_division:d})"

    def cumulative_samples_expr(row_count: str) -> str:
        return f"(({row_count} * {sample_size} + pmod(xxhash64({seed:d}, division), total)) div total)"

    sample_count = (
        f"{cumulative_samples_expr('through')} - {cumulative_samples_expr('below')}"
    )
    sampled = values_at_ranks(
        points,
        keys=["division"],
        order=["lot", *_POINT_COLUMNS],
        bucket="shiftright(lot, 51)",
        wanted=f"{sample_count} > 0",
    )
    return sampled.selectExpr("*", f"explode(sequence(1, {sample_count}))").select(
        "_id",
        "division",
        "occ_date",
        "latitude",
        "longitude",
        *aliased_columns(weight=f"total / {sample_size}"),
    )
