"""Order-dependent operations on groups that may be too large for a single task.

A regular window sorts each group in one task. These operators split each group into range buckets
on the sort key. Rows are sorted only within a bucket, and the group-level window processes only
per-bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, wanted: str
) -> DataFrame:
    """Return the distinct values of the ``order`` columns at the requested ranks in each group.

    Rows with the same value occupy the rank range (``below``, ``through``] out of the group's
    ``total``. ``wanted`` is a SQL predicate on these three columns that is true if the range
    contains a requested rank. All three are included in the result. ``bucket`` must be
    non-decreasing in ``order``. Only buckets containing a requested rank are shuffled and sorted.
    """
    keys_sql = ", ".join(keys)
    bucket_keys = [*keys, "bucket"]
    df = df.select(*keys, *order, *aliased_columns(bucket=bucket))
    running_count = f"sum(count) OVER (PARTITION BY {keys_sql} ORDER BY bucket)"
    total = f"sum(count) OVER (PARTITION BY {keys_sql})"
    target_buckets = (
        df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            *aliased_columns(
                below=f"{running_count} - count", through=running_count, total=total
            ),
        )
        .filter(wanted)
        .selectExpr(*bucket_keys, "below AS start", "total")
    )
    bucket_window = f"PARTITION BY {keys_sql}, bucket ORDER BY {', '.join(order)}"
    running_count = f"start + sum(count) OVER ({bucket_window})"
    return (
        join_lookup(df, target_buckets, bucket_keys, null_safe=True)
        .groupBy(*bucket_keys, "start", "total", *order)
        .count()
        .select(
            *keys,
            *order,
            *aliased_columns(below=f"{running_count} - count", through=running_count),
            "total",
        )
        .filter(wanted)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the ``values`` in the group's preceding row, or null.

    ``order`` must be unique within a group. ``buckets`` are progressively coarser expressions, each
    non-decreasing in ``order``. A bucket's first row follows the last row of the previous bucket,
    so only these boundary rows are passed to the next level.
    """
    values_struct = f"struct({', '.join(values)})"
    pending = df.selectExpr("*", "true AS opens")
    resolved_dfs = []
    for level in [*([bucket] for bucket in buckets), []]:
        window = f"OVER (PARTITION BY {', '.join([*keys, *level])} ORDER BY {', '.join(order)})"
        window_columns = aliased_columns(
            previous=f"lag({values_struct}) {window}",
            closes=f"lead(true) {window} IS NULL",
        )
        windowed = pending.select("*", *window_columns)
        resolved_dfs.append(
            windowed.filter("opens AND previous IS NOT NULL" if level else "opens")
        )
        boundary_rows = windowed.filter("previous IS NULL OR closes")
        pending = boundary_rows.selectExpr(*df.columns, "previous IS NULL AS opens")
    return reduce(DataFrame.union, resolved_dfs).select(*df.columns, "previous")
