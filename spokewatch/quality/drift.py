"""Measure distribution drift between staged runs and the reporting table before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.schema import REPORTING_NAMES

# The columns that the reports group by.
GROUPED_COLUMNS = (
    "occ_year",
    "occ_month",
    "occ_dow",
    "occ_hour",
    "division",
    "location_type",
    "premises",
    "bike_make",
    "bike_type",
    "bike_colour",
    "status",
)


def compute_run_drift(
    staged: DataFrame, thefts: DataFrame, columns: Sequence[str] = GROUPED_COLUMNS
) -> DataFrame:
    """Compute ``missing`` and ``unseen`` value counts and a drift ``distance`` per run and column.

    ``distance`` is the total variation distance between the run and table distributions: 0 if they
    are identical, 1 if they are disjoint and null if the table is empty. Nulls and empty strings
    are distinct values. The distance equals the sum of the positive differences between run and
    table proportions, so only values present in the run need to be compared.
    """

    def count_values(df: DataFrame, *keys: str, count_column: str) -> DataFrame:
        string_values = df.select(
            *keys,
            *aliased_columns(**{column: f"string({column})" for column in columns}),
        )
        unpivoted = string_values.unpivot(
            list(keys), list(columns), "column_name", "value"
        )
        return unpivoted.groupBy(*unpivoted.columns).agg(
            *aliased_columns(**{count_column: "count(*)"})
        )

    run_counts = count_values(
        staged.withColumnsRenamed(REPORTING_NAMES), "run_id", count_column="staged"
    )
    table_counts = count_values(thefts, count_column="stored")
    run_sizes = staged.groupBy("run_id").agg(*aliased_columns(run_rows="count(*)"))
    joined_counts = join_lookup(
        run_counts, table_counts, ["column_name", "value"], "left", null_safe=True
    )

    # Compare integer numerators over a common denominator so equal distributions give exactly 0.
    table_row_count = f"CAST({thefts.count()} AS decimal(18, 0))"
    scaled_diff = f"staged * {table_row_count} - coalesce(stored, 0) * CAST(run_rows AS decimal(18, 0))"
    metrics = aliased_columns(
        missing="sum(IF(value <> '', 0, staged))",
        unseen="sum(IF(stored IS NULL, staged, 0))",
        distance=f"try_divide(double(sum(greatest({scaled_diff}, 0))), double(run_rows * {table_row_count}))",
    )
    counts_with_sizes = join_lookup(joined_counts, run_sizes, ["run_id"])
    return counts_with_sizes.groupBy("run_id", "column_name", "run_rows").agg(*metrics)
