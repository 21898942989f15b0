"""Parse raw string records into typed records.

Every rule applies only if its column is present, and columns without a rule pass through. All
steps except deduplication work row by row, so they support both streaming and batch input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokewatch.functions.parsing import parse_as_type
from spokewatch.functions.sql import all_not_null, identifier, literal
from spokewatch.functions.text import normalize_name, strip
from spokewatch.operators.projection import evaluated_once, select_wide
from spokewatch.schema import (
    GEOMETRY_COLUMN,
    RECORD_TYPES,
    REQUIRED_COLUMNS,
    SchemaError,
)


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, replacing spaces with underscores."""
    names = [normalize_name(name) for name in raw_df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"several columns normalize to: {', '.join(duplicates)}")
    return raw_df.toDF(*names)


def parse_values(raw_df: DataFrame, free_form_dates: bool = False) -> DataFrame:
    """Trim the standard columns, parse dates and numbers, and upper-case strings."""
    columns = {
        name: identifier(name) for name in raw_df.columns if name != GEOMETRY_COLUMN
    }
    typed_names = [name for name in columns if name in RECORD_TYPES]
    trimmed_df = select_wide(
        raw_df, columns | {name: strip(f"string({name})") for name in typed_names}
    )
    parse_exprs = columns | {
        name: parse_as_type(name, RECORD_TYPES[name], free_form_dates)
        for name in typed_names
    }
    return evaluated_once(select_wide(trimmed_df, parse_exprs))


def usable(df: DataFrame) -> str:
    """Return a SQL predicate requiring non-null date and coordinate columns, where they exist."""
    return all_not_null(name for name in REQUIRED_COLUMNS if name in df.columns)


def usable_records(raw_df: DataFrame, free_form_dates: bool = False) -> DataFrame:
    """Return the parsed records that have a date and coordinates, including duplicates."""
    parsed_df = parse_values(normalize_columns(raw_df), free_form_dates)
    return parsed_df.filter(usable(parsed_df))


def clean(
    raw_df: DataFrame, empty_as_null: bool = False, free_form_dates: bool = False
) -> DataFrame:
    """Return valid records without exact duplicates. Differing versions of a record ID are kept.

    Empty strings are preserved, as the reports expect, unless ``empty_as_null`` is set. With
    ``free_form_dates``, free-form text that identifies a day is also parsed as a date.
    """
    valid_df = usable_records(raw_df, free_form_dates)
    return (valid_df.replace("", None) if empty_as_null else valid_df).distinct()


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its null and empty-string counts, computed in one pass."""

    def profile_expr(name: str, dtype: str) -> str:
        column = identifier(name)
        empty_count = f"count_if({column} = '')" if dtype == "string" else "0L"
        return (
            f"struct({literal(name)} AS column_name, count(*) - count({column}) AS missing,"
            f" {empty_count} AS empty_text, count(*) AS total_rows)"
        )

    profiles = ", ".join(profile_expr(name, dtype) for name, dtype in df.dtypes)
    return df.selectExpr(f"array({profiles}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def count_missing(
    df: DataFrame, write: Callable[[DataFrame], object] | None = None
) -> tuple[int, dict[str, int]]:
    """Return the row count and per-column null counts for a job report.

    If ``write`` is given, it is called to write ``df``, and counts are observed during the write.
    """
    columns = ["*", *map(identifier, df.columns)]
    counts = [F.count(column).alias(f"count_{i}") for i, column in enumerate(columns)]
    if write is None:
        total, *non_null_counts = df.select(*counts).first()
    else:
        observation = Observation()
        write(df.observe(observation, *counts))
        total, *non_null_counts = observation.get.values()
    return total, {
        name: total - count for name, count in zip(df.columns, non_null_counts)
    }
