"""Report the raw records dropped and the values set to null during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.measures import percent
from spokewatch.functions.parsing import parse_as_type
from spokewatch.functions.sql import identifier, aliased_columns
from spokewatch.functions.text import strip
from spokewatch.operators.cleaning import normalize_columns, parse_values, usable
from spokewatch.operators.projection import evaluated_once, select_wide
from spokewatch.schema import RECORD_TYPES, REQUIRED_COLUMNS
from spokewatch.sources.scratch import materialize


def stage_counts(raw: DataFrame) -> DataFrame:
    """Return the row, column and dropped-row counts for each cleaning stage.

    All four stages are computed in one pass, because deduplication also counts each row's copies.
    """
    records = parse_values(normalize_columns(raw))
    record_counts = records.groupBy(*map(identifier, records.columns)).agg(
        *aliased_columns(copies="count(*)")
    )
    stage_totals = record_counts.agg(
        *aliased_columns(
            raw="coalesce(sum(copies), 0)",
            dated="coalesce(sum(copies) FILTER (WHERE occ_date IS NOT NULL), 0)",
            located=f"coalesce(sum(copies) FILTER (WHERE {usable(records)}), 0)",
            cleaned=f"count_if({usable(records)})",
        )
    )
    raw_column_count = len(raw.columns)
    cleaned_column_count = len(records.columns)
    return stage_totals.selectExpr(f"""stack(4,
            'raw', raw, {raw_column_count}, 0L,
            'dated', dated, {raw_column_count}, raw - dated,
            'located', located, {raw_column_count}, dated - located,
            'cleaned', cleaned, {cleaned_column_count}, located - cleaned
        ) AS (stage, n_rows, n_cols, dropped)""")


def find_rejected_records(raw: DataFrame) -> DataFrame:
    """Return records rejected by cleaning with their raw values, first failed column and reason."""
    raw = normalize_columns(raw)
    text_columns = {name: f"{name}_text" for name in REQUIRED_COLUMNS}
    error_exprs = {
        f"{name}_fault": f"""CASE
            WHEN coalesce({text_column}, '') = '' THEN 'missing'
            WHEN {parse_as_type(text_column, RECORD_TYPES[name])} IS NULL THEN 'unreadable' END"""
        for name, text_column in text_columns.items()
    }
    failed_columns_sql = ", ".join(
        f"IF({name}_fault IS NULL, NULL, '{name}')" for name in REQUIRED_COLUMNS
    )
    rejection_columns = aliased_columns(
        failed_column=f"coalesce({failed_columns_sql})",
        reason=f"coalesce({', '.join(error_exprs)})",
        failed_fields=" + ".join(
            f"int({error_column} IS NOT NULL)" for error_column in error_exprs
        ),
    )
    return (
        raw.select(
            "*",
            *aliased_columns(
                **{
                    text_column: strip(name)
                    for name, text_column in text_columns.items()
                }
            ),
        )
        .select("*", *aliased_columns(**error_exprs))
        .select(*map(identifier, raw.columns), *rejection_columns)
        .transform(evaluated_once)
        .filter("reason IS NOT NULL")
    )


def find_unreadable_values(raw: DataFrame) -> DataFrame:
    """Count each unparseable date or number and its percentage of the column's non-blank values."""
    raw = normalize_columns(raw)
    typed_columns = [
        name for name in raw.columns if RECORD_TYPES.get(name, "string") != "string"
    ]
    stripped = select_wide(
        raw.fillna(""), {name: strip(name) for name in typed_columns}
    )
    # Map parseable values to null so they form one group that still counts toward the column total.
    parse_exprs = {
        name: parse_as_type(name, RECORD_TYPES[name]) for name in typed_columns
    }
    unparseable_exprs = {
        name: f"IF({expr} IS NULL, {name}, NULL)" for name, expr in parse_exprs.items()
    }
    value_counts = materialize(
        select_wide(stripped, unparseable_exprs)
        .unpivot([], None, "column_name", "raw_value")
        .filter("raw_value IS DISTINCT FROM ''")
        .groupBy("column_name", "raw_value")
        .agg(*aliased_columns(occurrences="count(*)"))
    )
    totals = value_counts.groupBy("column_name").agg(
        *aliased_columns(total="sum(occurrences)")
    )
    return (
        value_counts.filter("raw_value IS NOT NULL")
        # Safe to broadcast: totals has at most one row per input column.
        .join(totals.hint("broadcast"), "column_name").select(
            *value_counts.columns,
            *aliased_columns(percentage=percent("occurrences", "total")),
        )
    )
