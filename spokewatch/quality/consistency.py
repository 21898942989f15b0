"""Check the reporting table's internal consistency and reconcile it with a new export."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from spokewatch.functions.classify import MONTHS, WEEKDAYS
from spokewatch.functions.sql import array_literal, case_when, aliased_columns
from spokewatch.functions.text import normalize_text
from spokewatch.operators.cleaning import normalize_columns, usable_records
from spokewatch.schema import REQUIRED_COLUMNS


class _Check(NamedTuple):
    column: str
    fails: str
    stored: str
    expected: str = "NULL"


def find_date_field_mismatches(thefts: DataFrame) -> DataFrame:
    """Return one row per stored year, month, weekday or day that does not match its date column.

    Also flags hours outside 0-23 and reports dated before the theft. Null and empty values are
    never flagged.
    """
    reported_before_theft = "date(report_date) < date(occ_date)"
    checks = [
        *_date_part_checks("occ"),
        *_date_part_checks("report"),
        _Check("report_date", reported_before_theft, "date(report_date)"),
    ]
    findings = ", ".join(
        f"IF({check.fails}, struct('{check.column}' AS column_name,"
        f" string({check.stored}) AS stored_value,"
        f" string({check.expected}) AS expected_value), NULL)"
        for check in checks
    )
    return (
        thefts.selectExpr("_id", f"explode(array({findings})) AS finding")
        .filter("finding IS NOT NULL")
        .select("_id", "finding.*")
    )


def reconcile(export: DataFrame, thefts: DataFrame) -> DataFrame:
    """Reconcile a raw export with the table, returning row counts and a match state per record ID.

    An ID matches when both sides have the same set of (day, division, status) values. The sides
    are unioned and aggregated twice, which avoids joining or collecting the rows for each ID.
    """
    comparison_exprs = ("_id", "date(occ_date) AS day", "division", "status")
    valid_export = usable_records(
        normalize_columns(export).select("_id", "division", "status", *REQUIRED_COLUMNS)
    )
    combined = valid_export.selectExpr(*comparison_exprs, "true AS exported").union(
        thefts.selectExpr(*comparison_exprs, "false")
    )
    state_conditions = {
        "only_export": "table_count = 0",
        "only_table": "export_count = 0",
        "same": "agree",
    }
    return (
        combined.filter("_id IS NOT NULL")
        .groupBy("_id", "day", "division", "status")
        .agg(
            *aliased_columns(
                in_export="count_if(exported)", in_table="count_if(NOT exported)"
            )
        )
        .groupBy("_id")
        .agg(
            *aliased_columns(
                export_count="sum(in_export)",
                table_count="sum(in_table)",
                agree="bool_and(in_export > 0 AND in_table > 0)",
            )
        )
        .select(
            "_id",
            "export_count",
            "table_count",
            *aliased_columns(state=case_when(state_conditions, "changed")),
        )
    )


def _date_part_checks(prefix: str) -> Iterator[_Check]:
    date_expr = f"date({prefix}_date)"
    for part, function in (("year", "year"), ("day", "day"), ("doy", "dayofyear")):
        column = f"{prefix}_{part}"
        expected = f"{function}({date_expr})"
        yield _Check(column, f"{column} <> {expected}", column, expected)
    expected_names = {
        f"{prefix}_month": f"get({array_literal(MONTHS)}, month({date_expr}) - 1)",
        f"{prefix}_dow": f"get({array_literal(WEEKDAYS)}, weekday({date_expr}))",
    }
    for column, expected in expected_names.items():
        is_mismatch = f"{column} NOT IN ('', {expected}) AND {normalize_text(column)} <> {expected}"
        yield _Check(column, is_mismatch, column, expected)
    yield _Check(
        f"{prefix}_hour", f"{prefix}_hour NOT BETWEEN 0 AND 23", f"{prefix}_hour"
    )
