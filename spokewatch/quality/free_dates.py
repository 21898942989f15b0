"""Parse free-form dates in raw records and report how each was interpreted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.free_dates import (
    complete_date,
    lacks_year,
    month_start,
    year_start,
)
from spokewatch.functions.parsing import timestamp
from spokewatch.functions.sql import with_bindings, case_when, aliased_columns
from spokewatch.functions.text import strip
from spokewatch.operators.cleaning import normalize_columns

DATE_COLUMNS = ("occ_date", "report_date")

_DATE_PARSERS = {
    "standard": timestamp,
    "free_form": complete_date,
    "month_only": month_start,
    "year_only": year_start,
}


def read_free_form_dates(raw: DataFrame, key_column: str = "_id") -> DataFrame:
    """Return ``key_column`` with the raw text, parsed value and parse status of both date columns.

    The status is ``standard`` for the publisher's formats and ``free_form`` for other complete
    dates, such as ``3rd of May 2019, 5pm``. ``month_only`` and ``year_only`` dates resolve to the
    first day of their period. Anything else parses to null, with status ``no_year``, ``missing``
    or ``unreadable``.
    """
    parse_results = aliased_columns(
        **{f"{name}_read": _parse_date(name) for name in DATE_COLUMNS}
    )
    parsed_records = normalize_columns(raw).select(
        key_column, *DATE_COLUMNS, *parse_results
    )
    templates = (
        "{0} AS {0}_text",
        "{0}_read.value AS {0}",
        "{0}_read.kind AS {0}_reading",
    )
    return parsed_records.selectExpr(
        key_column,
        *(template.format(name) for name in DATE_COLUMNS for template in templates),
    )


def _parse_date(column: str) -> str:
    def build_result(value: str, status: str) -> str:
        return f"named_struct('value', {value}, 'kind', {status})"

    parse_attempts = [
        with_bindings(
            f"IF(found IS NULL, NULL, {build_result('found', repr(status))})",
            found=parser("text"),
        )
        for status, parser in _DATE_PARSERS.items()
    ]
    failure_conditions = {
        "missing": "coalesce(text, '') = ''",
        "no_year": lacks_year("text"),
    }
    fallback = build_result("NULL", case_when(failure_conditions, "unreadable"))
    return with_bindings(
        f"coalesce({', '.join(parse_attempts)}, {fallback})", text=strip(column)
    )
