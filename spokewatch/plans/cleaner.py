"""Clean a batch of raw records and write it to a table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokewatch.operators.cleaning import clean, count_missing
from spokewatch.sources.exports import read_chunks, read_raw_records
from spokewatch.sources.scratch import cached
from spokewatch.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row and column counts before and after cleaning, and the remaining null count per column."""

    raw_rows: int
    raw_columns: int
    cleaned_rows: int
    cleaned_columns: int
    missing: dict[str, int]


def clean_into(
    raw: DataFrame, table: Table, free_form_dates: bool = False
) -> CleaningReport:
    """Overwrite ``table`` with the cleaned records of ``raw``. Empty input leaves it unchanged."""
    cleaned = clean(raw, free_form_dates=free_form_dates)
    raw_count = raw.count()
    cleaned_count, null_counts = count_missing(
        cleaned, write=table.replace if raw_count else None
    )
    report = CleaningReport(
        raw_count, len(raw.columns), cleaned_count, len(cleaned.columns), null_counts
    )
    log.info("cleaned into %s: %s", table.path, report)
    return report


def merge_exports(
    exports_path: str, table: Table, free_form_dates: bool = False
) -> CleaningReport:
    """Clean the CSV exports and write them to ``table``, keeping the union of their columns."""
    with cached(read_chunks(table.spark, exports_path)) as chunks:
        return clean_into(read_raw_records(chunks), table, free_form_dates)
