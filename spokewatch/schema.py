"""Theft record schemas for the source export, cleaned records and the reporting table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from spokewatch.functions.sql import identifier

# Column names and data types of a cleaned record, in source order.
RECORD_TYPES = {
    "_id": "bigint",
    "event_unique_id": "string",
    "primary_offence": "string",
    "occ_date": "timestamp_ntz",
    "occ_year": "int",
    "occ_month": "string",
    "occ_dow": "string",
    "occ_day": "int",
    "occ_doy": "int",
    "occ_hour": "int",
    "report_date": "timestamp_ntz",
    "report_year": "int",
    "report_month": "string",
    "report_dow": "string",
    "report_day": "int",
    "report_doy": "int",
    "report_hour": "int",
    "division": "string",
    "location_type": "string",
    "premises_type": "string",
    "bike_make": "string",
    "bike_model": "string",
    "bike_type": "string",
    "bike_speed": "int",
    "bike_colour": "string",
    "bike_cost": "double",
    "status": "string",
    "long_wgs84": "double",
    "lat_wgs84": "double",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)

# Exports duplicate the coordinates in a GeoJSON column, which is dropped during cleaning.
GEOMETRY_COLUMN = "geometry"
EXPORT_COLUMNS = (*RECORD_COLUMNS, GEOMETRY_COLUMN)

# Records need an occurrence date and coordinates to be usable in reports.
REQUIRED_COLUMNS = ("occ_date", "lat_wgs84", "long_wgs84")

# Column renames from cleaned records to the reporting table.
REPORTING_NAMES = {
    "premises_type": "premises",
    "long_wgs84": "longitude",
    "lat_wgs84": "latitude",
}

# The reporting table name referenced by SQL queries and views.
TABLE_NAME = "reported_thefts"


class YearRange(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int

    def cover(self, year_expr: str) -> str:
        """Return a SQL predicate that checks whether ``year_expr`` is within the range."""
        return f"({year_expr} BETWEEN {self.first:d} AND {self.last:d})"


# Years with complete source data.
STUDY_YEARS = YearRange(2014, 2024)


class SchemaError(ValueError):
    """Raised when the input columns do not match the schema a job expects."""


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in column_types.items()
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"the input lacks these columns: {', '.join(missing)}")
