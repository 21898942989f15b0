"""Repair records rejected by cleaning using their redundant fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.classify import month_number
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.cleaning import parse_values, usable
from spokewatch.quality.geometry import same_coordinate, with_geometry_position
from spokewatch.schema import RECORD_COLUMNS


def repair_records(rejected: DataFrame) -> DataFrame:
    """Return the rejected raw records that can be repaired, cleaned and ready to load.

    A missing date is rebuilt from the year, month and day if it matches the stored day of year.
    A missing coordinate is filled from the GeoJSON unless the other coordinate conflicts with it.
    ``date_repaired`` and ``position_repaired`` flag the repairs applied. Values are never guessed:
    a record stays rejected if the fields needed to repair it conflict.
    """
    records = parse_values(with_geometry_position(rejected))
    rebuilt_date = (
        f"try_make_timestamp_ntz(occ_year, {month_number()}, occ_day, 0, 0, 0)"
    )
    is_date_consistent = (
        f"occ_year BETWEEN 1 AND 9999 AND dayofyear({rebuilt_date}) = occ_doy"
    )
    coordinate_matches = same_coordinate("long_wgs84", "geo_long"), same_coordinate(
        "lat_wgs84", "geo_lat"
    )
    is_geometry_consistent = f"coalesce({', '.join(coordinate_matches)}, true)"
    output_exprs = {name: name for name in RECORD_COLUMNS} | {
        "occ_date": f"coalesce(occ_date, IF({is_date_consistent}, {rebuilt_date}, NULL))",
        "long_wgs84": f"coalesce(long_wgs84, IF({is_geometry_consistent}, geo_long, NULL))",
        "lat_wgs84": f"coalesce(lat_wgs84, IF({is_geometry_consistent}, geo_lat, NULL))",
        "date_repaired": "occ_date IS NULL",
        "position_repaired": "long_wgs84 IS NULL OR lat_wgs84 IS NULL",
    }
    return (
        records.select(*aliased_columns(**output_exprs))
        .filter(usable(records))
        .distinct()
    )
