"""Parse each raw record's GeoJSON geometry and compare it with the coordinate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.parsing import parse_json_struct, parse_double
from spokewatch.functions.sql import case_when, literal, aliased_columns
from spokewatch.functions.text import strip
from spokewatch.operators.cleaning import normalize_columns
from spokewatch.operators.projection import evaluated_once

# Maximum difference in degrees (about one metre) for two coordinates to be considered equal.
TOLERANCE = 0.00001


def with_geometry_position(raw: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its first point's ``geo_long`` and ``geo_lat`` (null if none)."""
    parsed_geometry = parse_json_struct(
        "geometry", "struct<type: string, coordinates: variant>"
    )
    # Serialize to compact JSON so a regex can check that the first position starts with numbers.
    positions_json = """CASE shape.type
        WHEN 'Point' THEN '[' || to_json(shape.coordinates)
        WHEN 'MultiPoint' THEN to_json(shape.coordinates) END"""
    first_point_pattern = literal(
        r"^\[\[(-?[0-9][0-9.eE+-]*),(-?[0-9][0-9.eE+-]*)[,\]]"
    )

    def extract_coordinate(group_index: int) -> str:
        text = f"regexp_extract(positions, {first_point_pattern}, {group_index})"
        return f"IF(positions RLIKE {first_point_pattern}, try_cast({text} AS double), NULL)"

    return (
        raw.select("*", *aliased_columns(shape=parsed_geometry))
        .select("*", *aliased_columns(positions=positions_json))
        .select(
            "*",
            *aliased_columns(
                geo_long=extract_coordinate(1), geo_lat=extract_coordinate(2)
            ),
        )
        .drop("geometry", "shape", "positions")
    )


def same_coordinate(left: str, right: str) -> str:
    """Build a SQL predicate for equality within ``TOLERANCE``; null if either input is null."""
    return f"(abs({left} - {right}) <= {TOLERANCE:e})"


def geometry_mismatches(raw: DataFrame) -> DataFrame:
    """Return records whose coordinates are missing, swapped or different from the GeoJSON point."""
    coordinate_columns = ("long_wgs84", "lat_wgs84")
    coordinates = evaluated_once(
        normalize_columns(raw)
        .select(
            "_id",
            *aliased_columns(**{name: strip(name) for name in coordinate_columns}),
            "geometry",
        )
        .select(
            "_id",
            *aliased_columns(
                **{name: parse_double(name) for name in coordinate_columns}
            ),
            "geometry",
        )
        .transform(with_geometry_position)
    )

    def matches_geometry(longitude: str, latitude: str) -> str:
        conditions = same_coordinate(longitude, "geo_long"), same_coordinate(
            latitude, "geo_lat"
        )
        return " AND ".join(conditions)

    mismatch_conditions = {
        "restorable": "long_wgs84 IS NULL OR lat_wgs84 IS NULL",
        "swapped": matches_geometry("lat_wgs84", "long_wgs84"),
    }
    mismatches = coordinates.filter(
        f"geo_lat IS NOT NULL AND ({matches_geometry(*coordinate_columns)}) IS NOT TRUE"
    )
    return mismatches.select(
        "*", *aliased_columns(verdict=case_when(mismatch_conditions, "different"))
    )
