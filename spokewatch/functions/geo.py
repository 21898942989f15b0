"""Positions on the map."""

from __future__ import annotations

EARTH_RADIUS_M = 6_371_000

# (0, 0) is what the publisher writes for a theft that it could not place.
VALID_POINT = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    " AND (latitude <> 0 OR longitude <> 0))"
)


def grid_cell(cells_per_degree: int | str) -> dict[str, str]:
    """``cell_y`` and ``cell_x`` of a point in a grid of square degrees cut into equal cells."""
    return {
        "cell_y": f"int(floor(latitude * {cells_per_degree}))",
        "cell_x": f"int(floor(longitude * {cells_per_degree}))",
    }


def to_cartesian(radius: float) -> dict[str, str]:
    """``x``, ``y`` and ``z`` of a point on a globe, free of the seams at poles and date line."""
    return {
        "x": f"{radius} * cos(radians(latitude)) * cos(radians(longitude))",
        "y": f"{radius} * cos(radians(latitude)) * sin(radians(longitude))",
        "z": f"{radius} * sin(radians(latitude))",
    }
