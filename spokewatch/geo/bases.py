"""Compute each division's geometric median, the point that minimizes mean distance to its thefts.

All divisions are solved together. Each iteration evaluates a few candidate locations per division
against that division's distinct theft locations, keeps the best, and derives the next candidates
from the gradient and Hessian at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokewatch.functions.geo import EARTH_RADIUS_M, VALID_POINT, to_cartesian
from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.operators.merge import latest
from spokewatch.sources.scratch import checkpointed, materialize

MAX_ITERATIONS = 200

_BASE_COLUMNS = ("base_latitude", "base_longitude")

# Thefts within this angular distance (a few micrometres) count as coincident with the candidate.
_DISTANCE_EPSILON = 1e-12

# Gradient norm from the non-coincident thefts, minus the count of thefts at the candidate itself.
_NET_GRADIENT_NORM = "(hypot(pull_east, pull_north) - hold)"


def locate_patrol_bases(thefts: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find each division's base, minimizing mean great-circle distance to within ``tolerance``.

    The true optimum lies within twice the mean distance of any candidate, and the mean distance is
    convex at city scale. A division has therefore converged once the gradient norm at its candidate
    is safely below half the tolerance, or once no step improves by more than rounding error.
    """
    locations = materialize(
        thefts.filter(f"division IS NOT NULL AND {VALID_POINT}")
        .groupBy("division", "latitude", "longitude")
        .agg(*aliased_columns(thefts=THEFT_COUNT))
        .select("*", *aliased_columns(**to_cartesian(radius=1)))
    )
    best = _select_best_candidates(
        _evaluate_candidates(locations, _get_initial_candidates(locations))
    )
    for _ in range(MAX_ITERATIONS):
        unconverged = best.filter(
            f"is_new AND {_NET_GRADIENT_NORM} > {0.4 * tolerance}D * theft_count"
        )
        if unconverged.isEmpty():
            mean_km = aliased_columns(
                mean_km=f"distance / theft_count * {EARTH_RADIUS_M / 1000}D"
            )
            return best.select("division", "theft_count", *_BASE_COLUMNS, *mean_km)
        evaluated = _evaluate_candidates(locations, _get_next_candidates(unconverged))
        best = _select_best_candidates(
            evaluated.union(best.withColumn("is_new", lit(False)))
        )
    raise RuntimeError(f"some divisions did not settle within {MAX_ITERATIONS} passes")


def _get_initial_candidates(locations: DataFrame) -> DataFrame:
    """Return the centroid and most frequent theft location per division and 30-degree grid cell.

    Seeding every occupied cell prevents a few distant outliers from skewing the starting point.
    """
    cell_columns = aliased_columns(
        square_y="floor(latitude / 30)", square_x="floor(longitude / 30)"
    )
    centroid = _base_struct(
        "sum(latitude * thefts) / sum(thefts)", "sum(longitude * thefts) / sum(thefts)"
    )
    most_frequent = f"max_by({_base_struct('latitude', 'longitude')}, struct(thefts, latitude, longitude))"
    return (
        locations.groupBy("division", *cell_columns)
        .agg(*aliased_columns(places=f"array({centroid}, {most_frequent})"))
        .selectExpr("division", "inline(places)")
        .distinct()
    )


def _evaluate_candidates(locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the total distance in radians from each distinct candidate to its division's thefts.

    ``pull_*`` is the negative gradient of that total and ``bend_*`` its Hessian, along the east and
    north axes. ``hold`` counts the thefts at the candidate itself, and ``magnet_*`` is the location
    with the highest inverse-distance weight (theft count divided by distance).
    """
    trig_columns = aliased_columns(
        sin_lat="sin(radians(base_latitude))",
        cos_lat="cos(radians(base_latitude))",
        sin_lon="sin(radians(base_longitude))",
        cos_lon="cos(radians(base_longitude))",
    )
    radial = "(x * cos_lon + y * sin_lon)"
    local_coordinates = aliased_columns(
        east="y * cos_lon - x * sin_lon",
        north=f"z * cos_lat - {radial} * sin_lat",
        up=f"z * sin_lat + {radial} * cos_lat",
    )
    # Null for a theft coincident with the candidate, where the direction is undefined.
    offset = "sqrt(east * east + north * north)"
    offset = f"IF({offset} < {_DISTANCE_EPSILON}, NULL, {offset})"
    bearing = aliased_columns(
        angle="atan2(coalesce(offset, 0), up)", e="east / offset", n="north / offset"
    )
    return (
        join_lookup(locations, candidates.select("*", *trig_columns), ["division"])
        .select("*", *local_coordinates)
        .select("*", *aliased_columns(offset=offset))
        .select("*", *bearing)
        .select(
            "*", *aliased_columns(stiffness="IF(offset IS NULL, NULL, thefts / angle)")
        )
        .groupBy("division", *_BASE_COLUMNS)
        .agg(
            *aliased_columns(
                theft_count="sum(thefts)",
                distance="sum(thefts * angle)",
                hold="sum(IF(angle = 0, thefts, 0))",
                pull_east="sum(thefts * e)",
                pull_north="sum(thefts * n)",
                bend_east="sum(stiffness * n * n)",
                bend_north="sum(stiffness * e * e)",
                bend_across="-sum(stiffness * e * n)",
                magnet_latitude="max_by(latitude, stiffness)",
                magnet_longitude="max_by(longitude, stiffness)",
                is_new="true",
            )
        )
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each division's best candidate. A new one must improve by more than rounding error."""
    score = "-distance * IF(is_new, 1 + 1e-13, 1)"
    return checkpointed(latest(candidates, ["division"], order=[score, *_BASE_COLUMNS]))


def _get_next_candidates(best: DataFrame) -> DataFrame:
    """Generate candidates from a Weiszfeld step, damped Newton steps and the top-weighted location.

    The Weiszfeld step always descends, while Newton steps converge faster. The location with the
    highest inverse-distance weight is included because the optimum often lies exactly on a
    high-theft intersection, which the steps would approach only slowly.
    """
    # Regularize the Hessian so the Newton step stays defined when the thefts are collinear.
    hessian_trace = "(bend_east + bend_north)"
    derivatives = aliased_columns(
        east=f"pull_east * {_NET_GRADIENT_NORM} / hypot(pull_east, pull_north)",
        north=f"pull_north * {_NET_GRADIENT_NORM} / hypot(pull_east, pull_north)",
        ee=f"bend_east + 1e-9 * {hessian_trace}",
        nn=f"bend_north + 1e-9 * {hessian_trace}",
    )
    determinant = "(ee * nn - bend_across * bend_across)"
    newton_step = aliased_columns(
        newton_east=f"(nn * east - bend_across * north) / {determinant}",
        newton_north=f"(ee * north - bend_across * east) / {determinant}",
    )
    step_scale = (
        "least(1, 2 * distance / theft_count / hypot(newton_east, newton_north))"
    )
    steps = [f"struct(east / {hessian_trace} AS e, north / {hessian_trace} AS n)"] + [
        f"struct({damping} * reach * newton_east AS e, {damping} * reach * newton_north AS n)"
        for damping in (1, 0.4, 0.1, 0.02)
    ]
    offset_bases = f"transform(array({', '.join(steps)}), step -> {_offset_base('step.e', 'step.n')})"
    candidates = f"array_append({offset_bases}, {_base_struct('magnet_latitude', 'magnet_longitude')})"
    return (
        best.select("*", *derivatives)
        .select("*", *newton_step)
        .select("*", *aliased_columns(reach=step_scale))
        .selectExpr("division", f"inline(array_distinct({candidates}))")
    )


def _offset_base(east: str, north: str) -> str:
    """Return the base's coordinates after a step in its local tangent plane."""
    sin_lat = "sin(radians(base_latitude))"
    cos_lat = "cos(radians(base_latitude))"
    radial = f"({cos_lat} - {north} * {sin_lat})"
    z = f"({sin_lat} + {north} * {cos_lat})"
    return _base_struct(
        f"degrees(atan2({z}, hypot({radial}, {east})))",
        f"pmod(base_longitude + degrees(atan2({east}, {radial})) + 180, 360) - 180",
    )


def _base_struct(latitude: str, longitude: str) -> str:
    return f"struct({latitude} AS base_latitude, {longitude} AS base_longitude)"
