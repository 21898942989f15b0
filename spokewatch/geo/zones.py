"""Cluster theft locations into compact zones, independent of division boundaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc

from spokewatch.functions.geo import VALID_POINT
from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.layout import repartition_deterministically
from spokewatch.sources.scratch import materialize

MAX_ITERATIONS = 300

# Round centroids to about a centimetre to mask differences from floating-point summation order.
_DECIMALS = 7

Position = tuple[float, float]


def theft_zones(
    thefts: DataFrame, num_zones: int = 12, tolerance: float = 0.0005, seed: int = 42
) -> DataFrame:
    """Cluster theft locations into k-means zones, numbered from south to north.

    Distances are Euclidean, in degrees. No zone is empty, and each centroid is within ``tolerance``
    of the mean of its thefts. With at most ``num_zones`` locations, each gets its own zone.
    """
    locations = materialize(
        thefts.filter(VALID_POINT)
        .groupBy("latitude", "longitude")
        .agg(*aliased_columns(thefts=THEFT_COUNT))
    )
    num_locations = locations.count()
    if num_locations <= num_zones:
        centroids = sorted((row.latitude, row.longitude) for row in locations.collect())
    else:
        centroids = refine_centroids(
            locations,
            _fit_centroids(locations, num_locations, num_zones, tolerance, seed),
            tolerance,
        )
    return (
        _assign_nearest_centroid(locations, centroids)
        .groupBy("zone_no", "centre_latitude", "centre_longitude")
        .agg(
            *aliased_columns(
                theft_count="sum(thefts)",
                squared_error="sum(thefts * squared_distance)",
            )
        )
        .orderBy("zone_no")
    )


def refine_centroids(
    locations: DataFrame, centroids: Sequence[Position], tolerance: float
) -> list[Position]:
    """Update ``centroids`` until each is within ``tolerance`` of the mean of a non-empty cluster.

    K-means only guarantees that its last update was small, so this checks convergence directly.
    It usually takes one iteration.
    """
    weighted_means = aliased_columns(
        latitude="sum(thefts * latitude) / sum(thefts)",
        longitude="sum(thefts * longitude) / sum(thefts)",
    )
    for _ in range(MAX_ITERATIONS):
        centroids = sorted(centroids)
        assigned = _assign_nearest_centroid(locations, centroids)
        zone_means = {
            zone: mean
            for zone, *mean in assigned.groupBy("zone_no")
            .agg(*weighted_means)
            .collect()
        }
        empty_zones = [
            zone for zone in range(1, len(centroids) + 1) if zone not in zone_means
        ]
        if empty_zones:
            farthest = assigned.orderBy(
                desc("squared_distance"), "latitude", "longitude"
            ).first()
            centroids[empty_zones[0] - 1] = (farthest.latitude, farthest.longitude)
        elif all(
            math.dist(centroids[zone - 1], mean) <= tolerance
            for zone, mean in zone_means.items()
        ):
            return centroids
        else:
            centroids = [_round_position(mean) for mean in zone_means.values()]
    raise RuntimeError(f"the zones did not settle within {MAX_ITERATIONS} passes")


def _fit_centroids(
    locations: DataFrame,
    num_locations: int,
    num_zones: int,
    tolerance: float,
    seed: int,
) -> list[Position]:
    points = repartition_deterministically(
        locations, ["latitude", "longitude"], num_locations
    ).select(
        array_to_vector(array("latitude", "longitude")).alias("features"), "thefts"
    )
    k_means = KMeans(
        k=num_zones,
        weightCol="thefts",
        seed=seed,
        tol=tolerance / 2,
        maxIter=MAX_ITERATIONS,
    )
    centroids = [
        _round_position(centroid) for centroid in k_means.fit(points).clusterCenters()
    ]
    # K-means may return fewer than k centroids. Pad with duplicates, which start as empty clusters
    # and are relocated by ``refine_centroids``.
    return centroids + centroids[:1] * (num_zones - len(centroids))


def _assign_nearest_centroid(
    locations: DataFrame, centroids: Sequence[Position]
) -> DataFrame:
    """Assign each location to its nearest centroid, breaking ties by lowest zone number."""
    candidates = [
        f"struct(pow(latitude - {y!r}D, 2) + pow(longitude - {x!r}D, 2) AS squared_distance,"
        f" {zone} AS zone_no, {y!r}D AS centre_latitude, {x!r}D AS centre_longitude)"
        for zone, (y, x) in enumerate(centroids or [(0.0, 0.0)], start=1)
    ]
    nearest = f"array_min(array({', '.join(candidates)}))"
    return locations.select("*", *aliased_columns(nearest=nearest)).select(
        *locations.columns, "nearest.*"
    )


def _round_position(position: Sequence[float]) -> Position:
    return round(float(position[0]), _DECIMALS), round(float(position[1]), _DECIMALS)
