"""Repeat and near-repeat analysis of thefts at the same or nearby locations."""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from spokewatch.functions.geo import EARTH_RADIUS_M, VALID_POINT, to_cartesian
from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.sources.scratch import checkpointed, materialize

# Buckets with more location-days than this are split into boxes instead of joined directly.
# Boxes have a lower limit because a search circle's boundary intersects many more of them.
MAX_BUCKET_SIZE = 2048
MAX_BOX_SIZE = 256

# Tile width in search radii and duration in periods. Larger tiles would replicate fewer rows to
# neighbouring tiles, but balance the tasks less evenly.
TILE_RADII = 16
TILE_PERIODS = 4

# Each task in the tile join sorts about eight copies of each of its location-days.
SITES_PER_TASK = 30_000

# Boxes are never included or pruned as a whole based on distances within this many metres of the
# radius. This is also the minimum box size.
_TOLERANCE_M = 1e-5

_AXES = ("x", "y", "z")
_LOCATION_DAY_KEYS = ("latitude", "longitude", "theft_day")
_PROBE_COLUMNS = (*_LOCATION_DAY_KEYS, *_AXES)
_SUMS = {name: f"sum({name})" for name in ("theft_count", "prior_here", "prior_nearby")}


def repeat_locations(thefts: DataFrame, within_days: int = 30) -> DataFrame:
    """Return locations with thefts on multiple days, with quick repeat counts and longest streaks.

    Thefts are first aggregated to one row per location and day, so even the largest window
    partition is bounded by the number of days.
    """
    location_window = "OVER (PARTITION BY latitude, longitude ORDER BY theft_day)"
    is_quick = f"coalesce(datediff(theft_day, lag(theft_day) {location_window}) <= {within_days:d}, false)"
    streak = f"day_no + 1 - max(IF(is_quick, NULL, day_no)) {location_window}"
    return (
        _count_by_location_day(thefts)
        .select(
            "*",
            *aliased_columns(
                is_quick=is_quick, day_no=f"row_number() {location_window}"
            ),
        )
        .select("*", *aliased_columns(streak=streak))
        .groupBy("latitude", "longitude")
        .agg(
            *aliased_columns(
                theft_count="sum(thefts)",
                theft_days="count(*)",
                quick_returns="count_if(is_quick)",
                longest_streak="bigint(max(streak))",
                first_day="min(theft_day)",
                last_day="max(theft_day)",
            )
        )
        .filter("theft_days >= 2")
    )


def count_near_repeats(
    thefts: DataFrame, radius_m: float = 200, days: int = 14
) -> DataFrame:
    """For each location-day, count thefts in the preceding ``days`` at that location and nearby.

    Each location-day is indexed by grid cell and time period, and probes the four buckets that its
    search circle can overlap. Rows are shuffled by tile, which spans many buckets, so most of the
    replication happens after the shuffle. Tiles within range of a skewed bucket could be too large
    for one task, so their rows are shuffled by bucket instead. Both paths give exact counts.
    """
    location_days = materialize(
        _add_cartesian_coordinates(_count_by_location_day(thefts))
    )
    parallelism = thefts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(location_days.count() / SITES_PER_TASK))
    tile_rows, candidates = _assign_tiles(location_days, radius_m, days)

    indexed, _ = _assign_buckets(location_days, radius_m, days)
    skewed_buckets = _find_skewed_buckets(indexed, MAX_BUCKET_SIZE)
    if skewed_buckets.isEmpty():
        return _count_by_tile(tile_rows, candidates, num_partitions, radius_m, days)

    skewed_rows = join_lookup(indexed, skewed_buckets, ["bucket"], "left_semi")
    skewed_rows = skewed_rows.select(
        *aliased_columns(**{name: f"other_{name}" for name in _PROBE_COLUMNS})
    )
    _, skewed_candidates = _assign_tiles(skewed_rows, radius_m, days)
    skewed_tiles = materialize(skewed_candidates.select("tile").distinct())

    unskewed_sides = [
        join_lookup(side, skewed_tiles, ["tile"], "left_anti")
        for side in (tile_rows, candidates)
    ]
    _, probes = _assign_buckets(
        join_lookup(tile_rows, skewed_tiles, ["tile"], "left_semi"), radius_m, days
    )
    probed_rows = join_lookup(
        indexed, probes.select("bucket").distinct(), ["bucket"], "left_semi"
    )
    skewed_counts = _count_by_bucket(probes, materialize(probed_rows), radius_m, days)
    return _count_by_tile(*unskewed_sides, num_partitions, radius_m, days).union(
        skewed_counts
    )


def _count_by_tile(
    tile_rows: DataFrame,
    candidates: DataFrame,
    num_partitions: int,
    radius_m: float,
    days: int,
) -> DataFrame:
    """Count near repeats for each tile's rows against the candidates within range of that tile."""
    # Spark joins on tile and bucket without another shuffle if both sides use repartitionById,
    # but not after a plain repartition by tile.
    tile_rows, candidates = (
        _add_cartesian_coordinates(
            side.drop(*_AXES).repartitionById(num_partitions, "tile")
        )
        for side in (tile_rows, candidates)
    )
    indexed, _ = _assign_buckets(candidates, radius_m, days, "tile")
    _, probes = _assign_buckets(tile_rows, radius_m, days, "tile")
    matches = _probe_buckets(
        probes, indexed.hint("merge"), _chord_length(radius_m), days, "tile"
    )
    return (
        matches.groupBy("tile", *_LOCATION_DAY_KEYS)
        .agg(*aliased_columns(**_SUMS))
        .drop("tile")
    )


def _count_by_bucket(
    probes: DataFrame, indexed: DataFrame, radius_m: float, days: int
) -> DataFrame:
    """Count near repeats for probes whose buckets may be skewed.

    Buckets within the size limit are joined directly. Skewed buckets are split into boxes: a box
    fully inside the search circle contributes its total, one fully outside is pruned, and only
    boxes on the boundary are searched further. This avoids generating every pair in a dense area.
    """
    chord = _chord_length(radius_m)
    box_size, limit = radius_m / 2, MAX_BUCKET_SIZE
    partial_counts = []
    while box_size > _TOLERANCE_M:
        skewed_buckets = _find_skewed_buckets(indexed, limit)
        if skewed_buckets.isEmpty():
            break
        unskewed_sides, skewed_sides = (
            [
                join_lookup(side, skewed_buckets, ["bucket"], how)
                for side in (probes, indexed)
            ]
            for how in ("left_anti", "left_semi")
        )
        partial_counts.append(_probe_buckets(*unskewed_sides, chord, days))
        enclosed_counts, indexed, probes = _split_buckets(
            *skewed_sides, box_size, chord, days
        )
        partial_counts.append(enclosed_counts)
        box_size, limit = box_size / 4, MAX_BOX_SIZE
    partial_counts.append(_probe_buckets(probes, indexed, chord, days))
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*_LOCATION_DAY_KEYS)
        .agg(*aliased_columns(**_SUMS))
    )


def _count_by_location_day(thefts: DataFrame) -> DataFrame:
    return (
        thefts.filter(VALID_POINT)
        .groupBy("latitude", "longitude", *aliased_columns(theft_day="date(occ_date)"))
        .agg(*aliased_columns(thefts=THEFT_COUNT))
    )


def _add_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    return locations.select("*", *aliased_columns(**to_cartesian(EARTH_RADIUS_M)))


def _find_skewed_buckets(indexed: DataFrame, limit: int) -> DataFrame:
    return checkpointed(
        indexed.groupBy("bucket").count().filter(f"count > {limit}").drop("count")
    )


def _assign_tiles(
    location_days: DataFrame, radius_m: float, days: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows keyed by their own tile, and rows replicated to every tile they may match in.

    A tile is a spatial cube over a time interval. A row's match range is smaller than a tile, so
    the corners of that range identify every tile it overlaps. Tiles with colliding ids are merged.
    """

    def tile_id_expr(*point: str) -> str:
        *position, day = point
        cube = ", ".join(
            f"floor(({axis}) / {TILE_RADII * padded_radius}D)" for axis in position
        )
        return f"hash({cube}, {_time_bucket(day, TILE_PERIODS * days)})"

    padded_radius = radius_m + _TOLERANCE_M
    axis_bounds = [
        (f"{axis} - {padded_radius}D", f"{axis} + {padded_radius}D") for axis in _AXES
    ]
    corners = product(*axis_bounds, ("theft_day", f"theft_day + {days:d}"))
    overlapping_tiles = f"array_distinct(array({', '.join(tile_id_expr(*corner) for corner in corners)}))"
    return (
        location_days.select(
            "*", *aliased_columns(tile=tile_id_expr(*_AXES, "theft_day"))
        ),
        location_days.select(
            "*", *aliased_columns(tile=f"explode({overlapping_tiles})")
        ),
    )


def _assign_buckets(
    location_days: DataFrame, radius_m: float, days: int, *kept: str
) -> tuple[DataFrame, DataFrame]:
    """Return rows indexed by their own buckets, and probe rows for the buckets they must search.

    Cells are at least one search diameter wide. They form latitude bands that have fewer columns
    toward the poles and wrap at the date line. Time is split into periods of ``days``. Each row is
    indexed in its own period and the next, so a probe only needs to search its own period.
    """
    angular_radius = (radius_m + _TOLERANCE_M) / EARTH_RADIUS_M
    band_height = 2 * math.degrees(angular_radius)
    max_latitude = f"radians(least(90, (greatest(abs(band), abs(band + 1)) + 0.5) * {band_height}D))"
    half_width = f"asin({math.sin(angular_radius)}D / cos({max_latitude}))"
    num_columns = f"IF(cos({max_latitude}) > {math.sin(angular_radius)}D, floor(pi() / {half_width}), 2)"
    grid_x = "(longitude + 180) / 360 * columns"
    period = _time_bucket("theft_day", days)

    indexed = (
        location_days.select(
            "*", *aliased_columns(band=f"floor(latitude / {band_height}D)")
        )
        .selectExpr("*", f"{num_columns} AS columns")
        .selectExpr("*", f"explode(array({period}, {period} + 1)) AS period")
        .selectExpr(
            f"xxhash64(band, pmod(floor({grid_x}), columns), period) AS bucket",
            "period",
            "thefts",
            *(f"{name} AS other_{name}" for name in _PROBE_COLUMNS),
            *kept,
        )
    )
    lower_band = f"floor(latitude / {band_height}D - 0.5)"
    left_column = f"floor({grid_x} - 0.5)"
    probes = (
        location_days.selectExpr(
            "*", f"explode(array({lower_band}, {lower_band} + 1)) AS band"
        )
        .selectExpr("*", f"{num_columns} AS columns")
        .selectExpr("*", f"explode(array({left_column}, {left_column} + 1)) AS cell")
        .selectExpr(
            f"xxhash64(band, pmod(cell, columns), {period}) AS bucket",
            *_PROBE_COLUMNS,
            *kept,
        )
    )
    return indexed, probes


def _probe_buckets(
    probes: DataFrame, indexed: DataFrame, chord: float, days: int, *keys: str
) -> DataFrame:
    """Join on bucket and ``keys`` and return counts per in-range pair, including self-matches."""
    age_days = "datediff(theft_day, other_theft_day)"
    is_same_location = "(latitude = other_latitude AND longitude = other_longitude)"
    is_within_radius = f"{_squared_norm('{0} - other_{0}')} <= {chord**2}D"
    return (
        probes.join(indexed, ["bucket", *keys])
        .filter(f"{age_days} BETWEEN 0 AND {days:d} AND {is_within_radius}")
        .select(
            *keys,
            *_LOCATION_DAY_KEYS,
            *aliased_columns(
                theft_count=f"IF({age_days} = 0 AND {is_same_location}, thefts, 0)",
                prior_here=f"IF({age_days} > 0 AND {is_same_location}, thefts, 0)",
                prior_nearby=f"IF({age_days} > 0 AND NOT {is_same_location}, thefts, 0)",
            ),
        )
    )


def _split_buckets(
    probes: DataFrame, indexed: DataFrame, box_size: float, chord: float, days: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split buckets into boxes, which become the new buckets.

    Returns the totals of boxes fully inside each probe's search circle, the rows reindexed by box,
    and the probes keyed by the boxes left to search: those on the boundary or containing the probe.
    """
    box_id = f"xxhash64(bucket, {', '.join(f'floor(other_{axis} / {box_size}D)' for axis in _AXES)})"
    indexed = materialize(indexed.select("*", *aliased_columns(box=box_id)))
    probe_days = (
        f"explode(sequence(other_theft_day, other_theft_day + {days:d})) AS theft_day"
    )
    extent = {
        f"{agg}_{axis}": f"{agg}(other_{axis})"
        for agg in ("min", "max")
        for axis in _AXES
    }
    boxes = (
        indexed.selectExpr("*", probe_days)
        .filter(f"{_time_bucket('theft_day', days)} = period")
        .groupBy("bucket", "theft_day", "box")
        .agg(
            *aliased_columns(
                earlier="sum(IF(theft_day > other_theft_day, thefts, 0))", **extent
            )
        )
    )
    min_distance = f"sqrt({_squared_norm('greatest(min_{0} - {0}, {0} - max_{0}, 0)')})"
    max_distance = f"sqrt({_squared_norm('greatest(max_{0} - {0}, {0} - min_{0})')})"
    is_enclosed = f"{min_distance} > 0 AND {max_distance} < {chord - _TOLERANCE_M}D"
    probe_boxes = join_lookup(probes, boxes, ["bucket", "theft_day"])
    enclosed_counts = probe_boxes.filter(is_enclosed).selectExpr(
        *_LOCATION_DAY_KEYS, "0L", "0L", "earlier"
    )
    remaining_probes = probe_boxes.filter(
        f"{min_distance} <= {chord + _TOLERANCE_M}D AND NOT ({is_enclosed})"
    )
    return (
        enclosed_counts,
        indexed.drop("bucket").withColumnRenamed("box", "bucket"),
        materialize(remaining_probes.selectExpr("box AS bucket", *_PROBE_COLUMNS)),
    )


def _chord_length(radius_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))


def _time_bucket(day: str, days: int) -> str:
    return f"floor(unix_date({day}) / {days:d})"


def _squared_norm(component: str) -> str:
    """Build SQL summing the square of ``component`` over all axes, with ``{0}`` as the axis."""
    return " + ".join("({0}) * ({0})".format(component.format(axis)) for axis in _AXES)
