"""Run the geospatial analyses with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.geo import bases, grid, repeats, sample, zones
from spokewatch.sources.dataset import read_thefts


def theft_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts and recoveries per grid cell at three zoom levels."""
    return grid.aggregate_by_grid_cell(read_thefts(spark, data_dir))


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 cells where nearby thefts rose most relative to the city-wide trend."""
    return grid.emerging_hotspots(read_thefts(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions of adjacent cells with high theft counts."""
    return grid.find_hotspot_regions(read_thefts(spark, data_dir))


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with thefts on multiple days, and the intervals between repeats."""
    return repeats.repeat_locations(read_thefts(spark, data_dir))


def near_repeat_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each location and day, count thefts within 200 metres in the preceding 14 days."""
    return repeats.count_near_repeats(read_thefts(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 500 weighted points per division for the map."""
    return sample.sample_points(read_thefts(spark, data_dir))


def division_patrol_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location that minimizes mean distance to each division's thefts."""
    return bases.locate_patrol_bases(read_thefts(spark, data_dir))


def theft_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster thefts into twelve compact zones."""
    return zones.theft_zones(read_thefts(spark, data_dir))
