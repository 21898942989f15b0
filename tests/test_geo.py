"""Test the geospatial analyses against brute force, including the poles and the antimeridian."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from spokewatch.functions.sql_checks import VALID_POINT
from spokewatch.geo import repeats, sql_checks, zones
from spokewatch.geo.bases import locate_patrol_bases
from spokewatch.geo.grid import find_hotspot_regions
from spokewatch.geo.sample import sample_points
from spokewatch.sources.dataset import read_thefts
from tests import samples
from tests.compare import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    connect,
    final_plan,
    parametrize_data_dirs,
    rows,
)
from tests.samples import make_theft, thefts


def read_valid_points(folder, columns="latitude, longitude"):
    return (
        connect(folder)
        .execute(f"SELECT {columns} FROM thefts WHERE {VALID_POINT}")
        .fetchall()
    )


def at(position, **values):
    return make_theft(latitude=position[0], longitude=position[1], **values)


def mean_distance_km(base, points):
    """Return the mean haversine distance to `base`, using a form stable for antipodal points."""
    (y, x), (ys, xs) = np.radians(base), np.radians(points).T
    hav = np.sin((ys - y) / 2) ** 2 + np.cos(y) * np.cos(ys) * np.sin((xs - x) / 2) ** 2
    hav_antipode = (
        np.sin((ys + y) / 2) ** 2 + np.cos(y) * np.cos(ys) * np.cos((xs - x) / 2) ** 2
    )
    return 2 * 6371 * np.arctan2(np.sqrt(abs(hav)), np.sqrt(abs(hav_antipode))).mean()


def min_mean_distance_km(points):
    """Minimize the mean distance by pattern search, starting from the best input point."""
    points = np.array(points)
    best = min(
        np.unique(points, axis=0), key=lambda base: mean_distance_km(base, points)
    )
    directions = [
        (math.sin(i * math.pi / 8), math.cos(i * math.pi / 8)) for i in range(16)
    ]
    for step in 20 * 0.85 ** np.arange(110):
        best = min(
            [best, *(best + step * np.array(directions))],
            key=lambda b: mean_distance_km(b, points),
        )
    return mean_distance_km(best, points)


def assert_optimal_bases(bases, points):
    assert {division: count for division, count, *_ in bases} == {
        d: len(points[d]) for d in points
    }
    for division, _, latitude, longitude, distance in bases:
        assert distance == pytest.approx(
            mean_distance_km((latitude, longitude), points[division]), abs=1e-9
        )
        assert distance <= 1.001 * min_mean_distance_km(points[division]), division


@pytest.mark.parametrize("bucket_size", [10**6, 40])
def test_near_repeats_handle_dense_clusters_pole_and_antimeridian(
    spark, tmp_path, monkeypatch, bucket_size
):
    monkeypatch.setattr(repeats, "MAX_BUCKET_SIZE", bucket_size)
    monkeypatch.setattr(repeats, "MAX_BOX_SIZE", bucket_size)
    rng = random.Random(6)
    point_generators = [
        lambda: (rng.gauss(41.3, 0.0012), rng.gauss(-52.3, 0.0012)),
        lambda: (rng.gauss(41.3, 0.0001), rng.gauss(-52.3, 0.0001)),
        lambda: (41.3, -52.3),
        lambda: (90 - rng.uniform(0, 0.008), rng.uniform(-180, 180)),
        lambda: (
            rng.gauss(0, 0.002),
            rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.003)),
        ),
    ]
    records = [
        at(
            rng.choice(point_generators)(),
            occ_date=datetime(2020, 1, 1) + timedelta(rng.randrange(45)),
        )
        for _ in range(2500)
    ]
    folder = samples.write_data_dir(tmp_path, {"thefts": records})
    counts_df = repeats.count_near_repeats(read_thefts(spark, folder))
    assert_matches_sql(counts_df, sql_checks.NEAR_REPEAT_THEFTS, folder)


def test_near_repeats_shuffle_only_by_tile(spark, awkward_dir):
    plan = final_plan(repeats.count_near_repeats(read_thefts(spark, awkward_dir)))
    exchanges = re.findall("Exchange .*", plan)
    assert len(exchanges) == 2
    assert all(
        "tile" in exchange and "bucket" not in exchange for exchange in exchanges
    )


@pytest.mark.parametrize("bucket_size", [10**6, 100])
def test_near_repeats_match_across_tile_and_dense_cluster_boundaries(
    spark, tmp_path, monkeypatch, without_broadcasts, bucket_size
):
    monkeypatch.setattr(repeats, "MAX_BUCKET_SIZE", bucket_size)
    monkeypatch.setattr(repeats, "SITES_PER_TASK", 200)
    rng = random.Random(7)

    def make_road_theft(max_offset, max_days):
        offset = round(rng.uniform(-max_offset, max_offset), 7)
        day = rng.randrange(-max_days, max_days)
        return at(
            (41.3 + offset, -52.3 + offset),
            occ_date=datetime(1970, 1, 1) + timedelta(day),
        )

    records = [make_road_theft(0.04, 70) for _ in range(3000)] + [
        make_road_theft(0.001, 5) for _ in range(300)
    ]
    folder = samples.write_data_dir(tmp_path, {"thefts": records})
    counts_df = repeats.count_near_repeats(read_thefts(spark, folder))
    assert_matches_sql(counts_df, sql_checks.NEAR_REPEAT_THEFTS, folder)
    assert counts_df.rdd.getNumPartitions() >= len(records) / 200


def test_near_repeats_count_duplicates_and_skip_invalid_positions_and_dates(spark):
    first = datetime(2020, 7, 1)
    later = datetime(2020, 7, 15, 23)
    records = [at((0.0, 10.0), occ_date=first), at((-0.0, 10.0), occ_date=first)] * 2
    records += [at((0.0, 10.0), occ_date=later), at((0.001, 10.0), occ_date=later)]
    invalid_positions = [
        (0.0, 0.0),
        (None, 10.0),
        (0.0, None),
        (math.nan, 10.0),
        (91.0, 10.0),
    ]
    invalid_records = [at((0.0, 10.0), occ_date=None), *map(at, invalid_positions)]
    expected = [
        (0.0, 10.0, first.date(), 4, 0, 0),
        (0.0, 10.0, later.date(), 1, 4, 0),
        (0.001, 10.0, later.date(), 1, 0, 4),
    ]
    assert_same_rows(
        repeats.count_near_repeats(thefts(spark, records + invalid_records)), expected
    )
    assert_same_rows(repeats.count_near_repeats(thefts(spark, invalid_records)), [])


def test_hotspot_region_connects_diagonal_cells_across_origin(spark):
    diagonal = [at(((n + 0.5) / 500, (0.5 - n) / 500)) for n in range(-150, 150)]
    regions_df = find_hotspot_regions(thefts(spark, [*diagonal, at((10.001, 10.001))]))
    expected = [(-150, 150, 300), (5000, 5000, 1)]
    assert_same_rows(regions_df.select("anchor_y", "anchor_x", "cells"), expected)


@parametrize_data_dirs
def test_patrol_bases_are_optimal_within_tolerance(spark, folder):
    points = defaultdict(list)
    for division, *position in read_valid_points(
        folder, "division, latitude, longitude"
    ):
        points[division].append(position)
    points.pop(None, None)
    assert_optimal_bases(
        rows(QUERIES["division_patrol_bases"].run(spark, folder)), points
    )


def test_patrol_bases_handle_degenerate_divisions(spark):
    rng = random.Random(8)

    def make_cluster(count, y, x, stddev):
        return [(rng.gauss(y, stddev), rng.gauss(x, stddev)) for _ in range(count)]

    points = {
        "one position": [(41.3, -52.3)] * 3,
        "nearly tied pair": [(41.3, -52.3)] * 301 + [(41.4, -52.1)] * 300,
        "on a line": [(41 + n**2 / 1e4, -52.3) for n in range(41)],
        "beside a busy corner": [(41.3, -52.3)] * 96
        + make_cluster(100, 41.35, -52.3, 0.01),
        "two far towns": make_cluster(51, 41.3, -52.3, 0.01)
        + make_cluster(50, -52.3, 41.3, 0.01),
        "three continents": make_cluster(9, 50, 0, 1)
        + make_cluster(10, 0, 100, 1)
        + make_cluster(9, -20, -100, 1),
        "around the pole": [(89.9, longitude) for longitude in (-170.0, -40.0, 75.0)],
        "on the date line": [
            (1.0, 179.9),
            (-1.0, 179.95),
            (0.0, -178.0),
            (0.1, -179.0),
        ],
        "antipodes": [(10.0, 20.0), (10.0, 20.0), (-10.0, -160.0)],
    }
    records = [
        at(position, division=name) for name in points for position in points[name]
    ]
    bases = rows(locate_patrol_bases(thefts(spark, records)))
    assert_optimal_bases(bases, points)
    assert [base[4] for base in bases if base[0] == "one position"] == [0.0]


@parametrize_data_dirs
def test_zone_centroids_converge(spark, folder):
    zone_rows = rows(QUERIES["theft_zones"].run(spark, folder))
    positions = read_valid_points(folder)
    centroids = [zone[1:3] for zone in zone_rows]
    assert [zone[0] for zone in zone_rows] == list(
        range(1, min(12, len(set(positions))) + 1)
    )
    assert centroids == sorted(centroids)
    points = np.array(positions)
    squared_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    for zone_id, latitude, longitude, count, squared_error in zone_rows:
        in_zone = squared_distances.argmin(axis=0) == zone_id - 1
        assert count == in_zone.sum() > 0
        assert squared_error == pytest.approx(
            squared_distances[zone_id - 1, in_zone].sum()
        )
        assert math.dist((latitude, longitude), points[in_zone].mean(axis=0)) <= 0.0005


def test_zones_are_independent_of_row_order(spark, data_dir):
    df = read_thefts(spark, data_dir)
    assert_same_rows(
        zones.theft_zones(df), zones.theft_zones(df.repartition(5, "bike_make"))
    )


def test_fewer_positions_than_zones_gives_one_zone_per_position(spark):
    df = thefts(spark, [at((2.0, 1.0)), at((1.0, 5.0)), at((1.0, 5.0)), at((0.0, 0.0))])
    assert rows(zones.theft_zones(df)) == [(1, 1.0, 5.0, 2, 0.0), (2, 2.0, 1.0, 1, 0.0)]


def test_refine_centroids_reseeds_empty_cluster(spark):
    sites = [(1.0, 1.0, 1), (1.0, 2.0, 3), (9.0, 9.0, 1)]
    df = spark.createDataFrame(sites, "latitude double, longitude double, thefts long")
    assert zones.refine_centroids(df, [(1.0, 1.0), (1.0, 1.0)], 0.0005) == [
        (1.0, 1.75),
        (9.0, 9.0),
    ]


@parametrize_data_dirs
def test_stratified_sample_is_representative_and_without_replacement(spark, folder):
    strata = defaultdict(list)
    samples_by_division = defaultdict(list)
    for point in read_valid_points(
        folder, "_id, division, occ_date, latitude, longitude"
    ):
        strata[point[1]].append(point)
    for *point, weight in rows(QUERIES["map_point_sample"].run(spark, folder)):
        samples_by_division[point[1]].append(tuple(point))
        assert weight == pytest.approx(max(1, len(strata[point[1]]) / 500))

    for division, stratum in strata.items():
        sample = samples_by_division[division]
        assert len(sample) == min(len(stratum), 500) and Counter(sample) <= Counter(
            stratum
        )
        [(top_position, _)] = Counter(point[3:] for point in stratum).most_common(1)
        sample_shares, population_shares = (
            np.mean(
                [(point[2].year < 2020, point[3:] == top_position) for point in points],
                axis=0,
            )
            for points in (sample, stratum)
        )
        assert sample_shares == pytest.approx(population_shares, abs=0.1)


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    df = read_thefts(spark, awkward_dir)
    sample = Counter(rows(sample_points(df, 50)))
    assert Counter(rows(sample_points(df.repartition(5, "bike_make"), 50))) == sample
    assert Counter(rows(sample_points(df, 50, seed=1))) != sample


def test_every_row_is_equally_likely_to_be_sampled(spark):
    record_ids = (1, 1, 1, 2, 3)
    records = [
        make_theft(_id=record_id, division=f"D{n}")
        for n in range(1500)
        for record_id in record_ids
    ]
    sample_counts = Counter(
        row["_id"] for row in sample_points(thefts(spark, records), 2).collect()
    )
    shares = [sample_counts[record_id] / 3000 for record_id in (1, 2, 3)]
    assert shares == pytest.approx([0.6, 0.2, 0.2], abs=0.03)
