"""Test sketch estimates against exact results."""

from bisect import bisect_left, bisect_right

from spokewatch.functions.sql_checks import VALID_POINT
from spokewatch.sketches.bikes import PERCENTILES, frequent_models
from spokewatch.sketches.distinct import estimate_events, summarize_events
from spokewatch.sources.table import Table
from tests.compare import QUERIES, connect, parametrize_data_dirs, rows


def assert_close_distinct_counts(estimated, exact):
    """Assert that row counts match and distinct counts are within tolerance.

    Both arguments contain rows of (key1, key2, row_count, distinct_count).
    """
    estimated, exact = (
        {row[:2]: row[2:] for row in result} for result in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(estimated[key][0] == count for key, (count, _) in exact.items())
    errors = [
        (abs(estimated[key][1] - expected), expected)
        for key, (_, expected) in exact.items()
    ]
    assert all(error <= max(2, 0.15 * expected) for error, expected in errors)
    assert sum(
        error <= max(2, 0.05 * expected) for error, expected in errors
    ) >= 0.95 * len(errors)


@parametrize_data_dirs
def test_distinct_events(spark, folder):
    exact = connect(folder).execute(
        """SELECT division, occ_year, count(*), count(DISTINCT nullif(event_unique_id, ''))
        FROM thefts WHERE division IS NOT NULL AND occ_year BETWEEN 2014 AND 2024
        GROUP BY CUBE (division, occ_year) HAVING count(*) > 0"""
    )
    estimated = rows(QUERIES["approx_distinct_events"].run(spark, folder))
    assert_close_distinct_counts(estimated, exact.fetchall())


def test_stored_sketches_merge_across_incremental_loads(spark, tmp_path):
    sketch_table = Table(spark, tmp_path)
    for start_id in (0, 100_000):
        batch_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "'DV01' AS division", "2020 AS occ_year", "string(id) AS event_unique_id"
        )
        sketch_table.append(summarize_events(batch_df))
    exact = [
        (division, year, 400_000, 300_000)
        for division in ("DV01", None)
        for year in (2020, None)
    ]
    assert_close_distinct_counts(rows(estimate_events(sketch_table.read())), exact)


@parametrize_data_dirs
def test_active_spots(spark, folder):
    exact = connect(folder).execute(
        f"""SELECT division, month::DATE, count(*) FILTER (age BETWEEN 0 AND 11),
            count(DISTINCT (latitude, longitude)) FILTER (age BETWEEN 0 AND 11)
        FROM (
            SELECT division, latitude, longitude, month, date_diff('month', occ_date, month) AS age
            FROM thefts, generate_series(DATE '2014-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)
                calendar(month)
            WHERE division IS NOT NULL AND {VALID_POINT}
        ) GROUP BY 1, 2"""
    )
    estimated = rows(QUERIES["approx_active_spots"].run(spark, folder))
    assert_close_distinct_counts(estimated, exact.fetchall())
    assert all(
        location_count == 0 for _, _, count, location_count in estimated if count == 0
    )


@parametrize_data_dirs
def test_cost_percentiles(spark, folder):
    exact = connect(folder).execute(
        """SELECT bike_type, occ_year, list(bike_cost::DOUBLE ORDER BY bike_cost) FROM thefts
        WHERE bike_type IS NOT NULL AND bike_cost > 0 AND occ_year BETWEEN 2014 AND 2024
        GROUP BY bike_type, ROLLUP (occ_year)"""
    )
    costs_by_group = {
        (bike_type, year): costs for bike_type, year, costs in exact.fetchall()
    }
    estimated = rows(QUERIES["approx_cost_percentiles"].run(spark, folder))
    assert len(estimated) == len(costs_by_group)
    for bike_type, year, count, *estimates in estimated:
        costs = costs_by_group[bike_type, year]
        assert count == len(costs)
        assert estimates == sorted(estimates) and set(estimates) <= set(costs)
        for percentile, estimate in zip(PERCENTILES, estimates):
            assert bisect_left(costs, estimate) <= (percentile + 1) / 100 * count + 1
            assert bisect_right(costs, estimate) >= (percentile - 1) / 100 * count - 1


def assert_frequent_models(estimated, counts, total):
    assert {pair for pair in counts if counts[pair] >= 0.001 * total} <= {
        row[:2] for row in estimated
    }
    for make, model, estimate, reported_total in estimated:
        assert reported_total == total and counts[make, model] >= 0.0005 * total
        assert abs(estimate - counts[make, model]) <= 0.0005 * total


@parametrize_data_dirs
def test_frequent_models(spark, folder):
    exact = connect(folder).execute(
        """SELECT bike_make, bike_model, count(*) FROM thefts
        WHERE bike_make <> '' AND bike_model <> '' GROUP BY ALL"""
    )
    counts = {(make, model): count for make, model, count in exact.fetchall()}
    estimated = rows(QUERIES["approx_frequent_models"].run(spark, folder))
    assert_frequent_models(estimated, counts, sum(counts.values()))


def test_frequent_models_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    model_expr = "CASE WHEN id % 1000 = 1 THEN 'RARE' WHEN id % 4 = 0 THEN 'HOT' ELSE string(id) END"
    thefts_df = spark.range(0, 600_000, 1, 5).selectExpr(
        "'1:🚲' AS bike_make", f"{model_expr} AS bike_model"
    )
    counts = {("1:🚲", "RARE"): 600, ("1:🚲", "HOT"): 150_000}
    assert_frequent_models(rows(frequent_models(thefts_df)), counts, 600_000)
