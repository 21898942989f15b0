"""Test queries on small synthetic datasets against manually calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests import samples
from tests.compare import QUERIES, assert_same_rows, rows
from tests.samples import BASE_SENT_AT, make_message, raw, staged, make_theft


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on tables passed as keyword arguments."""
    return lambda name, **tables: QUERIES[name].run(
        spark, samples.write_data_dir(tmp_path, tables)
    )


def test_cube_distinguishes_subtotals_from_null_values(run):
    records = [
        make_theft(occ_year=2020, bike_cost=100),
        make_theft(occ_year=None, status="RECOVERED"),
    ]
    cube_df = run("dashboard_cube", thefts=records)
    # The two thefts share a row in the 16 grouping sets that exclude both year and status.
    assert cube_df.count() == 2 * 64 - 16
    result_df = cube_df.select(
        "open_mask", "occ_year", "theft_count", "recovered", "costed", "total_cost"
    )
    assert_same_rows(
        result_df.filter("open_mask IN (31, 63)"),
        [
            (31, 2020, 1, 0, 1, 100.0),
            (31, None, 1, 1, 0, None),
            (63, None, 2, 1, 1, 100.0),
        ],
    )


def test_request_totals(run):
    records = [make_theft(occ_year=2020, bike_cost=cost) for cost in (0, 0.01, None)]
    records += [make_theft(division=None, status="RECOVERED", bike_cost=3)]
    selections = [{}, {"occ_years": [2020, 2020, None]}, {"divisions": [None]}]
    selections += [{"statuses": ["RECOVERED"], "seasons": ["Unknown"], "divisions": []}]
    requests = [{"request_id": n} | selection for n, selection in enumerate(selections)]
    assert_same_rows(
        run("dashboard_request_totals", thefts=records, dashboard_requests=requests),
        [(0, 4, 1, 1.0), (1, 3, 0, 0.01), (2, 0, 0, None), (3, 1, 1, 3.0)],
    )


def test_key_findings(run):
    records = [
        make_theft(occ_year=2023, occ_month="JULY", occ_hour=10, premises="PARK")
    ] * 3
    records += [
        make_theft(occ_year=2024, occ_month=" january", occ_hour=9, bike_make="OT")
    ] * 2
    records += [make_theft(occ_hour=9, premises="HOUSE", bike_make="ot")]
    assert_same_rows(
        run("key_findings", thefts=records),
        [
            ("peak_month", "JULY", 3.0),
            ("peak_hour", "9", 3.0),
            ("top_premises", "PARK", 75.0),
            ("change_2024", None, -33.33),
            ("unbranded_share", None, 33.33),
            ("summer_to_winter", None, 1.5),
        ],
    )


def test_scorecard_handles_missing_years_and_tied_ranks(run):
    records = [make_theft(occ_year=2020)] * 3 + [make_theft(occ_year=2020, division="")]
    records += [
        make_theft(occ_year=2022),
        make_theft(occ_year=2022, division="", status="RECOVERED"),
    ]
    assert_same_rows(
        run("division_scorecard", thefts=[*records, make_theft(occ_year=2013)]),
        [
            ("DV01", 2020, 3, 75.0, None, 0.0, 1),
            ("", 2020, 1, 25.0, None, 0.0, 1),
            ("DV01", 2022, 1, 50.0, -66.67, 0.0, 2),
            ("", 2022, 1, 50.0, 0.0, 100.0, 1),
        ],
    )


def test_report_delays_count_calendar_days(run):
    late_evening = datetime(2020, 7, 1, 23)
    report_dates = [
        None,
        datetime(2020, 6, 30),
        *(datetime(2020, 7, day) for day in (1, 2, 3, 11)),
    ]
    records = [
        make_theft(premises="PARK", occ_date=late_evening, report_date=day)
        for day in report_dates
    ]
    assert rows(run("report_delays", thefts=records)) == [
        ("PARK", 2020, 6, 1, 1, 1, 10, 10, 25.0)
    ]


def test_monthly_series_fills_missing_months(run):
    records = [make_theft(occ_year=2014, occ_month="FEBRUARY")] * 2
    records += [
        make_theft(occ_year=2015, occ_month=month)
        for month in (" january", "MARCH", "MAR")
    ]
    series = rows(run("monthly_series", thefts=records))
    assert len(series) == 132
    assert series[:3] == [
        (2014, 1, 0, 0, None),
        (2014, 2, 2, 2, None),
        (2014, 3, 0, 2, None),
    ]
    assert series[12:15] == [
        (2015, 1, 1, 1, 1),
        (2015, 2, 0, 1, -2),
        (2015, 3, 1, 2, 1),
    ]


def test_emerging_hotspots_include_neighbouring_cells(run):
    def make_theft_at(latitude, year):
        return make_theft(
            latitude=latitude, longitude=0.001, occ_date=datetime(year, 1, 1)
        )

    records = [
        make_theft_at(0.001, 2022),
        make_theft_at(0.006, 2024),
        make_theft_at(0.101, 2019),
        make_theft_at(0.101, 2021),
        make_theft_at(0.001, 2018),
    ]
    z_score = math.sqrt(2)
    assert_same_rows(
        run("emerging_hotspots", thefts=records),
        [(0, 0, 0, 2, z_score), (1, 0, 0, 2, z_score), (20, 0, 2, 0, -z_score)],
    )


def test_geometry_mismatches(run):
    def make_export_row(record_id, longitude, latitude, suffix=""):
        point = '{"type": "Point", "coordinates": [1, 2]}' + suffix
        return raw(
            _id=record_id, long_wgs84=longitude, lat_wgs84=latitude, geometry=point
        )

    records = [
        make_export_row("same", "1.000001", "2"),
        make_export_row("junk", "9", "9", ",null] junk"),
    ]
    records += [
        make_export_row(" a", "2", "1"),
        make_export_row("b", "1", "x"),
        make_export_row("c", "1", "2.1"),
    ]
    assert_same_rows(
        run("geometry_mismatches", export_rows=records),
        [
            (" a", 2.0, 1.0, 1.0, 2.0, "swapped"),
            ("b", 1.0, None, 1.0, 2.0, "restorable"),
            ("c", 1.0, 2.1, 1.0, 2.0, "different"),
        ],
    )


def test_reconciliation_compares_sets_of_days_divisions_and_statuses(run):
    def make_export_row(record_id, status="stolen", occ_date="2020-07-01 09:00:00"):
        return raw(_id=record_id, division=" dv01", status=status, occ_date=occ_date)

    export_rows = [
        make_export_row("1"),
        make_export_row("1.0"),
        make_export_row("2", ""),
        make_export_row("3"),
    ]
    export_rows += [make_export_row("4", occ_date="")]
    table_rows = [
        make_theft(_id=1),
        make_theft(_id=2, status=None),
        make_theft(_id=4),
        make_theft(_id=None),
    ]
    assert_same_rows(
        run("reconcile_export_with_table", export_rows=export_rows, thefts=table_rows),
        [
            (1, 2, 1, "same"),
            (2, 1, 1, "changed"),
            (3, 1, 0, "only_export"),
            (4, 0, 1, "only_table"),
        ],
    )


def test_consumer_group_lag_handles_offset_reset_and_counts_messages_not_offsets(run):
    messages = [
        make_message(0, None, 0),
        make_message(10, None, 50),
        make_message(20, None, 20.5),
    ]
    messages += [make_message(3, None, 100, partition=1)]
    columns = samples.SCHEMAS["group_commits"]
    commits = [
        dict(zip(columns, commit)) for commit in [(1, "g", 0, 99), (2, "g", 0, 5)]
    ]
    oldest = BASE_SENT_AT + timedelta(seconds=20.5)
    latest = BASE_SENT_AT + timedelta(seconds=100)
    assert_same_rows(
        run("consumer_group_lag", topic_messages=messages, group_commits=commits),
        [
            ("g", 0, 5, 2, oldest, 79),
            ("g", 1, None, 1, latest, 0),
            ("g", None, None, 3, oldest, 79),
        ],
    )


def test_drift_is_total_variation_distance(run):
    table_rows = [
        make_theft(bike_colour=colour) for colour in ("RED", "RED", "RED", None)
    ]
    colours = ("RED", None, "", "red")
    staged_rows = [
        staged(1, n, bike_colour=colour, status="NEW")
        for n, colour in enumerate(colours)
    ]
    drift_df = run("staged_run_drift", thefts=table_rows, staged_thefts=staged_rows)
    metrics = {row.column_name: row[2:] for row in drift_df.collect()}
    assert metrics["bike_colour"] == (4, 2, 2, 0.5)
    assert (metrics["division"], metrics["status"]) == ((4, 0, 0, 0.0), (4, 0, 4, 1.0))


def test_found_bike_matches_latest_unrecovered_thefts_excluding_itself(run):
    def make_bike_record(record_id, day, **overrides):
        defaults = {"bike_make": "trek ", "bike_model": "X", "bike_colour": "RED"}
        return make_theft(
            _id=record_id, occ_date=datetime(2020, 7, day), **defaults | overrides
        )

    records = [make_bike_record(record_id, 3) for record_id in range(10, 17)] + [
        make_bike_record(20, 5),
        make_bike_record(21, 6),
        make_bike_record(1, 4),
    ]
    records += [
        make_bike_record(22, 4),
        make_bike_record(22, 4, status="RECOVERED", bike_make=None),
        make_bike_record(10, 1),
    ]
    records += [make_bike_record(1, 5, primary_offence="FOUND ABANDONED")]
    found_bike = (1, "TREK", "X", "RED", date(2020, 7, 5))
    expected_matches = [(20, 5), (11, 3), (12, 3), (13, 3), (14, 3)]
    assert_same_rows(
        run("match_found_bikes", thefts=records),
        [
            (*found_bike, rank, theft_id, date(2020, 7, day), 8)
            for rank, (theft_id, day) in enumerate(expected_matches, 1)
        ],
    )
