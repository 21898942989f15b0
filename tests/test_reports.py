"""Test report and dashboard edge cases against explicit expected rows."""

from datetime import date, datetime, timedelta

import pytest

from spokewatch.dashboard import filters, views
from spokewatch.plans.reporting_table import ReportingTable
from spokewatch.reports import bikes, divisions, patterns, temporal
from spokewatch.schema import YearRange
from tests import samples
from tests.compare import QUERIES, assert_same_rows, rows
from tests.samples import make_theft, thefts


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("thefts_by_year", "occ_year", False),
        ("year_over_year", "occ_year", False),
        ("monthly_series", "occ_year", False),
        ("thefts_by_month", "theft_count", True),
        ("thefts_by_weekday", "theft_count", True),
        ("peak_hours", "theft_count", True),
        ("top_premises", "theft_count", True),
        ("location_type_risk", "theft_count", True),
        ("division_recovery", "recovery_rate_percent", True),
        ("top_makes", "times_stolen", True),
        ("top_colours", "theft_count", True),
        ("bike_type_values", "theft_count", True),
        ("high_value_thefts", "bike_cost", True),
        ("time_location_risk", "theft_count", True),
        ("seasonal_premises_risk", "theft_count", True),
        ("recovery_factors", "recovery_rate", True),
    ],
)
def test_reports_are_sorted(spark, data_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name].run(spark, data_dir).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_yearly_reports_skip_missing_and_out_of_range_years(spark):
    thefts_df = thefts(
        spark,
        [make_theft(occ_year=year) for year in (2013, 2014, 2014, 2014, 2016, None)],
    )
    assert rows(temporal.year_over_year(thefts_df)) == [
        (2014, 3, None, None),
        (2016, 1, -2, -66.67),
    ]
    assert rows(temporal.thefts_by_year(thefts_df)) == [
        (2014, 3, 50.0),
        (2016, 1, 16.67),
    ]


def test_top_colours_includes_empty_strings_in_total_and_breaks_ties_alphabetically(
    spark,
):
    thefts_df = thefts(
        spark,
        [make_theft(bike_colour=colour) for colour in ("", "", None, "RED", "BLUE")],
    )
    assert rows(bikes.top_colours(thefts_df, limit=1)) == [("BLUE", 1, 25.0)]


def test_cost_outliers_excludes_cost_equal_to_threshold(spark):
    costs = [100] * 4 + [200] * 4 + [500, 500.01]
    thefts_df = thefts(
        spark, [make_theft(bike_type="ROAD", bike_cost=cost) for cost in costs]
    )
    assert rows(bikes.cost_outliers(thefts_df)) == [
        (None, "ROAD", None, 500.01, 100.0, 200.0, 500.0)
    ]


@pytest.mark.parametrize(("count", "spikes"), [(4, []), (5, [(date(2020, 1, 1),)])])
def test_spike_must_exceed_three_stddevs_using_baseline_before_year_range(
    spark, count, spikes
):
    new_year = datetime(2020, 1, 1)
    # Two thefts every other day give a daily mean of 1 and a standard deviation of 1.
    days = [new_year - timedelta(days=days_ago) for days_ago in range(1, 29, 2)] * 2 + [
        new_year
    ] * count
    records = [make_theft(occ_date=day) for day in days]
    records.append(make_theft(division="OLD", occ_date=datetime(1999, 1, 1)))
    trend_df = divisions.daily_division_trend(
        thefts(spark, records), YearRange(2020, 2020)
    )
    assert trend_df.count() == 2 * 366
    assert rows(trend_df.filter("is_spike").select("theft_day")) == spikes


def test_frequent_patterns_apply_min_count_and_report_lift(spark):
    records = [make_theft(bike_type="BMX", premises="PARK", division=None)] * 5
    records += [make_theft(bike_type="ROAD", premises="PARK", division="")] * 4
    records += [make_theft(bike_type="BMX", division=None)]
    patterns_df = patterns.frequent_theft_patterns(thefts(spark, records))
    assert_same_rows(
        patterns_df, [("BMX", None, None, "PARK", None, None, 2, 5, 0, 0.5 / 0.6 / 0.9)]
    )


def test_frequent_patterns_handle_high_cardinality_columns_at_low_support(spark):
    records = [
        make_theft(bike_make=f"M{n}", bike_colour=f"C{n}", division=None)
        for n in range(1500)
    ]
    patterns_df = patterns.frequent_theft_patterns(
        thefts(spark, records * 2), 0.0001, min_count=2
    )
    expected = [
        (None, f"M{n}", f"C{n}", None, None, None, 2, 2, 0, 1500.0) for n in range(1500)
    ]
    assert_same_rows(patterns_df, expected)


def test_every_dashboard_filter_is_optional(spark):
    thefts_df = thefts(
        spark,
        [
            make_theft(occ_hour=7),
            make_theft(division="it's"),
            make_theft(division=None),
        ],
    )
    assert (
        filters.drill_down(thefts_df).count()
        == filters.drill_down(thefts_df, divisions=[]).count()
        == 3
    )
    filtered_df = filters.drill_down(
        thefts_df, divisions=["it's", "DV01"], times_of_day=["Night"]
    )
    assert filtered_df.count() == 1


def test_views_have_expected_columns_and_reflect_later_loads(spark, tmp_path):
    table = ReportingTable(spark, tmp_path)
    table.create(thefts(spark, [make_theft(premises="PARK")]))
    views.create_master_view(spark)
    assert {
        name: view.columns for name, view in views.create_summary_views(spark).items()
    } == {
        "vw_hourly_thefts": ["occ_hour", "theft_count"],
        "vw_top_locations": ["premises", "theft_count", "percentage", "recovered"],
        "vw_yearly_trends": ["occ_year", "total_thefts"],
        "vw_monthly_patterns": ["occ_month", "theft_count", "avg_bike_value"],
        "vw_bike_brands": ["bike_make", "times_stolen", "avg_value", "recovered"],
        "vw_division_performance": [
            "division",
            "total_thefts",
            "recovered",
            "recovery_rate",
        ],
    }

    new_record = samples.staged(1, 1, premises="SHOP", status="RECOVERED")
    table.load(samples.create_input_df(spark, "staged_thefts", [new_record]))
    locations_df = spark.sql("SELECT * FROM vw_top_locations")
    assert_same_rows(locations_df, [("PARK", 1, 50.0, 0), ("SHOP", 1, 50.0, 1)])
    assert spark.sql("SELECT * FROM vw_master_table").count() == 2


def test_views_can_be_persisted_in_catalog(spark):
    session = spark.newSession()
    thefts(session, [make_theft(occ_hour=7)]).write.saveAsTable("catalogued")
    views.create_master_view(session, "catalogued", database="default")
    views.create_summary_views(session, "catalogued", database="default")
    assert rows(spark.newSession().table("vw_hourly_thefts")) == [(7, 1)]
