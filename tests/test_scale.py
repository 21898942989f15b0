"""Test the query plan properties that determine scalability on a large cluster."""

import re

import pytest

from spokewatch.dashboard.filters import drill_down, compute_request_totals
from spokewatch.functions.sql import array_literal
from spokewatch.operators import components, joins
from spokewatch.sources.dataset import read_thefts
from tests.compare import QUERIES, assert_matches_sql, final_plan, sql_checks

# Queries that scan the reporting table once, mapped to the number of columns read.
EXPECTED_SINGLE_SCAN_COUNTS = {
    "thefts_by_year": 1,
    "thefts_by_month": 2,
    "thefts_by_weekday": 1,
    "peak_hours": 1,
    "year_over_year": 1,
    "report_delays": 3,
    "top_premises": 2,
    "location_type_risk": 2,
    "time_location_risk": 2,
    "seasonal_premises_risk": 2,
    "recovery_factors": 3,
    "top_makes": 3,
    "top_colours": 1,
    "bike_type_values": 2,
    "high_value_thefts": 8,
    "top_models_per_division": 5,
    "multi_bike_events": 5,
    "division_recovery": 2,
    "division_scorecard": 3,
    "adjusted_division_recovery": 4,
    "daily_division_trend": 2,
    "key_findings": 5,
    "master_table": 18,
    "monthly_series": 2,
    "dashboard_bar_counts": 3,
    "brand_shares": 2,
    "season_comparison": 2,
    "price_bands": 3,
    "weekday_hour_heatmap": 2,
    "theft_map_grid": 3,
    "emerging_hotspots": 3,
    "repeat_locations": 3,
}


@pytest.mark.parametrize(("name", "columns"), EXPECTED_SINGLE_SCAN_COUNTS.items())
def test_query_scans_table_once_with_column_pruning(
    spark, awkward_dir, settings, name, columns
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(QUERIES[name].run(spark, awkward_dir))
    assert [
        schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ] == [columns]
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_filters_are_pushed_down(spark, awkward_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(QUERIES["dashboard_slice"].run(spark, awkward_dir))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in ("In(occ_year", "In(division", "EqualTo(status")
    )


def test_top_n_queries_apply_limit_per_partition(spark, awkward_dir):
    assert "TakeOrdered" in final_plan(
        QUERIES["high_value_thefts"].run(spark, awkward_dir)
    )
    plan = final_plan(QUERIES["top_models_per_division"].run(spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_large_filter_lists_are_not_fully_expanded_or_broadcast(
    spark, awkward_dir, monkeypatch
):
    # Disable checkpointing so both joins appear in one plan.
    monkeypatch.setattr(joins, "checkpointed", lambda df: df)

    def build_padded_array_expr(alias, *values):
        padding = "transform(sequence(id, id + 99), n -> string(n))"
        return f"concat({array_literal(values)}, {padding}) AS {alias}"

    requests_df = spark.range(500).selectExpr(
        "id AS request_id",
        "sequence(1990, 2030) AS occ_years",
        build_padded_array_expr("divisions", "DV01"),
        build_padded_array_expr("bike_types", "ROAD", "BMX"),
        build_padded_array_expr("statuses", "STOLEN"),
        build_padded_array_expr("seasons", "Spring", "Unknown"),
        build_padded_array_expr("times_of_day", "Night"),
    )
    thefts_df = read_thefts(spark, awkward_dir)
    totals_df = compute_request_totals(thefts_df, requests_df)
    filters = requests_df.drop("request_id").first().asDict()
    assert {row.theft_count for row in totals_df.collect()} == {
        drill_down(thefts_df, **filters).count()
    }
    assert "BuildLeft" not in final_plan(totals_df)


@pytest.mark.parametrize(
    "name",
    [
        "consume_from_group_position",
        "load_report_table",
        "upsert_report_table",
        "refresh_division_view",
        "stream_recovery_alerts",
        "cost_outliers",
        "dashboard_request_totals",
        "resolve_make_aliases",
        "make_spelling_groups",
        "rereported_cases",
        "match_found_bikes",
        "consumer_group_lag",
    ],
)
def test_results_match_sql_without_broadcasts_or_single_task_optimizations(
    spark, awkward_dir, without_broadcasts, monkeypatch, name
):
    monkeypatch.setattr(components, "MAX_FINISHING_EDGES", 0)
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir), sql_checks()[name], awkward_dir
    )
