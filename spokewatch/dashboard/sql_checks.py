"""DuckDB reference SQL used to independently validate the dashboard queries."""

from spokewatch.functions.classify import BRAND_SPELLINGS
from spokewatch.functions.sql_checks import (
    AVERAGE_COST,
    RECOVERED,
    RECOVERY_RATE,
    SEASON,
    TIME_OF_DAY,
    percent,
    rounded_ratio,
)

_BRAND_RULES = ", ".join(
    f"('{spelling}', '{brand}')"
    for brand in BRAND_SPELLINGS
    for spelling in BRAND_SPELLINGS[brand]
)

_LABELLED_THEFTS = f"""(
    SELECT thefts.*, coalesce(brand, upper(trim(bike_make, ' ')), 'UNKNOWN') AS bike_make_clean,
        {SEASON} AS season, {TIME_OF_DAY} AS time_of_day
    FROM thefts LEFT JOIN (VALUES {_BRAND_RULES}) rules(spelling, brand)
        ON spelling = upper(trim(bike_make, ' '))
)"""

MASTER_TABLE = f"""
SELECT event_unique_id, occ_date, occ_year, occ_month, occ_dow, occ_hour, division, premises,
    location_type, bike_make, bike_model, bike_type, bike_speed, bike_colour,
    bike_cost::DOUBLE AS bike_cost, status, latitude, longitude, bike_make_clean, season,
    time_of_day
FROM {_LABELLED_THEFTS}
"""


def _build_view_sql(
    name: str, key: str, condition: str = "true", **measures: str
) -> str:
    columns = {
        "percentage": "NULL::DOUBLE",
        "avg_value": "NULL::DOUBLE",
        "recovered": "NULL::BIGINT",
        "recovery_rate": "NULL::DOUBLE",
    } | measures
    return f"""
SELECT '{name}' AS view_name, {key}::VARCHAR AS label, count(*) AS theft_count,
    {", ".join(f"{sql} AS {column}" for column, sql in columns.items())}
FROM thefts WHERE {key} IS NOT NULL AND {condition} GROUP BY {key}
"""


PUBLISH_DASHBOARD_VIEWS = "UNION ALL".join(
    [
        _build_view_sql("vw_hourly_thefts", "occ_hour"),
        _build_view_sql(
            "vw_top_locations",
            "premises",
            percentage=percent("count(*)", "SELECT count(premises) FROM thefts"),
            recovered=RECOVERED,
        ),
        _build_view_sql(
            "vw_yearly_trends", "occ_year", "occ_year BETWEEN 2014 AND 2024"
        ),
        _build_view_sql("vw_monthly_patterns", "occ_month", avg_value=AVERAGE_COST),
        _build_view_sql(
            "vw_bike_brands",
            "bike_make",
            "bike_make NOT IN ('', 'UNKNOWN')",
            avg_value=AVERAGE_COST,
            recovered=RECOVERED,
        ),
        _build_view_sql(
            "vw_division_performance",
            "division",
            recovered=RECOVERED,
            recovery_rate=RECOVERY_RATE,
        ),
    ]
)

DASHBOARD_SLICE = f"""
SELECT event_unique_id, occ_date, occ_year, division, premises, bike_type,
    bike_cost::DOUBLE AS bike_cost, status, latitude, longitude, season, time_of_day
FROM {_LABELLED_THEFTS}
WHERE occ_year BETWEEN 2022 AND 2024 AND division IN ('DV01', 'DV03', 'DV08')
    AND bike_type IN ('MOUNTAIN', 'ROAD', 'HYBRID', 'ELECTRIC') AND status = 'STOLEN'
    AND season IN ('Summer', 'Fall') AND time_of_day IN ('Evening', 'Night')
"""

_FILTER_CONDITION = " AND ".join(
    f"(coalesce(len({values}), 0) = 0 OR list_contains({values}, {column}))"
    for column, values in [
        ("occ_year", "occ_years"),
        ("division", "divisions"),
        ("bike_type", "bike_types"),
        ("status", "statuses"),
        ("season", "seasons"),
        ("time_of_day", "times_of_day"),
    ]
)

DASHBOARD_REQUEST_TOTALS = f"""
SELECT request_id, count(season) AS theft_count, {RECOVERED} AS recovered,
    {AVERAGE_COST} AS avg_bike_value
FROM dashboard_requests LEFT JOIN {_LABELLED_THEFTS} ON {_FILTER_CONDITION} GROUP BY 1
"""

DASHBOARD_CUBE = f"""
SELECT grouping(occ_year, division, bike_type, status, season, time_of_day)::INT AS open_mask,
    occ_year, division, bike_type, status, season, time_of_day, count(*) AS theft_count,
    {RECOVERED} AS recovered, count(bike_cost) AS costed, sum(bike_cost)::DOUBLE AS total_cost
FROM {_LABELLED_THEFTS} GROUP BY CUBE (occ_year, division, bike_type, status, season, time_of_day)
HAVING count(*) > 0
"""

MONTHLY_SERIES = """
WITH months AS (
    SELECT year(first_day)::INT AS occ_year, month(first_day)::INT AS month_no,
        count(occ_month) AS theft_count
    FROM generate_series(DATE '2014-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) calendar(first_day)
    LEFT JOIN thefts ON thefts.occ_year = year(first_day)
        AND upper(trim(occ_month, ' ')) = upper(monthname(first_day))
    GROUP BY first_day
)
SELECT *, (sum(theft_count) OVER (PARTITION BY occ_year ORDER BY month_no))::BIGINT AS year_to_date,
    theft_count - lag(theft_count, 12) OVER (ORDER BY occ_year, month_no) AS change_from_last_year
FROM months
"""

DASHBOARD_BAR_COUNTS = "UNION ALL".join(f"""
SELECT '{column}' AS dimension, {column} AS label, count(*) AS theft_count,
    {percent("count(*)", "SELECT count(*) FROM thefts")} AS percentage,
    rank() OVER (ORDER BY count(*) DESC)::INT AS bar_rank
FROM thefts GROUP BY {column}
""" for column in ("division", "premises", "bike_type"))

BRAND_SHARES = f"""
SELECT bike_make_clean, count(*) AS theft_count, count(DISTINCT bike_make) AS spellings,
    {percent("count(*)", "SELECT count(*) FROM thefts")} AS percentage, {RECOVERED} AS recovered,
    {RECOVERY_RATE} AS recovery_rate
FROM {_LABELLED_THEFTS} GROUP BY 1
"""

SEASON_COMPARISON = f"""
WITH cells AS (
    SELECT season, time_of_day, count(*) AS n FROM {_LABELLED_THEFTS} GROUP BY 1, 2
    UNION ALL SELECT season, 'All', count(*) FROM {_LABELLED_THEFTS} GROUP BY 1
)
SELECT cells.season, cells.time_of_day, cells.n AS theft_count,
    {percent("cells.n", "SELECT count(*) FROM thefts")} AS percentage,
    {rounded_ratio("cells.n", "winter.n")} AS ratio_to_winter
FROM cells
LEFT JOIN cells winter ON winter.season = 'Winter' AND winter.time_of_day = cells.time_of_day
"""

PRICE_BANDS = f"""
SELECT bike_type, CASE
        WHEN bike_cost > 2000 THEN 'over 2000' WHEN bike_cost > 1000 THEN 'up to 2000'
        WHEN bike_cost > 500 THEN 'up to 1000' WHEN bike_cost > 250 THEN 'up to 500'
        WHEN bike_cost > 0 THEN 'up to 250' ELSE 'unknown' END AS price_band,
    count(*) AS theft_count,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY bike_type)")} AS percentage_of_type,
    {RECOVERED} AS recovered, {RECOVERY_RATE} AS recovery_rate
FROM thefts GROUP BY 1, 2
"""

_DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
_DAY_COUNTS = ", ".join(
    f"count(*) FILTER (lower(trim(occ_dow, ' ')) = '{day}') AS {day}" for day in _DAYS
)

WEEKDAY_HOUR_HEATMAP = f"""
WITH hours AS (
    SELECT hour::INT AS occ_hour, {_DAY_COUNTS}
    FROM range(24) clock(hour) LEFT JOIN thefts ON thefts.occ_hour = hour GROUP BY hour
)
SELECT *, {_DAYS}[
    list_position([{", ".join(_DAYS)}], greatest(1, {", ".join(_DAYS)}))
] AS peak_day
FROM hours
"""
