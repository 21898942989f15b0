"""DuckDB reference queries for independently validating the reports."""

from spokewatch.functions.sql_checks import (
    AVERAGE_COST,
    RECOVERED,
    RECOVERY_RATE,
    SEASON,
    STOLEN,
    percent,
    rounded_ratio,
)


def _percent_of_total(column: str) -> str:
    return percent("count(*)", f"SELECT count({column}) FROM thefts")


THEFTS_BY_YEAR = f"""
SELECT occ_year, count(*) AS total_thefts, {_percent_of_total("*")} AS percentage
FROM thefts WHERE occ_year BETWEEN 2014 AND 2024 GROUP BY 1
"""

THEFTS_BY_MONTH = f"""
SELECT occ_month, count(*) AS theft_count, {AVERAGE_COST} AS avg_bike_value
FROM thefts WHERE occ_month IS NOT NULL GROUP BY 1
"""

THEFTS_BY_WEEKDAY = f"""
SELECT occ_dow AS day_of_week, count(*) AS theft_count, {_percent_of_total("occ_dow")} AS percentage
FROM thefts WHERE occ_dow IS NOT NULL GROUP BY 1
"""

PEAK_HOURS = """
WITH hours AS (SELECT occ_hour AS hour, count(occ_hour) AS n FROM thefts GROUP BY 1)
SELECT hour AS hour_of_day, n AS theft_count, CASE
    WHEN hour < 6 OR hour > 21 THEN 'Night (10pm-6am)'
    WHEN hour < 12 THEN 'Morning (6am-12pm)'
    WHEN hour < 18 THEN 'Afternoon (12pm-6pm)'
    ELSE 'Evening (6pm-10pm)' END AS time_period
FROM hours WHERE n > 0 ORDER BY n DESC, hour LIMIT 10
"""

YEAR_OVER_YEAR = f"""
WITH years AS (
    SELECT occ_year, count(*) AS n FROM thefts WHERE occ_year BETWEEN 2014 AND 2024 GROUP BY 1
)
SELECT this.occ_year, this.n AS thefts, this.n - earlier.n AS change_from_previous_year,
    {percent("this.n - earlier.n", "earlier.n")} AS percent_change
FROM years this ASOF LEFT JOIN years earlier ON this.occ_year > earlier.occ_year
"""

REPORT_DELAYS = f"""
WITH delays AS (
    SELECT premises, year(occ_date)::INT AS theft_year,
        (report_date::DATE - occ_date::DATE)::INT AS delay, if(delay >= 0, delay, NULL) AS timely
    FROM thefts WHERE premises IS NOT NULL
)
SELECT premises, theft_year, count(*) AS theft_count, count(*) - count(delay) AS undated,
    count(delay) - count(timely) AS backwards,
    list(timely ORDER BY timely NULLS LAST)[(count(timely) + 1) // 2] AS median_days,
    list(timely ORDER BY timely NULLS LAST)[(9 * count(timely) + 9) // 10] AS p90_days,
    max(timely) AS max_days,
    {percent("count(*) FILTER (delay = 0)", "count(timely)")} AS same_day_percent
FROM delays GROUP BY 1, 2
"""

TOP_PREMISES = f"""
SELECT premises AS neighborhood, count(*) AS theft_count, {_percent_of_total("premises")} AS percentage,
    {RECOVERED} AS recovered, {RECOVERY_RATE} AS recovery_rate
FROM thefts WHERE premises IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
"""

LOCATION_TYPE_RISK = f"""
SELECT location_type, count(*) AS theft_count, {_percent_of_total("location_type")} AS percentage,
    {AVERAGE_COST} AS avg_bike_value
FROM thefts WHERE location_type IS NOT NULL GROUP BY 1
"""

TIME_LOCATION_RISK = f"""
SELECT if(occ_hour < 6 OR occ_hour > 17, 'Evening/Night (6pm-6am)', 'Daytime (6am-6pm)')
        AS time_of_day,
    location_type, count(*) AS theft_count, {_percent_of_total("*")} AS percentage
FROM thefts WHERE occ_hour IS NOT NULL AND location_type IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 15
"""

SEASONAL_PREMISES_RISK = f"""
SELECT premises, occ_month, count(*) AS theft_count, replace({SEASON}, 'Unknown', 'Fall') AS season
FROM thefts WHERE premises IS NOT NULL AND occ_month IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 50
"""

RECOVERY_FACTORS = f"""
SELECT location_type, division, count(*) AS total_thefts, {RECOVERED} AS recovered,
    {RECOVERY_RATE} AS recovery_rate
FROM thefts WHERE location_type IS NOT NULL AND division IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 50 ORDER BY 5 DESC, 1, 2 LIMIT 20
"""

TOP_MAKES = f"""
SELECT bike_make, count(*) AS times_stolen, {AVERAGE_COST} AS avg_value, {RECOVERED} AS recovered,
    {RECOVERY_RATE} AS recovery_rate
FROM thefts WHERE bike_make NOT IN ('', 'UNKNOWN') GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
"""

TOP_COLOURS = f"""
SELECT bike_colour, count(*) AS theft_count, {_percent_of_total("bike_colour")} AS percentage
FROM thefts WHERE bike_colour <> '' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

BIKE_TYPE_VALUES = f"""
SELECT bike_type, count(*) AS theft_count, {AVERAGE_COST} AS avg_value,
    min(bike_cost)::DOUBLE AS min_value, max(bike_cost)::DOUBLE AS max_value
FROM thefts WHERE bike_type IS NOT NULL AND bike_cost > 0 GROUP BY 1
"""

HIGH_VALUE_THEFTS = """
SELECT bike_make, bike_model, bike_type, bike_cost::DOUBLE AS bike_cost, occ_year,
    premises AS location, status
FROM thefts WHERE bike_cost > 1000 ORDER BY 4 DESC, _id, 1, 2, 3, 5, 6, 7 LIMIT 20
"""

TOP_MODELS_PER_DIVISION = """
SELECT division, occ_year,
    row_number() OVER (
        PARTITION BY division, occ_year ORDER BY count(*) DESC, bike_make, bike_model
    )::INT AS place,
    bike_make, bike_model, count(*) AS theft_count, sum(bike_cost)::DOUBLE AS total_value
FROM thefts
WHERE division IS NOT NULL AND occ_year BETWEEN 2014 AND 2024
    AND bike_make <> '' AND bike_model <> ''
GROUP BY division, occ_year, bike_make, bike_model QUALIFY place <= 5
"""

MULTI_BIKE_EVENTS = f"""
WITH each_bike AS (
    SELECT event_unique_id, _id, max(bike_cost) AS cost, {RECOVERED} > 0 AS is_back,
        min(occ_date)::DATE AS day
    FROM thefts WHERE _id IS NOT NULL AND event_unique_id <> '' GROUP BY 1, 2
)
SELECT event_unique_id, count(*) AS bikes, count(*) FILTER (is_back) AS recovered_bikes,
    sum(cost)::DOUBLE AS total_value, min(day) AS first_day,
    CASE WHEN bool_and(is_back) THEN 'all' WHEN bool_or(is_back) THEN 'some' ELSE 'none' END
        AS outcome
FROM each_bike GROUP BY 1 HAVING count(*) > 1
"""

COST_OUTLIERS = """
WITH quartiles AS (
    SELECT bike_type, list(bike_cost ORDER BY bike_cost)[(count(*) + 3) // 4] AS q1,
        list(bike_cost ORDER BY bike_cost)[(3 * count(*) + 3) // 4] AS q3
    FROM thefts WHERE bike_cost > 0 GROUP BY 1
)
SELECT _id, bike_type, bike_make, bike_cost::DOUBLE AS bike_cost, q1::DOUBLE AS q1,
    q3::DOUBLE AS q3, (4 * q3 - 3 * q1)::DOUBLE AS upper_fence
FROM thefts JOIN quartiles USING (bike_type) WHERE bike_cost > 4 * q3 - 3 * q1
"""

DIVISION_RECOVERY = f"""
SELECT division, count(*) AS total_thefts, {RECOVERED} AS recovered, {STOLEN} AS still_stolen,
    {RECOVERY_RATE} AS recovery_rate_percent
FROM thefts WHERE division IS NOT NULL GROUP BY 1
"""

DIVISION_SCORECARD = f"""
WITH cells AS (
    SELECT division, occ_year, count(*) AS n, {RECOVERY_RATE} AS rate,
        sum(count(*)) OVER (PARTITION BY occ_year) AS in_year,
        lag(count(*)) OVER (PARTITION BY division ORDER BY occ_year) AS earlier
    FROM thefts WHERE division IS NOT NULL AND occ_year BETWEEN 2014 AND 2024 GROUP BY 1, 2
)
SELECT division, occ_year, n AS theft_count, {percent("n", "in_year")} AS share_of_year,
    {percent("n - earlier", "earlier")} AS percent_change, rate AS recovery_rate,
    (SELECT 1 + count(*) FROM cells o WHERE o.occ_year = c.occ_year AND o.rate > c.rate)::INT
        AS recovery_rank
FROM cells c
"""

ADJUSTED_DIVISION_RECOVERY = f"""
WITH rated AS (
    SELECT division, status,
        avg(if(status = 'RECOVERED', 1, 0)) OVER (PARTITION BY premises, bike_type) AS rate
    FROM thefts WHERE division IS NOT NULL
)
SELECT division, count(*) AS total_thefts, {RECOVERED} AS recovered,
    sum(rate) AS expected_recovered, {RECOVERED} / nullif(sum(rate), 0) AS recovery_ratio
FROM rated GROUP BY 1
"""

DAILY_DIVISION_TREND = """
WITH calendar AS (
    SELECT division,
        unnest(generate_series(DATE '2013-12-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT division FROM thefts WHERE division IS NOT NULL)
), daily AS (
    SELECT calendar.division, day, count(occ_date) AS n
    FROM calendar LEFT JOIN thefts ON thefts.division = calendar.division AND occ_date::DATE = day
    GROUP BY 1, 2
), trailing_days AS (
    SELECT *, avg(n) OVER (by_day ROWS 6 PRECEDING) AS avg_7,
        avg(n) OVER (by_day ROWS 27 PRECEDING) AS avg_28,
        sum(n) OVER (by_day ROWS 28 PRECEDING) - n AS s,
        sum(n * n) OVER (by_day ROWS 28 PRECEDING) - n * n AS q
    FROM daily WINDOW by_day AS (PARTITION BY division ORDER BY day)
)
SELECT division, day AS theft_day, n AS theft_count, avg_7, avg_28,
    n >= 3 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s) AS is_spike
FROM trailing_days WHERE year(day) >= 2014
"""


def _most_common_query(finding: str, column: str, figure: str) -> str:
    return f"""
SELECT '{finding}' AS finding, any_value(label) AS label, any_value(figure)::DOUBLE AS figure
FROM (
    SELECT {column}::VARCHAR AS label, {figure} AS figure FROM thefts WHERE {column} IS NOT NULL
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
)"""


def _count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


_CHANGE = percent(
    f"{_count_if('occ_year = 2024')} - {_count_if('occ_year = 2023')}",
    _count_if("occ_year = 2023"),
)
_UNBRANDED = percent(_count_if("bike_make IN ('OT', 'UK')"), "count(*)")
_SUMMER_TO_WINTER = rounded_ratio(
    _count_if(f"{SEASON} = 'Summer'"), _count_if(f"{SEASON} = 'Winter'")
)

KEY_FINDINGS = f"""
{_most_common_query("peak_month", "occ_month", "count(*)")}
UNION ALL {_most_common_query("peak_hour", "occ_hour", "count(*)")}
UNION ALL {_most_common_query("top_premises", "premises", _percent_of_total("premises"))}
UNION ALL SELECT 'change_2024', NULL, {_CHANGE} FROM thefts
UNION ALL SELECT 'unbranded_share', NULL, {_UNBRANDED} FROM thefts
UNION ALL SELECT 'summer_to_winter', NULL, {_SUMMER_TO_WINTER} FROM thefts
"""

_ATTRIBUTES = (
    "bike_type",
    "bike_make",
    "bike_colour",
    "premises",
    "division",
    "occ_dow",
)
_EXPECTED_SUPPORT = " * ".join(
    f"coalesce((SELECT n / total FROM subsets s WHERE traits = 1 AND s.{attr} = p.{attr}), 1)"
    for attr in _ATTRIBUTES
)

FREQUENT_THEFT_PATTERNS = f"""
WITH subsets AS MATERIALIZED (
    SELECT {", ".join(_ATTRIBUTES)}, (6 - bit_count(grouping({", ".join(_ATTRIBUTES)})))::INT AS traits,
        count(*) AS n, {RECOVERED} AS recovered, (SELECT count(*) FROM thefts) AS total
    FROM thefts GROUP BY CUBE ({", ".join(_ATTRIBUTES)})
    HAVING n >= 5 AND n * 500 >= (SELECT count(*) FROM thefts)
        AND {" AND ".join(f"(grouping({attr}) = 1 OR {attr} <> '')" for attr in _ATTRIBUTES)}
)
SELECT {", ".join(_ATTRIBUTES)}, traits, n AS theft_count, recovered, n / total / ({_EXPECTED_SUPPORT}) AS lift
FROM subsets p WHERE traits >= 2
"""
