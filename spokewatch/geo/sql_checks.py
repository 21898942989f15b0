"""DuckDB reference queries that independently validate the geospatial analyses."""

from spokewatch.functions.sql_checks import (
    RECOVERED,
    VALID_POINT,
    build_reachability_cte,
)

_POINTS = f"(FROM thefts WHERE {VALID_POINT})"

_LOCATION_DAY_COUNTS = f"""(
    SELECT latitude, longitude, occ_date::DATE AS day, count(*) AS n FROM {_POINTS} GROUP BY ALL
)"""

THEFT_MAP_GRID = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, count(*) AS theft_count,
    {RECOVERED} AS recovered, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM {_POINTS}, (VALUES (10), (100), (1000)) levels(cells_per_degree) GROUP BY 1, 2, 3
"""

EMERGING_HOTSPOTS = f"""
WITH cells AS (
    SELECT floor(latitude * 200)::INT AS y, floor(longitude * 200)::INT AS x,
        count(*) FILTER (year(occ_date) < 2022) AS earlier,
        count(*) FILTER (year(occ_date) >= 2022) AS recent
    FROM {_POINTS} WHERE year(occ_date) BETWEEN 2019 AND 2024 GROUP BY 1, 2
), city AS (
    SELECT nullif(nullif(sum(recent) / sum(earlier + recent), 0), 1) AS p FROM cells
), around AS (
    SELECT c.y, c.x, sum(o.earlier)::BIGINT AS earlier, sum(o.recent)::BIGINT AS recent
    FROM cells c JOIN cells o ON abs(c.y - o.y) <= 1 AND abs(c.x - o.x) <= 1 GROUP BY 1, 2
)
SELECT y AS cell_y, x AS cell_x, earlier AS earlier_count, recent AS recent_count,
    (recent - (earlier + recent) * p) / sqrt((earlier + recent) * p * (1 - p)) AS z_score
FROM around, city WHERE p IS NOT NULL ORDER BY 5 DESC, 1, 2 LIMIT 25
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE points AS (
    SELECT *, {{y: floor(latitude * 500)::INT, x: floor(longitude * 500)::INT}} AS node
    FROM {_POINTS}
), dense AS (
    SELECT node FROM points GROUP BY node QUALIFY count(*) >= avg(count(*)) OVER ()
), links AS MATERIALIZED (
    SELECT l.node AS a, r.node AS b
    FROM dense l JOIN dense r ON abs(l.node.y - r.node.y) <= 1 AND abs(l.node.x - r.node.x) <= 1
), {build_reachability_cte("dense", "links")}, regions AS (
    SELECT node, min(other) AS anchor FROM reach GROUP BY node
)
SELECT anchor.y AS anchor_y, anchor.x AS anchor_x, count(DISTINCT node) AS cells,
    count(*) AS theft_count, {RECOVERED} AS recovered, avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude
FROM points JOIN regions USING (node) GROUP BY 1, 2
"""

REPEAT_LOCATIONS = f"""
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY latitude, longitude ORDER BY day) AS gap
    FROM {_LOCATION_DAY_COUNTS}
), chains AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY latitude, longitude ORDER BY day) AS no
    FROM gaps
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY latitude, longitude, no) AS streak FROM chains
)
SELECT latitude, longitude, sum(n)::BIGINT AS theft_count, count(*) AS theft_days,
    count(*) FILTER (gap <= 30) AS quick_returns, max(streak) AS longest_streak,
    min(day) AS first_day, max(day) AS last_day
FROM streaks GROUP BY 1, 2 HAVING count(*) > 1
"""

NEAR_REPEAT_THEFTS = f"""
WITH sites AS MATERIALIZED {_LOCATION_DAY_COUNTS}, earlier AS (
    SELECT latitude AS y, longitude AS x, n AS m, day + age::INT AS day
    FROM sites, range(1, 15) ages(age)
), pairs AS (
    SELECT *, latitude = y AND longitude = x AS here, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(latitude - y) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(y)) * sin(radians(longitude - x) / 2) ** 2
    ))) AS metres
    FROM sites LEFT JOIN earlier USING (day)
)
SELECT latitude, longitude, day AS theft_day, n AS theft_count,
    sum(if(here, m, 0))::BIGINT AS prior_here,
    sum(if(NOT here AND metres <= 200, m, 0))::BIGINT AS prior_nearby
FROM pairs GROUP BY 1, 2, 3, 4
"""
