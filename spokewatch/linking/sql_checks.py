"""DuckDB reference queries that independently validate the linking jobs."""

from spokewatch.functions.sql_checks import VALID_POINT, build_reachability_cte

_MAKES = """(
    SELECT upper(trim(bike_make, ' ')) AS node, count(*) AS n FROM thefts GROUP BY 1
    HAVING node <> ''
)"""

RESOLVE_MAKE_ALIASES = f"""
WITH RECURSIVE rules AS MATERIALIZED (
    SELECT upper(trim(spelling, ' ')) AS source, arg_max(upper(trim(maps_to, ' ')), rule_id) AS goal
    FROM make_aliases WHERE trim(spelling, ' ') <> '' AND trim(maps_to, ' ') <> ''
    GROUP BY 1 HAVING source <> goal
), walk(node, name, hops) AS (
    SELECT node, node, 0 FROM {_MAKES}
    UNION ALL
    SELECT node, goal, hops + 1 FROM walk JOIN rules ON source = name
    WHERE hops < (SELECT count(*) FROM rules)
), ends AS (
    FROM walk ANTI JOIN rules ON source = name
)
SELECT node AS make, coalesce(name, node) AS resolved_make, hops, name IS NULL AS is_circular,
    n AS theft_count
FROM {_MAKES} LEFT JOIN ends USING (node)
"""

MAKE_SPELLING_GROUPS = f"""
WITH RECURSIVE makes AS MATERIALIZED {_MAKES}, close_in_bytes AS MATERIALIZED (
    SELECT l.node AS a, r.node AS b FROM makes l, makes r
    WHERE least(length(a), length(b)) >= 5 AND levenshtein(a, b) <= 4
), links AS MATERIALIZED (
    SELECT DISTINCT a, b FROM (SELECT *, unnest(range(length(a) + 1)) AS i FROM close_in_bytes)
    WHERE left(a, i) = left(b, i)
        AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
), {build_reachability_cte("makes", "links")}
SELECT own.node AS make, own.n AS theft_count,
    first(member.node ORDER BY member.n DESC, member.node) AS proposed_make,
    count(*) AS group_spellings, sum(member.n)::BIGINT AS group_thefts
FROM reach JOIN makes own USING (node) JOIN makes member ON member.node = other GROUP BY 1, 2
"""

REREPORTED_CASES = f"""
WITH RECURSIVE reports AS (
    SELECT DISTINCT event_unique_id AS node, latitude, longitude, bike_make, bike_model,
        bike_colour, occ_date::DATE AS day
    FROM thefts
    WHERE {VALID_POINT} AND '' NOT IN (node, bike_make, bike_model, bike_colour)
), links AS MATERIALIZED (
    SELECT l.node AS a, r.node AS b
    FROM reports l JOIN reports r USING (latitude, longitude, bike_make, bike_model, bike_colour)
    WHERE abs(l.day - r.day) <= 1
), {build_reachability_cte("reports", "links")}
SELECT node AS event_unique_id, min(other) AS case_id, count(*) AS case_events
FROM reach GROUP BY 1 HAVING count(*) > 1
"""

MATCH_FOUND_BIKES = """
WITH described AS (
    SELECT _id, upper(trim(bike_make, ' ')) AS make, upper(trim(bike_model, ' ')) AS model,
        upper(trim(bike_colour, ' ')) AS colour, occ_date::DATE AS day, status,
        coalesce(primary_offence IN ('FOUND ABANDONED', 'SEIZED IN SEARCH'), false) AS is_find
    FROM thefts WHERE _id IS NOT NULL AND make <> '' AND model <> '' AND colour <> ''
), finds AS (
    SELECT _id AS found_id, make, model, colour, min(day) AS found_on
    FROM described WHERE is_find GROUP BY ALL
), losses AS (
    SELECT _id AS stolen_id, make, model, colour, min(day) AS stolen_on
    FROM described ANTI JOIN (FROM thefts WHERE status = 'RECOVERED') USING (_id)
    WHERE NOT is_find AND status = 'STOLEN' GROUP BY ALL
)
SELECT found_id, make AS bike_make, model AS bike_model, colour AS bike_colour, found_on,
    (row_number() OVER (find ORDER BY stolen_on DESC, stolen_id))::INT AS match_rank,
    stolen_id, stolen_on, count(*) OVER find AS candidates
FROM finds JOIN losses USING (make, model, colour)
WHERE stolen_id <> found_id AND stolen_on <= found_on
WINDOW find AS (PARTITION BY found_id, make, model, colour) QUALIFY match_rank <= 5
"""
