"""DuckDB reference queries that independently validate the data quality check results."""

from spokewatch.functions.sql_checks import (
    PAYLOAD_OBJECT,
    TYPED_EXPORT_ROWS,
    VALID_RECORD,
    cleaned,
    column_name,
    percent,
    strip_whitespace,
)
from spokewatch.quality.drift import GROUPED_COLUMNS
from spokewatch.schema import EXPORT_COLUMNS, RECORD_TYPES

MESSAGE_KEY_CENSUS = f"""
WITH entries AS (
    SELECT sent_at, key, value ->> '$' AS text FROM topic_messages, json_each({PAYLOAD_OBJECT})
    QUALIFY id = max(id) OVER (PARTITION BY partition_id, msg_offset, key)
)
SELECT key AS json_key, {column_name("key")} AS column_name,
    {column_name("key")} IN {EXPORT_COLUMNS} AS is_known, count(*) AS messages,
    count(*) - count(nullif(text, '')) AS blank_values, min(sent_at) AS first_sent,
    max(sent_at) AS last_sent
FROM entries GROUP BY key
"""

_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS missing,
    count(*) FILTER ({name}::VARCHAR = '') AS empty_text, count(*) AS total_rows FROM records"""
    for name in RECORD_TYPES
)

MISSING_VALUE_PROFILE = f"""
WITH records AS MATERIALIZED (SELECT DISTINCT * FROM {TYPED_EXPORT_ROWS} WHERE {VALID_RECORD})
{_PROFILES}
"""

CLEANING_STAGE_COUNTS = f"""
WITH records AS MATERIALIZED {TYPED_EXPORT_ROWS}, stages(step, stage, n_rows, n_cols) AS (
    SELECT 1, 'raw', count(*), 30 FROM records
    UNION ALL SELECT 2, 'dated', count(occ_date), 30 FROM records
    UNION ALL SELECT 3, 'located', count(*), 30 FROM records WHERE {VALID_RECORD}
    UNION ALL SELECT 4, 'cleaned', count(*), 29 FROM (SELECT DISTINCT * FROM records WHERE {VALID_RECORD})
)
SELECT stage, n_rows, n_cols, lag(n_rows, 1, n_rows) OVER (ORDER BY step) - n_rows AS dropped
FROM stages
"""

_FIELDS = ", ".join(
    f"{{name: '{name}', text: {strip_whitespace(name)}, fails: {cleaned(name)} IS NULL}}"
    for name in ("occ_date", "lat_wgs84", "long_wgs84")
)

REJECTED_RECORDS = f"""
SELECT _id, event_unique_id, occ_date, lat_wgs84, long_wgs84, failed[1].name AS failed_column,
    if(failed[1].text <> '', 'unreadable', 'missing') AS reason, len(failed)::INT AS failed_fields
FROM (SELECT *, [field FOR field IN [{_FIELDS}] IF field.fails] AS failed FROM export_rows)
WHERE len(failed) > 0
"""

_CELLS = " UNION ALL ".join(
    f"SELECT '{name}', {strip_whitespace(name)}, {cleaned(name)} IS NULL FROM export_rows"
    for name, data_type in RECORD_TYPES.items()
    if data_type != "string"
)

UNREADABLE_VALUES = f"""
WITH cells(column_name, raw_value, fails) AS ({_CELLS}), present AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) AS total FROM cells WHERE raw_value <> ''
)
SELECT column_name, raw_value, count(*) AS occurrences, {percent("count(*)", "total")} AS percentage
FROM present WHERE fails GROUP BY column_name, raw_value, total
"""


def _mismatch_query(
    column: str, condition: str, expected: str = "NULL", stored: str = ""
) -> str:
    return f"""
SELECT _id, '{column}' AS column_name, {stored or column}::VARCHAR AS stored_value,
    {expected}::VARCHAR AS expected_value
FROM thefts WHERE {condition}
"""


def _date_part_mismatch_query(prefix: str, part: str, date_format: str) -> str:
    stored = f"{prefix}_{part}::VARCHAR"
    expected = f"upper(strftime({prefix}_date, '{date_format}'))"
    is_mismatch = f"{stored} <> '' AND upper(trim({stored}, ' ')) <> {expected}"
    return _mismatch_query(f"{prefix}_{part}", is_mismatch, expected)


_DATE_PARTS = {"year": "%Y", "month": "%B", "dow": "%A", "day": "%-d", "doy": "%-j"}

DATE_FIELD_MISMATCHES = "UNION ALL".join(
    [
        *(_date_part_mismatch_query("occ", *part) for part in _DATE_PARTS.items()),
        *(_date_part_mismatch_query("report", *part) for part in _DATE_PARTS.items()),
        _mismatch_query("occ_hour", "occ_hour < 0 OR occ_hour > 23"),
        _mismatch_query("report_hour", "report_hour < 0 OR report_hour > 23"),
        _mismatch_query(
            "report_date",
            "report_date::DATE < occ_date::DATE",
            stored="report_date::DATE",
        ),
    ]
)

_GEOMETRY_CTES = f"""shapes AS MATERIALIZED (
    SELECT _id AS raw_id, {", ".join(f"{cleaned(name)} AS {name}" for name in RECORD_TYPES)},
        CASE WHEN json_valid(geometry) THEN CASE json_extract_string(geometry, '$.type')
            WHEN 'Point' THEN json_extract(geometry, '$.coordinates')
            WHEN 'MultiPoint' THEN json_extract(geometry, '$.coordinates[0]') END END AS place
    FROM export_rows
), located AS (
    SELECT *, long_wgs84 AS x, lat_wgs84 AS y,
        json_type(place, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(place, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS has_point,
        if(has_point, TRY_CAST(place ->> '$[0]' AS DOUBLE), NULL) AS gx,
        if(has_point, TRY_CAST(place ->> '$[1]' AS DOUBLE), NULL) AS gy
    FROM shapes
)"""

GEOMETRY_MISMATCHES = f"""
WITH {_GEOMETRY_CTES}
SELECT raw_id AS _id, long_wgs84, lat_wgs84, gx AS geo_long, gy AS geo_lat, CASE
    WHEN x IS NULL OR y IS NULL THEN 'restorable'
    WHEN abs(x - gx) <= 1e-5 AND abs(y - gy) <= 1e-5 THEN NULL
    WHEN abs(x - gy) <= 1e-5 AND abs(y - gx) <= 1e-5 THEN 'swapped'
    ELSE 'different' END AS verdict
FROM located WHERE has_point AND verdict IS NOT NULL
"""

REPAIR_REJECTED_RECORDS = f"""
WITH {_GEOMETRY_CTES}, rejected AS (
    SELECT *, try_strptime(occ_year || ' ' || occ_doy, '%Y %j') AS day,
        occ_date IS NULL AS date_repaired, x IS NULL OR y IS NULL AS position_repaired
    FROM located WHERE NOT {VALID_RECORD}
), repaired AS (
    SELECT * REPLACE (
        coalesce(occ_date, day) AS occ_date, coalesce(x, gx) AS long_wgs84,
        coalesce(y, gy) AS lat_wgs84
    )
    FROM rejected
    WHERE (NOT date_repaired OR upper(monthname(day)) = occ_month AND day(day) = occ_day)
        AND (NOT position_repaired OR greatest(abs(x - gx), abs(y - gy), 0) <= 1e-5)
)
SELECT DISTINCT {", ".join(RECORD_TYPES)}, date_repaired, position_repaired
FROM repaired WHERE {VALID_RECORD}
"""

_RECONCILIATION_AGGREGATES = """_id, count(*) AS n,
    list_sort(list(DISTINCT [occ_date::DATE::VARCHAR, division, status])) AS story"""

RECONCILE_EXPORT_WITH_TABLE = f"""
WITH exported AS (SELECT {_RECONCILIATION_AGGREGATES} FROM {TYPED_EXPORT_ROWS} WHERE {VALID_RECORD} GROUP BY 1),
held AS (SELECT {_RECONCILIATION_AGGREGATES} FROM thefts GROUP BY 1)
SELECT _id, coalesce(exported.n, 0) AS export_count, coalesce(held.n, 0) AS table_count, CASE
    WHEN held.n IS NULL THEN 'only_export' WHEN exported.n IS NULL THEN 'only_table'
    WHEN exported.story = held.story THEN 'same' ELSE 'changed' END AS state
FROM exported FULL JOIN held USING (_id) WHERE _id IS NOT NULL
"""

CONSUMER_GROUP_LAG = """
WITH positions AS (
    SELECT group_name, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM group_commits GROUP BY ALL
), marked AS (
    SELECT group_name, partition_id, next_offset, max(sent_at) OVER () AS latest,
        IF(msg_offset < next_offset, NULL, sent_at) AS unread_at
    FROM (FROM topic_messages, (SELECT DISTINCT group_name FROM group_commits))
    LEFT JOIN positions USING (group_name, partition_id)
)
SELECT group_name, partition_id, next_offset, count(unread_at) AS unread,
    min(unread_at) AS oldest_sent_at,
    (epoch_us(max(latest)) - epoch_us(min(unread_at))) // 1000000 AS oldest_age_seconds
FROM marked GROUP BY GROUPING SETS ((group_name, partition_id, next_offset), (group_name))
"""

STAGED_RUN_DRIFT = "UNION ALL".join(f"""(
WITH in_runs AS (
    SELECT run_id, {column}::VARCHAR AS value, count(*) AS staged, 0 AS stored
    FROM (SELECT *, premises_type AS premises FROM staged_thefts) GROUP BY ALL
), in_table AS (
    SELECT run_id, {column}::VARCHAR, 0, count(*)
    FROM thefts, (SELECT DISTINCT run_id FROM staged_thefts) GROUP BY ALL
), counts AS (
    SELECT run_id, value, sum(staged) AS staged, sum(stored) AS stored,
        sum(staged) / sum(sum(staged)) OVER by_run
            - sum(stored) / nullif(sum(sum(stored)) OVER by_run, 0) AS gap
    FROM (FROM in_runs UNION ALL FROM in_table) GROUP BY 1, 2 WINDOW by_run AS (PARTITION BY run_id)
)
SELECT run_id, '{column}' AS column_name, sum(staged)::BIGINT AS run_rows,
    sum(IF(coalesce(value, '') = '', staged, 0))::BIGINT AS missing,
    sum(IF(stored = 0, staged, 0))::BIGINT AS unseen, sum(abs(gap)) / 2 AS distance
FROM counts GROUP BY 1
)""" for column in GROUPED_COLUMNS)
