"""DuckDB reference queries that independently verify the streaming jobs' final results."""

from spokewatch.functions.sql_checks import (
    FREELY_TYPED_MESSAGES,
    PAYLOAD_OBJECT,
    RECOVERED,
    RECOVERY_RATE,
    STOLEN,
    TYPED_MESSAGES,
    VALID_RECORD,
    column_name,
)
from spokewatch.schema import EXPORT_COLUMNS

_MESSAGES_WITH_ID = f"(FROM {TYPED_MESSAGES} WHERE {VALID_RECORD} AND _id IS NOT NULL)"

CONSUME_CLEAN_STORE = f"""
WITH unknown AS (
    SELECT partition_id, msg_offset, {column_name("key")} AS name,
        last(value ->> '$' ORDER BY id) AS text
    FROM topic_messages, json_each({PAYLOAD_OBJECT}) WHERE name NOT IN {EXPORT_COLUMNS} GROUP BY ALL
), extras AS (
    SELECT partition_id, msg_offset, string_agg(name || '=' || text, ';' ORDER BY name) AS listed
    FROM unknown GROUP BY ALL
)
SELECT DISTINCT * EXCLUDE (partition_id, msg_offset, sent_at, readable, listed),
    coalesce(listed, '') AS extra_fields
FROM {FREELY_TYPED_MESSAGES} LEFT JOIN extras USING (partition_id, msg_offset) WHERE {VALID_RECORD}
"""

STREAM_REPLAY_FILTER = """
SELECT payload, count(*) AS copies, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM topic_messages WHERE payload IS NOT NULL GROUP BY 1
"""

STREAM_INGEST_STATS = f"""
WITH classed AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, CASE
        WHEN NOT readable THEN 1 WHEN occ_date IS NULL THEN 2 WHEN NOT {VALID_RECORD} THEN 3 ELSE 4
    END AS class
    FROM {TYPED_MESSAGES}
)
SELECT hour_start, count(*) AS messages, count(*) FILTER (class = 1) AS unreadable,
    count(*) FILTER (class = 2) AS no_date, count(*) FILTER (class = 3) AS no_position,
    count(*) FILTER (class = 4) AS kept
FROM classed GROUP BY 1
"""

STREAM_PRODUCER_BURSTS = """
WITH gaps AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY partition_id ORDER BY sent_at) AS gap
    FROM topic_messages
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 SECONDS)
        OVER (PARTITION BY partition_id ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT partition_id, min(sent_at) AS burst_start, max(sent_at) AS burst_end, count(*) AS messages,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM numbered GROUP BY partition_id, burst
"""

STREAM_HIGH_VALUE_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(back) AS window_start, division,
    count(DISTINCT _id) AS bikes, max(bike_cost) AS max_cost
FROM {_MESSAGES_WITH_ID}, range(0, 60, 15) steps(back) WHERE bike_cost > 1000 GROUP BY 1, 2
"""

STREAM_LATEST_RECORDS = f"""
SELECT _id, event_unique_id, occ_date, division, bike_make, bike_cost, status, lat_wgs84,
    long_wgs84, sent_at, count(*) OVER (PARTITION BY _id) AS deliveries
FROM {_MESSAGES_WITH_ID}
QUALIFY deliveries = row_number() OVER (PARTITION BY _id ORDER BY sent_at, partition_id, msg_offset)
"""

STREAM_DIVISION_RECOVERY = f"""
SELECT division, count(*) AS total_thefts, {RECOVERED} AS recovered, {STOLEN} AS still_stolen,
    {RECOVERY_RATE} AS recovery_rate_percent
FROM ({STREAM_LATEST_RECORDS}) WHERE division IS NOT NULL GROUP BY 1
"""

STREAM_STATUS_CHANGES = f"""
SELECT partition_id, msg_offset, _id, lag(status) OVER sending AS old_status, status AS new_status,
    sent_at, lag(sent_at) OVER sending AS previous_sent_at
FROM {_MESSAGES_WITH_ID} WHERE status <> ''
WINDOW sending AS (PARTITION BY _id ORDER BY sent_at, partition_id, msg_offset)
QUALIFY old_status <> new_status
"""

STREAM_RECOVERY_ALERTS = f"""
WITH notices AS (
    SELECT _id, min(sent_at) AS notified_at FROM {_MESSAGES_WITH_ID} WHERE status = 'RECOVERED' GROUP BY 1
), open_cases AS (
    SELECT _id, min(occ_date)::DATE AS stolen_on, max(bike_cost)::DOUBLE AS stored_value
    FROM thefts GROUP BY 1 HAVING {STOLEN} > 0 AND {RECOVERED} = 0
)
FROM notices JOIN open_cases USING (_id)
"""
