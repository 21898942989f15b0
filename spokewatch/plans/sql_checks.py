"""DuckDB reference queries that independently validate the batch job results."""

from spokewatch.functions.sql_checks import (
    RECOVERED,
    RECOVERY_RATE,
    TYPED_EXPORT_ROWS,
    TYPED_MESSAGES,
    VALID_RECORD,
)
from spokewatch.reports import sql_checks as reports

_PLAIN_COST = "REPLACE (bike_cost::DOUBLE AS bike_cost)"

_STAGED = """(
    SELECT * RENAME (premises_type AS premises, long_wgs84 AS longitude, lat_wgs84 AS latitude)
    FROM staged_thefts
)"""

CONSUME_FROM_GROUP_POSITION = f"""
WITH positions AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS resumed_from
    FROM group_commits WHERE group_name = 'cleaner-main' GROUP BY 1
), marked AS (
    SELECT *, resumed_from IS NULL OR msg_offset >= resumed_from AS unread
    FROM {TYPED_MESSAGES} LEFT JOIN positions USING (partition_id)
)
SELECT partition_id, resumed_from, count(*) FILTER (unread) AS consumed,
    count(*) FILTER (unread AND {VALID_RECORD}) AS kept,
    greatest(max(msg_offset) + 1, resumed_from) AS next_offset
FROM marked GROUP BY 1, 2
"""

CLEAN_EXPORT_ROWS = f"SELECT DISTINCT * FROM {TYPED_EXPORT_ROWS} WHERE {VALID_RECORD}"

ARCHIVE_CLEANED_CSV = f"SELECT * EXCLUDE (line_no) {_PLAIN_COST} FROM staged_thefts"

LOAD_REPORT_TABLE = f"""
SELECT * {_PLAIN_COST}
FROM (SELECT * EXCLUDE (run_id, line_no) FROM {_STAGED} EXCEPT SELECT * FROM thefts)
"""

CREATE_REPORTING_DATABASE = f"""
WITH created AS (FROM thefts), loaded AS MATERIALIZED (FROM thefts UNION ALL {LOAD_REPORT_TABLE})
""" + "UNION ALL".join(
    f"""
SELECT '{stage}' AS stage, '{name}' AS object_name, {column_count} AS column_count,
    count({f"DISTINCT {key}" if key else "*"}) AS row_count, count({key or "*"}) AS thefts_covered
FROM {stage}
"""
    for stage in ("created", "loaded")
    for name, column_count, key in [
        ("thefts", 29, None),
        ("vw_master_table", 21, None),
        ("vw_hourly_thefts", 2, "occ_hour"),
        ("vw_top_locations", 4, "premises"),
        ("vw_yearly_trends", 2, "IF(occ_year BETWEEN 2014 AND 2024, occ_year, NULL)"),
        ("vw_monthly_patterns", 3, "occ_month"),
        ("vw_bike_brands", 4, "nullif(nullif(bike_make, ''), 'UNKNOWN')"),
        ("vw_division_performance", 4, "division"),
    ]
)

UPSERT_REPORT_TABLE = f"""
WITH winners AS (
    SELECT * EXCLUDE (run_id, line_no), run_id AS source_run FROM {_STAGED} WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY run_id DESC, line_no DESC) = 1
)
SELECT * {_PLAIN_COST}
FROM (FROM winners UNION ALL SELECT *, NULL FROM thefts ANTI JOIN winners USING (_id))
"""

RECORD_HISTORY = """
WITH runs AS (
    SELECT *, to_json([status, bike_cost::VARCHAR, division])::VARCHAR AS state
    FROM staged_thefts WHERE _id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY _id, run_id)
), versions AS (
    FROM runs QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY _id ORDER BY run_id)
)
SELECT _id, (row_number() OVER by_run)::INT AS version_no, status, bike_cost::DOUBLE AS bike_cost,
    division, run_id AS from_run, lead(run_id) OVER by_run AS to_run
FROM versions WINDOW by_run AS (PARTITION BY _id ORDER BY run_id)
"""

REFRESH_DIVISION_VIEW = f"""
WITH runs AS (SELECT DISTINCT run_id AS after_run FROM staged_thefts), merged AS (
    SELECT after_run, _id, division, status
    FROM runs JOIN staged_thefts ON run_id <= after_run WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY after_run, _id ORDER BY run_id DESC, line_no DESC) = 1
), untouched AS (
    FROM (SELECT after_run, _id, division, status FROM runs, thefts)
    ANTI JOIN merged USING (after_run, _id)
)
SELECT after_run AS run_id, division, count(*) AS total_thefts, {RECOVERED} AS recovered,
    {RECOVERY_RATE} AS recovery_rate
FROM (FROM merged UNION ALL FROM untouched) WHERE division IS NOT NULL GROUP BY 1, 2
"""

RUN_ANALYSIS_REPORTS = "UNION ALL".join(
    f"""
SELECT '{name}' AS report, count(*) AS row_count,
    coalesce(sum({count_expr}), 0)::BIGINT AS thefts_covered
FROM ({query})
"""
    for name, query, count_expr in [
        ("thefts_by_year", reports.THEFTS_BY_YEAR, "total_thefts"),
        ("thefts_by_month", reports.THEFTS_BY_MONTH, "theft_count"),
        ("thefts_by_weekday", reports.THEFTS_BY_WEEKDAY, "theft_count"),
        ("peak_hours", reports.PEAK_HOURS, "theft_count"),
        ("top_premises", reports.TOP_PREMISES, "theft_count"),
        ("location_type_risk", reports.LOCATION_TYPE_RISK, "theft_count"),
        ("division_recovery", reports.DIVISION_RECOVERY, "total_thefts"),
        ("top_makes", reports.TOP_MAKES, "times_stolen"),
        ("top_colours", reports.TOP_COLOURS, "theft_count"),
        ("bike_type_values", reports.BIKE_TYPE_VALUES, "theft_count"),
        ("high_value_thefts", reports.HIGH_VALUE_THEFTS, "1"),
        ("time_location_risk", reports.TIME_LOCATION_RISK, "theft_count"),
        ("seasonal_premises_risk", reports.SEASONAL_PREMISES_RISK, "theft_count"),
        ("year_over_year", reports.YEAR_OVER_YEAR, "thefts"),
        ("recovery_factors", reports.RECOVERY_FACTORS, "total_thefts"),
    ]
)
