"""Shared DuckDB SQL expressions for the ``sql_checks`` modules alongside the queries.

Those modules provide a reference implementation of each query in simple, unoptimized SQL, which the
tests compare against Spark. They deliberately reuse none of the Spark expressions.
"""

from __future__ import annotations

from spokewatch.schema import RECORD_TYPES

RECOVERED = "count(*) FILTER (status = 'RECOVERED')"
STOLEN = "count(*) FILTER (status = 'STOLEN')"

VALID_POINT = """(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0))"""

VALID_RECORD = (
    "(occ_date IS NOT NULL AND lat_wgs84 IS NOT NULL AND long_wgs84 IS NOT NULL)"
)

SEASON = """CASE
    WHEN upper(trim(occ_month, ' ')) IN ('DECEMBER', 'JANUARY', 'FEBRUARY') THEN 'Winter'
    WHEN upper(trim(occ_month, ' ')) IN ('MARCH', 'APRIL', 'MAY') THEN 'Spring'
    WHEN upper(trim(occ_month, ' ')) IN ('JUNE', 'JULY', 'AUGUST') THEN 'Summer'
    WHEN upper(trim(occ_month, ' ')) IN ('SEPTEMBER', 'OCTOBER', 'NOVEMBER') THEN 'Fall'
    ELSE 'Unknown' END"""

TIME_OF_DAY = """CASE
    WHEN occ_hour < 6 OR occ_hour > 20 OR occ_hour IS NULL THEN 'Night'
    WHEN occ_hour < 12 THEN 'Morning'
    WHEN occ_hour < 17 THEN 'Afternoon'
    ELSE 'Evening' END"""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide using integer cents and round to two decimals, half away from zero."""
    cents = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({cents}) * ((2 * abs({cents}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(f"100 * ({part})", total)


RECOVERY_RATE = percent(RECOVERED, "count(*)")
AVERAGE_COST = rounded_ratio("sum(bike_cost)", "count(bike_cost)")


def strip_whitespace(value: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({value}, '^{whitespace}|{whitespace}$', '', 'g')"


def column_name(key: str) -> str:
    """Normalize a header name or message key to a column name."""
    return f"replace(lower({strip_whitespace(key)}), ' ', '_')"


def cleaned(column: str, free_form_dates: bool = False) -> str:
    """Clean a raw string column and cast it to its schema type."""
    text = strip_whitespace(column)
    data_type = RECORD_TYPES[column]
    if data_type == "string":
        return f"upper(replace({text}, 'ß', 'SS'))"
    if data_type == "timestamp_ntz":
        return (
            _parse_free_form_date(text)
            if free_form_dates
            else _parse_date(f"upper({text})")
        )
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_number = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    if data_type == "double":
        return f"CASE WHEN {is_number} AND isfinite({number}) THEN {number} END"
    is_integer = f"{is_number} AND {number} = floor({number})"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({number} AS {data_type}) END"


def _parse_date(text: str) -> str:
    formats_by_pattern = {
        r"\d{4}-\d\d-\d\d": ["%Y-%m-%d"],
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d": [
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
        ],
        r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d": ["%Y/%m/%d %H:%M:%S"],
        r"\d\d?/\d\d?/\d{4}": ["%m/%d/%Y", "%d/%m/%Y"],
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M": ["%m/%d/%Y %I:%M:%S %p"],
    }
    branches = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, {formats})"
        for pattern, formats in formats_by_pattern.items()
    )
    return f"CASE {branches} END"


def _parse_free_form_date(text: str) -> str:
    """Parse a complete free-form date by normalizing its date and time parts for ``strptime``."""
    weekday = (
        "((mon|tue|wed|thu|fri|sat|sun|(mon|tues|wednes|thurs|fri|satur|sun)day),? )?"
    )
    time_pattern = r"\d\d?:\d\d(:\d\d(\.\d{1,6})?(z| utc|[+-]\d\d(:[0-5]\d)?)?)?"
    time_pattern += r"|(0?[1-9]|1[0-2])(:\d\d){0,2} ?([ap]m|[ap]\.m\.)"
    full_pattern = f"^{weekday}(.+?)(( at |, | |t)({time_pattern}))?$"
    day = r"(\d\d?)(?:st|nd|rd|th)?"
    month = r"([a-z]+)\.?"
    year = r"(\d{4}|\d\d)"
    replacements = {
        rf"{day} (?:of )?{month},? {year}": r"\3 \2 \1",
        rf"{month} {day},? {year}": r"\3 \1 \2",
        rf"(\d\d?)-([a-z]+)-{year}": r"\3 \2 \1",
        r"(\d{4})(\d\d)(\d\d)": r"\1 \2 \3",
    }
    for sep in ("/", "-", r"\."):
        replacements[rf"(\d{{4}}){sep}(\d\d?){sep}(\d\d?)"] = r"\1 \2 \3"
        replacements[rf"(0?\d|1[0-2]){sep}(\d\d?){sep}{year}"] = r"\3 \1 \2"
        replacements[rf"(\d\d){sep}(\d\d?){sep}{year}"] = r"\3 \2 \1"
    date = f"regexp_extract(s, '{full_pattern}', 4)"
    for pattern, replacement in replacements.items():
        date = f"regexp_replace({date}, '^{pattern}$', '={replacement}')"
    for pattern, expanded_year in {
        r"^=(7[5-9]|[89]\d) ": r"=19\1 ",
        r"^=(\d\d) ": r"=20\1 ",
    }.items():
        date = f"regexp_replace({date}, '{pattern}', '{expanded_year}')"
    date_formats = ["=%Y %m %d", "=%Y %b %d", "=%Y %B %d"]
    date = f"try_strptime(replace({date}, 'sept ', 'sep '), {date_formats})"

    time = rf"regexp_replace(regexp_extract(s, '{full_pattern}', 7), 'z$| utc$|[+-].*| ', '', 'g')"
    time = f"coalesce(nullif(replace({time}, '.m.', 'm'), ''), '0:00')"
    time_formats = ["%H:%M", "%H:%M:%S", "%H:%M:%S.%f", "%I%p", "%I:%M%p", "%I:%M:%S%p"]
    normalized = rf"lower(regexp_replace({text}, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g'))"
    return f"[{date}::DATE + try_strptime({time}, {time_formats})::TIME FOR s IN [{normalized}]][1]"


def _typed_columns(free_form_dates: bool = False) -> str:
    return ", ".join(
        f"{cleaned(name, free_form_dates)} AS {name}" for name in RECORD_TYPES
    )


_EXTRACTED_JSON_FIELDS = ", ".join(
    f"last(value ->> '$' ORDER BY id) FILTER (name = '{name}') AS {name}"
    for name in RECORD_TYPES
)

TYPED_EXPORT_ROWS = f"(SELECT {_typed_columns()} FROM export_rows)"

PAYLOAD_OBJECT = """CASE WHEN json_valid(payload) THEN
    CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END"""

_RAW_MESSAGE_FIELDS = f"""(
    FROM (SELECT *, {PAYLOAD_OBJECT} IS NOT NULL AS readable FROM topic_messages)
    LEFT JOIN (
        SELECT partition_id, msg_offset, {_EXTRACTED_JSON_FIELDS}
        FROM (
            SELECT partition_id, msg_offset, id, value, {column_name("key")} AS name
            FROM topic_messages, json_each({PAYLOAD_OBJECT})
        )
        GROUP BY ALL
    ) USING (partition_id, msg_offset)
)"""
TYPED_MESSAGES, FREELY_TYPED_MESSAGES = (
    f"(SELECT partition_id, msg_offset, sent_at, readable, {columns} FROM {_RAW_MESSAGE_FIELDS})"
    for columns in (_typed_columns(), _typed_columns(free_form_dates=True))
)


def build_reachability_cte(nodes: str, edges: str) -> str:
    """Build a recursive CTE ``reach(node, other)`` of the nodes reachable via ``edges(a, b)``."""
    return f"""reach(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION SELECT reach.node, b FROM reach JOIN {edges} ON a = other
    )"""
