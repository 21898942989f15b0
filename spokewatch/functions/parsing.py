"""Parse dates, numbers and JSON from strings. Invalid input yields null instead of an error.

Dates and numbers must already be trimmed. A regex identifies the format before casting, because
Spark's casts are too permissive (``5d``, ``nan``, a bare year) and trying formats in sequence
incurs an exception for every failed attempt.
"""

from __future__ import annotations

import uuid

from spokewatch.functions.free_dates import complete_date
from spokewatch.functions.sql import with_bindings, literal

_YEAR = "(?!0000)[0-9]{4}"
_MINUTES_SECONDS = "[0-5][0-9]:[0-5][0-9]"
_TIME_24H = f"([01][0-9]|2[0-3]):{_MINUTES_SECONDS}"
_YEAR_FIRST = f"^{_YEAR}(-[0-9][0-9]-[0-9][0-9]([ Tt]{_TIME_24H})?|/[0-9][0-9]/[0-9][0-9] {_TIME_24H})$"
_YEAR_LAST = f"^([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})"
_YEAR_LAST_WITH_TIME = (
    f"{_YEAR_LAST} ((?:0?[1-9]|1[0-2]):{_MINUTES_SECONDS}) [AaPp][Mm]$"
)

_MANTISSA = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)"
_DECIMAL = f"^{_MANTISSA}(?:[eE][+-]?[0-9]++)?$"
_PLAIN_INTEGER = "^[+-]?[0-9]++(?:[.]0*+)?$"
_DECIMAL_PARTS = "^([+-]?)([0-9]*)[.]?([0-9]*)[eE]?(.*)"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_UP_TO_NUMBER = r"""(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+"""
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
# Random marker that will not collide with input data.
_SENTINEL = f"~{uuid.uuid4().hex}~"


def timestamp(text: str) -> str:
    """Parse a date in one of the publisher's formats as a timestamp without a time zone.

    Supported formats are ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``;
    ``yyyy/MM/dd HH:mm:ss``; ``M/d/yyyy``, optionally followed by ``h:mm:ss AM``; and ``d/M/yyyy``
    as a fallback when the month-first date is invalid.
    """

    def reformat_and_cast(pattern: str, replacement: str) -> str:
        return f"try_cast(regexp_replace({text}, '{pattern}', '{replacement}') AS timestamp_ntz)"

    am_pm_offset = f"int({text} RLIKE '[Pp].$') - int(contains({text}, ' 12:'))"
    return f"""CASE
        WHEN {text} RLIKE '{_YEAR_FIRST}'
            THEN try_cast(replace(replace({text}, '/', '-'), 't', 'T') AS timestamp_ntz)
        WHEN {text} RLIKE '{_YEAR_LAST}$'
            THEN coalesce({reformat_and_cast(_YEAR_LAST, "$3-$1-$2")},
                          {reformat_and_cast(_YEAR_LAST, "$3-$2-$1")})
        WHEN {text} RLIKE '{_YEAR_LAST_WITH_TIME}'
            THEN {reformat_and_cast(_YEAR_LAST_WITH_TIME, "$3-$1-$2 $4")}
                 + INTERVAL 12 HOURS * ({am_pm_offset})
        END"""


def parse_double(text: str) -> str:
    """Parse a finite decimal with an optional sign and exponent as a double."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE '{_DECIMAL}' AND abs({value}) < double('inf') THEN {value} END"


def parse_integer(text: str, data_type: str) -> str:
    """Parse an integral decimal, such as ``7.0``, that fits the integer type ``data_type``."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(text, '{_DECIMAL_PARTS}', {group_index})"
        for group_index in range(1, 5)
    )
    # Rebuild the integer by stripping trailing zeros, then padding to the correct magnitude.
    shift = f"length({integer_part}) - length(digits)"
    from_digits = with_bindings(
        f"""CASE WHEN digits = '' THEN 0
            WHEN zeros BETWEEN 0 AND 19
                THEN try_cast({sign} || digits || repeat('0', int(zeros)) AS {data_type}) END""",
        text=text,
        digits=f"trim(TRAILING '0' FROM {integer_part} || {fraction})",
        zeros=f"double(coalesce(nullif({exponent}, ''), '0')) + {shift}",
    )
    return f"""CASE
        WHEN {text} RLIKE '{_PLAIN_INTEGER}'
            THEN try_cast(substring_index({text}, '.', 1) AS {data_type})
        WHEN {text} RLIKE '{_DECIMAL}' THEN {from_digits}
        END"""


def parse_as_type(text: str, data_type: str, free_form_dates: bool = False) -> str:
    """Parse ``text`` as the Spark type ``data_type``. Strings are uppercased."""
    if data_type == "string":
        return f"upper({text})"
    if data_type == "timestamp_ntz" and free_form_dates:
        return f"coalesce({timestamp(text)}, {complete_date(text)})"
    if data_type == "timestamp_ntz":
        return timestamp(text)
    if data_type == "double":
        return parse_double(text)
    return parse_integer(text, data_type)


def parse_json_map(text: str) -> str:
    """Parse a string containing exactly one valid JSON object as a string-to-string map.

    Non-string values keep their JSON text. Spark would reformat numbers, so they are passed
    through the parser as strings wrapped in sentinel markers.
    """
    number_pattern = literal(rf"\G({_UP_TO_NUMBER})({_JSON_NUMBER})")
    marked = f"""regexp_replace({text}, {number_pattern}, '$1"<{_SENTINEL}$2{_SENTINEL}>"')"""
    unmarked = f"""regexp_replace(value, '"?<{_SENTINEL}|{_SENTINEL}>"?', '')"""
    with_numbers = (
        f"transform_values({_parse_single_object(marked)}, (key, value) -> {unmarked})"
    )
    has_numbers = f"{text} RLIKE {literal(f'^{_UP_TO_NUMBER}[0-9-]')}"
    return f"IF({has_numbers}, {with_numbers}, {_parse_single_object(text)})"


def parse_json_struct(text: str, schema: str) -> str:
    """Parse a string containing exactly one valid JSON object as a struct."""
    return (
        f"IF({_parse_single_object(text)} IS NULL, NULL, from_json({text}, '{schema}'))"
    )


def _parse_single_object(text: str) -> str:
    """Parse one JSON object, rejecting the trailing content that ``from_json`` would ignore.

    The input is wrapped in an array with a sentinel as the second element. The sentinel is parsed
    in that position only if nothing follows the object, and the input cannot contain it.
    """
    wrapped = f"""concat('[', {text}, ',{{"{_SENTINEL}":null}}]')"""
    pair = f"from_json({wrapped}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"
    return with_bindings(
        f"IF(map_contains_key(get(pair, 1), '{_SENTINEL}'), pair[0], NULL)", pair=pair
    )
