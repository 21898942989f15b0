"""Spark expressions for parsing free-form dates, such as ``Fri, 3rd of May 2019 at 5pm``.

Parsing is case-insensitive and accepts any run of whitespace. Ambiguous dates are parsed month
first, weekdays and time zones are ignored, and results do not depend on the job's run date.
"""

from __future__ import annotations

from collections.abc import Mapping

from spokewatch.functions.classify import MONTHS, WEEKDAYS
from spokewatch.functions.sql import array_literal, with_bindings, literal
from spokewatch.functions.text import WHITE_SPACE

# Two-digit years map to the 100-year window starting at this year.
TWO_DIGIT_YEAR_START = 1975


def _build_name_pattern(names: tuple[str, ...]) -> str:
    return "|".join(f"{name}|{name[:3]}".lower() for name in names)


_WEEKDAY = f"(?:(?:{_build_name_pattern(WEEKDAYS)}),? )?"
_MONTH_NAME = f"({_build_name_pattern(MONTHS)}|sept)"
_MONTH = f"{_MONTH_NAME}[.]?"
_NUMBER = "([0-9][0-9]?)"
_DAY = f"{_NUMBER}(?:st|nd|rd|th)?"
_FULL_YEAR = "((?!0000)[0-9]{4})"
_YEAR = "((?!0000)[0-9]{4}|[0-9]{2})"

_MINUTES_OR_SECONDS = ":[0-5][0-9]"
_TIMEZONE = f"(?:z| utc|[+-][0-9][0-9](?:{_MINUTES_OR_SECONDS})?)?"
_TIME_24H = f"(?:[01]?[0-9]|2[0-3]){_MINUTES_OR_SECONDS}(?:{_MINUTES_OR_SECONDS}(?:[.][0-9]{{1,6}})?{_TIMEZONE})?"
_TIME_12H = f"(?:0?[1-9]|1[0-2])(?:{_MINUTES_OR_SECONDS}){{0,2}} ?[ap](?:m|[.]m[.])"
_TIME = f"(?:(?: at |, | |t)({_TIME_24H}|{_TIME_12H}))?"

# Maps each pattern to a replacement that reorders its groups as year, month, day, time.
_FULL_DATE_FORMATS = {
    f"{_WEEKDAY}{date_pattern}{_TIME}": replacement
    for date_pattern, replacement in {
        f"{_DAY} (?:of )?{_MONTH},? {_YEAR}": "$3;$2;$1;$4",
        f"{_MONTH} {_DAY},? {_YEAR}": "$3;$1;$2;$4",
        f"{_NUMBER}-{_MONTH_NAME}-{_YEAR}": "$3;$2;$1;$4",
        f"{_FULL_YEAR}([0-9][0-9])([0-9][0-9])": "$1;$2;$3;$4",
        rf"{_FULL_YEAR}([/.-]){_NUMBER}\2{_NUMBER}": "$1;$3;$4;$5",
        rf"(1[3-9]|2[0-9]|3[01])([/.-]){_NUMBER}\2{_YEAR}": "$4;$3;$1;$5",
        rf"{_NUMBER}([/.-]){_NUMBER}\2{_YEAR}": "$4;$1;$3;$5",
    }.items()
}
_YEAR_MONTH_FORMATS = {
    f"{_MONTH},? {_FULL_YEAR}": "$2;$1;1;",
    f"{_FULL_YEAR}-([0-9][0-9])": "$1;$2;1;",
    f"{_NUMBER}/{_FULL_YEAR}": "$2;$1;1;",
}
_YEAR_ONLY_FORMATS = {_FULL_YEAR: "$1;1;1;"}
# Validate these against a leap year so that February 29 is accepted.
_MONTH_DAY_FORMATS = {
    f"{_DAY} (?:of )?{_MONTH}": "2000;$2;$1;",
    f"{_MONTH} {_DAY}": "2000;$1;$2;",
}


def complete_date(text: str) -> str:
    """Parse a full date with an optional time as a timestamp; null if invalid."""
    return _read(text, _FULL_DATE_FORMATS)


def month_start(text: str) -> str:
    """Parse a string like ``Feb 2015`` as the first day of that month; null otherwise."""
    return _read(text, _YEAR_MONTH_FORMATS)


def year_start(text: str) -> str:
    """Parse a string like ``2017`` as the first day of that year; null otherwise."""
    return _read(text, _YEAR_ONLY_FORMATS)


def lacks_year(text: str) -> str:
    """Check whether a string contains only a day and a month, like ``3rd of May``."""
    return f"({_read(text, _MONTH_DAY_FORMATS)} IS NOT NULL)"


def _read(text: str, formats: Mapping[str, str]) -> str:
    normalized = (
        f"lower(trim(regexp_replace({text}, {literal(f'[{WHITE_SPACE}]+')}, ' ')))"
    )
    branches = " ".join(
        f"WHEN plain RLIKE {anchored} THEN regexp_replace(plain, {anchored}, '{replacement}')"
        for anchored, replacement in (
            (literal(f"^{pattern}$"), replacement)
            for pattern, replacement in formats.items()
        )
    )

    def extract_time_part(group_index: int) -> str:
        digits = (
            f"regexp_extract(parts[3], '^([0-9]*):?([0-9]*):?([0-9.]*)', {group_index})"
        )
        return f"CAST('0' || {digits} AS decimal(8, 6))"

    expanded_year = (
        f"{TWO_DIGIT_YEAR_START} + pmod(int(parts[0]) - {TWO_DIGIT_YEAR_START}, 100)"
    )
    year = f"IF(length(parts[0]) = 2, {expanded_year}, int(parts[0]))"
    month_names = array_literal(name[:3].lower() for name in MONTHS)
    month = f"IF(parts[1] < 'a', int(parts[1]), int(array_position({month_names}, left(parts[1], 3))))"
    hour_from_12h = f"{extract_time_part(1)} % 12 + IF(contains(parts[3], 'p'), 12, 0)"
    hour = f"int(IF(contains(parts[3], 'm'), {hour_from_12h}, {extract_time_part(1)}))"
    fields = f"{year}, {month}, int(parts[2]), {hour}, int({extract_time_part(2)}), {extract_time_part(3)}"
    parts = f"split(CASE {branches} END, ';')"
    return with_bindings(
        f"try_make_timestamp_ntz({fields})", plain=normalized, parts=parts
    )
