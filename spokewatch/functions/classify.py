"""SQL expressions that categorize hours, months, makes and prices for reports and dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from spokewatch.functions.sql import array_literal, case_when, literal, is_in
from spokewatch.functions.text import normalize_text

MONTHS = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)
WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

# The months of each season.
SEASONS = {
    "Winter": ("DECEMBER", "JANUARY", "FEBRUARY"),
    "Spring": ("MARCH", "APRIL", "MAY"),
    "Summer": ("JUNE", "JULY", "AUGUST"),
    "Fall": ("SEPTEMBER", "OCTOBER", "NOVEMBER"),
}

# Police codes and alternative spellings for each canonical brand.
BRAND_SPELLINGS = {
    "GIANT": ("GI", "GIANT BICYCLE"),
    "TREK": ("TR", "TREK BICYCLE"),
    "NORCO": ("NO",),
    "CCM": ("CC",),
    "SUPERCYCLE": ("SU",),
    "RALEIGH": ("RA",),
    "SPECIALIZED": ("SP",),
    "CANNONDALE": ("CA",),
    "SCHWINN": ("SC",),
    "UNKNOWN": ("OT", "OTHER", "UNKNOWN MAKE", "UK", "?", ""),
}

# Inclusive upper bounds of the price bands. The top band is unbounded.
PRICE_BAND_LIMITS = (250, 500, 1000, 2000)


def _classify_hour(
    hour: str, ranges: Mapping[str, tuple[int, int]], otherwise: str
) -> str:
    conditions = {
        label: f"{hour} BETWEEN {start} AND {end}"
        for label, (start, end) in ranges.items()
    }
    return case_when(conditions, otherwise)


def time_of_day(hour: str = "occ_hour") -> str:
    """Map an hour to the dashboard's time-of-day label. Null or out-of-range hours map to night."""
    return _classify_hour(
        hour, {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 20)}, "Night"
    )


def time_period(hour: str = "occ_hour") -> str:
    """Map an hour to its peak-hour report period. Evening is an hour later than on the dashboard."""
    ranges = {
        "Morning (6am-12pm)": (6, 11),
        "Afternoon (12pm-6pm)": (12, 17),
        "Evening (6pm-10pm)": (18, 21),
    }
    return _classify_hour(hour, ranges, "Night (10pm-6am)")


def day_or_night(hour: str = "occ_hour") -> str:
    """Classify an hour as daytime or evening/night."""
    return _classify_hour(
        hour, {"Daytime (6am-6pm)": (6, 17)}, "Evening/Night (6pm-6am)"
    )


def month_number(month: str = "occ_month") -> str:
    """Map a full English month name (case-insensitive) to 1-12, other text to 0 and null to null."""
    return f"int(array_position({array_literal(MONTHS)}, {normalize_text(month)}))"


def season(month: str = "occ_month", otherwise: str = "Unknown") -> str:
    """Map a full English month name (case-insensitive) to its season, defaulting to ``otherwise``."""
    return f"coalesce({_lookup_label(normalize_text(month), SEASONS)}, {literal(otherwise)})"


def in_season(name: str, month: str = "occ_month") -> str:
    """Return a predicate that checks whether a month name belongs to the season ``name``."""
    return is_in(normalize_text(month), SEASONS[name])


def brand(make: str = "bike_make") -> str:
    """Map a make to its canonical brand. Unmapped makes are only trimmed and upper-cased."""
    normalized_make = normalize_text(f"coalesce({make}, '')")
    return f"coalesce({_lookup_label(normalized_make, BRAND_SPELLINGS)}, {normalized_make})"


def price_band(cost: str = "bike_cost") -> str:
    """Map a cost to its price band. Nulls and placeholder costs (zero or negative) are unknown."""
    bands = {f"up to {limit}": f"{cost} <= {limit}" for limit in PRICE_BAND_LIMITS}
    is_unknown = f"{cost} IS NULL OR {cost} <= 0"
    return case_when({"unknown": is_unknown, **bands}, f"over {PRICE_BAND_LIMITS[-1]}")


def _lookup_label(value: str, groups: Mapping[str, tuple[str, ...]]) -> str:
    entries = [
        f"{literal(key)}, {literal(label)}" for label in groups for key in groups[label]
    ]
    return f"try_element_at(map({', '.join(entries)}), {value})"
