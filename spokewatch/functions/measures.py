"""Counts, rates and averages as the reports state them."""

from __future__ import annotations


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """A quotient rounded to two decimals, halves away from zero; null if the divisor is zero.

    The division is done in whole thousandths, so neither binary fractions nor rounding twice can
    move a value across a half.
    """
    scaled = f"CAST({numerator} AS decimal(28, 6)) * {1000 * factor}"
    return f"(round({scaled} div nullif({denominator}, 0), -1) / 1000)"


def percent(part: str, whole: str) -> str:
    """``part`` as a percentage of ``whole``, rounded like :func:`ratio`."""
    return ratio(part, whole, factor=100)


THEFT_COUNT = "count(*)"
RECOVERED = "count_if(status = 'RECOVERED')"
STOLEN_COUNT = "count_if(status = 'STOLEN')"
RECOVERY_RATE = percent(RECOVERED, THEFT_COUNT)
AVERAGE_COST = ratio("sum(bike_cost)", "count(bike_cost)")
