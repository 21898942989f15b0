"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def powers_of_two(limit: Column) -> Column:
    """Return the array 1, 2, 4, ... through the first power of two that is at least ``limit``."""
    exponents = sequence(lit(0), ceil(log2(greatest(limit, lit(1)))).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an int array. ``combine`` must have 0 as its identity.

    The stride doubles on each pass, so the scan is O(n log n); appending would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values, lambda array: aggregate(powers_of_two(size(array)), array, scan_step)
    )
