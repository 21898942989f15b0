"""Frequent itemset mining over theft attributes.

Runs Apriori in three passes: frequent values, frequent pairs, and then only larger itemsets whose
pairs are all frequent. At most ``1 / min_share`` values of a column, or of a pair of columns, can
be frequent, which bounds the data collected to the driver between passes.

After the first pass, each attribute is dictionary-encoded as its 1-based index among the frequent
values, or 0 for any other value, so later passes group by small integers instead of strings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, zeroifnull

from spokewatch.functions.measures import RECOVERED, THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.projection import evaluated_once
from spokewatch.sources.scratch import materialize

ATTRIBUTES = (
    "bike_type",
    "bike_make",
    "bike_colour",
    "premises",
    "division",
    "occ_dow",
)

_ATTRIBUTE_PAIRS = tuple(combinations(ATTRIBUTES, 2))


def frequent_theft_patterns(
    thefts: DataFrame, min_share: float = 0.002, min_count: int = 5
) -> DataFrame:
    """Find all itemsets of two or more attribute values that meet the minimum support.

    ``lift`` is the ratio of observed support to the support expected if the attributes were
    independent. Null and empty values are ignored, and columns outside a pattern are null.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive")
    total = thefts.count()
    min_support = max(min_count, math.ceil(Fraction(str(min_share)) * total))
    frequent_values = _frequent_values(thefts, min_support)

    encoded_cols = (
        zeroifnull(array_position(_string_array_literal(values), col(attr)))
        .cast("int")
        .alias(attr)
        for attr, values in frequent_values.items()
    )
    encoded_counts = materialize(
        thefts.groupBy(*encoded_cols).agg(
            *aliased_columns(theft_count=THEFT_COUNT, recovered=RECOVERED)
        )
    )
    patterns = (
        _generate_candidates(
            encoded_counts, _frequent_pairs(encoded_counts, min_support)
        )
        .groupBy(*ATTRIBUTES)
        .agg(
            *aliased_columns(theft_count="sum(theft_count)", recovered="sum(recovered)")
        )
        .filter(f"theft_count >= {min_support}")
    )
    return _decode_patterns(patterns, frequent_values, total)


def _decode_patterns(
    patterns: DataFrame, frequent_values: dict[str, dict[str, int]], total: int
) -> DataFrame:
    """Decode attribute indices to their original values and add the itemset size and lift."""
    decoded_cols = []
    size_terms = []
    marginal_supports = []
    for attr, counts in frequent_values.items():
        decoded_cols.append(
            get(_string_array_literal(counts), col(attr) - 1).alias(attr)
        )
        size_terms.append(f"int({attr} > 0)")
        counts_by_index = ", ".join(map(str, [total, *counts.values()]))
        marginal_supports.append(f"(get(array({counts_by_index}), {attr}) / {total})")
    lift = f"theft_count / {total} / ({' * '.join(marginal_supports)})"
    return patterns.select(
        *decoded_cols,
        *aliased_columns(traits=" + ".join(size_terms)),
        "theft_count",
        "recovered",
        *aliased_columns(lift=lift),
    )


def _frequent_values(thefts: DataFrame, min_support: int) -> dict[str, dict[str, int]]:
    """Return each attribute's frequent values and their counts, most frequent first."""
    rows = (
        thefts.select(*ATTRIBUTES)
        .unpivot([], None, "trait", "value")
        .filter("value <> ''")
        .groupBy("trait", "value")
        .agg(*aliased_columns(thefts=THEFT_COUNT))
        .filter(f"thefts >= {min_support}")
        .collect()
    )
    rows.sort(key=lambda row: (-row.thefts, row.value))
    return {
        attr: {row.value: row.thefts for row in rows if row.trait == attr}
        for attr in ATTRIBUTES
    }


def _frequent_pairs(encoded_counts: DataFrame, min_support: int) -> list[list[int]]:
    """Return the encoded frequent value pairs for each pair of attributes."""
    codes = ", ".join(map(_encode_pair, _ATTRIBUTE_PAIRS))
    rows = (
        encoded_counts.selectExpr(
            f"posexplode(array({codes})) AS (pair, code)", "theft_count"
        )
        .filter("code > 0")
        .groupBy("pair", "code")
        .agg(*aliased_columns(thefts="sum(theft_count)"))
        .filter(f"thefts >= {min_support}")
        .collect()
    )
    return [
        [row.code for row in rows if row.pair == pair]
        for pair in range(len(_ATTRIBUTE_PAIRS))
    ]


def _generate_candidates(
    encoded_counts: DataFrame, frequent_pairs: Sequence[Sequence[int]]
) -> DataFrame:
    """Explode each row into its candidate itemsets, pruning any that contain an infrequent pair."""
    pair_flags = []
    for bit, (pair, codes) in enumerate(zip(_ATTRIBUTE_PAIRS, frequent_pairs)):
        code_literals = ", ".join(f"{code}L" for code in codes) or "NULL"
        pair_flags.append(
            f"IF({_encode_pair(pair)} IN ({code_literals}), {1 << bit}, 0)"
        )

    subsets = []
    for size in range(2, len(ATTRIBUTES) + 1):
        for subset in combinations(ATTRIBUTES, size):
            attr_mask = sum(1 << ATTRIBUTES.index(attr) for attr in subset)
            pair_mask = sum(
                1 << _ATTRIBUTE_PAIRS.index(pair) for pair in combinations(subset, 2)
            )
            subsets.append(f"struct({attr_mask} AS fixes, {pair_mask} AS needs)")

    masked_attrs = {
        attr: f"IF(fixes & {1 << bit} > 0, {attr}, 0)"
        for bit, attr in enumerate(ATTRIBUTES)
    }
    return (
        evaluated_once(
            encoded_counts.select("*", *aliased_columns(has=" + ".join(pair_flags)))
        )
        .selectExpr("*", f"inline(array({', '.join(subsets)}))")
        .filter("has & needs = needs")
        .select(*aliased_columns(**masked_attrs), "theft_count", "recovered")
    )


def _encode_pair(pair: tuple[str, str]) -> str:
    """Build SQL that packs two attribute indices into a bigint, or 0 if either value is infrequent."""
    first, second = pair
    return f"IF({first} > 0 AND {second} > 0, shiftleft(bigint({first}), 32) + {second}, 0)"


def _string_array_literal(values: dict[str, int]) -> Column:
    return lit(list(values)).cast("array<string>")
