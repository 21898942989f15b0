"""Join a large, possibly skewed DataFrame to a lookup table that grows with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spokewatch.functions.sql import identifier, aliased_columns
from spokewatch.sources.scratch import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20

# A key is hot if it covers this fraction of the sampled rows, so at most 1 / fraction keys are hot.
HOT_KEY_FRACTION = 0.002
SAMPLE_FRACTION = 0.05


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a flat ``lookup`` with few rows per key (inner, left, semi or anti).

    The lookup is checkpointed and measured. A small lookup is broadcast to avoid shuffling
    ``rows``; adaptive execution would often switch to a broadcast only after the shuffle. For a
    large lookup, both sides are shuffled and hot keys in ``rows`` are salted across all tasks.
    """
    lookup = checkpointed(lookup)
    if _size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return join_on(rows, broadcast(lookup), keys, how, null_safe)

    is_hot = _hot_key_condition(rows, keys)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by partition ID, which also spreads exact duplicates and is stable across task retries.
    rows = rows.select(
        "*",
        *aliased_columns(salt=f"IF({is_hot}, spark_partition_id() % {num_salts}, 0)"),
    )
    lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS salt"
    )
    return join_on(rows, lookup.hint("merge"), [*keys, "salt"], how, null_safe).drop(
        "salt"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving left column order. If ``null_safe``, null keys match."""
    right_keys = {key: f"right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(f"{key} {operator} {right_keys[key]}" for key in keys)
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def _size_in_bytes(df: DataFrame) -> int:
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    widths = [
        f"coalesce(octet_length({identifier(name)}), 0)"
        for name in variable_width_columns
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *widths])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL predicate matching the hot keys in ``rows``. False positives are harmless."""
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_df = rows.select(*aliased_columns(key_hash=key_hash)).sample(
        SAMPLE_FRACTION, seed=0
    )
    (hashes,) = sample_df.freqItems(["key_hash"], HOT_KEY_FRACTION).first()
    return (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )
