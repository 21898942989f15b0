"""Merge incoming rows with existing ones, deduplicating by key or by full row content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from spokewatch.functions.sql import identifier, aliased_columns
from spokewatch.operators.joins import join_lookup


def latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **measures: str
) -> DataFrame:
    """Return the latest row per key by ``order``, with ``measures`` aggregated per key."""
    value_columns = ", ".join(
        identifier(name) for name in rows.columns if name not in key
    )
    latest_expr = f"max_by(struct({value_columns}), struct({', '.join(order)}))"
    return (
        rows.groupBy(*key)
        .agg(*aliased_columns(last=latest_expr, **measures))
        .select(*key, "last.*", *measures)
        .selectExpr(*map(identifier, rows.columns), *measures)
    )


def row_digest(rows: DataFrame) -> Column:
    """Return a SHA-256 digest that identifies a row by its column names and values.

    Null columns and column order are ignored, so the digest stays valid when columns are added.
    """
    # Adding zero normalizes -0.0 to 0.0 so that equal values hash the same.
    values = [
        (
            (col(identifier(name)) + 0.0).alias(name)
            if dtype == "double"
            else identifier(name)
        )
        for name, dtype in sorted(rows.dtypes)
    ]
    json_options = {
        "ignoreNullFields": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return unhex(sha2(to_json(struct(*values), json_options), 256))


def filter_new_rows(
    incoming_df: DataFrame, digests_df: DataFrame, is_distinct: bool = False
) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` whose :func:`row_digest` isn't in ``digests_df``.

    Existing rows are compared by digest only. If the input is already deduplicated
    (``is_distinct``) and few of its rows are already stored, the full rows aren't shuffled.
    """
    keyed_df = incoming_df.select(
        row_digest(incoming_df).alias("digest"), struct("*").alias("row")
    )
    incoming_digests_df = keyed_df.select("digest").distinct()
    matched_df = join_lookup(
        digests_df.toDF("digest"), incoming_digests_df, ["digest"], "semi"
    )
    new_df = join_lookup(keyed_df, matched_df.distinct(), ["digest"], "anti").select(
        "row.*"
    )
    return new_df if is_distinct else new_df.distinct()
