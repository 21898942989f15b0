"""Map source-specific field names in files and messages to the standard columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    try_element_at,
)

from spokewatch.functions.sql import identifier, literal, is_in
from spokewatch.functions.text import column_name
from spokewatch.operators.projection import select_wide
from spokewatch.schema import EXPORT_COLUMNS, RECORD_TYPES, SchemaError

# Input with more unknown columns than this is treated as malformed, e.g. files without headers.
MAX_UNKNOWN_COLUMNS = 2000

_PLAIN_NAMES = [*EXPORT_COLUMNS, *map(str.upper, EXPORT_COLUMNS)]


def build_name_index(names_expr: str) -> str:
    """Return SQL that converts an array of field names into an index for :func:`extract_fields`.

    Every message carries its own thirty names, so this is the hot path. Names are hashed because
    integers compare much faster than strings. Standard names in lower or upper case skip
    normalization, and the array is reversed so that a search finds the last occurrence first.
    """
    hash_expr = (
        f"xxhash64(IF({is_in('name', _PLAIN_NAMES)}, name, {column_name('name')}))"
    )
    return f"reverse(transform({names_expr}, name -> {hash_expr}))"


def extract_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``names`` and ``texts`` arrays with the requested string columns.

    ``names`` must come from :func:`build_name_index`. If several fields map to the same column,
    the last one is used. Missing fields are null.
    """

    def reverse_offset_expr(field_name: str) -> str:
        # array_position returns 0 if not found, which pmod wraps to an out-of-bounds offset.
        return (
            f"pmod(array_position(names, xxhash64({literal(field_name)})) - 1, {2**30})"
        )

    def field_expr(column: str) -> str:
        offset = f"least({reverse_offset_expr(column)}, {reverse_offset_expr(column.upper())})"
        return f"get(texts, size(texts) - 1 - int({offset}))"

    passthrough = {
        name: identifier(name) for name in df.columns if name not in ("names", "texts")
    }
    return select_wide(
        df, passthrough | {column: field_expr(column) for column in columns}
    )


def unknown_fields(map_expr: str) -> str:
    """Return SQL for the ``name`` and ``value`` of map entries that match no standard column."""
    candidates = f"filter(map_entries({map_expr}), field -> NOT {is_in('field.key', _PLAIN_NAMES)})"
    normalized = (
        f"named_struct('name', {column_name('field.key')}, 'value', field.value)"
    )
    is_known = is_in("field.name", EXPORT_COLUMNS)
    return f"filter(transform({candidates}, field -> {normalized}), field -> NOT {is_known})"


def collect_column_names(df: DataFrame, names_expr: str) -> list[str]:
    """Collect distinct names from ``names_expr``: standard ones in schema order, then the rest."""
    names_df = df.select(explode(expr(names_expr))).distinct()
    found = {
        name for (name,) in names_df.take(MAX_UNKNOWN_COLUMNS + len(EXPORT_COLUMNS) + 1)
    }
    unknown = sorted(found.difference(EXPORT_COLUMNS))
    if len(unknown) > MAX_UNKNOWN_COLUMNS:
        raise SchemaError(f"the input has over {MAX_UNKNOWN_COLUMNS} unknown columns")
    return [name for name in EXPORT_COLUMNS if name in found] + unknown


def unknown_columns(df: DataFrame, fields_column: str) -> list[Column]:
    """Expand an :func:`unknown_fields` column into one column per name, keeping the last value."""

    def extract_column(name: str) -> Column:
        matches = F.filter(fields_column, lambda field: field["name"] == name)
        return try_element_at(matches, lit(-1))["value"].alias(name)

    return [
        extract_column(name)
        for name in collect_column_names(df, f"{fields_column}.name")
    ]


def with_extra_fields(df: DataFrame) -> DataFrame:
    """Select all standard columns and pack the rest into ``extra_fields`` as ``name=value;...``."""
    standard = [
        col(name) if name in df.columns else lit(None).cast(dtype).alias(name)
        for name, dtype in RECORD_TYPES.items()
    ]
    unknown = sorted(set(df.columns) - set(RECORD_TYPES))
    pairs = (concat(lit(f"{name}="), identifier(name)) for name in unknown)
    return df.select(*standard, concat_ws(";", *pairs).alias("extra_fields"))
