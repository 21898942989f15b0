"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote a column or view name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a library constant as a string literal. Use ``F.lit`` for values from data or users."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the given string constants."""
    return f"({value} IN ({', '.join(map(literal, allowed_values))}))"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all the columns are non-null."""
    return (
        "(" + (" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true") + ")"
    )


def case_when(conditions: Mapping[str, str], otherwise: str) -> str:
    """Build a CASE expression that returns the label of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def with_bindings(body: str, **bindings: str) -> str:
    """Bind each keyword to its expression within ``body``, evaluating each expression once.

    Later bindings can reference earlier ones. This bypasses Spark's code generation, so it is best
    suited to rules that apply to few rows.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
