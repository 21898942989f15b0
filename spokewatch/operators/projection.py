"""Performance helpers for projections with expensive parsing expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spokewatch.functions.sql import aliased_columns


def select_wide(frame: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select many long SQL expressions, keyed by output column name.

    Whole-stage code generation would put them all in one Java method, too large for the JVM to
    JIT-compile, making the projection several times slower. Adding a no-op higher-order function
    makes Spark generate the projection separately and split it into short methods.
    """
    *_, last_column = columns
    noop_expr = f"transform(array({columns[last_column]}), value -> value)[0]"
    return frame.select(*aliased_columns(**{**columns, last_column: noop_expr}))


def evaluated_once(frame: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier that blocks predicate pushdown.

    Pushing a filter below a projection inlines the projection's expressions into the filter, which
    would re-parse a value each time it is referenced.
    """
    return frame.selectExpr("inline(array(struct(*)))")
