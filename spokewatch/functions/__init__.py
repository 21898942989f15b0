"""Row-level rules and measures, defined as reusable Spark SQL expressions.

These functions take and return SQL strings, so DataFrame code and view definitions share one
definition of each rule. :func:`spokewatch.functions.sql.aliased_columns` converts the strings to
columns.
"""
