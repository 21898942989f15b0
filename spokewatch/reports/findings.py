"""Headline metrics for the findings report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.classify import in_season
from spokewatch.functions.measures import THEFT_COUNT, percent, ratio
from spokewatch.functions.sql import aliased_columns, is_in
from spokewatch.schema import STUDY_YEARS

# The police codes for "other" and "unknown".
UNBRANDED_CODES = ("OT", "UK")


def key_findings(thefts: DataFrame, year: int = STUDY_YEARS.last) -> DataFrame:
    """Compute six findings in a single scan, each with a ``figure`` and an optional ``label``.

    The findings are the top month, hour and premises by theft count, the year-over-year change
    for ``year``, the share of unbranded bikes, and the ratio of summer to winter thefts.
    """
    dimensions = ("occ_month", "occ_hour", "premises")
    count_exprs = {
        "thefts": THEFT_COUNT,
        "this_year": f"count_if(occ_year = {year:d})",
        "last_year": f"count_if(occ_year = {year - 1:d})",
        "unbranded": f"count_if({is_in('bike_make', UNBRANDED_CODES)})",
    }
    dimension_counts = (
        thefts.groupBy(*dimensions)
        .agg(*aliased_columns(**count_exprs))
        .groupingSets([[name] for name in dimensions], *dimensions)
        .agg(
            *aliased_columns(
                by_month="grouping(occ_month) = 0",
                **{c: f"sum({c})" for c in count_exprs},
            )
        )
    )

    def sum_if(expr: str, condition: str = "by_month") -> str:
        return f"sum(IF({condition}, {expr}, 0))"

    def build_peak_exprs(dimension: str) -> tuple[str, str]:
        not_null = f"FILTER (WHERE {dimension} IS NOT NULL)"
        return (
            f"min_by({dimension}, struct(-thefts, {dimension})) {not_null}",
            f"max(thefts) {not_null}",
        )

    top_premises, top_premises_count = build_peak_exprs("premises")
    summer_count, winter_count = (
        sum_if("thefts", in_season(name)) for name in ("Summer", "Winter")
    )
    findings = {
        "peak_month": build_peak_exprs("occ_month"),
        "peak_hour": build_peak_exprs("occ_hour"),
        "top_premises": (
            top_premises,
            percent(top_premises_count, sum_if("thefts", "premises IS NOT NULL")),
        ),
        f"change_{year}": (
            "NULL",
            percent(sum_if("this_year - last_year"), sum_if("last_year")),
        ),
        "unbranded_share": ("NULL", percent(sum_if("unbranded"), sum_if("thefts"))),
        "summer_to_winter": ("NULL", ratio(summer_count, winter_count)),
    }
    structs = ", ".join(
        f"struct('{finding}' AS finding, string({label}) AS label, double({figure}) AS figure)"
        for finding, (label, figure) in findings.items()
    )
    return dimension_counts.selectExpr(f"array({structs}) AS findings").selectExpr(
        "inline(findings)"
    )
