"""Find thefts that were reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.geo import VALID_POINT
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import all_non_empty
from spokewatch.operators.components import connected_components, build_star_edges
from spokewatch.operators.joins import join_lookup
from spokewatch.sources.scratch import materialize

_BIKE_COLUMNS = ("bike_make", "bike_model", "bike_colour")


def rereported_cases(thefts: DataFrame) -> DataFrame:
    """Return duplicate incidents, each with its case's lowest incident id and incident count.

    Two incidents are linked if they report a bike of the same make, model and colour at the same
    location at most a day apart. A case is a connected component of these links. Each report is
    assigned to both two-day windows containing its date, so linked reports always share a window.

    Nearly all reports have no match in their windows. A first pass over key hashes finds the few
    candidate duplicates, and only those are shuffled and compared in full.
    """
    match_keys = ("latitude", "longitude", *_BIKE_COLUMNS, "span")
    windowed_reports = (
        thefts.filter(
            f"{VALID_POINT} AND {all_non_empty('event_unique_id', *_BIKE_COLUMNS)}"
        )
        .selectExpr("*", "explode(array(date(occ_date) - 1, date(occ_date))) AS span")
        .select(
            "event_unique_id",
            *match_keys,
            *aliased_columns(key_hash=f"xxhash64({', '.join(match_keys)})"),
        )
    )
    duplicate_hashes = (
        windowed_reports.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        join_lookup(windowed_reports, duplicate_hashes, ["key_hash"], "left_semi")
    )
    edges = build_star_edges(candidates, "event_unique_id", ["key_hash", *match_keys])
    members = connected_components(edges)
    cases = members.groupBy("component").agg(
        *aliased_columns(case_id="min(node)", case_events="count(*)")
    )
    return join_lookup(members, cases, ["component"]).selectExpr(
        "node AS event_unique_id", "case_id", "case_events"
    )
