"""Match found and seized bikes to the theft reports that describe them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from spokewatch.functions.sql import aliased_columns, is_in
from spokewatch.functions.text import all_non_empty, normalize_text
from spokewatch.operators.joins import join_lookup
from spokewatch.sources.scratch import checkpointed, materialize

DESCRIPTION_COLUMNS = ("bike_make", "bike_model", "bike_colour")
FOUND_BIKE_OFFENCES = ("FOUND ABANDONED", "SEIZED IN SEARCH")

# Reports compress so well that partitions sized by bytes would have too many rows to sort.
REPORTS_PER_TASK = 250_000

_DESCRIPTION_DAY_KEYS = ("description_id", "day")


def match_found_bikes(thefts: DataFrame, matches: int = 5) -> DataFrame:
    """Match each found bike to the latest open thefts with the same make, model and colour.

    A candidate is still stolen, has a different record id, and was stolen on or before the found
    date. Ties are broken by lowest record id. ``candidates`` is the total number of candidates.

    To avoid generating every pair, thefts are numbered chronologically per description, and each
    found bike looks up its latest candidates by sequence number. Only descriptions that match a
    found bike are processed, and they are replaced with surrogate ids for shuffling.
    """
    # The ids depend on row order, so they must be materialized before anything references them.
    found_descriptions = materialize(
        _normalize_descriptions(thefts)
        .filter("is_find")
        .select(*DESCRIPTION_COLUMNS)
        .distinct()
        .select("*", *aliased_columns(description_id="monotonically_increasing_id()"))
    )
    # A checkpoint preserves its partitions; a file scan would combine several into one task.
    reports = checkpointed(_deduplicate_reports(thefts, found_descriptions))
    # Keep one extra candidate in case one of them is the found bike's own record.
    totals, losses = _rank_losses(reports, depth=matches + 1)
    sequence_numbers = (
        f"explode(sequence(greatest(last_place - {matches}, 1), last_place))"
    )
    # Rows per join key are bounded by the number of days, so this join has no hot key.
    latest_losses = totals.select(
        *_DESCRIPTION_DAY_KEYS, "so_far", *aliased_columns(place=sequence_numbers)
    ).join(losses.hint("merge"), ["description_id", "place"])
    rank = "row_number() OVER (PARTITION BY _id, description_id ORDER BY place DESC)"
    ranked = (
        join_lookup(reports.filter("is_find"), latest_losses, _DESCRIPTION_DAY_KEYS)
        .filter("stolen_id <> _id")
        .select(
            "*",
            *aliased_columns(
                match_rank=rank, candidates="so_far - IF(lost_on <= day, 1, 0)"
            ),
        )
        .filter(f"match_rank <= {matches}")
        .withColumnsRenamed({"_id": "found_id", "day": "found_on"})
    )
    return join_lookup(ranked, found_descriptions, ["description_id"]).select(
        "found_id",
        *DESCRIPTION_COLUMNS,
        "found_on",
        "match_rank",
        "stolen_id",
        "stolen_on",
        "candidates",
    )


def _normalize_descriptions(thefts: DataFrame) -> DataFrame:
    return thefts.select(
        "_id",
        *aliased_columns(
            **{name: normalize_text(name) for name in DESCRIPTION_COLUMNS},
            day="date(occ_date)",
        ),
        *aliased_columns(
            is_find=f"{is_in('primary_offence', FOUND_BIKE_OFFENCES)} IS TRUE"
        ),
        *aliased_columns(is_stolen="status = 'STOLEN'"),
    ).filter(f"_id IS NOT NULL AND {all_non_empty(*DESCRIPTION_COLUMNS)}")


def _deduplicate_reports(thefts: DataFrame, found_descriptions: DataFrame) -> DataFrame:
    """Deduplicate found bikes and open thefts, with the earliest ``day`` and record's ``lost_on``."""
    recovered = (
        thefts.filter("status = 'RECOVERED'")
        .selectExpr("_id", "true AS is_back")
        .distinct()
    )
    reports = join_lookup(
        _normalize_descriptions(thefts), found_descriptions, DESCRIPTION_COLUMNS
    )
    earliest_dates = aliased_columns(
        found_on="min(IF(is_find, day, NULL))",
        lost_on="min(IF(NOT is_find AND is_stolen AND is_back IS NULL, day, NULL))",
    )
    return (
        join_lookup(reports, recovered, ["_id"], "left")
        .groupBy("_id", "description_id")
        .agg(*earliest_dates)
        .selectExpr("*", "stack(2, true, found_on, false, lost_on) AS (is_find, day)")
        .filter("day IS NOT NULL")
        .drop("found_on")
    )


def _rank_losses(reports: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Assign a per-description sequence number, ``place``, to each day's top ``depth`` thefts.

    Returns the days with found bikes, each with its running theft count (``so_far``) and latest
    sequence number (``last_place``), and the thefts among the latest ``depth`` as of those days.
    Each day's remaining thefts are only counted, so window partition size is bounded by the date
    range even for the most common description.
    """
    daily_rank = "row_number() OVER (PARTITION BY description_id, day ORDER BY _id)"
    top_losses = (
        reports.filter("NOT is_find")
        .select(*_DESCRIPTION_DAY_KEYS, "_id", *aliased_columns(in_day=daily_rank))
        .filter(f"in_day <= {depth}")
        .drop("in_day")
    )
    excess_count = f"greatest(count_if(NOT is_find) - {depth}, 0)"
    daily_summaries = (
        reports.groupBy(*_DESCRIPTION_DAY_KEYS)
        .agg(*aliased_columns(has_finds="bool_or(is_find)", surplus=excess_count))
        .filter("has_finds OR surplus > 0")
    )
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(reports.count() / REPORTS_PER_TASK))
    # Daily summary rows have a null record id, so they sort after that day's thefts.
    history_window = (
        "OVER (PARTITION BY description_id ORDER BY day, _id DESC NULLS LAST)"
    )
    sequence_number = f"count(_id) {history_window}"
    history = materialize(
        top_losses.unionByName(daily_summaries, allowMissingColumns=True)
        .repartition(num_partitions, "description_id")
        .select(
            "*",
            *aliased_columns(
                place=sequence_number,
                so_far=f"{sequence_number} + sum(surplus) {history_window}",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                next_find=f"lead(IF(has_finds, place, NULL)) IGNORE NULLS {history_window}"
            ),
        )
        .filter(
            f"IF(_id IS NULL, has_finds AND place > 0, next_find - place < {depth})"
        )
        .select(*_DESCRIPTION_DAY_KEYS, "_id", "place", "so_far")
    )
    totals = history.filter("_id IS NULL").select(
        *_DESCRIPTION_DAY_KEYS, "so_far", *aliased_columns(last_place="place")
    )
    losses = history.filter("_id IS NOT NULL").select(
        "description_id", "place", *aliased_columns(stolen_id="_id", stolen_on="day")
    )
    return totals, losses
