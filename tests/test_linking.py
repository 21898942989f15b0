"""Test record linkage on chains, cycles and near matches. All makes and incidents are synthetic."""

import random
import re
from datetime import datetime, timedelta

import pytest

from spokewatch.linking.cases import rereported_cases
from spokewatch.linking.finds import FOUND_BIKE_OFFENCES, match_found_bikes
from spokewatch.linking.makes import resolve_aliases, cluster_spellings
from spokewatch.linking.sql_checks import MATCH_FOUND_BIKES
from spokewatch.operators import joins
from spokewatch.sources.dataset import read_thefts
from spokewatch.sources.scratch import checkpointed
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, final_plan
from tests.samples import make_theft, thefts


@pytest.mark.parametrize("length", [7, 8, 600])
def test_resolves_alias_chains_of_any_length(spark, length):
    rules = [(f"n{step}", f" N{step + 1}") for step in range(length)]
    rules += [
        ("TAIL", "A"),
        ("A", "B"),
        ("B", "A"),
        ("UNDONE", "N0"),
        ("UNDONE", "undone"),
    ]
    rules += [("CHANGED", "OLD"), ("CHANGED", "NEW"), ("CHANGED", " "), (None, "X")]
    aliases = [
        {"rule_id": n, "spelling": a, "maps_to": b} for n, (a, b) in enumerate(rules)
    ]
    makes = ["n0 ", "N0", "tail", "B", "UNDONE", "CHANGED", "", None]
    resolved_df = resolve_aliases(
        thefts(spark, [make_theft(bike_make=make) for make in makes]),
        samples.create_input_df(spark, "make_aliases", aliases),
    )
    expected = [
        ("N0", f"N{length}", length, False, 2),
        ("TAIL", "TAIL", None, True, 1),
        ("B", "B", None, True, 1),
        ("UNDONE", "UNDONE", 0, False, 1),
        ("CHANGED", "NEW", 1, False, 1),
    ]
    assert_same_rows(resolved_df, expected)


def test_clusters_spellings_by_single_code_point_edits(spark):
    long_make = "VELO" * 300
    expected = dict.fromkeys(
        ["ZORVA", "ZORVÉ", "🚲ZORVA", "ZORVAS", "ZORRVAS", "XORRVAS"], "ZORVA"
    )
    expected |= {"ZROVA": "ZROVA", "ZORV": "ZORV"}
    expected |= dict.fromkeys([long_make, long_make + "S"], long_make)
    df = thefts(spark, [make_theft(bike_make=make) for make in [*expected, " zorva"]])
    assert_same_rows(
        cluster_spellings(df).select("make", "proposed_make"), expected.items()
    )


def test_links_cases_transitively_across_days_and_shared_incidents(spark):
    def make_report(event_id, day, model="ONE"):
        timestamp = datetime(2020, 1, 1, 23 * (day % 2)) + timedelta(days=day)
        bike = {"bike_make": "ZORVA", "bike_model": model, "bike_colour": "RED"}
        return make_theft(event_unique_id=event_id, occ_date=timestamp, **bike)

    chained = [make_report("B", 0), make_report("C", 1), make_report("D", 2)]
    second_bike = [make_report("D", 50, "TWO"), make_report("A", 50, "TWO")]
    unlinked = [
        make_report("E", 4),
        make_report("E", 5),
        make_report("F", 1, ""),
        make_report("G", 1, ""),
    ]
    cases_df = rereported_cases(thefts(spark, chained + second_bike + unlinked))
    assert_same_rows(cases_df, [(event_id, "A", 4) for event_id in "ABCD"])


def test_match_found_bikes_looks_up_only_latest_thefts_without_shuffling_descriptions(
    spark, monkeypatch
):
    def make_report(record_id, colour="RED", **overrides):
        bike = {"bike_make": "ZORVA", "bike_model": "ONE", "bike_colour": colour}
        day = datetime(2020, 1, 1) + timedelta(record_id)
        return make_theft(_id=record_id, occ_date=day, **bike, **overrides)

    def checkpoint_spy(lookup_df):
        lookup_sizes.append(lookup_df.count())
        return checkpointed(lookup_df)

    lookup_sizes = []
    monkeypatch.setattr(joins, "checkpointed", checkpoint_spy)
    records = [
        make_report(record_id, colour)
        for record_id in range(100)
        for colour in ("RED", "BLUE")
    ]
    records.append(make_report(50, primary_offence="FOUND ABANDONED"))
    matched_df = match_found_bikes(thefts(spark, records), matches=3)
    expected = [(1, 49, 50), (2, 48, 50), (3, 47, 50)]
    assert_same_rows(
        matched_df.select("match_rank", "stolen_id", "candidates"), expected
    )
    assert max(lookup_sizes) == 4
    assert not re.search(
        r"Exchange hashpartitioning.*bike_make", final_plan(matched_df)
    )


@pytest.mark.parametrize("days", [3, 200])
def test_match_found_bikes_handles_nulls_duplicates_and_reused_ids(
    spark, tmp_path, days
):
    rng = random.Random(days)
    dates = [
        datetime(2020, 1, 1) + timedelta(hours=6 * step) for step in range(4 * days)
    ]
    records = [
        make_theft(
            _id=rng.choice([None, *rng.sample(range(-50, 400), 9)]),
            occ_date=rng.choice([None, *rng.sample(dates, 9)]),
            primary_offence=rng.choice(
                [*FOUND_BIKE_OFFENCES, None, *["BREAK-IN"] * 12]
            ),
            status=rng.choice(["RECOVERED", "stolen", None, *["STOLEN"] * 20]),
            bike_make=rng.choice(["ZORVA", " zorva ", "VELO", None]),
            bike_model=rng.choice(["ONE", "one", "One", " ", str(rng.randrange(60))]),
            bike_colour=rng.choice(["RED", "red", "Red", "BLUE", ""]),
        )
        for _ in range(3000)
    ]
    folder = samples.write_data_dir(tmp_path, {"thefts": records + records[:500]})
    assert_matches_sql(
        match_found_bikes(read_thefts(spark, folder)), MATCH_FOUND_BIKES, folder
    )
