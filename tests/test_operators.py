"""Test the shared operators against brute-force reference implementations."""

import random
from collections import Counter

import pytest

from spokewatch.operators import components, joins
from spokewatch.operators.merge import latest, filter_new_rows, row_digest
from spokewatch.operators.ranks import values_at_ranks, with_previous
from spokewatch.session import overridden
from tests.compare import assert_same_rows, final_plan, rows


def brute_force_components(edges):
    groups = []
    for edge in edges:
        if edge[0] != edge[1]:
            overlapping = [group for group in groups if group & set(edge)]
            groups = [group for group in groups if group not in overlapping]
            groups.append(frozenset(edge).union(*overlapping))
    return set(groups)


@pytest.mark.parametrize("finishing_edges", [0, 100, 10**6])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, monkeypatch, finishing_edges
):
    monkeypatch.setattr(components, "MAX_FINISHING_EDGES", finishing_edges)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1001 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(5000, 5000), (1, 0), (1, 0)]
    labels = rows(
        components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    actual = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert actual == brute_force_components(edges)
    assert len(labels) == sum(map(len, actual))


def test_large_group_produces_star_edges_instead_of_all_pairs(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS node", "IF(id < 1000, 0, id) AS key"
    )
    edges_df = components.build_star_edges(members_df, "node", ["key"]).filter("a <> b")
    assert_same_rows(edges_df, [(node, 0) for node in range(1, 1000)])


def test_values_at_ranks_finds_exact_tertiles_with_ties_and_a_null_group(spark):
    rng = random.Random(3)
    choice = rng.choice
    data = [
        (choice([None, "a", "b"]), choice([50, rng.randrange(99)])) for _ in range(700)
    ]
    data.append(("alone", 4))
    tertiles_df = values_at_ranks(
        spark.createDataFrame(data, "key string, value int"),
        keys=["key"],
        order=["value"],
        bucket="value div 7",
        wanted="below * 3 < total AND through * 3 >= total",
    )
    groups = {
        key: sorted(value for row_key, value in data if row_key == key)
        for key, _ in data
    }
    expected = [
        (key, values[(len(values) + 2) // 3 - 1]) for key, values in groups.items()
    ]
    assert_same_rows(tertiles_df.select("key", "value"), expected)


def test_with_previous_matches_window_lag(spark):
    rng = random.Random(4)
    data = [
        (rng.choice([1, 1, rng.randrange(60)]), step, rng.choice([None, "x", "y"]))
        for step in rng.sample(range(3000), 500)
    ]
    df = spark.createDataFrame(data, "key int, step int, value string")
    expected_df = df.selectExpr(
        "*", "lag(struct(value)) OVER (PARTITION BY key ORDER BY step)"
    )
    bucketed_df = with_previous(
        df, ["key"], ["step"], ["step div 5", "step div 25"], ["value"]
    )
    assert Counter(rows(bucketed_df)) == Counter(rows(expected_df))


def test_latest_keeps_entire_row_including_nulls(spark):
    versions = [("x", 1, 1), (None, 1, 2), ("y", 2, 1)]
    df = spark.createDataFrame(versions, "v string, k int, n int")
    latest_df = latest(df, ["k"], ["n"], seen="count(*)")
    assert_same_rows(latest_df, [(None, 1, 2, 2), ("y", 2, 1, 1)])


def test_filter_new_rows_distinguishes_nulls_and_empty_strings_per_column(spark):
    existing_df = spark.createDataFrame(
        [("a", None), ("a", None), ("b", "")], "x string, y string"
    )
    incoming_rows = [("a", None), (None, "a"), (None, "a"), ("b", None)]
    incoming_df = spark.createDataFrame(incoming_rows, existing_df.schema)
    new_df = filter_new_rows(incoming_df, existing_df.select(row_digest(existing_df)))
    assert_same_rows(new_df, [(None, "a"), ("b", None)])


def test_row_digest_depends_on_values_not_column_layout(spark):
    def compute_digest(*columns):
        df = spark.range(1).selectExpr(*columns)
        return df.select(row_digest(df)).first()[0]

    noon = "TIMESTAMP_NTZ '2020-01-01 12:00:00"
    assert compute_digest("0D AS a", "'x' AS b") == compute_digest(
        "'x' AS b", "string(NULL) AS c", "-0D AS a"
    )
    assert compute_digest(f"{noon}' AS a") != compute_digest(f"{noon}.000001' AS a")


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)

    def get_join_plan(width):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        return final_plan(joins.join_lookup(spark.range(99), lookup_df, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(2000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_splits_hot_keys(
    spark, without_broadcasts, how
):
    facts_df = spark.range(0, 24_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 24_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))

    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = rows(joined_df.selectExpr("key", "spark_partition_id()"))
    assert max(Counter(key_partitions).values()) <= 8000 / 2
