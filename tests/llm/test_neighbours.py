"""Test the inverted multi-index against exhaustive search."""

import math
from dataclasses import replace

import numpy as np

from spokewatch.llm import neighbours, queries
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import create_df, stored


def create_vectors_df(spark, records):
    return create_df(spark, list(records), "vec_id long, embedding array<double>")


def test_traversal_yields_each_cell_once_ordered_by_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = neighbours.Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    dists_a, dists_b = codebooks.distances(query[None])
    assert (
        list(codebooks.traverse(query))
        == np.argsort((dists_a.T + dists_b).ravel()).tolist()
    )


def test_clustered_data_needs_small_scan_fraction_and_skewed_cell_is_sharded(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_SHARD_ENTRIES", 200)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 25)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 9))[rng.integers(40, size=3000)]
    points += rng.normal(0, 0.1, points.shape)
    points[1000:2000] = points[0]
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    query_vectors = vectors.filter("vec_id % 50 = 0")
    index = neighbours.build_index(vectors)

    assert index.cell_sizes.sum() == 3000 and index.share < 0.1
    assert (
        index._sharded().groupBy("shard").count().agg({"count": "max"}).first()[0] < 300
    )
    expected = brute_force.find_nearest_neighbours(
        dict(enumerate(points)), range(0, 3000, 50)
    )
    assert_same_rows(replace(index, share=1.0).search(query_vectors), expected)
    assert index.recall(query_vectors) >= 0.95


def test_duplicate_vectors_are_pruned_to_smallest_ids(spark):
    points = {n: [1.0, 1.0 if n >= 5 else n + 2.0] for n in range(400)}
    vectors = create_vectors_df(spark, points.items())
    index = neighbours.build_index(vectors)
    assert index._contenders(3).cell_sizes.sum() == 5 + 4
    assert_same_rows(
        index.search(vectors, k=3),
        brute_force.find_nearest_neighbours(points, points, k=3),
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {4: [1.0, 0.0], 3: [0.0, 1.0], 2: [0.0, -1.0], 1: [1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    records = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    vectors = create_vectors_df(spark, [*records, (3, [5.0, 5.0])])
    actual = neighbours.build_index(vectors).search(vectors)
    assert_same_rows(actual, brute_force.find_nearest_neighbours(valid, valid))


def test_empty_index_returns_no_rows(spark):
    assert (
        neighbours.build_index(create_vectors_df(spark, []))
        .search(create_vectors_df(spark, [(1, [1.0])]))
        .isEmpty()
    )


def test_query_has_high_recall_and_exact_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = dict(stored(data_dir, "embeddings", "vec_id", "embedding"))
    exact = list(
        brute_force.find_nearest_neighbours(
            vectors, [n for n in vectors if n % 100 == 0]
        )
    )
    actual = queries.nearest_vectors(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in exact])
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )
    for row in actual:
        assert math.isclose(
            row.score, math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
