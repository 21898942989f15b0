"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from spokewatch.llm import jaccard, queries, sql_checks
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, words


def replace_random_words(base, num_edits, rng):
    """Return ``base`` with random substitutions, using only two new words so edits can coincide."""
    edited = list(base)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(["p", "q"])
    return edited


def make_near_duplicate_documents():
    """Build star and chain clusters and nested texts, with many similarities near the threshold."""
    rng, texts = random.Random(3), []
    for seed in range(12):
        base = words(rng.randint(30, 90), seed)
        texts += [
            replace_random_words(base, rng.randrange(4), rng)
            for _ in range(rng.choice([3, 40]))
        ]
        for _ in range(10):
            base = replace_random_words(base, 1, rng)
            texts.append(base[: len(base) - rng.randrange(6)])
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(("width", "percent", "members"), [(4, 85, 64), (5, 80, 2)])
def test_clusters_match_brute_force_for_any_group_size(
    spark, monkeypatch, width, percent, members
):
    monkeypatch.setattr(jaccard, "MAX_MEMBERS", members)
    monkeypatch.setattr(jaccard, "SETS_PER_SALT", 4 * members)
    boundary_doc = words(100 + width - 1, "tie")
    long_doc = words(60_000, "long")
    edge_cases = [
        " ".join(boundary_doc),
        " ".join(boundary_doc[: percent + width - 1]),
        " ".join(boundary_doc[-(percent + width - 2) :]),
        " ".join(long_doc),
        " ".join(long_doc[3000:]),
        *("One  TWO", "one\ttwo\n", "two one", "one two three", "É", "é", "one\xa0two"),
    ]
    docs = (
        make_near_duplicate_documents()
        + list(enumerate(edge_cases, 5000))
        + make_edge_case_documents()
    )
    actual = jaccard.cluster_near_duplicates(documents(spark, docs), width, percent)
    assert_same_rows(actual, brute_force.find_similarity_clusters(docs, width, percent))


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_MEMBERS", 3)
    docs = make_near_duplicate_documents() + make_edge_case_documents()
    sets, adjacency = brute_force.links(docs, 5, 80)
    neighbours = [
        {sets[i] for i in rows} - {shingles} for shingles, rows in zip(sets, adjacency)
    ]
    expected = [(doc_id, len(linked)) for (doc_id, _), linked in zip(docs, neighbours)]
    assert_same_rows(jaccard.count_links(documents(spark, docs)), expected)


def test_candidate_pairs_scale_linearly_with_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_MEMBERS", 4)
    pair_counts, original = [], jaccard._side_by_side

    def record_pair_count(pairs, groups):
        pair_counts.append(pairs.count())
        return original(pairs, groups)

    monkeypatch.setattr(jaccard, "_side_by_side", record_pair_count)
    base = words(200, "template")
    docs = [
        (n, " ".join([*base[: n % 200], f"own{n}", *base[n % 200 :]]))
        for n in range(1200)
    ]
    deduplicated = jaccard.drop_near_duplicates(
        documents(spark, docs + make_edge_case_documents())
    )

    assert sum(pair_counts) <= 1200 / 3
    assert deduplicated.columns == documents(spark, []).columns
    expected = {docs[0], *make_edge_case_documents()} - {
        (None, generate_text(90, "one text"))
    }
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    clusters = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_sql(clusters, sql_checks.NEAR_DUPLICATE_CLASSES, data_dir)
