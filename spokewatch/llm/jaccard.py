"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021. Similar sets
are assigned to small groups, and the matrix indexes the union of each group's tokens. A set's
overlap with that union is an upper bound on its overlap with any member, so groups that fail this
bound are pruned. The grouping affects only performance, never the result.

Clustering requires only connectivity. Each group is therefore compared with one hub group first,
and then only with groups that contain sets from another cluster. The cost of a near-duplicate
cluster is linear in its size rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    monotonically_increasing_id,
)
from xxhash import xxh3_128_digest

from spokewatch.functions.sql import aliased_columns
from spokewatch.llm.expressions import null_to_empty
from spokewatch.llm.frames import wrap_with_row_key, map_rows, row_key, written
from spokewatch.llm.token_groups import MAX_MEMBERS, TokenSetGroup, hash_shingles
from spokewatch.operators.components import connected_components

# Number of smallest tokens used as a set's signatures. The set is bucketed by one of them.
NUM_SIGNATURES = 4
# A signature shared by more sets than this is salted across several tasks.
SETS_PER_SALT = 256
# A group is flushed early once its members reach this many tokens in total.
MAX_GROUP_TOKENS = 2**18

_LENGTH_FILTER = "size <= other_reach AND other_size <= reach"


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents connected by links of at least ``percent`` Jaccard similarity.

    Each document is represented by its set of ``width``-word shingles, or by a single shingle if it
    has fewer words. Text is split on ASCII whitespace and ASCII letters are lowercased; shingles
    are compared by 64-bit hash. The result has one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the cluster's smallest ``doc_id``) and ``component_size`` (its row count).

    A null, empty or blank text has no shingles and forms a singleton cluster. Rows with null ids
    are clustered normally; a cluster with only null ids has a null ``component_id``. Repeated rows
    count as exact duplicates. Empty input produces empty output.
    """
    members, clusters = _assign_clusters(docs, width, percent)
    return members.join(clusters, "class").select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by a hash of the
    text. Rows with the same id and text are deduplicated.
    """
    _, clusters = _assign_clusters(docs, width, percent)
    distinct_docs = wrap_with_row_key(docs).dropDuplicates(["row_key"])
    return distinct_docs.join(clusters, "row_key", "semi").select("row.*")


def count_links(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other similar shingle sets, per input row.

    Shingling and edge cases follow :func:`cluster_near_duplicates`. Document pairs are never
    shuffled, but unlike in clustering, all candidate groups must be compared, which takes quadratic
    time in a large cluster.
    """
    rows, sets, groups = _build_index(docs, width, percent)
    pairs = _find_cross_cluster_pairs(
        _probes(groups, percent).withColumn("class", col("group"))
    )
    pair_columns = pairs.columns
    pairs = (
        pairs.select(least(*pair_columns), greatest(*pair_columns))
        .toDF(*pair_columns)
        .distinct()
    )
    candidate_pairs = _build_self_pairs(groups).union(_side_by_side(pairs, groups))
    degrees = _compare_group_pairs(
        candidate_pairs, TokenSetGroup.degrees, percent
    ).toDF("node", "links")
    link_counts = written(
        degrees.groupBy("node")
        .agg(*aliased_columns(links="sum(links)"))
        .join(sets, "node")
    )
    rows_with_counts = rows.join(link_counts, "digest", "left")
    return rows_with_counts.select(
        "doc_id", *aliased_columns(n_links="coalesce(links, 0)")
    )


def _build_index(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row summaries, the distinct candidate sets and their groups."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = docs.select(
        "doc_id", row_key(), null_to_empty("text").cast("binary").alias("bytes")
    )
    rows = written(_summarize_shingle_sets(texts, width, percent))
    sets = written(_filter_candidate_sets(rows, percent))
    return rows, sets, written(_group_by_signature(sets, texts, width))


def _assign_clusters(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's cluster (``class``) and each cluster's id, size and representative row."""
    rows, sets, groups = _build_index(docs, width, percent)
    set_labels = sets.join(_find_components(groups, percent), "node", "left")
    set_labels = set_labels.select(
        "digest", coalesce("component", "node").alias("component")
    )
    members = written(
        rows.join(set_labels, "digest", "left").select(
            "doc_id", "row_key", "size", coalesce("component", "node").alias("class")
        )
    )
    aggregates = aliased_columns(
        component_id="min(doc_id)",
        component_size="count(*)",
        row_key="min(struct(doc_id IS NULL, doc_id, row_key)).row_key",
    )
    return members, written(members.groupBy("class").agg(*aggregates))


def _summarize_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's unique ``node`` id, set size, digest, signatures and ``low`` tokens.

    The low tokens fall in a fixed hash range, sized at twice the fraction of a set's tokens that a
    match may lack.
    """
    cutoff = min(2**64 * 2 * (100 - percent) // 100, 2**64 - 1) - 2**63

    def summarize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in rows:
            tokens = hash_shingles(text, width)
            low_tokens = tokens[: np.searchsorted(tokens, cutoff)]
            yield doc_id, key, len(tokens), xxh3_128_digest(tokens), tokens[
                :NUM_SIGNATURES
            ], low_tokens

    schema = "doc_id long, row_key binary, size long, digest binary"
    summaries = map_rows(
        texts, summarize, f"{schema}, marks array<long>, low array<long>"
    )
    return summaries.withColumn("node", monotonically_increasing_id())


def _filter_candidate_sets(rows: DataFrame, percent: int) -> DataFrame:
    """Deduplicate the sets and prune those that cannot have a match.

    A token unique to one row cannot contribute to any overlap. If the low tokens alone include too
    many unique ones, the set can be left out of the matrix. This prunes most of a typical corpus.
    """
    unique_token_counts = (
        rows.select("node", explode("low").alias("token"))
        .groupBy("token")
        .agg(*aliased_columns(node="min(node)", holders="count(*)"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(*aliased_columns(unshared="count(*)"))
    )
    return (
        rows.join(unique_token_counts, "node", "left")
        .filter(
            f"size > 0 AND 100 * (size - coalesce(unshared, 0)) >= {percent} * size"
        )
        .groupBy("digest")
        .agg(*aliased_columns(first="min(struct(row_key, node, marks))"))
        .select("digest", "first.*")
    )


def _group_by_signature(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Group sets by the smallest signature they share with another set."""
    signatures = sets.select("node", "row_key", explode("marks").alias("mark"))
    shared_signatures = written(signatures.groupBy("mark").count().filter("count > 1"))
    num_salts = f"ceil(coalesce(best.count, 1) / {SETS_PER_SALT})"
    bucketed_sets = (
        signatures.join(shared_signatures, "mark", "left")
        .groupBy("node", "row_key")
        .agg(*aliased_columns(best="min(struct(count IS NULL, mark, count))"))
        .selectExpr(
            "node",
            "row_key",
            f"xxhash64(best.mark, pmod(hash(row_key), {num_salts})) AS file",
        )
    )

    def build_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, itemgetter(0)):
            nodes, token_sets = [], []
            for _, node, text in members:
                if (
                    len(nodes) == MAX_MEMBERS
                    or sum(map(len, token_sets)) >= MAX_GROUP_TOKENS
                ):
                    yield nodes[0], *TokenSetGroup.of(nodes, token_sets)
                    nodes, token_sets = [], []
                nodes.append(node)
                token_sets.append(hash_shingles(text, width))
            yield nodes[0], *TokenSetGroup.of(nodes, token_sets)

    members = (
        texts.join(written(bucketed_sets), "row_key")
        .select("file", "node", "bytes")
        .dropDuplicates(["file", "node"])
        .repartition("file")
        .sortWithinPartitions("file", length("bytes"), "node")
    )
    array_fields = ", ".join(f"{name} array<long>" for name in TokenSetGroup._fields)
    return map_rows(members, build_groups, f"group long, {array_fields}")


def _find_components(groups: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, component)`` for every set with at least one link."""
    probes = written(_probes(groups, percent))
    initial_pairs = _build_self_pairs(groups).union(
        _side_by_side(_select_best_candidate_pairs(probes), groups)
    )
    labels = connected_components(
        _compare_group_pairs(initial_pairs, TokenSetGroup.forest, percent)
    )
    labeled_probes = probes.join(labels, "node", "left")
    labeled_probes = labeled_probes.withColumn("class", coalesce("component", "node"))
    cross_cluster_pairs = _side_by_side(
        _find_cross_cluster_pairs(labeled_probes), groups
    )
    new_edges = written(
        _compare_group_pairs(cross_cluster_pairs, TokenSetGroup.forest, percent)
    )
    return (
        labels if new_edges.isEmpty() else connected_components(new_edges.union(labels))
    )


def _probes(groups: DataFrame, percent: int) -> DataFrame:
    """Return the matrix entries that each set probes to find candidates in other groups."""
    matrix = groups.select("group", explode("tokens").alias("token"))
    shared_token_counts = written(matrix.groupBy("token").count().filter("count > 1"))
    rarest_first = aliased_columns(
        shared="sort_array(collect_list(struct(count, token))).token"
    )
    shared_tokens = (
        matrix.join(shared_token_counts, "token").groupBy("group").agg(*rarest_first)
    )

    def generate_probes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group, *fields, tokens in rows:
            yield from (
                (group, *entry)
                for entry in TokenSetGroup(*fields).probes(tokens, percent)
            )

    schema = "group long, node long, size long, token array<long>, reach array<long>"
    entries = map_rows(groups.join(shared_tokens, "group"), generate_probes, schema)
    return entries.selectExpr(
        "group", "node", "size", "inline(arrays_zip(token, reach))"
    )


def _select_best_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Pick at most one hub per group: the one with most length-filter slack on a shared token."""
    hub_sql = "struct(reach - size, group AS other_group, size AS other_size, reach AS other_reach)"
    hubs = written(probes.groupBy("token").agg(*aliased_columns(hub=f"max({hub_sql})")))
    return (
        probes.join(hubs, "token")
        .select("*", "hub.*")
        .filter(f"group <> other_group AND {_LENGTH_FILTER}")
        .groupBy("group")
        .agg(*aliased_columns(other_group="max(hub).other_group"))
    )


def _find_cross_cluster_pairs(probes: DataFrame) -> DataFrame:
    """Return all pairs of groups that may link sets in different clusters (``class``).

    For each token, the largest cluster appears only on the index side of the join, so it is never
    joined to itself. The smaller set of a link always satisfies ``size <= reach``, so two entries
    that both fail this condition are never joined either.
    """
    entries = written(
        probes.groupBy("token", "group", "class").agg(
            *aliased_columns(size="min(size)", reach="max(reach)")
        )
    )
    largest_clusters = written(
        entries.groupBy("token", "class")
        .count()
        .groupBy("token")
        .agg(
            *aliased_columns(
                largest="max(struct(count, class)).class", classes="count(*)"
            )
        )
        .filter("classes > 1")
    )
    other_fits_sql = (
        "explode(IF(size <= reach, array(true, false), array(true))) AS other_fits"
    )
    probe_side = (
        entries.join(largest_clusters, "token")
        .filter("class <> largest")
        .selectExpr("*", other_fits_sql)
    )
    index_side = entries.selectExpr(
        "token",
        "size <= reach AS other_fits",
        *(f"{name} AS other_{name}" for name in ("group", "class", "size", "reach")),
    )
    return (
        probe_side.join(index_side, ["token", "other_fits"])
        .filter(f"class <> other_class AND group <> other_group AND {_LENGTH_FILTER}")
        .filter("other_class = largest OR group < other_group")
        .select("group", "other_group")
        .distinct()
    )


def _side_by_side(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each pair to the contents of both groups. The skewed side is joined last."""
    other_groups = groups.toDF(*(f"other_{name}" for name in groups.columns))
    return (
        pairs.join(groups, "group")
        .join(other_groups, "other_group")
        .drop("group", "other_group")
    )


def _build_self_pairs(groups: DataFrame) -> DataFrame:
    return groups.select(
        *TokenSetGroup._fields,
        *(col(name).alias(f"other_{name}") for name in TokenSetGroup._fields),
    )


def _compare_group_pairs(
    pairs: DataFrame, outcome: Callable, percent: int
) -> DataFrame:
    """Apply the :class:`TokenSetGroup` method ``outcome`` to each pair, giving ``(a, b)`` rows."""

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        num_fields = len(TokenSetGroup._fields)
        for row in rows:
            yield from outcome(
                TokenSetGroup(*row[:num_fields]),
                TokenSetGroup(*row[num_fields:]),
                percent,
            )

    return map_rows(pairs, compare, "a long, b long")
