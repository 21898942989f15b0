"""Connected components of a graph given as an edge list.

The graph is shrunk by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into the neighbour with the smallest hash. Each pass
removes a constant fraction of the nodes in expectation, regardless of graph diameter, and uses only
aggregations and equi-joins, so no adjacency list is ever collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.sources.scratch import materialize

# At or below this edge count, single-task union-find is faster than further contraction passes.
MAX_FINISHING_EDGES = 200_000


def build_star_edges(rows: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same ``keys``.

    Each node is linked to its group's smallest node, so a group of n needs n - 1 edges rather than
    all pairs. Singleton groups, usually the vast majority, are filtered out before the join.
    """
    hubs_df = (
        rows.groupBy(*keys)
        .agg(*aliased_columns(hub=f"min({node})", last=f"max({node})"))
        .filter("hub <> last")
        .drop("last")
    )
    return join_lookup(rows, hubs_df, keys).selectExpr(f"{node} AS a", "hub AS b")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge ``(a, b)`` to another node.

    Each component is labelled with an arbitrary one of its nodes.
    """
    contractions: list[DataFrame] = []
    edges_df = _deduplicate_edges(edges_df)
    while edges_df.count() > MAX_FINISHING_EDGES:
        targets_df = _merge_targets(edges_df, seed=len(contractions))
        contractions.append(targets_df)
        for endpoint in ("a", "b"):
            edges_df = join_lookup(
                edges_df, targets_df.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        edges_df = _deduplicate_edges(edges_df.selectExpr("new_a AS a", "new_b AS b"))
    labels_df = _label_with_union_find(edges_df)
    for targets_df in reversed(contractions):
        joined_df = join_lookup(
            targets_df, labels_df.toDF("target", "component"), ["target"], "left"
        )
        component = aliased_columns(component="coalesce(component, target)")
        labels_df = materialize(joined_df.select("node", *component))
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())


def _merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the member of its closed neighbourhood with the smallest hash."""
    candidate_expr = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{candidate_expr} AS offer"
    )
    target_expr = f"min_by(offer, xxhash64({seed}, offer))"
    return materialize(
        candidates_df.groupBy("node").agg(*aliased_columns(target=target_expr))
    )


def _label_with_union_find(edges_df: DataFrame) -> DataFrame:
    """Label the remaining graph (at most ``MAX_FINISHING_EDGES`` edges) using union-find."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(b)] = find_root(a)
        if parents:
            nodes = list(parents)
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    schema = edges_df.toDF("node", "component").schema
    return materialize(edges_df.coalesce(1).mapInArrow(label_partition, schema))
