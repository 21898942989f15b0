"""Approximate nearest neighbour search with an inverted multi-index.

Based on Babenko and Lempitsky, "The inverted multi-index", 2012. Each half of a vector is quantised
with its own codebook, and the pair of codes identifies the vector's cell. A query probes cells in
order of their summed subvector distances until it has enough candidates, which are then reranked by
exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from spokewatch.llm.batches import lengths_to_offsets, iter_rows, concat_ranges
from spokewatch.llm.frames import bounded_sample, map_rows, written

# Codebook size scales with the row count to target this many entries per cell, up to 2**20 cells.
ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 15

# A task holds one shard of entries and one block of queries in memory at a time. Within these
# limits, shards are sized so that there is one per task.
MIN_SHARD_ENTRIES, MAX_SHARD_ENTRIES = 512, 16384
QUERIES_PER_BLOCK = 8192

CALIBRATION_QUERIES = 200
MIN_CANDIDATES_PER_NEIGHBOUR = 20

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first (``front``) and second (``back``) half of the vectors."""

    front: np.ndarray
    back: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of each vector to that half's centroids."""
        front, back = np.hsplit(vectors, [self.front.shape[1]])
        return _squared_distances(front, self.front), _squared_distances(
            back, self.back
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        front_dists, back_dists = self.distances(vectors)
        return front_dists.argmin(axis=1) * len(self.back) + back_dists.argmin(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, using the multi-sequence algorithm."""
        front_dists, back_dists = (dists[0] for dists in self.distances(query[None]))
        rows, columns = (
            np.argsort(dists, kind="stable").tolist()
            for dists in (front_dists, back_dists)
        )
        front_dists, back_dists = (
            front_dists[rows].tolist(),
            back_dists[columns].tolist(),
        )
        frontier = [(front_dists[0] + back_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (front_dists[i + 1] + back_dists[0], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(frontier, (front_dists[i] + back_dists[j + 1], i, j + 1))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over materialized ``entries`` (``vec_id``, ``vector``, ``cell``).

    ``share`` is the fraction of entries reranked per query. A value of 1 makes the search exhaustive.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    share: float

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

        The output columns are ``query_id``, ``rank`` (1-based, ties broken by smaller id),
        ``vec_id`` and ``score`` (the exact Euclidean distance). Queries that would be invalid as
        index entries are dropped, and the rest are deduplicated by id.
        """
        dimensions = self.codebooks.front.shape[1] + self.codebooks.back.shape[1]
        queries = written(
            _deduplicate_by_id(
                _filter_valid_vectors(queries).filter(size("vector") == dimensions)
            )
        )
        num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
        block_id = pmod(F.hash("vec_id"), lit(num_blocks))
        index = self._contenders(k)
        probes = index._probes(queries, k).withColumn("block", block_id)
        entries = index._sharded().selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )

        def rerank(shard_probes: pa.Table, shard_entries: pa.Table) -> pa.Table:
            return _rerank(shard_probes, shard_entries, k)

        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            probes.groupBy("shard", "block")
            .cogroup(entries.groupBy("shard", "block"))
            .applyInArrow(rerank, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of :meth:`search`, or 1 if there are no true neighbours."""
        exact = replace(self, share=1.0).search(queries, k).select("query_id", "vec_id")
        joined = exact.join(self.search(queries, k), ["query_id", "vec_id"], "left")
        return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1)").first()[0]

    def _contenders(self, k: int) -> MultiIndex:
        """Return an index without the duplicate vectors that cannot be in any query's top ``k``.

        Identical vectors tie for every query, so only their ``k + 1`` smallest ids are needed.
        Spark applies this limit in each task before the shuffle. Without it, every query in a large
        group of duplicates would rerank the entire group.
        """
        duplicate_rank = row_number().over(
            Window.partitionBy("cell", "vector").orderBy("vec_id")
        )
        ranked = self.entries.withColumn("place", duplicate_rank)
        entries = written(ranked.filter(col("place") <= k + 1).drop("place"))
        return replace(
            self,
            entries=entries,
            cell_sizes=_count_entries_per_cell(entries, self.codebooks),
        )

    def _shard_size(self) -> int:
        num_partitions = int(
            self.entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(
            max(self.cell_sizes.sum() // num_partitions + 1, MIN_SHARD_ENTRIES),
            MAX_SHARD_ENTRIES,
        )

    def _sharded(self) -> DataFrame:
        """Assign entries to shards. Cells are laid out contiguously, so a large cell spans many shards."""
        sizes = self.cell_sizes
        offsets = lengths_to_offsets(self.cell_sizes)
        shard_size = self._shard_size()

        @arrow_udf("long")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cells = cells.to_numpy()
            return pa.array(
                (offsets[cells] + hashes.to_numpy() % sizes[cells]) // shard_size
            )

        return self.entries.withColumn(
            "shard", assign_shard("cell", xxhash64("vec_id"))
        )

    def _probes(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and probed shard, listing the cells to search in that shard."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        offsets = lengths_to_offsets(self.cell_sizes)
        target_candidates = max(
            self.share * sizes.sum(), MIN_CANDIDATES_PER_NEIGHBOUR * k
        )
        shard_size = self._shard_size()

        def select_cells(query: np.ndarray) -> np.ndarray:
            cells, num_candidates = [], 0
            for cell in codebooks.traverse(query):
                if sizes[cell]:
                    cells.append(cell)
                    # Cap each cell's count so near-duplicates cannot exhaust the candidate budget.
                    num_candidates += min(sizes[cell], target_candidates / 10)
                    if num_candidates >= target_candidates:
                        break
            return np.sort(cells)

        def generate_probes(rows: Iterator[tuple]) -> Iterator[tuple]:
            for vec_id, query in rows:
                cells = select_cells(query)
                first_shards = offsets[cells] // shard_size
                shard_counts = (offsets[cells + 1] - 1) // shard_size - first_shards + 1
                shards, split_indices = np.unique(
                    concat_ranges(first_shards, shard_counts), return_index=True
                )
                for shard, shard_cells in zip(
                    shards, np.split(np.repeat(cells, shard_counts), split_indices[1:])
                ):
                    yield vec_id, query, shard_cells, shard

        schema = "vec_id long, vector array<double>, cells array<long>, shard long"
        return map_rows(queries, generate_probes, schema)


def build_index(
    vectors: DataFrame, recall: float = 0.97, k: int = 10, max_sample: int = 20_000
) -> MultiIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns.

    The codebooks are fitted on at most ``max_sample`` rows. A brute-force search of the same sample
    estimates the fraction of entries a query must rerank to reach the target ``recall`` at ``k``.
    This fraction is small for clustered data and large for data with no cluster structure.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or non-finite
    component, or does not have the most common dimension. For duplicate ids, the smallest vector is
    kept. Searching an empty index returns no rows.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    valid_vectors = written(
        _deduplicate_by_id(valid_vectors.filter(size("vector") == dimensions))
    )
    sampled_vectors = bounded_sample(valid_vectors, max_sample, "vec_id").toArrow()[
        "vector"
    ]
    sample = (
        _to_matrix(sampled_vectors.combine_chunks())
        if len(sampled_vectors)
        else np.zeros((1, dimensions))
    )

    num_centroids = min(math.isqrt(count // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    halves = np.hsplit(sample, [dimensions // 2])
    codebooks = Codebooks(*(_fit_kmeans(half, num_centroids) for half in halves))

    @arrow_udf("long")
    def assign_cell(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(batch)))

    entries = written(valid_vectors.withColumn("cell", assign_cell("vector")))
    rerank_fraction = _estimate_rerank_fraction(codebooks, sample, recall, k)
    return MultiIndex(
        entries, codebooks, _count_entries_per_cell(entries, codebooks), rerank_fraction
    )


def _count_entries_per_cell(entries: DataFrame, codebooks: Codebooks) -> np.ndarray:
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return sizes


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    ).filter(f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with a fixed number of Lloyd iterations. A better fit would only speed up search."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:count]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids


def _estimate_rerank_fraction(
    codebooks: Codebooks, sample: np.ndarray, recall: float, k: int
) -> float:
    """Estimate the fraction of the sample a query must scan to reach the target ``recall``."""
    sample = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    rows, columns = np.divmod(codebooks.cells(sample), len(codebooks.back))
    squared_norms = (sample**2).sum(axis=1)
    fractions = []
    for query in sample[:CALIBRATION_QUERIES]:
        front_dists, back_dists = codebooks.distances(query[None])
        cell_dists = front_dists[0, rows] + back_dists[0, columns]
        nearest = np.argsort(squared_norms - 2 * (sample @ query))[1 : k + 1]
        fractions.extend((cell_dists <= cell_dists[nearest, None]).mean(axis=1))
    return float(np.quantile(fractions, recall)) if fractions else 1.0


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each probe's ``k`` nearest entries among its cells in a single shard."""
    if len(probes) == 0 or len(entries) == 0:
        return _RESULT_SCHEMA.empty_table()
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"].combine_chunks())
    results = []
    for query_id, query, probe_cells in iter_rows(
        probes.select(["vec_id", "vector", "cells"]).to_batches()
    ):
        candidates = np.flatnonzero(np.isin(cells, probe_cells) & (ids != query_id))
        scores = np.linalg.norm(vectors[candidates] - query, axis=1)
        top_k = np.argsort(scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
