"""Nearest vectors by inner product with an inverted multi-index.

Both halves of the vectors are quantised apart, so two small sets of centroids span a fine grid of
cells. For a query, a heap yields the cells in the order of the summed inner products of their two
centroids, until the cells visited hold a set share of all vectors. The vectors there are ranked by the
exact inner product.

Vectors and queries are exchanged in blocks of bounded size: a block of vectors holds neighbouring cells
or a part of a large one, and a query goes to the blocks with cells that it visits.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.tables import checkpoint_root


@dataclass(frozen=True)
class Search:
    """Size of the index and effort of a search."""

    nearest: int = 20
    #: Centroids for each half.
    centroids: int = 16
    #: At most about this many vectors are used to place the centroids; all vectors are indexed.
    most_fitted: int = 20_000
    #: Share of all vectors in the cells that a query visits. Vectors without clusters need a large one.
    visited: float = 0.8
    block_vectors: int = 4096
    block_queries: int = 1024


def place_centroids(rows: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Centroids of k-means."""
    rng = np.random.default_rng(seed)
    centroids = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)].copy()
    for _ in range(12):
        nearest = closest(rows, centroids)
        for k in range(len(centroids)):
            if (nearest == k).any():
                centroids[k] = rows[nearest == k].mean(0)
    return centroids


def closest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of each row's nearest centroid."""
    return (2 * rows @ centroids.T - (centroids**2).sum(1)).argmax(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in the order of the summed products with their two centroids, until they hold ``wanted`` vectors."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap, seen, cells, held = [(-first[one[0]] - second[two[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i]) * len(two) + int(two[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(one) and b < len(two) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-first[one[a]] - second[two[b]], a, b))
    return cells


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of a block: ids and exact inner products. ``rough`` may be off by rounding."""
    rough = np.where(ids == query_id, -np.inf, rough)
    least = np.partition(rough, -count)[-count] if len(rough) > count else -np.inf
    near = np.flatnonzero((rough >= least - 1e-9 * max(1, abs(least) if np.isfinite(least) else 1)) & (rough > -np.inf))
    exact = (vectors[near] * query).sum(1)
    order = np.lexsort((ids[near], -exact))[:count]
    return ids[near][order], exact[order]


def nearest_neighbours(vectors: DataFrame, every: int = 20, search: Search = Search()) -> DataFrame:
    """The nearest vectors of each vector whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id and embedding. Returns query_id, rank, vec_id and score (inner product), equal
    scores in the order of vec_id. Vectors take no part if they or their id are null, if they are zero, hold
    null or non-finite values, or have another length than most. Of several rows with one vec_id, the smallest
    vector counts.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null").where(usable)
    rows = valid.groupBy("vec_id").agg(F.min("v").alias("v"))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == length.n)
    half, total = length.n // 2, length["count"]
    share = min(1.0, search.most_fitted / total)
    fitted = matrix(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).orderBy("vec_id").select("v").toArrow()["v"])
    halves = [place_centroids(part, search.centroids, k) for k, part in enumerate((fitted[:, :half], fitted[:, half:]))]

    def index(batches):
        for batch in batches:
            v = matrix(batch["v"])
            cells = closest(v[:, :half], halves[0]) * len(halves[1]) + closest(v[:, half:], halves[1])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(cells, pa.int32())], names=["vec_id", "v", "cell"])

    indexed = rows.mapInArrow(index, "vec_id long, v array<double>, cell int").checkpoint()
    sizes = np.zeros(len(halves[0]) * len(halves[1]), np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():
        sizes[cell] = n
    # Neighbouring cells share a block; a cell larger than a block is spread over several.
    first_block = (np.cumsum(sizes) - sizes) // search.block_vectors
    last_block = np.maximum(np.cumsum(sizes) - 1, 0) // search.block_vectors
    query_blocks = -(-indexed.where(F.col("vec_id") % every == 0).count() // search.block_queries)

    bounds = F.broadcast(spark.createDataFrame([(i, int(a), int(b - a + 1)) for i, (a, b) in enumerate(zip(first_block, last_block, strict=True))], "of_cell int, first_block long, n_blocks long"))
    in_blocks = indexed.join(bounds, F.col("cell") == F.col("of_cell")).select(
        (F.col("first_block") + F.pmod(F.xxhash64("vec_id"), F.col("n_blocks"))).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks - 1, 0)))).alias("query_block"), "vec_id", "v", "cell"
    )

    def route(batches):
        for batch in batches:
            v, out = matrix(batch["v"]) if batch.num_rows else np.zeros((0, length.n)), []
            for row, (a, b) in enumerate(zip(v[:, :half] @ halves[0].T, v[:, half:] @ halves[1].T, strict=True)):
                cells = np.array(visited_cells(a, b, sizes, max(search.visited * total, search.nearest + 1)))
                for block in np.unique(np.concatenate([np.arange(first_block[c], last_block[c] + 1) for c in cells])):
                    out.append((block, row, cells[(first_block[cells] <= block) & (block <= last_block[cells])].tolist()))
            take = pa.array([r for _, r, _ in out], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(b) for b, _, _ in out], pa.int64()), batch["query_block"].take(take), batch["vec_id"].take(take), batch["v"].take(take), pa.array([c for *_, c in out], pa.list_(pa.int32()))],
                names=["block", "query_block", "query_id", "q", "cells"],
            )

    asked = indexed.where(F.col("vec_id") % every == 0).select(F.pmod(F.xxhash64("vec_id"), F.lit(max(query_blocks, 1))).cast("int").alias("query_block"), "vec_id", "v")
    routed = asked.mapInArrow(route, "block long, query_block int, query_id long, q array<double>, cells array<int>")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, v, cell, q = left["vec_id"].to_numpy(), matrix(left["v"]), left["cell"].to_numpy(), matrix(right["q"])
            for query_id, query, cells, rough in zip(right["query_id"].to_pylist(), q, right["cells"].to_pylist(), q @ v.T, strict=True):
                found, score = best(query, query_id, ids, v, np.where(np.isin(cell, cells), rough, -np.inf), search.nearest)
                out.append((np.full(len(found), query_id), found, score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    keys = ("block", "query_block")
    near = in_blocks.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInArrow(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.nearest).select("query_id", "rank", "vec_id", "score")
