"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so that K centroids for a
half give K * K cells.  A query visits cells by rising sum of its two centroid
distances, taken from a heap, until they hold a given share of all vectors.
The vectors in those cells are ranked by their true distance.

Vectors and queries are dealt into blocks by a hash, and each pair of blocks
is one task's work, so no common cell or vector burdens a single task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTROIDS = 64
#: The centroids are fitted to at most so many vectors; every vector is indexed.
FIT_ROWS = 20_000
#: Share of all vectors that the visited cells hold at least.
PROBE = 0.5
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000


def usable(vectors: DataFrame) -> DataFrame:
    """Different (vec_id, embedding) rows whose vectors are not NULL, not zero, of finite numbers and of the most common length."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("embedding") == (length[0].n if length else 0)).distinct()


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; fewer than ``k`` if there are fewer different vectors."""
    centres = np.unique(sample, axis=0)
    centres = centres[np.random.default_rng(7).permutation(len(centres))[:k]]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(1)
        held = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def visit_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: float) -> list[int]:
    """Cells by rising sum of the distances to their two centroids, until they hold ``enough`` vectors."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, total = [(0.0, 0, 0)], {(0, 0)}, [], 0
    while heap and total < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if held[cell]:
            cells.append(cell)
            total += int(held[cell])
        for at in ((i + 1, j), (i, j + 1)):
            if at[0] < len(rows) and at[1] < len(columns) and at not in seen:
                seen.add(at)
                heapq.heappush(heap, (first[rows[at[0]]] + second[columns[at[1]]], *at))
    return cells


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, probe: float = PROBE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest vectors found, by Euclidean distance, ties to the smaller vec_id.

    Both inputs have vec_id and embedding.  A query doesn't find its own
    vec_id.  Vectors that are NULL, zero or hold a NULL or non-finite number
    take no part.  Of equal vectors only the k + 1 smallest ids can be among
    the nearest, and only they are indexed.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    queries = queries.select("vec_id").distinct().join(vectors, "vec_id")
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    kept = vectors.withColumn("_at", F.row_number().over(equal)).where(F.col("_at") <= k + 1).drop("_at")
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toPandas()["embedding"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.array(sample.tolist(), np.float64)
    half = max(fitted.shape[1] // 2, 1)
    centres = spark.sparkContext.broadcast([fit_centroids(fitted[:, :half], CENTROIDS), fit_centroids(fitted[:, half:], CENTROIDS)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = centres.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("embedding"))
                cell = _distances(x[:, :half], one).argmin(1) * len(two) + _distances(x[:, half:], two).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], names=["vec_id", "embedding", "cell"])

    index = kept.mapInArrow(place, "vec_id long, embedding array<float>, cell int")
    sizes = {r.cell: r["count"] for r in index.groupBy("cell").count().collect()}  # at most CENTROIDS ** 2 rows
    held = spark.sparkContext.broadcast(np.array([sizes.get(i, 0) for i in range(CENTROIDS**2)]))
    total = sum(sizes.values())
    blocks, chunks = -(-total // BLOCK_ROWS), -(-queries.count() // QUERY_ROWS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = centres.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("embedding"))
                cells = [visit_cells(a, b, held.value, max(probe * total, 20 * k)) for a, b in zip(_distances(x[:, :half], one), _distances(x[:, half:], two), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=["vec_id", "embedding", "cells"])

    def deal(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(m, 1) - 1))))

    def rank(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if entries.num_rows and asked.num_rows:
            entries = entries.sort_by("cell")
            x, ids, cell = _matrix(entries.column("embedding")), entries.column("vec_id").to_numpy(), entries.column("cell").to_numpy()
            starts = np.searchsorted(cell, np.arange(CENTROIDS**2 + 1))
            for q, y, cells in zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("embedding")), asked.column("cells").to_pylist(), strict=True):
                at = np.concatenate([np.arange(starts[c], starts[c + 1]) for c in cells])
                at = at[ids[at] != q]
                score = np.sqrt(((x[at] - y) ** 2).sum(1))
                best = np.lexsort((ids[at], score))[:k]
                for name, values in (("query_id", np.full(len(best), q)), ("vec_id", ids[at][best]), ("score", score[best])):
                    found[name].append(values)
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({n: np.concatenate([np.zeros(0, kinds[n]), *v]).astype(kinds[n]) for n, v in found.items()})

    entries = deal(index, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    asked = deal(queries.select("vec_id", "embedding").mapInArrow(visit, "vec_id long, embedding array<float>, cells array<int>"), "chunk", chunks, "block", blocks)
    pairs = entries.cogroup(asked.groupBy("block", "chunk")).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
