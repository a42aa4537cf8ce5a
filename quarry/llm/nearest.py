"""Approximate nearest neighbours with an inverted multi-index.

Each vector is quantised in two halves, with a codebook for each half, and the
pair of centroids is its cell. A query visits cells in order of their summed
distances, taken from a heap, until they hold a given share of the rows; those
rows are then ranked by their exact distance. Rows and queries meet in blocks,
so a cell with many vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

CENTROIDS = 32
SAMPLE_ROWS = 10_000
# Queries that are sent to all executors at once; more are searched in further passes.
QUERY_BLOCK = 4096


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Codebook of up to k centroids by k-means."""
    points = np.unique(points, axis=0)
    if len(points) <= k:
        return points
    centroids = points[np.random.default_rng(0).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        near = _nearest(points, centroids)
        for i in range(k):
            if (near == i).any():
                centroids[i] = points[near == i].mean(axis=0)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids in ascending order of the sum of their distances."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(heap, (first[a[i]] + second[b[j]], i, j))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors that can be searched, as (id, v): complete, finite and not all zero."""
    v = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.6, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the Euclidean distance.

    Queries are rows of the same kind and are not their own neighbours. Each
    visits cells with ``share`` of the rows, and k at least; ties go to the
    smaller id. Vectors that are NULL, zero, of an unusual length, or hold NULL
    or non-finite components take no part, as rows or queries.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_col, vector_col)
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions, total = (lengths["size"], lengths["count"]) if lengths else (2, 0)
    rows = stored(rows.where(F.size("v") == dimensions), "vectors")
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(1_000_000 * min(1, SAMPLE_ROWS / max(1, total)))
    sample = rows.where(draw).collect()
    points = np.array([r.v for r in sample], float).reshape(-1, dimensions)
    half = dimensions // 2
    books = [_centroids(points[:, :half], CENTROIDS), _centroids(points[:, half:], CENTROIDS)]
    if not len(points):
        books = [np.zeros((1, half)), np.zeros((1, dimensions - half))]
    sent_books = spark.sparkContext.broadcast(books)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), dimensions)
            a, b = (_nearest(part, book) for part, book in zip((x[:, :half], x[:, half:]), sent_books.value, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(a * len(sent_books.value[1]) + b)], ["id", "v", "cell"])

    id_type = rows.schema["id"].dataType.simpleString()
    index = stored(rows.mapInArrow(quantise, f"id {id_type}, v array<double>, cell long"), "multi-index")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for r in index.groupBy("cell").count().collect():
        sizes[r.cell] = r["count"]
    wanted = _usable(queries, id_col, vector_col).where(F.size("v") == dimensions)
    ids = np.array([r.id for r in sample])
    found, block = None, []
    for r in wanted.toLocalIterator():
        block.append(r)
        if len(block) == QUERY_BLOCK:
            found, block = _searched(index, block, books, sizes, points, ids, k, share, found), []
    found = _searched(index, block, books, sizes, points, ids, k, share, found)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _searched(index: DataFrame, block: list, books: list[np.ndarray], sizes: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, share: float, before: DataFrame | None) -> DataFrame:
    """Candidates of a block of queries from each task, added to those of earlier blocks."""
    dimensions, half = points.shape[1], books[0].shape[1]
    q = np.array([r.v for r in block], float).reshape(-1, dimensions)
    query_ids = np.array([r.id for r in block])
    visits, reach = np.zeros((len(q), len(sizes)), bool), np.full(len(q), np.inf)
    for i, x in enumerate(q):
        goal, held = max(share * sizes.sum(), k + 1), 0
        for a, b in cells_by_distance(((books[0] - x[:half]) ** 2).sum(axis=1), ((books[1] - x[half:]) ** 2).sum(axis=1)):
            cell = a * len(books[1]) + b
            visits[i, cell] = True
            held += sizes[cell]
            if held >= goal:
                break
        # The k-th nearest visited row of the sample bounds the distance of any row among the k nearest visited.
        cell_of = _nearest(points[:, :half], books[0]) * len(books[1]) + _nearest(points[:, half:], books[1]) if i == 0 else cell_of
        near = np.sqrt(((points - x) ** 2).sum(axis=1))[visits[i, cell_of] & (ids != query_ids[i])]
        if len(near) >= k:
            reach[i] = np.partition(near, k - 1)[k - 1] * (1 + 1e-9)
    sent = index.sparkSession.sparkContext.broadcast((query_ids, q, visits, reach))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, q, visits, reach = sent.value
        for batch in batches:
            x, cells = _matrix(batch.column("v"), dimensions), batch.column("cell").to_numpy()
            own = np.array(batch.column("id").to_pylist())
            rough = (x**2).sum(axis=1) + (q**2).sum(axis=1)[:, None] - 2 * q @ x.T
            near = (rough <= (reach**2)[:, None] + 1e-6 * (1 + rough)) & visits[:, cells] & (query_ids[:, None] != own)
            out = []
            for i in np.flatnonzero(near.any(axis=1)):
                at = np.flatnonzero(near[i])
                score = np.sqrt(((x[at] - q[i]) ** 2).sum(axis=1))
                best = np.lexsort((own[at], score))[:k]
                out += [(query_ids[i].item(), own[at[j]].item(), float(score[j])) for j in best]
            columns = list(zip(*out, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.column("id").type), pa.array(columns[1], batch.column("id").type), pa.array(columns[2], pa.float64())], ["query_id", "id", "score"])

    id_type = index.schema["id"].dataType.simpleString()
    found = index.mapInArrow(search, f"query_id {id_type}, id {id_type}, score double")
    return before.union(found) if before is not None else found
