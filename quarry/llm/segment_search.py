"""Exact search for the vectors with the greatest inner products, sparing work by segment statistics.

Vectors are cut into segments, and each segment is known by its mean and its
deviation from it. By the inequality of Cauchy and Schwarz they give a lower
bound for the distance of two vectors, which is an upper bound for their inner
product:

    |q - x|^2 >= sum over segments of width * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)

Few wide segments are tried first and narrower ones on the pairs that remain.
Only pairs that could still enter a query's best are multiplied out, so the
result is exact. The score to beat starts at what a sample of the rows offers
and rises while a task works.

Every row meets every query that it cannot be ruled out for. Queries are sent
to the executors in blocks of bounded size and the rows are scanned in place,
once for each block, so no row is shuffled and no key can become hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.whole_vectors import products, usual_length, whole_rows
from quarry.plans.workspace import work_dir

#: Numbers of segments, coarse to fine.
LEVELS = (8, 32)
# Rows whose best scores a query has to beat from the start.
SAMPLE_ROWS = 4096
# Queries sent to all executors at once, and pairs of a row and a query looked at together.
QUERY_BLOCK, PAIRS = 16_384, 1 << 21


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that their product bounds the rows' inner product."""
    edges = np.unique(np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int))[:-1]
    width = np.diff(np.append(edges, x.shape[1]))
    x = x.astype(float)
    mean = np.add.reduceat(x, edges, axis=1) / np.sqrt(width)
    return np.hstack([mean, np.sqrt(np.maximum(np.add.reduceat(x**2, edges, axis=1) - mean**2, 0))])


class Asked:
    """A block of queries with the k greatest scores of each so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.x, self.k, self.floor = ids, x, k, floor
        self.levels = [(segments, statistics(x, segments)) for segments in LEVELS]
        self.slack = 1e-9 * np.linalg.norm(x, axis=1)
        self.query, self.found, self.score = np.zeros(0, np.int64), None, np.zeros(0, np.int64)

    def meet(self, x: np.ndarray, ids: np.ndarray) -> None:
        """Take in the rows that are among the greatest for a query; a query is not its own result."""
        for low in range(0, len(x), step := max(1, PAIRS // len(self.x))):
            self._meet(x[low : low + step], ids[low : low + step])

    def _meet(self, x: np.ndarray, ids: np.ndarray) -> None:
        possible = self.ids[:, None] != ids
        least = self.floor - self.slack * np.linalg.norm(x, axis=1).max()
        for segments, known in self.levels:
            possible &= known @ statistics(x, segments).T >= least[:, None]
            some = possible.any(axis=0)
            if not some.all():
                x, ids, possible = x[some], ids[some], possible[:, some]
        score = products(self.x, x)
        query, row = np.nonzero(possible & (score >= self.floor[:, None]))
        if len(query):
            self._add(query, ids[row], score[query, row])

    def _add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, score = np.append(self.query, query), np.append(self.score, score)
        ids = ids if self.found is None else np.append(self.found, ids)
        order = np.lexsort((ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, last = order[place < self.k], order[place == self.k - 1]
        self.query, self.found, self.score = query[order], ids[order], score[order]
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the greatest inner products for each query: ``query_id``, ``rank`` (from 1), ``id_col``, ``score``.

    Components become ``floor(256 * x)`` and scores are exact. Queries are rows
    of the same kind; rows with the query's id are not among its results, ties
    go to the smaller id, and a query with fewer other rows has them all.
    Vectors that are NULL, of an unusual length, or hold NULL or non-finite
    components take no part, nor do rows without an id. Each repeated row is a
    result of its own; an id that several queries share is asked once, with the
    smallest vector.
    """
    spark = vectors.sparkSession
    length = usual_length(vectors, vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("id is not null")
    id_type = rows.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = whole_rows(batch.column("v"), length)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), length).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(usable)), lists], ["id", "v"])

    def made_whole(df: DataFrame) -> DataFrame:
        return df.mapInArrow(whole, f"id {id_type}, v array<bigint>") if length else df.select("id", F.lit(None).cast("array<bigint>").alias("v")).limit(0)

    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("id is not null")
    asked = made_whole(asked).groupBy("id").agg(F.min("v").alias("v"))
    total = asked.count()
    blocks = max(1, -(-total // QUERY_BLOCK))
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "search-queries")
    sample_ids, sample = _matrix(made_whole(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)), length)

    path = work_dir(spark, "greatest-products")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    for block in range(blocks):
        query_ids, q = _matrix(asked.where(F.col("block") == block).select("id", "v"), length)
        asked_now = Asked(query_ids, q, k, np.full(len(q), -np.inf))
        if len(q):
            asked_now.meet(sample, sample_ids)
        sent = spark.sparkContext.broadcast((query_ids, q, k, asked_now.floor))
        found = rows.mapInArrow(_search(sent, length), f"query_id {id_type}, id {id_type}, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", F.col("id").alias(id_col), "score").write.mode("append").parquet(path)
    return spark.read.schema(f"query_id {id_type}, rank int, `{id_col}` {id_type}, score long").parquet(path)


def _matrix(rows: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a bounded number of rows."""
    table = rows.toArrow()
    flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.array(table.column("id").to_pylist()), flat.astype(np.int64).reshape(table.num_rows, length)


def _search(sent, length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, q, k, floor = sent.value
        if not len(q):
            return
        asked, id_type = Asked(query_ids, q, k, floor.copy()), None
        for batch in batches:
            id_type = batch.schema.field("id").type
            usable, x = whole_rows(batch.column("v"), length)
            asked.meet(x, np.array(batch.column("id").filter(pa.array(usable)).to_pylist()))
        if len(asked.query):
            columns = pa.array(query_ids[asked.query].tolist(), id_type), pa.array(asked.found.tolist(), id_type), pa.array(asked.score)
            yield pa.RecordBatch.from_arrays(list(columns), ["query_id", "id", "score"])

    return search
