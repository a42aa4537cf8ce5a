"""Compressing vectors to one byte for each of their parts, with codebooks improved by Lloyd's rounds.

A vector is cut into parts, and each part is replaced by the nearest entry of
its position's codebook. A round assigns all parts and then moves every entry
to the mean of its parts. Most entries soon stop moving, and the rounds use it:
each row keeps its entries and their exact distances in a stored table. Where a
part's entry has not moved, its distance still holds and only moved entries are
compared with it; where it has moved, the part is compared with all entries.

Everything is computed in whole numbers, so the result does not depend on how
rows are spread over tasks. Only codebooks and their sums pass the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.llm.storage import stored
from quarry.llm.whole_vectors import products, usual_length, whole_rows

#: A codebook for each part position, with one entry in each row.
Books = list[np.ndarray]


def _edges(length: int, parts: int) -> np.ndarray:
    """Where the parts begin and end; equal parts if the length allows."""
    return np.linspace(0, length, parts + 1).astype(int)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * products(x, entries)


def assign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> None:
    """Bring the entry (``code``) and squared distance (``error``) of each part in line with the ``moved`` entries."""
    stale = moved[code]
    if stale.any():
        far = _distances(x[stale], entries)
        code[stale] = far.argmin(axis=1)
        error[stale] = far.min(axis=1)
    active = np.flatnonzero(moved)
    if len(active) and not stale.all():
        fresh = np.flatnonzero(~stale)
        far = _distances(x[fresh], entries[active])
        near, new = far.min(axis=1), active[far.argmin(axis=1)]
        closer = (near < error[fresh]) | (near == error[fresh]) & (new < code[fresh])
        code[fresh[closer]], error[fresh[closer]] = new[closer], near[closer]


def part_codes(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, Books]:
    """Rows with ``code`` (binary, an entry's index for each part) and ``errors`` (squared distances), and the codebooks.

    Components become ``floor(256 * x)``. The codebooks start from the parts of
    the ``entries`` (256 at most) smallest ids, in ascending order; NULL ids
    come last, and of rows with one id the smaller vector comes first. Each
    round moves an entry to the floor of its parts' mean; entries without parts
    stay, and ties go to the lower index. Rows whose vector is NULL, of an
    unusual length, or holds NULL or non-finite components are left out. All
    other columns stay, but for ones named ``code`` or ``errors``.
    """
    length = usual_length(vectors, vector_col)
    edges = _edges(length, parts)
    carried = [f for f in vectors.schema if f.name not in ("code", "errors")]
    schema = T.StructType([*carried, T.StructField("code", T.BinaryType()), T.StructField("errors", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)
    spark = vectors.sparkSession

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(whole_rows(batch.column(vector_col), length)[0]))

    def assigned(rows: DataFrame, books: Books, moved: list[np.ndarray]) -> DataFrame:
        sent = spark.sparkContext.broadcast((books, moved))

        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books, moved = sent.value
            for batch in batches:
                kept, x = whole_rows(batch.column(vector_col), length)
                batch = batch.filter(pa.array(kept))
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                error = batch.column("errors").flatten().to_numpy(zero_copy_only=False).reshape(-1, parts).copy()
                for p in range(parts if len(x) else 0):
                    assign(x[:, edges[p] : edges[p + 1]], books[p], moved[p], code[:, p], error[:, p])
                codes = pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())
                errors = pa.FixedSizeListArray.from_arrays(pa.array(error.ravel()), parts).cast(pa.list_(pa.int64()))
                yield ta.replaced(batch, {"code": codes, "errors": errors}, arrow)

        return rows.mapInArrow(update, schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each component of each entry, the number of parts and their sum within the task."""
        count, total = np.zeros((parts, entries), np.int64), np.zeros((length, entries), np.int64)
        for batch in batches:
            _, x = whole_rows(batch.column(vector_col), length)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                count[p] += np.bincount(code[:, p], minlength=entries)
                for i in range(edges[p], edges[p + 1]):
                    np.add.at(total[i], code[:, p], x[:, i])
        component, entry = np.indices(total.shape)
        n = np.repeat(count, np.diff(edges), axis=0)
        used = n > 0
        yield pa.RecordBatch.from_arrays([pa.array(a[used]) for a in (component, entry, n, total)], ["component", "entry", "n", "total"])

    rows = vectors.select(*(F.col(f"`{f.name}`") for f in carried))
    if not length:
        return rows.limit(0).select("*", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("array<bigint>").alias("errors")), [np.zeros((0, 0), np.int64)] * parts
    first = rows.select(id_col, vector_col).mapInArrow(usable, rows.select(id_col, vector_col).schema)
    first = first.orderBy(F.asc_nulls_last(id_col), vector_col).limit(entries).toArrow()
    _, start = whole_rows(first.column(vector_col).combine_chunks(), length)
    books = [start[:, edges[p] : edges[p + 1]] for p in range(parts)]
    moved = [np.ones(len(start), bool)] * parts
    zeros = F.lit(bytes(parts)).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("errors")
    state = rows.select("*", *zeros)
    for _ in range(rounds if len(start) else 0):
        state = stored(assigned(state, books, moved), "part-codes")
        means = [b.copy() for b in books]
        found = state.select(vector_col, "code").mapInArrow(sums, "component long, entry long, n long, total long")
        for r in found.groupBy("component", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            p = int(np.searchsorted(edges, r.component, side="right")) - 1
            means[p][r.entry, r.component - edges[p]] = r.total // r.n
        moved = [(new != old).any(axis=1) for new, old in zip(means, books, strict=True)]
        books = means
    return assigned(state, books, moved), books
