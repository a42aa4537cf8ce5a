"""Removing lines that many documents share, with counts that documents can join and leave.

A reference table counts, exactly, in how many documents each line occurs.
Inserting documents adds to the counts and deleting documents subtracts, so an
incremental run can be undone. The lines at or above the limit go into cuckoo
filters, one for each shard of the hash space. Every line of the reference
table below the limit is tried against the filters too, and the few that pass
by accident are kept as exceptions: documents are then cleaned in one scan
without moving a line, and the result is exact.

Lines are known by a 64-bit hash of their content without surrounding white
space and with ASCII letters in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.llm.storage import stored

SLOTS = 4
# Keys in one shard's filter, about.
SHARD_KEYS = 1 << 18
# Keys whose filters are sent to the executors at once; more are handled in further scans.
BLOCK_KEYS = 1 << 23


class CuckooFilter:
    """Set of 64-bit keys kept as 32-bit fingerprints in one of two buckets each; keys can be deleted."""

    def __init__(self, capacity: int, table: np.ndarray | None = None):
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, capacity) / (0.8 * SLOTS)))))
        self.table = np.zeros((buckets, SLOTS), np.uint32) if table is None else table

    def _prints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = ta.mixed(keys ^ np.uint64(ta.BASE))
        return np.maximum(h >> np.uint64(32), np.uint64(1)).astype(np.uint32), (h & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (ta.mixed(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys; where both buckets are full, older fingerprints move to their other bucket."""
        prints, buckets = self._prints(keys)
        for turn in range(1000):
            if not len(prints):
                return
            order = np.argsort(buckets, kind="stable")
            prints, buckets = prints[order], buckets[order]
            nth = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = self.table[buckets] == 0
            slot = np.argmax(free & (np.cumsum(free, axis=1) == nth[:, None] + 1), axis=1)
            fits = free.sum(axis=1) > nth
            self.table[buckets[fits], slot[fits]] = prints[fits]
            prints, buckets, nth = prints[~fits], buckets[~fits], nth[~fits]
            kicks = np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)]
            at, victim = buckets[kicks], (buckets[kicks] + turn) % SLOTS
            prints[kicks], self.table[at, victim] = self.table[at, victim], prints[kicks]
            buckets = self._other(prints, buckets)
        raise OverflowError("cuckoo filter is full")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, buckets = self._prints(keys)
        return (self.table[buckets] == prints[:, None]).any(axis=1) | (self.table[self._other(prints, buckets)] == prints[:, None]).any(axis=1)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for p, b, o in zip(*(prints_buckets := self._prints(keys)), self._other(*prints_buckets), strict=True):
            at = b if (self.table[b] == p).any() else o
            self.table[at, int(np.argmax(self.table[at] == p))] = 0


def line_keys(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, hashes and emptiness of the lines, and each row's first line."""
    starts, ends, first = ta.lines(data, at)
    s, e = ta.stripped(data, starts, ends)
    (keys,) = ta.span_hashes(ta.LOWER[data], s, e)
    return starts, ends, keys, s == e, first


def line_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Reference table (key, n_docs): in how many documents each non-empty line occurs.

    NULL and empty texts have no such line; a repeated row counts as another document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            _, _, keys, empty, first = line_keys(*ta.utf8(batch.column(text_col)))
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))[~empty]
            keys = keys[~empty]
            order = np.lexsort((row, keys))
            keys, row = keys[order], row[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[: len(keys)]
            found, n = np.unique(keys[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n_docs"])

    return docs.select(text_col).mapInArrow(count, "key long, n_docs long").groupBy("key").agg(F.sum("n_docs").alias("n_docs"))


def changed_counts(reference: DataFrame, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The reference table after documents with the given line counts joined or left; keys at zero go."""
    parts = reference
    if inserted is not None:
        parts = parts.unionByName(inserted)
    if deleted is not None:
        parts = parts.unionByName(deleted.withColumn("n_docs", -F.col("n_docs")))
    return parts.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _shard(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def cuckoo_filters(keys: DataFrame, bits: int) -> DataFrame:
    """One filter (shard, slots) for each shard of the hash space that has keys."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        k = pdf["key"].to_numpy().view(np.uint64)
        built, capacity = None, len(k)
        while built is None:
            try:
                built = CuckooFilter(capacity)
                built.insert(k)
            except OverflowError:
                built, capacity = None, 2 * capacity
        return pd.DataFrame({"shard": [pdf["shard"].iloc[0]], "slots": [built.table.tobytes()]})

    shard = F.shiftrightunsigned(F.shiftrightunsigned("key", 63 - bits), 1) if bits else F.lit(0).cast("long")
    return keys.select(shard.alias("shard"), "key").groupBy("shard").applyInPandas(build, "shard long, slots binary")


def among(keys: np.ndarray, bits: int, slots: dict[int, bytes], exceptions: np.ndarray) -> np.ndarray:
    """Whether each key is in one of the filters and no exception."""
    shards, out = _shard(keys, bits), np.zeros(len(keys), bool)
    for s in np.unique(shards).tolist():
        if s in slots:
            mine = shards == s
            out[mine] = CuckooFilter(0, np.frombuffer(slots[s], np.uint32).reshape(-1, SLOTS)).contains(keys[mine])
    return out & ~np.isin(keys, exceptions) if len(exceptions) else out


def drop_shared_lines(docs: DataFrame, counts: DataFrame, min_docs: int = 10, text_col: str = "text") -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents share.

    ``counts`` is a stored reference table. All columns stay, the text is what
    is left of it, and ``n_lines`` (before) and ``n_dropped`` are added or
    replaced. Lines of white space stay. A NULL text stays NULL and has one
    empty line; a document may be left with an empty text.
    """
    spark = docs.sparkSession
    shared = counts.where(F.col("n_docs") >= min_docs).select("key")
    n_keys = shared.count()
    bits = max(0, int(np.ceil(np.log2(max(1, n_keys) / SHARD_KEYS))))
    filters = stored(cuckoo_filters(shared, bits), "line-filters")
    names = [f for f in docs.schema if f.name not in ("n_lines", "n_dropped")]
    schema = T.StructType([*names, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    out = docs.select(*(F.col(f"`{f.name}`") for f in names), F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    blocks = max(1, -(-n_keys // BLOCK_KEYS))
    for block in range(blocks):
        mine = filters.where(F.col("shard") % blocks == block)
        slots = {r.shard: bytes(r.slots) for r in mine.collect()}
        sent = spark.sparkContext.broadcast((bits, slots, np.zeros(0, np.uint64)))

        def passing(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("key").to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(among(keys.view(np.uint64), *sent.value)))

        rare = counts.where(F.col("n_docs") < min_docs).select("key").mapInArrow(passing, "key long")
        exceptions = np.array([r.key for r in rare.collect()], np.int64).view(np.uint64)
        out = out.mapInArrow(_cleaning(spark.sparkContext.broadcast((bits, slots, exceptions)), text_col, to_arrow_schema(schema)), schema)
        if block + 1 < blocks:
            out = stored(out, "line-dedup")
    return out


def _cleaning(sent, text_col: str, schema: pa.Schema):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            data, at = ta.utf8(batch.column(text_col))
            starts, ends, keys, empty, first = line_keys(data, at)
            drop = ~empty
            drop[drop] = among(keys[drop], *sent.value)
            gone = np.add.reduceat(drop.astype(np.int64), first[:-1]) if len(first) > 1 else np.zeros(0, np.int64)
            raw, column = data.tobytes(), batch.column(text_col)
            parts = []
            for i, n in enumerate(gone):
                if n:
                    kept = np.flatnonzero(~drop[first[i] : first[i + 1]]) + first[i]
                    parts.append(b"\n".join([raw[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)]))
                else:
                    parts.append(raw[at[i] : at[i + 1]] if column[i].is_valid else None)
            before = batch.column("n_lines").fill_null(0).to_numpy()
            total = np.where(before > 0, before, np.diff(first))
            dropped = batch.column("n_dropped").to_numpy() + gone
            yield ta.replaced(batch, {text_col: ta.texts(parts), "n_lines": pa.array(total), "n_dropped": pa.array(dropped)}, schema)

    return clean
