"""Dividing documents into shards of limited size by extendible hashing.

A directory is indexed by the first bits of a hash. A bucket that exceeds the
limit splits on its next bit, others stay as they are, until every shard fits.
Sizes are first summed over small cells of the hash space, so one pass over the
cells settles many splits, and only documents in cells that are still too large
take part in another pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

HASH_BITS = 64
# Bits settled by one pass beyond those that even shards would need, and at most.
SPARE_BITS, MOST_BITS = 4, 20


def _prefix(bits: Column) -> Column:
    """The first bits of column ``hash`` as a number."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), (HASH_BITS - bits).cast("int")))


def sharded(docs: DataFrame, max_bytes: int, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of each document row: ``key_col``, ``n_bytes``, ``depth`` and ``shard``, the hash bits it is known by.

    No shard has more than ``max_bytes`` of UTF-8 text, unless a single document
    does. The first 32 bits come from the key alone; rows with the same key part
    only beyond them, if they are too large together. NULL keys count as one
    key, NULL and empty texts have no bytes.
    """
    rows = docs.select(F.col(key_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
    halves = F.shiftleft(F.xxhash64(key_col), 32).bitwiseOR(F.xxhash64(key_col, "row").bitwiseAND(F.lit((1 << 32) - 1)))
    rows = stored(rows.withColumn("hash", halves), "shard-rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    settled, done, left = [], 0, rows
    while True:
        step = max(1, min(MOST_BITS, HASH_BITS - done, math.ceil(math.log2(max(1, total / max_bytes))) + SPARE_BITS))
        cells = left.groupBy(_prefix(F.lit(done + step)).alias("cell")).agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(done), F.lit(done + step))).alias("depth"))
        levels = levels.withColumn("bucket", F.call_function("shiftrightunsigned", F.col("cell"), (done + step - F.col("depth")).cast("int")))
        fits = levels.groupBy("depth", "bucket").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).where((F.col("size") <= max_bytes) | (F.col("n") == 1))
        directory = levels.select("cell", "depth", "bucket").join(fits.select("depth", "bucket"), ["depth", "bucket"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        placed = left.withColumn("cell", _prefix(F.lit(done + step))).join(directory, "cell", "left").drop("cell")
        done += step
        placed = stored(placed, "shard-directory")
        settled.append(placed.where("depth is not null"))
        left = placed.where("depth is null").drop("depth")
        total = left.agg(F.sum("n_bytes")).first()[0]
        if total is None or done >= HASH_BITS:
            break
    if total is not None:
        # Their hashes are equal to the last bit, so no further split would part them.
        settled.append(left.withColumn("depth", F.lit(HASH_BITS)))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    bits = F.lpad(F.bin("hash"), HASH_BITS, "0").substr(F.lit(1), F.col("depth"))
    return out.select(key_col, "n_bytes", "depth", bits.alias("shard"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, key_col: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder for each shard, named ``shard=b`` and its bits.

    Keys must be unique; a single NULL is a key too.
    """
    places = shards.select(F.col(key_col).alias("__key"), F.concat(F.lit("b"), "shard").alias("shard"))
    joined = docs.drop("shard").join(places, F.col(key_col).eqNullSafe(F.col("__key"))).drop("__key")
    joined.repartition("shard").write.partitionBy("shard").parquet(path)
