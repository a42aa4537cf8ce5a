"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Smallest node (``root``) reachable from each ``node`` of the edges (a, b).

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to the larger ones, then every node hands its smaller neighbours
    to the smallest. Each pass is stored, so a lost executor repeats one pass.
    """
    oriented = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current, before = stored(oriented, "edges"), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(current.select("v", "v")).distinct()
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        passed = wide.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current, before = stored(least.select("u", F.col("m").alias("v")).union(passed).distinct(), "edges"), state
