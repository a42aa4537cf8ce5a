"""A manifest of a dataset's rows as Merkle trees, with the proof of each row.

The rows of each group, in a fixed order, are the leaves of a tree; a node's
digest covers its children's. The roots of all groups are the leaves of one
more tree, whose root stands for the dataset.

Every node carries the interval of leaf ranks that it covers. Intervals nest,
so an ancestor is found by a containment join within buckets of its level's
width, in which at most one node covers a given rank, and a node's siblings are
what is left of its parent's interval without its own. A proof is the list of
siblings from the leaf to the root; folding a leaf with it gives the root again
exactly if nothing was changed.

Ranks come from sorted slices, so a group may hold any share of the rows, and
no task sees more than the few children of a node at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.operators.joins import bounded_broadcast

FANOUT = 8
_PATH = "array<struct<before:string,after:string>>"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over fields as text, each led by its length in bytes; NULL is a mere ``-``."""
    columns = [F.col(f) if isinstance(f, str) else f for f in fields]
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """Root that a leaf gives with a proof (``before`` and ``after`` siblings, level by level)."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 over a proof's siblings in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows, stored, with their number ``rank`` (from 0) in the given order.

    They are sorted in slices and numbered within each; a slice then starts
    where the ones before it end, and these are few.
    """
    spot = F.monotonically_increasing_id()
    sliced = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("spot", spot)
    sliced = stored(sliced, "sorted-slices")
    part = F.shiftright("spot", 33)
    sizes = sliced.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for r in sizes:
        starts.append((r.part, total))
        total += r.n
    found = rows.sparkSession.createDataFrame(starts, "part long, start long")
    joined = sliced.join(F.broadcast(found), part == F.col("part"))
    return joined.withColumn("rank", F.col("start") + F.col("spot").bitwiseAND((1 << 33) - 1)).drop("part", "start", "spot")


def _grown(leaves: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """Levels of the trees above leaves (tree, low, high, digest, size), each a stored table of parents.

    A parent covers the ranks from ``low`` to ``high`` of its ``tree`` and holds
    its ``children`` (low, high, digest) in order. Trees of one leaf have none;
    ``size`` is a tree's number of leaves and ``largest`` that of the largest.
    """
    levels, nodes, width = [], leaves, 1
    while width < largest:
        bucket, child = F.floor(F.col("low") / (width * fanout)), F.struct("low", "high", "digest")
        parents = nodes.where(F.col("size") > width).groupBy("tree", bucket.alias("bucket")).agg(F.first("size").alias("size"), F.array_sort(F.collect_list(child)).alias("children"))
        digest = F.sha2(F.array_join("children.digest", ""), 256)
        levels.append(stored(parents.select("tree", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"), digest.alias("digest"), "size", "children"), "tree-level"))
        nodes, width = levels[-1], width * fanout
    return levels


def _proven(leaves: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """Leaves with ``path``, their proof within their tree.

    Each level's nodes join the parent that covers them, if there is one, and put
    their siblings before its proof.
    """
    above = None
    for level, nodes in reversed(list(enumerate([leaves, *levels]))):
        if above is None:
            above = nodes.withColumn("path", F.array().cast(_PATH))
            continue
        bucket = F.floor(F.col("low") / fanout ** (level + 1))
        parents = above.select(F.col("tree").alias("of"), bucket.alias("within"), F.col("low").alias("from"), F.col("high").alias("to"), F.col("children").alias("family"), "path")
        covered = (F.col("tree") == F.col("of")) & (bucket == F.col("within")) & (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
        before = F.filter("family", lambda c: c["high"] <= F.col("low"))
        after = F.filter("family", lambda c: c["low"] >= F.col("high"))
        step = F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after"))
        path = F.when(F.col("of").isNull(), F.array().cast(_PATH)).otherwise(F.concat(F.array(step), "path"))
        above = nodes.join(parents, covered, "left").select(*nodes.columns, path.alias("path"))
    return above


def manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """All rows with ``subroot`` (of their group), ``root`` (of all) and ``path``, their proof from the leaf to the root.

    ``digest_col`` holds each row's own digest, as ``row_digest`` makes it. A
    group's leaves ascend by ``order_col``, then by digest, and groups by name,
    each with NULL first; text compares bytewise. While a tree has several
    nodes, every ``fanout`` consecutive ones get a parent, the last perhaps
    fewer; a lone leaf is its own root. Repeated rows are leaves of their own,
    and an empty table gives an empty manifest. All columns stay, but for ones
    named like the three new ones.
    """
    rows = rows.drop("subroot", "root", "path")
    leaves = rows.select(F.struct("*").alias("row"), *(F.col(f"`{c}`").alias(name) for c, name in ((group_col, "group"), (order_col, "place"), (digest_col, "digest"))))
    leaves = ranked(stored(leaves, "leaves"), F.asc_nulls_first("group"), F.asc_nulls_first("place"), F.asc("digest"))
    groups = leaves.groupBy(F.col("group").alias("name")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = stored(ranked(groups, F.asc("first")).withColumnRenamed("rank", "tree"), "groups")
    known = bounded_broadcast(groups)
    low = F.col("rank") - F.col("first")
    leaves = leaves.join(known, F.col("group").eqNullSafe(F.col("name"))).select("tree", low.alias("low"), (low + 1).alias("high"), "digest", "size", "row")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    levels = _grown(leaves, largest, fanout)

    tops = leaves.where("size = 1").select("tree", "digest")
    for level, nodes in enumerate(levels, 1):
        tops = tops.union(nodes.where(F.col("size") <= fanout**level).select("tree", "digest"))
    subroots = stored(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("low"), (F.col("tree") + 1).alias("high"), "digest", F.lit(count).alias("size")), "subroots")
    upper = _grown(subroots, count, fanout)
    root = (upper[-1] if upper else subroots).select("digest").first()
    above = _proven(subroots, upper, fanout)
    above = stored(above.select(F.col("low").alias("of"), F.col("digest").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"), F.col("path").alias("upper_path")), "group-proofs")
    found = _proven(leaves, levels, fanout).join(bounded_broadcast(above), F.col("tree") == F.col("of"))
    return found.select("row.*", "subroot", "root", F.concat("path", "upper_path").alias("path"))
