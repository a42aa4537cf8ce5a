"""Groups of near-identical documents by an exact Jaccard join of their word shingles.

Jaccard distance is a metric, so pivots can divide the work. Unrelated texts
are all at distance one from each other, where no document separates anything;
the first pivots are therefore single shingles. A document belongs to the
regions of the shingles that come first in a fixed random order, and two
linked documents miss each other there with a probability under 1e-7. Regions
with the same smallest document are joined as one.

Within a region documents serve as pivots. Those within the link distance of a
pivot are linked to it and so to each other, without comparing all pairs. The
others fall to their nearest pivot, the triangle inequality tells which
documents near a border must be in both regions, and regions are joined
recursively. Every link is decided on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.llm.components import components
from quarry.llm.storage import stored
from quarry.operators.joins import bounded_broadcast

# Links need this share of the union, in percent.
PERCENT = 75
# First shingles that tell whether a document has a near copy at all, and those that name its regions.
SKETCH, REGIONS = 32, 12
# Of SKETCH shingles, a linked document with more than those shares fewer with others with a probability under 1e-7.
LEAST_SHARED = 10
# Larger regions, counted in shingles, are first measured from a common pivot, spread over many tasks.
SMALL_REGION = 100_000
# Shingles that one task joins at once.
REGION_SHINGLES = 2_000_000
# Ids and pivots up to these numbers are sent to all executors; beyond, they are joined with a shuffle.
BROADCAST_IDS, BROADCAST_PIVOTS = 500_000, 256
PIVOTS, LEAF = 8, 64


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row: ``size`` consecutive words, or all words if there are fewer."""
    data = ta.LOWER[data]
    starts, ends, first = ta.tokens(data, at, ~ta.SPACE)
    (words,) = ta.span_hashes(data, starts, ends)
    hashes, begins = ta.windows(words, first, size)
    low = np.searchsorted(begins, first)
    for i, n in enumerate(np.diff(first)):
        if n < size:
            yield ta.windows(words[first[i] : first[i + 1]], np.array([0, n]), int(n))[0] if n else np.zeros(0, np.uint64)
        else:
            yield np.unique(hashes[low[i] : low[i + 1]])


def region_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs (i, j) of linked sets that connect whatever is connected by links; sets are sorted and not empty."""
    radius = 1 - percent / 100 + 1e-9
    sizes = np.array([len(s) for s in sets])
    links: list[tuple[int, int]] = []

    def measured(members: np.ndarray, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances from the pivot, and which members are linked to it; the links are noted."""
        flat, base = np.concatenate([sets[m] for m in members]), sets[pivot]
        found = base[np.minimum(np.searchsorted(base, flat), len(base) - 1)] == flat
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[members]) - sizes[members])
        union = sizes[members] + len(base) - common
        linked = 100 * common >= percent * union
        links.extend((pivot, int(m)) for m in members[linked] if m != pivot)
        return 1 - common / union, linked

    todo = [np.arange(len(sets))]
    while todo:
        members = todo.pop()
        if len(members) < 2:
            continue
        if len(members) > LEAF:
            pivots = members[:: -(-len(members) // PIVOTS)]
            rest = members[~np.isin(members, pivots)]
            far = np.array([measured(members, p)[0] for p in pivots])[:, ~np.isin(members, pivots)]
            near = far <= far.min(axis=0) + 2 * radius
            regions = [rest[near[i]] for i in range(len(pivots)) if (far[i][near[i]] > radius).any()]
            if all(len(r) <= 0.6 * len(members) for r in regions):
                todo += regions
                continue
            members = rest
        pivot, members = int(members[0]), members[1:]
        far, linked = measured(members, pivot)
        if not linked.all():
            todo.append(members[~linked | (far >= far[~linked].min() - radius)])
    return links


def _described(docs: DataFrame, id_col: str, text_col: str, size: int, whole: bool) -> DataFrame:
    """Each row's number of shingles, a name for its set (NULL if empty), and its first or all shingles."""
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("n", T.LongType()), T.StructField("node", T.LongType()), T.StructField("shingles", T.BinaryType() if whole else T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            sets = list(shingle_sets(*ta.utf8(batch.column(text_col)), size))
            nodes = [int(ta.mixed(ta.mixed(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]
            kept = [s.tobytes() if whole else s[:SKETCH].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(id_col).cast(arrow.field(0).type), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array(kept, arrow.field(3).type)], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(describe, schema)


def _root(roots: list[int], i: int) -> int:
    while roots[i] != i:
        roots[i] = i = roots[roots[i]]
    return i


def _joined_regions(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each region of rows (region, node, shingles), each region in one task.

    Each node is linked to the smallest that it is connected with in the region.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            roots = list(range(len(nodes)))
            for i, j in region_links([np.frombuffer(s, np.uint64) for s in sets], percent):
                i, j = sorted((_root(roots, i), _root(roots, j)))
                roots[j] = i
            found = [(nodes[i], nodes[_root(roots, i)]) for i in range(len(nodes)) if roots[i] != i]
            return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

        region, nodes, sets = None, [], []
        for batch in batches:
            for r, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("region", "node", "shingles")), strict=True):
                if r != region:
                    if len(nodes) > 1:
                        yield links()
                    region, nodes, sets = r, [], []
                nodes.append(node)
                sets.append(shingles)
        if len(nodes) > 1:
            yield links()

    return rows.repartition("region").sortWithinPartitions("region", "node").select("region", "node", "shingles").mapInArrow(join, "a long, b long")


def _from_pivots(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distance of each row (region, node, n) from the region's smallest node, the pivot; a pair is measured once."""
    pivots = rows.groupBy("region").agg(F.min("node").alias("pivot"))
    placed = rows.join(pivots, "region").where("node <> pivot")
    bases = sets.withColumnRenamed("node", "pivot").withColumnRenamed("shingles", "base")
    base = bases.join(bounded_broadcast(pivots.select("pivot").distinct(), BROADCAST_IDS), "pivot")
    pairs = sets.join(bounded_broadcast(placed.select("node", "pivot").distinct(), BROADCAST_IDS), "node").join(bounded_broadcast(base, BROADCAST_PIVOTS), "pivot")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, linked = [], []
            for s, p in zip(batch.column("shingles"), batch.column("base"), strict=True):
                s, p = np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(p.as_buffer(), np.uint64)
                common = int((p[np.minimum(np.searchsorted(p, s), len(p) - 1)] == s).sum())
                union = len(s) + len(p) - common
                far.append(1 - common / union)
                linked.append(100 * common >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("pivot"), pa.array(far, pa.float64()), pa.array(linked, pa.bool_())], ["node", "pivot", "far", "linked"])

    measured = stored(pairs.select("node", "pivot", "shingles", "base").mapInArrow(measure, "node long, pivot long, far double, linked boolean"), "pivot-distances")
    return placed.join(measured, ["node", "pivot"])


def _weighed(rows: DataFrame) -> DataFrame:
    """The rows (region, node, n) with their region's weight in shingles, stored."""
    return stored(rows.join(rows.groupBy("region").agg(F.sum("n").alias("weight")), "region"), "regions")


def _links(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the members (region, node, n) of every region whose links do."""
    radius = 1 - percent / 100 + 1e-9
    rest, found, before = _weighed(regions), None, None
    while True:
        small, large = rest.where(F.col("weight") <= SMALL_REGION), rest.where(F.col("weight") > SMALL_REGION)
        total = large.agg(F.sum("n")).first()[0] or 0
        if before is not None and total > before / 2:
            # Pivots divide these no further: every two blocks of a region meet in a region of their own.
            blocks = F.when(F.col("weight") <= REGION_SHINGLES, 1).otherwise(F.ceil(2 * F.col("weight") / REGION_SHINGLES)).cast("int")
            rest = rest.select("region", "node", "n", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            small, total = rest.select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"), "node", "n"), 0
        # Ids go to the sets, which are many times larger, and not the sets to the ids.
        links = _joined_regions(sets.join(bounded_broadcast(small, BROADCAST_IDS), "node"), percent)
        found = links if found is None else found.union(links)
        if not total:
            return found
        measured = stored(_from_pivots(large.select("region", "node", "n"), sets, percent), "pivot-regions")
        found = found.union(measured.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())
        border = measured.where("not linked").groupBy("region").agg(F.min("far").alias("border"))
        near = measured.join(border, "region").where(~F.col("linked") | (F.col("far") >= F.col("border") - radius))
        rest, before = _weighed(near.select("region", "node", "n")), total


def _least_shared(n: Column, percent: int) -> Column:
    """How many of its first shingles a linked document with ``n`` shingles shares with others.

    Up to SKETCH shingles the bound is certain. The other document may have all
    of them and up to ``100 n / percent`` in total, of which those beyond SKETCH
    are out of sight.
    """
    hidden = F.floor(100 * n / percent) - SKETCH
    return F.when(n > SKETCH, LEAST_SHARED).otherwise(F.least(F.ceil(n * percent / 100), n - hidden))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document row its number of distinct shingles and its group: ``id_col``, ``n_shingles``, ``component_id``.

    Documents are linked if their shingle sets share ``percent`` of their union
    (75 or more); a group is what links connect, named by its smallest id. Words
    are separated by white space, ASCII letters compare in lower case, and a text
    with fewer words than a shingle is one shingle. NULL, empty and blank texts
    have none and are alone. Repeated rows are reported each.
    """
    described = stored(_described(docs, id_col, text_col, shingle_words, whole=False), "shingle-sketches")
    distinct = described.where("node is not null").groupBy("node").agg(F.min(id_col).alias("id"), F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    keys = distinct.select("node", "id", "n", F.posexplode("shingles").alias("place", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("m")).where("m > 1").select("key")
    common = keys.join(shared, "key", "left_semi")
    likely = common.groupBy("node", "id", "n").agg(F.count("*").alias("m"), F.collect_list(F.when(F.col("place") < REGIONS, F.col("key"))).alias("keys"))
    likely = stored(likely.where(F.col("m") >= _least_shared(F.col("n"), percent)).drop("m"), "near-copies")
    members = likely.select("node", "n", F.explode("keys").alias("region"))
    # Regions with the same smallest node are joined as one, so a group of copies meets once and not for each shingle.
    least = members.groupBy("region").agg(F.count("*").alias("m"), F.min("node").alias("least")).where("m > 1").select("region", "least")
    regions = members.join(least, "region").select(F.col("least").alias("region"), "node", "n").distinct()
    wanted = docs.select(id_col, text_col).join(bounded_broadcast(likely.select(F.col("id").alias(id_col)).distinct(), BROADCAST_IDS), id_col, "left_semi")
    sets = stored(_described(wanted, id_col, text_col, shingle_words, whole=True).where("node is not null").select("node", "shingles").dropDuplicates(["node"]), "shingle-sets")
    groups = stored(components(_links(regions, sets, percent)), "near-copy-groups")
    ids = groups.join(distinct.select("node", "id"), "node")
    named = groups.join(ids.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    alone = distinct.select("node", "id").join(named, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    return described.select(id_col, F.col("n").alias("n_shingles"), "node").join(alone, "node", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
