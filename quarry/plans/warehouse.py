"""Upkeep of partitioned warehouse tables: merge changes, add deliveries once, merge small files.

A rewritten partition is first written in full to a new folder below the
table's own, and only then does the catalog point to it. At every moment a
partition is therefore either its old or its new self; a job that stops on the
way is simply run again. Files that no partition points to any more are left
for the warehouse's clean-up, since a running query may still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.errors import StepError
from quarry.plans.workspace import checkpointed
from quarry.sinks.stores import write_catalog_table

# Partitions that are switched at the same time; each is one call to the catalog.
CATALOG_CALLS = 8
DEFAULT_FILE_BYTES = 128 << 20


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of a catalog table's data."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    if not rows:
        raise StepError(table, "location", "the table has no folder of its own")
    return unquote(rows[-1]["data_type"])


def _partition(column: str, value) -> str:
    text = "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION (`{column}` = {text})"


def _among(column: str, values: Sequence) -> Column:
    """Whether a column has one of the values, NULL included; prunes partitions."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def replace_partitions(rows: DataFrame, table: str, column: str, values: Sequence) -> None:
    """Let ``rows`` be the whole content of the partitions ``values``; those without rows are dropped.

    Rows are written as they are partitioned. No other partition is touched.
    """
    spark = rows.sparkSession
    folder = f"{table_location(spark, table)}/_rewritten/{uuid.uuid4().hex}"
    rows.write.partitionBy(column).parquet(folder)
    # Distinct first: the smallest text of each group is found by sorting, which then has one row a file.
    files = spark.read.schema(rows.schema).parquet(folder).select(column, "_metadata.file_path").distinct()
    files = files.groupBy(column).agg(F.min("file_path").alias("file"))
    places = {r[column]: unquote(r.file).rsplit("/", 1)[0] for r in files.collect()}
    located = {v: f"{_partition(column, v)} LOCATION '{place}'" for v, place in places.items()}
    if located:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(located.values())}")
    with ThreadPoolExecutor(CATALOG_CALLS) as calls:
        list(calls.map(lambda v: spark.sql(f"ALTER TABLE {table} {_partition(column, v)} SET LOCATION '{places[v]}'"), places))
    emptied = [_partition(column, v) for v in values if v not in places]
    if emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(emptied)}")


def latest_changes(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the change that comes last by ``order_by``; further ties go to the greater values."""
    others = [c for c in changes.columns if c not in keys and c not in order_by]
    last = changes.groupBy(*keys).agg(F.max(F.struct(*order_by, *others)).alias("last"))
    return last.select(*keys, "last.*").select(*changes.columns)


def merge_changes(changes: DataFrame, table: str, keys: Sequence[str], order_by: Sequence[str], partition_by: str, deleted: str = "deleted") -> list:
    """Bring a partitioned table up to date from a change log; return the partition values that were rewritten.

    A change replaces the table's row with its ``keys`` if it comes later by
    ``order_by``, or removes it if ``deleted`` is true. The log may repeat
    changes and have them in any order. A row may move to another partition,
    and then leaves its old one. Partitions without effective changes are not
    written, so merging the same changes again writes nothing, and a merge that
    stopped part way is completed by repeating it. Deletions leave no trace in
    the table: a change older than a deletion must not come in a later merge.
    """
    spark = changes.sparkSession
    target = spark.table(table)
    last = latest_changes(changes, keys, order_by)
    known = target.select(*keys, F.struct(*order_by).alias("known"), F.struct(partition_by).alias("old"))
    joined = last.join(known, list(keys), "left")
    newer = F.col("known").isNull() & ~F.col(deleted) | (F.struct(*order_by) > F.col("known"))
    effective = checkpointed(joined.where(newer).drop("known"))
    new = effective.where(~F.col(deleted)).select(*target.columns).distinct()
    values = [r[0] for r in effective.where("old is not null").select(f"old.{partition_by}").union(new.select(partition_by)).distinct().collect()]
    if values:
        kept = target.where(_among(partition_by, values)).join(effective.select(*keys), list(keys), "left_anti")
        replace_partitions(kept.select(*target.columns).union(new).hint("rebalance", partition_by), table, partition_by, values)
    return values


def add_new_rows(rows: DataFrame, table: str, partition_by: str, keys: Sequence[str] | None = None, location: str | None = None) -> int:
    """Add the rows that a partitioned table does not hold yet; return how many these were.

    A row is held if another agrees with it in all ``keys`` (by default all
    columns), NULL equal to NULL; ``rows`` may not repeat keys. Only the
    partitions of the given rows are read, and the same rows add nothing a second
    time. A missing table is created at ``location``.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        write_catalog_table(rows.limit(0), table, "errorifexists", partition_by, location=location)
    target = spark.table(table)
    given = [r[0] for r in rows.select(partition_by).distinct().collect()]
    held = target.where(_among(partition_by, given)).select(*(F.col(c).alias(f"held_{c}") for c in keys or rows.columns))
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in keys or rows.columns]
    new = checkpointed(rows.join(held, same, "left_anti").select(*target.columns))
    counts = new.groupBy(partition_by).count().collect()
    if counts:
        values = [r[0] for r in counts]
        whole = target.where(_among(partition_by, values)).unionByName(new)
        replace_partitions(whole.hint("rebalance", partition_by), table, partition_by, values)
    return sum(r["count"] for r in counts)


def data_files(spark: SparkSession, table: str, partition_by: str) -> DataFrame:
    """Rows, files and bytes of each partition."""
    rows = spark.table(table).select(partition_by, "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy(partition_by, "file_path").agg(F.count("*").alias("row_count"), F.first("file_size").alias("bytes"))
    return files.groupBy(partition_by).agg(F.sum("row_count").alias("row_count"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def compact_partitions(spark: SparkSession, table: str, partition_by: str, file_bytes: int = DEFAULT_FILE_BYTES) -> list:
    """Merge small files where a partition has more than its data needs; return the partition values rewritten.

    Each such partition gets at most one file for every ``file_bytes`` begun.
    Merged files often take less space, so the sizes are looked at again until no
    partition has too many files; a second run then rewrites nothing.
    """
    rewritten = set()
    while True:
        needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).cast("int")
        crowded = {r[0]: r[1] for r in data_files(spark, table, partition_by).where(F.col("files") > needed).select(partition_by, needed).collect()}
        if not crowded:
            return list(rewritten)
        rewritten |= set(crowded)
        rows = spark.table(table).where(_among(partition_by, list(crowded)))
        counts = spark.createDataFrame(list(crowded.items()), f"value {rows.schema[partition_by].dataType.simpleString()}, parts int")
        shares = rows.join(F.broadcast(counts), F.col(partition_by).eqNullSafe(F.col("value")))
        # Rows go to a file by their content, so a repeated task deals them out alike.
        share = F.pmod(F.xxhash64(*rows.columns), F.col("parts"))
        dealt = shares.repartition(partition_by, share)
        replace_partitions(dealt.select(*rows.columns), table, partition_by, list(crowded))
