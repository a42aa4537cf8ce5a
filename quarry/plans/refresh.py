"""Incremental refresh of a date-partitioned table: reload only the partitions whose rows changed.

Each partition value of the source and of the target gets a fingerprint: its
row count and the sum of a 64-bit hash of every row (NULL positions
included). Partitions whose fingerprints differ, or that are missing from
the target, are rewritten with dynamic partition overwrite; all other
partitions keep their files. Fingerprints are one partial aggregation per
side and one row per partition value, so the comparison costs a scan, not
a shuffle of the rows. Partitions that disappeared from the source are
reported, never deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.joins import bounded_broadcast
from quarry.plans.workspace import checkpointed
from quarry.sinks.files import read_partitioned, write_parquet


def row_hash(df: DataFrame):
    """64-bit hash of a whole row; NULL flags are hashed too, so NULLs in different columns differ."""
    cols = [F.col(c) for c in df.columns]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def partition_fingerprints(df: DataFrame, partition_col: str, prefix: str) -> DataFrame:
    """Row count and summed row hash per partition value."""
    return df.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.sum(row_hash(df).cast("decimal(38,0)")).alias(f"{prefix}_fingerprint"),
    )


def refresh_partitions(
    spark: SparkSession, source: DataFrame, target_path: str, partition_col: str, schema: StructType | None = None
) -> DataFrame:
    """Bring ``target_path`` (Parquet partitioned by ``partition_col``) in line with ``source``.

    Returns one row per partition value seen on either side: source and
    target row counts before the refresh and whether the partition was
    reloaded. The comparison is materialized in the shared checkpoint folder
    before anything is written, so it describes the target as it was.
    """
    schema = schema or source.schema
    source_fp = partition_fingerprints(source, partition_col, "source")
    try:
        target = read_partitioned(spark, target_path, schema)
        target_fp = partition_fingerprints(target, partition_col, "target")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        target_fp = spark.createDataFrame(
            [], f"{partition_col} {source.schema[partition_col].dataType.simpleString()}, "
            "target_rows BIGINT, target_fingerprint DECIMAL(38,0)"
        )
    # Rows without a partition value are a partition too, so values are compared NULL-safely.
    target_fp = target_fp.withColumnRenamed(partition_col, "__target")
    compared = source_fp.join(target_fp, F.col(partition_col).eqNullSafe(F.col("__target")), "full")
    reload = F.col("source_rows").isNotNull() & (
        F.col("target_rows").isNull()
        | (F.col("source_rows") != F.col("target_rows"))
        | (F.col("source_fingerprint") != F.col("target_fingerprint"))
    )
    summary = checkpointed(
        compared.select(
            F.coalesce(partition_col, "__target").alias(partition_col),
            F.coalesce(F.col("source_rows"), F.lit(0)).alias("source_rows"),
            F.coalesce(F.col("target_rows"), F.lit(0)).alias("target_rows_before"),
            reload.alias("reloaded"),
        )
    )
    changed = summary.where("reloaded").select(F.col(partition_col).alias("__changed"))
    same = F.col(partition_col).eqNullSafe(F.col("__changed"))
    rows = source.join(bounded_broadcast(changed), same, "left_semi").select(*schema.fieldNames())
    write_parquet(rows, target_path, "overwrite", partition_by=partition_col, replace_partitions_only=True)
    return summary
