"""File sinks: Parquet (plain or partitioned) and CSV shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.errors import StepError
from quarry.operators.joins import ensure_unique_columns
from quarry.sources.files import CSV_OPTIONS

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


def save_mode(mode: str | None, target: str) -> str:
    """Normalize a save mode; a missing mode means fail if the target exists."""
    m = (mode or "errorifexists").strip().lower()
    m = {"error": "errorifexists", "default": "errorifexists"}.get(m, m)
    if m not in SAVE_MODES:
        raise StepError(target, "mode", f"unknown save mode {mode!r}")
    return m


# Folder names cannot tell an empty text from a missing one, so the empty text is stored as this character.
EMPTY_TEXT = "\u0001"


def _partition_list(partition_by) -> list[str]:
    if partition_by is None:
        return []
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str | None = None,
    partition_by: str | Sequence[str] | None = None,
    replace_partitions_only: bool = False,
    options: dict | None = None,
) -> None:
    """Write Parquet, optionally one folder per partition value.

    Before a partitioned write the rows are rebalanced on the partition
    columns, so each value's rows end up in a few files instead of one file
    per task and value; adaptive execution splits a hot value over several
    tasks rather than sending it all to one. ``replace_partitions_only`` turns
    an overwrite into a dynamic one: only partitions present in ``df`` are
    replaced; all others keep their files. An empty text among the partition
    values is stored as ``EMPTY_TEXT``; ``read_partitioned`` turns it back.
    """
    ensure_unique_columns(df, path)
    parts = _partition_list(partition_by)
    texts = [p for p in parts if p in df.columns and isinstance(df.schema[p].dataType, StringType)]
    df = df.withColumns({p: F.when(F.col(p) == "", EMPTY_TEXT).otherwise(F.col(p)) for p in texts})
    writer_df = df.hint("rebalance", *parts) if parts else df
    writer = writer_df.write.mode(save_mode(mode, path))
    if options:
        writer = writer.options(**options)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, options: dict | None = None) -> DataFrame:
    """Read a partitioned folder back with an explicit schema and column order.

    Partition values come back with the declared types (so ``"007"`` stays
    text), an empty text as it was written, and in the declared position, not last.
    """
    df = spark.read.options(**(options or {})).schema(schema).parquet(path)
    some = df.select("_metadata.file_path").first()
    texts = [f.name for f in schema if isinstance(f.dataType, StringType) and some and f"/{f.name}=" in some[0]]
    df = df.withColumns({p: F.when(F.col(p) == EMPTY_TEXT, "").otherwise(F.col(p)) for p in texts})
    return df.select(*schema.fieldNames())


def write_csv_shards(df: DataFrame, path: str, shards: int | None, mode: str | None = "errorifexists") -> None:
    """Write ``shards`` similarly sized header-bearing CSV files, or one for each task if no number is given.

    Round-robin repartitioning spreads rows evenly regardless of key skew;
    Spark sorts rows before the round-robin so a retried task produces the
    same split. NULL is written as an empty unquoted field.
    """
    if shards is not None and shards < 1:
        raise StepError(path, "shards", "shard count must be positive")
    ((df if shards is None else df.repartition(shards)).write.mode(save_mode(mode, path)).options(**CSV_OPTIONS).csv(path))


def file_row_counts(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Data records per file of a CSV folder, from each record's file metadata.

    Set ``multiline`` when quoted values may hold line breaks; it makes each
    file a single split, so leave it off for tables without free text.
    """
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=str(multiline).lower())
        .schema(schema)
        .csv(path)
        .select(F.col("_metadata.file_name").alias("shard_file"))
        .groupBy("shard_file")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
