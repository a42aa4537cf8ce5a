"""Streaming jobs over delivered trip files.

Each job reads a folder of files as a Structured Streaming file source and
keeps its progress in a checkpoint folder, so a stopped job resumes with the
first unprocessed file and never processes a file twice. No output is ever
deleted or overwritten; a micro-batch replayed after a failure is made
harmless instead:

* ``ingest_trip_text``: typed trips and quarantined text go through two
  exactly-once file sinks, whose commit logs hide any uncommitted attempt;
* ``hourly_pickups``: running pickup counts per zone and clock hour; each
  batch attempt appends the counts it changed under its own attempt folder,
  and readers use the newest attempt of each batch and the latest count per
  key (``compact_hourly_pickups`` folds the updates into a snapshot so reads
  stay short);
* ``dedupe_trips``: emits each distinct trip row once through the
  exactly-once file sink.

``run_available`` processes everything delivered so far and stops; the
same writers can run continuously with another trigger.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quarry.functions.dates import hour_start
from quarry.queries.trip_text import TRIP_TEXT_SCHEMA, TYPED_COLUMNS, parse_trip_text, quarantined_trip_text
from quarry.sinks.files import write_parquet


def read_stream(
    spark: SparkSession, source: str, schema: str | StructType, fmt: str = "parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Files arriving in ``source`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if fmt == "csv":
        reader = reader.options(header="true", quote='"', escape='"', multiLine="true")
    return reader.load(source)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process all data available now, then stop; progress is kept in ``checkpoint``."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_trip_text(stream: DataFrame, out: str) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Writers for typed rows (``out``/typed) and quarantined text with a reason (``out``/quarantine).

    The two run as separate queries with separate checkpoints; each reads
    every delivered file once and commits through the file sink's log.
    """
    typed = parse_trip_text(stream).writeStream.format("parquet").outputMode("append").option("path", f"{out}/typed")
    quarantine = (
        quarantined_trip_text(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out}/quarantine")
    )
    return typed, quarantine


def ingested_trips(spark: SparkSession, out: str) -> DataFrame:
    """All typed rows committed so far."""
    return spark.read.parquet(f"{out}/typed").select(*TYPED_COLUMNS)


def run_trip_text_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest every delivered text file not yet processed; return all typed rows."""
    typed, quarantine = ingest_trip_text(read_stream(spark, source, TRIP_TEXT_SCHEMA, fmt, files_per_trigger), out)
    run_available(typed, f"{checkpoint}/typed")
    run_available(quarantine, f"{checkpoint}/quarantine")
    return ingested_trips(spark, out)


def _attempt_writer(out: str):
    """Append each batch attempt under ``batch_id=<id>/attempt=<start time>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        write_parquet(batch, f"{out}/updates/batch_id={batch_id}/attempt={attempt}", "errorifexists")

    return write_batch


def hourly_pickups(stream: DataFrame, out: str) -> DataStreamWriter:
    """Running pickups per (zone id, clock hour); every batch appends the counts it changed.

    No watermark is set, so trips delivered weeks late still update their
    pickup hour. State holds one count per (zone, hour) key, which grows
    with the calendar, not with the number of trips.
    """
    counts = stream.groupBy("pulocationid", hour_start("lpep_pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    return counts.writeStream.outputMode("update").foreachBatch(_attempt_writer(out))


def _newest_attempts(df: DataFrame, key: str) -> DataFrame:
    """Rows of the newest attempt for each value of ``key``."""
    newest = df.groupBy(key).agg(F.max("attempt").alias("attempt"))
    return df.join(newest, [key, "attempt"], "left_semi")


def _latest_snapshot(spark: SparkSession, out: str) -> tuple[DataFrame | None, int]:
    try:
        snapshots = spark.read.parquet(f"{out}/snapshots")
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    latest = _newest_attempts(snapshots.where(F.col("upto") == upto), "upto")
    return latest.select("pulocationid", "hour_start", "pickups", F.col("upto").alias("batch_id")), int(upto)


def current_hourly_pickups(spark: SparkSession, out: str) -> DataFrame:
    """The latest count per (zone id, hour): the newest snapshot plus every later update.

    Only the newest attempt of each batch is used, so a batch replayed after
    a failure counts once.
    """
    snapshot, upto = _latest_snapshot(spark, out)
    updates = _newest_attempts(spark.read.parquet(f"{out}/updates").where(F.col("batch_id") > upto), "batch_id")
    updates = updates.select("pulocationid", "hour_start", "pickups", "batch_id")
    rows = updates if snapshot is None else snapshot.unionByName(updates)
    return rows.groupBy("pulocationid", "hour_start").agg(
        F.max_by("pickups", "batch_id").cast("bigint").alias("pickups")
    )


def compact_hourly_pickups(spark: SparkSession, out: str) -> str:
    """Write the current counts as a new snapshot, so later reads skip the updates it covers.

    Each snapshot goes to a new folder ``snapshots/upto=<last batch>/attempt=<time>``;
    readers use the newest attempt of the newest snapshot, so a compaction
    that stopped part way is simply run again. Nothing is deleted.
    """
    upto = spark.read.parquet(f"{out}/updates").agg(F.max("batch_id")).first()[0]
    path = f"{out}/snapshots/upto={upto}/attempt={time.time_ns()}"
    write_parquet(current_hourly_pickups(spark, out), path, "errorifexists")
    return path


def run_hourly_pickups(
    spark: SparkSession, source: str, out: str, checkpoint: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    stream = read_stream(spark, source, schema, "parquet", files_per_trigger)
    run_available(hourly_pickups(stream, out), checkpoint)
    return current_hourly_pickups(spark, out)


def dedupe_trips(stream: DataFrame, out: str) -> DataStreamWriter:
    """Each distinct row once, across all batches and restarts, through the exactly-once file sink.

    The deduplication state holds every distinct row seen; on large streams
    run it with the RocksDB state store so that state lives on local disk.
    """
    return stream.dropDuplicates().writeStream.format("parquet").outputMode("append").option("path", out)


def run_dedupe_trips(
    spark: SparkSession, source: str, out: str, checkpoint: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    stream = read_stream(spark, source, schema, "parquet", files_per_trigger)
    run_available(dedupe_trips(stream, out), checkpoint)
    return spark.read.schema(stream.schema).parquet(out)
