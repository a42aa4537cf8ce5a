"""Trips and revenue per pickup zone, kept current from a stream of trip changes.

The stream's state holds the latest change of every trip. When a later change
arrives, what the earlier one added to its zone is taken back and what the new
one adds is passed on; repeated and overtaken changes pass nothing. Trips are
dealt into buckets by their id, and a bucket's changes are compared all at once,
so a batch costs little more than reading its changes. Each
micro-batch appends the differences of the zones it touched, so the totals are a
short sum, whatever order the changes came in. A batch that is repeated after a
stop appends them as a new attempt, and only the newest attempt of a batch counts.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.queries.common import EXACT_DECIMAL
from quarry.sinks.files import write_parquet
from quarry.streaming.trips import read_stream, run_available

TRIP_CHANGE_SCHEMA = (
    "delivery_id BIGINT, trip_id BIGINT, changed_at TIMESTAMP_NTZ, deleted BOOLEAN, "
    "lpep_pickup_datetime TIMESTAMP_NTZ, pulocationid BIGINT, total_amount DOUBLE"
)
# Times are microseconds since 1970.
_CHANGE = np.dtype([("trip_id", "i8"), ("changed_at", "i8"), ("delivery_id", "i8"), ("deleted", "?"), ("pulocationid", "i8"), ("total_amount", "f8")])

# Buckets of trips in the stream's state. A batch rewrites the state of the buckets
# it touches; a stream keeps the number it began with.
BUCKETS = 4096


def _differences(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new changes of a bucket's trips take from some zones and add to others."""
    before = np.frombuffer(state.get[0] if state.exists else b"", _CHANGE)
    changes = np.concatenate([before, *(b[list(_CHANGE.names)].to_records(index=False).astype(_CHANGE) for b in batches)])
    # Each trip's latest change comes last; of repeated ones, the first to arrive.
    order = np.lexsort((-np.arange(len(changes)), changes["delivery_id"], changes["changed_at"], changes["trip_id"]))
    trips = changes["trip_id"][order]
    last = order[np.append(trips[1:] != trips[:-1], True)]
    added = changes[last[last >= len(before)]]
    if not len(added):
        return
    state.update((changes[last].tobytes(),))
    taken = before[np.isin(before["trip_id"], added["trip_id"])]
    for sign, side in ((-1, taken), (1, added)):
        rows = side[~side["deleted"]]
        if len(rows):
            yield pd.DataFrame({"pulocationid": rows["pulocationid"], "trips": sign, "revenue": sign * rows["total_amount"]})


def zone_revenue(changes: DataFrame, out: str) -> DataStreamWriter:
    """A writer that appends each batch's differences of trips and revenue per pickup zone below ``out``."""
    # Read as UTC, a zone-free time keeps its place: no hour is skipped or comes twice.
    changed_at = F.unix_micros(F.concat(F.col("changed_at").cast("string"), F.lit("Z")).cast("timestamp"))
    bucket = F.pmod(F.xxhash64("trip_id"), F.lit(BUCKETS)).alias("bucket")
    rows = changes.select(bucket, "trip_id", changed_at.alias("changed_at"), "delivery_id", "deleted", "pulocationid", "total_amount")
    found = rows.groupBy("bucket").applyInPandasWithState(
        _differences, "pulocationid LONG, trips LONG, revenue DOUBLE", "changes BINARY", "append", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        zones = batch.groupBy("pulocationid").agg(F.sum("trips").alias("trips"), F.sum(F.col("revenue").cast(EXACT_DECIMAL)).alias("revenue"))
        write_parquet(zones, f"{out}/batch_id={batch_id}/attempt={time.time_ns()}", "errorifexists")

    return found.writeStream.outputMode("append").foreachBatch(write_batch)


def current_zone_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Trips and revenue of every zone that has a current trip."""
    parts = spark.read.schema("pulocationid LONG, trips LONG, revenue DECIMAL(38,10), batch_id LONG, attempt LONG").parquet(out)
    attempts = parts.groupBy("batch_id", "pulocationid", "attempt").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    newest = parts.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    totals = attempts.join(newest, ["batch_id", "attempt"], "left_semi").groupBy("pulocationid").agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("revenue"))
    return totals.where("trips > 0")


def run_zone_revenue(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Take in every delivered file of trip changes not yet processed; return the current totals."""
    run_available(zone_revenue(read_stream(spark, source, TRIP_CHANGE_SCHEMA, files_per_trigger=files_per_trigger), out), checkpoint)
    return current_zone_revenue(spark, out)
