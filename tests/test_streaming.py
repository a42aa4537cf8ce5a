import os

from pyspark.sql import functions as F

from compare import rows_match
from quarry.queries.common import TRIP_SCHEMA
from quarry.queries.trip_text import parse_trip_text
from quarry.streaming import trips as streams


def _deliver(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_text_ingest_resumes_without_losing_or_repeating_files(spark, data_dir, scratch):
    text = spark.read.parquet(os.path.join(data_dir, "odd", "trip_text.parquet"))
    incoming, out, ckpt = (os.path.join(scratch, n) for n in ("incoming", "out", "ckpt"))
    files = sorted(r[0] for r in text.select("source_file").distinct().collect())
    half = len(files) // 2
    _deliver(text.where(F.col("source_file").isin(files[:half])), incoming, "first")
    streams.run_trip_text_ingest(spark, incoming, out, ckpt, files_per_trigger=1)
    _deliver(text.where(~F.col("source_file").isin(files[:half])), incoming, "second")
    streams.run_trip_text_ingest(spark, incoming, out, ckpt, files_per_trigger=1)
    streams.run_trip_text_ingest(spark, incoming, out, ckpt)
    ok, why = rows_match(_rows(streams.ingested_trips(spark, out)), _rows(parse_trip_text(text)))
    assert ok, why
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.count() + streams.ingested_trips(spark, out).count() == text.count()
    assert quarantined.where("reason IS NULL OR reason = ''").count() == 0


def test_dedupe_and_hourly_counts_survive_restarts(spark, data_dir, scratch):
    trips = spark.read.parquet(os.path.join(data_dir, "odd", "taxi_trips.parquet"))
    incoming = os.path.join(scratch, "incoming")
    early = trips.where(F.col("business_dt") < "2017-06-01")
    late = trips.where(~(F.col("business_dt") < "2017-06-01"))
    _deliver(early, incoming, "early")
    dd_out, dd_ck = os.path.join(scratch, "dd"), os.path.join(scratch, "dd_ck")
    hp_out, hp_ck = os.path.join(scratch, "hp"), os.path.join(scratch, "hp_ck")
    streams.run_dedupe_trips(spark, incoming, dd_out, dd_ck, TRIP_SCHEMA)
    streams.run_hourly_pickups(spark, incoming, hp_out, hp_ck, TRIP_SCHEMA)
    # Late deliveries repeat early rows: they must not be emitted or counted twice as new data.
    _deliver(late.unionByName(early.limit(50)), incoming, "late")
    streams.compact_hourly_pickups(spark, hp_out)
    dedupe = streams.run_dedupe_trips(spark, incoming, dd_out, dd_ck, TRIP_SCHEMA)
    hourly = streams.run_hourly_pickups(spark, incoming, hp_out, hp_ck, TRIP_SCHEMA)
    ok, why = rows_match(_rows(dedupe), _rows(trips.distinct()))
    assert ok, why
    delivered = trips.unionByName(early.limit(50))
    expected = delivered.groupBy(
        "pulocationid", F.date_trunc("hour", "lpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("pickups"))
    ok, why = rows_match(_rows(hourly), _rows(expected))
    assert ok, why
    streams.compact_hourly_pickups(spark, hp_out)
    streams.compact_hourly_pickups(spark, hp_out)
    ok, why = rows_match(_rows(streams.current_hourly_pickups(spark, hp_out)), _rows(expected))
    assert ok, why
