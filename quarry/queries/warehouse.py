"""Warehouse jobs: merge a change log into the trip table, publish deliveries once, merge small files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.warehouse import DEFAULT_FILE_BYTES, add_new_rows, compact_partitions, data_files, latest_changes, merge_changes
from quarry.plans.workspace import checkpointed, work_dir
from quarry.queries.common import zone_lookup
from quarry.queries.trip_text import TRIP_TEXT_LOAD_SQL, TYPED_COLUMNS, parse_trip_text, quarantined_trip_text, trip_text
from quarry.sinks.stores import write_catalog_table
from quarry.sources.files import read_table

CHANGE_ORDER = ("changed_at", "delivery_id")


def trip_changes_merge(spark: SparkSession, folder: str, split: dt.datetime = dt.datetime(2017, 7, 1), table: str = "default.current_trips") -> DataFrame:
    """Current trips from a change log: those up to ``split`` are loaded, all later changes are merged in.

    The table is partitioned by pickup date, and only dates that a later change
    affects are written again.
    """
    changes = read_table(spark, folder, "trip_changes").withColumn("pickup_date", F.to_date("lpep_pickup_datetime"))
    changes = changes.select("trip_id", "delivery_id", "changed_at", "lpep_pickup_datetime", "pulocationid", "total_amount", "pickup_date", "deleted")
    early = F.col("changed_at") <= F.lit(split).cast("timestamp_ntz")
    loaded = latest_changes(changes.where(early), ["trip_id"], CHANGE_ORDER).where("not deleted").drop("deleted")
    write_catalog_table(loaded, table, "overwrite", "pickup_date", location=work_dir(spark, "current-trips"))
    merge_changes(changes.where(~early), table, ["trip_id"], CHANGE_ORDER, "pickup_date")
    return spark.table(table).select(*loaded.columns)


TRIP_CHANGES_MERGE_SQL = """
SELECT trip_id, delivery_id, changed_at, lpep_pickup_datetime, pulocationid, total_amount,
       CAST(lpep_pickup_datetime AS DATE) AS pickup_date
FROM trip_changes
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, delivery_id DESC) = 1 AND NOT deleted
"""

DELIVERED_COLUMNS = (
    "vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "ratecodeid",
    "pulocationid", "pu_borough", "pu_zone", "dolocationid", "do_borough", "do_zone", "passenger_count",
    "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type", "pickup_date",
)


TRIP_KEYS = TYPED_COLUMNS[1:]


def deliver_trips(text_rows: DataFrame, zones: DataFrame, table: str, quarantine: str, location: str) -> int:
    """Publish the trips of a delivery that the warehouse does not have; return how many were added.

    Trips are one if all their delivered fields agree, whichever file they come
    from. Text rows that cannot be placed go to the ``quarantine`` table with a
    reason and how often the delivery has them. Both tables are created below
    ``location`` if they are missing, and a delivery loaded again adds nothing.
    ``zones`` has ``locationid``, ``borough`` and ``zone``.
    """
    trips = parse_trip_text(text_rows).select(*TRIP_KEYS).distinct()
    for side in ("pu", "do"):
        lookup = zones.select(F.col("locationid").alias(f"{side}locationid"), F.col("borough").alias(f"{side}_borough"), F.col("zone").alias(f"{side}_zone"))
        trips = trips.join(lookup, f"{side}locationid", "left")
    trips = trips.withColumn("pickup_date", F.to_date("lpep_pickup_datetime")).select(*DELIVERED_COLUMNS)
    unplaced = quarantined_trip_text(text_rows)
    unplaced = unplaced.groupBy(*unplaced.columns).agg(F.count("*").alias("copies"))
    add_new_rows(unplaced, quarantine, "source_file", location=f"{location}/quarantine")
    return add_new_rows(trips, table, "pickup_date", TRIP_KEYS, f"{location}/trips")


def delivered_trips_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered trips published to a new warehouse table, partitioned by pickup date, and read back."""
    location = work_dir(spark, "delivered-trips")
    name = f"default.delivered_{location[-12:]}"
    deliver_trips(trip_text(spark, folder), zone_lookup(spark, folder, "locationid", "borough", "zone"), f"{name}_trips", f"{name}_quarantine", location)
    return spark.table(f"{name}_trips").select(*DELIVERED_COLUMNS)


DELIVERED_TRIPS_TO_WAREHOUSE_SQL = f"""
SELECT DISTINCT t.vendorid, t.lpep_pickup_datetime, t.lpep_dropoff_datetime, t.store_and_fwd_flag, t.ratecodeid,
       t.pulocationid, pu.borough AS pu_borough, pu.zone AS pu_zone,
       t.dolocationid, dz.borough AS do_borough, dz.zone AS do_zone,
       t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.total_amount, t.payment_type,
       CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date
FROM ({TRIP_TEXT_LOAD_SQL}) t
LEFT JOIN taxi_zones pu ON t.pulocationid = pu.locationid
LEFT JOIN taxi_zones dz ON t.dolocationid = dz.locationid
"""


def compaction_report(spark: SparkSession, table: str, file_bytes: int = DEFAULT_FILE_BYTES) -> DataFrame:
    """Merge the small files of a trip table partitioned by business date; rows and files of each date, before and after."""
    before = checkpointed(data_files(spark, table, "business_dt").select("business_dt", F.col("files").alias("files_before")))
    compact_partitions(spark, table, "business_dt", file_bytes)
    after = data_files(spark, table, "business_dt").select("business_dt", "row_count", F.col("files").alias("files_after"))
    return after.join(before, "business_dt").select("business_dt", "row_count", "files_before", "files_after")
