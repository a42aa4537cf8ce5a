"""Shared helpers for the queries over the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.sources.files import read_table

# Zone lookup rows allowed before the lookup stops being broadcast.
ZONE_BROADCAST_ROWS = 100_000

TRIP_COLUMNS = (
    "vendorid",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "payment_type",
    "trip_type",
    "business_dt",
)

TRIP_SCHEMA = (
    "vendorid INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, ratecodeid INT, pulocationid INT, dolocationid INT, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE, "
    "tolls_amount DOUBLE, total_amount DOUBLE, payment_type INT, trip_type INT, business_dt DATE"
)


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_trips")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")


def zone_lookup(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Selected zone columns, broadcast when the lookup is within its row bound."""
    return bounded_broadcast(zones(spark, folder).select(*columns), ZONE_BROADCAST_ROWS)


def trips_with_pickup_borough(spark: SparkSession, folder: str, *trip_columns: str) -> DataFrame:
    """Trips left-joined to the zone lookup on pickup id; no zone gives a NULL borough."""
    lookup = zone_lookup(spark, folder, "locationid", "borough")
    return (
        trips(spark, folder)
        .select(*trip_columns)
        .join(lookup, F.col("pulocationid") == F.col("locationid"), "left")
        .drop("locationid")
    )


# Amounts and distances are summed as decimals: the total is exact and does
# not depend on the order in which partitions are combined.
EXACT_DECIMAL = "decimal(28,10)"


def exact_sum(col: str):
    """Exact sum of a DOUBLE column, as a decimal (NULL when the group has no value)."""
    return F.sum(F.col(col).cast(EXACT_DECIMAL))


def exact_mean(col: str):
    """Mean of a DOUBLE column: the exact sum, rounded once to DOUBLE, over the count of values."""
    return exact_sum(col).cast("double") / F.count(col)


def business_month(col: str = "business_dt"):
    """Business date as ``yyyy-MM`` text."""
    return F.date_format(F.col(col), "yyyy-MM")
