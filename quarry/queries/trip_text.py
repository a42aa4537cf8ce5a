"""Delivered trip text: casts, timestamp parsing and the typed load with quarantine.

Delivered files hold every field as text in several time formats, with junk
and padding. Parsing is done with built-in expressions only (regular
expression checks, ``try_*`` casts and Spark datetime patterns), so it runs
inside generated code and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import dates
from quarry.functions.numbers import parse_double, parse_int
from quarry.operators import columns
from quarry.plans.workspace import work_dir
from quarry.queries.common import trips
from quarry.sinks.files import write_parquet
from quarry.sources.files import read_parquet, table_path

TRIP_TEXT_SCHEMA = (
    "source_file STRING, vendorid STRING, lpep_pickup_datetime STRING, lpep_dropoff_datetime STRING, "
    "store_and_fwd_flag STRING, ratecodeid STRING, pulocationid STRING, dolocationid STRING, "
    "passenger_count STRING, trip_distance STRING, fare_amount STRING, tip_amount STRING, "
    "total_amount STRING, payment_type STRING"
)

INT_FIELDS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid", "passenger_count", "payment_type")
DOUBLE_FIELDS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
TIME_FIELDS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")

TYPED_COLUMNS = (
    "source_file",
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
    "total_amount",
    "payment_type",
)


def trip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered trip text read with its declared all-text schema, never an inferred one."""
    return read_parquet(spark, table_path(folder, "trip_text"), StructType.fromDDL(TRIP_TEXT_SCHEMA))


def typed_trip_columns():
    """Typed expressions for every trip text field, in output order."""
    exprs = {"source_file": F.col("source_file")}
    for c in TYPED_COLUMNS[1:]:
        if c in INT_FIELDS:
            exprs[c] = parse_int(F.col(c))
        elif c in DOUBLE_FIELDS:
            exprs[c] = parse_double(F.col(c))
        elif c in TIME_FIELDS:
            exprs[c] = dates.parse_timestamp_any(F.col(c))
        else:
            exprs[c] = F.trim(F.col(c))
    return [e.alias(c) for c, e in exprs.items()]


def quarantine_reason():
    """Why a text row cannot be placed, or NULL when it can."""
    pickup = dates.parse_timestamp_any(F.col("lpep_pickup_datetime"))
    zone = parse_int(F.col("pulocationid"))
    return F.concat_ws(
        "; ",
        F.when(pickup.isNull(), F.lit("pickup time missing or unparseable")),
        F.when(zone.isNull(), F.lit("pickup zone missing or not an integer")),
    )


def parse_trip_text(text_rows: DataFrame) -> DataFrame:
    """Typed rows for the text rows that can be placed (pickup time and zone both parse)."""
    typed = text_rows.select(*typed_trip_columns())
    return typed.where(F.col("lpep_pickup_datetime").isNotNull() & F.col("pulocationid").isNotNull())


def quarantined_trip_text(text_rows: DataFrame) -> DataFrame:
    """Text rows that cannot be placed, unchanged, with the reason."""
    reason = quarantine_reason()
    return text_rows.select(*text_rows.columns, reason.alias("reason")).where(F.col("reason") != "")


def load_trip_text(text_rows: DataFrame, typed_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write typed rows and quarantined rows (with their original text and a reason) as Parquet.

    Every input row lands in exactly one of the two outputs: a row is
    quarantined exactly when its pickup time or pickup zone does not parse.
    """
    write_parquet(parse_trip_text(text_rows), typed_path, mode)
    write_parquet(quarantined_trip_text(text_rows), quarantine_path, mode)


def trip_text_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Four text columns cast in place to numbers; invalid text gives NULL."""
    t = trip_text(spark, folder).select("source_file", "vendorid", "passenger_count", "trip_distance", "total_amount")
    return columns.cast_columns(
        t, {"vendorid": "int", "passenger_count": "int", "trip_distance": "double", "total_amount": "double"}
    )


def trip_text_to_date(spark: SparkSession, folder: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Pickup date from text fitting one pattern as a whole; NULL otherwise."""
    return trip_text(spark, folder).select(
        "source_file", "lpep_pickup_datetime", dates.to_date("lpep_pickup_datetime", pattern).alias("pickup_date")
    )


def trip_timestamp_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off text in mixed formats rewritten as ``yyyyMMdd:HH:mm:ss``."""
    return trip_text(spark, folder).select(
        "source_file",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        dates.normalize_timestamp_text("lpep_pickup_datetime").alias("pickup_norm"),
        dates.normalize_timestamp_text("lpep_dropoff_datetime").alias("dropoff_norm"),
    )


def source_file_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered file names split into parts, with the shard number and row count per file."""
    per_file = trip_text(spark, folder).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    parts = F.split(F.regexp_replace("source_file", r"\.csv$", ""), "_", -1)
    last = F.element_at(parts, -1)
    return per_file.select(
        "source_file",
        parts.alias("name_parts"),
        F.size(parts).alias("n_parts"),
        F.when(last.rlike("^[0-9]+$"), last.try_cast("int")).alias("shard"),
        "rows",
    )


def trip_text_load_result(spark: SparkSession, text_rows: DataFrame, work: str) -> DataFrame:
    """Load text rows into ``work``/typed and ``work``/quarantine; return the typed rows read back."""
    typed_path, quarantine_path = f"{work}/typed", f"{work}/quarantine"
    load_trip_text(text_rows, typed_path, quarantine_path)
    return spark.read.parquet(typed_path)


def trip_text_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips loaded from the delivered text table, unplaceable rows quarantined."""
    return trip_text_load_result(spark, trip_text(spark, folder), work_dir(spark, "trip-text-load"))


def typed_trip_sources_union(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse trips and parsed text trips in one typed list, by position."""
    cols = ["vendorid", "lpep_pickup_datetime", "pulocationid", "dolocationid", "passenger_count", "total_amount"]
    warehouse = trips(spark, folder).select(F.lit("taxi_trips").alias("source"), *cols)
    delivered = parse_trip_text(trip_text(spark, folder)).select(F.col("source_file").alias("source"), *cols)
    return warehouse.union(delivered)


_INT_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _duck_int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_INT_FORM}') "
            f"THEN TRY_CAST(TRUNC(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,10))) AS INTEGER) END")


def _duck_double(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_INT_FORM}') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"


TRIP_TEXT_CAST_SQL = f"""
SELECT source_file, {_duck_int('vendorid')} AS vendorid, {_duck_int('passenger_count')} AS passenger_count,
       {_duck_double('trip_distance')} AS trip_distance, {_duck_double('total_amount')} AS total_amount
FROM trip_text
"""

SOURCE_FILE_PARTS_SQL = """
SELECT source_file, name_parts, CAST(len(name_parts) AS INTEGER) AS n_parts,
       CASE WHEN regexp_full_match(name_parts[-1], '[0-9]+') THEN TRY_CAST(name_parts[-1] AS INTEGER) END AS shard,
       rows
FROM (
  SELECT source_file, string_split(regexp_replace(source_file, '\\.csv$', ''), '_') AS name_parts,
         CAST(COUNT(*) AS BIGINT) AS rows
  FROM trip_text GROUP BY source_file
)
"""

_DUCK_FORMATS = ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %I:%M:%S %p", "%Y%m%d:%H:%M:%S", "%Y-%m-%dT%H:%M:%S")


def _duck_time(c: str) -> str:
    tries = ", ".join(f"try_strptime(trim({c}, ' '), '{f}')" for f in _DUCK_FORMATS)
    return f"CAST(COALESCE({tries}) AS TIMESTAMP)"


TRIP_TIMESTAMP_NORMALIZE_SQL = f"""
SELECT source_file, lpep_pickup_datetime, lpep_dropoff_datetime,
       strftime({_duck_time('lpep_pickup_datetime')}, '%Y%m%d:%H:%M:%S') AS pickup_norm,
       strftime({_duck_time('lpep_dropoff_datetime')}, '%Y%m%d:%H:%M:%S') AS dropoff_norm
FROM trip_text
"""

TRIP_TEXT_TO_DATE_SQL = """
SELECT source_file, lpep_pickup_datetime,
       CAST(try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date
FROM trip_text
"""

_DUCK_TYPED = f"""
SELECT source_file, {_duck_int('vendorid')} AS vendorid,
       {_duck_time('lpep_pickup_datetime')} AS lpep_pickup_datetime,
       {_duck_time('lpep_dropoff_datetime')} AS lpep_dropoff_datetime,
       trim(store_and_fwd_flag, ' ') AS store_and_fwd_flag, {_duck_int('ratecodeid')} AS ratecodeid,
       {_duck_int('pulocationid')} AS pulocationid, {_duck_int('dolocationid')} AS dolocationid,
       {_duck_int('passenger_count')} AS passenger_count, {_duck_double('trip_distance')} AS trip_distance,
       {_duck_double('fare_amount')} AS fare_amount, {_duck_double('tip_amount')} AS tip_amount,
       {_duck_double('total_amount')} AS total_amount, {_duck_int('payment_type')} AS payment_type
FROM trip_text
"""

TRIP_TEXT_LOAD_SQL = f"""
SELECT * FROM ({_DUCK_TYPED}) WHERE lpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
"""

TYPED_TRIP_SOURCES_UNION_SQL = f"""
SELECT 'taxi_trips' AS source, vendorid, lpep_pickup_datetime, pulocationid, dolocationid, passenger_count, total_amount
FROM taxi_trips
UNION ALL
SELECT source_file, vendorid, lpep_pickup_datetime, pulocationid, dolocationid, passenger_count, total_amount
FROM ({TRIP_TEXT_LOAD_SQL})
"""


def trip_text_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each delivered file that the typed load would quarantine, per reason."""
    return (
        quarantined_trip_text(trip_text(spark, folder))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


TRIP_TEXT_QUARANTINE_REPORT_SQL = f"""
SELECT source_file, reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM (
  SELECT source_file,
         concat_ws('; ',
                   CASE WHEN {_duck_time('lpep_pickup_datetime')} IS NULL THEN 'pickup time missing or unparseable' END,
                   CASE WHEN {_duck_int('pulocationid')} IS NULL THEN 'pickup zone missing or not an integer' END) AS reason
  FROM trip_text
)
WHERE reason <> ''
GROUP BY source_file, reason
"""


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: its rows, its distinct rows and the rows that repeat an earlier one.

    A file delivered twice shows up as repeated rows under the same file
    name. Rows are first reduced to one row per distinct text row with its
    copy count (a partial aggregate, so a heavily repeated row never piles
    up in one task), then summed per file.
    """
    text = trip_text(spark, folder)
    copies = text.groupBy(*text.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("source_file")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT source_file, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, COUNT(*) AS copies FROM trip_text GROUP BY ALL)
GROUP BY source_file
"""
