"""Zone lookup queries: name clean-up, flags, codes and conformance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import dates, text
from quarry.queries.common import zones


def load_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone row stamped with the run's date and start time (one value per run)."""
    return zones(spark, folder).select(
        "locationid", dates.current_date().alias("load_date"), dates.current_timestamp().alias("load_ts")
    )


# Runs of characters other than ASCII letters and digits.
NON_ALNUM_RUN = "[^A-Za-z0-9]+"


def zone_name_regex_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names as keys: every run of non-alphanumeric ASCII characters becomes one '_'."""
    return zones(spark, folder).select(
        "locationid", "zone", text.regexp_replace("zone", NON_ALNUM_RUN, "_").alias("zone_key")
    )


def zone_code_substring(spark: SparkSession, folder: str, start: int = 0, length: int = 4) -> DataFrame:
    """Short zone codes cut from a zero-based start."""
    return zones(spark, folder).select("locationid", "zone", text.substring("zone", start, length).alias("zone_code"))


def zone_name_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Literal, case-sensitive tests for text inside, at the start of and at the end of zone names."""
    return zones(spark, folder).select(
        "locationid",
        "zone",
        text.contains("zone", "Park").alias("has_park"),
        text.startswith("zone", "Velby").alias("starts_velby"),
        text.endswith("zone", "Quay").alias("ends_quay"),
    )


# First two whitespace-separated words of a name; group 1 is the first word.
TWO_WORDS = r"^(\S+)\s+(\S+)"


def zone_name_regexp_extract(spark: SparkSession, folder: str) -> DataFrame:
    """First word of each zone name ('' for names with a single word)."""
    return zones(spark, folder).select(
        "locationid", "zone", text.regexp_extract("zone", TWO_WORDS, 1).alias("first_word")
    )


# Slug steps, applied in order, each reading the previous result.
ZONE_SLUG_STEPS = (
    {"op": "trim"},
    {"op": "lower"},
    {"op": "regexp_replace", "pattern": " +", "replacement": "-"},
    {"op": "replace", "pattern": ".", "replacement": "", "literal": True},
    {"op": "substring", "start": 0, "length": 40},
)


def zone_label_string_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names turned into slugs by an ordered list of string steps."""
    return zones(spark, folder).select("locationid", "zone", text.chain("zone", ZONE_SLUG_STEPS).alias("zone_slug"))


def zone_lookup_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Zone rows whose name is missing, padded, shared with another id, or differs from another only in case/padding.

    The lookup is a small fixed dimension, so per-name counts are windowed
    directly over it.
    """
    z = zones(spark, folder).select("locationid", "zone")
    norm = F.lower(F.trim(F.col("zone")))
    named = F.col("zone").isNotNull()
    same_exact = F.count(F.lit(1)).over(Window.partitionBy("zone"))
    same_norm = F.count(F.lit(1)).over(Window.partitionBy(norm))
    flagged = z.select(
        "locationid",
        "zone",
        F.col("zone").isNull().alias("null_zone"),
        (named & (F.col("zone") != F.trim(F.col("zone")))).alias("padded"),
        (named & (same_exact > 1)).alias("name_shared"),
        (named & (same_norm > same_exact)).alias("case_clash"),
    )
    return flagged.where("null_zone OR padded OR name_shared OR case_clash")


ZONE_NAME_REGEX_REPLACE_SQL = """
SELECT locationid, zone, REGEXP_REPLACE(zone, '[^A-Za-z0-9]+', '_', 'g') AS zone_key FROM taxi_zones
"""

ZONE_CODE_SUBSTRING_SQL = """
SELECT locationid, zone, SUBSTRING(zone, 1, 4) AS zone_code FROM taxi_zones
"""

ZONE_NAME_FLAGS_SQL = """
SELECT locationid, zone, CONTAINS(zone, 'Park') AS has_park, STARTS_WITH(zone, 'Velby') AS starts_velby,
       SUFFIX(zone, 'Quay') AS ends_quay
FROM taxi_zones
"""

ZONE_NAME_REGEXP_EXTRACT_SQL = """
SELECT locationid, zone, REGEXP_EXTRACT(zone, '^(\\S+)\\s+(\\S+)', 1) AS first_word FROM taxi_zones
"""

ZONE_LABEL_STRING_STEPS_SQL = """
SELECT locationid, zone,
       SUBSTRING(REPLACE(REGEXP_REPLACE(LOWER(TRIM(zone, ' ')), ' +', '-', 'g'), '.', ''), 1, 40) AS zone_slug
FROM taxi_zones
"""

ZONE_LOOKUP_CONFORMANCE_SQL = """
WITH f AS (
  SELECT locationid, zone,
         zone IS NULL AS null_zone,
         COALESCE(zone <> TRIM(zone, ' '), FALSE) AS padded,
         COALESCE(COUNT(*) OVER (PARTITION BY zone) > 1 AND zone IS NOT NULL, FALSE) AS name_shared,
         COALESCE(COUNT(*) OVER (PARTITION BY LOWER(TRIM(zone, ' '))) > COUNT(*) OVER (PARTITION BY zone)
                  AND zone IS NOT NULL, FALSE) AS case_clash
  FROM taxi_zones
)
SELECT * FROM f WHERE null_zone OR padded OR name_shared OR case_clash
"""
