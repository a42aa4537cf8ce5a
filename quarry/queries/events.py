"""Queries over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import read_table


def event_props_json(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level integer field ``k`` of each event's JSON properties; NULL when absent or not an integer."""
    # The parser ignores what follows a value. Text that is valid both as a member and as an element has nothing there.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    member = F.from_json(F.concat(F.lit('{"v":'), "props", F.lit("}")), "v STRUCT<k: INT>", strict)
    element = F.from_json(F.concat(F.lit("["), "props", F.lit("]")), "ARRAY<STRUCT<k: INT>>", strict)
    return read_table(spark, folder, "events").select(
        "event_id",
        "event_type",
        F.when(element.isNotNull(), member["v"]["k"]).alias("k"),
    )


EVENT_PROPS_JSON_SQL = """
SELECT event_id, event_type,
       CASE WHEN json_type(TRY_CAST(props AS JSON), '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(TRY_CAST(props AS JSON), '$.k') AS INTEGER) END AS k
FROM events
"""
