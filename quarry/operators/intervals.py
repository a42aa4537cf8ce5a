"""Time intervals: overlapping pairs, covered time, and states that hold from one change to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTES_OF_SHORTEST = 64


def minute_number(time: str | Column) -> Column:
    """Whole minutes since 1970 of a zone-free time; no session time zone is applied."""
    t = F.col(time) if isinstance(time, str) else time
    return F.datediff(t, F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)


def overlapping_pairs(df: DataFrame, key: str, start: str, end: str, id_col: str) -> DataFrame:
    """Every pair of intervals of one ``key`` that share a moment: ids, key, and when they overlap.

    An interval runs from ``start`` up to, but not including, ``end``; NULL means
    without end, and one that does not end after its start holds nothing. A pair
    comes once, as ``<id_col>_1`` < ``<id_col>_2``, with ``overlap_start`` and
    ``overlap_end``. A NULL key matches nothing; ids are unique.

    Two intervals overlap exactly if the later one starts within the earlier one.
    So intervals only meet starts, in cells of time about as wide as the interval:
    long intervals lie in wide cells and short ones in narrow cells, each in two at
    most, and a start lies in one cell of every width. The work follows the number
    of pairs found, not of all pairs of a key, and a key with many rows is spread
    over its cells.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    rows = rows.select(F.col(key).alias("key"), F.col(id_col).alias("id"), F.col(start).alias("start"), F.col(end).alias("end"))
    # No start lies beyond the last one, so later and missing ends need no cells there.
    last = rows.agg(F.max(minute_number("start"))).first()[0] or 0
    first_minute = minute_number("start")
    last_minute = F.least(F.coalesce(minute_number("end"), F.lit(last)), F.lit(last))
    level = F.greatest(F.ceil(F.log2((last_minute - first_minute + 1) / MINUTES_OF_SHORTEST)), F.lit(0)).cast("int")
    spans = rows.withColumn("level", level)
    levels = [r.level for r in spans.select("level").distinct().collect()]

    def cell(minute: Column) -> Column:
        return F.floor(minute / (F.pow(F.lit(2.0), F.col("level")) * MINUTES_OF_SHORTEST))

    spans = spans.select("key", "level", F.explode(F.sequence(cell(first_minute), cell(last_minute))).alias("cell"), *(F.col(c).alias(f"a_{c}") for c in ("id", "start", "end")))
    starts = rows.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn("cell", cell(first_minute))
    earlier = (F.col("a_start") < F.col("start")) | (F.col("a_start") == F.col("start")) & (F.col("a_id") < F.col("id"))
    within = F.col("a_end").isNull() | (F.col("start") < F.col("a_end"))
    pairs = starts.join(spans, ["key", "level", "cell"]).where(earlier & within)
    return pairs.select(
        F.least("id", "a_id").alias(f"{id_col}_1"),
        F.greatest("id", "a_id").alias(f"{id_col}_2"),
        F.col("key").alias(key),
        F.col("start").alias("overlap_start"),
        F.least("end", "a_end").alias("overlap_end"),
    )


def validity(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """A change log with ``valid_to``: when the next change of the same key takes over, NULL for the latest.

    The first of ``order_by`` is the time of a change, from which on it holds; the
    others decide between changes of one time. A repeated change holds for no time
    but in its last copy, so repeats need not be removed first.
    """
    return changes.withColumn("valid_to", F.lead(order_by[0]).over(Window.partitionBy(*keys).orderBy(*order_by)))


def known_before(time: Column, valid_from: str) -> Column:
    """Whether a row of ``validity`` is its key's state from changes strictly before ``time``."""
    return (F.col(valid_from) < time) & (F.col("valid_to").isNull() | (F.col("valid_to") >= time))


def _microseconds(time: Column) -> Column:
    """Microseconds since 1970 of a zone-free time; no session time zone is applied."""
    return minute_number(time) * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def monthly_cover(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Time that the intervals of each ``key`` cover in each calendar month: ``key``, ``month`` (yyyy-MM), ``covered``, ``summed``.

    Both are in microseconds; ``covered`` counts overlapping time once, ``summed``
    once for each interval. An interval runs from ``start`` up to, but not
    including, ``end``; one that does not end after its start, or has a NULL in any
    of the three columns, counts for nothing.

    Running over the intervals by start, each adds what lies beyond the furthest end
    so far. Intervals are taken by the hour in which they start, with the furthest
    end of the earlier hours added, so no task sorts all intervals of a busy key.
    """
    month = [(F.year(c) * 12 + F.month(c) - 1).cast("int") for c in (start, end)]
    rows = df.where(F.col(key).isNotNull() & (F.col(end) > F.col(start)))
    rows = rows.select(F.col(key).alias("key"), _microseconds(F.col(start)).alias("start"), _microseconds(F.col(end)).alias("end"), F.explode(F.sequence(*month)).alias("month"))

    def begins(m: Column) -> Column:
        return _microseconds(F.make_date(F.floor(m / 12).cast("int"), m % 12 + 1, F.lit(1)).cast("timestamp_ntz"))

    parts = rows.select("key", "month", F.greatest("start", begins(F.col("month"))).alias("start"), F.least("end", begins(F.col("month") + 1)).alias("end")).where("start < end")
    parts = parts.withColumn("hour", F.floor(F.col("start") / 3_600_000_000))
    earlier = Window.partitionBy("key", "month").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    reach = parts.groupBy("key", "month", "hour").agg(F.max("end").alias("end")).select("key", "month", "hour", F.max("end").over(earlier).alias("reach"))
    before = F.max("end").over(Window.partitionBy("key", "month", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("before", before).join(reach, ["key", "month", "hour"])
    fresh = F.greatest(F.col("end") - F.greatest("start", "before", "reach"), F.lit(0))
    name = F.concat_ws("-", F.lpad(F.floor(F.col("month") / 12).cast("string"), 4, "0"), F.lpad((F.col("month") % 12 + 1).cast("string"), 2, "0"))
    totals = parts.groupBy("key", "month").agg(F.sum(fresh).alias("covered"), F.sum(F.col("end") - F.col("start")).alias("summed"))
    return totals.select(F.col("key").alias(key), name.alias("month"), "covered", "summed")
