"""Questions about the past: months as they were closed, and vehicles that two shifts had at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.intervals import known_before, monthly_cover, overlapping_pairs, validity
from quarry.queries.common import EXACT_DECIMAL
from quarry.sources.files import read_table


def double_booked_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of shifts that had the same vehicle at the same time, never-ended shifts included."""
    return overlapping_pairs(read_table(spark, folder, "vehicle_shifts"), "vehicle_id", "started_at", "ended_at", "shift_id")


DOUBLE_BOOKED_VEHICLES_SQL = """
WITH held AS (SELECT * FROM vehicle_shifts WHERE ended_at IS NULL OR ended_at > started_at)
SELECT a.shift_id AS shift_id_1, b.shift_id AS shift_id_2, a.vehicle_id,
       greatest(a.started_at, b.started_at) AS overlap_start, least(a.ended_at, b.ended_at) AS overlap_end
FROM held a JOIN held b ON a.vehicle_id = b.vehicle_id AND a.shift_id < b.shift_id
 AND a.started_at < coalesce(b.ended_at, TIMESTAMP '9999-12-31') AND b.started_at < coalesce(a.ended_at, TIMESTAMP '9999-12-31')
"""


def vehicle_hours_in_use(spark: SparkSession, folder: str, reported_at: dt.datetime = dt.datetime(2018, 1, 1)) -> DataFrame:
    """Hours in which each vehicle had a shift, per month, next to the summed hours of its shifts; open shifts last until ``reported_at``."""
    until = F.lit(reported_at.isoformat(sep=" ")).cast("timestamp_ntz")
    shifts = read_table(spark, folder, "vehicle_shifts").withColumn("ended_at", F.least("ended_at", until))
    found = monthly_cover(shifts, "vehicle_id", "started_at", "ended_at")
    return found.select("vehicle_id", "month", (F.col("covered") / 3.6e9).alias("hours_in_use"), (F.col("summed") / 3.6e9).alias("shift_hours"))


VEHICLE_HOURS_IN_USE_SQL = """
WITH held AS (
  SELECT vehicle_id, started_at AS s, least(coalesce(ended_at, TIMESTAMP '2018-01-01'), TIMESTAMP '2018-01-01') AS e FROM vehicle_shifts
),
parts AS (
  SELECT vehicle_id, m, greatest(s, m) AS s, least(e, m + INTERVAL 1 MONTH) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('month', s)::TIMESTAMP, e, INTERVAL 1 MONTH)) AS m FROM held WHERE s < e AND vehicle_id IS NOT NULL)
  WHERE greatest(s, m) < least(e, m + INTERVAL 1 MONTH)
),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY vehicle_id, m ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM parts
)
SELECT vehicle_id, strftime(m, '%Y-%m') AS month,
       sum(greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(reach, s))))) / 3.6e9 AS hours_in_use,
       sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS shift_hours
FROM reached GROUP BY vehicle_id, m
"""


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup month, as known when the month closed and as known now.

    A month closes at the first instant of the next one. Each change holds until
    the trip's next one, so a single pass over the log answers both questions.
    """
    states = validity(read_table(spark, folder, "trip_changes"), ["trip_id"], ["changed_at", "delivery_id"]).where("not deleted")
    pickup = F.col("lpep_pickup_datetime")
    close = F.add_months(F.trunc(pickup, "month"), 1).cast("timestamp_ntz")

    def totals(name: str, counts: Column) -> list[Column]:
        amount = F.sum(F.when(counts, F.col("total_amount").cast(EXACT_DECIMAL)))
        return [F.count_if(counts).alias(f"{name}_trips"), F.coalesce(amount.cast("double"), F.lit(0.0)).alias(f"{name}_revenue")]

    month = F.concat_ws("-", F.lpad(F.year(pickup).cast("string"), 4, "0"), F.lpad(F.month(pickup).cast("string"), 2, "0"))
    found = states.groupBy(month.alias("pickup_month")).agg(*totals("closed", known_before(close, "changed_at")), *totals("current", F.col("valid_to").isNull()))
    return found.where("closed_trips > 0 or current_trips > 0")


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH log AS (SELECT DISTINCT * FROM trip_changes),
months AS (SELECT DISTINCT date_trunc('month', lpep_pickup_datetime) AS m FROM log),
closed AS (
  SELECT m, count(*) AS n, sum(total_amount) AS amount FROM (
    SELECT m, l.* FROM months JOIN log l ON l.changed_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, trip_id ORDER BY changed_at DESC, delivery_id DESC) = 1
  ) WHERE NOT deleted AND date_trunc('month', lpep_pickup_datetime) = m GROUP BY m
),
now AS (
  SELECT date_trunc('month', lpep_pickup_datetime) AS m, count(*) AS n, sum(total_amount) AS amount FROM (
    SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, delivery_id DESC) = 1
  ) WHERE NOT deleted GROUP BY 1
)
SELECT strftime(m, '%Y-%m') AS pickup_month, coalesce(closed.n, 0) AS closed_trips, coalesce(closed.amount, 0) AS closed_revenue,
       coalesce(now.n, 0) AS current_trips, coalesce(now.amount, 0) AS current_revenue
FROM closed FULL JOIN now USING (m)
"""
