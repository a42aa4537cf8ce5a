"""Queries over the taxi trip table and its zone lookup.

Design rules followed throughout:

* aggregate trips before joining them to the zone lookup wherever the result
  is per zone, so the join sees one row per zone (pair) instead of one per trip;
* the zone lookup is broadcast only after its row count is checked;
* windows run over already aggregated rows (per zone and day, per borough and
  hour), never over raw trips, so a hot zone costs one row per day, not a
  task holding a tenth of all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import dates
from quarry.operators import columns, summaries, windows
from quarry.operators.joins import range_join
from quarry.plans.workspace import checkpointed
from quarry.queries.common import (
    TRIP_COLUMNS,
    business_month,
    exact_mean,
    exact_sum,
    trips,
    trips_with_pickup_borough,
    zone_lookup,
    zones,
)


def trip_global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of totals over all trips."""
    return trips(spark, folder).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        exact_sum("total_amount").cast("double").alias("revenue"),
        exact_mean("trip_distance").alias("avg_distance"),
        F.min("lpep_pickup_datetime").alias("min_pickup"),
        F.max("lpep_pickup_datetime").alias("max_pickup"),
    )


def fare_statistics_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Spread and shape of trip totals per pickup borough (NULL borough: no zone).

    Moments come from one aggregation; the exact median from counts per
    distinct amount (see ``grouped_median``), joined on the borough.
    """
    t = trips_with_pickup_borough(spark, folder, "pulocationid", "total_amount")
    x = F.col("total_amount")
    moments = t.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.stddev_samp(x).alias("stddev"),
        F.var_samp(x).alias("variance"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    )
    medians = summaries.grouped_median(t, ["borough"], "total_amount").withColumnRenamed("borough", "m_borough")
    return moments.join(medians, moments.borough.eqNullSafe(medians.m_borough), "left").drop("m_borough")


def fare_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of trip totals per pickup borough.

    The sketch keeps a bounded summary per group (rank error 1/accuracy), so
    memory does not grow with the group's row count.
    """
    t = trips_with_pickup_borough(spark, folder, "pulocationid", "total_amount")
    p = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("borough").agg(p.alias("p")).select(
        "borough", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def approx_distinct_pickup_times(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup times per pickup zone id."""
    return (
        trips(spark, folder)
        .groupBy("pulocationid")
        .agg(F.approx_count_distinct("lpep_pickup_datetime", rsd).alias("approx_pickup_times"))
    )


def distinct_routes_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of distinct (pickup, drop-off) id pairs per vendor, pairs with a NULL id excluded."""
    return summaries.aggregate(
        trips(spark, folder),
        ["vendorid"],
        [summaries.Measure("count_distinct", ("pulocationid", "dolocationid"), "routes")],
    )


def dropoff_zone_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct drop-off ids per pickup id; sets are bounded by the number of zones."""
    return (
        trips(spark, folder)
        .groupBy("pulocationid")
        .agg(F.sort_array(F.collect_set("dolocationid")).alias("dropoff_ids"))
        .withColumn("n_dropoffs", F.size("dropoff_ids"))
    )


def _route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder).groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("trips"))


def borough_pair_trip_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips for every ordered pair of boroughs, 0 for pairs without trips.

    Trips are first reduced to counts per (pickup id, drop-off id); the
    borough pairs come from exploding the lookup's distinct borough list
    twice, which is bounded by the lookup, not by the trips.
    """
    lookup = zone_lookup(spark, folder, "locationid", "borough")
    pu = lookup.select(F.col("locationid").alias("pulocationid"), F.col("borough").alias("pu_borough"))
    do = lookup.select(F.col("locationid").alias("dolocationid"), F.col("borough").alias("do_borough"))
    counts = (
        _route_counts(spark, folder)
        .join(pu, "pulocationid")
        .join(do, "dolocationid")
        .groupBy("pu_borough", "do_borough")
        .agg(F.sum("trips").alias("trips"))
    )
    pairs = (
        zones(spark, folder)
        .agg(F.collect_set("borough").alias("b"))
        .select(F.explode("b").alias("pu_borough"), "b")
        .select("pu_borough", F.explode("b").alias("do_borough"))
    )
    return pairs.join(counts, ["pu_borough", "do_borough"], "left").select(
        "pu_borough", "do_borough", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )


# Distance tiers: name, lower bound (inclusive), upper bound (exclusive), in miles.
DISTANCE_TIERS = (("short", 0.0, 2.0), ("medium", 2.0, 10.0), ("long", 10.0, 100.0))


def trip_distance_tier_range_join(spark: SparkSession, folder: str, tiers=DISTANCE_TIERS) -> DataFrame:
    """Trips, revenue and mean distance per distance tier, by a range join on the tier bounds.

    A small tier table is broadcast and each trip compared with every tier in
    place; a large one is joined through distance buckets (see ``range_join``).
    """
    tier_df = spark.createDataFrame(list(tiers), "tier STRING, lo DOUBLE, hi DOUBLE")
    t = trips(spark, folder).select("trip_distance", "total_amount")
    joined = range_join(t, tier_df, "trip_distance", "lo", "hi")
    return joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").cast("double").alias("revenue"),
        exact_mean("trip_distance").alias("avg_distance"),
    )


def trip_endpoints_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and drop-offs stacked as zone visits; duplicates kept."""
    t = trips(spark, folder)
    pickups = t.select(
        F.col("pulocationid").alias("locationid"),
        F.col("lpep_pickup_datetime").alias("event_time"),
        F.lit("pickup").alias("role"),
    )
    dropoffs = t.select("dolocationid", "lpep_dropoff_datetime", F.lit("dropoff"))
    return pickups.union(dropoffs)


def _pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trips(spark, folder).groupBy("pulocationid").agg(F.count(F.lit(1)).alias("pickups"))


def zone_trip_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Zones full-outer-joined to pickup counts per id; unmatched ids from both sides kept."""
    z = zones(spark, folder).select("locationid", "zone")
    c = _pickup_counts(spark, folder)
    return z.join(c, z.locationid == c.pulocationid, "full").select("locationid", "zone", "pulocationid", "pickups")


def zone_trip_counts_right(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups for every zone in the lookup (0 when none); counts are made before the join."""
    c = _pickup_counts(spark, folder)
    z = zones(spark, folder).select("locationid", "borough", "zone")
    return c.join(z, c.pulocationid == z.locationid, "right").select(
        "locationid", "borough", "zone", F.coalesce(F.col("pickups"), F.lit(0)).alias("pickups")
    )


def zones_with_refund_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Zones where at least one refunded trip was picked up, each zone once."""
    refund_ids = trips(spark, folder).where(F.col("total_amount") < 0).select("pulocationid").distinct()
    z = zones(spark, folder)
    return z.join(refund_ids, z.locationid == refund_ids.pulocationid, "left_semi")


def trips_unknown_pickup_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose pickup id is NULL or absent from the zone lookup."""
    lookup = zone_lookup(spark, folder, "locationid")
    t = trips(spark, folder)
    return t.join(lookup, t.pulocationid == lookup.locationid, "left_anti")


def trips_known_zones_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Trips paired with their pickup zone; trips without a known zone dropped."""
    lookup = zone_lookup(spark, folder, "locationid", "borough", "zone")
    t = trips(spark, folder).select("lpep_pickup_datetime", "pulocationid", "total_amount")
    return t.join(lookup, t.pulocationid == lookup.locationid, "inner").select(
        "lpep_pickup_datetime", "pulocationid", "total_amount", "borough", "zone"
    )


def hourly_active_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way in each clock hour.

    A trip is under way in every hour from its pickup hour through its
    drop-off hour. Instead of generating one row per trip and hour (a trip
    with a clock error can span years), each trip adds +1 at its pickup hour
    and -1 after its drop-off hour. Summing those changes per hour reduces
    the trips to at most one row per distinct hour. The hours are
    range-partitioned into slices; a running sum inside each slice, shifted
    by the total change of earlier slices, gives the count from each change
    point to the next, which is then expanded to the hours it covers. No
    task ever holds all hours.
    """
    t = trips(spark, folder).where(
        F.col("lpep_dropoff_datetime").isNotNull()
        & (F.col("lpep_dropoff_datetime") >= F.col("lpep_pickup_datetime"))
    )
    start = dates.hour_start("lpep_pickup_datetime")
    end = dates.hour_start("lpep_dropoff_datetime") + F.expr("INTERVAL 1 HOUR")
    changes = t.select(
        F.explode(F.array(F.struct(start.alias("h"), F.lit(1).alias("d")), F.struct(end.alias("h"), F.lit(-1).alias("d")))).alias("c")
    ).select("c.h", "c.d")
    n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, as two branches below read the slice numbers and must see the same ones.
    per_hour = checkpointed(
        changes.groupBy("h")
        .agg(F.sum("d").alias("d"))
        .repartitionByRange(n_slices, "h")
        .withColumn("slice", F.spark_partition_id())
    )
    # One row per slice of hours: the change before it and the slice's first hour.
    ordered = Window.orderBy("slice")
    offsets = (
        per_hour.groupBy("slice")
        .agg(F.sum("d").alias("slice_d"), F.min("h").alias("first_h"))
        .select(
            "slice",
            F.coalesce(F.sum("slice_d").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                "before"
            ),
            F.lead("first_h").over(ordered).alias("next_first_h"),
        )
    )
    local = Window.partitionBy("slice").orderBy("h")
    # The offsets hold one row per slice, at most the shuffle partition count.
    levels = (
        per_hour.join(F.broadcast(offsets), "slice")
        .select(
            "h",
            (F.col("before") + F.sum("d").over(local.rowsBetween(Window.unboundedPreceding, 0))).alias("active"),
            F.coalesce(F.lead("h").over(local), F.col("next_first_h")).alias("next_h"),
        )
        .where(F.col("active") > 0)
    )
    return levels.select(
        F.explode(F.sequence("h", F.col("next_h") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
        F.col("active").cast("bigint").alias("active_trips"),
    )


def _daily_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (
        trips(spark, folder)
        .groupBy("pulocationid", F.to_date("lpep_pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_zone_trips_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pickups per zone id beside the count of the zone's previous active day."""
    return windows.window_column(
        _daily_zone_counts(spark, folder), "lag", "prev_trips", ["pulocationid"], ["pickup_date"], "trips"
    )


def daily_zone_trips_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pickups per zone id beside the count of the zone's next active day."""
    return windows.window_column(
        _daily_zone_counts(spark, folder), "lead", "next_trips", ["pulocationid"], ["pickup_date"], "trips"
    )


def _days_late():
    return F.datediff(F.col("business_dt"), F.to_date("lpep_pickup_datetime"))


def late_arrival_days(spark: SparkSession, folder: str) -> DataFrame:
    """How many trips were delivered each number of days after pickup."""
    return trips(spark, folder).groupBy(_days_late().alias("days_late")).agg(F.count(F.lit(1)).alias("trips"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date: rows, rows picked up on an earlier day, largest delay and late share."""
    t = trips(spark, folder).select("business_dt", _days_late().alias("days_late"))
    late = F.col("days_late") > 0
    return (
        t.groupBy("business_dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, F.col("days_late"))).alias("max_days_late"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def business_date_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each business date with the day before and the date one week later."""
    return (
        trips(spark, folder)
        .select("business_dt")
        .distinct()
        .select(
            "business_dt",
            dates.subtract_days("business_dt", 1).alias("prev_day"),
            dates.add_days("business_dt", 7).alias("next_week"),
        )
    )


def pickup_year_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup calendar year and month."""
    return (
        trips(spark, folder)
        .groupBy(
            dates.year("lpep_pickup_datetime").alias("pickup_year"),
            dates.month("lpep_pickup_datetime").alias("pickup_month"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def pickup_text_format(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off times written as ``yyyyMMdd:HH:mm:ss`` text, with no zone shift."""
    return trips(spark, folder).select(
        "lpep_pickup_datetime",
        dates.date_format("lpep_pickup_datetime", dates.COMPACT_FORMAT).alias("pickup_text"),
        "lpep_dropoff_datetime",
        dates.date_format("lpep_dropoff_datetime", dates.COMPACT_FORMAT).alias("dropoff_text"),
    )


def _round_half_up(x, places: int):
    """Round half up after first fixing the value to 10 decimal places.

    Fixing the value first removes binary floating-point noise, so a
    quotient such as 2.375 that is computed as 2.37499999... still rounds up.
    Values too large for that are rounded as they are.
    """
    fixed = F.round(x.try_cast("decimal(38,10)"), places).cast("double")
    return F.coalesce(fixed, F.round(x, places))


def trip_fare_math(spark: SparkSession, folder: str) -> DataFrame:
    """Tip percentage, duration in minutes and average speed; NULL where undefined, never an error."""
    t = trips(spark, folder)
    micros = F.timestamp_diff("MICROSECOND", F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))
    tip_pct = F.when(F.col("fare_amount") != 0, _round_half_up(F.try_divide(F.col("tip_amount") * 100.0, F.col("fare_amount")), 1))
    speed = F.when(micros > 0, _round_half_up(F.try_divide(F.col("trip_distance") * 3_600_000_000.0, micros), 2))
    return t.select(
        "lpep_pickup_datetime",
        "trip_distance",
        tip_pct.alias("tip_pct"),
        (micros / F.lit(60_000_000.0)).alias("duration_min"),
        speed.alias("speed_mph"),
    )


FARE_BAND_SQL_EXPRESSION = (
    "CASE WHEN total_amount IS NULL THEN 'unknown' "
    "WHEN total_amount < 0 THEN 'refund' "
    "WHEN total_amount < 10 THEN 'low' "
    "WHEN total_amount < 30 THEN 'mid' "
    "ELSE 'high' END"
)


def fare_band_case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Trips labelled with a fare band from their total amount (replacing any existing band column)."""
    t = trips(spark, folder).select("lpep_pickup_datetime", "pulocationid", "dolocationid", "total_amount")
    return columns.with_expression(t, "fare_band", FARE_BAND_SQL_EXPRESSION)


SUSPICIOUS_TRIP_CONDITION = (
    "lpep_dropoff_datetime < lpep_pickup_datetime "
    "OR lpep_pickup_datetime < TIMESTAMP_NTZ'2017-01-01 00:00:00' "
    "OR lpep_pickup_datetime >= TIMESTAMP_NTZ'2018-01-01 00:00:00' "
    "OR total_amount < 0 OR trip_distance > 1000 "
    "OR passenger_count = 0 OR passenger_count IS NULL OR pulocationid IS NULL"
)


def suspicious_trip_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Trips breaking at least one plausibility rule."""
    return columns.filter_rows(trips(spark, folder), SUSPICIOUS_TRIP_CONDITION)


def trip_exact_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trip rows over all columns, NULL equal to NULL."""
    return columns.distinct_rows(trips(spark, folder))


def trip_column_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen trip columns in a given order, then listed ones dropped (unknown names ignored)."""
    return columns.project(
        trips(spark, folder),
        ["pulocationid", "dolocationid", "lpep_pickup_datetime", "total_amount", "passenger_count"],
        drop=["passenger_count", "no_such_column"],
    )


def column_swap_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off id names swapped and total renamed, all at once."""
    t = trips(spark, folder).select("pulocationid", "dolocationid", "total_amount")
    return columns.rename_columns(
        t,
        {"pulocationid": "dolocationid", "dolocationid": "pulocationid", "total_amount": "amount", "missing_col": "other"},
    )


def trip_amount_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Four money columns of each trip as four rows of (amount_type, amount); NULLs kept."""
    return summaries.unpivot(
        trips(spark, folder),
        ["vendorid", "lpep_pickup_datetime", "pulocationid"],
        ["fare_amount", "tip_amount", "tolls_amount", "total_amount"],
        "amount_type",
        "amount",
    )


PAYMENT_TYPES = (1, 2, 3, 4, 5)


def payment_type_pivot_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per business month with one count column per payment type (NULL when none)."""
    t = trips(spark, folder).select(business_month().alias("business_month"), "payment_type")
    return summaries.pivot(
        t,
        ["business_month"],
        "payment_type",
        list(PAYMENT_TYPES),
        summaries.Measure("count", "*"),
        [f"payment_{p}" for p in PAYMENT_TYPES],
    )


def monthly_borough_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per business month and pickup borough, with its share of the month."""
    t = trips_with_pickup_borough(spark, folder, "business_dt", "pulocationid", "total_amount")
    per = t.groupBy(business_month().alias("business_month"), "borough").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("exact_revenue")
    )
    month_total = F.sum("exact_revenue").over(Window.partitionBy("business_month")).cast("double")
    revenue = F.col("exact_revenue").cast("double")
    return per.select(
        "business_month",
        "borough",
        "trips",
        revenue.alias("revenue"),
        F.when(month_total != 0, F.try_divide(revenue, month_total)).alias("share"),
    )


def rolling_7day_borough_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per pickup borough and its sum over the trailing seven calendar days."""
    t = trips_with_pickup_borough(spark, folder, "lpep_pickup_datetime", "pulocationid", "total_amount")
    daily = t.groupBy("borough", F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        exact_sum("total_amount").alias("exact_revenue")
    )
    day_number = F.unix_date("pickup_date")
    w = Window.partitionBy("borough").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "borough",
        "pickup_date",
        F.col("exact_revenue").cast("double").alias("revenue"),
        F.sum("exact_revenue").over(w).cast("double").alias("revenue_7d"),
    )


def hourly_demand_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per borough and hour of day, hours ranked within each borough by trips."""
    t = trips_with_pickup_borough(spark, folder, "lpep_pickup_datetime", "pulocationid")
    per = t.groupBy("borough", F.hour("lpep_pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return windows.window_column(per, "rank", "hour_rank", ["borough"], ["trips"], ascending=False)


def top_dropoffs_per_pickup_zone(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top-k drop-off ids by trips for each pickup id, ties included."""
    counts = (
        trips(spark, folder)
        .where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        .groupBy("pulocationid", "dolocationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return windows.top_k_per_group(counts, ["pulocationid"], ["trips"], k, "rnk", ascending=False)


def zone_pair_route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue, mean fare and mean minutes per (pickup, drop-off) zone pair, both zones known."""
    micros = F.timestamp_diff("MICROSECOND", F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))
    per = (
        trips(spark, folder)
        .groupBy("pulocationid", "dolocationid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").cast("double").alias("revenue"),
            exact_mean("fare_amount").alias("avg_fare"),
            (F.sum(micros).cast("double") / F.count(micros) / 60_000_000.0).alias("avg_minutes"),
        )
    )
    lookup = zone_lookup(spark, folder, "locationid", "zone")
    pu = lookup.select(F.col("locationid").alias("pulocationid"), F.col("zone").alias("pu_zone"))
    do = lookup.select(F.col("locationid").alias("dolocationid"), F.col("zone").alias("do_zone"))
    return per.join(pu, "pulocationid").join(do, "dolocationid").select(
        "pulocationid", "dolocationid", "pu_zone", "do_zone", "trips", "revenue", "avg_fare", "avg_minutes"
    )


QUALITY_RULES = (
    "null_pickup_zone",
    "unknown_pickup_zone",
    "negative_total",
    "dropoff_before_pickup",
    "pickup_outside_2017",
    "late_delivery",
    "repeated_row",
)


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each data-quality rule per business month (only rules with rows).

    All trips are grouped once by every column, which both counts repeated
    rows and shrinks the data before the rule flags are evaluated; the flags
    of a distinct row are weighted by how often it occurs.
    """
    distinct_rows = trips(spark, folder).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lookup = zone_lookup(spark, folder, "locationid")
    flagged = distinct_rows.join(lookup, distinct_rows.pulocationid == lookup.locationid, "left")
    pickup = F.col("lpep_pickup_datetime")
    n = F.col("copies")
    rules = {
        "null_pickup_zone": F.col("pulocationid").isNull(),
        "unknown_pickup_zone": F.col("pulocationid").isNotNull() & F.col("locationid").isNull(),
        "negative_total": F.col("total_amount") < 0,
        "dropoff_before_pickup": F.col("lpep_dropoff_datetime") < pickup,
        "pickup_outside_2017": F.year(pickup) != 2017,
        "late_delivery": F.col("business_dt") > F.to_date(pickup),
    }
    sums = [F.sum(F.when(cond, n).otherwise(0)).alias(name) for name, cond in rules.items()]
    sums.append(F.sum(n - 1).alias("repeated_row"))
    per_month = flagged.groupBy(business_month().alias("business_month")).agg(*sums)
    return (
        summaries.unpivot(per_month, ["business_month"], list(QUALITY_RULES), "rule", "rows")
        .where(F.col("rows") > 0)
    )


TRIP_GLOBAL_TOTALS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(passenger_count) AS BIGINT) AS passengers,
       CAST(SUM(CAST(total_amount AS DECIMAL(28, 10))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28, 10))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
       MIN(lpep_pickup_datetime) AS min_pickup, MAX(lpep_pickup_datetime) AS max_pickup
FROM taxi_trips
"""

FARE_STATISTICS_BY_BOROUGH_SQL = """
WITH j AS (
  SELECT z.borough, t.total_amount AS x
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
), m AS (SELECT borough, AVG(x) AS mu, VAR_POP(x) AS vp FROM j GROUP BY borough)
SELECT j.borough, CAST(COUNT(*) AS BIGINT) AS trips, STDDEV_SAMP(x) AS stddev, VAR_SAMP(x) AS variance,
       AVG(POWER(x - m.mu, 3)) / NULLIF(POWER(ANY_VALUE(m.vp), 1.5), 0) AS skewness,
       AVG(POWER(x - m.mu, 4)) / NULLIF(POWER(ANY_VALUE(m.vp), 2), 0) - 3 AS kurtosis,
       MEDIAN(x) AS median
FROM j JOIN m ON j.borough IS NOT DISTINCT FROM m.borough
GROUP BY j.borough
"""

DISTINCT_ROUTES_PER_VENDOR_SQL = """
SELECT vendorid,
       CAST(COUNT(DISTINCT CASE WHEN pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                                THEN CAST(pulocationid AS VARCHAR) || '-' || CAST(dolocationid AS VARCHAR) END)
            AS BIGINT) AS routes
FROM taxi_trips GROUP BY vendorid
"""

DROPOFF_ZONE_SETS_SQL = """
SELECT pulocationid, ids AS dropoff_ids, CAST(len(ids) AS INTEGER) AS n_dropoffs
FROM (
  SELECT pulocationid,
         COALESCE(list_sort(list_distinct(list(dolocationid))), CAST([] AS INTEGER[])) AS ids
  FROM taxi_trips GROUP BY pulocationid
)
"""

BOROUGH_PAIR_TRIP_MATRIX_SQL = """
WITH b AS (SELECT DISTINCT borough FROM taxi_zones),
c AS (
  SELECT zp.borough AS pb, zd.borough AS db, COUNT(*) AS n
  FROM taxi_trips t
  JOIN taxi_zones zp ON t.pulocationid = zp.locationid
  JOIN taxi_zones zd ON t.dolocationid = zd.locationid
  GROUP BY 1, 2
)
SELECT p.borough AS pu_borough, d.borough AS do_borough, CAST(COALESCE(c.n, 0) AS BIGINT) AS trips
FROM b p CROSS JOIN b d LEFT JOIN c ON c.pb = p.borough AND c.db = d.borough
"""

TRIP_DISTANCE_TIER_RANGE_JOIN_SQL = """
WITH tiers(tier, lo, hi) AS (VALUES ('short', 0.0, 2.0), ('medium', 2.0, 10.0), ('long', 10.0, 100.0))
SELECT tier, CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(28, 10))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28, 10))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance
FROM taxi_trips JOIN tiers ON trip_distance >= lo AND trip_distance < hi
GROUP BY tier
"""

TRIP_ENDPOINTS_UNION_ALL_SQL = """
SELECT pulocationid AS locationid, lpep_pickup_datetime AS event_time, 'pickup' AS role FROM taxi_trips
UNION ALL
SELECT dolocationid, lpep_dropoff_datetime, 'dropoff' FROM taxi_trips
"""

ZONE_TRIP_FULL_OUTER_SQL = """
WITH c AS (SELECT pulocationid, CAST(COUNT(*) AS BIGINT) AS pickups FROM taxi_trips GROUP BY pulocationid)
SELECT z.locationid, z.zone, c.pulocationid, c.pickups
FROM taxi_zones z FULL OUTER JOIN c ON z.locationid = c.pulocationid
"""

ZONE_TRIP_COUNTS_RIGHT_SQL = """
SELECT z.locationid, z.borough, z.zone, CAST(COUNT(t.pulocationid) AS BIGINT) AS pickups
FROM taxi_trips t RIGHT JOIN taxi_zones z ON t.pulocationid = z.locationid
GROUP BY z.locationid, z.borough, z.zone
"""

ZONES_WITH_REFUND_PICKUPS_SQL = """
SELECT * FROM taxi_zones z
WHERE EXISTS (SELECT 1 FROM taxi_trips t WHERE t.pulocationid = z.locationid AND t.total_amount < 0)
"""

TRIPS_UNKNOWN_PICKUP_ANTI_SQL = """
SELECT * FROM taxi_trips t WHERE NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = t.pulocationid)
"""

TRIPS_KNOWN_ZONES_INNER_SQL = """
SELECT t.lpep_pickup_datetime, t.pulocationid, t.total_amount, z.borough, z.zone
FROM taxi_trips t JOIN taxi_zones z ON t.pulocationid = z.locationid
"""

HOURLY_ACTIVE_TRIPS_SQL = """
SELECT h AS hour_start, CAST(COUNT(*) AS BIGINT) AS active_trips
FROM (
  SELECT UNNEST(generate_series(date_trunc('hour', lpep_pickup_datetime),
                                date_trunc('hour', lpep_dropoff_datetime), INTERVAL 1 HOUR)) AS h
  FROM taxi_trips
  WHERE lpep_dropoff_datetime IS NOT NULL AND lpep_dropoff_datetime >= lpep_pickup_datetime
)
GROUP BY h
"""

DAILY_ZONE_TRIPS_LAG_SQL = """
SELECT pulocationid, pickup_date, trips,
       LAG(trips) OVER (PARTITION BY pulocationid ORDER BY pickup_date) AS prev_trips
FROM (SELECT pulocationid, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS trips
      FROM taxi_trips GROUP BY 1, 2)
"""

DAILY_ZONE_TRIPS_LEAD_SQL = """
SELECT pulocationid, pickup_date, trips,
       LEAD(trips) OVER (PARTITION BY pulocationid ORDER BY pickup_date) AS next_trips
FROM (SELECT pulocationid, CAST(lpep_pickup_datetime AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS trips
      FROM taxi_trips GROUP BY 1, 2)
"""

LATE_ARRIVAL_DAYS_SQL = """
SELECT CAST(business_dt - CAST(lpep_pickup_datetime AS DATE) AS INTEGER) AS days_late,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM taxi_trips GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT business_dt, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE d > 0) AS BIGINT) AS late_rows,
       CAST(MAX(d) FILTER (WHERE d > 0) AS INTEGER) AS max_days_late,
       COUNT(*) FILTER (WHERE d > 0) / COUNT(*) AS late_share
FROM (SELECT business_dt, business_dt - CAST(lpep_pickup_datetime AS DATE) AS d FROM taxi_trips)
GROUP BY business_dt
"""

BUSINESS_DATE_SHIFTS_SQL = """
SELECT DISTINCT business_dt, CAST(business_dt - INTERVAL 1 DAY AS DATE) AS prev_day,
       CAST(business_dt + INTERVAL 7 DAY AS DATE) AS next_week
FROM taxi_trips
"""

PICKUP_YEAR_MONTH_COUNTS_SQL = """
SELECT CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month, CAST(COUNT(*) AS BIGINT) AS trips
FROM taxi_trips GROUP BY 1, 2
"""

PICKUP_TEXT_FORMAT_SQL = """
SELECT lpep_pickup_datetime, strftime(lpep_pickup_datetime, '%Y%m%d:%H:%M:%S') AS pickup_text,
       lpep_dropoff_datetime, strftime(lpep_dropoff_datetime, '%Y%m%d:%H:%M:%S') AS dropoff_text
FROM taxi_trips
"""

FARE_BAND_CASE_WHEN_SQL = """
SELECT lpep_pickup_datetime, pulocationid, dolocationid, total_amount,
       CASE WHEN total_amount IS NULL THEN 'unknown' WHEN total_amount < 0 THEN 'refund'
            WHEN total_amount < 10 THEN 'low' WHEN total_amount < 30 THEN 'mid' ELSE 'high' END AS fare_band
FROM taxi_trips
"""

SUSPICIOUS_TRIP_FILTER_SQL = """
SELECT * FROM taxi_trips
WHERE lpep_dropoff_datetime < lpep_pickup_datetime
   OR lpep_pickup_datetime < TIMESTAMP '2017-01-01 00:00:00'
   OR lpep_pickup_datetime >= TIMESTAMP '2018-01-01 00:00:00'
   OR total_amount < 0 OR trip_distance > 1000
   OR passenger_count = 0 OR passenger_count IS NULL OR pulocationid IS NULL
"""

TRIP_EXACT_DEDUPE_SQL = """
SELECT DISTINCT * FROM taxi_trips
"""

TRIP_COLUMN_PROJECTION_SQL = """
SELECT pulocationid, dolocationid, lpep_pickup_datetime, total_amount FROM taxi_trips
"""

COLUMN_SWAP_RENAME_SQL = """
SELECT pulocationid AS dolocationid, dolocationid AS pulocationid, total_amount AS amount FROM taxi_trips
"""

TRIP_AMOUNT_UNPIVOT_SQL = """
SELECT vendorid, lpep_pickup_datetime, pulocationid, 'fare_amount' AS amount_type, fare_amount AS amount FROM taxi_trips
UNION ALL SELECT vendorid, lpep_pickup_datetime, pulocationid, 'tip_amount', tip_amount FROM taxi_trips
UNION ALL SELECT vendorid, lpep_pickup_datetime, pulocationid, 'tolls_amount', tolls_amount FROM taxi_trips
UNION ALL SELECT vendorid, lpep_pickup_datetime, pulocationid, 'total_amount', total_amount FROM taxi_trips
"""

PAYMENT_TYPE_PIVOT_BY_MONTH_SQL = """
SELECT strftime(business_dt, '%Y-%m') AS business_month,
       CAST(NULLIF(COUNT(*) FILTER (WHERE payment_type = 1), 0) AS BIGINT) AS payment_1,
       CAST(NULLIF(COUNT(*) FILTER (WHERE payment_type = 2), 0) AS BIGINT) AS payment_2,
       CAST(NULLIF(COUNT(*) FILTER (WHERE payment_type = 3), 0) AS BIGINT) AS payment_3,
       CAST(NULLIF(COUNT(*) FILTER (WHERE payment_type = 4), 0) AS BIGINT) AS payment_4,
       CAST(NULLIF(COUNT(*) FILTER (WHERE payment_type = 5), 0) AS BIGINT) AS payment_5
FROM taxi_trips GROUP BY 1
"""

MONTHLY_BOROUGH_REVENUE_SHARE_SQL = """
WITH p AS (
  SELECT strftime(t.business_dt, '%Y-%m') AS business_month, z.borough,
         CAST(COUNT(*) AS BIGINT) AS trips, SUM(CAST(t.total_amount AS DECIMAL(28, 10))) AS exact_revenue
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
  GROUP BY 1, 2
)
SELECT business_month, borough, trips, CAST(exact_revenue AS DOUBLE) AS revenue,
       CAST(exact_revenue AS DOUBLE)
         / NULLIF(CAST(SUM(exact_revenue) OVER (PARTITION BY business_month) AS DOUBLE), 0) AS share
FROM p
"""

ROLLING_7DAY_BOROUGH_REVENUE_SQL = """
WITH d AS (
  SELECT z.borough, CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date,
         SUM(CAST(t.total_amount AS DECIMAL(28, 10))) AS exact_revenue
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
  GROUP BY 1, 2
)
SELECT borough, pickup_date, CAST(exact_revenue AS DOUBLE) AS revenue,
       CAST(SUM(exact_revenue) OVER (PARTITION BY borough ORDER BY pickup_date
                                     RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM d
"""

HOURLY_DEMAND_RANK_SQL = """
SELECT borough, pickup_hour, trips,
       CAST(RANK() OVER (PARTITION BY borough ORDER BY trips DESC) AS INTEGER) AS hour_rank
FROM (
  SELECT z.borough, CAST(hour(t.lpep_pickup_datetime) AS INTEGER) AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
  GROUP BY 1, 2
)
"""

TOP_DROPOFFS_PER_PICKUP_ZONE_SQL = """
SELECT * FROM (
  SELECT pulocationid, dolocationid, trips,
         CAST(RANK() OVER (PARTITION BY pulocationid ORDER BY trips DESC) AS INTEGER) AS rnk
  FROM (SELECT pulocationid, dolocationid, CAST(COUNT(*) AS BIGINT) AS trips FROM taxi_trips
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2)
) WHERE rnk <= 3
"""

ZONE_PAIR_ROUTE_SUMMARY_SQL = """
SELECT t.pulocationid, t.dolocationid, pz.zone AS pu_zone, dz.zone AS do_zone,
       CAST(COUNT(*) AS BIGINT) AS trips, CAST(SUM(CAST(t.total_amount AS DECIMAL(28, 10))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(t.fare_amount AS DECIMAL(28, 10))) AS DOUBLE) / COUNT(t.fare_amount) AS avg_fare,
       CAST(SUM(epoch_us(t.lpep_dropoff_datetime) - epoch_us(t.lpep_pickup_datetime)) AS DOUBLE)
         / COUNT(epoch_us(t.lpep_dropoff_datetime) - epoch_us(t.lpep_pickup_datetime)) / 60000000.0 AS avg_minutes
FROM taxi_trips t
JOIN taxi_zones pz ON t.pulocationid = pz.locationid
JOIN taxi_zones dz ON t.dolocationid = dz.locationid
GROUP BY 1, 2, 3, 4
"""

TRIP_FARE_MATH_SQL = """
SELECT lpep_pickup_datetime, trip_distance,
       CASE WHEN fare_amount <> 0
            THEN CAST(ROUND(CAST(tip_amount * 100.0 / fare_amount AS DECIMAL(38, 10)), 1) AS DOUBLE) END AS tip_pct,
       (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0 AS duration_min,
       CASE WHEN epoch_us(lpep_dropoff_datetime) > epoch_us(lpep_pickup_datetime)
            THEN CAST(ROUND(CAST(trip_distance * 3600000000.0
                                 / (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime))
                                 AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS speed_mph
FROM taxi_trips
"""

TRIP_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT strftime(t.business_dt, '%Y-%m') AS business_month,
         SUM(CASE WHEN t.pulocationid IS NULL THEN 1 ELSE 0 END) AS null_pickup_zone,
         SUM(CASE WHEN t.pulocationid IS NOT NULL AND z.locationid IS NULL THEN 1 ELSE 0 END) AS unknown_pickup_zone,
         SUM(CASE WHEN t.total_amount < 0 THEN 1 ELSE 0 END) AS negative_total,
         SUM(CASE WHEN t.lpep_dropoff_datetime < t.lpep_pickup_datetime THEN 1 ELSE 0 END) AS dropoff_before_pickup,
         SUM(CASE WHEN year(t.lpep_pickup_datetime) <> 2017 THEN 1 ELSE 0 END) AS pickup_outside_2017,
         SUM(CASE WHEN t.business_dt > CAST(t.lpep_pickup_datetime AS DATE) THEN 1 ELSE 0 END) AS late_delivery
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
  GROUP BY 1
), d AS (
  SELECT strftime(business_dt, '%Y-%m') AS business_month, SUM(n - 1) AS repeated_row
  FROM (SELECT *, COUNT(*) AS n FROM taxi_trips GROUP BY ALL)
  GROUP BY 1
)
SELECT business_month, rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT * FROM r UNPIVOT (rows FOR rule IN (null_pickup_zone, unknown_pickup_zone, negative_total,
                                             dropoff_before_pickup, pickup_outside_2017, late_delivery))
  UNION ALL
  SELECT business_month, 'repeated_row', repeated_row FROM d
) WHERE rows > 0
"""


def pickup_zone_skew_report(spark: SparkSession, folder: str, hot_share: float = 0.05) -> DataFrame:
    """Trips per pickup zone id, their share of all trips, and whether the zone is hot.

    A hot zone (share at least ``hot_share``) is a candidate for salting or
    for a broadcast lookup before large joins on the pickup id. The share is
    computed over the per-zone counts, which are bounded by the zone count.
    """
    counts = trips(spark, folder).groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy())
    return counts.withColumn("share", share).withColumn("hot", F.col("share") >= hot_share)


PICKUP_ZONE_SKEW_REPORT_SQL = """
SELECT pulocationid, trips, trips / SUM(trips) OVER () AS share, trips / SUM(trips) OVER () >= 0.05 AS hot
FROM (SELECT pulocationid, CAST(COUNT(*) AS BIGINT) AS trips FROM taxi_trips GROUP BY pulocationid)
"""
