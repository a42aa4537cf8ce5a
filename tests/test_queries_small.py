"""Queries over small tables built by the tests, with odd rows, checked against brute-force answers."""

import datetime as dt
import os
from collections import Counter

import pytest

from quarry.queries import trips

TRIP_DDL = (
    "vendorid INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, ratecodeid INT, pulocationid INT, dolocationid INT, passenger_count INT, "
    "trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, total_amount DOUBLE, "
    "payment_type INT, trip_type INT, business_dt DATE"
)


def _trip(pu, do, pickup, dropoff, business_dt, total=10.0):
    return (1, pickup, dropoff, "N", 1, pu, do, 1, 1.5, 8.0, 1.0, 0.0, total, 1, 1, business_dt)


@pytest.fixture()
def folder(spark, scratch):
    # Made-up zones: 138 is the excluded one, 264 has no borough name match elsewhere, 265 has no zone name.
    zones = [(1, "Harbor", "Alpha Park", "core"), (2, "Hills", "Beta Quay", "outer"),
             (138, "Harbor", "Gamma Junction", "airport"), (265, "Unknown", None, None)]
    d = dt.datetime
    rows = [
        _trip(1, 2, d(2017, 7, 1, 0, 10), d(2017, 7, 1, 0, 40), dt.date(2017, 7, 1)),      # first day: kept
        _trip(1, 2, d(2017, 7, 31, 23, 50), d(2017, 8, 1, 1, 5), dt.date(2017, 7, 31)),    # last day, spans 3 hours
        _trip(1, 2, d(2017, 6, 30, 12, 0), d(2017, 6, 30, 12, 30), dt.date(2017, 6, 30)),  # day before: dropped
        _trip(138, 1, d(2017, 7, 5, 9, 0), d(2017, 7, 5, 9, 0), dt.date(2017, 7, 5)),      # excluded zone
        _trip(None, 1, d(2017, 7, 6, 9, 0), d(2017, 7, 6, 9, 20), dt.date(2017, 7, 6)),    # unknown pickup
        _trip(300, 1, d(2017, 7, 6, 9, 0), d(2017, 7, 6, 9, 20), dt.date(2017, 7, 6)),     # id with no zone
        _trip(265, 1, d(2017, 7, 6, 9, 0), d(2017, 7, 6, 9, 20), dt.date(2017, 7, 6)),     # zone name NULL
        _trip(2, None, d(2017, 7, 7, 23, 0), None, dt.date(2017, 7, 9)),                   # unknown drop-off, late
        _trip(2, 999, d(2017, 7, 8, 10, 0), d(2017, 7, 8, 9, 0), dt.date(2017, 7, 8)),     # drop-off before pickup
        _trip(2, 999, d(2017, 7, 8, 10, 0), d(2017, 7, 8, 9, 0), dt.date(2017, 7, 8)),     # repeated row
        _trip(1, 1, d(2009, 1, 1, 0, 30), d(2009, 1, 1, 2, 0), dt.date(2017, 7, 2)),       # clock error
    ]
    spark.createDataFrame(rows, TRIP_DDL).write.parquet(os.path.join(scratch, "taxi_trips.parquet"))
    spark.createDataFrame(zones, "locationid INT, borough STRING, zone STRING, service_zone STRING").write.parquet(
        os.path.join(scratch, "taxi_zones.parquet")
    )
    # Made-up employees: "Ann" is a hot name on both sides, "Bo" is unmatched, one name is NULL.
    dept = [("Ann", "Dispatch", 100)] * 5 + [("Bo", "Dispatch", 200), (None, "Sales", 300), ("Cy", None, None)]
    demo = [("Ann", "Lee", 1000)] * 3 + [("Ann", "Ray", None), ("Cy", "Fox", 2000), ("Dee", "Kim", 3000)]
    spark.createDataFrame(dept, "employee_name STRING, department STRING, salary BIGINT").write.parquet(
        os.path.join(scratch, "employee_department.parquet")
    )
    spark.createDataFrame(demo, "first_name STRING, last_name STRING, pin_code BIGINT").write.parquet(
        os.path.join(scratch, "employee_demo.parquet")
    )
    return scratch


def test_hours_under_way_match_one_row_per_trip_and_hour(spark, folder):
    expected = Counter()
    for r in spark.read.parquet(os.path.join(folder, "taxi_trips.parquet")).collect():
        if r.lpep_dropoff_datetime is None or r.lpep_dropoff_datetime < r.lpep_pickup_datetime:
            continue
        h = r.lpep_pickup_datetime.replace(minute=0, second=0, microsecond=0)
        while h <= r.lpep_dropoff_datetime:
            expected[h] += 1
            h += dt.timedelta(hours=1)
    got = {r.hour_start: r.active_trips for r in trips.hourly_active_trips(spark, folder).collect()}
    assert got == dict(expected)


def test_quality_rules_count_each_broken_rule(spark, folder):
    got = {(r.business_month, r.rule): r.rows for r in trips.trip_quality_report(spark, folder).collect()}
    assert got == {
        ("2017-07", "null_pickup_zone"): 1,
        ("2017-07", "unknown_pickup_zone"): 1,
        ("2017-07", "dropoff_before_pickup"): 2,
        ("2017-07", "pickup_outside_2017"): 1,
        ("2017-07", "late_delivery"): 2,
        ("2017-07", "repeated_row"): 1,
    }


def test_event_field_needs_valid_json_and_an_integer(spark, scratch):
    from quarry.queries.events import event_props_json

    texts = ['{"k":5}', '{"k":"5"}', '{"k":5} junk', '{"k":5.5}', '{"k":3000000000}', '{"j":1}', "{", None, '{"k":null}']  # broken on purpose
    spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "event_id LONG, event_type STRING, props STRING").write.parquet(f"{scratch}/events.parquet")
    found = {r.event_id: r.k for r in event_props_json(spark, scratch).collect()}
    assert found == {0: 5} | dict.fromkeys(range(1, 9))
