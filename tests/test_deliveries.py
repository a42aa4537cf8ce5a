"""Files with differing layouts, reads in balanced ranges, and revenue from a stream of corrections."""

import collections
import os

import pytest

from quarry.errors import StepError
from quarry.sources.files import read_csv_layouts
from quarry.streaming import revenue
from quarry.streaming.revenue import TRIP_CHANGE_SCHEMA, current_zone_revenue, run_zone_revenue
from quarry.streaming.trips import read_stream


def test_files_are_read_by_their_own_header(spark, scratch):
    texts = {"a b.csv": 'ID,Name,note\n1,"x\ny",\n2, z ,""\n', "c.csv": "\ufeffnote,id\nn,3\n", "d.csv": "", "e.csv": "id,name,note\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_csv_layouts(spark, scratch, "id INT, name STRING, note STRING, extra STRING")
    assert rows.columns == ["id", "name", "note", "extra"]
    assert sorted(map(tuple, rows.collect())) == [(1, "x\ny", None, None), (2, " z ", "", None), (3, None, "n", None)]
    with pytest.raises(StepError):
        read_csv_layouts(spark, scratch, "id INT, name STRING")


def test_revenue_follows_corrections_across_restarts(spark, scratch):
    changes = [
        "(2L, 1L, '2017-01-02', false, 10L, 5.0)", "(1L, 1L, '2017-01-01', false, 20L, 3.0)", "(2L, 1L, '2017-01-02', false, 10L, 5.0)",
        "(3L, 2L, '2017-01-01', false, 20L, 0.1)", "(4L, 2L, '2017-01-03', true, 20L, 0.1)", "(5L, 3L, '2017-01-01', false, 20L, -2.5)",
        "(6L, 1L, '2017-01-02', false, 30L, 7.0)",
    ]
    for i, values in enumerate(changes):
        rows = spark.sql(f"SELECT * FROM VALUES {values} AS t(delivery_id, trip_id, changed_at, deleted, pulocationid, total_amount)")
        rows = rows.selectExpr("delivery_id", "trip_id", "CAST(changed_at AS TIMESTAMP_NTZ) changed_at", "deleted", "CAST(changed_at AS TIMESTAMP_NTZ) lpep_pickup_datetime", "pulocationid", "double(total_amount) total_amount")
        assert [f.name for f in rows.schema] == [c.split()[0] for c in TRIP_CHANGE_SCHEMA.split(", ")]
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if i in (2, 4, 6):
            totals = run_zone_revenue(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(map(tuple, totals.collect())) == [(20, 1, -2.5), (30, 1, 7.0)]


def test_revenue_state_is_kept_per_bucket_of_trips(spark, scratch, monkeypatch):
    monkeypatch.setattr(revenue, "BUCKETS", 4)
    # Made-up changes: every trip moves to zone 2, but for each fifth, which is deleted; the older change may come last.
    changes = spark.range(600).selectExpr(
        "id AS delivery_id", "id % 300 AS trip_id", "TIMESTAMP_NTZ'2017-03-26 01:59:59' + make_dt_interval(0, 0, 0, id DIV 300) AS changed_at",
        "id >= 300 AND id % 5 = 0 AS deleted", "TIMESTAMP_NTZ'2017-03-01' AS lpep_pickup_datetime", "1 + id DIV 300 AS pulocationid", "double(id) AS total_amount",
    )
    for rows in (changes.where("delivery_id % 2 = 0"), changes.where("delivery_id % 2 = 1"), changes):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = read_stream(spark, f"{scratch}/in", TRIP_CHANGE_SCHEMA, files_per_trigger=1)
    query = revenue.zone_revenue(stream, f"{scratch}/out").option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start()
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) == 4
    assert [tuple(r) for r in current_zone_revenue(spark, f"{scratch}/out").collect()] == [(2, 240, float(sum(i for i in range(300, 600) if i % 5)))]
