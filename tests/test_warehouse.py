"""Warehouse tables under merges, repeated deliveries and compaction, also when a job stops part way."""

import uuid

import pytest

from quarry.plans import warehouse

CHANGES = "id LONG, at INT, nth INT, deleted BOOLEAN, amount DOUBLE, day STRING"
ORDER = ["at", "nth"]


@pytest.fixture()
def name():
    return f"default.t_{uuid.uuid4().hex}"


def content(spark, name):
    return sorted(tuple(r[c] for c in ("id", "at", "nth", "amount", "day")) for r in spark.table(name).collect())


START = [(1, 1, 1, False, 1.0, "a"), (2, 1, 2, False, 2.0, "a"), (3, 1, 3, False, 3.0, "b"), (4, 1, 4, False, 4.0, "c"), (5, 1, 5, False, 5.0, None)]
LOG = [
    (1, 2, 6, False, 1.5, "b"), (1, 2, 6, False, 1.5, "b"),  # moves to another day; delivered twice
    (2, 0, 7, False, 9.0, "a"),  # older than what is known
    (4, 2, 8, True, 4.0, "c"),  # deleted, the day is left empty
    (6, 2, 9, True, 6.0, "d"), (6, 3, 10, False, 6.5, "it's"),  # comes back
    (7, 3, 11, False, 7.0, "a"), (7, 3, 12, True, 7.0, "a"),  # two changes at one time
    (5, 2, 13, False, 5.5, None),
]
MERGED = sorted([(1, 2, 6, 1.5, "b"), (2, 1, 2, 2.0, "a"), (3, 1, 3, 3.0, "b"), (5, 2, 13, 5.5, None), (6, 3, 10, 6.5, "it's")])


def test_new_rows_are_added_once(spark, scratch, name):
    rows = spark.createDataFrame([(1, None, "a"), (2, "x", "a"), (3, "y", "b")], "id INT, note STRING, day STRING")
    assert warehouse.add_new_rows(rows, name, "day", location=f"{scratch}/t") == 3
    assert warehouse.add_new_rows(rows, name, "day") == 0
    more = spark.createDataFrame([(1, None, "a"), (4, None, "a"), (5, "z", "c")], "id INT, note STRING, day STRING")
    assert warehouse.add_new_rows(more, name, "day") == 2
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2, 3, 4, 5]
    renamed = spark.createDataFrame([(5, "another", "c")], "id INT, note STRING, day STRING")
    assert warehouse.add_new_rows(renamed, name, "day", keys=["id"]) == 0


def test_compaction_merges_small_files_once(spark, scratch, name):
    rows = spark.range(4000).selectExpr("id", "if(id % 4 = 0, null, concat('d', id % 4)) AS day")
    write = rows.repartition(6).write.partitionBy("day").option("path", f"{scratch}/t")
    write.saveAsTable(name)
    assert len(warehouse.compact_partitions(spark, name, "day")) == 4
    files = warehouse.data_files(spark, name, "day").collect()
    assert [(r.row_count, r.files) for r in files] == [(1000, 1)] * 4
    assert sorted(r.id for r in spark.table(name).collect()) == list(range(4000))
    assert warehouse.compact_partitions(spark, name, "day") == []
    assert warehouse.compact_partitions(spark, name, "day", file_bytes=1000) == []
