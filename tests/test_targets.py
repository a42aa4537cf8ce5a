"""Outputs of a job: partition-only reloads, skipped writes, settings checked before any write, strict numbers."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from quarry.plans.refresh import refresh_partitions
from quarry.sinks.files import read_partitioned


def job(source, **target):
    return {
        "connections": {"files": {"kind": "files"}, "catalog": {"kind": "catalog"}},
        "inputs": [{"name": "rows", "connection": "files", "path": source}],
        "outputs": [{"name": "rows", **target}],
    }


def written(spark, scratch, month, n):
    path = os.path.join(scratch, f"{month}-{n}")
    spark.range(n).select("id", F.lit(month).alias("month")).write.parquet(path)
    return path


def test_refresh_reloads_rows_without_a_partition_value(spark, scratch):
    path = os.path.join(scratch, "refreshed")
    rows = spark.createDataFrame([("a", 1), ("", 2), (None, 3), (None, 4)], "part STRING, id LONG")
    assert refresh_partitions(spark, rows, path, "part").where("reloaded").count() == 3
    assert sorted(map(tuple, read_partitioned(spark, path, rows.schema).collect()), key=lambda r: r[1]) == [("a", 1), ("", 2), (None, 3), (None, 4)]
    assert refresh_partitions(spark, rows, path, "part").where("reloaded").count() == 0
    assert [r.part for r in refresh_partitions(spark, rows.where("id < 4"), path, "part").where("reloaded").collect()] == [None]
    assert read_partitioned(spark, path, rows.schema).count() == 3
