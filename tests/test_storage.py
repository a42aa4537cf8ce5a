import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.errors import AnalysisException

from quarry.errors import StepError
from quarry.sinks.files import file_row_counts, read_partitioned, write_csv_shards, write_parquet
from quarry.sources.files import read_csv


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_partitioned_overwrite_whole_or_only_present_partitions(spark, facts, scratch):
    path = os.path.join(scratch, "by_k")
    write_parquet(facts, path, "overwrite", partition_by="k")
    assert sorted(n for n in os.listdir(path) if n.startswith("k=")) == ["k=__HIVE_DEFAULT_PARTITION__", "k=x", "k=y"]
    only_y = facts.where("k = 'y'")
    write_parquet(only_y, path, "overwrite", partition_by="k", replace_partitions_only=True)
    assert read_partitioned(spark, path, facts.schema).count() == 6
    write_parquet(only_y, path, "overwrite", partition_by="k")
    back = read_partitioned(spark, path, facts.schema)
    assert back.columns == facts.columns and back.count() == 2


def test_partition_values_come_back_exactly(spark, scratch):
    # Made-up department names with padding and case differences.
    df = spark.createDataFrame([("a", " Sales", 1), ("b", "sales", 2), ("c", None, 3), ("d", "007", 4)], "n STRING, d STRING, v INT")
    path = os.path.join(scratch, "by_d")
    write_parquet(df, path, "errorifexists", partition_by="d")
    assert _rows(read_partitioned(spark, path, df.schema)) == _rows(df)


def test_missing_mode_never_overwrites(spark, facts, scratch):
    path = os.path.join(scratch, "once")
    write_parquet(facts, path)
    with pytest.raises(AnalysisException):
        write_parquet(facts, path)
    write_parquet(facts, path, "ignore")
    write_parquet(facts, path, "append")
    assert spark.read.parquet(path).count() == 12
    with pytest.raises(StepError):
        write_parquet(facts, path, "replace")


def test_csv_round_trip_keeps_quotes_breaks_nulls_and_empty_text(spark, scratch):
    # Made-up text values that stress CSV quoting.
    rows = [("a", 'say "hi", ok'), ("b", "line one\nline two"), ("c", None), ("d", ""), ("e", "  padded  "), ("f", "x" * 5000)]
    df = spark.createDataFrame(rows, "k STRING, v STRING")
    path = os.path.join(scratch, "csv")
    write_csv_shards(df, path, 3)
    back = read_csv(spark, path, "k STRING, v STRING", multiline=True)
    assert _rows(back) == _rows(df)
    counts = file_row_counts(spark, path, df.schema, multiline=True)
    assert counts.count() == 3 and sum(r.row_count for r in counts.collect()) == 6


def _doc(facts_path, out, steps=None, outputs=None):
    return {
        "connections": {"files": {"kind": "files"}},
        "inputs": [{"name": "facts", "connection": "files", "path": facts_path}],
        "steps": steps if steps is not None else [
            {"op": "aggregate", "output": "per_g", "table": "facts", "group_by": ["g"],
             "measures": [{"fn": "sum", "column": "v", "alias": "total"}]}
        ],
        "outputs": outputs if outputs is not None else [
            {"name": "per_g", "connection": "files", "path": f"{out}/per_g", "mode": "overwrite"},
            {"name": "facts", "connection": "files", "path": f"{out}/copy", "mode": "overwrite", "partition_by": ["k"]},
        ],
    }


def test_refresh_rewrites_only_changed_partitions(spark, scratch):
    from quarry.plans.refresh import refresh_partitions

    schema = "id INT, note STRING, d DATE"
    source = spark.createDataFrame(
        [(1, "a", dt.date(2017, 7, 1)), (2, None, dt.date(2017, 7, 1)), (3, "c", dt.date(2017, 7, 2)),
         (4, "d", dt.date(2017, 7, 3)), (5, "e", dt.date(2017, 7, 3))], schema)
    stale = spark.createDataFrame(
        [(1, "a", dt.date(2017, 7, 1)), (2, None, dt.date(2017, 7, 1)),   # unchanged
         (3, "old", dt.date(2017, 7, 2)),                                   # changed value
         (4, "d", dt.date(2017, 7, 3)),                                      # missing a row
         (9, "gone", dt.date(2017, 6, 30))], schema)                         # only in the target
    path = os.path.join(scratch, "by_d")
    write_parquet(stale, path, "errorifexists", partition_by="d")
    marks = {}
    for r in refresh_partitions(spark, source, path, "d").collect():
        marks[r.d.day] = (r.source_rows, r.target_rows_before, r.reloaded)
    assert marks == {1: (2, 2, False), 2: (1, 1, True), 3: (2, 1, True), 30: (0, 1, False)}
    back = read_partitioned(spark, path, source.schema)
    expected = source.unionByName(stale.where("id = 9"))
    assert _rows(back) == _rows(expected)
