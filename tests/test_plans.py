"""Physical plans keep filters in the scan, read only needed columns, prune partitions and broadcast lookups."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from quarry.queries import employees, trips
from quarry.sinks.files import write_parquet


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_partition_filters_prune_business_dates(spark, data_dir, scratch):
    path = os.path.join(scratch, "by_date")
    write_parquet(trips.trips(spark, os.path.join(data_dir, "sf0.001")), path, "overwrite", partition_by="business_dt")
    july = spark.read.parquet(path).where(F.col("business_dt").between("2017-07-01", "2017-07-31"))
    plan = _plan(july)
    assert "PartitionFilters: [isnotnull(business_dt" in plan
    assert "2017-07-01" in plan


def test_per_zone_queries_aggregate_before_joining(spark, data_dir):
    plan = _plan(trips.zone_pair_route_summary(spark, os.path.join(data_dir, "sf0.001")))
    lines = plan.splitlines()
    first_join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    first_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert first_join < first_agg  # the join sits above (after) the aggregate in the printed tree


def test_salary_windows_never_sort_raw_rows(spark, data_dir):
    plan = _plan(employees.salary_rank_in_department(spark, os.path.join(data_dir, "sf0.001")))
    # The per-salary ranks are computed and stored once, then broadcast to the rows.
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan and "ExistingRDD" in plan
