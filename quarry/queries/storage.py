"""Storage queries: write round trips, save modes, partition reloads, CSV shards and whole job runs.

Every query that must write first does so below the session's shared
working folder (see ``quarry.plans.workspace``) and returns what it reads
back, so its result reflects the stored data rather than the plan that
produced it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.plans import sample
from quarry.plans.job import run_job
from quarry.plans.workspace import work_dir
from quarry.queries.common import TRIP_SCHEMA, trips
from quarry.queries.sample_job import DEFAULT_EXCLUDED_ZONE_IDS, SAMPLE_INPUTS, zone_names
from quarry.sinks.files import file_row_counts, read_partitioned, write_csv_shards, write_parquet
from quarry.sources.files import CSV_OPTIONS, read_table, table_path


def parquet_write_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The demographic table written as Parquet to a new folder and read back."""
    path = work_dir(spark, "employee-demo")
    write_parquet(read_table(spark, folder, "employee_demo"), path, "errorifexists")
    return spark.read.parquet(path)


def partitioned_write_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The department table written with one folder per department and read back with its own schema."""
    source = read_table(spark, folder, "employee_department")
    path = work_dir(spark, "employee-department")
    write_parquet(source, path, "errorifexists", partition_by="department")
    return read_partitioned(spark, path, source.schema)


class SaveModeError(RuntimeError):
    """A write that had to fail did not, or failed for another reason."""


def save_mode_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Four writes to one new path (error-if-exists, append, ignore, error-if-exists); return its content.

    The last write must fail because the path exists, naming the path; the
    content is then every demographic row twice.
    """
    path = work_dir(spark, "save-modes")
    demo = read_table(spark, folder, "employee_demo")
    department = read_table(spark, folder, "employee_department")
    write_parquet(demo, path, "errorifexists")
    write_parquet(demo, path, "append")
    write_parquet(department, path, "ignore")
    try:
        write_parquet(department, path, "errorifexists")
    except AnalysisException as exc:
        if path.split("/")[-1] not in str(exc):
            raise SaveModeError(f"write to an existing path failed without naming it: {exc}") from exc
    else:
        raise SaveModeError("writing to an existing path in error-if-exists mode did not fail")
    return spark.read.schema(demo.schema).parquet(path)


def monthly_partition_load(
    spark: SparkSession, folder: str, first_day: dt.date = dt.date(2017, 7, 1), last_day: dt.date = dt.date(2017, 7, 31)
) -> DataFrame:
    """Load all trips partitioned by business date, then reload one month replacing only its partitions.

    The reload uses dynamic partition overwrite: Spark writes the new files
    to a staging folder and swaps in only the partitions present in the
    month at commit, so an interrupted reload leaves the old partitions and a
    rerun gives the same content.
    """
    path = work_dir(spark, "trips-by-business-date")
    all_trips = trips(spark, folder)
    write_parquet(all_trips, path, "overwrite", partition_by="business_dt")
    month = all_trips.where(F.col("business_dt").between(F.lit(first_day), F.lit(last_day)))
    write_parquet(month, path, "overwrite", partition_by="business_dt", replace_partitions_only=True)
    return read_partitioned(spark, path, StructType.fromDDL(TRIP_SCHEMA))


def trip_csv_shards_at(spark: SparkSession, folder: str, path: str, shards: int = 12) -> DataFrame:
    """Write trips as ``shards`` CSV files under ``path``; return data rows per file."""
    write_csv_shards(trips(spark, folder), path, shards)
    return file_row_counts(spark, path, StructType.fromDDL(TRIP_SCHEMA))


def trip_csv_shards(spark: SparkSession, folder: str, shards: int = 12) -> DataFrame:
    """Trips split into similarly sized header-bearing CSV files; one row per written file."""
    return trip_csv_shards_at(spark, folder, work_dir(spark, "trip-csv-shards"), shards)


def shard_count_reconcile(spark: SparkSession, folder: str, shards: int = 12) -> DataFrame:
    """Write the CSV shards, then compare their data rows with the source row count.

    Source rows and shard rows are counted in one aggregation over the union
    of both, using each shard row's file metadata; no join is needed. Trip
    rows hold no free text, so the shards are read line by line and split
    across tasks.
    """
    path = work_dir(spark, "trip-csv-reconcile")
    source = trips(spark, folder)
    write_csv_shards(source, path, shards)
    shard_rows = (
        spark.read.options(**CSV_OPTIONS)
        .schema(StructType.fromDDL(TRIP_SCHEMA))
        .csv(path)
        .select(F.lit(False).alias("is_source"), F.col("_metadata.file_name").alias("file"))
    )
    source_rows = source.select(F.lit(True).alias("is_source"), F.lit(None).cast("string").alias("file"))
    totals = source_rows.unionByName(shard_rows).agg(
        F.count_if("is_source").alias("source_rows"),
        F.count_distinct("file").alias("shard_files"),
        F.count_if(~F.col("is_source")).alias("shard_rows"),
    )
    return totals.select(
        "source_rows",
        "shard_files",
        "shard_rows",
        (F.col("shard_rows") - F.col("source_rows")).alias("difference"),
        (F.col("shard_rows") == F.col("source_rows")).alias("matched"),
    )


def sample_job_document(spark: SparkSession, folder: str, out: str) -> dict:
    """The sample job over Parquet inputs in ``folder``, writing its five results below ``out``."""
    excluded = zone_names(read_table(spark, folder, "taxi_zones"), DEFAULT_EXCLUDED_ZONE_IDS)
    return {
        "connections": {"files": {"kind": "files"}},
        "inputs": [{"name": n, "connection": "files", "path": table_path(folder, n)} for n in SAMPLE_INPUTS],
        "steps": sample.sample_steps(excluded),
        "outputs": [
            {"name": "employee_all", "connection": "files", "path": f"{out}/employee_all", "mode": "append"},
            {"name": "income_by_region", "connection": "files", "path": f"{out}/income_by_region", "mode": "overwrite"},
            {"name": "filtered_taxi_trips", "connection": "files", "path": f"{out}/filtered_taxi_trips", "mode": "overwrite"},
            {
                "name": "stats_by_department",
                "connection": "files",
                "path": f"{out}/stats_by_department",
                "mode": "overwrite",
                "partition_by": ["department"],
            },
            {
                "name": "trip_location_details",
                "connection": "files",
                "path": f"{out}/trip_location_details",
                "mode": "overwrite",
                "partition_by": ["business_dt"],
            },
        ],
    }


def config_driven_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sample job document over the tables in ``folder``; one row per written output."""
    doc = sample_job_document(spark, folder, work_dir(spark, "sample-job"))
    return run_job(spark, doc)
