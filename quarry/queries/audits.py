"""Checks before and after a job: what its inputs hold, and names that fail to join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.audits import column_profile, nearest_names
from quarry.sources.files import read_table

INPUT_TABLES = ("employee_department", "employee_demo", "taxi_trips", "taxi_zones")


def input_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the sample job's inputs, to see NULLs, keys and hot values before a job is written."""
    return reduce(DataFrame.unionByName, (column_profile(read_table(spark, folder, t)).select(F.lit(t).alias("table_name"), "*") for t in INPUT_TABLES))


def employee_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest demographic first names for employees whose name finds no exact match, to repair the join."""
    return nearest_names(read_table(spark, folder, "employee_department"), read_table(spark, folder, "employee_demo"), "employee_name", "first_name")
