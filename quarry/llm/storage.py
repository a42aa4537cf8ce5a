"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.plans.workspace import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the session's shared folder and return the written table.

    Later reads see the same rows even if an executor is lost, and rows numbered
    before the write keep their numbers.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
