"""File sources: Parquet folders and files, and CSV text with a declared schema."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.errors import StepError


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Lazy Parquet scan; filters and column selections are pushed into it by Catalyst."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_parquet(spark, table_path(folder, name))


# CSV options shared by the reader and writer so text survives a round trip:
# standard doubled-quote escaping, NULL as an empty unquoted field, and
# surrounding spaces kept (the writer strips them by default). Spark writes
# the empty string as a quoted empty field and reads it back as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "maxCharsPerColumn": "-1",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Spark turns any field equal to the null marker into NULL, including a quoted
# empty field. Reading quoted empty fields as this marker first, then mapping
# it back to "", keeps NULL and the empty string apart.
_QUOTED_EMPTY = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    multiline: bool = True,
    header: bool = True,
) -> DataFrame:
    """Read header-bearing CSV with a declared schema (never an inferred one).

    ``multiline`` lets quoted values contain line breaks. It makes each file
    one split, so deliveries should come as many moderate files rather than
    one huge file.
    """
    opts = dict(
        CSV_OPTIONS,
        header=str(header).lower(),
        multiLine=str(multiline).lower(),
        mode="PERMISSIVE",
        emptyValue=_QUOTED_EMPTY,
    )
    df = spark.read.options(**opts).schema(schema).csv(path)
    restored = {
        f.name: F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(restored)


def header_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a CSV folder by their first line; empty files are left out.

    The lines of a file's first block are numbered where they are read, so one
    scan finds all headers.
    """
    text = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = text.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {r.header: [unquote(f) for f in sorted(r.files)] for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_csv_layouts(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True) -> DataFrame:
    """Read CSV files whose columns differ in number, order and letter case as one table.

    Each file's own header says which column is which; case and surrounding
    spaces do not matter. Columns that a file lacks are NULL in its rows. A column
    that ``schema`` does not name, or a name given twice, raises an error that
    names a file, before any row is read. Files with the same header are read
    together.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    known = {f.name.lower(): f for f in schema}
    parts = []
    for header, files in header_lines(spark, path).items():
        names = [n.strip().lower() for n in next(csv.reader([header.removeprefix("\ufeff")]), [])]
        wrong = sorted({n for n in names if n not in known or names.count(n) > 1})
        if wrong:
            raise StepError(files[0], "header", f"unknown or repeated columns {wrong}")
        layout = StructType([StructField(known[n].name, known[n].dataType) for n in names])
        parts.append(read_csv(spark, files, layout, multiline))
    empty = spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty) if parts else empty
