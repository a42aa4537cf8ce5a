"""Checks on whole tables: how two copies differ, what columns hold, and which names are nearly the same."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_differences(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Keys that two tables do not hold alike: ``key``, ``difference`` and ``changed_columns``.

    ``difference`` is 'missing' (only the source has the key), 'surplus' (only the
    copy has it) or 'changed', with the names of the differing columns in the
    source's order. NULL equals NULL. Of several rows with one key in a table the
    greatest counts, so repeated rows change nothing. Both tables meet in a single
    aggregation, which combines rows before they are shuffled.
    """
    values = [c for c in source.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key), F.lit(name).alias("side"), F.struct(*values).alias("row"))

    def row_of(name: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col("row"))).alias(name)

    both = side(source, "source").unionByName(side(copy, "copy")).groupBy(key).agg(row_of("source"), row_of("copy"))
    differing = F.array_compact(F.array(*(F.when(~F.col("source")[c].eqNullSafe(F.col("copy")[c]), F.lit(c)) for c in values)))
    difference = F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "surplus").when(F.size(differing) > 0, "changed")
    columns = F.when(difference == "changed", differing).otherwise(F.array().cast("array<string>"))
    return both.select(key, difference.alias("difference"), columns.alias("changed_columns")).where("difference is not null")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, rows of the most frequent value, smallest and greatest value.

    Values are counted exactly. Each column is read and counted alone, so a scan
    reads one column and rows are never multiplied. The smallest and greatest value
    are text that converts back to them, NULL if the column has no value.
    """

    def profile(name: str) -> DataFrame:
        counts = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count("*").alias("n"))
        held = F.col("value").isNotNull()
        return counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(~held, F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.coalesce(F.max(F.when(held, F.col("n"))), F.lit(0)).alias("top_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def _with_one_left_out(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))


def nearest_names(names: DataFrame, known: DataFrame, name: str, known_name: str) -> DataFrame:
    """For each name that is not known as exact text, the known names with the fewest edits, if that is 0 or 1.

    Names are compared without surrounding spaces and in lower case; an edit
    inserts, deletes or replaces one character. Texts within one edit of each other
    share a form with at most one character left out, so names meet in an ordinary
    join on those forms instead of each with every other. Returns ``name``,
    ``known_name`` and ``edits``; NULL matches nothing.
    """

    def forms(df: DataFrame, column: str, plain: str) -> DataFrame:
        cleaned = df.select(column, F.lower(F.trim(column)).alias(plain))
        return cleaned.select("*", F.explode(_with_one_left_out(F.col(plain))).alias("form"))

    known = known.select(known_name).where(F.col(known_name).isNotNull()).distinct()
    unknown = names.select(name).where(F.col(name).isNotNull()).distinct().join(known, F.col(name) == F.col(known_name), "left_anti")
    pairs = forms(unknown, name, "a").join(forms(known, known_name, "b"), "form").withColumn("edits", F.levenshtein("a", "b"))
    pairs = pairs.where("edits <= 1").select(name, known_name, "edits").distinct()
    fewest = pairs.groupBy(F.col(name).alias("of")).agg(F.min("edits").alias("fewest"))
    return pairs.join(fewest, (F.col(name) == F.col("of")) & (F.col("edits") == F.col("fewest"))).select(name, known_name, "edits")
