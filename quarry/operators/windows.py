"""Window functions: ranks, offsets, first and last values, framed aggregates, top-k.

Two strategies are offered.

``window_column`` is the plain Spark window: every row of a partition is
shuffled to one task and sorted. It handles any function and frame.

``value_window`` computes functions whose result depends only on the row's
position among distinct order values (rank, dense rank, first value,
last value over the default frame, running total with ties entering
together). It first counts rows per (partition, order value) with a partial
aggregate, range-partitions those counts in window order, numbers each
slice locally, shifts it by the totals of earlier slices, and joins the
result back. A hot partition (say a third of all rows in one department)
is spread over many tasks instead of one task sorting all its rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.errors import StepError
from quarry.operators.joins import materialized_broadcast
from quarry.plans.workspace import checkpointed

VALUE_FUNCTIONS = ("rank", "dense_rank", "first_value", "last_value", "running_sum")

def _order(col: str, ascending: bool) -> Column:
    # Ascending puts NULL first and descending puts NULL last, as in SQL defaults.
    return F.col(col).asc_nulls_first() if ascending else F.col(col).desc_nulls_last()


def window_spec(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    ascending: bool | Sequence[bool] = True,
) -> WindowSpec:
    """Window partitioned and ordered by plain column names.

    With no partition columns the window is global and runs in a single task;
    use it only on data already reduced to a bounded size.
    """
    asc = [ascending] * len(order_by) if isinstance(ascending, bool) else list(ascending)
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return w.orderBy(*[_order(c, a) for c, a in zip(order_by, asc)])


def window_column(
    df: DataFrame,
    fn: str,
    new_column: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str | None = None,
    ascending: bool | Sequence[bool] = True,
    offset: int = 1,
) -> DataFrame:
    """Add one window function column computed with the default frame.

    Without partition columns every row goes to a single task, so a warning
    is issued; reduce the data first (for example aggregate it) in that case.
    """
    if not partition_by:
        warnings.warn("window without partition columns runs in a single task", stacklevel=2)
    w = window_spec(partition_by, order_by, ascending)
    name = fn.lower()
    if name == "rank":
        expr = F.rank()
    elif name == "dense_rank":
        expr = F.dense_rank()
    elif name == "row_number":
        expr = F.row_number()
    elif name in ("lag", "lead", "first_value", "last_value"):
        if not value_column:
            raise StepError("rank", "value_column", f"{fn} needs a value column")
        v = F.col(value_column)
        expr = {
            "lag": lambda: F.lag(v, offset),
            "lead": lambda: F.lead(v, offset),
            "first_value": lambda: F.first_value(v),
            "last_value": lambda: F.last_value(v),
        }[name]()
    else:
        raise StepError("rank", "function", f"unknown window function {fn!r}")
    return df.withColumn(new_column, expr.over(w))


def framed_column(df: DataFrame, new_column: str, expression: str) -> DataFrame:
    """Add a column from any SQL window expression, e.g. ``sum(x) OVER (... ROWS ...)``."""
    return df.withColumn(new_column, F.expr(expression))


def _null_safe_join_back(df: DataFrame, stats: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = stats.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
                           *[c for c in stats.columns if c not in keys])
    renamed = materialized_broadcast(renamed)
    cond = [df[k].eqNullSafe(renamed[f"__key_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def value_stats(
    df: DataFrame,
    partition_by: Sequence[str],
    order_column: str,
    ascending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Per (partition, order value): rank, dense rank, first value and running sum.

    ``rank`` is 1 plus the rows sorting strictly before; ``dense_rank`` is 1
    plus the distinct values before; ``first_value`` is the partition's first
    order value; ``running_sum`` sums the non-NULL values of all rows sorting
    before or tied with this value.

    Rows are counted per (partition, value); the counts are range-partitioned
    in window order, so a partition with many distinct values spans several
    tasks. Each slice is numbered locally and shifted by the totals of the
    same partition's earlier slices, so no task ever holds a whole partition.
    """
    keys = list(partition_by)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_column, ascending)
    value = F.col(order_column)
    # Stored, as two branches below read the slice numbers and must see the same ones.
    counts = checkpointed(
        df.groupBy(*keys, order_column)
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum(order_column).alias("__sum"))
        .repartitionByRange(n_parts, *keys, order)
        .withColumn("__slice", F.spark_partition_id())
    )
    slices = counts.groupBy(*keys, "__slice").agg(
        F.sum("__rows").alias("__slice_rows"),
        F.count(F.lit(1)).alias("__slice_values"),
        F.sum("__sum").alias("__slice_sum"),
    )
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = group.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        *[F.col(k).alias(f"__g{i}") for i, k in enumerate(keys)],
        F.col("__slice").alias("__s"),
        F.coalesce(F.sum("__slice_rows").over(earlier), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__slice_values").over(earlier), F.lit(0)).alias("__values_before"),
        F.sum("__slice_sum").over(earlier).alias("__sum_before"),
    )
    firsts = counts.groupBy(*keys).agg(
        (
            F.when(F.count_if(value.isNull()) > 0, F.lit(None)).otherwise(F.min(value))
            if ascending
            else F.max(value)
        ).alias("__first")
    )
    firsts = firsts.select(*[F.col(k).alias(f"__f{i}") for i, k in enumerate(keys)], "__first")
    cond = [counts[k].eqNullSafe(offsets[f"__g{i}"]) for i, k in enumerate(keys)] + [
        counts["__slice"] == offsets["__s"]
    ]
    placed = counts.join(offsets, cond, "inner")
    if not keys:  # one global partition: join its single first-value row on a constant
        placed, firsts = placed.withColumn("__all", F.lit(0)), firsts.withColumn("__f_all", F.lit(0))
    fkeys = keys or ["__all"]
    fcond = [placed[k].eqNullSafe(firsts[f"__f{i}" if keys else "__f_all"]) for i, k in enumerate(fkeys)]
    placed = placed.join(firsts, fcond, "inner")
    local = Window.partitionBy(*keys, "__slice").orderBy(order)
    local_before = local.rowsBetween(Window.unboundedPreceding, -1)
    local_upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_sum = F.sum("__sum").over(local_upto)
    running = F.when(
        F.col("__sum_before").isNull() & local_sum.isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("__sum_before"), F.lit(0)) + F.coalesce(local_sum, F.lit(0)))
    return placed.select(
        *keys,
        order_column,
        "__rows",
        (F.col("__rows_before") + F.coalesce(F.sum("__rows").over(local_before), F.lit(0)) + 1)
        .cast("int")
        .alias("rank"),
        (F.col("__values_before") + F.row_number().over(local)).cast("int").alias("dense_rank"),
        F.col("__first").alias("first_value"),
        running.alias("running_sum"),
    )


def value_window(
    df: DataFrame,
    fn: str,
    new_column: str,
    partition_by: Sequence[str],
    order_column: str,
    ascending: bool = True,
) -> DataFrame:
    """Rank-like window result for every row, computed from per-value counts (see module doc).

    ``last_value`` over the default frame is the value of the last row tied
    with the current one, i.e. the row's own order value.
    """
    name = fn.lower()
    if name not in VALUE_FUNCTIONS:
        raise StepError("rank", "function", f"{fn!r} is not computable from order values alone")
    if name == "last_value":
        return df.withColumn(new_column, F.col(order_column))
    stats = value_stats(df, partition_by, order_column, ascending).select(
        *partition_by, order_column, F.col(name).alias(new_column)
    )
    return _null_safe_join_back(df, stats, [*partition_by, order_column], "left")


def top_k_by_value(
    df: DataFrame,
    partition_by: Sequence[str],
    order_column: str,
    k: int,
    rank_column: str = "rank",
    ascending: bool = False,
) -> DataFrame:
    """Rows whose rank within their partition is at most ``k``; ties are all kept.

    Only the qualifying (partition, value) pairs, at most ``k`` per
    partition, are joined back to the rows.
    """
    stats = (
        value_stats(df, partition_by, order_column, ascending)
        .where(F.col("rank") <= k)
        .select(*partition_by, order_column, F.col("rank").alias(rank_column))
    )
    return _null_safe_join_back(df, stats, [*partition_by, order_column], "inner")


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_column: str = "rnk",
    ascending: bool | Sequence[bool] = False,
) -> DataFrame:
    """Keep rows ranked at most ``k`` in their partition (ties included) with a plain window.

    Spark plans the rank filter as a group limit before the shuffle, so each
    partition sends at most k tied groups of rows.
    """
    w = window_spec(partition_by, order_by, ascending)
    return df.withColumn(rank_column, F.rank().over(w)).where(F.col(rank_column) <= k)
