"""Joins of named tables on arbitrary SQL conditions.

Each side is aliased (by default to its table name) so conditions and
projections can say ``table.column``. Join strategy is left to Catalyst and
adaptive execution. A lookup table read straight from storage is broadcast
explicitly only after its row count has been checked against a bound
(``bounded_broadcast``; the check reads at most bound + 1 rows), so a
dimension that grows past the bound falls back to a shuffle join instead of
exhausting executor memory. A side derived by an aggregation is left to
adaptive execution, which measures the aggregate's materialized shuffle
output and broadcasts it only when small; checking it up front would
compute the aggregation twice, so ``materialized_broadcast`` first writes
such a table once to the shared checkpoint folder and checks that copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.errors import StepError
from quarry.plans.workspace import checkpointed, shared_root

JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "left_outer": "left",
    "right": "right",
    "right_outer": "right",
    "full": "full",
    "outer": "full",
    "full_outer": "full",
    "semi": "left_semi",
    "left_semi": "left_semi",
    "anti": "left_anti",
    "left_anti": "left_anti",
    "cross": "cross",
}

# Default bound for broadcasting a join side: for narrow rows (under ~100 bytes)
# this keeps the broadcast hash table under ~50 MB per executor.
DEFAULT_BROADCAST_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Reads no more than ``max_rows + 1`` rows, so the check stays cheap even
    when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if its row count is within ``max_rows``.

    Beyond the bound the frame is returned unchanged and the planner chooses a
    shuffle join (or converts it at run time under adaptive execution).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def materialized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Compute a derived table once, then broadcast it if it holds at most ``max_rows`` rows.

    The table is written to the shared checkpoint folder, so the size check
    and the join read the same stored rows and the aggregation behind it runs
    only once. Beyond the bound the stored table joins by shuffle. Without a
    shared folder the table is returned as it is and adaptive execution
    decides at run time.
    """
    try:
        shared_root(df.sparkSession)
    except RuntimeError:
        return df
    stored = checkpointed(df)
    return F.broadcast(stored) if row_count_at_most(stored, max_rows) else stored


def join_type(name: str) -> str:
    key = name.strip().lower()
    if key not in JOIN_TYPES:
        raise StepError("join", "type", f"unknown join type {name!r}")
    return JOIN_TYPES[key]


@dataclass(frozen=True)
class JoinSpec:
    """One join in a chain: the table to add, how, and on what condition."""

    table: str
    on: str | Column
    how: str = "left"
    alias: str | None = None
    hint: str | None = None


def join_chain(
    tables: Mapping[str, DataFrame],
    left_table: str,
    joins: Sequence[JoinSpec],
    select: Sequence[str] | None = None,
    where: str | Column | None = None,
    left_alias: str | None = None,
) -> DataFrame:
    """Join several named tables left to right.

    A condition may name any earlier table in the chain by its alias. The
    optional projection runs before the optional filter; the filter may still
    use columns the projection dropped, because Catalyst resolves them from
    the join's output.
    """
    if left_table not in tables:
        raise StepError("join", "left_table", f"unknown table {left_table!r}")
    result = tables[left_table].alias(left_alias or left_table)
    for spec in joins:
        if spec.table not in tables:
            raise StepError("join", "table", f"unknown table {spec.table!r}")
        right = tables[spec.table].alias(spec.alias or spec.table)
        if spec.hint:
            right = right.hint(spec.hint)
        how = join_type(spec.how)
        cond = F.expr(spec.on) if isinstance(spec.on, str) else spec.on
        if how == "cross":
            result = result.join(right, on=cond, how="inner")
        else:
            result = result.join(right, on=cond, how=how)
    if where is not None:
        # Filtering the joined rows before projecting lets the predicate use
        # any joined column; Catalyst pushes it down as far as it can.
        result = result.where(F.expr(where) if isinstance(where, str) else where)
    if select:
        result = result.select(*select)
    return result


def duplicate_columns(df: DataFrame) -> list[str]:
    """Column names that occur more than once (these break file writes)."""
    seen: set[str] = set()
    return sorted({c for c in df.columns if c in seen or seen.add(c)})


def ensure_unique_columns(df: DataFrame, target: str) -> DataFrame:
    dups = duplicate_columns(df)
    if dups:
        raise StepError(target, "columns", f"duplicate column names {dups}; rename before writing")
    return df


def range_join(
    df: DataFrame,
    ranges: DataFrame,
    value: str,
    lo: str,
    hi: str,
    bucket_width: float | None = None,
    max_broadcast_rows: int = 10_000,
) -> DataFrame:
    """Rows of ``df`` paired with every row of ``ranges`` where ``lo <= value < hi``.

    A range table within ``max_broadcast_rows`` is broadcast and compared
    with each row in place. A larger one is joined through equal-width
    buckets: each range is listed under every bucket it overlaps, each value
    under its own bucket, and the shuffle join on the bucket is followed by
    the exact range test, so no pair of rows is compared unless their buckets
    meet. ``bucket_width`` defaults to the mean range width. Ranges with an
    infinite end have no last bucket; they are compared with each row, most of
    which they hold anyway. A NULL end matches nothing.
    """
    cond = (F.col(value) >= F.col(lo)) & (F.col(value) < F.col(hi))
    if row_count_at_most(ranges, max_broadcast_rows):
        return df.join(F.broadcast(ranges), cond, "inner")
    infinity = F.lit(float("inf"))
    closed = (F.abs(F.col(lo)) < infinity) & (F.abs(F.col(hi)) < infinity)
    bounded, endless = ranges.where(closed), ranges.where(~closed)
    if bucket_width is None:
        bucket_width = bounded.agg(F.avg(F.col(hi) - F.col(lo))).first()[0] or 1.0
    width = F.lit(float(bucket_width))
    spread = bounded.withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor(F.col(hi) / width))),
    )
    keyed = df.withColumn("__bucket", F.floor(F.col(value) / width))
    matched = keyed.join(spread, "__bucket", "inner").where(cond).drop("__bucket")
    return matched.union(df.join(endless, cond, "inner"))
