import contextlib
import io

import pytest
from pyspark.sql import functions as F

from quarry.errors import StepError
from quarry.operators import joins


@pytest.mark.parametrize(
    "how,expected", [("inner", 3), ("left", 6), ("right", 5), ("full", 8), ("semi", 3), ("anti", 3)]
)
def test_join_types_on_null_keys(facts, lookup, how, expected):
    out = joins.join_chain(
        {"facts": facts, "lookup": lookup}, "facts", [joins.JoinSpec("lookup", "facts.g = lookup.g", how)]
    )
    assert out.count() == expected


def test_filter_after_left_join_drops_unmatched_rows(facts, lookup):
    out = joins.join_chain(
        {"facts": facts, "lookup": lookup},
        "facts",
        [joins.JoinSpec("lookup", "facts.g = lookup.g", "left")],
        select=["facts.id"],
        where="n NOT IN ('Q')",
    )
    assert sorted(r.id for r in out.collect()) == [1, 2, 3]


def test_chain_condition_may_name_earlier_tables(spark, facts, lookup):
    third = spark.createDataFrame([("A", 1)], "n STRING, w INT")
    out = joins.join_chain(
        {"facts": facts, "lookup": lookup, "third": third},
        "facts",
        [joins.JoinSpec("lookup", "facts.g = lookup.g", "inner"), joins.JoinSpec("third", "lookup.n = third.n", "left")],
    )
    assert sorted(r.w for r in out.collect()) == [1, 1, 1]


def test_unknown_join_type_is_rejected(facts, lookup):
    with pytest.raises(StepError):
        joins.join_chain({"facts": facts, "lookup": lookup}, "facts", [joins.JoinSpec("lookup", "true", "sideways")])


def test_bounded_broadcast_only_below_bound(spark, facts):
    small = joins.bounded_broadcast(facts, 10)
    plan = spark.range(3).toDF("rid").join(small, F.col("rid") == small.id).select("v")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain()
    assert "Broadcast" in out.getvalue()
    assert joins.row_count_at_most(facts, 6) and not joins.row_count_at_most(facts, 5)


def test_duplicate_columns_are_reported(facts, lookup):
    joined = facts.join(lookup, facts.g == lookup.g)
    assert joins.duplicate_columns(joined) == ["g"]
    with pytest.raises(StepError):
        joins.ensure_unique_columns(joined, "target")


def test_range_join_broadcast_and_bucketed_paths_agree(spark):
    values = spark.createDataFrame([(i, i * 0.7) for i in range(60)] + [(99, None)], "id INT, x DOUBLE")
    ranges = spark.createDataFrame(
        [("r%d" % i, float(i * 3), float(i * 3 + 5)) for i in range(15)] + [("wide", 0.0, 40.0), ("empty", 7.0, 7.0)],
        "name STRING, lo DOUBLE, hi DOUBLE",
    )
    expected = sorted(
        (i, n) for i, x in [(i, i * 0.7) for i in range(60)] for n, lo, hi in
        [("r%d" % k, k * 3.0, k * 3.0 + 5) for k in range(15)] + [("wide", 0.0, 40.0), ("empty", 7.0, 7.0)]
        if lo <= x < hi
    )
    small = joins.range_join(values, ranges, "x", "lo", "hi")
    bucketed = joins.range_join(values, ranges, "x", "lo", "hi", bucket_width=2.5, max_broadcast_rows=3)
    for out in (small, bucketed):
        assert sorted((r.id, r.name) for r in out.collect()) == expected


def test_cross_join_keeps_its_condition(facts, lookup):
    tables = {"facts": facts, "lookup": lookup}
    assert joins.join_chain(tables, "facts", [joins.JoinSpec("lookup", "true", "cross")]).count() == 18
    assert joins.join_chain(tables, "facts", [joins.JoinSpec("lookup", "lookup.n = 'A'", "cross")]).count() == 6


def test_materialized_broadcast_checks_the_stored_table(spark, facts):
    counts = facts.groupBy("g").count()
    small = joins.materialized_broadcast(counts, 10)
    big = joins.materialized_broadcast(counts, 2)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        facts.join(small, "g").explain()
    assert "BroadcastExchange" in out.getvalue() and "ExistingRDD" in out.getvalue()
    assert sorted(map(repr, big.collect())) == sorted(map(repr, counts.collect()))


@pytest.mark.parametrize("width", [None, 2.5])
def test_range_join_takes_open_ended_ranges_on_both_paths(spark, width):
    inf = float("inf")
    ranges = spark.createDataFrame(
        [("below", -inf, 2.0), ("low", 0.0, 3.0), ("mid", 3.0, 9.0), ("above", 8.0, inf), ("all", -inf, inf), ("none", None, 5.0)],
        "name string, lo double, hi double",
    )
    values = spark.createDataFrame([(float(x),) for x in range(-5, 30)] + [(None,)], "x double")
    expected = sorted(
        (float(x), name)
        for x in range(-5, 30)
        for name, lo, hi in [("below", -inf, 2), ("low", 0, 3), ("mid", 3, 9), ("above", 8, inf), ("all", -inf, inf)]
        if lo <= x < hi
    )
    for bound in (100, 2):
        joined = joins.range_join(values, ranges, "x", "lo", "hi", bucket_width=width, max_broadcast_rows=bound)
        assert joined.columns == ["x", "name", "lo", "hi"]
        assert sorted((r.x, r.name) for r in joined.select("x", "name").collect()) == expected
