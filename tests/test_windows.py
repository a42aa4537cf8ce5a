from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import windows


def _by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_rank_first_and_last_value_over_default_frame(facts):
    for fn, expected in (
        ("rank", [1, 1, 3, 1, 2, 1]),
        ("first_value", [10, 10, 10, None, None, 7]),
        ("last_value", [10, 10, 30, None, 5, 7]),
    ):
        plain = windows.window_column(facts, fn, "out", ["g"], ["v"], value_column="v")
        grouped = windows.value_window(facts, fn, "out", ["g"], "v")
        assert _by_id(plain, "out") == expected, fn
        assert _by_id(grouped, "out") == expected, fn


def test_dense_rank_and_running_sum_count_ties_together(spark):
    df = spark.createDataFrame(
        [(1, "d", 100), (2, "d", 100), (3, "d", 200), (4, "d", None), (5, "e", 50), (6, "d", 100)],
        "id INT, g STRING, v BIGINT",
    )
    assert _by_id(windows.value_window(df, "dense_rank", "r", ["g"], "v"), "r") == [2, 2, 3, 1, 1, 2]
    assert _by_id(windows.value_window(df, "rank", "r", ["g"], "v"), "r") == [2, 2, 5, 1, 1, 2]
    assert _by_id(windows.value_window(df, "running_sum", "s", ["g"], "v"), "s") == [300, 300, 500, None, 50, 300]


def test_top_k_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, "d", 300), (2, "d", 300), (3, "d", 200), (4, "d", 100), (5, "d", 50), (6, "d", 300)],
        "id INT, g STRING, v BIGINT",
    )
    out = windows.top_k_by_value(df, ["g"], "v", 3, "r")
    assert sorted((r.id, r.r) for r in out.collect()) == [(1, 1), (2, 1), (6, 1)]
    out = windows.top_k_by_value(df, ["g"], "v", 4, "r")
    assert sorted((r.id, r.r) for r in out.collect()) == [(1, 1), (2, 1), (3, 4), (6, 1)]


rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=25
)


@settings(max_examples=6, deadline=None)
@given(rows)
def test_grouped_windows_match_plain_windows(spark, data):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)], "id INT, g STRING, v BIGINT")
    for fn in ("rank", "dense_rank", "first_value", "last_value"):
        plain = windows.window_column(df, fn, "out", ["g"], ["v"], value_column="v")
        grouped = windows.value_window(df, fn, "out", ["g"], "v")
        assert _by_id(plain, "out") == _by_id(grouped, "out"), fn
    framed = windows.framed_column(
        df, "out", "sum(v) OVER (PARTITION BY g ORDER BY v ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    assert _by_id(framed, "out") == _by_id(windows.value_window(df, "running_sum", "out", ["g"], "v"), "out")


def test_lag_and_lead_use_previous_and_next_rows(spark):
    df = spark.createDataFrame([(1, "z", 5), (2, "z", 7), (3, "z", 9), (4, None, 1)], "id INT, g STRING, v INT")
    assert _by_id(windows.window_column(df, "lag", "p", ["g"], ["id"], "v"), "p") == [None, 5, 7, None]
    assert _by_id(windows.window_column(df, "lead", "n", ["g"], ["id"], "v"), "n") == [7, 9, None, None]


def test_top_k_per_group_with_plain_window(spark):
    df = spark.createDataFrame([("p", 1, 5), ("p", 2, 5), ("p", 3, 4), ("p", 4, 1), ("q", 1, 2)], "g STRING, d INT, n INT")
    out = windows.top_k_per_group(df, ["g"], ["n"], 2, "rnk")
    assert sorted((r.g, r.d, r.rnk) for r in out.collect()) == [("p", 1, 1), ("p", 2, 1), ("q", 1, 1)]
    assert "rnk" in out.columns and out.where(F.col("rnk") > 2).count() == 0


def test_value_windows_with_a_hot_partition_and_no_partition(spark):
    # One department holds most rows and many distinct salaries; a global window rides along.
    rows = [(i, "hot", (i * 37) % 500) for i in range(3000)] + [(3000, "hot", None), (3001, "cold", 5), (3002, None, 7)]
    df = spark.createDataFrame(rows, "id INT, g STRING, v BIGINT")
    plain_functions = {"rank": F.rank, "dense_rank": F.dense_rank, "first_value": lambda: F.first_value("v")}
    for keys in (["g"], []):
        w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col("v").asc_nulls_first())
        for fn, plain_fn in plain_functions.items():
            plain = df.withColumn("out", plain_fn().over(w))
            grouped = windows.value_window(df, fn, "out", keys, "v")
            assert _by_id(plain, "out") == _by_id(grouped, "out"), (keys, fn)
