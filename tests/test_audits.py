"""Differences between copies, column profiles and near names, against plain Python."""

import math
import random

from quarry.operators.audits import column_profile, nearest_names, table_differences


def test_differences_between_copies(spark):
    schema = "k INT, a STRING, b DOUBLE"
    source = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0), (2, None, 2.0), (3, "z", 3.0), (4, None, None), (5, "q", 5.0)], schema)
    copy = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.5), (4, None, None), (5, "q", None), (6, "n", 0.0)], schema)
    found = {r.k: (r.difference, r.changed_columns) for r in table_differences(source, copy, "k").collect()}
    assert found == {2: ("changed", ["a", "b"]), 3: ("missing", []), 5: ("changed", ["b"]), 6: ("surplus", [])}
    back = {r.k: r.difference for r in table_differences(copy, source, "k").collect()}
    assert back == {2: "changed", 3: "surplus", 5: "changed", 6: "missing"}


def test_profile_of_odd_values(spark):
    rows = [(0.0, "", None), (-0.0, "é", None), (math.nan, "Z", None), (math.nan, "Z", None), (None, None, None), (0.1 + 0.2, "z", None)]
    df = spark.createDataFrame(rows, "`a.b` DOUBLE, s STRING, n INT")
    found = {r.column_name: tuple(r)[1:] for r in column_profile(df).collect()}
    assert found == {"a.b": (6, 1, 3, 2, "0.0", "NaN"), "s": (6, 1, 4, 2, "", "é"), "n": (6, 6, 0, 0, None, None)}
    assert {tuple(r)[1:] for r in column_profile(df.limit(0)).collect()} == {(0, 0, 0, 0, None, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_a_full_comparison(spark):
    draw = random.Random(5)

    def names(n):
        return [None, "", " ", "é", "\t", *("".join(draw.choice("abAé😀 ") for _ in range(draw.randrange(1, 6))) for _ in range(n))]

    left, right = names(150), [n for n in names(40) if n != ""]
    found = nearest_names(spark.createDataFrame([(n,) for n in left * 2], "n STRING"), spark.createDataFrame([(n,) for n in right * 2], "m STRING"), "n", "m")
    expected = set()
    for n in set(left) - set(right) - {None}:
        far = {m: edits(n.strip(" ").lower(), m.strip(" ").lower()) for m in set(right) - {None}}
        expected |= {(n, m, e) for m, e in far.items() if e == min(far.values()) <= 1}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
