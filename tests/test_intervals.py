"""Overlapping intervals and states that hold for a time, against plain comparisons."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.intervals import known_before, overlapping_pairs, validity

DAY = dt.datetime(2020, 3, 1)


def test_every_overlapping_pair_comes_once(spark):
    draw, rows = random.Random(3), []
    for i in range(300):
        start = DAY + dt.timedelta(minutes=draw.randrange(20_000))
        length = draw.choice([0, -5, 1, 30, 600, 5000, 9_000_000, None])
        rows.append((i, draw.choice(["a", "a", "b", None]), start, None if length is None else start + dt.timedelta(minutes=length)))
    rows += [(900 + i, "c", DAY, DAY + dt.timedelta(seconds=1)) for i in range(3)]  # same start, under a minute
    found = overlapping_pairs(spark.createDataFrame(rows, "id INT, k STRING, s TIMESTAMP_NTZ, e TIMESTAMP_NTZ"), "k", "s", "e", "id")
    far, expected = dt.datetime.max, []
    held = [(i, k, s, e or far, e) for i, k, s, e in rows if k and (e is None or e > s)]
    for n, (i, k, s, e, _) in enumerate(held):
        for j, l, t, f, _ in held[n + 1 :]:
            if k == l and max(s, t) < min(e, f):
                expected.append((i, j, k, max(s, t), None if min(e, f) == far else min(e, f)))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_no_interval_gives_no_pair(spark):
    empty = spark.createDataFrame([], "id INT, k STRING, s TIMESTAMP_NTZ, e TIMESTAMP_NTZ")
    assert overlapping_pairs(empty, "k", "s", "e", "id").collect() == []


def test_states_hold_until_the_next_change(spark):
    log = [("x", 1, 1, "a"), ("x", 5, 2, "b"), ("x", 5, 3, "c"), ("x", 5, 3, "c"), ("y", 5, 4, "d")]
    states = validity(spark.createDataFrame(log, "k STRING, at INT, nth INT, v STRING"), ["k"], ["at", "nth"])
    at = {t: sorted(r.v for r in states.where(known_before(F.lit(t), "at")).collect()) for t in (1, 2, 5, 6)}
    assert at == {1: [], 2: ["a"], 5: ["a"], 6: ["c", "d"]}
