"""Exact search and vector codes against brute force on small tables with odd rows; all vectors are made up for the tests."""

import math

import numpy as np
import pytest

from quarry.llm import queries, segment_search
from quarry.llm.part_codes import part_codes
from quarry.llm.segment_search import greatest_products

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT, code STRING, rank STRING"


def made_up(n: int, size: int = 8):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=size).round(2).tolist(), i % 3) for i in range(n)]
    rows += [(1000 + i, rows[7][1], None) for i in range(40)]  # one vector many times
    rows += [(2000, None, 1), (2001, [math.nan] * size, 1), (2002, [math.inf] + [0.0] * (size - 1), 1), (2003, [None] + [0.0] * (size - 1), 1)]
    rows += [(2004, [1.0], 1), (2005, [], 1), (2006, [0.0] * size, 1), (2007, [900_000.0] * size, 1)]
    return [(*r, "x", "y") for r in rows]


def whole(rows, size=8):
    kept = [r for r in rows if r[1] is not None and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    return kept, np.array([[math.floor(256 * x) for x in r[1]] for r in kept], np.int64)


@pytest.mark.parametrize("limits", [(1 << 21, 16_384, 4096), (64, 4, 3)])
def test_search_finds_the_greatest_products(spark, monkeypatch, limits):
    for name, value in zip(("PAIRS", "QUERY_BLOCK", "SAMPLE_ROWS"), limits, strict=True):
        monkeypatch.setattr(segment_search, name, value)
    rows = made_up(60)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = greatest_products(vectors, vectors.where("vec_id % 10 = 0"), k=4).collect()
    kept, x = whole(rows)
    expected = []
    for r, q in zip(kept, x, strict=True):
        if r[0] % 10 == 0:
            others = sorted((-int(q @ v), o[0]) for o, v in zip(kept, x, strict=True) if o[0] != r[0])
            expected += [(r[0], n, i, -s) for n, (s, i) in enumerate(others[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 0, "", ""), (2, [0.5, -1.0], 0, "", ""), (None, [1.0, 1.0], 0, "", "")], SCHEMA)
    assert sorted(map(tuple, greatest_products(few, few).collect())) == [(1, 1, 2, 128 * 256 - 512 * 256), (2, 1, 1, 128 * 256 - 512 * 256)]
    assert greatest_products(few.limit(0), few.limit(0)).collect() == []
    assert greatest_products(few.where("vec_id = 1"), few.where("vec_id = 1")).collect() == []


def lloyd(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Plain rounds that compare every part with every entry."""
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].copy()
    for last in [False] * rounds + [True]:
        far = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=1)
        if last:
            return code, far.min(axis=1), books
        for p in range(parts):
            for e in range(len(books)):
                if (code[:, p] == e).any():
                    books[e, p] = cut[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_codes_equal_plain_rounds(spark, rounds):
    rows = made_up(200)
    coded, books = part_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=16, rounds=rounds)
    kept, x = whole(rows)
    code, error, expected = lloyd(x, 4, 16, rounds)
    assert np.array_equal(np.stack(books, axis=1), expected)
    assert coded.columns == ["vec_id", "embedding", "label", "rank", "code", "errors"]
    found = {r.vec_id: (list(r.code), r.errors) for r in coded.collect()}
    assert found == {r[0]: (c, e) for r, c, e in zip(kept, code.tolist(), error.tolist(), strict=True)}


def test_codes_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(i, [float(i)] * 5, 0, "", "") for i in (3, 1)], SCHEMA)
    coded, books = part_codes(few, parts=2)
    assert sorted((r.vec_id, bytes(r.code), sum(r.errors)) for r in coded.collect()) == [(1, b"\0\0", 0), (3, b"\1\1", 0)]
    assert [b.tolist() for b in books] == [[[256] * 2, [768] * 2], [[256] * 3, [768] * 3]]
    assert part_codes(few.limit(0))[0].collect() == []
    assert part_codes(spark.createDataFrame([(1, [math.nan], 0, "", "")], SCHEMA))[0].collect() == []


def test_reports_read_the_whole_table(spark, scratch):
    rows = [(i, [x for x in r[1] for _ in range(4)] if r[1] else None, r[2]) for i, r in enumerate(made_up(90))]
    spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT").write.parquet(f"{scratch}/embeddings.parquet")
    kept, x = whole(rows, 32)
    code, error, _ = lloyd(x, 16, 64, 2)
    by_label = {}
    for r, e in zip(kept, error.sum(axis=1).tolist(), strict=True):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in queries.vector_codes(spark, scratch).collect()}
    assert found == {r[0]: (bytes(c).hex(), sum(e), by_label[r[2]]) for r, c, e in zip(kept, code.tolist(), error.tolist(), strict=True)}
    search = queries.greatest_inner_products(spark, scratch).collect()
    assert {r.query_id for r in search} == {r[0] for r in kept if r[0] % 50 == 0} and len(search) == 5 * len({r.query_id for r in search})
