"""Merkle manifests against a plain construction; all texts are made up for the tests."""

import hashlib
import zlib

import pytest

from quarry.llm import merkle, queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and for each the siblings before and after it on every level."""
    paths, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), fanout)
        for low in runs:
            run = leaves[low : low + fanout]
            for j in range(len(run)):
                for i in below[low + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[low : low + fanout], []) for low in runs]
        leaves = [digest("".join(leaves[low : low + fanout])) for low in runs]
    return leaves[0], paths


def plain_manifest(rows, fanout):
    """(group, id, leaf) rows with subroot, root and path."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(r[0], []).append(r)
    trees = {g: tree([r[2] for r in members], fanout) for g, members in groups.items()}
    root, upper = tree([t[0] for t in trees.values()], fanout)
    return [(*r, trees[g][0], root, p + above) for (g, members), above in zip(groups.items(), upper, strict=True) for r, p in zip(members, trees[g][1], strict=True)]


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_plain_construction(spark, fanout):
    sizes = {None: 3, "": 1, "en": 70, "é": 9, "z": 8, "a": 65, "B": 2}
    rows = [(g, i, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [("en", 5, digest("en5")), ("en", 6, digest("another with this number")), ("z", None, digest("no number"))]
    table = spark.createDataFrame([(*r, 1, "old") for r in rows], "name STRING, id LONG, leaf STRING, low INT, path STRING").repartition(5)
    found = merkle.manifest(table, "name", "id", fanout=fanout)
    assert found.columns == ["name", "id", "leaf", "low", "subroot", "root", "path"]
    got = [(r.name, r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(plain_manifest(rows, fanout), key=str)
    assert found.where(merkle.folded("leaf", "path") != found.root).count() == 0


def test_manifest_of_one_and_no_row(spark):
    one = spark.createDataFrame([("en", 1, digest("x"))], "name STRING, id LONG, leaf STRING")
    row = merkle.manifest(one, "name", "id").first()
    assert (row.subroot, row.root, row.path) == (digest("x"), digest("x"), [])
    assert merkle.manifest(one.limit(0), "name", "id").collect() == []


def test_changed_documents_lose_their_proof(spark, scratch):
    texts = [None, "", "no capitals", "É only", "Capital", "x" * 100_000 + "Y"] * 9
    rows = [(i, t, (None, "en", "de")[i % 3 if i % 4 else 1], "s" if i % 2 else None, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG").write.parquet(f"{scratch}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = [(lang, i, digest("".join(map(field, (i, source, lang, n, t))))) for i, t, lang, source, n in rows]
    expected = {i: (leaf, sub, root, digest("".join(a + b for a, b in path))) for _, i, leaf, sub, root, path in plain_manifest(leaves, 8)}
    found = {r.doc_id: r for r in queries.manifest_proofs(spark, scratch).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in found.items()} == expected
    for i, text in enumerate(texts):
        changed = zlib.crc32(str(i).encode()) % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert found[i].verified == (not changed) == (found[i].folded_root == found[i].root)
