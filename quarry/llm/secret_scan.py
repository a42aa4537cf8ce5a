"""Finding credentials in documents and telling live ones from copied examples.

Candidates are found by patterns. Their hashes are then counted over the whole
corpus by distinct repositories and owners: a string that many owners or many
repositories have is a widely copied example, one that a single owner has in a
few repositories may be live. That also
settles long random-looking strings without a telling prefix or keyword, which
are reported only if they may be live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Patterns of the kinds, in the order of reports; "random" is decided by ownership.
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "random": "[A-Za-z0-9_-]{24,}",
}
KINDS = list(PATTERNS)
LEAST_ASSIGNED = 8
BLOCK = 512


def _totals_before(steps: Column, start: Column) -> Column:
    """For each number, ``start`` plus the sum of those before it."""
    state = F.struct(start.alias("total"), F.array().cast("array<bigint>").alias("out"))

    def add(s: Column, x: Column) -> Column:
        return F.struct((s["total"] + x).alias("total"), F.concat(s["out"], F.array(s["total"])).alias("out"))

    return F.aggregate(steps, state, add, lambda s: s["out"])


def _running_totals(steps: Column) -> Column:
    """Sums before each number, block by block so that long arrays stay cheap."""
    zero = F.lit(0).cast("bigint")
    blocks = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))

    def part(b: Column) -> Column:
        return F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))

    sums = F.transform(blocks, lambda b: F.aggregate(part(b), zero, lambda total, x: total + x))
    starts = F.arrays_zip(blocks.alias("b"), _totals_before(sums, zero).alias("start"))
    return F.flatten(F.transform(starts, lambda x: _totals_before(part(x["b"]), x["start"])))


def candidate_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with ``candidates`` in place of their text: start, end (code points, exclusive), kind and hash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    found = docs.select(*others, F.coalesce(text_col, F.lit("")).alias("body"))
    found = found.select("*", *(F.regexp_extract_all("body", F.lit(p), F.lit(0)).alias(f"found_{k}") for k, p in PATTERNS.items()))
    between = [F.when(F.size(f"found_{k}") > 0, F.split("body", p, -1)).alias(f"between_{k}") for k, p in PATTERNS.items()]
    found = found.select(*others, *(f"found_{k}" for k in KINDS), *between)
    steps = [F.zip_with(f"between_{k}", f"found_{k}", lambda a, b: (F.length(a) + F.coalesce(F.length(b), F.lit(0))).cast("bigint")).alias(f"steps_{k}") for k in KINDS]
    found = found.select("*", *steps)
    found = found.select("*", *(F.when(F.col(f"steps_{k}").isNotNull(), _running_totals(F.col(f"steps_{k}"))).alias(f"before_{k}") for k in KINDS))
    lists = []
    for order, kind in enumerate(KINDS):
        matches = F.arrays_zip(F.col(f"before_{kind}").alias("before"), F.col(f"between_{kind}").alias("gap"), F.col(f"found_{kind}").alias("match"))
        spans = F.transform(F.filter(matches, lambda x: x["match"].isNotNull()), _span(kind, order))
        if kind == "assign":
            spans = F.filter(spans, lambda x: x["size"] >= LEAST_ASSIGNED)
        if kind == "random":
            spans = F.filter(spans, lambda x: x["mixed"])
        lists.append(F.coalesce(spans, F.array().cast("array<struct<start:bigint,order:int,end:bigint,hash:bigint,size:int,mixed:boolean>>")).alias(f"spans_{kind}"))
    found = found.select(*others, *lists)
    base = F.array_sort(F.concat(*(f"spans_{k}" for k in KINDS[:-1])))
    apart = F.filter("spans_random", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return found.select(*others, "spans_random", base.alias("base")).select(*others, F.concat("base", apart).alias("candidates"))


def _span(kind: str, order: int) -> Callable[[Column], Column]:
    def span(x: Column) -> Column:
        start = x["before"] + F.length(x["gap"])
        value = F.regexp_extract(x["match"], ASSIGN, 1) if kind == "assign" else x["match"]
        return F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.length(x["match"])).alias("end"), F.xxhash64(value).alias("hash"), F.length(value).alias("size"), _looks_random(value).alias("mixed"))

    return span


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9].*[0-9].*[0-9]")


def secret_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source", max_owners: int = 1, max_repos: int = 10) -> DataFrame:
    """For each document row, the credentials in it: ``id_col``, ``base`` and ``findings``.

    ``base`` has the spans that patterns settle; ``findings`` has those and the
    random-looking strings that may be live, each with start, order (of its
    kind), end, hash, ``repos`` and ``owners`` that have the same string, and
    ``live``: no more than ``max_owners`` owners have it, in no more than
    ``max_repos`` repositories. Both are sorted by start and kind. NULL and empty texts have none; a NULL owner or
    repository counts as none, and repeated rows are reported each.
    """
    columns = docs.select(F.col(id_col).alias("id"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    found = stored(candidate_spans(columns).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.select("row", "repo", "owner", F.explode("candidates").alias("x")).select("row", "repo", "owner", "x.start", "x.order", "x.end", "x.hash")
    seen = each.groupBy("hash").agg(F.count_distinct("repo").alias("repos"), F.count_distinct("owner").alias("owners"))
    judged = each.select("row", "start", "order", "end", "hash").join(seen, "hash").withColumn("live", (F.col("owners") <= max_owners) & (F.col("repos") <= max_repos))
    judged = judged.where((F.col("order") < len(KINDS) - 1) | F.col("live"))
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "end", "hash", "repos", "owners", "live"))).alias("findings"))
    base = F.filter("candidates", lambda x: x["order"] < len(KINDS) - 1)
    joined = found.select("row", F.col("id").alias(id_col), base.alias("base")).join(by_row, "row", "left")
    return joined.select(id_col, "base", F.coalesce("findings", F.array().cast(by_row.schema["findings"].dataType)).alias("findings"))


def span_list(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["order"]], x["start"], x["end"])), ",")
