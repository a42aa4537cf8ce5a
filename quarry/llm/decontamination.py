"""Finding and removing passages of evaluation benchmarks in training documents.

The benchmark's windows of consecutive normalised words are hashed into a set
that is sent to the executors. Documents are scanned window by window; a window
whose hash is in the set is compared word by word before it counts. A benchmark
with more windows than one set may hold is handled in blocks of items, each
with a scan of its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.llm.storage import stored

#: Words are runs of ASCII digits, ASCII letters and any non-ASCII characters.
WORD = np.zeros(256, dtype=bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")

# Text bytes of benchmark items in one set of windows.
BLOCK_BYTES = 2 << 20
PREFILTER_BITS = 20


class BenchmarkWindows:
    """Windows of some benchmark items: their words and items, and their hashes by number of words."""

    def __init__(self, owners: dict[bytes, set], sizes: dict[int, np.ndarray]):
        self.owners, self.sizes, self.prefilter = owners, sizes, {}
        for size, hashes in sizes.items():
            self.prefilter[size] = np.zeros(1 << PREFILTER_BITS, bool)
            self.prefilter[size][hashes >> np.uint64(64 - PREFILTER_BITS)] = True

    @staticmethod
    def of(items: list[tuple[object, str | None]], n: int) -> tuple[dict[bytes, set], dict[int, np.ndarray]]:
        """What to build from: ``n`` consecutive words, or all words of an item that has fewer."""
        owners, hashes = defaultdict(set), defaultdict(list)
        column = pa.array([text for _, text in items], pa.string())
        data, at = ta.utf8(column)
        data = ta.LOWER[data]
        starts, ends, first = ta.tokens(data, at, WORD)
        (words,) = ta.span_hashes(data, starts, ends)
        raw = data.tobytes()
        for i, (item, _) in enumerate(items):
            low, high = first[i], first[i + 1]
            size = min(n, high - low)
            for j in range(low, high - size + 1) if size else ():
                owners[b" ".join(raw[a:b] for a, b in zip(starts[j : j + size], ends[j : j + size], strict=True))].add(item)
            if size:
                hashes[int(size)].append(ta.windows(words[low:high], np.array([0, high - low]), size)[0])
        return dict(owners), {size: np.unique(np.concatenate(h)) for size, h in hashes.items()}

    def occurrences(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """First word, number of words and items of each occurring window; data is in lower case."""
        (words,) = ta.span_hashes(data, starts, ends)
        raw = None
        for size, known in self.sizes.items():
            hashes, begins = ta.windows(words, first, size)
            maybe = np.flatnonzero(self.prefilter[size][hashes >> np.uint64(64 - PREFILTER_BITS)])
            maybe = maybe[np.isin(hashes[maybe], known)]
            if len(maybe) and raw is None:
                raw = data.tobytes()
            for b in begins[maybe].tolist():
                found = self.owners.get(b" ".join(WORD_BYTES.findall(raw, starts[b], ends[b + size - 1])))
                if found:
                    yield b, size, found


def _marked(windows: BenchmarkWindows, data: np.ndarray, at: np.ndarray):
    """Word spans, each row's first word, whether each word is in an occurring window, and the items by row."""
    data = ta.LOWER[data]
    starts, ends, first = ta.tokens(data, at, WORD)
    hit, items = np.zeros(len(starts) + 1, np.int64), defaultdict(set)
    for b, size, found in windows.occurrences(data, starts, ends, first):
        hit[b] += 1
        hit[b + size] -= 1
        items[int(np.searchsorted(first, b, side="right")) - 1] |= found
    return starts, ends, first, np.cumsum(hit[:-1]) > 0, items


def _blocks(benchmark: DataFrame, n: int, item_col: str, text_col: str) -> Iterator[tuple]:
    """The benchmark's windows, in blocks of items of about BLOCK_BYTES of text."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield BenchmarkWindows.of([(r.item, r.text) for r in mine.collect()], n)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, n: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each document row: its words, its words in benchmark passages, and the items concerned.

    Returns ``id_col``, ``n_words``, ``hits`` (merged runs of hit words as
    [first, end) word numbers) and ``items`` (item ids as text, sorted). NULL
    and empty texts and items have no words, and an item without an id marks
    words but is not listed. Repeated rows are reported each.
    """
    run = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [docs.select(id_col).schema[0], docs.select(text_col).schema[0]]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("hits", run), T.StructField("items", T.ArrayType(T.StringType()))])
    arrow = to_arrow_schema(schema)

    def scanning(sent, last: bool):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = BenchmarkWindows(*sent.value)
            for batch in ta.slices(batches, text_col):
                _, _, first, hit, items = _marked(windows, *ta.utf8(batch.column(text_col)))
                runs, ids = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
                for i, found in items.items():
                    mine = hit[first[i] : first[i + 1]].copy()
                    for r in runs[i]:
                        mine[r["first"] : r["end"]] = True
                    edges = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)).tolist()
                    runs[i] = [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    ids[i] = sorted({*ids[i], *(str(x) for x in found if x is not None)})
                columns = {"n_words": pa.array(np.diff(first)), "hits": pa.array(runs, arrow.field("hits").type), "items": pa.array(ids, pa.list_(pa.string()))}
                if last:
                    columns[text_col] = pa.nulls(batch.num_rows, pa.string())
                yield ta.replaced(batch, columns, arrow)

        return scan

    start = docs.select(id_col, text_col, F.lit(0).cast("long").alias("n_words"), F.array().cast(run).alias("hits"), F.array().cast("array<string>").alias("items"))
    return _in_blocks(start, _blocks(benchmark, n, item_col, item_text_col), scanning, schema).drop(text_col)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents without the benchmark passages in them; a document with no word left goes.

    A passage is cut from its first to its last word, and a line feed takes its
    place. The rest is scanned again until no window occurs. Documents without
    a passage stay as they are, NULL and empty ones too, with all their columns.
    """
    schema = to_arrow_schema(docs.schema)

    def scanning(sent, last: bool):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = BenchmarkWindows(*sent.value)
            for batch in ta.slices(batches, text_col):
                *spans, items = _marked(windows, *ta.utf8(batch.column(text_col)))
                if not items:
                    yield batch
                    continue
                data, at = ta.utf8(batch.column(text_col))
                parts = [data[a:b].tobytes() if v else None for a, b, v in zip(at[:-1], at[1:], batch.column(text_col).is_valid().to_pylist(), strict=True)]
                keep = np.ones(batch.num_rows, bool)
                for i in items:
                    parts[i] = _without_passages(windows, parts[i])
                    keep[i] = parts[i] is not None
                yield ta.replaced(batch, {text_col: ta.texts(parts)}, schema).filter(pa.array(keep))

        return cut

    return _in_blocks(docs, _blocks(benchmark, n, item_col, item_text_col), scanning, docs.schema)


def _without_passages(windows: BenchmarkWindows, text: bytes) -> bytes | None:
    while True:
        data = np.frombuffer(text, np.uint8)
        starts, ends, _, hit, items = _marked(windows, data, np.array([0, len(data)]))
        if not items:
            return text if len(starts) else None
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
        cuts = [0, *np.column_stack([starts[edges[::2]], ends[edges[1::2] - 1]]).ravel().tolist(), len(text)]
        text = b"\n".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def _in_blocks(docs: DataFrame, blocks: Iterator[tuple], scanning, schema: T.StructType) -> DataFrame:
    """Scan the documents once for each block of windows, storing them between scans."""
    out, block = docs, next(blocks)
    while block is not None:
        following = next(blocks, None)
        out = out.mapInArrow(scanning(docs.sparkSession.sparkContext.broadcast(block), following is None), schema)
        if following is not None:
            out = stored(out, "benchmark-scan")
        block = following
    return out
