"""Packing tokenised documents into fixed-length training sequences, wasting as little as possible.

Only lengths matter for the plan, and there are no more of them than a
sequence has tokens. So the driver plans on a histogram, whatever the size of
the corpus: Martello and Toth's reduction fixes sequences that provably
dominate every alternative for their longest piece, and best fit places the
remaining pieces in order of decreasing length. The plan then says, for each
length, which runs of pieces go where; pieces find their place by their number
among those of the same length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.llm.storage import stored

# Distinct words whose token ids a task remembers.
REMEMBERED_WORDS = 400_000
#: Marks that are a token of their own after an ASCII letter and before white space.
CLOSING = np.zeros(256, dtype=bool)
CLOSING[list(b".,;:!?")] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


class WordTokenizer:
    """Token ids of texts, word by word: each distinct word goes through the tokenizer once."""

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Known words by their hashes, in order: where their ids begin, how many they are, and how often they were used."""
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.start, self.count, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words. Those of letters and a closing mark are encoded together and parted at the tokens that end a word."""
        plain, alone = [], []
        for i, w in enumerate(words):
            (plain if w.isalpha() or w[:-1].isalpha() and w[-1] in ".,;:!?" else alone).append(i)
        groups, order, ids, counts = [plain[i : i + 256] for i in range(0, len(plain), 256)], [], [], []
        texts = [" ".join([words[i] if words[i].isalpha() else f"{words[i][:-1]} {words[i][-1]}" for i in g]) for g in groups]
        for group, text, e in zip(groups, texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            found = np.array(e.ids, "<u4")
            ends = np.flatnonzero(self.closes[found])
            if len(ends) == text.count(" ") + 1:
                parts = np.cumsum([1 if words[i].isalpha() else 2 for i in group])
                order += group
                ids.append(found)
                counts.append(np.diff(ends[parts - 1], prepend=-1))
            else:
                alone += group
        for i, e in zip(alone, self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False), strict=True):
            order.append(i)
            ids.append(np.array(e.ids, "<u4"))
            counts.append(np.array([len(e.ids)]))
        self._add(keys[order], np.concatenate(ids), np.concatenate(counts))

    def _add(self, keys: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        start, order = len(self.ids) + np.cumsum(count) - count, np.argsort(keys)
        at = np.searchsorted(self.known, keys[order])
        self.known = np.insert(self.known, at, keys[order])
        self.start, self.count = np.insert(self.start, at, start[order]), np.insert(self.count, at, count[order])
        self.uses, self.ids = np.insert(self.uses, at, 0), np.append(self.ids, ids)

    def _forget_rare(self) -> None:
        """Keep the more used half of the words."""
        keys, ids, start, count = self.known, self.ids, self.start, self.count
        kept = np.argsort(-self.uses, kind="stable")[: REMEMBERED_WORDS // 2]
        self._forget()
        count = count[kept]
        at = np.repeat(start[kept] - np.cumsum(count) + count, count) + np.arange(count.sum())
        self._add(keys[kept], ids[at], count)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row's begin (one more for the end)."""
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens tell case apart, all else does not
            data = ta.LOWER[data]
            raw = data.tobytes()
        starts, ends, _ = ta.tokens(data, at, ~ta.SPACE)
        closed = np.flatnonzero(CLOSING[data[ends - 1]] & (ends - starts > 1) & LETTER[data[ends - 2]])
        marks = ends[closed] - 1
        cut = ends.copy()
        cut[closed] -= 1
        starts, ends = np.sort(np.concatenate([starts, marks])), np.sort(np.concatenate([cut, marks + 1]))
        (hashes,) = ta.span_hashes(data, starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget_rare()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)])
        word = np.searchsorted(self.known, distinct)
        self.uses[word] += 1
        word = word[which]
        count = self.count[word]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.repeat(self.start[word] - total[:-1], count) + np.arange(total[-1])], total[np.searchsorted(starts, at)]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document and ``end_id``, cut into pieces of ``capacity`` where there are more.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). NULL and empty
    texts have the end token alone. The tokenizer, a file of the tokenizers
    library, must ignore case and white space, never join what white space
    separates, and end words with tokens in ``</w>``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast({"description": f.read()})
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps a broadcast value from task to task, and with it the words it has encoded.
        tokenizer = sent.value.setdefault("tokenizer", None) or WordTokenizer(sent.value["description"])
        sent.value["tokenizer"], end = tokenizer, np.array([end_id], "<u4").tobytes()
        for batch in ta.slices(batches, text_col):
            row, piece, start, length, ids = [], [], [], [], []
            tokens, at = tokenizer.encode(*ta.utf8(batch.column(text_col)))
            for i in range(batch.num_rows):
                raw = tokens[at[i] : at[i + 1]].tobytes() + end
                for k, low in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[low : low + 4 * capacity]
                    row.append(i), piece.append(k), start.append(low // 4), length.append(len(part) // 4), ids.append(part)
            columns = [batch.column(id_col).take(pa.array(row, pa.int64())), piece, start, length, ids]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(tokenize, schema)


def reduced(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take dominating sequences out of ``counts`` (pieces by length) and return (lengths, how many).

    For the longest piece left, let p be the longest other piece that fits with
    it. {piece} dominates if nothing fits, {piece, p} if both fill the sequence,
    if no three pieces fit, or if no four fit and no two others fill more than p.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            left = np.flatnonzero(counts[: capacity - length + 1])
            if not len(left):
                fixed.append(((length,), int(counts[length]) + 1))
                counts[length] = 0
                break
            partner, room = int(left[-1]), capacity - length
            smallest = np.repeat(left[:3], np.minimum(counts[left[:3]], 3))[:3]
            dominates = partner == room or len(smallest) < 2 or smallest[:2].sum() > room
            if not dominates and (len(smallest) < 3 or smallest.sum() > room):
                at = np.searchsorted(left, room - left, side="right") - 1
                at = np.where((at >= 0) & (left[at] == left) & (counts[left] < 2), at - 1, at)
                dominates = partner >= np.max(np.where(at >= 0, left + left[at], 0))
            counts[length] += 1
            if not dominates:
                break
            times = int(counts[length]) // 2 if partner == length else int(min(counts[length], counts[partner]))
            fixed.append(((length, partner), times))
            counts[length] -= times
            counts[partner] -= times
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences (lengths, how many) from placing pieces longest first, each where it leaves the least room."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    open_rooms: list[int] = []
    full = []

    def put(lengths: tuple[int, ...], times: int, left: int) -> None:
        if not times:
            return
        if not left:
            full.append((lengths, times))
            return
        if not room.setdefault(left, []):
            insort(open_rooms, left)
        room[left].append((lengths, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            i = bisect_left(open_rooms, length)
            if i < len(open_rooms):
                left = open_rooms[i]
                lengths, times = room[left].pop()
                if not room[left]:
                    open_rooms.pop(i)
            else:
                left, lengths, times = capacity, (), -(-n // (capacity // length))
            each = left // length
            whole = min(times, n // each)
            put(lengths + (length,) * each, whole, left - each * length)
            n, times = n - whole * each, times - whole
            if times and n:
                put(lengths + (length,) * n, 1, left - n * length)
                n, times = 0, times - 1
            if lengths:
                put(lengths, times, left)
    return full + [x for left in open_rooms for x in room[left]]


def packing_plan(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Places as runs: pieces ``first``.. of a length go to sequences ``sequence``.. at ``offset``; sorted by length and first."""
    counts = counts.copy()
    used, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for lengths, times in [*reduced(counts, capacity), *best_fit(counts, capacity)]:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    plan = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), plan.T, strict=True))


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``: where each goes among sequences of ``capacity`` tokens.

    ``pieces`` has a ``length`` of 1 to ``capacity``; all its columns stay, and
    rows repeated exactly are packed each. Sequences have no gaps before their end.
    """
    carried = [f for f in pieces.schema if f.name not in ("sequence_id", "offset")]
    # Written before they are numbered, so the Python workers that make pieces are free again.
    pieces = stored(pieces.select(F.col("length"), F.struct(*(F.col(f"`{f.name}`") for f in carried)).alias("piece")), "unplaced-pieces")
    columns = [T.StructField("length", T.LongType()), pieces.schema["piece"]]
    numbered = T.StructType([*columns, T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType())])
    schema = to_arrow_schema(numbered)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order]) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            yield ta.replaced(batch, {"task": pa.array(np.full(len(length), task, np.int32)), "nth": pa.array(nth)}, schema)

    rows = stored(pieces.select(F.col("length").cast("long"), "piece").mapInArrow(number, numbered), "pieces")
    tasks = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in rows.groupBy("length").count().collect():
        counts[r[0]] = r[1]
    sent = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts, capacity))
    result = T.StructType([*columns, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    out_schema = to_arrow_schema(result)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = sent.value
        runs = (plan["length"] << 48) + plan["first"]
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(runs, (batch.column("length").to_numpy() << 48) + nth, side="right") - 1
            places = {"sequence_id": pa.array(plan["sequence"][at] + nth - plan["first"][at]), "offset": pa.array(plan["offset"][at])}
            yield ta.replaced(batch, places, out_schema)

    joined = rows.join(tasks.drop("n"), ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))
    return joined.select("length", "piece", "nth").mapInArrow(place, result).select("piece.*", "sequence_id", "offset")
