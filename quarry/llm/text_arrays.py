"""Vectorised tokenising and hashing of Arrow text columns.

Texts stay UTF-8 bytes in one buffer. Every byte of a non-ASCII character is
0x80 or above, so a 256-entry table decides exactly which bytes belong to
words. Spans are hashed from prefix sums, so the cost follows the bytes
scanned and not the number of spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
# Spans are hashed as polynomials modulo two primes. Powers of two would not do: some long texts that differ hash alike there.
PRIMES = (2**31 - 1, 2**31 - 19)
# Bytes hashed at a time; a longer span is hashed in one piece.
PIECE_BYTES = 1 << 18
# Text bytes handled at a time within an Arrow batch; a longer text is handled alone.
SLICE_BYTES = 1 << 20

#: ASCII letters in lower case, other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space and the control characters from tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


class Powers:
    """Powers of a hash base and of its inverse modulo a prime; they stay behind when code travels to an executor."""

    def __init__(self, prime: int):
        self.prime = prime
        self.base = self.inverse = np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, (self.prime,)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.base) < n:
            for name, x in (("base", BASE % self.prime), ("inverse", pow(BASE, -1, self.prime))):
                known = getattr(self, name)
                setattr(self, name, np.append(known, known * np.uint64(pow(x, len(known), self.prime)) % np.uint64(self.prime)))
        return self.base, self.inverse


POWERS = [Powers(p) for p in PRIMES]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of ``data[start:end]``, one array for each array of ends; starts ascend, the first ends are the furthest."""
    out = [np.empty(len(starts), np.uint64) for _ in ends]
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends[0], low + PIECE_BYTES, side="right")))
        high = max(low, int(ends[0][j - 1]))
        s, values = starts[i:j] - low, data[low:high].astype(np.uint64) + np.uint64(1)
        for h in out:
            h[i:j] = 0
        for known in POWERS:
            (powers, inverses), prime = known.reach(high - low + 1), np.uint64(known.prime)
            terms = values * powers[: high - low]
            if len(terms) > 1 << 24:  # their sum would not fit
                terms %= prime
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            for h, e in zip(out, ends, strict=True):
                h[i:j] = (h[i:j] << np.uint64(32)) | (sums[e[i:j] - low] - sums[s]) % prime * inverses[s] % prime
        for h in out:
            h[i:j] = mixed(h[i:j])
        i = j
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; NULL counts as empty."""
    column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each come to SLICE_BYTES at most, or are a single longer one."""
    for batch in batches:
        _, at = utf8(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def tokens(data: np.ndarray, at: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and the index of each row's first run (one more for the end)."""
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines of each row, split at line feeds, and the index of each row's first line."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([at[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, at[1:]]))
    return starts, ends, np.concatenate([[0], np.cumsum(np.searchsorted(feeds, at[1:]) - np.searchsorted(feeds, at[:-1]) + 1)])


def stripped(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at either end; nothing but white space gives an empty span at its start."""
    solid = np.flatnonzero(~SPACE[data])
    i, j = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = i < j
    s, e = starts.copy(), starts.copy()
    s[full], e[full] = solid[i[full]], solid[j[full] - 1] + 1
    return s, e


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of one row, and the index of each window's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - n + 1
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    row_end = np.repeat(first[1:], np.diff(first))[:count]
    valid = np.flatnonzero(np.arange(count) + n <= row_end)
    return mixed(total[valid]), valid


def replaced(batch: pa.RecordBatch, columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """The batch in the given schema, with some columns taken from ``columns``."""
    return pa.RecordBatch.from_arrays([(columns[f.name] if f.name in columns else batch.column(f.name)).cast(f.type) for f in schema], schema=schema)


def texts(parts: Sequence[bytes | None]) -> pa.Array:
    return pa.array(parts, pa.binary()).cast(pa.string())
