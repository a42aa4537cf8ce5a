"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. Three letters in a row are bound
into one vector by permuting the letters' vectors by their place and
multiplying them; a text is the sum of its trigrams' vectors, and a language
the sum of its texts. A text has the language whose vector is closest by cosine.

Letters are the UTF-8 bytes of letters in lower case; everything else separates
words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.operators.joins import bounded_broadcast

DIMENSIONS, SEED = 1024, 7
#: 0 for separators, 1 to 26 for ASCII letters, and 27 to 63 shared by the bytes of other characters.
SYMBOL = np.zeros(256, np.int32)
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = 27 + np.arange(128) % 37
SYMBOLS = 64
UNKNOWN = "und"
# Languages whose numbers of documents are sent to all executors; beyond, they are joined with a shuffle.
BROADCAST_LANGUAGES = 10_000
# Rows counted, and trigrams bound into vectors, at a time.
ROWS, TRIGRAMS = 512, 4096


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    a, b, c = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


def _bundled(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sum of the trigrams' vectors, weighted by their counts in each row."""
    total = np.zeros((*counts.shape[:-1], DIMENSIONS), counts.dtype)
    for i in range(0, len(codes), TRIGRAMS):
        total += counts[..., i : i + TRIGRAMS] @ trigram_vectors(codes[i : i + TRIGRAMS])
    return total


def _few_rows(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slices of bounded text and of at most ROWS rows, since counts take memory for each row."""
    for batch in ta.slices(batches, text):
        for i in range(0, batch.num_rows, ROWS):
            yield batch.slice(i, ROWS)


def trigram_counts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes that occur, and how often in each row; trigrams around two separators don't count."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros((len(at) - 1, 0), np.float32)
    symbols = SYMBOL[data]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    use = (row[:-2] == row[2:]) & ((symbols[1:-1] > 0) | ((symbols[:-2] > 0) & (symbols[2:] > 0)))
    codes, row = codes[use], row[:-2][use]
    present = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS**3))
    place = np.zeros(SYMBOLS**3, np.int64)
    place[present] = np.arange(len(present))
    counts = np.bincount(row * len(present) + place[codes], minlength=(len(at) - 1) * len(present))
    return present, counts.reshape(len(at) - 1, len(present)).astype(np.float32)


def fit_profiles(docs: DataFrame, per_language: int = 3000, key_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> dict:
    """Unit vectors of the languages of ``docs``, from about ``per_language`` documents of each, chosen by a hash of the key.

    Every language is learned; rows without one are not used.
    """
    known = docs.where(F.col(lang_col).isNotNull())
    shares = known.groupBy(F.col(lang_col).alias("language")).agg(F.count("*").alias("n"))
    chosen = known.select(F.col(lang_col).alias("language"), F.col(text_col).alias("body"), F.pmod(F.xxhash64(key_col), F.lit(1_000_000)).alias("draw"))
    chosen = chosen.join(bounded_broadcast(shares, BROADCAST_LANGUAGES), "language").where(F.col("draw") * F.col("n") < 1_000_000 * per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches, "body"):
            codes, counts = trigram_counts(*ta.utf8(batch.column("body")))
            names, which = np.unique(np.array(batch.column("language").to_pylist(), object), return_inverse=True)
            for i, name in enumerate(names):
                total = counts[which == i].sum(axis=0, dtype=np.float64)
                has = total > 0
                yield pa.RecordBatch.from_arrays([pa.array([name] * int(has.sum()), pa.string()), pa.array(codes[has]), pa.array(total[has])], ["language", "code", "n"])

    sums = chosen.select("language", "body").mapInArrow(count, "language string, code long, n double").groupBy("language", "code").agg(F.sum("n").alias("n"))
    names, vectors = [], []
    for name, rows in itertools.groupby(sums.orderBy("language", "code").toLocalIterator(), key=lambda r: r.language):
        codes, n = zip(*((r.code, r.n) for r in rows), strict=True)
        names.append(name)
        vectors.append(_bundled(np.array(n), np.array(codes)))
    return {"names": names, "vectors": np.array([v / max(np.linalg.norm(v), 1e-9) for v in vectors], np.float32).reshape(-1, DIMENSIONS)}


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode())


def predicted_languages(docs: DataFrame, profiles: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, the cosine, of every document row.

    NULL and empty texts and texts without a letter are ``und`` with a score of
    0; a text with letters but no trigram has the first language, with 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, prototypes = sent.value["names"], sent.value["vectors"]
        for batch in _few_rows(batches, text_col):
            data, at = ta.utf8(batch.column(text_col))
            codes, counts = trigram_counts(data, at)
            vectors = _bundled(counts, codes)
            cosines = vectors @ prototypes.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            ascii_letters = np.diff(np.concatenate([[0], np.cumsum((SYMBOL[data] > 0) & (data < 128))])[at])
            wordless = [not names or not (n or _has_letter(data[a:b].tobytes())) for n, a, b in zip(ascii_letters, at[:-1], at[1:], strict=True)]
            best = cosines.argmax(axis=1) if names else np.zeros(len(wordless), int)
            score = [0.0 if w else float(np.clip(cosines[i, best[i]], 0, 1)) for i, w in enumerate(wordless)]
            languages = [UNKNOWN if w else names[best[i]] for i, w in enumerate(wordless)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col).cast(arrow.field(0).type), pa.array(languages, pa.string()), pa.array(score, pa.float64())], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(predict, schema)
