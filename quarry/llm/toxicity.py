"""Classifier chains for document labels such as quality and toxicity.

Labels are predicted one after the other by linear models. Each model sees
words and word beginnings that are typical of some label, a few measures of
the text's form, and the probabilities of the labels before it. In training
those probabilities come from models that have not seen the document (out of
fold), as they will be in use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta
from quarry.llm.decontamination import WORD
from quarry.llm.storage import stored

# Bytes of the word beginnings used; most inflected forms of a word share one.
BEGINNINGS = (4, 5)
FOLDS = 5
FORM_MEASURES = 6


def _features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and features of all words and word beginnings, and the measures of form of each row."""
    starts, ends, first = ta.tokens(data, at, WORD)
    low, row = ta.LOWER[data], np.repeat(np.arange(len(at) - 1), np.diff(first))
    hashes = ta.span_hashes(low, starts, ends, *(np.minimum(ends, starts + n) for n in BEGINNINGS))
    rows, found = [row], [hashes[0]]
    for n, h in zip(BEGINNINGS, hashes[1:], strict=True):
        longer = ends - starts > n
        rows.append(row[longer])
        found.append(h[longer] ^ np.uint64(n))
    size, words = np.maximum(np.diff(at), 1), np.maximum(np.diff(first), 1)

    def total(flags: np.ndarray, where: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[where])

    repeats = np.append(False, hashes[0][1:] == hashes[0][:-1])[: len(row)]
    form = [np.log(words), size / words / 10, total((data >= 65) & (data <= 90), at) / size, total((data >= 48) & (data <= 57), at) / size, total(~WORD[data] & ~ta.SPACE[data], at) / size, total(repeats, first) / words]
    return np.concatenate(rows), np.concatenate(found), np.stack(form, axis=1)


def _known(rows: np.ndarray, found: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, index in known) pairs."""
    if not len(known):
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    hit = known[at] == found
    pairs = np.unique(rows[hit] * len(known) + at[hit])
    return pairs // len(known), pairs % len(known)


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression by Adam; the last column of x is constant."""
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        g = x.T @ (_probability(x @ w) - y) / max(1, len(y)) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.2 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _evidence(positive: Column, expected: Column, n: Column) -> Column:
    """Log-likelihood ratio of a feature whose ``n`` documents have the label ``positive`` times; sound for rare words too."""

    def part(found: Column, wanted: Column) -> Column:
        return F.when(found > 0, found * F.log(found / wanted)).otherwise(0)

    return 2 * (part(positive, expected) + part(n - positive, n - expected))


def fit_chain(docs: DataFrame, labels: DataFrame, names: Sequence[str], max_labelled: int = 8000, features_each: int = 512, least_evidence: float = 13, id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Train a chain for the 0/1 columns ``names`` of ``labels``, in that order.

    At most about ``max_labelled`` labelled documents, chosen by a hash of the
    id, are used; rows with a NULL label are not. A model sees the
    ``features_each`` words and beginnings with most evidence for or against its
    label, if they have more than ``least_evidence``: chance words would hide the
    telling ones where few documents are labelled. Without any labelled document
    every probability is one half.
    """
    usable = labels.select(id_col, *names).dropna().dropDuplicates([id_col])
    share = min(1.0, max_labelled / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < round(share * 1_000_000))
    renamed = chosen.select(id_col, *(F.col(n).cast("double").alias(f"label_{i}") for i, n in enumerate(names)))
    sample = stored(docs.select(id_col, text_col).join(F.broadcast(renamed), id_col), "labelled")
    wanted = [f"label_{i}" for i in range(len(names))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            rows, found, _ = _features(*ta.utf8(batch.column(text_col)))
            order = np.lexsort((rows, found))
            rows, found = rows[order], found[order]
            new = np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
            keys, at = np.unique(found[new], return_inverse=True)
            sums = [np.bincount(at, batch.column(c).to_numpy()[rows[new]], len(keys)) for c in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(at, minlength=len(keys)).astype(float)), *map(pa.array, sums)], ["feature", "n", *wanted])

    counts = stored(sample.mapInArrow(count, ", ".join(["feature long", "n double", *(f"{c} double" for c in wanted)])).groupBy("feature").agg(*(F.sum(c).alias(c) for c in ["n", *wanted])).where("n >= 3"), "label-features")
    totals = sample.agg(F.count("*"), *(F.sum(c) for c in wanted)).first()
    features: set[int] = set()
    for c, positive in zip(wanted, totals[1:], strict=True):
        expected = F.col("n") * (positive or 0) / max(1, totals[0])
        ranked = counts.select("feature", _evidence(F.col(c), expected, F.col("n")).alias("evidence")).where(F.col("evidence") > least_evidence)
        features |= {r.feature for r in ranked.orderBy(F.desc("evidence"), "feature").limit(features_each).collect()}
    known = np.sort(np.array(list(features), np.int64).view(np.uint64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            rows, found, form = _features(*ta.utf8(batch.column(text_col)))
            row, column = _known(rows, found, known)
            hits = np.split(column, np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.int64())), pa.array(list(form), pa.list_(pa.float64())), *(batch.column(c) for c in wanted)], ["hits", "form", *wanted])

    data = sample.orderBy(F.xxhash64(id_col), id_col).mapInArrow(encode, ", ".join(["hits array<long>", "form array<double>", *(f"{c} double" for c in wanted)])).collect()
    x = np.zeros((len(data), len(known) + FORM_MEASURES + len(names) + 1), np.float32)
    for i, r in enumerate(data):
        x[i, r.hits] = 1
        x[i, len(known) : len(known) + FORM_MEASURES] = r.form
    form = x[:, len(known) : len(known) + FORM_MEASURES]
    mean, scale = (form.mean(axis=0), form.std(axis=0) + 1e-3) if len(data) else (np.zeros(FORM_MEASURES), np.ones(FORM_MEASURES))
    form[:] = (form - mean) / scale
    x[:, -1] = 1
    weights, fold = [], np.arange(len(data)) % FOLDS
    for i in range(len(names)):
        y = np.array([r[f"label_{i}"] for r in data], np.float32)
        weights.append(_fit(x, y))
        if i + 1 < len(names):
            for k in range(FOLDS):
                x[fold == k, len(known) + FORM_MEASURES + i] = _probability(x[fold == k] @ _fit(x[fold != k], y[fold != k]))
    return {"names": list(names), "known": known, "mean": mean, "scale": scale, "weights": np.array(weights)}


def chain_probabilities(model: dict, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of each label (column) for each text (row)."""
    known, weights = model["known"], model["weights"]
    rows, found, form = _features(data, at)
    row, column = _known(rows, found, known)
    form = (form - model["mean"]) / model["scale"]
    out = np.zeros((len(at) - 1, len(weights)))
    for i, w in enumerate(weights):
        z = np.bincount(row, w[column], len(at) - 1) if len(row) else np.zeros(len(at) - 1)
        z = z + form @ w[len(known) : len(known) + FORM_MEASURES] + w[-1]
        out[:, i] = _probability(z + out[:, :i] @ w[len(known) + FORM_MEASURES : len(known) + FORM_MEASURES + i])
    return out


def predicted_labels(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and a column ``p_<label>`` for each label; NULL and empty texts are judged by their form alone."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.select(id_col).schema[0], *(T.StructField(f"p_{n}", T.DoubleType()) for n in model["names"])])
    arrow = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            p = chain_probabilities(sent.value, *ta.utf8(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([batch.column(id_col).cast(arrow.field(0).type), *map(pa.array, p.T.copy())], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(predict, schema)


def without_label(docs: DataFrame, model: dict, name: str, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Documents whose probability of the label is below the threshold, with all their columns."""
    sent, column = docs.sparkSession.sparkContext.broadcast(model), model["names"].index(name)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            yield batch.filter(pa.array(chain_probabilities(sent.value, *ta.utf8(batch.column(text_col)))[:, column] < threshold))

    return docs.mapInArrow(keep, docs.schema)
