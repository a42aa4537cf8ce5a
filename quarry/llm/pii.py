"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Well-formed data is found by patterns. A linear-chain conditional random field
over word shapes adds what is written less regularly, such as phone numbers
without a country code. It is trained on the driver from a small labelled table
and decoded in batches around the words that hold a digit or an at sign; no
other words can belong to such data.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm import text_arrays as ta

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Whatever an address, card or phone number consists of, from its first character on.
NUMERIC = re.compile(r"[0-9+][0-9+ ().-]*")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CONTEXT = 3
# Words decoded as one sequence at most.
SEQUENCE = 64
FEATURE_BITS = 14
LABELS = ("other", *KINDS)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at sign is looked at once, so long texts take linear time."""
    end = low = 0
    at = text.find("@")
    while at >= 0:
        before = text[max(end, low) : at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        low = at + 1
        at = text.find("@", low)


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind that its pattern finds and its digits confirm."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    found["email"] = list(email_spans(text))
    for run in NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        low, part = run.start(), run[0]
        found["ip"] += [(low + m.start(), low + m.end()) for m in IP.finditer(part) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        found["card"] += [(low + m.start(), low + m.end()) for m in CARD.finditer(part) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found["phone"] += [(low + m.start(), low + m.end()) for m in PHONE.finditer(part) if 8 <= len(_digits(m[0])) <= 15]
    return found


#: Made-up sentences to learn from; a name in braces is filled in and labelled, "number" and "code" are no personal data.
SENTENCES = (
    "call me at {phone} tomorrow", "tel {phone}", "phone: {phone} or write to {email}", "reach us on {phone} before noon", "{phone}",
    "write to {email} for details", "contact {email} or call {phone}", "{email}", "the server at {ip} is down", "host {ip} answered", "{ip}",
    "card number {card} expires soon", "pay with {card} today", "{card}", "see page {number} of volume {number}", "in {number} there were {number} people",
    "order {code} was shipped", "the total is {number} or {number} in all", "version {number} of the text", "token = {code}", "it was {number}",
    "on {date} at noon", "between {date} and {date}", "the {number} and the {number} of them", "key {code} is old", "{number} {number} {number}", "{code}",
)


def labelled_words(copies: int = 12, seed: int = 3) -> list[tuple[list[str], list[int]]]:
    """The small labelled table: words and labels of the sentences, filled in ``copies`` times."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    forms = {
        "phone": lambda: draw.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}", f"+{digits(1)}-{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)}.{digits(3)}.{digits(4)}"]),
        "email": lambda: draw.choice(["ann", "b.lee", "info", "x_y"]) + digits(draw.randint(0, 2)) + "@" + draw.choice(["mail", "example", "post"]) + draw.choice([".org", ".com", ".co.uk"]),
        "ip": lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        "card": lambda: draw.choice([" ", "-", ""]).join(digits(4) for _ in range(4)),
        "number": lambda: draw.choice([digits(1), digits(2), digits(3), digits(4), f"{digits(2)}.{digits(2)}", f"{digits(1)},{digits(3)}", f"{digits(1)}.{digits(1)}.{digits(1)}", digits(6)]),
        "code": lambda: draw.choice(["".join(draw.choice("0123456789abcdef") for _ in range(32)), "AKIA" + digits(4) + "QX" + digits(6), f"A{digits(3)}-{digits(2)}"]),
        "date": lambda: draw.choice([f"{draw.randint(1990, 2030)}-{digits(2)}-{digits(2)}", f"{digits(2)}/{digits(2)}/{digits(4)}", f"{digits(2)}.{digits(2)}.{digits(4)}"]),
    }
    table = []
    for sentence in SENTENCES * copies:
        words, labels = [], []
        for part in re.findall(r"\{\w+\}|[^\s{}]+", sentence):
            name = part.strip("{}") if part[0] == "{" else ""
            for word in (forms[name]() if name else part).split():
                words.append(word + draw.choice(["", "", "", ".", ","]) if name else word)
                labels.append(LABELS.index(name) if name in KINDS else 0)
        table.append((words, labels))
    return table


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features of each word (rows): its shape and its neighbours' shapes."""
    shapes = []
    for w in words:
        shape = re.sub(r"[^\W\d_]+", "a", w.strip(".,;:!?\"'")[:80])
        shapes.append((re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), shape), re.sub(r"[0-9]+", "0", shape), min(len(_digits(w)), 20)))
    edge = ("", "", 0)
    rows = []
    for i, (exact, coarse, n) in enumerate(shapes):
        before, after = shapes[i - 1] if i else edge, shapes[i + 1] if i + 1 < len(shapes) else edge
        rows.append([f"e{exact}", f"c{coarse}", f"n{n}", f"b{before[0]}", f"a{after[0]}", f"be{before[0]}|{exact}", f"ea{exact}|{after[0]}"])
    flat = pa.array([f for row in rows for f in row], pa.string())
    data, at = ta.utf8(flat)
    return (ta.span_hashes(data, at[:-1], at[1:])[0] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64).reshape(len(words), -1)


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all sequences (sequence, place, feature), and which places are filled."""
    width = max(map(len, sequences))
    out, filled = np.zeros((len(sequences), width, sequences[0].shape[1]), np.int64), np.zeros((len(sequences), width), bool)
    for i, s in enumerate(sequences):
        out[i, : len(s)], filled[i, : len(s)] = s, True
    return out, filled


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_field(table: list[tuple[list[str], list[int]]], steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of transitions by maximum likelihood, from forward and backward sums."""
    n = len(LABELS)
    x, filled = _padded([word_features(words) for words, _ in table])
    y = np.zeros(filled.shape, np.int64)
    for i, (_, labels) in enumerate(table):
        y[i, : len(labels)] = labels
    parameters = np.zeros((1 << FEATURE_BITS) * n + n * n)
    m, v = np.zeros_like(parameters), np.zeros_like(parameters)
    both = filled[:, 1:] & filled[:, :-1]
    for t in range(1, steps + 1):
        emit, move = parameters[: -n * n].reshape(-1, n), parameters[-n * n :].reshape(n, n)
        score = emit[x].sum(axis=2)
        width = score.shape[1]
        forward, backward = score.copy(), np.zeros_like(score)
        for k in range(1, width):
            step = _log_sum(forward[:, k - 1, :, None] + move, 1) + score[:, k]
            forward[:, k] = np.where(filled[:, k, None], step, forward[:, k - 1])
        for k in range(width - 2, -1, -1):
            step = _log_sum(move + (score[:, k + 1] + backward[:, k + 1])[:, None, :], 2)
            backward[:, k] = np.where(filled[:, k + 1, None], step, 0)
        total = _log_sum(forward[:, -1], 1)
        labels = np.exp(forward + backward - total[:, None, None]) * filled[:, :, None]
        pairs = np.exp(forward[:, :-1, :, None] + move + (score + backward)[:, 1:, None, :] - total[:, None, None, None]) * both[:, :, None, None]
        labels[np.nonzero(filled) + (y[filled],)] -= 1
        slope = np.zeros_like(parameters)
        np.add.at(slope[: -n * n].reshape(-1, n), x[filled], labels[filled][:, None, :])
        seen = np.zeros((n, n))
        np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
        slope[-n * n :] = (pairs.sum(axis=(0, 1)) - seen).ravel()
        slope = slope / len(table) + 1e-4 * parameters
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        parameters -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return parameters[: -n * n].reshape(-1, n), parameters[-n * n :].reshape(n, n)


def viterbi(sequences: list[np.ndarray], field: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Most likely labels of each sequence of word features, all sequences at once."""
    if not sequences:
        return []
    emit, move = field
    x, filled = _padded(sequences)
    score = emit[x].sum(axis=2)
    best, back = score[:, 0], np.zeros(score.shape, np.int64)
    for k in range(1, score.shape[1]):
        steps = best[:, :, None] + move
        back[:, k] = np.where(filled[:, k, None], steps.argmax(axis=1), np.arange(len(move)))
        best = np.where(filled[:, k, None], steps.max(axis=1) + score[:, k], best)
    labels = np.zeros(filled.shape, np.int64)
    labels[:, -1] = best.argmax(axis=1)
    for k in range(score.shape[1] - 1, 0, -1):
        labels[:, k - 1] = np.take_along_axis(back[:, k], labels[:, k, None], 1)[:, 0]
    return [labels[i, : len(s)] for i, s in enumerate(sequences)]


def field_spans(data: np.ndarray, at: np.ndarray, field: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, str, int, int]]:
    """Row, kind, start and end (bytes from the row's start) of what the field finds plausible."""
    starts, ends, first = ta.tokens(data, at, ~ta.SPACE)
    marked = np.unique(np.searchsorted(starts, np.flatnonzero((data >= 48) & (data <= 57) | (data == 64)), side="right") - 1)
    if not len(marked):
        return
    row = np.searchsorted(first, marked, side="right") - 1
    near = np.zeros(len(starts), bool)
    for step in range(-CONTEXT, CONTEXT + 1):
        near[np.clip(marked + step, first[row], first[row + 1] - 1)] = True
    words = np.flatnonzero(near)
    rows, raw = np.searchsorted(first, words, side="right") - 1, data.tobytes()
    breaks = np.flatnonzero((np.diff(words) > 1) | (np.diff(rows) > 0)) + 1
    parts = [p[i : i + SEQUENCE] for p in np.split(words, breaks) for i in range(0, len(p), SEQUENCE)]
    for low in range(0, len(parts), 2000):
        some = parts[low : low + 2000]
        texts = [[raw[a : min(b, a + 200)].decode(errors="replace") for a, b in zip(starts[p].tolist(), ends[p].tolist(), strict=True)] for p in some]
        features = np.split(word_features([w for t in texts for w in t]), np.cumsum([len(t) for t in texts])[:-1])
        for p, labels in zip(some, viterbi(features, field), strict=True):
            edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if labels[a]:
                    i = int(np.searchsorted(first, p[a], side="right") - 1)
                    text = raw[starts[p[a]] : ends[p[b - 1]]]
                    start = int(starts[p[a]] - at[i]) + len(text) - len(text.lstrip(b".,;:!?\"'"))
                    text = text.strip(b".,;:!?\"'")
                    if _plausible(LABELS[labels[a]], text.decode(errors="replace")):
                        yield i, LABELS[labels[a]], start, start + len(text)


def _plausible(kind: str, text: str) -> bool:
    n = len(_digits(text))
    if kind == "email":
        return "@" in text.strip("@")
    numeric = not text.strip("0123456789+ ().-")
    if kind == "ip":
        return bool(IP.fullmatch(text)) and all(int(p) <= 255 for p in text.split("."))
    return numeric and (7 <= n <= 15 if kind == "phone" else 13 <= n <= 19 and luhn(_digits(text)))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document row its personal data: ``id_col``, ``base`` and ``findings``, lists of (kind, start, end).

    Places are code points, the end is exclusive, and both lists are sorted by
    kind (e-mail, IP, card, phone) and start. ``base`` has what patterns find,
    ``findings`` adds what the random field finds elsewhere. NULL and empty
    texts have none; repeated rows are reported each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_field(labelled_words()))
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("base", span), T.StructField("findings", span)])
    arrow = to_arrow_schema(schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col):
            data, at = ta.utf8(batch.column(text_col))
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            base = [[(k, KINDS[k], a, b) for k, kind in enumerate(KINDS) for a, b in spans[kind]] for spans in map(pattern_spans, texts)]
            more: dict[int, list] = {}
            for i, kind, a, b in field_spans(data, at, sent.value):
                raw = data[at[i] : at[i + 1]]
                a, b = (n - int(((raw[:n] & 0xC0) == 0x80).sum()) for n in (a, b))
                if not any(a < y and x < b for _, _, x, y in base[i]):
                    more.setdefault(i, []).append((KINDS.index(kind), kind, a, b))
            every = [sorted(b + more[i], key=lambda x: (x[0], x[2])) if i in more else b for i, b in enumerate(base)]
            columns = [pa.array([[{"kind": k, "start": a, "end": b} for _, k, a, b in spans] for spans in rows], arrow.field(1).type) for rows in (base, every)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col).cast(arrow.field(0).type), *columns], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(find, schema)
