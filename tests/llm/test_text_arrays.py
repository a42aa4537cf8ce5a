"""Tokenising and hashing on bytes agree with plain string handling."""

import re

import numpy as np
import pyarrow as pa

from quarry.llm import text_arrays as ta

TEXTS = ["", "one", " Two  words\n", None, "a\tb\x0bc", "é ü", "x" * 50, "\n\n", "tail ", "Mixed CASE words again"]


def test_tokens_and_hashes_follow_the_words():
    data, at = ta.utf8(pa.array(TEXTS))
    starts, ends, first = ta.tokens(data, at, ~ta.SPACE)
    raw = data.tobytes()
    words = [[raw[a:b].decode() for a, b in zip(starts[i:j], ends[i:j])] for i, j in zip(first[:-1], first[1:])]
    assert words == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    (hashes,) = ta.span_hashes(data, starts, ends)
    flat = [w for row in words for w in row]
    assert len(set(hashes.tolist())) == len(set(flat))


def test_hashes_do_not_depend_on_place_or_piece(monkeypatch):
    data = np.frombuffer(b"same other same " * 40, np.uint8)
    starts, ends, _ = ta.tokens(data, np.array([0, len(data)]), ~ta.SPACE)
    (whole,) = ta.span_hashes(data, starts, ends)
    monkeypatch.setattr(ta, "PIECE_BYTES", 7)
    (pieces,) = ta.span_hashes(data, starts, ends)
    assert (whole == pieces).all() and len(set(whole.tolist())) == 2


def test_lines_and_stripping():
    data, at = ta.utf8(pa.array(TEXTS))
    starts, ends, first = ta.lines(data, at)
    raw = data.tobytes()
    s, e = ta.stripped(data, starts, ends)
    for i, text in enumerate(TEXTS):
        expected = (text or "").split("\n")
        assert [raw[a:b].decode() for a, b in zip(starts[first[i] : first[i + 1]], ends[first[i] : first[i + 1]])] == expected
        assert [raw[a:b].decode() for a, b in zip(s[first[i] : first[i + 1]], e[first[i] : first[i + 1]])] == [x.strip(" \t\n\x0b\x0c\r") for x in expected]


def test_windows_stay_within_rows():
    hashes, first = np.arange(1, 8, dtype=np.uint64), np.array([0, 3, 3, 7])
    found, begins = ta.windows(hashes, first, 3)
    assert begins.tolist() == [0, 3, 4] and len(set(found.tolist())) == 3


def test_slices_hold_every_row(monkeypatch):
    monkeypatch.setattr(ta, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": pa.array(TEXTS)})
    assert [t for part in ta.slices([batch], "text") for t in part.column(0).to_pylist()] == TEXTS
