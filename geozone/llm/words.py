"""Words and shingles of Arrow text columns, as numpy arrays.

A word is a maximal run of bytes that are not separators.  Each word is given a
64-bit code that depends only on its bytes, so codes agree between tasks.  All
work is on whole byte arrays; texts are taken in slices of bounded size, and
one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION_AND_SPACES = bytes(c for c in range(128) if not chr(c).isalnum())
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Text(NamedTuple):
    """Some texts as one byte array; text ``i`` is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Per word, in order: its text, its byte span within the slice, its code."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Text]:
    """The column's texts (null: empty) in slices of up to ``limit`` bytes, or of
    one longer text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Text(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class WordReader:
    """Finds the words of a slice; ``fold_case`` reads A-Z as a-z."""

    def __init__(self, separators: bytes = SPACES, fold_case: bool = False):
        self.is_separator = np.zeros(256, dtype=bool)
        self.is_separator[np.frombuffer(separators, dtype=np.uint8)] = True
        letters = np.arange(256, dtype=np.uint64)
        if fold_case:
            letters[ord("A"):ord("Z") + 1] += np.uint64(32)
        self.values = mix(letters + np.uint64(1))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, SLICE_BYTES)
            self.powers, self.inverses = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))
                for base in (_BASE, _BASE_INVERSE))

    def sums(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """Running sums s and factors f: (s[end] - s[start]) * f[start] depends only on
        the bytes from start to end."""
        n = len(text.data)
        self._grow(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.values[text.data] * self.powers[:n], out=sums[1:])
        return sums, self.inverses

    def __call__(self, text: Text) -> Words:
        n = len(text.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~self.is_separator[text.data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = text.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        opens[edges] |= inside[edges + 1]
        closes[edges - 1] |= inside[edges]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums, inverses = self.sums(text)
        code = mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))
        doc = np.searchsorted(text.offsets, start, side="right") - 1
        return Words(doc, start, end, code)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of every run of ``size`` words inside one text, in order."""
    n = max(0, len(words.code) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = (total + words.code[i:i + n]) * _BASE
    whole = words.doc[:n] == words.doc[size - 1:size - 1 + n] if n else np.zeros(0, dtype=bool)
    return words.doc[:n][whole], mix(total[whole])


def shingle_sets(words: Words, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of each text's distinct shingles, by text, then code.  The
    whole text is the one shingle of a text with fewer words."""
    doc, code = shingles(words, size)
    counts = np.bincount(words.doc, minlength=texts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(words.doc, short)
        whole = [mix(np.array([hash_all(words.code[a:a + counts[d]])], np.uint64))[0] for d, a in zip(short, first)]
        doc, code = np.concatenate([doc, short]), np.concatenate([code, np.array(whole, np.uint64)])
    order = np.lexsort((code, doc))
    doc, code = doc[order], code[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], code[new]


def hash_all(codes: np.ndarray) -> int:
    """One order-dependent code for a sequence of codes."""
    total = len(codes)
    for c in codes.tolist():
        total = ((total ^ c) * 0x9E3779B97F4A7C15 + 0x7F4A7C15) % (1 << 64)
    return total


def as_long(codes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return codes.view(np.int64)
