"""Reject texts that repeat themselves.

The words of a text are sorted into a suffix array.  Suffixes that sit next to
each other there share the longest beginnings, so the common prefixes of
neighbours (the LCP intervals) give, for every word, the longest repeat that
begins at it.  Repeats of at least ``min_words`` words are joined into spans; a
text is rejected when the spans cover too much of it or when one repeat is too
long.  Texts are independent, so each task reads its rows once and nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import Text, WordReader, mix, shingles, slices

SYMBOLS = b"[#*$%&|<>]"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "longest_repeat long, n_repeats long")


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence in sorted order, and the length of the prefix that
    each shares with the one before it.

    Prefixes of 1, 2, 4, ... items are ranked in turn until all ranks differ;
    the same ranks then measure the shared prefixes."""
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() + 1 < n:
        step, rank = 1 << (len(ranks) - 1), ranks[-1]
        after = np.zeros(n, dtype=np.int64)
        after[:-step] = rank[step:] + 1
        ranks.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        padded = np.append(ranks[level], -1)
        same = (padded[np.minimum(left, n)] == padded[np.minimum(right, n)]) & (np.maximum(left, right) + (1 << level) <= n)
        for position in (left, right):
            position += same << level
        shared[1:] += same << level
    return order, shared


def repeats(doc: np.ndarray, code: np.ndarray, texts: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words covered by repeats of ``min_words`` words or more, the
    longest repeat, and the number of different maximal repeats' starts."""
    covered, longest, starts = (np.zeros(texts, dtype=np.int64) for _ in range(3))
    if not len(code):
        return covered, longest, starts
    # Equal words of different texts get different codes: no repeat leaves its text.
    order, shared = suffix_array(mix(code ^ mix(doc.astype(np.uint64) + np.uint64(1))))
    length = np.zeros(len(code), dtype=np.int64)
    length[order] = np.maximum(shared, np.append(shared[1:], 0))
    begin = np.flatnonzero(length >= min_words)
    change = np.zeros(len(code) + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + length[begin], -1)
    covered += np.bincount(doc[np.cumsum(change[:-1]) > 0], minlength=texts)
    np.maximum.at(longest, doc[begin], length[begin])
    # A repeat is maximal when the one that begins a word earlier doesn't contain it.
    maximal = begin[(begin == 0) | (length[begin - 1] != length[begin] + 1)]
    starts += np.bincount(doc[maximal], minlength=texts)
    return covered, longest, starts


def _measure(text: Text, reader: WordReader, min_words: int) -> list[np.ndarray]:
    texts = len(text.offsets) - 1
    words = reader(text)
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[text.offsets])
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[np.frombuffer(SYMBOLS[1:-1], dtype=np.uint8)] = True
    in_words = ~reader.is_separator[text.data] & ((text.data & 0xC0) != 0x80)
    repeated_lines = np.zeros(texts, dtype=np.int64)
    for i in range(texts):
        lines = [x for x in text.data[text.offsets[i]:text.offsets[i + 1]].tobytes().split(b"\n") if x.strip()]
        repeated_lines[i] = len(lines) - len(set(lines))
    # Only texts in which some window of min_words words comes back have repeats.
    doc, code = shingles(words, min_words)
    windows = np.sort(code ^ mix(doc.astype(np.uint64)))
    again = np.isin(code ^ mix(doc.astype(np.uint64)), windows[1:][windows[1:] == windows[:-1]])
    suspect = np.zeros(texts, dtype=bool)
    suspect[doc[again]] = True
    chosen = suspect[words.doc]
    return [np.bincount(words.doc, minlength=texts), total(in_words), total(is_symbol[text.data]), repeated_lines,
            *repeats(words.doc[chosen], words.code[chosen], texts, min_words)]


def repetition_profile(docs: DataFrame, min_words: int = 8, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts of words, their characters,
    symbols and repeated lines, the words inside repeats of ``min_words`` or more
    words, the longest repeat and the number of maximal repeats.

    A null text counts as empty, and an empty text has zeros throughout.  A null
    doc_id is kept.  Repeated rows are measured one by one.  The columns in ``carry``
    are passed on; others are not read.  A text is held in one task: about 100 bytes a byte of text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for text in slices(batch.column(1)):
                columns = _measure(text, reader, min_words)
                rows = batch.slice(text.first_row, len(text.offsets) - 1)
                yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c, pa.int64()) for c in columns), *rows.columns[2:]], names=names)

    names = [*(x.split()[0] for x in SCHEMA.split(", ")), *carry]
    taken = docs.select(F.col("doc_id").cast("long"), F.col("text").alias("_text"), *carry)
    schema = ", ".join([SCHEMA, *(f"`{name}` {taken.schema[name].dataType.simpleString()}" for name in carry)])
    return taken.mapInArrow(measure, schema)


def judge_repetition(docs: DataFrame, max_covered: float = 0.3, max_repeat: int = 40, carry: tuple[str, ...] = ()) -> DataFrame:
    """The profile with two verdicts.  ``base_failed``: under 20 words, or over 30 %
    of the words repeat.  ``kept``: not that, at most ``max_covered`` of the words
    lie in repeats, and no repeat is longer than ``max_repeat`` words."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return repetition_profile(docs, carry=carry).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_repeat_words") <= max_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= max_repeat))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every stored document."""
    return judge_repetition(read(spark, folder, "documents"))
