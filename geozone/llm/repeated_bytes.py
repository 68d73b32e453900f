"""Remove every long byte string that already occurred earlier in the corpus.

Exact for all strings of ``LENGTH`` bytes, without any task seeing the whole
corpus.  Each window of that length is represented by one of its short substrings,
the anchor, chosen by its hash alone; equal windows choose equal anchors.
Consecutive windows with one anchor form a piece of text, and pieces can share a
window only if their anchors are equal.  So the work falls apart by anchor:

1. Anchors that occur once are dropped.
2. A piece that comes back unchanged is a repeat as a whole.
3. Of different pieces around one anchor, earlier ones go into run-length indexes
   (see ``run_index``).  Later ones are streamed through these, and windows that match
   in full length are repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .run_index import END, FREE, RunIndex
from .tables import read, settle
from .words import Text, WordReader, mix, slices

LENGTH = 100
ANCHOR = 24
INDEX_BYTES = 1 << 20
_PLACE_BITS = 31  # no text is longer


def _pieces(text: Text, reader: WordReader) -> tuple[np.ndarray, ...]:
    """(text, start, bytes, anchor, body, at) of each piece: body is a code of its bytes,
    at the anchor's place in it."""
    n = len(text.data)
    if n < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64))
    sums, inverses = reader.sums(text)
    code = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[:n - ANCHOR + 1])
    best = (code & ~np.uint64((1 << _PLACE_BITS) - 1)) | np.arange(len(code), dtype=np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    best = np.minimum(best[:len(best) - (width - span)], best[width - span:])
    doc = np.repeat(np.arange(len(text.offsets) - 1), np.maximum(np.diff(text.offsets) - LENGTH + 1, 0))
    ahead = np.cumsum(np.maximum(np.diff(text.offsets) - LENGTH + 1, 0))
    at = np.arange(len(doc)) - (ahead - np.maximum(np.diff(text.offsets) - LENGTH + 1, 0))[doc] + text.offsets[doc]
    anchor = (best[at] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(doc) else np.empty(0, np.int64)
    start = at[first]
    end = at[np.append(first[1:] - 1, len(at) - 1)] + LENGTH if len(doc) else start
    body = mix((sums[end] - sums[start]) * inverses[start] ^ (end - start).astype(np.uint64))
    return doc[first], start - text.offsets[doc[first]], end - start, code[anchor[first]], body, anchor[first] - start


def _find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader(b"")
    for batch in batches:
        ids = batch.column(0)
        for text in slices(batch.column(1)):
            doc, start, size, anchor, body, at = _pieces(text, reader)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64)), ids.take(pa.array(doc + text.first_row)),
                 pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(at.astype(np.int32))],
                names=["anchor", "body", "doc_id", "start", "size", "at"])


def _related(group: list[tuple]) -> list[tuple]:
    """The pieces around one anchor that can share a window with another.

    A window holds the anchor and, in all, LENGTH - ANCHOR bytes on its two sides, so
    at least half of these on one side.  Pieces alike on neither side are left out."""
    half = (LENGTH - ANCHOR) // 2
    before = [row[3][row[4] - half:row[4]] if row[4] >= half else None for row in group]
    after = [row[3][row[4] + ANCHOR:][:half] for row in group]
    times_before, times_after = Counter(before), Counter(after)
    return [row for row, b, a in zip(group, before, after)
            if b is not None and times_before[b] > 1 or len(a) == half and times_after[a] > 1]


def _seen_before(group: np.ndarray, doc: np.ndarray, start: np.ndarray, at: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(doc, start, end) of spans whose windows lie in an earlier piece of the same group.

    The places of a group's anchors are numbered in order.  Of two numbers, the larger has
    a 1 in the highest binary digit that differs, and the digits above agree.  So for each
    digit, the pieces with a 0 are indexed and those with a 1 streamed through the index.
    Ahead of its anchor, each piece is given two symbols that stand for its group and the
    digits above.  As each window holds the anchor, whole windows match only where
    these agree."""
    order = np.lexsort((start + at, doc, group))
    group, doc, start, at = group[order], doc[order], start[order], at[order]
    new_group = np.append(True, group[1:] != group[:-1])
    new_place = new_group | np.append(True, (doc[1:] != doc[:-1]) | ((start + at)[1:] != (start + at)[:-1]))
    places = np.cumsum(new_place)
    number = places - places[new_group][np.cumsum(new_group) - 1]

    size = np.array([len(texts[i]) for i in order]) + 3  # two marks and the end
    first = np.cumsum(size) - size
    mark = first + at
    symbols = np.full(size.sum(), END, dtype=np.uint16)
    own = np.ones(len(symbols), dtype=bool)
    own[np.concatenate([mark, mark + 1, first + size - 1])] = False
    symbols[own] = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)

    seen, digit = np.zeros(len(symbols), dtype=bool), 1
    while digit <= number.max():
        later = number & digit > 0
        _, family = np.unique(np.stack([np.cumsum(new_group), number // (2 * digit)]), axis=1, return_inverse=True)
        symbols[mark], symbols[mark + 1] = FREE + (family >> 15), FREE + (family & 0x7FFF)
        earlier = ~later & np.isin(family, family[later])
        index = RunIndex(symbols[np.repeat(earlier, size)])
        seen |= index.match_lengths(symbols, first[later], size[later] - 1, LENGTH + 2) == LENGTH + 2
        digit *= 2
    # No window begins near the end of a piece, so that runs of windows stay in one.
    edges = np.flatnonzero(np.diff(seen, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2] - 1
    piece = np.searchsorted(first, begin, side="right") - 1
    return doc[piece], start[piece] + begin - first[piece], start[piece] + end - first[piece] + LENGTH


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of first pieces (anchor, doc_id, start, bytes, at; sorted by anchor) whose
    windows lie in an earlier piece."""
    held, size = [], 0

    def search() -> pa.RecordBatch:
        anchor, doc, start, texts, at = zip(*held)
        spans = _seen_before(*(np.array(c, dtype=np.int64) for c in (anchor, doc, start, at)), texts)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(spans, (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "start", "end"])

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(rows, key=itemgetter(0)):
        group = _related(list(group))
        held += group
        size += sum(len(row[3]) for row in group)
        if size >= INDEX_BYTES:
            yield search()
            held, size = [], 0
    if held:
        yield search()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte spans of ``docs`` (doc_id, text) that strings of
    ``LENGTH`` bytes cover which also start earlier: in a smaller doc_id, or before
    in the same text.  Spans may overlap."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    around = Window.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    pieces = settle(
        docs.mapInArrow(_find_pieces, "anchor long, body long, doc_id long, start int, size int, at int")
        .withColumns({"earliest": F.min(place).over(around), "latest": F.max(place).over(around),
                      "low": F.min("body").over(around), "high": F.max("body").over(around)})
        .where("earliest <> latest")
        .select("anchor", "body", "doc_id", "start", "size", "at", (F.col("low") != F.col("high")).alias("differ")))
    firsts = pieces.groupBy("anchor", "body").agg(F.min(place).alias("first"), F.first("size").alias("size"), F.first("at").alias("at"), F.first("differ").alias("differ"))
    again = (pieces.join(firsts.select("anchor", "body", "first"), ["anchor", "body"]).where(place > F.col("first"))
             .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")))
    wanted = settle(firsts.where("differ").select("anchor", "first.*", "size", "at"))
    # Byte positions: the text is cut as binary.
    texts = (docs.join(wanted, "doc_id").select("anchor", "doc_id", "start", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("bytes"), "at")
             .dropDuplicates(["anchor", "doc_id", "start"]))
    partly = (texts.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_compare, "doc_id long, start int, end int"))
    return again.unionByName(partly)


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) with ``kept`` (the remaining bytes), n_bytes,
    n_removed and n_spans (maximal removed runs).

    A null text counts as empty.  A row without a doc_id keeps all its text and
    makes nobody else lose any.  Rows that repeat a doc_id are taken for one
    document: equal bytes at equal positions are one occurrence.  The columns in
    ``carry`` are passed on; others are not read."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", *carry)
    spans = repeated_spans(docs).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], np.zeros((3, batch.num_rows), dtype=np.int64)
            for row, (text, starts, ends) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:4]))):
                text = np.frombuffer(text or b"", np.uint8)
                change = np.zeros(len(text) + 2, dtype=np.int32)
                np.add.at(change, np.minimum(np.array(starts or [], np.int64), len(text)) + 1, 1)
                np.add.at(change, np.minimum(np.array(ends or [], np.int64), len(text)) + 1, -1)
                gone = np.cumsum(change[:-1]) > 0  # from before the first byte
                kept.append(text[~gone[1:]].tobytes())
                counts[:, row] = len(text), gone.sum(), (gone[1:] & ~gone[:-1]).sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, counts), *batch.columns[4:]], names=names)

    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *carry]
    schema = ", ".join(["doc_id long, kept binary, n_bytes long, n_removed long, n_spans long",
                        *(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in carry)])
    return docs.join(spans, "doc_id", "left").select("doc_id", F.col("text").cast("binary"), "starts", "ends", *carry).mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document, what is left when passages seen earlier are removed."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
