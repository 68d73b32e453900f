"""Find the best documents for each of many texts, by their shared terms.

Documents are taken in blocks.  A block is a grid of terms by documents, whose values
say how much a term adds to a document's score.  The grid is stored as a K2-treap: a
quadtree without its empty cells, each cell with the greatest value in it.

A text's terms are rows of the grid.  The search follows all of them down at once, over
ranges of documents that halve with each level.  The greatest values of the cells that a
range's rows pass through add up to a bound on its documents' scores.  The ranges with
the greatest bounds are followed first, and those that can't reach the best documents so
far are left.  So the result is exact, though most cells are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, settle
from .words import PUNCTUATION_AND_SPACES, WordReader, slices

TOP = 20
BLOCK_DOCS = 8192
#: Ranges that are followed at once.
WIDTH = 256
#: Characters of the texts that are searched for in one pass over the documents.
PASS_CHARACTERS = 50_000_000

#: Children of a cell are marked by four bits: whether child k is there, and how many are before it.
_HAS = np.array([[mask >> k & 1 for k in range(4)] for mask in range(16)], dtype=bool)
_RANK = np.array([[(mask & (1 << k) - 1).bit_count() for k in range(4)] for mask in range(16)])


class GridTree:
    """K2-treap over (row, column, value > 0) with distinct places."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray):
        self.depth = int(max(row.max(initial=1), column.max(initial=1))).bit_length()
        cell = np.zeros(len(row), dtype=np.int64)
        for bit in range(self.depth):
            cell |= (row >> bit & 1) << 2 * bit + 1 | (column >> bit & 1) << 2 * bit
        order = np.argsort(cell)
        cell, best = cell[order], value[order]
        # Per level: greatest values, marks of children and place of the first child.  The
        # last entry of each is an empty cell, which index -1 reaches.
        self.levels = [(np.append(best, 0), None, None)]
        for _ in range(self.depth):
            parent = cell >> 2
            first = np.flatnonzero(np.diff(parent, prepend=-1))
            marks = np.bitwise_or.reduceat(1 << (cell & 3), first)
            best = np.maximum.reduceat(best, first)
            self.levels.append((np.append(best, 0), np.append(marks, 0), np.append(first, 0)))
            cell = parent[first]
        self.levels.reverse()

    def best(self, rows: np.ndarray, times: np.ndarray, top: "Top", ids: np.ndarray) -> None:
        """Offer ``top`` every column whose values in ``rows``, taken ``times`` each, add
        up to enough."""
        inside = rows < 1 << self.depth
        rows, times = rows[inside], times[inside]
        pending = [(0, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), (self.levels[0][0][0] * times).sum(keepdims=True))]
        while pending:
            level, start, cells, bound = pending.pop()
            keep = bound >= top.least
            if not keep.all():
                start, cells, bound = start[keep], cells[keep], bound[keep]
            if not len(start):
                continue
            if level == self.depth:
                top.offer(bound, ids[start])
                continue
            if len(start) > WIDTH:
                order = np.argsort(-bound)
                rest, order = order[WIDTH:], order[:WIDTH]
                pending.append((level, start[rest], cells[rest], bound[rest]))
                start, cells = start[order], cells[order]
            _, marks, first = self.levels[level]
            marks, first = marks[cells], first[cells]
            down = (rows >> self.depth - level - 1 & 1) * 2
            cells = np.concatenate([np.where(_HAS[marks, down + side], first + _RANK[marks, down + side], -1) for side in (0, 1)])
            pending.append((level + 1, np.concatenate([start * 2, start * 2 + 1]), cells, self.levels[level + 1][0][cells] @ times))


class Top:
    """The best (score, id) so far: greatest scores, of equals the smallest ids."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores = self.ids = np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def _count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, term, tf) per document with terms: their number, and the places in
    ``terms`` (sorted codes) of those it holds, with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(PUNCTUATION_AND_SPACES, fold_case=True)
        for batch in batches:
            for text in slices(batch["text"]):
                rows = len(text.offsets) - 1
                words = reader(text)
                place = np.minimum(np.searchsorted(terms, words.code), len(terms) - 1)
                known = terms[place] == words.code
                pair, times = np.unique(words.doc[known] * len(terms) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pair, np.arange(rows + 1) * len(terms)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(text.first_row, rows), pa.array(np.bincount(words.doc, minlength=rows)),
                     pa.ListArray.from_arrays(offsets, pa.array((pair % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))], ["doc_id", "n", "term", "tf"])

    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>").where("n > 0")


def _search_part(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """(query, doc_id, score): the best documents for each of ``texts``, by its place;
    up to ``top`` from each task."""
    reader = WordReader(PUNCTUATION_AND_SPACES, fold_case=True)
    codes = [np.concatenate([reader(t).code for t in slices(pa.array([text], pa.string()))]) for text in texts]
    terms = np.unique(np.concatenate([*codes, np.zeros(1, np.uint64)]))

    counts = settle(_count_terms(docs, terms))
    total, words = counts.agg(F.count("*"), F.sum("n")).first()
    found = counts.select(F.explode("term").alias("term")).groupBy("term").count().toPandas()
    holding = np.zeros(len(terms), np.int64)
    holding[found["term"]] = found["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    # Rows of like terms are neighbours, so that a cell's greatest value says much about each of them.
    row = np.argsort(np.argsort(-holding, kind="stable"))
    queries = [np.unique(row[np.searchsorted(terms, code)], return_counts=True) for code in codes]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Top(top) for _ in queries]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_DOCS):
                block = batch.slice(at, BLOCK_DOCS)
                ids, n = (block[c].to_numpy() for c in ("doc_id", "n"))
                column = block["term"].value_parent_indices().to_numpy() if len(block["term"].flatten()) else np.empty(0, np.int64)
                term, tf = (block[c].flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
                length = 100 - 25 + 25 * n * total // words
                value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[column]))
                some = value > 0
                if some.any():
                    tree = GridTree(row[term[some]], column[some].astype(np.int64), value[some])
                    for (rows, times), leaders in zip(queries, best):
                        tree.best(rows, times, leaders, ids)
        for i, leaders in enumerate(best):
            if len(leaders.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaders.ids), i, np.int32)), pa.array(leaders.ids), pa.array(leaders.scores)],
                                                 ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query int, doc_id long, score long")


def search_texts(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Per row of ``items`` (item_id, text), its best documents of ``docs`` (doc_id, text):
    item_id, rank (from 1), doc_id and score.

    Terms are runs of letters and digits, A-Z read as a-z; all characters beyond ASCII
    count as letters.  A term adds the more to a score the rarer it is, and the more often
    the document has it for its length, as in BM25; all in whole numbers.  Terms that the
    item repeats count as often.  Documents without a common term have no score and are
    not returned, so there may be fewer than ``top``; none for a null or empty item.  Of
    equal scores the smaller doc_id comes first.  Documents without an id are left out,
    repeated ones rank one by one, and so do repeated items.  Other columns are not read.

    Items are read by the driver in parts of bounded size, each of which takes one pass
    over the documents."""
    items = settle(items.select("item_id", "text"))
    size = F.coalesce(F.char_length("text"), F.lit(0)) + 100
    parts = math.ceil((items.agg(F.sum(size)).first()[0] or 1) / PASS_CHARACTERS)
    rows = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for part in range(parts):
        texts = rows.where(F.col("part") == part).select("item_id", "text").collect()
        if not texts:
            continue
        names = docs.sparkSession.createDataFrame([(i, t.item_id) for i, t in enumerate(texts)],
                                                  f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search_part(docs, [t.text for t in texts], top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ranked = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = found.unionAll(ranked)
    return found


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents that are most like each benchmark item."""
    return search_texts(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
