"""Find passages of benchmark items in texts.

Windows of a text, each as long as an item, get a SimHash: 64 bits that differ in few
places when the windows' word shingles are alike.  An index over four blocks of the
bits returns every item within RADIUS bits: if two hashes differ in that many bits at
most, then in one block by a quarter of it at most.  The items it returns are compared
exactly, by shingles weighted with their counts.  A text that is shorter than an item
is one window, compared with the sizes that both have.

Only windows that hold a shingle of some item are hashed; for all others that exact
comparison gives 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, settle
from .words import Text, WordReader, shingles, slices

SHINGLE_WORDS = 5
SIMILAR = 0.75
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
#: Items in one index.  It takes about 40 kB an item and goes to every task.
MOST_ITEMS = 5000
SCHEMA = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def simhashes(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of codes[s:s + size] for each start s."""
    votes = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + size] > sums[starts], axis=1).view(np.uint64).ravel()


class Items:
    """Benchmark items with the index of their hashes."""

    def __init__(self, rows: list[tuple[int, str]]):
        reader = WordReader(fold_case=True)
        found = []
        for item_id, text in rows:
            for piece in slices(pa.array([text], pa.string())):
                codes = shingles(reader(piece), SHINGLE_WORDS)[1]
                if len(codes):
                    found.append((item_id, codes))
        self.ids = [item_id for item_id, _ in found]
        self.counts = [Counter(codes.tolist()) for _, codes in found]
        self.sizes = np.array([len(codes) for _, codes in found], dtype=np.int64)
        self.shingles = np.unique(np.concatenate([codes for _, codes in found] or [np.empty(0, np.uint64)]))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.shingles & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.hashes = np.array([simhashes(codes, np.zeros(1, np.int64), len(codes))[0] for _, codes in found], dtype=np.uint64)
        near = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)])
        self.near: list[tuple[np.ndarray, np.ndarray]] = []
        for block in self._blocks(self.hashes):
            values = (block[:, None] ^ near[None, :]).ravel()
            order = np.argsort(values, kind="stable")
            bounds = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1))
            self.near.append((bounds, (order // len(near)).astype(np.int32)))

    @staticmethod
    def _blocks(hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes >> np.uint64(BLOCK_BITS * b)).astype(np.int64) & ((1 << BLOCK_BITS) - 1) for b in range(BLOCKS)]

    def within_radius(self, hashes: np.ndarray, least: int, most: float) -> set[tuple[int, int]]:
        """(position, item) of all hashes and items of ``least`` to ``most`` shingles at most RADIUS bits apart."""
        pairs = set()
        for (bounds, items), block in zip(self.near, self._blocks(hashes)):
            count = bounds[block + 1] - bounds[block]
            position = np.repeat(np.arange(len(hashes)), count)
            item = items[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(bounds[block], count)]
            close = (self.sizes[item] >= least) & (self.sizes[item] <= most) & (np.bitwise_count(hashes[position] ^ self.hashes[item]) <= RADIUS)
            pairs.update(zip(position[close].tolist(), item[close].tolist()))
        return pairs

    def search(self, text: Text, reader: WordReader) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item id, first word, words, similarity) of the best window of each item found."""
        doc, codes = shingles(reader(text), SHINGLE_WORDS)
        hits = np.flatnonzero(self.maybe[(codes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        hits = hits[np.isin(codes[hits], self.shingles)]
        for row in np.unique(doc[hits]):
            low, high = np.searchsorted(doc, [row, row + 1])
            own, inside = codes[low:high], hits[(hits >= low) & (hits < high)] - low
            best: dict[int, tuple[float, int]] = {}
            # Larger items than 1 / SIMILAR times the text can't be similar enough.
            for size in np.unique(np.minimum(self.sizes[self.sizes <= len(own) / SIMILAR], len(own))):
                touched = np.zeros(len(own) + 1, dtype=np.int64)
                np.add.at(touched, np.maximum(inside - size + 1, 0), 1)
                np.add.at(touched, inside + 1, -1)
                starts = np.flatnonzero(np.cumsum(touched)[:len(own) - size + 1])
                if not len(starts):
                    continue
                first = starts[0]
                hashes = simhashes(own[first:starts[-1] + size], starts - first, size)
                for position, item in self.within_radius(hashes, size, size / SIMILAR if size == len(own) else size):
                    start = int(starts[position])
                    window = Counter(own[start:start + size].tolist())
                    both = (window & self.counts[item]).total()
                    similarity = both / (size + int(self.sizes[item]) - both)
                    if similarity >= SIMILAR:
                        best[item] = max(best.get(item, (0.0, 0)), (similarity, -start))
            for item, (similarity, start) in sorted(best.items()):
                yield int(row), self.ids[item], -start, min(int(self.sizes[item]), len(own)) + SHINGLE_WORDS - 1, similarity


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the best match of each item in
    each row of ``docs`` (doc_id, text) that holds it; rows without any are left out.

    ``benchmark`` has item_id and text.  A-Z and a-z are alike.  Items of fewer than
    SHINGLE_WORDS words, null ones included, are not looked for: they would be found
    by chance.  Null and empty texts hold nothing.  Repeated rows and items are
    reported one by one; other columns are not read.

    The texts are searched once for every MOST_ITEMS items, and what is found is stored,
    so that one index at a time is held."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator()
    found = [settle(_passages(docs, Items([tuple(row) for row in part]))) for part in batched(rows, MOST_ITEMS)]
    return reduce(DataFrame.unionByName, found or [docs.sparkSession.createDataFrame([], SCHEMA)])


def _passages(docs: DataFrame, items: Items) -> DataFrame:
    """The best match of each of ``items`` in each row of ``docs``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            ids = batch.column(0)
            found = [(ids[text.first_row + row].as_py(), *rest) for text in slices(batch.column(1)) for row, *rest in items.search(text, reader)]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 4, pa.float64()])],
                                             names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
