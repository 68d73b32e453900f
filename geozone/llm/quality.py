"""Score texts for quality by learning from preferences.

A Bradley-Terry model: the chance that one text is preferred to another depends on
the difference of their scores.  Every labelled good text is set against labelled bad
ones, and every bad one against good ones.  The score's weights come from the logistic
loss on the differences of their features, which is summed up block by block.  The
quantile of all labelled texts' scores at the share of bad labels then becomes the
threshold.  Features describe the text alone; they are computed once for every
document, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, settle
from .words import Text, WordReader, mix, shingles, slices

THRESHOLD = 0.7
#: Texts of the more frequent label in a block, and the least of the rarer one that each block gets.
BLOCK_ROWS = 16_384
RARER_ROWS = 256
OPPONENTS = 8
#: Kinds of characters whose share in a text is a feature.
KINDS = {"symbols": b"#*$%&<>@^~=+_{}[]\\", "bars": b"|", "shouts": b"!?", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
         "digits": b"0123456789", "stops": b".,;:", "lines": b"\n"}
FEATURES = (*KINDS, "length", "word_length", "variety", "repeats")


def _describe(text: Text, reader: WordReader) -> np.ndarray:
    texts = len(text.offsets) - 1
    words = reader(text)
    n = np.bincount(words.doc, minlength=texts)
    some = np.maximum(n, 1)
    columns = []
    for kind in KINDS.values():
        is_kind = np.zeros(256, dtype=bool)
        is_kind[np.frombuffer(kind, dtype=np.uint8)] = True
        columns.append(np.sqrt(np.diff(np.append(0, np.cumsum(is_kind[text.data]))[text.offsets]) / some))
    own = words.code ^ mix(words.doc.astype(np.uint64))
    different = np.bincount(words.doc[np.unique(own, return_index=True)[1]], minlength=texts)
    doc, code = shingles(words, 4)
    first = np.unique(code ^ mix(doc.astype(np.uint64)), return_index=True)[1]
    again = np.bincount(doc, minlength=texts) - np.bincount(doc[first], minlength=texts)
    length = np.bincount(words.doc, weights=words.end - words.start, minlength=texts)
    columns += [np.log1p(n), length / some, different / np.sqrt(some), np.sqrt(again / some)]
    return np.array(columns)


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, one column per feature) for each row of ``docs`` (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for text in slices(batch.column(1)):
                found = _describe(text, reader)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(text.first_row, found.shape[1]), *map(pa.array, found)],
                                                 names=["doc_id", *FEATURES])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def preference_blocks(labelled: DataFrame, good: int, bad: int) -> DataFrame:
    """Deal labelled texts (deal, quality, features) to blocks: (block, good, bad), the
    last two as bytes of their features.  ``good`` and ``bad`` are the texts' numbers.

    Texts of the rarer label go to as many blocks as it takes to have some in each."""
    blocks = -(-max(good, bad) // BLOCK_ROWS)
    copies = min(blocks, -(-RARER_ROWS * blocks // min(good, bad)))
    last = F.when(F.col("quality") == int(good < bad), copies - 1).otherwise(0)
    dealt = labelled.withColumn("i", F.explode(F.sequence(F.lit(0), last))).withColumn("block", F.pmod(F.col("deal") + F.col("i"), F.lit(blocks)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["deal", *FEATURES])
        kinds = [rows.loc[rows["quality"] == kind, list(FEATURES)].to_numpy(dtype="f8").tobytes() for kind in (1, 0)]
        return pd.DataFrame([(rows["block"].iloc[0], *kinds)], columns=["block", "good", "bad"])

    return dealt.groupBy("block").applyInPandas(pack, "block long, good binary, bad binary")


def fit_preferences(blocks: DataFrame, spread: np.ndarray, steps: int = 30, decay: float = 1e-3) -> np.ndarray:
    """Weights w that make w·good larger than w·bad: Newton steps on the logistic loss
    of the differences, each row against OPPONENTS or more of the other kind in its block."""
    size = len(spread)
    weights = np.zeros(size)

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *kinds in zip(*(column.to_pylist() for column in batch.columns)):
                good, bad = (np.frombuffer(kind).reshape(-1, size) / spread for kind in kinds)
                if len(good) and len(bad):
                    i = np.arange(max(len(good), len(bad)) * OPPONENTS)
                    pairs = good[i // OPPONENTS % len(good)] - bad[i % len(bad)]
                    wrong = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
                    bend = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs
                    sums = np.concatenate([[len(pairs)], pairs.T @ wrong, bend.ravel()])
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sums.tolist()])], names=["block", "sums"])

    for _ in range(steps):
        # added up in one order, so that reruns agree
        sums = np.sum([r.sums for r in sorted(blocks.mapInArrow(losses, "block long, sums array<double>").collect())], axis=0)
        slope = decay * weights - sums[1:size + 1] / sums[0]
        move = np.linalg.solve(sums[size + 1:].reshape(size, size) / sums[0] + decay * np.eye(size), slope)
        weights = weights - move
        if abs(move).max() < 1e-9:
            break
    return weights


def value_at(values: DataFrame, share: float, count: int) -> float:
    """The quantile ``share`` of ``values`` (one column, v; ``count`` rows), exactly; between
    two values it is interpolated.

    A sketch tells two values close around it, and the rows between them settle it."""
    rank, v = share * (count - 1), F.col("v")
    around = [min(max(rank / count + d, 0.0), 1.0) for d in (-3e-4 - 2 / count, 3e-4 + 2 / count)]
    low, high = values.agg(F.percentile_approx(v, around, 10_000)).first()[0]
    near = values.where(v.between(low, high)).groupBy("v").count().orderBy("v").collect()
    ends = values.where(v < low).count() + np.cumsum([r["count"] for r in near])
    below, above = (near[min(int(np.searchsorted(ends, i, side="right")), len(near) - 1)].v for i in (int(rank), int(rank) + 1))
    return below + (rank - int(rank)) * (above - below)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted.

    ``labels`` has doc_id and quality (0 or 1; others are ignored).  score is from 0 to
    1; predicted is 1 from THRESHOLD on.  Null and empty texts have features of 0 and
    are scored like any other; a row without a doc_id counts as not held out.  With no
    labels of one of the two kinds every score is 0.5.  Repeated rows are scored one by
    one; other columns are not read."""
    features = settle(text_features(docs))
    known = labels.select(F.col("doc_id").cast("long"), "quality").where("quality in (0, 1) and doc_id is not null")
    labelled = settle(features.join(known.where(~is_held_out(F.col("doc_id"))), "doc_id")
                      .select(F.xxhash64("doc_id").alias("deal"), F.col("quality").cast("int"), *FEATURES))
    count, good, *spread = labelled.agg(F.count("*"), F.sum("quality"), *(F.stddev_pop(name) for name in FEATURES)).first()
    score = F.lit(0.5)
    if count and 0 < good < count:
        spread = np.round(spread, 9) + 1e-9
        weights = fit_preferences(settle(preference_blocks(labelled, good, count - good)), spread) / spread
        raw = reduce(Column.__add__, (F.col(name) * float(w) for name, w in zip(FEATURES, weights)))
        cut = value_at(labelled.select(raw.alias("v")), 1 - good / count, count) - float(np.log(THRESHOLD / (1 - THRESHOLD)))
        score = 1 / (1 + F.exp(F.lit(cut) - raw))
    return features.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document."""
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
