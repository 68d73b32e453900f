"""Find license notices in texts.

Texts are cut into overlapping windows, in sizes that fit the notices, and a window's
MinHash values are compared with those of each notice.  One equal value makes a
candidate.  A notice that is three quarters there has a known least similarity to the
window around it, and as many values are taken as find it with probability FOUND.
Candidates are then settled exactly, by the share of the notice's word shingles in
the window.  Only windows that hold some shingle of a notice are looked at; no other
could pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import PUNCTUATION_AND_SPACES, Text, WordReader, mix, shingles, slices

SHINGLE_WORDS = 5
CONTAINED = 0.75
FOUND = 0.9999
SCHEMA = "doc_id long, license string, first_word long, n_words long, contained double"

#: Notices by the license that they name.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
            "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)


def values_needed(similarity: float, found: float = FOUND) -> int:
    """How many MinHash values make sure, with probability ``found``, that one is equal
    for sets of this Jaccard similarity."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - found) / math.log(1 - similarity))


class Notices:
    """Notices by window size, with their MinHash values."""

    def __init__(self, notices: tuple = NOTICES):
        reader = WordReader(PUNCTUATION_AND_SPACES, fold_case=True)
        self.names, self.sets, steps = [], [], []
        for name, text in notices:
            for piece in slices(pa.array([text])):
                codes = np.unique(shingles(reader(piece), SHINGLE_WORDS)[1])
                if len(codes):
                    self.names.append(name)
                    self.sets.append(codes)
                    steps.append(1 << (len(codes) - 1).bit_length())
        self.shingles = np.unique(np.concatenate(self.sets))
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.shingles & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        # Windows of two steps, one step apart, hold any notice of up to one step.
        self.by_step = {}
        for step in sorted(set(steps)):
            members = [i for i, s in enumerate(steps) if s == step]
            least = min(CONTAINED * len(self.sets[i]) / (2 * step + (1 - CONTAINED) * len(self.sets[i])) for i in members)
            salts = mix(np.arange(1, values_needed(least) + 1, dtype=np.uint64))
            self.by_step[step] = salts, [(i, self._values(self.sets[i], salts)) for i in members]

    @staticmethod
    def _values(codes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return mix(codes[None, :] ^ salts[:, None]).min(axis=1)

    def search(self, text: Text, reader: WordReader) -> Iterator[tuple[int, str, int, int, float]]:
        """(text, license, first word, words, share) of the fullest window of each license found."""
        doc, codes = shingles(reader(text), SHINGLE_WORDS)
        hits = np.flatnonzero(self.maybe[(codes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        hits = hits[np.isin(codes[hits], self.shingles)]
        for row in np.unique(doc[hits]):
            low, high = np.searchsorted(doc, [row, row + 1])
            own, inside = codes[low:high], hits[(hits >= low) & (hits < high)] - low
            best: dict[str, tuple[float, int, int]] = {}
            for step, (salts, notices) in self.by_step.items():
                for block in np.unique(np.concatenate([inside // step, np.maximum(inside // step - 1, 0)])).tolist():
                    window = own[block * step:(block + 2) * step]
                    values = self._values(window, salts)
                    for i, expected in notices:
                        if (values == expected).any():
                            there = np.flatnonzero(np.isin(window, self.sets[i]))
                            share = len(np.unique(window[there])) / len(self.sets[i])
                            if share >= CONTAINED:
                                span = int(there[-1] - there[0]) + SHINGLE_WORDS
                                best[self.names[i]] = max(best.get(self.names[i], (0.0, 0, 0)), (share, -(block * step + int(there[0])), span))
            for name, (share, first, size) in sorted(best.items()):
                yield int(row), name, -first, size, share


def license_notices(docs: DataFrame, notices: tuple = NOTICES) -> DataFrame:
    """(doc_id, license, first_word, n_words, contained): the licenses that each row of
    ``docs`` (doc_id, text) names, with the place and fullness of the best notice; rows
    without any are left out.

    Case, punctuation and line breaks don't matter.  Notices of fewer than
    SHINGLE_WORDS words are not looked for.  Null and empty texts name none.  Repeated
    rows are reported one by one; other columns are not read."""
    known = Notices(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(PUNCTUATION_AND_SPACES, fold_case=True)
        for batch in batches:
            ids = batch.column(0)
            found = [(ids[text.first_row + row].as_py(), *rest) for text in slices(batch.column(1)) for row, *rest in known.search(text, reader)]
            columns = zip(*found) if found else [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["doc_id", "license", "first_word", "n_words", "contained"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the stored documents."""
    return license_notices(read(spark, folder, "documents"))
