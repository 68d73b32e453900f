"""Link documents whose sets of word shingles are alike (Jaccard similarity).

A grouped prefix join.  All shingles are put in one global order, the common
ones last.  Two sets that are similar enough must share a shingle among the
first few of each (the prefix), so only documents that meet there are compared.
Documents with the same prefix and the same number of shingles form one group
and take part in the search as one.

The search never lists all pairs of a crowd.  For each shingle, every group is
first paired with one hub only.  Pairs that pass the exact test are joined into
components; then the pairs that still lie in different components are tested,
so that no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .links import components
from .tables import read, settle
from .words import WordReader, as_long, mix, shingle_sets, slices

#: A shingle is common when about this share of the documents has it.
COMMON = 0.0002
MEMBERS_A_PART = 2000
MARKS = 512


def _sets(batch: pa.RecordBatch, reader: WordReader, size: int, text_column: int = 1):
    """(row, distinct shingle codes) of each text of a batch that has a word."""
    for text in slices(batch.column(text_column)):
        texts = len(text.offsets) - 1
        doc, code = shingle_sets(reader(text), texts, size)
        bounds = np.searchsorted(doc, np.arange(texts + 1))
        for i in np.flatnonzero(np.diff(bounds)):
            yield text.first_row + int(i), code[bounds[i]:bounds[i + 1]]


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Codes of the shingles that many documents have, the commonest last.

    Each task reports the shingles that a share of its own texts has.  A text has
    n shingles, so at most n / COMMON of them can be common: the result's size is
    bounded by the mean length of a text, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            found = [np.concatenate([c for _, c in _sets(batch, reader, size, 0)] or [np.empty(0, np.uint64)])]
            code, times = np.unique(found[0], return_counts=True)
            often = times >= max(2, COMMON * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(code[often])), pa.array(times[often])], names=["code", "times"])

    least = max(2, COMMON / 2 * docs.count())
    found = (docs.select("text").mapInArrow(count, "code long, times long").groupBy("code")
             .agg(F.sum("times").alias("times")).where(F.col("times") >= least).toArrow())
    order = np.lexsort((found["code"].to_numpy(), found["times"].to_numpy()))
    return found["code"].to_numpy()[order].view(np.uint64)


def prefixes(docs: DataFrame, size: int, similar: float, common: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, set_a and set_b (128 bits that name
    the set), group_id (names prefix and size) and the prefix.  Of a batch's rows with
    one group_id only the first that has a doc_id has the prefix.  marks has MARKS bits, each telling
    whether an odd number of shingles falls to it."""
    by_code = np.argsort(common)
    ordered = common[by_code]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            names = np.zeros((3, batch.num_rows), dtype=np.uint64)
            firsts, seen = [None] * batch.num_rows, set()
            marks = np.zeros((batch.num_rows, MARKS), dtype=np.uint8)
            named = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for row, codes in _sets(batch, reader, size):
                n[row] = len(codes)
                names[0, row], names[1, row] = codes.sum(), mix(codes ^ np.uint64(0x5BF03635)).sum()
                marks[row] = np.bincount((codes & np.uint64(MARKS - 1)).astype(np.int64), minlength=MARKS) & 1
                place = np.searchsorted(ordered, codes)
                place[place == len(ordered)] = 0
                rank = np.where(ordered[place] == codes, by_code[place] + 1, 0) if len(ordered) else np.zeros(len(codes), np.int64)
                length = len(codes) - int(np.ceil(similar * len(codes) - 1e-9)) + 1
                first = codes[np.argsort(rank, kind="stable")[:length]]
                names[2, row] = mix(first * np.arange(1, 2 * length, 2, dtype=np.uint64)).sum() + np.uint64(len(codes))
                if named[row] and names[2, row] not in seen:  # one of a group speaks for it
                    firsts[row] = as_long(first)
                    seen.add(names[2, row])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), *(pa.array(as_long(x)) for x in names), pa.array(firsts, pa.list_(pa.int64())),
                 pa.array(list(np.packbits(marks, axis=1).view(np.int64)), pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "group_id", "prefix", "marks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, n_shingles long, set_a long, set_b long, group_id long, prefix array<long>, marks array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: doc_ids) whose shingle sets pass
    100 * intersection >= percent * union.

    Both texts of a pair travel to the pair's first document; there its shingles
    are held while the others pass by.  A crowd around one document is cut into
    parts, each with its own copy of that document."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_A_PART).alias("parts"))
    placed = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    wanted = settle(placed.select(F.col("b").alias("doc_id"), "a", "part", F.lit(1).alias("role")).unionByName(
        placed.select(F.col("a").alias("doc_id"), "a", "part", F.lit(0).alias("role")).distinct()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, held_for = WordReader(fold_case=True), [], None
        for batch in batches:
            hub, part, role, doc = (batch.column(i).to_numpy() for i in range(4))
            passed = np.zeros(batch.num_rows, dtype=bool)
            for row, codes in _sets(batch, reader, size, 4):
                if held_for != (hub[row], part[row]):
                    held, held_for = [], (hub[row], part[row])
                if role[row] == 0:  # more than one where rows share a doc_id
                    held.append(codes)
                    continue
                for other in held:
                    place = np.minimum(np.searchsorted(other, codes), len(other) - 1)
                    both = int((other[place] == codes).sum())
                    passed[row] |= 100 * both >= percent * (len(other) + len(codes) - both)
            yield pa.RecordBatch.from_arrays([pa.array(hub[passed]), pa.array(doc[passed])], names=["a", "b"])

    # The wanted rows grow with the corpus, so they are never broadcast.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id")
    return (texts.select("a", "part", "role", "doc_id", "text")
            .repartition("a", "part").sortWithinPartitions("a", "part", "role")
            .mapInArrow(compare, "a long, b long"))


def may_link(n_a: Column, n_b: Column, met: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough if their prefixes have
    ``met`` shingles in common: beyond the prefixes they share at most the rest of
    one of them."""
    larger = F.greatest(n_a, n_b)
    beyond = F.ceil(larger * percent / 100) - 1
    return (100 * F.least(n_a, n_b) >= percent * larger) & ((100 + percent) * (met + beyond) >= percent * (n_a + n_b))


def can_be_near(marks_a: str, marks_b: str, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether two sets can be similar enough by their marks: each mark in which they
    differ stands for at least one shingle that only one of them has."""
    differ = reduce(Column.__add__, (F.bit_count(F.get(marks_a, F.lit(i)).bitwiseXOR(F.get(marks_b, F.lit(i)))) for i in range(MARKS // 64)))
    return (100 + percent) * differ <= (100 - percent) * (n_a + n_b)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Words are runs without ASCII white space, with A-Z read as a-z.  A document's
    set has its distinct runs of ``size`` words; a shorter text counts as one run.
    component_id is the smallest doc_id that can be reached over links.  Null and
    empty texts have no shingles and no links.  Rows that repeat a doc_id keep one
    row each; if their texts differ, all of them stand for that doc_id.  A row
    without a doc_id links with nothing and has a null component_id.  Other columns
    are not read."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profile = settle(prefixes(docs, size, percent / 100, common_shingles(docs, size)))
    usable = profile.where("doc_id is not null and n_shingles > 0")
    # Documents with one and the same set are linked without a comparison.
    name = ["set_a", "set_b", "n_shingles"]
    sets = usable.groupBy(*name, "group_id").agg(F.min("doc_id").alias("rep"))
    members = settle(usable.select(*name, "doc_id", "marks").join(sets, name).select("doc_id", "rep", "group_id", "n_shingles", "marks"))
    sets = members.where("doc_id = rep").select("rep", "group_id", "n_shingles").distinct()

    # Which groups meet at a prefix shingle: that of a hub, the smallest doc_id, and all others.
    shared = Window.partitionBy("shingle")
    met = settle(usable.select("doc_id", "group_id", F.explode("prefix").alias("shingle"))
                 .withColumns({"hub": F.min("doc_id").over(shared), "low": F.min("group_id").over(shared), "high": F.max("group_id").over(shared)})
                 .where("low <> high").drop("low", "high"))
    group_of = members.select("doc_id", "group_id", "n_shingles")
    rep_of = members.select(F.col("doc_id").alias("hub"), F.col("rep").alias("a"), F.col("n_shingles").alias("n_a"))
    hubs = (met.groupBy("doc_id", "hub").agg(F.count("*").alias("met")).where("doc_id <> hub")
            .join(rep_of, "hub").join(group_of, "doc_id")
            .where(may_link(F.col("n_a"), F.col("n_shingles"), F.col("met"), percent)).select("group_id", "a"))
    leads = sets.groupBy("group_id").agg(F.min("rep").alias("a"))
    first = settle(sets.join(hubs.unionByName(leads).distinct(), "group_id").where("a <> rep")
                   .select(F.least("a", "rep").alias("a"), F.greatest("a", "rep").alias("b")).distinct())
    copies = members.where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    links = settle(copies.unionByName(similar_pairs(first, docs, size, percent)))

    # Then whoever met without being in one component yet, if the sizes allow a link.
    # A group counts with the components of all its sets, not only of those that speak for it.
    found = settle(components(links))
    placed = members.join(found, members.doc_id == found.id, "left").select(
        "doc_id", "rep", "group_id", "n_shingles", "marks", F.coalesce("component", "doc_id").alias("component"))
    spans = placed.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    crowds = met.select("shingle", "group_id").distinct().unionByName(spans.select(F.col("group_id").alias("shingle"), "group_id"))
    mixed = settle(crowds.join(spans, "group_id")
                   .withColumns({"low": F.min("low").over(shared), "high": F.max("high").over(shared)})
                   .where("low <> high").select("shingle", "group_id")
                   .join(placed.where("doc_id = rep").drop("doc_id"), "group_id"))
    left, right = (mixed.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("rep", "group_id", "n_shingles", "marks", "component"))) for side in "ab")
    one_group = F.max(F.col("group_id_a") == F.col("group_id_b"))
    rest = (left.join(right, "shingle").where("component_a <> component_b and rep_a < rep_b")
            .where(F.least("n_shingles_a", "n_shingles_b") * 100 >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
            .where(can_be_near("marks_a", "marks_b", F.col("n_shingles_a"), F.col("n_shingles_b"), percent))
            .groupBy(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"))
            .agg(F.first("n_shingles_a").alias("n_a"), F.first("n_shingles_b").alias("n_b"), F.count("*").alias("met"), one_group.alias("one_group"))
            .where(F.col("one_group") | may_link(F.col("n_a"), F.col("n_b"), F.col("met"), percent)).select("a", "b"))
    rest = settle(rest.join(first, ["a", "b"], "left_anti"))
    found = components(links.unionByName(similar_pairs(rest, docs, size, percent)))
    return (profile.join(found, profile.doc_id == found.id, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-alike documents that each stored document belongs to."""
    return similar_documents(read(spark, folder, "documents"))
