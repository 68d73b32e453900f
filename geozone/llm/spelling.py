"""Group spelling variants: words that differ by one letter, by their frequency.

The vocabulary is indexed by bit slices: for each pair of position and letter there is a
bitset of the words that have this letter there, one bit a word.  A word is looked up by
going through its letters once.  One bitset tracks the words that agree so far.  Three
more track those with one error so far: a letter replaced, one too many, or one missing,
which shifts the positions that follow.  Each step handles all indexed words at once.

Two words with one error between them agree in the first or in the last half of the
shorter one.  So words are dealt by their halves, and every index stays small.  Halves
that very many words share are split over several indexes, each of which gets all the
lookups.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, settle

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as its variant.
FACTOR = 10
#: Words in one index, about; at most half as many again where one half is very common.
INDEX_WORDS = 2048
#: One in so many distinct words of a document loses a letter, see ``thin_letters``.
MISSPELT = 31


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, A-Z in lower case (null: none)."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([A-Za-zÀ-ÿ]+)"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(runs, lambda run: F.translate(run, upper, upper.lower()))


def thin_letters(doc_id: Column, word: Column) -> Column:
    """The word, less one letter where a checksum of document and word says so.  This
    makes rare misspellings of known origin, by which the grouping can be judged."""
    draw = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    cut = (draw % F.char_length(word)).cast("int")
    return F.when(draw % MISSPELT == 0, F.concat(F.substring(word, F.lit(1), cut), F.substring(word, cut + 2, F.char_length(word)))).otherwise(word)


def count_words(docs: DataFrame, misspell: bool = False) -> DataFrame:
    """(word, n) of every word of LEAST_LETTERS letters and LEAST_COUNT occurrences in
    the texts of ``docs`` (doc_id, text)."""
    words = docs.select("doc_id", F.explode(letter_runs(F.col("text"))).alias("word"))
    if misspell:
        words = words.withColumn("word", thin_letters(F.coalesce("doc_id", F.lit("")), F.col("word")))
    return (words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT).select("word", "n"))


class PositionIndex:
    """Finds the words one error away from a given one."""

    def __init__(self, words: list[str]):
        # Long words come first: what is known of their many positions are then small numbers.
        self.words = sorted(words, key=len, reverse=True)
        self.having: dict[tuple[int, str], int] = defaultdict(int)
        self.sized: dict[int, int] = defaultdict(int)
        for i, word in enumerate(self.words):
            self.sized[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.having[place, letter] |= 1 << i

    def near(self, word: str) -> Iterator[str]:
        having = self.having.get
        size = len(word)
        same = (1 << len(self.words)) - 1
        replaced = longer = shorter = 0
        for place, letter in enumerate(word):
            here = having((place, letter), 0)
            # An indexed word may have one letter more (its next place is meant) or one less.
            longer = (longer | same) & having((place + 1, letter), 0)
            shorter = (shorter & having((place - 1, letter), 0)) | same
            replaced = (replaced & here) | (same & ~here)
            same &= here
        found = (replaced & self.sized.get(size, 0) & ~same | (longer | same) & self.sized.get(size + 1, 0)
                 | shorter & self.sized.get(size - 1, 0))
        while found:
            lowest = found & -found
            yield self.words[lowest.bit_length() - 1]
            found ^= lowest


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near) for every two words of ``vocabulary`` (word, distinct) that differ by
    exactly one inserted, deleted or replaced letter, in both directions.

    A null word is left out.  A word of one letter has no halves, so those are near to
    nothing here."""
    size = F.char_length("word")
    dealt = []
    for least in (size, size - 1):  # letters of the shorter word of a pair
        half = F.floor(least / 2).cast("int")
        dealt += [F.struct(least.alias("least"), F.lit(True).alias("front"), F.substring("word", F.lit(1), half).alias("half")),
                  F.struct(least.alias("least"), F.lit(False).alias("front"), F.substring("word", size - half + 1, half).alias("half"))]
    words = settle(vocabulary.where(size > 1).select("word", F.explode(F.array(*dealt)).alias("key")).where("key.half <> ''")
                   .select("word", F.xxhash64("key").alias("key"), "key.least", "key.front"))
    indexes = max(1, math.ceil(words.count() / INDEX_WORDS))
    words = words.withColumn("index", F.pmod("key", F.lit(indexes)))
    loads = words.groupBy("index").count().select("index", F.ceil(F.col("count") / (1.5 * INDEX_WORDS)).cast("int").alias("parts"))
    words = words.join(F.broadcast(loads) if indexes < 1_000_000 else loads, "index")
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    words = words.select("index", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), own.alias("own"), "word", "key", "least", "front")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        keys = defaultdict(set)
        for word, key, least, front in zip(group.word, group.key, group.least, group.front):
            keys[word].add((key, least, front))
        index = PositionIndex(group.word[group.own == group.part].unique().tolist())
        pairs = []
        for word, own_keys in keys.items():
            for near in index.near(word):
                least = min(len(word), len(near))
                shared = [k for k in own_keys & keys[near] if k[1] == least]
                # Pairs that agree in both halves meet twice, and count where the first half leads them.
                half = least // 2
                if any(front or word[:half] != near[:half] for _, _, front in shared):
                    pairs.append((word, near))
        return pd.DataFrame(pairs, columns=["word", "near"])

    return words.groupBy("index", "part").applyInPandas(search, "word string, near string")


def spelling_forms(vocabulary: DataFrame) -> DataFrame:
    """Per row of ``vocabulary`` (word, n; words distinct): word, form, root, n, n_near and form_n.

    n_near counts the words one error away.  The most frequent of them (of equals, the
    first in code-point order) is the word's form, if it is FACTOR times as frequent;
    else form and form_n are null.  root is where the chain of forms ends, the word
    itself if it has none.  An empty vocabulary gives no rows."""
    vocabulary = settle(vocabulary.select("word", "n"))
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(vocabulary).join(known, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    near_n = -F.col("best.order")
    is_form = near_n >= FACTOR * F.col("n")
    forms = settle(vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, near_n).alias("form_n")))

    # Counts grow by FACTOR along a chain, which bounds its length; each round doubles the step.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, FACTOR)) + 1
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        links = settle(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (forms.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all stored documents, a few of them
    misspelt on purpose."""
    return spelling_forms(count_words(read(spark, folder, "documents"), misspell=True))
