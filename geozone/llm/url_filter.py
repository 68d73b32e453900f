"""Judge URLs by rules and by a list of bad pages, with exact membership.

The list is stored as a cascade of Bloom filters.  The first filter holds the listed
keys.  The second holds those unlisted keys of the corpus that the first lets pass by
mistake, the third the listed keys that the second lets pass, and so on until no key
errs.  As the corpus's keys are all known, the first filter to turn a key away tells
for certain whether it is listed, and pages are judged without a join.

Everything is DataFrame work.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, settle

#: (verdict, host, path): a rule fits the host and its subdomains where the path begins so.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Largest filter that is handed to every task: 64 MB, enough for about 30 million listed
#: keys.  More keys are dealt to several cascades.
MOST_WORDS = 1 << 23
_UPPER, _LOWER = (bytes(range(ord(a), ord(a) + 26)).decode() for a in "Aa")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part("(?s)^.*?://([^/?#]*)"), _UPPER, _LOWER), part("(?s)^.*?://[^/?#]*([^?#]*)")


def longest_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def filter_size(listed: int, others: int) -> tuple[int, int]:
    """(hashes, words of 64 bits) of a filter that errs on about as many of the other keys
    as are listed, or on one in eight."""
    hashes = max(3, math.ceil(math.log2(max(1, others / listed))))
    return hashes, math.ceil(listed * hashes * 1.4427 / 64)


class Cascade:
    """Exact membership of keys from a known universe."""

    def __init__(self, universe: DataFrame):
        """``universe``: key and listed (boolean), one row a key; a stored table."""
        self.levels: list[tuple[DataFrame, int, int]] = []
        held, others = universe.where("listed").select("key"), universe.where("not listed").select("key")
        size, against = held.count(), others.count()
        while size:
            hashes, words = filter_size(size, 1 if self.levels else against)
            self.levels.append((self._filter(held, len(self.levels), words, hashes), words, hashes))
            wrong = settle(others.where(self._passes(F.col("key"), len(self.levels) - 1)))
            held, others = wrong, held
            size = held.count()

    @staticmethod
    def _places(key: Column, level: int, words: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * words)) for i in range(hashes)]

    def _filter(self, keys: DataFrame, level: int, words: int, hashes: int) -> DataFrame:
        """One row with the filter's bits, as an array of longs."""
        bits = (keys.select(F.explode(F.array(*self._places(F.col("key"), level, words, hashes))).alias("place"))
                .groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")))
        every = keys.sparkSession.range(words).withColumnRenamed("id", "word")
        dense = every.join(bits, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")).alias("entry"))
        return settle(dense.agg(F.array_sort(F.collect_list("entry"))["bits"].alias("bits")))

    def _passes(self, key: Column, level: int) -> Column:
        bits, words, hashes = self.levels[level]
        filled = (F.getbit(F.get(bits.scalar(), F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                  for p in self._places(key, level, words, hashes))
        return reduce(Column.__and__, filled)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._passes(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def junk_marks(html: Column) -> Column:
    """Whether over a tenth of a page's words end in runs of symbols."""
    marks = F.regexp_count(html, F.lit(r"(?:[*$%#]{3}|(?:&amp;){3})\s"))
    return F.coalesce(marks * 10 > F.regexp_count(html, F.lit(r"\s+")), F.lit(False))


def judge_urls(pages: DataFrame, rules: tuple = RULES, listed: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, host, path, rule and verdict.

    The longest rule that fits decides.  Elsewhere an address (host and path) is blocked
    if it is one of ``listed`` (url).  Without that list, the addresses of all pages that
    are junk are the list.  A null URL, or one without ``://``, has an empty address, which
    is never listed.  Repeated rows are judged alike; other columns are not read, nor is
    html where a list is given."""
    host, path = url_parts(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"), *(["html"] if listed is None else []))
    key = F.concat("host", "path")
    if listed is None:
        universe = known.groupBy(key.alias("key")).agg(F.max(junk_marks(F.col("html"))).alias("listed"))
    else:
        bad = listed.select(F.concat(*url_parts(F.col("url"))).alias("key")).distinct().withColumn("bad", F.lit(True))
        universe = known.select(key.alias("key")).distinct().join(bad, "key", "left").select("key", F.coalesce("bad", F.lit(False)).alias("listed"))
    universe = settle(universe.select("key", (F.col("listed") & (F.col("key") != "")).alias("listed")))
    size, total = universe.agg(F.count_if("listed"), F.count("*")).first()
    parts = math.ceil(1.1 * filter_size(size, total - size)[1] / MOST_WORDS) if size else 1
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    known = known.select("page_id", "host", "path", rule.alias("found"))
    judged = []
    for part in range(parts):
        mine = lambda key: F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)) == part
        own, keys = (known, universe) if parts == 1 else (known.where(mine(key)), universe.where(mine(F.col("key"))))
        verdict = F.coalesce("found.verdict", F.when(Cascade(keys).contains(key), "block").otherwise("allow"))
        judged.append(own.select("page_id", "host", "path", "found.rule", verdict.alias("verdict")))
    return reduce(DataFrame.unionAll, judged)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every stored page by its address."""
    return judge_urls(read(spark, folder, "pages"))
