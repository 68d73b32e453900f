"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, as a stored table.

    run(spark, folder)       # folder holds documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geozone.llm.decontaminate import benchmark_passages
from geozone.llm.mixture import mix_sources
from geozone.llm.repeated_bytes import remove_repeats
from geozone.llm.repetition import judge_repetition
from geozone.llm.shingle_join import similar_documents
from geozone.llm.tables import read, settle

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return judge_repetition(docs, carry=COLUMNS[1:]).where("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-alike ones: the one with the smallest
    doc_id.  Of rows with one doc_id and one text, one stays."""
    others = settle(similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct())
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("n_chars"))
    return (docs.join(others, "doc_id", "left_anti").select(*COLUMNS).withColumn("copy", copy)
            .where("copy = 1 or doc_id is null").drop("copy"))


def whole_characters(text: Column) -> Column:
    """The text without the pieces of characters that a cut has split.

    Those become U+FFFD first.  The text's own ones are kept apart meanwhile, by writing
    them with U+FDD0, a character that stands for nothing."""
    own = (("\uFDD0", "\uFDD00"), ("\uFFFD", "\uFDD01"))
    for character, written in own:
        text = F.replace(text, F.lit(character), F.lit(written))
    text = F.replace(F.make_valid_utf8(text), F.lit("\uFFFD"), F.lit(""))
    for character, written in reversed(own):
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.
    A character that a cut splits goes too."""
    kept = F.col("kept").cast("string")
    left = remove_repeats(docs, carry=COLUMNS[2:]).withColumn("text", F.when(F.col("n_removed") > 0, whole_characters(kept)).otherwise(kept))
    return left.where("text <> ''").withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = settle(benchmark_passages(docs, read(spark, folder, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each remaining document go into the mix."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the last one's result."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, folder))
    return docs
