"""The chained stages, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_cuts_keep_whole_characters(spark):
    cut = "é".encode()[:1] + "a\ufffdb\ufdd0".encode() + "é".encode()[1:]
    text = spark.createDataFrame([(cut,)], "b binary").select(corpus_pipeline.whole_characters(F.col("b").cast("string"))).first()[0]
    assert text == "a\ufffdb\ufdd0"


def test_stages(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    item, passage = prose(40), prose(60)
    texts = {1: prose(120), 2: prose(120), 3: "too short", 4: "again and again " * 60, 5: f"{prose(100)} {passage} {prose(40)}",
             6: f"{prose(100)} {passage} {prose(40)}", 7: f"{prose(30)} {item} {prose(30)}", 8: None, 9: ""}
    texts[10] = texts[1] + " and a little more"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.settle(stage(spark, docs, str(tmp_path)))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "repeated passages":
            cut = {r.doc_id: r.text for r in docs.collect()}
    assert kept["quality rules"] == {1, 2, 5, 6, 7, 10}
    assert kept["near duplicates"] == {1, 2, 5, 6, 7} == kept["repeated passages"]
    assert cut[5] == texts[5] and passage[5:-5] not in cut[6] and len(cut[6]) > 400
    assert kept["benchmark leaks"] == {1, 2, 5, 6} == kept["mixture"]
