"""Text operators against plain versions of the same rules, on small made-up texts
that include nulls, empty and long texts, ties and repeated rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from geozone.llm import decontaminate, licenses, mixture, quality, repeated_bytes, repetition, shingle_join

SCHEMA = "doc_id long, text string, source string, kept string"
ODD = [(900, None, None, "x"), (901, "", "a", "x"), (902, " \n\t", "a", "x"), (903, "one", "b", None), (None, "no id at all " * 40, "b", "x")]


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    passage, texts = prose(draw, 60), []
    for i in range(60):
        text = prose(draw, draw.randint(5, 150))
        if i % 4 == 1:  # a near copy of the text before
            words = texts[-1].split(" ")
            words[draw.randrange(len(words))] = "changed"
            text = " ".join(words)
        if i % 7 == 0:
            text += "\n" + passage
        if i % 11 == 0:
            text = (prose(draw, 12) + "\n") * 5
        texts.append(text)
    texts += [texts[3], texts[3].upper(), "é" * 400, "word " * 30_000]
    return [(i, t, "ab"[i % 2], "x") for i, t in enumerate(texts)] + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sets(rows):
    found = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        found[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} - {()}
    return found


def test_repetition(docs, rows, nothing):
    got = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    assert docs.count() == repetition.judge_repetition(docs).count()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = got[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert got[len(rows) - len(ODD) - 1].longest_repeat == 29_999
    assert repetition.judge_repetition(nothing).count() == 0


def test_similar_documents(docs, rows, nothing):
    found = sets(rows)
    parent = {i: i for i in found if i is not None}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in parent:
        for b in parent:
            both = len(found[a] & found[b])
            if a < b and both and 100 * both >= 75 * (len(found[a]) + len(found[b]) - both):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = shingle_join.similar_documents(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(found[r.doc_id]), None if r.doc_id is None else top(r.doc_id))
    assert shingle_join.similar_documents(nothing).count() == 0


def test_links_of_documents_with_one_prefix(spark):
    """Two cuts of one text are each like the whole, but not like each other."""
    draw, texts = random.Random(5), []
    for i in range(0, 240, 3):
        words = prose(draw, 14).split()
        first, last = " ".join(words[:-2]), " ".join(words[2:])
        texts += [(None, first)] * (i % 2) + [(i, first), (i + 1, last), (i + 2, " ".join(words))]
    # Among many other texts, three copies of a shingle don't make it a common one.
    others = spark.range(1000, 41_000).selectExpr("id as doc_id", "concat('other', id) as text")
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).unionByName(others)
    got = shingle_join.similar_documents(docs).where("doc_id < 1000").collect()
    assert len(got) == 240 and [r for r in got if r.component_id != r.doc_id // 3 * 3] == []


def test_remove_repeats(docs, rows, nothing):
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(docs).collect()}
    seen = set()
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99 if i is not None else 0):
            window = data[k:k + 100]
            if window in seen:
                gone[k:k + 100] = b"x" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].kept, got[i].n_removed, got[i].n_spans) == (kept, len(data) - len(kept), len(bytes(gone).replace(b"\0", b" ").split()))
    assert repeated_bytes.remove_repeats(nothing).count() == 0


def test_benchmark_passages(spark, docs, rows, nothing):
    words = rows[0][1].split(), rows[10][1].split()
    items = [(1, " ".join(words[0][:30])), (2, " ".join([*words[1][:12], "other", *words[1][13:40]]).upper()), (3, None), (4, "too short"), (5, "not there at all in any text")]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert {(0, 1), (10, 2)} <= set(got) and {item for _, item in got} == {1, 2}
    assert got[0, 1].similarity == 1 and got[0, 1].first_word == 0 and got[10, 2].similarity < 1
    assert decontaminate.benchmark_passages(nothing, items).count() == decontaminate.benchmark_passages(docs, items.limit(0)).count() == 0


def test_texts_shorter_than_an_item(spark):
    words = prose(random.Random(8), 30).split()
    cuts = [(30 - n, " ".join(words[:n])) for n in (30, 29, 24, 23, 10, 4)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = decontaminate.benchmark_passages(spark.createDataFrame(cuts, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.similarity) for r in got) == [(0, 0, 30, 1), (1, 0, 29, 25 / 26), (6, 0, 24, 20 / 26)]


def test_more_items_than_one_index_holds(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MOST_ITEMS", 2)
    draw = random.Random(9)
    texts = [(i, prose(draw, 20)) for i in range(5)]
    docs, items = (spark.createDataFrame(texts, f"{name} long, text string") for name in ("doc_id", "item_id"))
    got = decontaminate.benchmark_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(5)]


def test_licenses(spark, nothing):
    texts = [(1, "Foo.\nreleased under\nthe MIT license"), (2, "the license of a driver"), (3, None),
             (4, "x " * 500 + "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met")]
    got = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in got] == [(1, "MIT", 1)]
    assert licenses.license_notices(nothing).count() == 0
    assert licenses.values_needed(0.5, 0.999) == 10


def test_mixture(docs, rows, nothing):
    got = mixture.mix_sources(docs)
    assert sorted(map(str, got.collect())) == sorted(map(str, got.collect())) and got.count() == docs.count()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got.collect():
        assert 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 4 * mixture.BLOCK_WORDS for s in target)
    assert mixture.mix_sources(nothing).count() == 0


def test_weights_count_sources_without_words(spark):
    sizes = spark.createDataFrame([("a", 0), ("b", 600), ("c", 600)], "source string, source_size long")
    assert {r.source: r.target for r in mixture.source_targets(sizes).collect()} == {"b": 480, "c": 720}


def test_shards_take_blocks_by_their_quotas(spark):
    draw = random.Random(2)
    docs = spark.createDataFrame([(i, prose(draw, draw.randint(1, 90)), draw.choice("aab")) for i in range(400)], "doc_id long, text string, source string")
    got = mixture.mix_sources(docs, block_words=10, shard_words=3000).collect()
    targets = spark.createDataFrame([(r.source, r.source_size, r.target) for r in {r.source: r for r in got}.values()], "source string, source_size long, target double")
    quota = {(r.source, r.shard): 10 * r.quota for r in mixture.shard_quotas(targets, 10, 3000).collect()}
    words = Counter()
    for r in got:
        assert r.taken == sum(d.words for d in r.draws)
        for d in r.draws:
            words[r.source, d.shard] += d.words
    assert len(quota) > 6 and words.keys() == quota.keys()
    assert all(quota[k] - 30 < words[k] <= quota[k] for k in quota)  # a source's last block may be short


def test_turns_differ_in_very_large_sources(spark):
    row = spark.range(1).selectExpr("5000000000000L begin", "5000000000640L end", "200000000000L blocks", "100000000000L quota", "6.4e12D target", "1000 shards")
    found = row.select(mixture.block_draws(64, 17).alias("draws")).first().draws
    assert 0 < len(found) <= 10 and {d.words for d in found} == {64} and all(1 <= d.shard <= 1000 for d in found)


def test_highest_quotients(spark):
    targets = {"a": 6400.0, "b": 2500.0, "c": 700.0}
    frame = spark.createDataFrame([(s, t, t) for s, t in targets.items()], "source string, source_size double, target double")
    got = Counter()
    for r in mixture.shard_quotas(frame, 100, 2000).collect():
        got[r.source] += r.quota
    seats = Counter()
    for _ in range(got.total()):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert got == seats


def test_quality_on_held_out_texts(spark, nothing):
    draw = random.Random(1)
    texts = [(i, prose(draw, 80) if i % 3 else " ".join(w + "$$$" for w in prose(draw, 60).split())) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    docs = spark.createDataFrame([*texts, (None, None), (1000, "")], "doc_id long, text string")
    got = quality.score_quality(docs, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == 402 and len(held) > 50 and sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert quality.score_quality(nothing, labels).count() == 0


def test_every_labelled_text_has_a_part_in_the_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 50)
    monkeypatch.setattr(quality, "RARER_ROWS", 20)
    rows = [(i * 7919, int(i % 20 > 0), *[float(i)] * len(quality.FEATURES)) for i in range(1000)]
    labelled = spark.createDataFrame(rows, ", ".join(["deal long", "quality int", *(f"{name} double" for name in quality.FEATURES)]))
    blocks = quality.preference_blocks(labelled, 950, 50).collect()
    texts = [[set(np.frombuffer(kind)) for kind in (r.good, r.bad)] for r in blocks]
    assert len(blocks) == 19 and all(good and bad for good, bad in texts)
    assert set.union(*(good | bad for good, bad in texts)) == set(range(1000))
    values = spark.range(1000).selectExpr("cast(id div 2 as double) as v")
    for share in (0.0, 0.3, 0.9995, 1.0):
        assert quality.value_at(values, share, 1000) == pytest.approx(np.quantile(np.arange(1000) // 2, share))
