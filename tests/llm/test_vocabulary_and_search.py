"""Token counts, spelling variants and ranked search against plain versions of their rules."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from geozone.llm import ranked_search, spelling, token_counts

DOCS = "doc_id long, text string, word string, n long, query int, score string"


def documents(spark, texts, first=1):
    """Rows with some columns more, whose names the operators use themselves."""
    return spark.createDataFrame([(i + first, t, "x", 5, None, "y") for i, t in enumerate(texts)], DOCS)


# ---------------------------------------------------------------- tokens

@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def odd_texts():
    rng = random.Random(3)
    parts = [*"  \n\t\r'''strevmldxyab19!_é中 　\U0001F600", "'ll", "'re", " the", "ing", "<|endoftext|>", "<|end"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    return [None, "", " ", "'r", "it's", "a" * 5000, "ab" * 3000, " " * 700 + "x", *mixed]


def test_tokens_equal_the_library(vocabulary, monkeypatch):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = odd_texts()
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counter.count(pa.array(texts)).tolist() == want
    # Small blocks, chunks and memories change nothing.
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 50)
    monkeypatch.setattr(token_counts, "CHUNK", 3)
    monkeypatch.setattr(token_counts, "MOST_KNOWN", 100)
    assert counter.count(pa.array(texts[:1000])).tolist() == want[:1000]
    assert counter.count(pa.array(texts).slice(5, 90)).tolist() == want[5:95]


def test_token_rows(spark, vocabulary):
    got = token_counts.count_tokens(documents(spark, [None, "", "é the", "é the"]), vocabulary, limit=1).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, False), (2, 0, 0, False), (3, 6, 2, True), (4, 6, 2, True)]
    assert token_counts.count_tokens(documents(spark, ["x"]).limit(0), vocabulary).count() == 0


# ---------------------------------------------------------------- spelling

def one_error(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_forms(counts):
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_spelling_forms(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 20)  # many indexes, and split ones
    rng = random.Random(5)
    stems = ["abababab", "aaaaaaa", "straße" * 2, "abcdefgh" * 40, "commonending"]
    words = set(stems)
    for _ in range(600):
        word = rng.choice(sorted(words))
        at = rng.randrange(len(word) + 1)
        words.add(word[:at] + rng.choice(["", *"abcß"]) + word[at + rng.randint(0, 1):])
    counts = {w: rng.choice([2, 3, 20, 200, 200, 2000]) for w in words if len(w) >= 2}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    assert {tuple(r) for r in spelling.spelling_forms(table).collect()} == plain_forms(counts)
    assert spelling.spelling_forms(table.limit(0)).count() == 0


def test_word_counts(spark):
    texts = [None, "", "Überraschung überraschung ÜBERRASCHUNG short, naïvement-naïvement2naïvement " * 3, *["WONDERFUL wonderful"] * 40]
    want = Counter()
    for doc_id, text in enumerate(texts, 1):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            draw = zlib.crc32(f"{doc_id}:{word}".encode())
            if draw % 31 == 0:
                word = word[:draw % len(word)] + word[draw % len(word) + 1:]
            want[word] += len(word) >= 7
    got = spelling.count_words(documents(spark, texts), misspell=True).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if n >= 2}


# ---------------------------------------------------------------- search

def plain_search(docs, items, top):
    terms = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    words = sum(len(t) for _, t in held)
    holding = Counter(w for _, t in held for w in set(t))
    rows = []
    for item, text in items:
        scores = []
        for doc_id, found in held:
            m = 75 + 25 * len(found) * len(held) // words
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * found.count(w) // (1000 * found.count(w) + 12 * m)) for w in terms(text))
            scores += [(-score, doc_id)] if score else []
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=repr)


def test_ranked_search(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Été", "MIXED", "a1"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)] + [(300 + i, "w1 w2 copied w3") for i in range(50)]
    docs += [(900, None), (901, ""), (902, "?!"), (None, "w1 w2"), (903, text(5000)), (5, "w1 w2 repeated id")]
    items = [(1, text(12)), (2, None), (3, ""), (None, "w1 W1 w2"), (4, "nowhere"), (5, "copied w3, copied"), (5, text(40))]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, n string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, query int")
    want = plain_search(docs, items, 7)
    for block, width, characters in ((8192, 256, 10 ** 6), (16, 2, 300)):
        monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
        monkeypatch.setattr(ranked_search, "WIDTH", width)
        monkeypatch.setattr(ranked_search, "PASS_CHARACTERS", characters)
        assert sorted(map(tuple, ranked_search.search_texts(frame, asked, top=7).collect()), key=repr) == want
    assert ranked_search.search_texts(frame.limit(0), asked).count() == 0
    assert ranked_search.search_texts(frame, asked.limit(0)).count() == 0
