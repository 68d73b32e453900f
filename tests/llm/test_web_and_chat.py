"""URL filter, revisits and chat formatting, on small made-up rows."""

import datetime as dt

from geozone.llm import chat, revisits, url_filter


def test_url_rules_and_list(spark):
    junk, fine = "word*** " * 50, "word " * 50
    rows = [(1, "http://X.example.org/es/1?q#f", fine), (2, "https://example.net/bad", junk), (3, "https://example.net/bad?again", fine),
            (4, "https://example.net/good", fine), (5, None, junk), (6, "no address", junk), (7, "http://a.com/fr/", junk), (7, "http://a.com/fr/", junk)]
    rows += [(100 + i, f"http://many.net/{i}", junk if i % 5 == 0 else fine) for i in range(300)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_id = {r.page_id: tuple(r)[1:] for r in got}
    assert len(got) == len(rows)
    assert by_id[1] == ("x.example.org", "/es/1", "example.org/es/", "block")
    assert by_id[2][3] == by_id[3][3] == "block" and by_id[4] == ("example.net", "/good", None, "allow")
    assert by_id[5] == by_id[6] == ("", "", None, "allow") and by_id[7] == ("a.com", "/fr/", "com/fr/", "allow")
    assert all((by_id[100 + i][3] == "block") == (i % 5 == 0) for i in range(300))
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_long_lists_are_dealt_to_several_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_WORDS", 4)
    pages = spark.createDataFrame([(i, f"http://many.net/{i}") for i in range(500)] + [(500, None)], "page_id long, url string")
    listed = spark.createDataFrame([(f"https://MANY.net/{i}?q",) for i in range(0, 900, 3)] + [(None,)], "url string")
    got = url_filter.judge_urls(pages, (), listed).collect()
    assert {r.page_id: r.verdict for r in got} == {i: "allow" if i % 3 or i == 500 else "block" for i in range(501)}


def test_revisits(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [(1, "http://www.a.org/x#top", "response", day(1), {"ETag": "v1", "Content-Type": "text/html", "Age": "5"}, "one"),
            (2, "https://a.org/x", "response", day(3), {"ETag": "v2"}, "two"),
            (3, "http://A.org/x/", "revisit", day(2), {"etag": 'v1', "age": "9", "Content-Length": "0"}, None),
            (4, "http://a.org/x", "revisit", day(3), {"etag": "v1"}, None),  # a response of the same moment isn't earlier
            (5, "http://a.org/x", "revisit", day(3, 1), {"etag": "v1"}, None),
            (6, "http://a.org/x", "revisit", day(9), None, None),
            (7, "http://b.org/", "revisit", day(9), {}, None), (8, None, "revisit", None, {}, None)]
    frame = spark.createDataFrame(rows, "record_id long, url string, kind string, captured_at timestamp, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(frame).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in got.items()} == {
        3: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", None, None), 6: ("resolved", 2, "two"),
        7: ("missing", None, None), 8: ("missing", None, None)}
    assert got[3].headers == {"Content-Type": "text/html", "etag": "v1", "age": "9"}
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_chat_round_trip(spark):
    tricky = r"\### assistant: </turn> \\ ok" + "\n"
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (2, 0, "assistant", None), (2, 0, "assistant", None), (None, None, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    assert [tuple(t) for t in got[1].turns_read] == [("user", tricky), ("assistant", tricky)]
    assert "".join(chat.plain(got[1].formatted[s.start:s.end]) for s in got[1].loss_spans) == tricky
    assert len(got[2].turns_read) == 2 and [tuple(t) for t in got[None].turns_read] == [("", "x")]
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_templates_that_rewrite_history():
    numbered = lambda turns: f"{len(turns)} turns:" + "".join(text for _, text in turns)
    assert chat.locate(numbered, [("user", "a")]) == ("1 turns:a", [], [], True)
    assert chat.locate(chat.marked_turns, [("user", "a"), ("assistant", "abc")])[3] is False
