"""Snapshots of conversations collapse to the longest; URL rules and link standing give verdicts. All input is made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from dryspell.llm import chat, urls

TURNS = "conv_id long, turn long, role string, text string"
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def test_only_maximal_conversations_stay(spark):
    a = [("user", "hi"), ("bot", "hello"), ("user", None), ("bot", "")]
    convs = {1: a[:1], 2: a[:2], 3: a, 4: a, 5: [("user", "hi"), ("bot", "other")], 6: [("bot", "hi")], 7: [(None, None)]}
    rows = [(c, t, *turn) for c, turns in convs.items() for t, turn in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:4], TURNS).withColumn("place", F.lit(0))
    got = {r.conv_id: r for r in chat.render_conversations(table).collect()}
    assert set(got) == {3, 5, 6, 7}
    assert got[3].n_copies == 2 and got[3].n_turns == 4
    assert got[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nother<|im_end|>\n"
    assert got[7].text == "<|im_start|>\n<|im_end|>\n"
    assert chat.render_conversations(table.limit(0)).count() == 0


def test_rules_and_addresses(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://b.example.com/de/#a": ("b.example.com", "/de/", "example.com/de/", "block"),
        "http://net#/": ("net", "", None, "allow"),
        "http://ÄB.org/fr/a://c/d": ("Äb.org", "/fr/a://c/d", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="{}">x</a>'.format
    rows = [(1, "http://bad.net/", ""), (2, "http://farm.io/", link("http://bad.net/a") + link("//BAD.net/b")),
            (3, "http://fan.io/", link("https://fine.org/fr/")), (4, "http://fine.org/fr/", link("http://news.io/")),
            (5, "http://news.io/", link("/own")), (6, "http://both.io/", link("http://bad.net") + link("http://fan.io"))]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2}
    assert got[5].trust > 0 and 0 < got[6].distrust < got[2].distrust


def test_every_host_of_a_link_farm_is_blocked(spark):
    rows = [(0, "http://bad.net/", "")] + [(i, f"http://farm{i}.io/", '<a href="http://bad.net/">x</a>') for i in range(1, 30)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert len(got) == 30 and {r.verdict for r in got} == {"block"}
