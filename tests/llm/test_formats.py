"""Packing, chat formatting, URL filters and page texts."""

import bisect
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.chat import format_conversations, read_back
from starforge.llm.html import extract_articles, main_text, parse, prune
from starforge.llm.packing import pack_documents, plan, sequences
from starforge.llm.urls import Rule, canonical, judge_urls


def best_fit(lengths, capacity):
    room, used = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, n)
        left = room.pop(at) if at < len(room) else capacity
        used += left == capacity
        if left > n:
            bisect.insort(room, left - n)
    return used


def test_plan_equals_best_fit_decreasing():
    rng = random.Random(4)
    for _ in range(100):
        capacity = rng.choice([8, 50, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(200))]
        runs = plan(Counter(lengths), capacity)
        places = {}
        for length, first, last, sequence, each, offset in runs:
            for k in range(last - first + 1):
                places.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        assert len(places) == best_fit(lengths, capacity)
        assert sum(map(len, places.values())) == len(lengths)
        for parts in places.values():
            ends = 0
            for start, length in sorted(parts):
                assert start == ends
                ends += length
            assert ends <= capacity


def test_packed_ids_read_back(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: "Hello, World! don't", 2: None, 3: "", 4: "naïve  été\n42 " * 30, 5: "x" * 50}
    rows = [*texts.items(), (1, texts[1])]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=64)
    known, ids = Tokenizer.from_file(path), {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed).collect()}
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        part = ids[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        found.setdefault(r["doc_id"], []).extend(part.tolist() if r["length"] < 65 else [])
    expected = {k: known.encode(t or "", add_special_tokens=False).ids + [0] for k, t in texts.items()}
    expected[1] *= 2
    assert found == expected


def test_conversations_read_back(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", "a <|im_end|>\n \\ </s>[INST]"), (1, 1, "user", None), (1, 2, "assistant", "<\\|im_next|>"), (1, 3, "assistant", "\\"),
             (2, None, None, "x"), (2, 1, "assistant", ""), (3, 5, "<|im_sep|>", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = format_conversations(frame).withColumn("turns", read_back(F.col("formatted"))).collect()
    for r in made:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == own
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert sum(s["train"] for s in r["segments"]) == sum(role == "assistant" for role, _ in own)
        assert "</s>" not in r["formatted"] and "[INST]" not in r["formatted"]
    assert format_conversations(frame.limit(0)).count() == 0


def test_urls_by_rule_then_list(spark):
    rules = [Rule("net", "/", "block"), Rule("good.net", "/en/", "allow")]
    urls = ["http://a.Good.net/en/x", "http://good.net/de", "http://good.net", "https://www.shop.com/a/?utm_source=x", "http://shop.com/b", None, "no url",
            "http://notgood.network/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://shop.com/a#top",), (None,), ("http://shop.com/a",)], "url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, listed, rules).collect()}
    assert got == {0: ("good.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "allow"), 3: (None, "block"), 4: (None, "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}
    assert judge_urls(pages, listed.limit(0)).where("verdict = 'block'").count() == 0


@pytest.mark.parametrize("url, expected", [
    ("HTTP://WWW.Example.com:80/a/index.html?b=2&a=1&utm_medium=x#y", "example.com/a?a=1&b=2"), ("https://m.example.com/", "example.com"), ("mailto:x", None)])
def test_canonical_urls(spark, url, expected):
    frame = spark.createDataFrame([(url,)], "url string")
    assert frame.select(canonical(frame["url"])).first()[0] == expected


PAGE = """<html><body><header>Site</header><nav><a href=/>%s</a></nav><div id="cookie-notice">We use cookies</div><div><div><h1>%s</h1>
<div>Written by the staff of this site</div><p>%s &amp; more<br>text<p>Second <b>part</div><div class="sidebar">Popular</div></div>
<div class="comments"><p>A reader's comment</p></div><div>All rights reserved</div></body></html>"""


def test_template_of_the_host_is_left_out(spark):
    other = prune(parse(PAGE % ("News", "Other title", "Something else was said here")))
    assert main_text(PAGE % ("Start", "Title", "What was said"), other) == "Title\n\nWhat was said & more text\n\nSecond part"
    rows = [(1, "http://a.org/1", PAGE % ("a", "b", "c d e")), (2, "http://a.org/2", PAGE % ("a", "x", "y z")), (3, None, None), (4, "http://b.org", ""),
            (5, "http://c.org", "<article><script>if (a<b) '<p>'</script><p>Only &eacute;&nbsp;text</article>")]
    got = {r[0]: r[2] for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "x\n\ny z & more text\n\nSecond part" and got[3] == got[4] == "" and got[5] == "Only é text"


def test_a_notice_inside_the_articles_of_a_host_is_left_out(spark):
    notice = "<div><p>Read <b>all stories</b> with our weekly letter</p></div>"

    def page(*said):
        return "<article>" + "".join(f"<p>{x}</p>" for x in said[:-1]) + notice + f"<p>By <i>{said[-1]}</i></p></article>"

    told = [("One came first", "and stayed", "A"), ("Two followed", "B"), ("Three was late", "as ever", "and left", "C"),
            ("One came first", "and stayed", "for long", "A")]  # the last is a near copy of the first
    rows = [(k, "http://a.org/", page(*said)) for k, said in enumerate(told)]
    got = {r[0]: r[2] for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: "\n\n".join([*said[:-1], f"By {said[-1]}"]) for k, said in enumerate(told)}


def test_short_parts_beside_a_long_text_stay():
    body = "A long text. " * 50
    page = f"<div><h1><a href='/'>Title</a></h1><p>lead</p><div><p>{body}</p></div><section><p>end</p></section></div><div><a href='/'>Next</a></div>"
    assert main_text(page) == f"Title\n\nlead\n\n{body.strip()}\n\nend"


def test_deep_and_broken_pages():
    assert main_text("<div>" * 20000 + "text") == "text"
    assert main_text("<p>a</b></div><!-- open") == "a"
    nest = "<div>" * 300 + "deep" + "</div>" * 300
    assert main_text(f"<div><article><p>before</p>{nest}<p>after</p></article></div><div>around</div>") == "before\n\ndeep\n\nafter"


# Made-up pages, each with one habit of real ones.
@pytest.mark.parametrize("page", [
    '<div class="site-content no-sidebar"><article>%s</article></div>',
    '<article><div class="elementor-element elementor-widget">%s</div></article>',
    '<form action=x><div class="menu">Menu</div><main>%s</main></form>',
    '<div id="page-banner-wrap"><h1></h1><div>%s</div></div>',
    "<article><p title=it's></p>%s<p title=that's></p></article>",
    '<article>%s<p title="open></p></article>',
    "<div>" * 200 + "<nav>Menu <nav>deep</nav> <b>still</b></nav><div class=sidebar>Side</div>%s" + "</div>" * 200,
])
def test_articles_stay_whatever_surrounds_them(page):
    assert main_text(page % "<p>One was said.</p><p>Two was said, at length.</p>") == "One was said.\n\nTwo was said, at length."


def test_comments_longer_than_the_article_go():
    comments = "<article><p>A reader says a lot.</p></article>" * 20
    assert main_text(f"<div><h1>Title</h1><p>Short.</p><section class='comments'>{comments}</section></div>") == "Title\n\nShort."


def test_headings_that_recur_in_articles_stay():
    def page(a, b):
        return (f"<article><h1>{a}</h1><h2>Ingredients</h2><p>{b} eggs</p><h2>Method</h2><div><p>Boil {b} times.</p></div>"
                "<h2>Read on</h2><ul><li><a href=/>More</a></ul></article>")

    others = [prune(parse(page(*x))) for x in (("Soup", "two"), ("Stew", "six"))]
    assert main_text(page("Cake", "nine"), *others) == "Cake\n\nIngredients\n\nnine eggs\n\nMethod\n\nBoil nine times."


@pytest.mark.parametrize("part", ["<a x=' ", '<a "', "<a ", "<a b=c", "<!", "='", "</"])
def test_hostile_pages_take_linear_time(part):
    begun = time.process_time()
    parse(part * 100_000)
    assert time.process_time() - begun < 20
