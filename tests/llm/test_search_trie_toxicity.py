"""Ranked search, the conversation trie and toxic passages against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import search as search_module
from starforge.llm.prefix_trie import conversation_trie, end_digests, trie_report
from starforge.llm.search import search
from starforge.llm.toxicity import best_passage, maximal_passages, score_toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["ab", "Ab", "c-d", "é9", "x", "the", "the", "the", "\x00", "z\n"]


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked_plainly(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held, out = Counter(t for _, c in docs for t in c), []
    for item, text in items:
        found = []
        for i, c in docs:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, q in terms(text).items())
            if score > 0:
                found.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"QUERY_BYTES": 40, "SHARD_ENTRIES": 5}])
def test_search_finds_the_best_documents(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search_module, name, value)
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.choice([1, 3, 3, 40])))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "x " * 50_000), (203, docs[0][1]), (204, docs[0][1])]
    items = [(str(i), " ".join(rng.choices(WORDS, k=i))) for i in range(8)] + [("none", None), ("unseen", "q"), ("é", "é9 X X")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("extra")).repartition(3)
    queries = spark.createDataFrame(items + items[:2], "item_id string, text string").withColumn("score", F.lit(0))
    assert sorted(map(tuple, search(frame, queries, k=4).collect())) == ranked_plainly(docs, items, 4)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert [r["doc_id"] for r in search(docs, items).orderBy("rank").collect()] == [1, None]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def trie_plainly(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append((c, k == len(turns)))
    children = Counter(n[:-1] for n in members if n)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c, last in sorted(held) if last)
        out.append((min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held), children[node],
                    sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_plain_one(spark):
    # Made-up turns; many conversations begin alike or are the same.
    rng = random.Random(5)
    made = {c: [rng.choice([("user", "a"), ("user", "bcd"), ("assistant", "é" * 5)]) for _ in range(rng.randrange(5))] for c in range(3000)}
    rows = [(c, t, *said) for c, turns in made.items() for t, said in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("extra"))
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert sorted(map(tuple, trie_report(turns.repartition(5), ids).collect()), key=str) == trie_plainly(made)


def test_trie_of_odd_turns(spark):
    # Made-up turns: missing places, roles, texts and ids, and a repeated row.
    rows = [(1, None, "user", "x"), (1, 1, None, None), (2, 0, "user", "x"), (2, 1, "", ""), (3, 1, "a", "b"), (3, 1, "a", "b"), (None, 0, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    told = {1: [("user", "x"), ("", "")], 2: [("user", "x"), ("", "")], 3: [("a", "b")] * 2}
    assert sorted(map(tuple, trie_report(turns).collect()), key=str) == trie_plainly(told)
    nodes, ends = conversation_trie(turns.limit(0))
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0


def passages_plainly(values):
    """Maximal runs by their definition: the best run, then those of what is left on both sides."""
    runs = [(sum(values[a:b]), a - b, -a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
    if not runs or max(runs)[0] <= 0:
        return []
    score, _, a, b = max(runs, key=lambda r: (r[0], r[1], r[2]))
    a = -a
    return passages_plainly(values[:a]) + [(a, b, score)] + [(x + b, y + b, s) for x, y, s in passages_plainly(values[b:])]


def test_maximal_passages():
    rng = random.Random(1)
    for _ in range(300):
        # Sums of distinct powers of two never tie.
        n = rng.randrange(12)
        values = [rng.choice([-1, 1]) * 2.0**k for k in rng.sample(range(12), n)]
        found = maximal_passages(np.array(values))
        assert found == passages_plainly(values)
        texts = np.array([0, n // 2, n // 2, n])
        best = [max([0, *(s for _, _, s in passages_plainly(values[a:b]))]) for a, b in zip(texts, texts[1:])]
        assert best_passage(np.array(values), texts).tolist() == best


def test_toxicity_of_unseen_documents(spark):
    # Made-up texts; a made-up insult, in forms that vary, marks toxic ones.
    rng = random.Random(2)
    forms = ["".join(rng.choices("aeioklmnrst", k=3)) for _ in range(60)]
    words = ["".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(2, 7))) for _ in range(400)]

    def text(toxic):
        return " ".join("zwurb" + rng.choice(forms) if toxic and rng.random() < 0.05 else rng.choice(words) for _ in range(rng.randint(80, 300)))

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    frame = spark.createDataFrame(rows + [(None, None, 0), (1500, "", 0), rows[0]], "doc_id long, text string, toxic int")
    told = score_toxicity(frame.withColumn("score", F.lit("extra")), frame.where("doc_id % 3 > 0 OR doc_id IS NULL").withColumn("text", F.lit(1)))
    scores = {r["doc_id"]: r for r in told.collect()}
    assert told.count() == len(rows) + 3
    unseen = [(toxic, scores[i]["score"] >= 0.5) for i, _, toxic in rows if i % 3 == 0]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert scores[None]["score"] < 0.5 and scores[1500]["score"] < 0.5
    assert any(scores[i]["passages"] for i, _, toxic in rows if toxic)
    for none in (frame.limit(0), frame.where("toxic = 0"), frame.where("toxic = 1"), frame.withColumn("toxic", F.lit(None).cast("int"))):
        assert {0 <= r["score"] <= 1 for r in score_toxicity(frame.limit(20), none).collect()} == {True}
    assert score_toxicity(frame.limit(0), frame).count() == 0
