"""Near duplicates, repeated passages and connected components against brute force."""

import random

from starforge.llm.components import components
from starforge.llm.line_dedup import drop_repeated_passages
from starforge.llm.ngram_join import ngram_classes

WORDS = [f"w{k}" for k in range(400)]


def brute_classes(texts, width=5, percent=75):
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        grams = [tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
        sets[key] = set(grams) if words else set()
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_classes_match_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for key in range(160):
        if key % 4 and key > 4:  # edited copies of earlier texts
            words = texts[rng.randrange(key)].split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = [rng.choice(WORDS) for _ in range(rng.choice([3, 9, 60, 120]))]
        texts[key] = " ".join(words)
    texts |= {500: None, 501: "", 502: " \t\n", 503: "One two", 504: "one\ttwo "}
    rows = [(key, text, "x") for key, text in texts.items()]
    rows += rows[:3] + [(None, "no id", "x")]
    got = ngram_classes(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute_classes(texts)


def test_large_family_is_split_into_blocks(spark, monkeypatch):
    from starforge.llm import ngram_join

    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 8)
    rng = random.Random(9)
    base = [rng.choice(WORDS) for _ in range(70)]
    texts = {}
    for key in range(80):
        words = list(base)
        for _ in range(2):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[key] = " ".join(words)
    got = ngram_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute_classes(texts)


def test_very_common_passages_change_no_class(spark, monkeypatch):
    from starforge.llm import ngram_join

    rng = random.Random(4)
    shared = [[rng.choice(WORDS) for _ in range(30)] for _ in range(2)]
    texts = {}
    for key in range(150):
        words = [rng.choice(WORDS) for _ in range(rng.choice([4, 12, 60]))]
        if key % 5 == 4:
            words = texts[key - 1].split()[:-1]
        texts[key] = " ".join(words if key % 5 == 4 else words + shared[key % 2])
    rows = [*texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = brute_classes(texts)
    assert {r[0]: (r[1], r[2]) for r in ngram_classes(docs).collect()} == expected
    monkeypatch.setattr(ngram_join, "COMMON", 20)  # as if these few documents were many
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 4000)
    dealt, held = ngram_join._common, []
    monkeypatch.setattr(ngram_join, "_common", lambda *a: held.append(dealt(*a)) or held[-1])
    assert {r[0]: (r[1], r[2]) for r in ngram_classes(docs).collect()} == expected
    assert len(held[0][0]) >= 50


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_classes(none).count() == 0
    assert drop_repeated_passages(none).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, None)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 130), 100)


def without_repeats(spark, texts, min_words=30):
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r[0]: r[1] for r in drop_repeated_passages(rows, min_words).collect()}


def brute_rest(texts, width):
    seen, rest = set(), {}
    for key, text in sorted(texts.items()):
        words = text.split()
        windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(width)}
        rest[key] = [w for i, w in enumerate(words) if i not in gone]
        seen.update(windows)
    return rest


def test_short_blocks_between_repeated_lines_stay(spark):
    lines = [" ".join(f"{name}{k}" for k in range(5)) + ".\n" for name in "abcdefghi"]
    texts = {1: "".join(lines[k - 1] for k in (1, 2, 3, 4)), 2: "".join(lines[k - 1] for k in (9, 2, 3, 8, 4))}
    assert without_repeats(spark, texts, 10) == {1: texts[1], 2: lines[8] + lines[7] + lines[3]}


def test_passages_cut_inside_sentences_match_brute_force(spark):
    rng = random.Random(8)
    source = [rng.choice(WORDS) + rng.choice(["", "", "", "", "", "", "."]) for _ in range(600)]
    texts = {}
    for key in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            at = rng.randrange(550)
            words += source[at:at + rng.randrange(60)] + [rng.choice(WORDS) for _ in range(rng.randrange(20))]
        texts[key] = " ".join(words)
    got = without_repeats(spark, texts)
    assert {key: text.split() for key, text in got.items()} == brute_rest(texts, 30)


def test_every_occurrence_in_a_later_document_goes(spark):
    passage = [" ".join(f"{name}{k}" for k in range(11)) + ". " for name in "abcde"]
    own = [f"Own sentence number {k}. " for k in range(14)]
    texts = {1: own[0] + "".join(passage), 2: "".join(o + "".join(passage) for o in own[1:13]) + own[13]}
    assert without_repeats(spark, texts) == {1: texts[1], 2: "".join(own[1:])}


def test_sentences_first_held_singly_do_not_hide_a_passage(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(20)) + ". " for name in "abc")
    texts = {1: a + "One.", 2: b + "Two.", 3: c + "Three.", 4: a + b + c + "Four.", 5: a + b + c + "Five."}
    assert without_repeats(spark, texts) == texts | {5: "Five."}


def test_passages_stay_in_their_first_document(spark):
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", "", "."]) for _ in range(n)) + "."

    passage = prose(60)
    own = [prose(50) for _ in range(6)]
    texts = {1: own[0], 2: f"{own[1]}\n{passage}\n{own[2]}", 3: f"{passage} {own[3]}", 4: passage, 5: f"{own[4]}\nShort line.",
             6: f"Short line.\n{own[5]}", 7: None, 8: ""}
    rows = [(key, text, 1) for key, text in texts.items()] + [(4, passage, 1), (None, passage, 1)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, _removed int"), count="gone")
    assert got.columns == ["doc_id", "text", "_removed", "gone"]
    told = [(r[0], r[1]) for r in got.collect()]
    assert sorted(told, key=str) == sorted(
        [(1, texts[1]), (2, texts[2]), (3, own[3]), (4, ""), (4, ""), (5, texts[5]), (6, texts[6]), (7, None), (8, ""), (None, passage)], key=str)
