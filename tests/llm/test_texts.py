"""Quality rules, decontamination, secrets and surrogates on small made-up rows."""

import random
import re

import numpy as np

from pyspark.sql import functions as F

from starforge.llm import quality
from starforge.llm.decontaminate import find_contamination, judged, remove_contaminated
from starforge.llm.secrets import find_secrets
from starforge.llm.surrogates import GIVEN_WORDS, Surrogates, replace_entities, with_surrogates

WORDS = [f"w{k}" for k in range(300)]


def test_statistics_count_whole_texts(spark):
    loop = " ".join(["a b c d e f g h"] * 3)
    rows = [(1, "One  two\n\n\nOne\tx|é #\nOne  two", 0), (2, loop, 0), (3, None, 0), (4, " \n ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = {r["doc_id"]: tuple(r["s"][c] for c in quality.COUNTS) for r in quality.with_statistics(docs, "s").collect()}
    assert got == {1: (7, 19, 2, 1, 0), 2: (24, 24, 0, 0, 24), 3: (0,) * 5, 4: (0,) * 5}


def test_rules_hold_on_documents_they_have_not_seen(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for key in range(900):
        words, bad, toxic = [rng.choice(WORDS) for _ in range(60)], key % 5 == 0, key % 7 == 0
        if bad:  # made-up junk: symbols behind every word
            words = [w + "###" for w in words]
        if toxic:  # made-up insult
            words[rng.randrange(60)] = "dunderhead"
        docs.append((key, " ".join(words)))
        if key < 600:
            labels.append((key, 0 if bad else 1, 1 if toxic else None))
    told = quality.judged_quality(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "s")
    right = [r["s"]["kept"] == bool(r["doc_id"] % 5 and r["doc_id"] % 7) for r in told.where("doc_id >= 600").collect()]
    assert np.mean(right) > 0.97


def test_no_labels_no_rules(spark):
    docs = spark.createDataFrame([(1, " ".join(WORDS)), (2, "short"), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r[0] for r in quality.drop_poor_documents(docs, none).collect()] == [1]


def brute_hits(text, items, width=13):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    hit, found = set(), set()
    for key, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").lower())
        n = min(width, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == own[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(key))
    return sorted(hit) or None, sorted(found) or None


def test_benchmark_windows_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    items = [(k, " ".join(rng.choice(WORDS) for _ in range(n))) for k, n in enumerate([30, 15, 13, 4, 1])] + [(9, None), (10, "...")]
    docs = []
    for key in range(40):
        words = [rng.choice(WORDS) for _ in range(80)]
        at, (_, item) = rng.randrange(80), items[key % 4]
        words[at:at] = item.upper().split()[:rng.choice([8, 14, 40])]
        docs.append((key, ", ".join(words)))
    frame = spark.createDataFrame([*docs, (99, None)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {key: brute_hits(text, items) for key, text in docs} | {99: (None, None)}
    assert {r["doc_id"]: (r["hits"], r["items"]) for r in find_contamination(frame, bench).collect()} == expected


def test_a_benchmark_in_many_parts_gives_the_same_rows(spark, monkeypatch):
    from starforge.llm import decontaminate

    rng = random.Random(6)
    items = [(k, " ".join(rng.choice(WORDS) for _ in range(20))) for k in range(12)]
    texts = [f"Before {items[k % 12][1]} and {items[(5 * k + 1) % 12][1]} after" for k in range(20)]
    rows = [*enumerate(texts), (3, "clean"), (3, texts[3]), (None, texts[0]), (None, "clean"), (50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (None, items[0][1]), (90, None)], "item_id long, text string")
    whole = sorted(find_contamination(docs, bench, with_rest=True).collect(), key=str)
    assert len(whole) == len(rows)
    assert {r["rest"] for r in whole if r["hits"]} == {"Before  and  after"}
    monkeypatch.setattr(decontaminate, "PART_BYTES", 200)  # as if the benchmark were too large to send
    monkeypatch.setattr(decontaminate, "CHAINED", 2)
    assert sorted(find_contamination(docs, bench, with_rest=True).collect(), key=str) == whole


def test_contaminated_documents_go_and_spans_can_be_cut(spark):
    item = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(1, f"Before: {item}! After"), (2, "clean text"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r[0] for r in remove_contaminated(docs, bench).collect()) == [2, 3]
    found = judged(find_contamination(docs, bench, with_rest=True)).where("contaminated").first()
    assert (found["n_hit"], found["items"], found["rest"]) == (20, ["7"], "Before: ! After")


def test_secrets_by_place_and_owner(spark):
    # Made-up credentials.
    mixed, copied = "aB3dE5fG7hI9jK1lM3nO5", "Zz9Yy8Xx7Ww6Vv5Uu4Tt3"
    rows = [(1, f"é token = 'abcdefgh1' password: short {mixed}", "a", "r1"), (2, "AKIA" + "A1" * 8 + " " + "0f" * 20, "a", "r2"),
            (3, None, None, None), (4, copied, "a", "r"), (5, copied, "b", "r"), (6, copied, "c", "r"), (1, f"é token = 'abcdefgh1' password: short {mixed}", "a", "r1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert got == {1: [("assign", 2, 20, True), ("mixed", 38, 59, True)], 2: [("access", 0, 20, True), ("hex", 21, 61, True)],
                   3: [], 4: [], 5: [], 6: []}


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up personal data.
    one = Surrogates("key")
    for size in (2, 3, 10, 1000):
        moved = [one.permuted(k, size, "x") for k in range(size)]
        assert sorted(moved) == list(range(size)) and all(k != m for k, m in enumerate(moved))
    phones = {one.phone(f"+1 (614) 555-{k:04}") for k in range(3000)}
    assert len(phones) == 3000 and all(re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", p) for p in phones)
    assert re.sub(r"\D", "", one.phone("614-555-0001")) == re.sub(r"\D", "", one.phone("+1 (614) 555-0001"))[1:]
    said, found = replace_entities("Mrs. Anna Petrova, anna@mail.example.com, 10.0.0.7. Petrova again.", one)
    assert found == {"email": 1, "card": 0, "ip": 1, "phone": 0, "ssn": 0, "name": 1}
    name = re.match(r"Mrs\. (\w+) (\w+a), \w+@\w+\.\w+\.com, 10\.\d+\.\d+\.\d+\. (\w+) again\.", said)
    assert name[2] == name[3] != "Petrova" and name[1] in "Mary Anna Linda Susan Sarah Emma Laura Julia Maria Clara Greta Helga Claire Marie Sophie Carmen Lucia Elena Rosa Paula"
    docs = spark.createDataFrame([(1, "4111 1111 1111 1111", 5), (2, None, 5)], "doc_id long, text string, entities int")
    rows = with_surrogates(docs, "key", "found").orderBy("doc_id").collect()
    digits = [int(c) for c in rows[0]["text"] if c != " "][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert rows[0]["text"] != "4111 1111 1111 1111" and rows[1]["text"] is None and rows[1]["found"]["card"] == 0


def test_names_without_a_title_have_the_same_surrogate(spark):
    # Made-up people.
    texts = ["Mrs. Anna Petrova left.", "Anna Petrova called.", "Then «Petrova» wrote.", "Mr. Brown came.", "Brown bears are brown.", "Laura Novak sang.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n"] and r["n"]["name"]) for r in with_surrogates(docs, "key", "n").collect()}
    one = Surrogates("key")
    given, surname = one.name("Anna"), one.name("Petrova")
    assert got == {0: (f"Mrs. {given} {surname} left.", 1), 1: (f"{given} {surname} called.", 1), 2: (f"Then «{surname}» wrote.", 1),
                   3: (f"Mr. {one.name('Brown')} came.", 1), 4: (texts[4], 0), 5: (f"{one.name('Laura')} {one.name('Novak')} sang.", 1), 6: (None, 0)}


def test_names_don_t_leak(spark):
    # Made-up people; an address or a rare small letter must not unprotect a surname.
    texts = ["Frau Petrova called.", "Write to petrova@example.com or see https://petrova.example.com/petrova", "Then Petrova wrote. Petrova left, petrova said.",
             "Mr. 王小明 came; 王小明 left.", "Mr Grün ate grün and grün and grün.", "Some Grün here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_known", F.lit("x")).withColumn("_print", F.lit("y"))
    got = [r["text"] for r in with_surrogates(docs, "key").orderBy("doc_id").collect()]
    assert "Petrova" not in "".join(got) and "王小明" not in "".join(got)
    name = got[0].split()[1]
    assert got[2].startswith(f"Then {name} wrote. {name} left")
    assert got[5] == "Some Grün here."


def test_no_two_names_share_a_surrogate():
    rng, surrogates = random.Random(8), Surrogates("key")
    words = {rng.choice("PMKAS") + "".join(rng.choices("aeiulrn", k=rng.choice([2, 3]))) for _ in range(4000)} | GIVEN_WORDS | {"李明", "王明", "王李"}
    new = {w: surrogates.name(w) for w in words}
    assert len(set(new.values())) == len(words)
    assert all(a != b for a, b in new.items())
