"""Secrets and statistics against brute force, empty tables, very long texts and the whole pipeline."""

import os
import random
import re

import corpus_pipeline
from starforge.llm import quality
from starforge.llm.chat import format_conversations
from starforge.llm.decontaminate import find_contamination
from starforge.llm.html import extract_articles
from starforge.llm.line_dedup import drop_repeated_passages
from starforge.llm.ngram_join import ngram_classes
from starforge.llm.packing import pack_documents
from starforge.llm.secrets import find_secrets
from starforge.llm.surrogates import with_surrogates

SECRETS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_secrets_match_brute_force(spark):
    # Made-up credentials, cut and joined at random.
    parts = ["password", "Secret", "API_KEY", "apikey", "token", "=", ":", " ", "'", '"', "\n", "AKIA", "A1B2C3D4", "0f3a" * 5, "abc", "é", "😀", "x_1", "-"]
    rng = random.Random(11)
    texts = {key: "".join(rng.choice(parts) for _ in range(rng.randrange(60))) for key in range(400)}
    expected = {key: sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in SECRETS.items()
                            for m in pattern.finditer(text) if len(m[group]) >= least) for key, text in texts.items()}
    assert {kind for found in expected.values() for *_, kind in found} == set(SECRETS)
    docs = spark.createDataFrame([(k, t, "o", "r") for k, t in texts.items()], "doc_id long, text string, owner string, repository string")
    got = {r["doc_id"]: sorted((s["start"], s["end"], s["kind"]) for s in r["secrets"] if s["kind"] != "mixed") for r in find_secrets(docs).collect()}
    assert got == expected


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_brute_force(spark):
    rng = random.Random(12)
    texts = {key: "".join(rng.choice(["a", "bé", "#", "c|", "😀"]) + rng.choice([" ", " ", "\n", "\t", " ", "\r\n", "  "])
                          for _ in range(rng.randrange(150))) for key in range(120)}
    texts |= {key + 200: texts[key] + "\n" + texts[key] for key in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r["s"][c] for c in quality.COUNTS) for r in quality.with_statistics(docs, "s").collect()}
    assert got == {key: brute_statistics(text) for key, text in texts.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, owner string, repository string")
    assert pack_documents(docs, tokenizer()).count() == 0
    assert find_secrets(docs).count() == 0
    assert with_surrogates(docs, "key").count() == 0
    assert find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_very_long_texts_are_read_to_the_end(spark):
    # One text of 200,000 words; a made-up credential, address and benchmark item stand at its end.
    long = " ".join(f"w{k}" for k in range(200_000))
    item = " ".join(f"item{k}" for k in range(13))
    text = f"{long} {item} token=abcdefgh1 anna@mail.example.com"
    docs = spark.createDataFrame([(1, text, "o", "r"), (2, text + " more", "o", "r"), (3, "short", "o", "r")],
                                 "doc_id long, text string, owner string, repository string")
    place = len(long) + len(item) + 2
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(docs).collect()}
    assert [(s["start"], s["end"]) for s in found[1] if s["kind"] == "assign"] == [(place, place + 15)]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r["doc_id"]: r["hits"] for r in find_contamination(docs, bench).collect()}[1] == list(range(200_000, 200_013))
    assert {r["doc_id"]: r["component_id"] for r in ngram_classes(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()} == {1: text, 2: "more", 3: "short"}
    said = {r["doc_id"]: r["text"] for r in with_surrogates(docs, "key").collect()}
    assert said[1].startswith(long) and "anna@mail" not in said[1]
    pieces = [r["length"] for r in pack_documents(docs.where("doc_id = 1"), tokenizer()).orderBy("piece").collect()]
    assert len(pieces) > 100 and set(pieces[:-1]) == {2048}


def test_pipeline_keeps_one_clean_copy_of_everything(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(13)

    def prose(n):
        return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))

    item, own, short = prose(15), prose(40), prose(27)
    texts = {key: prose(80) for key in range(1, 21)}
    kept = {*texts, 35, 40}
    texts |= {30: texts[1], 32: f"{prose(30)} {item} {prose(30)}", 33: prose(5), 34: None, 35: f"{texts[3]} {own}",
              40: f"{short} first", 41: f"{short} second"}
    rows = [(key, text, "en", "made up", len(text or "")) for key, text in texts.items()]
    for name, table, schema in [
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", [("b1", item)], "item_id string, text string"),
        ("labels", [(1, 1, 0)], "doc_id long, quality int, toxic int"),
    ]:
        spark.createDataFrame(table, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length").collect()
    assert {r[0] for r in packed} == kept
    known = Tokenizer.from_file(tokenizer())
    assert dict(map(tuple, packed))[35] == len(known.encode(own, add_special_tokens=False).ids) + 1
