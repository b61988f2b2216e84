"""Quality rules learned from labelled documents and applied as Spark expressions.

Sequential covering grows one rule at a time, a conjunction of thresholds on a
document's statistics that picks out rejected documents, prunes it on documents
kept aside, and goes on with those no rule covers. The ordered list becomes one
conditional expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored, unused
from starforge.llm.words import ALNUM, folded, full_windows, mix, slices, split_words, window_hashes, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("mean_word", "symbols", "capitals", "dup_lines", "repeats", "distinct", "marked")

_AS_IS = bytes(range(256))
_SYMBOLS = bytes(chr(c) in "#*$%&|<>" for c in range(256))
_CAPITALS = bytes(65 <= c <= 90 for c in range(256))
_SPACE = " \t\n\v\f\r"
REPEAT_WORDS = 8
BLOCK_WORDS = 100


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def expression(self, statistics: str) -> Column:
        value = F.col(f"{statistics}.{self.statistic}")
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """Rejects documents that meet all conditions."""

    conditions: tuple[Condition, ...]
    precision: float


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _counted(texts: pa.Array, table: bytes) -> np.ndarray:
    """How many bytes of each text the table marks with 1."""
    marks = folded(texts, table)
    offsets = np.frombuffer(marks.buffers()[1], np.int64)[:len(marks) + 1]
    return _per_text(np.frombuffer(marks.buffers()[2], np.uint8), offsets)


def _statistics(texts: pa.Array, markers: np.ndarray) -> dict[str, np.ndarray]:
    words, starts = split_words(texts, _AS_IS)
    n = np.diff(starts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    chars = _per_text(pc.utf8_length(words).to_numpy(), starts)

    # New words grow rare in a long text, so distinct ones are counted by blocks.
    block = (np.arange(len(codes)) - starts[owner.astype(np.int64)]).astype(np.uint64) // np.uint64(BLOCK_WORDS)
    _, first = np.unique(mix(mix(codes + (owner << np.uint64(32))) + block), return_index=True)
    distinct = np.bincount(owner[first].astype(np.int64), minlength=len(n))

    whole = np.flatnonzero(full_windows(starts, REPEAT_WORDS))
    windows = mix(window_hashes(mix(codes), REPEAT_WORDS)[whole] + owner[whole])
    _, at, found = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + REPEAT_WORDS + 1, np.int64)
    again = whole[found[at] > 1]
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WORDS, -1)
    repeated = _per_text(np.cumsum(edges)[:len(codes)] > 0, starts)

    lines = [[x for x in (t or "").split("\n") if x.strip(_SPACE)] for t in texts.to_pylist()]
    twice = np.array([len(x) - len(set(x)) for x in lines])
    plain, plain_starts = word_hashes(texts, ALNUM)
    marked = _per_text(np.isin(plain, markers), plain_starts)
    symbols, capitals, some = _counted(texts, _SYMBOLS), _counted(texts, _CAPITALS), np.maximum(n, 1)
    return {"n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": twice, "n_repeat_words": repeated,
            "mean_word": chars / some, "symbols": symbols / some, "capitals": capitals / np.maximum(chars, 1),
            "dup_lines": twice / np.maximum([len(x) for x in lines], 1), "repeats": repeated / some,
            "distinct": distinct / some, "marked": marked.astype(float)}


def with_statistics(docs: DataFrame, name: str = "statistics", markers: Sequence[int] = (), keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``name`` of :data:`COUNTS` and :data:`SHARES` of ``text``.

    ``markers`` are hashes of words to count. A null text has no words.
    """
    chosen = np.array(markers, np.int64).view(np.uint64)
    columns = [c for c in docs.columns if keep_text or c != "text"]

    def run(batches):
        for batch in slices(batches):
            found = _statistics(batch["text"], chosen)
            yield pa.record_batch([*(batch[c] for c in columns), pa.StructArray.from_arrays(
                [pa.array(v) for v in found.values()], list(found))], [*columns, name])

    kind = ", ".join([f"{c}: bigint" for c in COUNTS] + [f"{c}: double" for c in SHARES])
    schema = docs.select(*columns, F.lit(None).cast(f"struct<{kind}>").alias(name)).schema
    return docs.mapInArrow(run, schema)


def _covered(rule: Sequence[Condition], values: np.ndarray) -> np.ndarray:
    hit = np.ones(len(values), bool)
    for c in rule:
        column = values[:, SHARES.index(c.statistic)]
        hit &= column > c.threshold if c.above else column <= c.threshold
    return hit


def _best_condition(values: np.ndarray, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most: rejected documents covered times the rise in their log share."""
    base, best = np.log2(max(bad.mean(), 1e-9)), (1e-9, None)
    for k, name in enumerate(SHARES):
        order = np.argsort(values[:, k], kind="stable")
        column, hits = values[order, k], np.cumsum(bad[order])
        cuts = np.flatnonzero(column[1:] > column[:-1])
        if not len(cuts):
            continue
        below, above = hits[cuts], hits[-1] - hits[cuts]
        for side, found, size in ((False, below, cuts + 1), (True, above, len(column) - cuts - 1)):
            gain = found * (np.log2(np.maximum(found, 1e-9) / size) - base)
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                cut = cuts[at]
                best = (gain[at], Condition(name, side, float((column[cut] + column[cut + 1]) / 2)))
    return best


def learn_rules(values: np.ndarray, bad: np.ndarray, precision: float = 0.95, least: int = 5, most: int = 20) -> list[Rule]:
    """An ordered list of rejecting rules.

    ``values`` has a row for each labelled document and a column for each of
    :data:`SHARES`. Every third document is kept aside to prune on. A rule has to
    reject ``least`` documents, ``precision`` of them rightly on either part.
    """
    aside, rules = np.arange(len(values)) % 3 == 2, []
    left = np.ones(len(values), bool)
    while len(rules) < most and (bad & left & ~aside).sum() >= least:
        grow, prune, rule = left & ~aside, left & aside, []
        inside = grow.copy()
        while len(rule) < 4 and inside.any() and not bad[inside].all():
            condition = _best_condition(values[inside], bad[inside])[1]
            if condition is None:
                break
            # A tighter threshold replaces the one before.
            rule = [c for c in rule if c[:2] != condition[:2]] + [condition]
            inside &= _covered(rule, values)

        def worth(part: Sequence[Condition]) -> float:
            hit = prune & _covered(part, values)
            return (2 * bad[hit].sum() - hit.sum()) / max(hit.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        hit = left & _covered(rule, values)
        parts = [bad[hit & part].mean() if (hit & part).any() else 0.0 for part in (grow, prune)]
        if not rule or hit.sum() < least or min(parts) < precision:
            break
        rules.append(Rule(tuple(rule), float(bad[hit].mean())))
        left &= ~hit
    return rules


def rule_number(rules: Sequence[Rule], statistics: str = "statistics") -> Column:
    """The first rule that rejects a document, from 1; 0 if none does."""
    chain = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        met = reduce(lambda a, b: a & b, (c.expression(statistics) for c in rule.conditions))
        chain = F.when(met, F.lit(k)).otherwise(chain)
    return chain


def _word_pairs(batches):
    """Distinct words of toxic and other texts, each with the word before it."""
    for batch in slices(batches):
        hashes, starts = word_hashes(batch["text"], ALNUM)
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), np.diff(starts))
        before = np.where(toxic, np.concatenate([[0], hashes[:-1]]).astype(np.uint64) if len(hashes) else hashes, np.uint64(0))
        pairs = np.unique(np.stack([hashes, before, toxic.astype(np.uint64)]), axis=1).view(np.int64)
        yield pa.record_batch([pa.array(x) for x in pairs], ["word", "before", "toxic"])


def learn_markers(labelled: DataFrame, least: int = 6, most: int = 1000) -> list[int]:
    """Hashes of words that toxic texts have and next to no other.

    A word has to follow ``least`` different words, so that the copies of one
    toxic text don't turn all their words into markers. The ``most`` frequent
    ones are used; they are part of what is learned from the labelled sample.
    """
    pairs = labelled.mapInArrow(_word_pairs, "word long, before long, toxic long").distinct()
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("hits"), F.count_if(F.col("toxic") == 0).alias("others"))
    chosen = words.where((F.col("hits") >= least) & (F.col("others") == 0)).orderBy(F.desc("hits"), "word").limit(most)
    return [r["word"] for r in chosen.collect()]


def learn_from_labels(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000) -> tuple[list[Rule], list[int]]:
    """Rules and marker words from at most ``most_labelled`` documents.

    A document is to be rejected if it is labelled as of low ``quality`` (0) or
    ``toxic`` (1); a null label says neither. The documents are chosen by a
    hash of their id. Without labels there are no rules.
    """
    known = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max(F.expr("coalesce(quality = 0, false)")).alias("poor"), F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text IS NOT NULL")
    rows = stored(rows.withColumn("bad", F.expr("poor OR toxic")), "labelled")
    markers = learn_markers(rows.select("text", "toxic"))
    told = with_statistics(rows, "_told", markers, keep_text=False).select("doc_id", "bad", *(f"_told.{s}" for s in SHARES)).toPandas()
    told = told.sort_values("doc_id", kind="stable")
    return learn_rules(told[list(SHARES)].to_numpy(float), told["bad"].to_numpy(bool)), markers


def judged_quality(docs: DataFrame, labels: DataFrame, name: str = "statistics", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``name``: its statistics, ``base_failed``, the rejecting ``rule`` and whether it is ``kept``.

    A document fails without a rule if it has fewer than 20 words, or if over
    30 % of them lie in runs of eight words that the text repeats. Null texts
    fail; repeated rows and rows without an id are judged like any other.
    """
    rules, markers = learn_from_labels(docs, labels)
    told = with_statistics(docs, name, markers, keep_text)
    words, repeated = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    told = told.withColumn(name, F.col(name).withField("base_failed", (words < 20) | (100 * repeated > 30 * words))
                           .withField("rule", rule_number(rules, name)))
    return told.withColumn(name, F.col(name).withField("kept", ~F.col(f"{name}.base_failed") & (F.col(f"{name}.rule") == 0)))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the rules learned from ``labels`` reject."""
    verdict = unused(docs, "_judged")
    return judged_quality(docs, labels, verdict).where(f"{verdict}.kept").select(*docs.columns)


def quality_report(spark, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    from starforge.sources.tables import read_table

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    told = judged_quality(docs, read_table(spark, data_dir, "labels"), keep_text=False)
    return told.select("doc_id", *(f"statistics.{c}" for c in (*COUNTS, "base_failed", "kept", "rule")))
