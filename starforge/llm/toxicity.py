"""Toxic passages: the stretches of a text that speak most for a toxic author.

Each word has a log-odds score, learned from labelled documents: how much more
of the toxic ones hold it. Beginnings of words have scores as well. A word's
Dirichlet prior is what its next shorter beginning says, so an unseen form of a
known insult scores like the forms that were seen, and a rare word like nothing.

A linear scan finds all passages of maximal score. How high the best passage of
a harmless text of some length gets follows an extreme-value distribution; it
tells which passages are significant, and they add up to the document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.words import ALNUM, slices, split_words, window_hashes
from starforge.sources.tables import read_table

# Characters of the beginnings of a word that have scores; last, the whole word.
LEVELS = (3, 4, 5, 6, 8, None)
# What a prior weighs, in occurrences.
PRIOR = 10.0
# Taken off every word, so that harmless text falls behind.
DRIFT = 0.6
# Labelled documents are scored by words of the other parts.
PARTS = 4
# Passages whose score harmless texts reach less often than this are significant.
SIGNIFICANT = 0.05


class Scale(NamedTuple):
    """Extreme values of harmless texts: a passage's evidence is ``rate * score - log(size * words)``."""
    rate: float
    log_size: float
    intercept: float
    slope: float


class Scores(NamedTuple):
    """Log-odds by the hash of a word's beginning; one column for all parts and one without each."""
    keys: np.ndarray
    values: np.ndarray


def _beginnings(words: pa.Array) -> list[np.ndarray]:
    """For each of ``LEVELS`` the hashes of the words' beginnings; 0 where a word is no longer than the last."""
    words, size = pc.utf8_lower(words), pc.utf8_length(words).to_numpy()
    found, shorter = [], 0
    for level, chars in enumerate(LEVELS):
        part = words if chars is None else pc.utf8_slice_codeunits(words, 0, chars)
        keys = pd.util.hash_array(part.to_numpy(zero_copy_only=False), categorize=False) if len(part) else np.zeros(0, np.uint64)
        found.append(np.where(size > shorter, keys ^ np.uint64(level + 1), np.uint64(0)))
        shorter = chars
    return found


def _occurrences(batches):
    """Each word with a hash of it and the four before it, by which copied passages are known."""
    for batch in slices(batches):
        words, starts = split_words(batch["text"], ALNUM)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[codes] if len(codes) else codes
        place = window_hashes(np.concatenate([np.zeros(4, np.uint64), hashes.astype(np.uint64)]), 5)
        group = np.repeat(2 * batch["part"].to_numpy() + batch["toxic"].to_numpy(), np.diff(starts))
        yield pa.record_batch([pc.utf8_lower(coded.dictionary).cast(pa.string()).take(pa.array(codes)), pa.array(place.view(np.int64)),
                               pa.array(group % 2), pa.array(group // 2)], ["word", "place", "toxic", "part"])


def _by_beginning(batches):
    """The counts of words for all their beginnings, each with the next shorter one."""
    for batch in batches:
        words, before = batch["word"].cast(pa.large_string()), np.zeros(batch.num_rows, np.uint64)
        counts = {f"g{g}": batch[f"g{g}"].to_numpy() for g in range(2 * PARTS)}
        for level, keys in enumerate(_beginnings(words)):
            own = pd.DataFrame({"key": keys, "parent": before, **counts})[keys != 0]
            own = own.groupby(["key", "parent"], sort=False, as_index=False).sum()
            yield pa.record_batch([pa.array(own[c].to_numpy().view(np.int64)) for c in ("key", "parent")] + [pa.array(np.full(len(own), level))]
                                  + [pa.array(own[c]) for c in counts], ["key", "parent", "level", *counts])
            before = np.where(keys != 0, keys, before)


def learn_scores(labelled: DataFrame, least: int = 3) -> Scores:
    """Log-odds scores from documents with ``text``, ``toxic`` (0 or 1) and ``part``.

    A passage that several documents share counts once for the toxic and once
    for the others. A beginning that occurs fewer than ``least`` times has no
    score of its own.
    """
    groups = [f"g{g}" for g in range(2 * PARTS)]
    once = labelled.select("text", "toxic", "part").mapInArrow(_occurrences, "word string, place long, toxic long, part long")
    once = once.groupBy("word", "place", "toxic").agg(F.min("part").alias("part"))
    words = once.groupBy("word").agg(*(F.count_if(2 * F.col("part") + F.col("toxic") == g).alias(c) for g, c in enumerate(groups)))
    counts = words.mapInArrow(_by_beginning, "key long, parent long, level long, " + ", ".join(f"{c} long" for c in groups))
    seen = counts.groupBy("level", "key", "parent").agg(*(F.sum(c).alias(c) for c in groups))
    told = seen.where(" + ".join(groups) + f" >= {least}").toPandas()
    sizes = told.loc[told["level"] == 0, groups].sum().to_numpy(float)

    held = told[groups].to_numpy(float)
    # The first column uses all parts, column k + 1 all but part k.
    use = np.ones((PARTS + 1, PARTS))
    use[np.arange(1, PARTS + 1), np.arange(PARTS)] = 0
    harmless, toxic = held[:, 0::2] @ use.T, held[:, 1::2] @ use.T
    harmless *= (use @ sizes[1::2]) / np.maximum(use @ sizes[0::2], 1)

    keys, parents = (told[c].to_numpy(np.int64).view(np.uint64) for c in ("key", "parent"))
    order = np.argsort(keys, kind="stable")
    ordered, share = keys[order], np.full((len(keys), PARTS + 1), 0.5)
    for level in range(len(LEVELS)):
        own = np.flatnonzero(told["level"].to_numpy() == level)
        prior = np.full((len(own), PARTS + 1), 0.5)
        if len(ordered):
            at = np.minimum(np.searchsorted(ordered, parents[own]), len(ordered) - 1)
            known = ordered[at] == parents[own]
            prior[known] = share[order[at[known]]]
        share[own] = (toxic[own] + PRIOR * prior) / (toxic[own] + harmless[own] + PRIOR)
    return Scores(ordered, np.log(share / (1 - share))[order].astype(np.float32))


def word_scores(words: pa.Array, scores: Scores) -> np.ndarray:
    """Each word's scores: those of its longest beginning that has any."""
    out = np.zeros((len(words), scores.values.shape[1]), np.float32)
    if not len(scores.keys):
        return out
    for keys in _beginnings(words):
        at = np.minimum(np.searchsorted(scores.keys, keys), len(scores.keys) - 1)
        known = scores.keys[at] == keys
        out[known] = scores.values[at[known]]
    return out


def best_passage(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The highest sum of any run of words within each text; 0 for none."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    n = np.diff(starts)
    text = np.repeat(np.arange(len(n)), n)
    # Each text starts far below all before it, so the least sum so far is its own.
    deep = text * (2 * np.abs(values).sum() + 1.0)
    before = np.minimum.accumulate(total[:-1] - deep) + deep
    best = np.zeros(len(n))
    if len(values):
        best[n > 0] = np.maximum.reduceat(total[1:] - before, starts[:-1][n > 0])
    return np.maximum(best, 0)


def maximal_passages(values: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs as (first word, end, score), in linear time.

    No run can be made longer or shorter without losing score, and none
    overlap.
    """
    above = values > 0
    edges = np.flatnonzero(np.diff(above, prepend=False, append=False))
    total = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    kept: list[tuple[float, float, int, int, int]] = []
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        low, high = total[first], total[end]
        while True:
            # The last run that starts lower; each knows the one before it that does.
            k = len(kept) - 1
            while k >= 0 and kept[k][0] >= low:
                k = kept[k][4]
            if k < 0 or kept[k][1] >= high:
                kept.append((low, high, first, end, k))
                break
            low, first = kept[k][0], kept[k][2]
            del kept[k:]
    return [(first, end, high - low) for low, high, first, end, _ in kept]


def _evidence(score: np.ndarray, n: np.ndarray, scale: Scale) -> np.ndarray:
    """Minus the log of how many passages as good a harmless text of ``n`` words has."""
    return scale.rate * score - scale.log_size - np.log(np.maximum(n, 1))


def _total_evidence(values: np.ndarray, starts: np.ndarray, scale: Scale):
    """Each text's evidence, and the significant passages that it adds up."""
    n = np.diff(starts)
    total = _evidence(best_passage(values, starts), n, scale)
    found = [[] for _ in n]
    for text in np.flatnonzero((total > -np.log(SIGNIFICANT)) & (n > 0)):
        runs = maximal_passages(values[starts[text]:starts[text + 1]])
        worth = _evidence(np.array([r[2] for r in runs]), n[text], scale)
        found[text] = [(a, b, float(e)) for (a, b, _), e in zip(runs, worth) if e > -np.log(SIGNIFICANT)]
        total[text] = sum(e for _, _, e in found[text])
    return total, found


def fit_extremes(best: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Rate and log size of the Gumbel distribution that best passages of harmless texts follow."""
    best, log_n = best[n > 0], np.log(n[n > 0])
    fits = []
    for rate in np.geomspace(0.1, 50, 120):
        # The most likely size for this rate, and how likely it makes the scores.
        size = -np.log(np.mean(np.exp(np.clip(log_n - rate * best, -700, 700)))) if len(best) else 0.0
        z = rate * best - log_n - size
        fits.append((np.sum(np.log(rate) - z - np.exp(np.clip(-z, -700, 700))), rate, size))
    _, rate, size = max(fits)
    return float(rate), float(size)


def fit_logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope that turn evidence into a probability, slightly held back."""
    design = np.column_stack([np.ones(len(evidence)), np.minimum(evidence, 20.0)])
    weights, ridge = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (toxic - p) - ridge @ weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, slope)
    return float(weights[0]), float(max(weights[1], 1e-3))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> tuple[Scores, Scale]:
    """Word scores and their scale from at most ``most_labelled`` documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null says nothing). The
    documents are chosen by a hash of their id; copies of a text count once.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg(F.max((F.col("toxic") == 1).cast("long")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    text = F.xxhash64("text")
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(known), "doc_id")
    rows = rows.groupBy(text.alias("print")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    rows = stored(rows.select("text", "toxic", F.pmod("print", F.lit(PARTS)).alias("part")), "labelled")
    scores = learn_scores(rows)
    sent = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches):
        for batch in slices(batches):
            words, starts = split_words(batch["text"], ALNUM)
            coded = words.dictionary_encode()
            part = np.repeat(batch["part"].to_numpy(), np.diff(starts))
            values = word_scores(coded.dictionary, sent.value)[coded.indices.to_numpy(), part + 1] - DRIFT
            # Texts without words give no sample.
            yield pa.record_batch([pa.array(best_passage(values, starts)), pa.array(np.diff(starts)), batch["toxic"]],
                                  ["best", "n", "toxic"])

    told = rows.mapInArrow(run, "best double, n long, toxic long").toPandas()
    told = told[told["n"] > 0].sort_values(["n", "best"], kind="stable")
    best, n, toxic = told["best"].to_numpy(), told["n"].to_numpy(), told["toxic"].to_numpy(float)
    rate, size = fit_extremes(best[toxic == 0], n[toxic == 0])
    scale = Scale(rate, size, 0.0, 0.0)
    intercept, slope = fit_logistic(_evidence(best, n, scale), toxic)
    return scores, scale._replace(intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document of ``docs``, learned from ``labels``.

    Takes ``doc_id`` and ``text`` and returns per row ``doc_id``, ``score`` (the
    probability that the document is toxic) and ``passages``: the significant
    ones by their first word and the end, counted from 0, with their evidence.
    Words are runs of letters, digits and non-ASCII characters. Null and empty
    texts have no words and score like a text without evidence; repeated rows
    and rows without an id are scored like any other. Without labels, all texts
    score alike.
    """
    scores, scale = learn_toxicity(docs, labels)
    sent = docs.sparkSession.sparkContext.broadcast((Scores(scores.keys, scores.values[:, :1]), scale))
    passages = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches):
        scores, scale = sent.value
        for batch in slices(batches):
            words, starts = split_words(batch["text"], ALNUM)
            coded = words.dictionary_encode()
            values = word_scores(coded.dictionary, scores)[coded.indices.to_numpy(), 0] - DRIFT
            total, found = _total_evidence(values, starts, scale)
            odds = np.where(np.diff(starts) > 0, scale.intercept + scale.slope * total, min(scale.intercept, 0.0) - 10)
            rows = [[{"first": a, "end": b, "evidence": e} for a, b, e in f] for f in found]
            yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), pa.array(rows, passages)],
                                  ["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, passages array<struct<first: bigint, end: bigint, evidence: double>>")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids is held out from learning, to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    told = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return told.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                       F.size("passages").alias("n_passages"))
