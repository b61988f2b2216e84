"""Benchmark passages in training documents, found by their word windows.

The windows of all benchmark items form a hash set that is sent to every
task; documents are scanned where they lie, without a shuffle. A benchmark too
large to send at once is cut into parts. The documents then pass through one
scan for each part, and every scan adds to what the ones before found.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.words import ALNUM, folded, full_windows, slices, split_words, window_hashes, word_hashes

# Text of the benchmark items that are sent at once (one longer item travels alone).
PART_BYTES = 16 << 20
# Scans that follow each other in one task, each with its part in memory.
CHAINED = 4
FLAGS = 1 << 20


class Windows:
    """Hash set of the items' windows of ``width`` words, or of all words of a shorter item."""

    def __init__(self, items: list[str], texts: list[str], width: int):
        texts = pa.array(texts, pa.string())
        hashes, starts = word_hashes(texts, ALNUM)
        counts = np.diff(starts)
        self.items, self.words, self.by_width = items, split_words(texts, ALNUM)[0], {}
        for size in sorted(set(np.minimum(counts[counts > 0], width).tolist())):
            there = full_windows(starts, size)
            owner = np.repeat(np.arange(len(items)), counts)[:len(there)]
            there &= (counts[owner] == size) | (size == width)
            at = np.flatnonzero(there)
            found = window_hashes(hashes, size)[at]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            flags = np.zeros(FLAGS, bool)
            flags[found % np.uint64(FLAGS)] = True
            self.by_width[size] = (flags, found, owner[at].astype(np.int32), at)

    def search(self, hashes: np.ndarray, starts: np.ndarray, words: pa.Array) -> list[tuple[int, int, int]]:
        """Occurring windows: first word, number of words, item."""
        hits = []
        for size, (flags, found, owner, places) in self.by_width.items():
            seen = window_hashes(hashes, size)
            at = np.flatnonzero(flags[seen % np.uint64(FLAGS)] & full_windows(starts, size))
            first, last = (np.searchsorted(found, seen[at], side) for side in ("left", "right"))
            real = last > first
            at, first, last = at[real], first[real], last[real]
            for a, i, j in zip(at.tolist(), first.tolist(), last.tolist()):
                here = words.slice(a, size)
                hits += [(a, size, int(owner[x])) for x in range(i, j) if self.words.slice(places[x], size).equals(here)]
        return hits


def _without(text: str, hit: np.ndarray) -> str:
    """The text without its marked words and what stands between two of them."""
    data = folded(pa.array([text]), ALNUM)[0].as_py().encode()
    raw, kept, end, before = text.encode(), [], 0, False
    for match, gone in zip(re.finditer(rb"[^\x09-\x0d ]+", data), hit):
        if gone and not before:
            kept.append(raw[end:match.start()])
        if gone:
            end = match.end()
        before = gone
    return b"".join([*kept, raw[end:]]).decode()


SCHEMA = "doc_id long, n_words long, hits array<int>, items array<string>, rest string"
BETWEEN = "doc_id long, text string, hits array<int>, items array<string>"


def _scan(part, last: bool, with_rest: bool):
    """Add what one part of the benchmark hits; the last scan returns results instead of texts."""
    def run(batches):
        windows: Windows = part.value
        for batch in slices(batches):
            hashes, starts = word_hashes(batch["text"], ALNUM)
            found = windows.search(hashes, starts, split_words(batch["text"], ALNUM)[0]) if len(hashes) else []
            counts = np.diff(starts)
            hits, items = batch["hits"].to_pylist(), batch["items"].to_pylist()
            by_row = defaultdict(list)
            for (first, size, item), row in zip(found, np.searchsorted(starts, [h[0] for h in found], "right") - 1):
                by_row[int(row)].append((first - int(starts[row]), size, item))
            for row, own in by_row.items():
                marked = np.zeros(counts[row], bool)
                marked[hits[row] or []] = True
                for first, size, _ in own:
                    marked[first:first + size] = True
                hits[row] = np.flatnonzero(marked).tolist()
                items[row] = sorted({windows.items[item] for *_, item in own}.union(items[row] or []))
            told = [pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            if not last:
                yield pa.record_batch([batch["doc_id"], batch["text"], *told], ["doc_id", "text", "hits", "items"])
                continue
            rest = [None] * batch.num_rows
            for row in [k for k, own in enumerate(hits) if own and with_rest]:
                rest[row] = _without(batch["text"][row].as_py(), np.isin(np.arange(counts[row]), hits[row]))
            yield pa.record_batch([batch["doc_id"], pa.array(counts), *told, pa.array(rest, pa.string())],
                                  ["doc_id", "n_words", "hits", "items", "rest"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, with_rest: bool = False) -> DataFrame:
    """Words of each document that lie in a benchmark window.

    Words are runs of letters and digits, A-Z as a-z. A window is ``width``
    consecutive words of an item, or all of a shorter one. Takes ``doc_id`` and
    ``text``, and ``item_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` (positions
    of the hit words), ``items`` whose windows occur, sorted as text, and,
    ``with_rest``, the text without hit words (null if there are none). A
    null text has no words, an item without id is called by an empty text.
    The benchmark may have any size; documents are stored after every few
    parts, so that a task never holds more than ``CHAINED`` of them.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.lit(None).cast("array<int>").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    sent = []
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).distinct().collect()
        sent.append(docs.sparkSession.sparkContext.broadcast(Windows([r["item"] for r in rows], [r["text"] for r in rows], width)))
        last = k == parts - 1
        found = found.mapInArrow(_scan(sent[-1], last, with_rest), SCHEMA if last else BETWEEN)
        if len(sent) == CHAINED and not last:
            found = stored(found, "scanned")
            while sent:
                sent.pop().destroy()
    return found


def judged(found: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: ``percent`` of the words or more are hit."""
    hit = F.coalesce(F.size("hits"), F.lit(0))
    hit = F.greatest(hit, F.lit(0)).cast("long")
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5) -> DataFrame:
    """``docs`` without the contaminated documents; what is left is unchanged."""
    bad = judged(find_contamination(docs, benchmark, width), percent).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def contamination_report(spark, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, over all documents."""
    from starforge.sources.tables import read_table

    found = judged(find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")
