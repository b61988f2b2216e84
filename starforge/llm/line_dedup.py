"""Passages that repeat across documents, removed from all but the first.

A passage may begin and end anywhere, so what repeats are windows of
``min_words`` words. Few of them have to be compared: each window is filed under
the lowest hash of the short word groups inside it, its anchor, and neighbours
with one anchor form a span. Equal windows have equal anchors. Where a whole span
is known from an earlier document, all its windows are; single windows are only
compared for the first holders of different spans with the same anchor. The
result is that of comparing every window with all earlier documents, and the
work grows with the text, however many documents share a passage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.storage import stored, unused
from starforge.llm.words import full_windows, mix, slices, word_hashes

# Words end at ASCII white space; case and punctuation count.
EXACT = bytes(range(256))
WORD = re.compile(rb"\S+")
ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15


class Runs:
    """Hashes of any runs of words, from sums over all words before."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first lowest value in each run of ``width`` values."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = best[:-step], best[step:]
        best, size = np.where(values[a] <= values[b], a, b), size + step
    return best


def _spans(width: int):
    """Each text's spans: first window, number of windows, hashes of the anchor and of all words."""
    size = min(ANCHOR_WORDS, width)

    def run(batches):
        for batch in slices(batches):
            words, starts = word_hashes(batch["text"], EXACT)
            windows = np.flatnonzero(full_windows(starts, width))
            if not len(windows):
                continue
            runs, at = Runs(words), np.arange(len(words) - size + 1)
            anchors = runs.hashes(at, at + size)
            lowest = _lowest(anchors, width - size + 1)[windows]
            heads = np.flatnonzero(np.diff(lowest, prepend=-1))
            first, count = windows[heads], np.diff(heads, append=len(windows))
            doc = np.searchsorted(starts, first, "right") - 1
            yield pa.record_batch([batch["doc_id"].take(pa.array(doc)), batch["print"].take(pa.array(doc)),
                                   pa.array((first - starts[doc]).astype(np.int32)), pa.array(count.astype(np.int32)),
                                   pa.array(anchors[lowest[heads]].view(np.int64)),
                                   pa.array(runs.hashes(first, first + count + width - 1).view(np.int64))],
                                  ["doc_id", "print", "start", "count", "anchor", "span"])
    return run


def _windows(width: int):
    """The windows of the spans listed in ``open``, one row each."""
    def run(batches):
        for batch in slices(batches):
            words, starts = word_hashes(batch["text"], EXACT)
            spans, sizes = batch["open"].flatten(), pc.list_value_length(batch["open"]).to_numpy()
            first, count = (spans.field(k).to_numpy() for k in (0, 1))
            doc = np.repeat(np.repeat(np.arange(batch.num_rows), sizes), count)
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = starts[doc] + start
            yield pa.record_batch([batch["doc_id"].take(pa.array(doc)), batch["print"].take(pa.array(doc)), pa.array(start.astype(np.int32)),
                                   pa.array(Runs(words).hashes(at, at + width).view(np.int64))], ["doc_id", "print", "start", "window"])
    return run


def _without(text: str, first: np.ndarray, count: np.ndarray, width: int) -> tuple[str, int]:
    """The text without the words of some runs of windows, and how many words these are."""
    data = text.encode()
    at = np.array([m.start() for m in WORD.finditer(data)] + [len(data)])
    change = np.zeros(len(at), np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count + width - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    if gone.all():
        return "", len(gone)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    kept = [data[at[a]:at[b]] for a, b in zip(edges[::2], edges[1::2])]
    return (data[:at[0]] + b"".join(kept)).decode(), int(gone.sum())


def _removed(runs: str, count: str, width: int):
    """Texts without the windows listed in column ``runs``, and the words these had."""
    def run(batches):
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), [0] * batch.num_rows
            for row in np.flatnonzero(batch[runs].is_valid().to_numpy(zero_copy_only=False)).tolist():
                found = batch[runs][row].values
                texts[row], removed[row] = _without(texts[row], found.field(0).to_numpy(), found.field(1).to_numpy(), width)
            names = [n for n in batch.schema.names if n != runs]
            yield pa.record_batch([*(pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names),
                                   pa.array(removed, pa.int64())], [*names, count])
    return run


def _known(rows: DataFrame, key: str) -> DataFrame:
    """The first document of each value of ``key`` that several documents have."""
    held = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return held.where("first < last").drop("last")


def drop_repeated_passages(docs: DataFrame, min_words: int = 30, count: str = "removed_words") -> DataFrame:
    """``docs`` with repeated passages left in the first document only.

    A passage is a run of ``min_words`` words or more that a document with a
    smaller ``doc_id`` has too, wherever it begins or ends and however often it
    occurs. All rows and columns stay; ``text`` shrinks, down to an empty text
    for a full copy, and the column named ``count`` tells by how many words.
    Null texts and rows without an id are left alone. Repeated rows are one
    document; different texts under one id are parts of one and lose nothing to
    each other.
    """
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print bigint, start int"
    doc = ["doc_id", "print"]
    runs, own_id, own_print = (unused(docs, name) for name in ("_found", "_id", "_print"))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("print"), "text")
    spans = stored(texts.mapInArrow(_spans(min_words), f"{kind}, count int, anchor bigint, span bigint"), "spans")
    # Tables of keys are stored, so that a join can split the rows of a very common one.
    anchors = stored(spans.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                                 (F.min("span") != F.max("span")).alias("several"))
                     .where("first < last").select("anchor", "several"), "anchors")
    shared = stored(spans.join(anchors, "anchor").drop("anchor"), "shared")
    told = shared.join(stored(_known(shared, "span"), "known"), "span", "left")
    told = stored(told.withColumn("known", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)))
                  .where("known OR several").select(*doc, "start", "count", "known"), "told")
    still_open = (told.where("NOT known").groupBy(*doc).agg(F.collect_set(F.struct("start", "count")).alias("open")))
    windows = stored(texts.join(still_open, doc).mapInArrow(_windows(min_words), f"{kind}, window bigint"), "windows")
    single = windows.join(stored(_known(windows, "window"), "repeated"), "window").where("first < doc_id")
    found = (told.where("known").select(*doc, "start", "count").unionByName(single.select(*doc, "start", F.lit(1).alias("count")))
             .groupBy(*doc).agg(F.collect_set(F.struct("start", "count")).alias(runs)).withColumnsRenamed({"doc_id": own_id, "print": own_print}))
    whole = docs.join(found, (F.col("doc_id") == F.col(own_id)) & (F.xxhash64("text") == F.col(own_print)), "left")
    schema = T.StructType([*docs.schema.fields, T.StructField(count, T.LongType())])
    return whole.select(*docs.columns, runs).mapInArrow(_removed(runs, count, min_words), schema)


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """All documents, each repeated passage of 30 words or more kept once."""
    from starforge.sources.tables import read_table

    return drop_repeated_passages(read_table(spark, data_dir, "documents"))
