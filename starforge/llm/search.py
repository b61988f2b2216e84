"""Ranked lexical search: the best documents for each text of a query set.

Documents of equal length weigh a term alike, so the index puts documents with
one length normaliser into one stratum. Inside a stratum a term's documents are
listed by how often they hold it, and what such a count is worth is worked out
once for all of them. The largest count of each term bounds what any document
of the stratum can score; strata are visited by falling bounds until the rest
cannot reach the best documents found so far.

Each task ranks its own documents, and the best of all tasks are merged. No
group of documents gathers in one place, whatever their lengths are.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.words import ALNUM, slices, split_words
from starforge.sources.tables import read_table

# Text of the queries that one pass over the documents answers, in bytes.
# A larger set is answered in several passes.
QUERY_BYTES = 8 << 20
# Entries of the index that a task ranks at once.
SHARD_ENTRIES = 4_000_000
# Stands for a missing doc_id inside tasks.
_NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A set of query texts: all their terms, and each text's terms with their counts."""
    ids: pa.Array
    terms: pa.Array
    starts: np.ndarray
    term: np.ndarray
    count: np.ndarray


def read_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    words, starts = split_words(texts, ALNUM)
    coded = words.dictionary_encode()
    text, term, count = _counted(coded.indices.to_numpy(), starts, len(coded.dictionary))
    return Queries(ids, coded.dictionary, np.searchsorted(text, np.arange(len(texts) + 1)), term, count)


def _counted(terms: np.ndarray, starts: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms and their counts, from its terms in a row (-1: left out)."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    known = terms >= 0
    pairs, count = np.unique(text[known] * max(n_terms, 1) + terms[known], return_counts=True)
    return pairs // max(n_terms, 1), pairs % max(n_terms, 1), count


def index_documents(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document its number of terms, ``n``, and how often it holds each of ``terms``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. ``entries`` holds pairs of 32-bit integers, a position in ``terms``
    and its count. A null text has no terms.
    """
    def run(batches):
        for batch in slices(batches):
            words, starts = split_words(batch["text"], ALNUM)
            coded = words.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, terms), -1).to_numpy(zero_copy_only=False)
            found = place[coded.indices.to_numpy()] if len(place) else np.zeros(0, np.int64)
            doc, term, count = _counted(found, starts, len(terms))
            data = np.column_stack([term, count]).astype("<u4").tobytes()
            ends = 8 * np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch["doc_id"], pa.array(np.diff(starts).astype(np.int64)),
                                   pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                                  ["doc_id", "n", "entries"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, entries binary")


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (term, count) entries of an index column, and how many each document has."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // 8
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, 2), sizes


def documents_per_term(index: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term, summed inside the tasks first."""
    def run(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_entries(batch["entries"])[0][:, 0], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "docs"])

    counts = index.select("entries").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    out = np.zeros(n_terms, np.int64)
    for row in counts.collect():
        out[row["term"]] = row["docs"]
    return out


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several runs, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Strata:
    """Some documents' entries, ordered by term, stratum and count."""

    def __init__(self, doc_ids: np.ndarray, norm: np.ndarray, entries: np.ndarray, sizes: np.ndarray, n_terms: int):
        self.doc_ids = doc_ids
        norms, stratum_of = np.unique(norm, return_inverse=True)
        self.n = len(norms)
        doc = np.repeat(np.arange(len(doc_ids)), sizes)
        term, count, stratum = entries[:, 0].astype(np.int64), entries[:, 1].astype(np.int64), stratum_of[doc]
        order = np.lexsort((count, term * self.n + stratum))
        self.doc, term, count, stratum = doc[order], term[order], count[order], stratum[order]
        # A list holds the documents of one stratum with one count of one term.
        place = term * self.n + stratum
        first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(count, prepend=-1))
        self.first, self.size = first, np.diff(first, append=len(place))
        self.stratum, count = stratum[first], count[first]
        self.impact = (1_000_000_000 * count) // (1000 * count + 8 * norms[self.stratum])
        self.largest = np.diff(place[first], append=-1) != 0
        self.of_term = np.searchsorted(term[first], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray):
        """Merge the ``k`` best documents for weighted terms into those found before."""
        sizes = self.of_term[terms + 1] - self.of_term[terms]
        lists = _ragged(self.of_term[terms], sizes)
        worth = np.repeat(weights, sizes) * self.impact[lists]
        bound = np.zeros(self.n, np.int64)
        top = self.largest[lists]
        np.add.at(bound, self.stratum[lists[top]], worth[top])
        visits = np.argsort(-bound, kind="stable")
        turn = np.empty(self.n, np.int64)
        turn[visits] = np.arange(self.n)
        turn = turn[self.stratum[lists]]
        total = np.zeros(len(self.doc_ids), np.int64)
        at, step = 0, 1
        while at < self.n and bound[visits[at]] > 0 and (len(scores) < k or bound[visits[at]] >= scores[-1]):
            now = (turn >= at) & (turn < at + step)
            docs = self.doc[_ragged(self.first[lists[now]], self.size[lists[now]])]
            np.add.at(total, docs, np.repeat(worth[now], self.size[lists[now]]))
            found = np.unique(docs)
            found = found[total[found] >= (scores[-1] if len(scores) == k else 1)]
            if len(found) > k:
                found = found[total[found] >= np.partition(total[found], -k)[-k]]
            scores, ids = np.concatenate([scores, total[found]]), np.concatenate([ids, self.doc_ids[found]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            at, step = at + step, 2 * step
        return scores, ids


def _rank(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best documents of each query: ``query`` (its position), ``doc_id``, ``score``."""
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = documents_per_term(index, len(queries.terms))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
    sent = index.sparkSession.sparkContext.broadcast((queries.starts, queries.term, queries.count * weight[queries.term]))

    def run(batches):
        starts, term, worth = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(starts) - 1)
        waiting, n_waiting = [], 0

        def visit():
            entries, sizes = map(np.concatenate, zip(*(_entries(b["entries"]) for b in waiting)))
            n = np.concatenate([b["n"].to_numpy() for b in waiting])
            ids = np.concatenate([pc.fill_null(b["doc_id"], _NO_ID).to_numpy() for b in waiting])
            strata = Strata(ids, 25 + (75 * n * n_docs) // max(n_terms, 1), entries, sizes, len(held))
            for q, (a, b) in enumerate(zip(starts, starts[1:])):
                best[q] = strata.best(term[a:b], worth[a:b], k, *best[q])

        for batch in batches:
            waiting.append(batch)
            n_waiting += batch["entries"].nbytes // 8
            if n_waiting > SHARD_ENTRIES:
                visit()
                waiting, n_waiting = [], 0
        if waiting:
            visit()
        ids = np.concatenate([b[1] for b in best])
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(b[0]) for b in best])),
                               pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([b[0] for b in best]))],
                              ["query", "doc_id", "score"])

    ranked = index.mapInArrow(run, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text of ``items``.

    Takes ``docs`` with ``doc_id`` and ``text`` and ``items`` with ``item_id``
    and ``text``; other columns are ignored. Returns ``item_id``, ``rank`` from
    1, ``doc_id`` and ``score``. Only documents with a positive score are
    ranked, equal scores by ``doc_id``. An item without terms, or with terms
    that no document holds, has no rows. Repeated items count once; items that
    share an id but not a text are ranked each by itself. Repeated documents
    are ranked each, one without an id last among equals.

    Every document is searched. The items are held by every task, so a set of
    more than ``QUERY_BYTES`` of text is answered in parts.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length(F.col("text"))), F.lit(0))).first()[0]
    parts = -(-size // QUERY_BYTES) or 1
    ranked = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        texts = own["text"].combine_chunks()
        queries = read_queries(own["item_id"].combine_chunks(), texts)
        index = stored(index_documents(docs, queries.terms), "search-index")
        names = own.append_column("query", pa.array(np.arange(own.num_rows))).select(["query", "item_id"])
        names = docs.sparkSession.createDataFrame(names)
        best = stored(_rank(index, queries, k).join(F.broadcast(names), "query").select(
            F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score"), "search-result")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to see what the corpus knows of it."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
