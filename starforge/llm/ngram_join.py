"""Documents joined on the Jaccard similarity of their word n-grams.

The join is a sparse matrix product, documents by n-grams times its own
transpose, taken in blocks:

1. Documents with equal n-gram sets become one row of the matrix.
2. The matrix is dealt out by blocks of n-grams. Each block drops the n-grams
   of a single document, which add nothing to any overlap. Very common n-grams,
   counted beforehand, are known to be shared; their cells are dealt out by
   documents, so no block grows with them. A document that
   keeps fewer n-grams than the least overlap its size allows goes too, and
   what remains is small: documents with near copies.
3. Two documents can only be linked if they share one of their rarest
   n-grams, so many that the others can't reach the least overlap. Such
   sharing splits the documents into families.
4. In a family, each document is first held against the smallest one. Only
   those not linked with it need the product with the others; it runs in
   blocks of a fixed number of documents.

The work on a family of near copies so grows with its size times the number
of its members that aren't close to its first one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import components
from starforge.llm.storage import stored
from starforge.llm.words import SPACED, full_windows, mix, slices, window_hashes, word_hashes

# Text behind one block of n-grams, and documents on a side of a product.
BLOCK_BYTES = 1 << 20
BLOCK_DOCS = 512
COLUMNS = 4096

# An n-gram is counted where this many documents of one slice of texts hold it,
# and very common from so many documents on, or more if there were too many of them.
COUNTED = 8
COMMON = 4096
MOST_COMMON = 1_000_000


def gram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: the texts' positions, ascending, and hashes."""
    hashes, starts = word_hashes(texts, SPACED)
    counts = np.diff(starts)
    whole = full_windows(starts, width)
    docs = [np.repeat(np.arange(len(texts)), counts)[:len(whole)][whole]]
    grams = [window_hashes(hashes, width)[whole]]
    for n in range(1, width):  # a text of fewer words is one n-gram
        at = np.flatnonzero(counts == n)
        docs.append(at)
        grams.append(window_hashes(hashes, n)[starts[:-1][at]] if len(at) else np.zeros(0, np.uint64))
    docs, grams = np.concatenate(docs), np.concatenate(grams)
    order = np.lexsort((grams, docs))
    docs, grams = docs[order], grams[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (grams[1:] != grams[:-1])
    return docs[new], grams[new]


def _profiles(width: int):
    """Size and digests of each document's set; then n-grams that recur in a slice, with their documents."""
    def run(batches):
        for batch in slices(batches):
            docs, grams = gram_sets(batch["text"], width)
            sizes = np.bincount(docs, minlength=batch.num_rows)
            totals = np.zeros((2, batch.num_rows), np.uint64)
            if len(docs):
                at, first = np.flatnonzero(sizes), np.concatenate([[0], np.cumsum(sizes[sizes > 0])[:-1]])
                totals[0, at] = np.add.reduceat(mix(grams), first)
                totals[1, at] = np.bitwise_xor.reduceat(mix(grams + np.uint64(1)), first)
            found, held = np.unique(grams, return_counts=True)
            found, held = found[held >= COUNTED].view(np.int64), held[held >= COUNTED].astype(np.int64)
            none, names = pa.nulls(len(found), pa.int64()), ["doc_id", "gram", "n", "d1", "d2"]
            yield pa.record_batch([batch["doc_id"], pa.nulls(batch.num_rows, pa.int64()), pa.array(sizes.astype(np.int64)),
                                   *(pa.array(t.view(np.int64)) for t in totals)], names)
            yield pa.record_batch([none, pa.array(found), pa.array(held), none, none], names)
    return run


def _dealt(width: int, blocks: int, sent):
    """Rows of packed (document, n-gram) cells, one for each block of n-grams and slice of texts.

    Blocks from ``blocks`` on hold the very common n-grams of whole slices, each
    as its place among them below its level of commonness.
    """
    def run(batches):
        common, levels = sent.value
        for batch in slices(batches):
            # Of equal texts the one with the smallest id stands for all.
            batch = batch.take(pa.array(np.argsort(batch["doc_id"].to_numpy(), kind="stable")))
            texts = pa.array(batch["text"]).dictionary_encode().indices.to_numpy(zero_copy_only=False)
            batch = batch.take(pa.array(np.sort(np.unique(texts, return_index=True)[1])))
            docs, grams = gram_sets(batch["text"], width)
            if not len(docs):
                continue
            ids = batch["doc_id"].to_numpy()
            block, keys = grams % np.uint64(blocks), grams // np.uint64(blocks)
            if len(common):
                place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                known = common[place] == grams
                block[known] = np.uint64(blocks) + mix(ids[:1].astype(np.uint64))[0] % np.uint64(blocks)
                keys[known] = levels[place[known]] << np.uint64(42) | place[known].astype(np.uint64)
            block = block.astype(np.uint16 if blocks < 32768 else np.int64)
            order = np.argsort(block, kind="stable")
            block, keys, own = block[order], keys[order], ids[docs[order]]
            base = int(own.min())
            own = (own - base).astype(np.uint32 if int(own.max()) - base < 1 << 32 else np.uint64)
            cells = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.record_batch([
                pa.array([int(block[a]) for a, _ in spans], pa.int64()), pa.array([base] * len(spans), pa.int64()),
                pa.array([own[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([cells[a:b].tobytes() for a, b in spans], pa.binary())], ["block", "base", "docs", "keys"])
    return run


def _shared(blocks: int):
    """The cells of one block whose n-gram occurs in two documents or more.

    The highest bits of a returned n-gram tell how common it is, so that its
    numeric order puts rare ones first.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids, keys = [], []
        for base, docs, cells in zip(group["base"], group["docs"], group["keys"]):
            n = len(cells) // 6
            wide = np.zeros((n, 8), np.uint8)
            wide[:, :6] = np.frombuffer(cells, np.uint8).reshape(n, 6)
            keys.append(wide.reshape(-1).view("<u8"))
            ids.append(np.frombuffer(docs, np.uint32 if len(docs) == 4 * n else np.uint64).astype(np.int64) + base)
        ids, keys = np.concatenate(ids), np.concatenate(keys)
        if group["block"].iloc[0] >= blocks:
            grams = keys >> np.uint64(42) << np.uint64(58) | keys & np.uint64((1 << 42) - 1)
            return pd.DataFrame({"doc_id": ids, "gram": grams.view(np.int64)})
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])
        ids, keys = ids[new], keys[new]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        found = np.diff([*starts, len(keys)])
        keep = np.repeat(found > 1, found)
        grams = mix(keys[keep] * np.uint64(blocks) + np.uint64(group["block"].iloc[0])) >> np.uint64(6)
        common = np.log2(np.repeat(found, found)[keep]).astype(np.uint64) << np.uint64(58)
        return pd.DataFrame({"doc_id": ids[keep], "gram": (common | grams).view(np.int64)})
    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets: a matrix product summed over blocks of columns."""
    cells = np.concatenate([*left, *right])
    _, column = np.unique(cells, return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part[:len(left)] @ part[len(left):].T
    return total.astype(np.int64)


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what ``linked`` connects, at most one for each document."""
    edges, open_left, open_right = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for root in range(len(left)):
        queue = [root] if open_left[root] else []
        open_left[root] = False
        while queue:
            i = queue.pop()
            for j in np.flatnonzero(linked[i] & open_right):
                open_right[j] = False
                edges.append((left[i], right[j]))
                more = np.flatnonzero(linked[:, j] & open_left)
                open_left[more] = False
                edges += [(left[k], right[j]) for k in more]
                queue += more.tolist()
    return edges


def _products(percent: int):
    """Links within one pair of blocks of a family."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        one = group[group["side"] == group["x"]]
        two = group[group["side"] == group["y"]]
        if not len(one) or not len(two):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        common = overlaps(list(one["grams"]), list(two["grams"]))
        sizes = one["n"].to_numpy()[:, None] + two["n"].to_numpy()[None, :]
        edges = _forest(100 * common >= percent * (sizes - common), one["doc"].to_numpy(), two["doc"].to_numpy())
        return pd.DataFrame(edges, columns=["a", "b"], dtype=np.int64)
    return run


def _first_grams(sets: DataFrame, percent: int) -> DataFrame:
    """So many first n-grams of each set that two linked sets, in the same order, share one of them."""
    needed = f"({percent} * n + 99) div 100"
    return sets.selectExpr("doc", f"explode(slice(grams, 1, greatest(0, size(grams) - {needed} + 1))) AS gram")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges between documents, enough to connect all that links connect."""
    rarest = _first_grams(sets, percent)
    first = rarest.groupBy("gram").agg(F.min("doc").alias("hub"), F.count("*").alias("found")).where("found > 1")
    families = components(rarest.join(first, "gram").select("doc", "hub").where("doc != hub").distinct())
    families = families.select(F.col("node").alias("doc"), F.col("component").alias("family"))
    hubs = sets.select(F.col("doc").alias("family"), F.col("n").alias("hub_n"), F.col("grams").alias("hub_grams"))
    held = (sets.join(families, "doc").where("doc != family").join(hubs, "family")
            .withColumn("common", F.size(F.array_intersect("grams", "hub_grams")))
            .withColumn("near", F.expr(f"100 * common >= {percent} * (n + hub_n - common)"))
            .drop("hub_grams", "hub_n", "common"))
    held = stored(held, "families")

    # Members near the first one are connected already; the others meet everyone.
    parts = (held.groupBy("family").agg(F.count_if(~F.col("near")).alias("far"), F.count_if("near").alias("close"))
             .where("far > 0 AND far + close > 1")
             .selectExpr("family", f"(far + {BLOCK_DOCS - 1}) div {BLOCK_DOCS} AS far",
                         f"(close + {BLOCK_DOCS - 1}) div {BLOCK_DOCS} AS close"))
    sided = held.join(parts, "family").withColumn(
        "side", F.expr("IF(near, far + pmod(xxhash64(doc), close), pmod(xxhash64(doc), far))"))
    pairs = sided.withColumn("other", F.explode(F.expr(
        "sequence(0L, IF(near, far, far + close) - 1)"))).selectExpr(
        "family", "least(side, other) AS x", "greatest(side, other) AS y", "side", "doc", "n", "grams")
    # Dealt out by all three, or the join above would leave a whole family in one task.
    found = (pairs.repartition("family", "x", "y").groupBy("family", "x", "y")
             .applyInPandas(_products(percent), "a long, b long"))
    return held.where("near").selectExpr("doc AS a", "family AS b").unionAll(found)


def _common(counted: DataFrame, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Very common n-grams, ascending, at most ``MOST_COMMON``, and the logarithms of their documents' number."""
    least = max(COMMON, cells // MOST_COMMON + 1)
    rows = counted.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
    grams = np.array([r["gram"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.log2(np.array([r["n"] for r in rows], float)).astype(np.uint64)[order]


def ngram_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Classes of documents linked by similar n-gram sets.

    Words end at ASCII white space, A-Z count as a-z. A document's set holds
    its distinct runs of ``width`` words; one of fewer words is one run. Two
    documents link if the Jaccard similarity of their sets is ``percent`` / 100
    or more, and links connect further. No link between different sets is lost.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    one row for each ``doc_id``: ``n_shingles``, the size of its set, and
    ``component_id``, the smallest ``doc_id`` of its class. A text that is
    null or without words has an empty set and a class of its own. Repeated
    rows count once; different texts under one id count as one document that
    has the n-grams of all and the size of the largest. Rows without an id
    are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    told = stored(docs.mapInArrow(_profiles(width), "doc_id long, gram long, n long, d1 long, d2 long"), "profiles")
    profiles = stored(told.where("gram IS NULL").groupBy("doc_id").agg(F.max(F.struct("n", "d1", "d2")).alias("p"))
                      .select("doc_id", "p.*"), "sizes")
    classes = profiles.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("doc"), F.count("*").alias("found"))
    # Stored, so that the join below can split the rows of a large class.
    classes = stored(classes.where("found > 1").drop("found"), "classes")
    members = stored(profiles.join(classes, ["n", "d1", "d2"], "left")
                     .select("doc_id", "n", F.coalesce("doc", "doc_id").alias("doc")), "members")

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    total = told.where("gram IS NULL").agg(F.sum("n")).first()[0] or 0
    common = docs.sparkSession.sparkContext.broadcast(_common(told.where("gram IS NOT NULL"), total))
    cells = (docs.mapInArrow(_dealt(width, blocks, common), "block long, base long, docs binary, keys binary")
             .groupBy("block").applyInPandas(_shared(blocks), "doc_id long, gram long"))
    # The smallest id of a class is dealt out in any case, so its row is enough.
    sets = (cells.groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.collect_list("gram"))).alias("grams")).join(members, "doc_id")
            .where(F.expr(f"doc = doc_id AND 100 * size(grams) >= {percent} * n")).select("doc", "n", "grams"))
    joined = components(_links(stored(sets, "sets"), percent))
    return (members.join(joined.withColumnRenamed("node", "doc"), "doc", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five words, similarity of 0.75."""
    from starforge.sources.tables import read_table

    return ngram_classes(read_table(spark, data_dir, "documents"))
