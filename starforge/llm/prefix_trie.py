"""A trie of conversations: which of them begin alike, and what sharing saves.

Identical conversations collapse into one weighted sequence each, with a list of
the conversations that it stands for. Sequences that are the beginning of a
longer one are dropped by an anti-join, which leaves the leaves. The prefixes of
the weighted sequences, summed up, are the nodes.

A node is known by a 128-bit hash of its turns and their places. Only hashes and
lengths are moved between tasks, never texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import stored

# Conversations in one block of an end list, at most.
BLOCK = 1024


def _hashed(*columns: Column) -> Column:
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def turn_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation and ``depth`` the node of its first ``depth`` turns.

    Also gives the ``parent`` node, and in ``before`` and ``upto`` how many
    characters of text stand before the node's last turn and up to its end.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("later"), "turn", _hashed(role, text).alias("said"), F.length(text).cast("long").alias("chars"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("later"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
                                  F.lit(None).cast(rows.schema["said"].dataType).alias("said"), F.lit(0).cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy("later", F.asc_nulls_first("turn"), "said", "chars")
    placed = roots.unionByName(rows).withColumn("depth", F.row_number().over(in_order) - 1)
    placed = placed.withColumn("step", F.when(F.col("depth") > 0, _hashed("depth", "said.a", "said.b")))
    placed = placed.withColumn("step", F.coalesce("step", F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    told = placed.select("conv_id", "depth", "step", "chars", F.sum("chars").over(so_far).alias("upto"),
                         *(F.expr(f"bit_xor(step.{c})").over(so_far).alias(c) for c in ("a", "b")))
    return told.select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("a").bitwiseXOR(F.col("step.a")).alias("a"),
                                            F.col("b").bitwiseXOR(F.col("step.b")).alias("b"))).alias("parent"),
        (F.col("upto") - F.col("chars")).alias("before"), "upto")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at them.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in the order of ``turn``, a missing one first, equal
    ones in an order that their contents decide; repeated rows are repeated
    turns. A null role or text is empty, and rows without a ``conv_id`` are left
    out. ``conversations`` may name further ones that have no turns.

    Per node: ``node`` and ``parent``, its ``depth`` and its smallest
    ``conv_id``, which holds its text; ``n_convs`` that begin with it,
    ``n_children``, ``n_leaves`` below it (itself, if it has no child), and
    ``saved``: the characters that need no second reading if every conversation
    below it shares its beginnings. Per block of an end list: ``node``,
    ``block`` and ``conv_ids``, both ascending. Without conversations, both are
    empty.
    """
    prefixes = stored(turn_prefixes(turns, conversations), "prefixes")
    whole = prefixes.groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("node"), F.max("depth").alias("turns"), F.max("upto").alias("chars"))
    whole = stored(whole, "conversations")
    ends = whole.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    sequences = whole.groupBy("node", "turns", "chars").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"))

    paths = prefixes.join(sequences.drop("node"), "conv_id")
    longer = paths.where("depth < turns").select("node").distinct()
    leaves = sequences.join(longer, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The smallest conversation of a node is also that of all nodes below it on
    # its own path. Each node so counts once, from where such a path branches off.
    owner = paths.groupBy("node").agg(F.min(F.struct("conv_id", "depth", "before")).alias("o")).select("o.*")
    branches = owner.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("own"))
    paths = paths.join(leaves, "conv_id", "left").join(branches, "conv_id", "left")

    own_from = F.coalesce(F.col("own.depth"), F.col("turns") + 1)
    own_before = F.coalesce(F.col("own.before"), F.col("chars"))
    child = (F.col("depth") < F.col("turns")) & (F.col("depth") + 1 >= own_from)
    once = F.col("chars") - F.greatest("before", own_before)
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("chars") - F.col("before")) - once).alias("saved"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's conversations, comma-joined, read block by block."""
    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, digest.hexdigest())])

    def rows(done):
        a, b, told = zip(*done) if done else ((), (), ())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(told, pa.string())], ["a", "b", "ends_sha256"])

    texts = ends.select("node.a", "node.b", "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    in_turn = texts.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
    return in_turn.mapInArrow(run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie with each node named by its smallest conversation and its depth."""
    nodes, ends = conversation_trie(turns, conversations)
    nodes = stored(nodes, "trie")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    no_ends = hashlib.sha256(b"").hexdigest()
    return (nodes.join(end_digests(ends), "node", "left").join(above, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(no_ends)).alias("ends_sha256")))
