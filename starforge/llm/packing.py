"""Best-fit decreasing: pieces of text packed into training sequences.

The longest piece goes first, always into the open sequence with the least
room that still takes it. A segment tree over the possible amounts of room
finds that in logarithmic time. Pieces of one length are alike, so the plan
places them in runs: it needs only the number of pieces of each length, however
many documents there are, and each piece then looks up its own place.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored
from starforge.llm.tokens import token_pieces

PIECES_PER_GROUP = 20_000
LEAST_GROUPS = 64


class RoomTree:
    """Open sequences by the room they have left; finds the tightest fit."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.width)
        self.open: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, there: bool) -> None:
        node = room + self.width
        self.any[node] = there
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences, numbered from ``first``, have ``room`` left."""
        if room and count:
            self.open.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        """Remove a run of sequences with exactly this room."""
        runs = self.open[room]
        run = runs.pop()
        if not runs:
            self._mark(room, False)
        return run

    def tightest(self, size: int) -> int | None:
        """The least room of ``size`` or more that an open sequence has."""
        node = size + self.width
        while not self.any[node]:
            while node & 1:  # a right child: what is larger lies further up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.width


def plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in runs.

    A run ``(length, first, last, sequence, each, offset)`` holds the pieces of
    that length numbered ``first`` to ``last``: ``each`` of them go into every
    sequence from ``sequence`` on, one behind the other from ``offset``.
    """
    tree, used, runs = RoomTree(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, used, -(-(total - done) // (capacity // length))
                used += count
            else:
                first, count = tree.take(room)
            # A sequence stays the tightest fit until it takes no further piece.
            each = room // length
            filled, rest = divmod(min(total - done, count * each), each)
            runs.append((length, done, done + filled * each + rest - 1, first, each, capacity - room))
            tree.add(room - each * length, first, filled)
            if rest:
                tree.add(room - rest * length, first + filled, 1)
            untouched = filled + bool(rest)
            tree.add(room, first + untouched, count - untouched)
            done += filled * each + rest
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` and should be stored, as
    it is read twice; other columns stay. Sequences are gapless from offset 0.
    """
    groups = max(LEAST_GROUPS, pieces.count() // PIECES_PER_GROUP)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = pieces.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    runs = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)
    schema = "length long, _first long, _last long, _sequence long, _each long, _offset long"
    runs = pieces.sparkSession.createDataFrame(runs, schema)
    before = counts.select("length", "_group", F.expr("sum(_n) OVER (PARTITION BY length ORDER BY _group) - _n").alias("_before"))
    ranked = pieces.withColumn("_rank", F.expr("row_number() OVER (PARTITION BY length, _group ORDER BY doc_id, piece) - 1"))
    ranked = ranked.join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan's size depends on the capacity alone: some runs for each length.
    placed = ranked.alias("p").join(F.broadcast(runs).alias("r"), F.expr(
        "p.length = r.length AND p._rank BETWEEN r._first AND r._last"))
    return placed.select(*(f"p.{c}" for c in pieces.columns if c != "_group"),
                         F.expr("_sequence + (_rank - _first) div _each").alias("sequence_id"),
                         F.expr("_offset + (_rank - _first) % _each * p.length").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; a null text is empty and yields the end
    token alone, repeated rows are packed as often as they occur, and an
    empty table gives no rows. Returns the pieces of
    :func:`starforge.llm.tokens.token_pieces` with their places.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ids of each sequence: ``sequence_id``, ``n_tokens`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts.length, 0L, (a, n) -> a + n)").alias("n_tokens"),
        F.expr("unhex(array_join(transform(parts, p -> hex(p.ids)), ''))").alias("ids"))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    from starforge.sources.tables import read_table

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer, with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
