"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import SPACED, slices, split_words

# Words whose ids a Python worker remembers, at most; then it starts anew.
REMEMBERED = 1_000_000
# Full stops or commas at the end of a word. Other capitals than A-Z are left out:
# in lower case, some become several characters.
_STOPS = r"([A-Z\p{Ll}\p{Lo}\p{N}])([.,]+)(\s|$)"
# Stands between words that are encoded together.
_BETWEEN = "\x01"


class _WordIds:
    """Token ids of words, each distinct word encoded once.

    For tokenizers that lower-case texts, drop white space and end a token at
    it, and take punctuation apart from words. A text's ids are then those of
    its words in a row, and "Word," has those of "word" and ",".
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        if self._encoded("Some Words, split.\nÉté.") != self._encoded("some words , split . Été ."):
            raise ValueError(f"{path} does not lower-case texts and split them at white space and punctuation")
        self.between = self._encoded(_BETWEEN)
        self.forget()

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.row, self.size, self.start, self.ids = {}, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if len(self.between) == 1:
            together = [f" {_BETWEEN} ".join([*words[i:i + 1000], ""]) for i in range(0, len(words), 1000)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(together, add_special_tokens=False)])
            ends = ids == self.between[0]
            # A word may hold the mark itself.
            if ends.sum() == len(words):
                return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1
        each = [self._encoded(w) for w in words]
        return np.concatenate([np.array(e, np.uint32) for e in each]), np.array([len(e) for e in each])

    def learn(self, words: list[str]) -> None:
        if len(self.row) + len(words) > REMEMBERED:
            self.forget()
        new = [w for w in words if w not in self.row]
        if not new:
            return
        ids, size = self._encode_words(new)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids])
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row with ``end_id`` after each text, and where the texts start (with the end last)."""
        words, starts = split_words(pc.replace_substring_regex(texts, _STOPS, r"\1 \2\3"), SPACED)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        rows = np.fromiter(map(self.row.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        size = self.size[rows]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[rows] - before[:-1], size) + np.arange(before[-1])]
        ends = before[starts] + np.arange(len(starts))
        whole = np.full(len(ids) + len(texts), end_id, np.uint32)
        kept = np.ones(len(whole), bool)
        kept[ends[1:] - 1] = False
        whole[kept] = ids
        return whole, ends


_loaded: dict[str, _WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, most: int, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Each document's token ids and ``end_id``, cut where ``most`` is exceeded.

    Takes ``doc_id`` and ``text`` (null: empty); ``tokenizer`` is the path of
    a tokenizer file that every executor can read. Returns per piece
    ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` and, ``with_ids``, the ``ids`` as little-endian
    32-bit integers.
    """
    def run(batches):
        known = _loaded.get(tokenizer) or _loaded.setdefault(tokenizer, _WordIds(tokenizer))
        for batch in slices(batches):
            ids, ends = known.encode(batch["text"], end_id)
            data = ids.astype("<u4").tobytes()
            sizes = np.diff(ends)
            pieces = -(-sizes // most)
            doc = np.repeat(np.arange(batch.num_rows), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * most
            length = np.minimum(sizes[doc] - start, most)
            at = 4 * (ends[doc] + start)
            cut = [data[a:b] for a, b in zip(at, at + 4 * length)]
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(c) for c in cut], pa.int64())]
            yield pa.record_batch(columns + [pa.array(cut, pa.binary())] * with_ids, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
