"""Words of whole Arrow columns as 64-bit hashes, for use inside Spark tasks.

Splitting, counting and hashing run in Arrow and numpy over a slice of many
texts at once. A word's hash depends on its characters alone, so hashes made
by different tasks and runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Lower-cases A-Z; words end at ASCII white space.
SPACED = _LOWER
# Lower-cases A-Z; every other ASCII character than letters and digits ends a word.
ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWER)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about ``max_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def folded(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a 256-byte table to the ASCII characters of all texts; null becomes empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = data.slice(first, last - first).to_pybytes().translate(table) if last > first else b""
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets - first), pa.py_buffer(data)])


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and each text's first word position (with the end last)."""
    lists = pc.ascii_split_whitespace(folded(texts, table))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    return flat.filter(pa.array(real)), before[offsets - offsets[0]]


def word_hashes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`split_words`, with a 64-bit hash for each word."""
    words, starts = split_words(texts, table)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy()], starts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, by its first word's position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + hashes[k:k + n])
    return total


def full_windows(starts: np.ndarray, width: int) -> np.ndarray:
    """Marks the window positions whose ``width`` words lie in one text."""
    n = max(int(starts[-1]) - width + 1, 0)
    room = np.repeat(starts[1:], np.diff(starts))[:n]
    return np.arange(n) + width <= room
