"""Words of many texts at once, as flat numpy arrays.

A batch of texts is one buffer of UTF-8 bytes.  Words are the runs of bytes
that are not a space or one of the controls 0x09 to 0x0D, with A-Z folded to
a-z; other letters stay as they are.  Every word gets a 64-bit hash, computed
for all words of the batch in a few passes over the buffer, so no Python
object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Largest number of text bytes turned into arrays at once.  Longer batches are
#: cut between texts; a single longer text is still taken whole.
BLOCK_BYTES = 2 << 20

_RNG = np.random.default_rng(20_240_607)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash's multiplier and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _STEP), ("down", _BACK)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def blocks(texts: pa.Array):
    """Cut an array of texts into (first, last) ranges of about BLOCK_BYTES bytes."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last
        first = last


def large_texts(column) -> pa.Array:
    """One large-string array of a column; null texts become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has.

    ``texts`` is a large-string array without nulls.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    cuts = ends - ends[0]
    gap = _SPACE[data]
    # A word starts at a non-space byte after a space or at the start of a text.
    after = np.empty(size, bool)
    after[0] = True
    after[1:] = gap[:-1]
    after[cuts[:-1][cuts[:-1] < size]] = True
    starts = np.flatnonzero(after & ~gap)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    up, down = _powers(size)
    value = _BYTE[data]
    value *= up[:size]
    value[gap] = 0
    # Spaces add nothing, so a word's sum runs up to the next word's start.
    sums = np.add.reduceat(value, starts)
    sums *= down[starts]
    return mix(sums), np.diff(np.searchsorted(starts, cuts))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and how many each text has.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    length = np.repeat(np.minimum(counts, width), n)
    out = length.astype(np.uint64)
    for i in range(width):
        nxt = words[np.minimum(first + i, max(len(words) - 1, 0))]
        out = np.where(i < length, mix(out * _STEP + nxt), out)
    return out, n
