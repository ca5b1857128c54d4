"""Token sequences of a fixed length packed from whole documents.

Only the histogram of lengths decides the packing, so it is planned on the
driver in bounded space.  Patterns of a few lengths that fill a sequence
exactly are enumerated, and non-negative least squares finds how often to
repeat each to use up the histogram.  The rounded patterns are taken, and what
is left is packed best-fit, longest first.  Documents are then numbered within
their length, in parallel, and look up their place in the plan.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import number_within, stored
from .tokens import blocks, large_texts

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(path: str):
    """A fast encoder with the vocabulary and ids of a byte-level BPE tokenizer file."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # In the file, printable bytes stand for themselves and the others for the letters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str):
    """A function from a text to its ids, for texts of any kind."""
    from functools import cache

    from tokenizers import Tokenizer

    fast, whole = byte_bpe(path), cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            # The fast encoder's pattern gives up on about a million white-space characters in a row.
            return whole().encode(text, add_special_tokens=False).ids

    return encode


def _patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Up to four lengths that fill a sequence exactly, zeros in unused places."""
    present = np.flatnonzero(counts[:size])
    common = present[np.argsort(-counts[present], kind="stable")][:24]
    fill = [np.zeros((0, 4), np.int64)]
    for extra in [(), *((a,) for a in common), *((a, b) for i, a in enumerate(common[:12]) for b in common[i:12])]:
        last = size - sum(extra) - present
        fits = last > 0
        fits[fits] = counts[last[fits]] > 0
        rows = np.zeros((int(fits.sum()), 4), np.int64)
        rows[:, 0], rows[:, 1] = present[fits], last[fits]
        rows[:, 2:2 + len(extra)] = extra
        fill.append(rows)
    return np.unique(np.sort(np.concatenate(fill), axis=1), axis=0)


def _repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares of the patterns' lengths against the histogram, by accelerated projected gradient."""
    used = patterns > 0
    uses = lambda x: np.bincount(patterns[used], np.repeat(x, used.sum(axis=1)), minlength=len(counts))
    pull = lambda r: np.where(used, r[patterns], 0).sum(axis=1)
    # The largest eigenvalue of the normal equations bounds the step.
    v = np.ones(len(patterns))
    for _ in range(20):
        v = pull(uses(v))
        top = np.linalg.norm(v)
        v /= top
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - pull(uses(y) - counts) / (1.05 * top))
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        y, x = new + (old - 1) / t * (new - x), new
    return x


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Best fit, longest first, over groups of sequences with equal contents."""
    room: dict[int, list[tuple[list[int], int]]] = {}
    free = np.zeros(size + 1, bool)
    for length in range(size, 0, -1):
        count = int(counts[length])
        while count:
            fitting = np.flatnonzero(free[length:])
            space = int(fitting[0]) + length if len(fitting) else size
            content, n = room[space].pop() if len(fitting) else ([], count)
            each = min(space // length, count)
            filled = min(n, count // each)
            if filled < n and len(fitting):
                room[space].append((content, n - filled))
            free[space] = bool(room.get(space))
            count -= filled * each
            rest = space - each * length
            room.setdefault(rest, []).append((content + [length] * each, filled))
            free[rest] = rest > 0
    return [group for groups in room.values() for group in groups]


def plan_packing(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """(lengths, repeats) of the sequences that hold ``counts[n]`` pieces of each length ``n`` up to ``size``.

    Patterns can take the short pieces that the long ones left over would need, so the
    repeats are rounded from several shares of their fit.  If each of these plans takes
    more sequences than best fit alone would, plans with fewer patterns are tried too.
    All pieces are packed best-fit only where no pattern repeats even once.
    """
    counts = np.asarray(counts, np.int64)
    patterns = _patterns(counts, size)
    repeats = _repeats(patterns, counts.astype(float)) if len(patterns) else np.zeros(0)
    order = np.argsort(-repeats, kind="stable")
    sequences = lambda plan: sum(n for _, n in plan)

    def rounded(share: float, chosen: np.ndarray) -> list[tuple[list[int], int]]:
        left, plan = counts.copy(), []
        for i in chosen:
            if share * repeats[i] < 1:
                break
            lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(share * repeats[i], *(left[lengths] // times)))
            if n:
                left[lengths] -= n * times
                plan.append((patterns[i][patterns[i] > 0].tolist(), n))
        return plan + _best_fit(left, size) if plan else []

    plain = _best_fit(counts, size)
    plans = [plan for share in (0.4, 0.7, 0.9, 1.0) if (plan := rounded(share, order))]
    if plans and min(map(sequences, plans)) > sequences(plain):
        fewer = [order[:16], order[:4], *order[:16, None]]
        plans += [plan for chosen in fewer for share in (0.05, 0.4, 1.0) if (plan := rounded(share, chosen))]
    return min(reversed(plans), key=sequences) if plans else plain


def _pieces(tokenizer: str, size: int):
    def run(batches):
        encode = token_ids(tokenizer)
        for batch in batches:
            texts = large_texts(batch.column(1))
            for first, last in blocks(texts):
                rows = []
                for i, text in enumerate(texts.slice(first, last - first).to_pylist(), first):
                    ids = np.array([*encode(text), 0], "<u4")
                    start = 0
                    for piece, end in enumerate(range((len(ids) - 1) % size + 1, len(ids) + 1, size)):
                        rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                        start = end
                at, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"])
    return run


def _places(lookup):
    def run(batches):
        keys, first, sequence, offset = lookup.value
        for batch in batches:
            rank, length = (batch.column(i).to_numpy() for i in (5, 3))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and a closing 0.  Documents longer than a
    sequence are cut into whole sequences after a first piece that may be
    shorter; all others stay whole.  Null texts count as empty ones, repeated
    rows are packed as often as they come, and other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.mapInArrow(_pieces(tokenizer, size), columns), "pack-pieces")
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    used, base, places = np.zeros(size + 1, np.int64), 0, []
    for lengths, n in plan_packing(histogram, size):
        offset = 0
        for length in lengths:
            places.append(((length << 44) + used[length], used[length], base, offset))
            used[length] += n
            offset += length
        base += n
    lookup = np.array(sorted(places), np.int64).reshape(-1, 4).T
    shared = docs.sparkSession.sparkContext.broadcast(tuple(lookup))
    ranked = number_within(pieces, ["length"], ["id", "piece"], "rank")
    return ranked.mapInArrow(_places(shared), columns + ", sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level BPE tokens.

    The tokenizer file lies in the folder named by TOKENIZER_DIR.
    """
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
