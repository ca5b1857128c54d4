"""Fill-in-the-middle texts: prefix, middle and suffix of a text in training order.

A text is cut at two line ends that its id decides.  Its parts are sent as pieces of
whole lines, keyed by document and place in the output.  Dealing the pieces by
document and sorting them within each partition (a secondary sort) puts every
output in order, so that texts of any length are read piece by piece:
:func:`infill_texts` joins the pieces, :func:`infill_digests` only hashes them.  The
digests also rebuild the original: the markers met in the output tell the part of
each piece, and sorting the partition again by part restores the text.

A null text is empty.  Repeated rows, also of one id, are cut each for itself; a null
id is taken as an empty one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks before the prefix, the middle and the suffix in an output.
MARKS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
#: Order of the parts in the two forms of output.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Bytes after which a piece ends with its line; longer lines are cut there.
PIECE_BYTES = 16 << 10
#: Rows and bytes passed on at once.
BATCH_ROWS, BATCH_BYTES = 10_000, 16 << 20

_MARK = re.compile(b"(" + b"|".join(MARKS.values()) + b")")
_ABOUT = [("doc_id", "bigint", pa.int64()), ("n", "bigint", pa.int64()), ("form", "string", pa.string()),
          ("prefix_chars", "bigint", pa.int64()), ("middle_chars", "bigint", pa.int64())]


def _schema(*columns: tuple[str, str, pa.DataType]) -> tuple[str, pa.Schema]:
    """Columns as Spark DDL and as an Arrow schema."""
    return ", ".join(f"{n} {ddl}" for n, ddl, _ in columns), pa.schema([(n, t) for n, _, t in columns])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, payload: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length and, by the column ``payload``, bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload] or b"") if payload is not None else 0
        if len(held) == BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _line_end(data: bytes, lines: int) -> int:
    """Bytes of the first ``lines`` lines."""
    end = 0
    while lines and end < len(data):
        block = np.frombuffer(data, np.uint8, min(1 << 20, len(data) - end), end)
        breaks = np.flatnonzero(block == 10)
        if len(breaks) >= lines:
            return end + int(breaks[lines - 1]) + 1
        lines -= len(breaks)
        end += len(block)
    return end


def _chars(data: bytes, start: int, end: int) -> int:
    """Code points between two places of a UTF-8 text."""
    total = 0
    for at in range(start, end, 1 << 20):
        block = np.frombuffer(data, np.uint8, min(1 << 20, end - at), at)
        total += int(np.count_nonzero((block & 0xC0) != 0x80))
    return total


def _pieces(data: bytes, start: int, end: int) -> Iterator[bytes]:
    """The lines between two places, about PIECE_BYTES at a time."""
    while start < end:
        stop = min(start + PIECE_BYTES, end)
        if stop < end:
            stop = data.rfind(b"\n", start, stop) + 1 or stop
        yield data[start:stop]
        start = stop


def plan(doc_id: int | None, data: bytes, seed: int, plain_percent: int, spm_percent: int) -> tuple[int, str, int, int]:
    """Lines of a text, its form, and the bytes at which prefix and middle end."""
    n = data.count(b"\n") + (not data.endswith(b"\n") if data else 0)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not data or _MARK.search(data) or plain % 100 >= 100 - plain_percent:
        return n, "plain", 0, 0
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, "spm" if order % 100 < spm_percent else "psm", _line_end(data, low), _line_end(data, high)


def ordered_pieces(docs: DataFrame, seed: int = 7, plain_percent: int = 0, spm_percent: int = 50) -> DataFrame:
    """Pieces of every output: all of a document in one partition, in order.

    ``document`` tells documents apart and ``place`` counts a document's pieces from 0;
    what holds for the whole document stands in its first piece only.
    """
    ddl, types = _schema(("key", "bigint", pa.int64()), ("document", "bigint", pa.int64()), ("place", "int", pa.int32()),
                         *_ABOUT, ("piece", "binary", pa.binary()))

    def rows(documents: Iterator[tuple]) -> Iterator[tuple]:
        for key, document, doc_id, data in documents:
            n, form, low, high = plan(doc_id, data, seed, plain_percent, spm_percent)
            parts = {"prefix": (0, low), "middle": (low, high), "suffix": (high, len(data))}
            place, mark = 0, b""
            about = (doc_id, n, form, *((None, None) if form == "plain" else (_chars(data, 0, low), _chars(data, low, high))))
            for part in FORMS.get(form, (None,)):
                mark += MARKS.get(part, b"")
                for piece in _pieces(data, *parts.get(part, (0, len(data)))):
                    yield (key, document, place, *about, mark + piece)
                    place, mark, about = place + 1, b"", (None,) * len(_ABOUT)
            if mark or not place:
                yield (key, document, place, *about, mark)

    # The key depends on the row's content alone, so that null ids do not meet in one task.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("document"),
                        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    pieces = keyed.mapInArrow(lambda batches: _in_batches(rows(_values(batches)), types, -1), ddl)
    return pieces.repartition("key").drop("key").sortWithinPartitions("document", "place")


def infill_texts(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the output ``text`` of every document."""
    ddl, types = _schema(*_ABOUT, ("text", "string", pa.string()))

    def join(pieces: Iterator[tuple]) -> Iterator[tuple]:
        about, held = None, []
        for _, place, *row, piece in pieces:
            if place == 0 and about is not None:
                yield (*about, b"".join(held).decode())
            if place == 0:
                about, held = row, []
            held.append(piece)
        if about is not None:
            yield (*about, b"".join(held).decode())

    return ordered_pieces(docs, **options).mapInArrow(lambda b: _in_batches(join(_values(b)), types, -1), ddl)


def infill_digests(docs: DataFrame, **options) -> DataFrame:
    """SHA-256 of every document's output, and of the text rebuilt from that output."""
    ddl, types = _schema(("document", "bigint", pa.int64()), ("part", "int", pa.int32()), ("place", "int", pa.int32()), *_ABOUT,
                         ("output_sha256", "string", pa.string()), ("piece", "binary", pa.binary()))
    parts = {mark: i for i, mark in enumerate(MARKS.values())}

    def read(pieces: Iterator[tuple]) -> Iterator[tuple]:
        """Hash an output piece by piece, and pass on each piece with the part it belongs to."""
        document = about = digest = None
        part = count = 0
        for number, place, *row, piece in pieces:
            if place == 0:
                if about is not None:
                    yield (document, len(parts), 0, *about, digest.hexdigest(), None)
                document, about, digest, part, count = number, row, hashlib.sha256(), 0, 0
            digest.update(piece)
            for found in [piece] if about[2] == "plain" else _MARK.split(piece):
                if about[2] != "plain" and found in parts:
                    part = parts[found]
                elif found:
                    yield (document, part, count, *(None,) * (len(_ABOUT) + 1), found)
                    count += 1
        if about is not None:
            yield (document, len(parts), 0, *about, digest.hexdigest(), None)

    result, result_types = _schema(*_ABOUT, ("output_sha256", "string", pa.string()), ("restored_sha256", "string", pa.string()))

    def restore(pieces: Iterator[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for _, part, _, *about, piece in pieces:
            if part < len(parts):
                digest.update(piece)
            else:
                yield (*about, digest.hexdigest())
                digest = hashlib.sha256()

    read_pieces = ordered_pieces(docs, **options).mapInArrow(lambda b: _in_batches(read(_values(b)), types, -1), ddl)
    # All pieces of a document are in this partition already: sorting moves none to another task.
    in_order = read_pieces.sortWithinPartitions("document", "part", "place")
    return in_order.mapInArrow(lambda b: _in_batches(restore(_values(b)), result_types), result)


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, as digests of the output and of the restored text."""
    return infill_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
