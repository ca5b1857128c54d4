"""Licences named or quoted in texts, found through a positional index of rare words.

Licence texts are templates whose words are indexed by position.  A corpus-wide
count tells how rare each licence word is.  A file's rarest licence words are
looked up first: their places less their places in the template say where the
template would begin, and places on which the rare words agree are checked word
by word.  Two kinds of templates exist:

* A *statement* is a short phrase, all of whose words must stand consecutively.
* A *notice* is a longer text that may be edited.  Most of its words must stand
  near the place that the rare words point to, its key phrases unchanged.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z folded
to a-z.  A null text is empty and holds no licence; repeated rows are scanned
each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence text, and the phrases without which it is not that licence."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Short statements, and the label that each gives.
STATEMENTS = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("cc0 1 0", "cc0"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license version 2", "mpl-2"),
    ("bsd 2 clause", "bsd-2-clause"),
    ("bsd 3 clause", "bsd-3-clause"),
    ("under the isc license", "isc"),
    ("eclipse public license", "epl"),
]

#: Opening passages of well-known licences.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction, including without "
                  "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
           ("with or without fee is hereby granted",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met: Redistributions of source code must retain the above copyright "
                  "notice, this list of conditions and the following disclaimer",
           ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version",
           ("redistribute it and or modify it under the terms of the gnu general public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                        "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                        "compiled binary, for any purpose", ("free and unencumbered software released into the public domain",)),
]

#: Share of a notice's distinct words that must stand at its place.
NOTICE_SHARE = 0.7
#: A notice's rarest words in the file that are looked up, and how many words
#: may have been put in or left out between any two of them.
ANCHORS, SLACK = 8, 16
#: Words taken into arrays at once, and text bytes split at once.
BLOCK_WORDS, BLOCK_BYTES = 1 << 20, 4 << 20

_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _split(data: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, some megabytes of text at a time."""
    data = data.translate(_FOLD)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _words(text: str) -> list[bytes]:
    return [w for part in _split(text.encode()) for w in part]


class LicenseIndex:
    """Positions of all words of all templates.

    Words are numbered from 1; 0 is any other word.  ``rarity`` orders the
    numbers by how few documents hold the word.
    """

    def __init__(self, statements=None, notices=None):
        self.statements = [(_words(p), label) for p, label in (STATEMENTS if statements is None else statements)]
        self.notices = [(_words(n.text), n.label, [_words(k) for k in n.keys])
                        for n in (NOTICES if notices is None else notices)]
        phrases = [p for p, _ in self.statements] + [k for _, _, keys in self.notices for k in keys]
        self.numbers: dict[bytes, int] = {}
        for word in (w for p in [*phrases, *(t for t, _, _ in self.notices)] for w in p):
            self.numbers.setdefault(word, len(self.numbers) + 1)
        self.rarity = np.arange(len(self.numbers) + 1)

    def codes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int16, len(words))

    def set_frequencies(self, documents_with: dict[int, int]) -> None:
        """Order words by the number of documents that hold them, rarest first."""
        counts = np.array([documents_with.get(i, 0) for i in range(len(self.numbers) + 1)])
        self.rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))

    def places(self, phrase: list[bytes], codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Starts of a phrase in texts that lie one after another, each up to its end.

        The rarest word's places are the first candidates; every further word
        keeps those at which it stands at its own distance.
        """
        wanted = self.codes(phrase)
        order = np.argsort(self.rarity[wanted], kind="stable")
        starts = np.flatnonzero(codes == wanted[order[0]]) - order[0]
        starts = starts[(starts >= 0) & (starts + len(wanted) <= len(codes))]
        for i in order[1:]:
            starts = starts[codes[starts + i] == wanted[i]]
        # A phrase may not run from one text into the next.
        return starts[np.searchsorted(ends, starts, "right") == np.searchsorted(ends, starts + len(wanted) - 1, "right")]

    def notice_share(self, template: list[bytes], keys: list[list[bytes]], codes: np.ndarray) -> float:
        """Largest share of a notice's words found at one place of a text; 0 without its key phrases."""
        wanted = self.codes(template)
        distinct = np.unique(wanted)
        present = distinct[np.isin(distinct, codes)]
        anchors = present[np.argsort(self.rarity[present])][:ANCHORS]
        # Where the notice would begin, by each pair of places of a rare word.
        begins = [(np.flatnonzero(codes == a)[:, None] - np.flatnonzero(wanted == a)).ravel() for a in anchors]
        best = 0.0
        found = {tuple(k): self.places(k, codes, np.array([len(codes)])) for k in keys}
        votes = np.unique(np.concatenate([np.unique(np.concatenate([b // SLACK, b // SLACK - 1])) for b in begins]),
                          return_counts=True)
        for cell in votes[0][2 * votes[1] > len(anchors)]:
            first = max(0, cell * SLACK - SLACK)
            last = cell * SLACK + 3 * SLACK + len(wanted)
            if all(((p >= first) & (p < last)).any() for p in found.values()):
                best = max(best, float(np.isin(distinct, codes[first:last]).mean()))
        return best


def _blocks(batch: pa.RecordBatch, index: LicenseIndex) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, word codes, end of each text's words) of blocks of whole texts."""
    texts = batch.column("text").cast(pa.large_string()).cast(pa.large_binary())
    first, codes, ends, size = 0, [], [], 0
    for i in range(len(texts)):
        for words in _split(texts[i].as_py() or b""):
            codes.append(index.codes(words))
            size += len(words)
        ends.append(size)
        if size >= BLOCK_WORDS or i + 1 == len(texts):
            yield first, len(ends), np.concatenate([np.zeros(0, np.int16), *codes]), np.array(ends)
            first, codes, ends, size = i + 1, [], [], 0


def _present(codes: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """Which licence words each text holds, as a row for each text."""
    at = np.flatnonzero(codes)
    out = np.zeros((len(ends), words + 1), bool)
    out[np.searchsorted(ends, at, "right"), codes[at]] = True
    return out


def document_frequencies(docs: DataFrame, index: LicenseIndex) -> dict[int, int]:
    """Number of documents that hold each licence word, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.numbers) + 1, np.int64)
        for batch in batches:
            for _, _, codes, ends in _blocks(batch, index):
                total += _present(codes, ends, len(index.numbers)).sum(0)
        held = np.flatnonzero(total)
        yield pa.record_batch({"word": held.astype(np.int32), "n": total[held]})

    counts = docs.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}  # one row for each word of the templates


def _scan(first: int, n: int, codes: np.ndarray, ends: np.ndarray, index: LicenseIndex) -> dict[str, list]:
    """Result columns for a block of texts."""
    starts = np.concatenate([[0], ends[:-1]])
    spans: list[list] = [[] for _ in range(n)]
    labels: list[set] = [set() for _ in range(n)]
    scores = np.zeros(n)
    for number, (phrase, label) in enumerate(index.statements):
        at = index.places(phrase, codes, ends)
        for text, place in zip(np.searchsorted(ends, at, "right"), at):
            spans[text].append({"statement": number, "start": int(place - starts[text])})
            labels[text].add(label)
            scores[text] = 1.0
    if index.notices:
        held = _present(codes, ends, len(index.numbers))
        for template, label, keys in index.notices:
            shared = held[:, np.unique(index.codes(template))].mean(1)
            for text in np.flatnonzero(shared >= NOTICE_SHARE):
                share = index.notice_share(template, keys, codes[starts[text]:ends[text]])
                if share >= NOTICE_SHARE:
                    labels[text].add(label)
                    scores[text] = max(scores[text], share)
    return {"n_words": (ends - starts).tolist(), "places": spans,
            "labels": [sorted(found) for found in labels], "score": scores.tolist()}


def find_licenses(docs: DataFrame, statements=None, notices=None) -> DataFrame:
    """``docs`` without its text, with the licences found in each text.

    Adds ``n_words``; ``places``, the word at which each statement starts, with
    the statement's number in ``statements``; ``labels``, distinct and sorted; and
    ``score``, 1 for a statement and else the share of the best notice's words.
    Columns of ``docs`` with one of these names are replaced.
    """
    index = LicenseIndex(statements, notices)
    index.set_frequencies(document_frequencies(docs, index))
    added = "n_words bigint, places array<struct<statement: int, start: bigint>>, labels array<string>, score double"
    kept = [f for f in docs.schema.fields if f.name not in ("text", "n_words", "places", "labels", "score")]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + added
    types = pa.schema([("n_words", pa.int64()), ("places", pa.list_(pa.struct([("statement", pa.int32()), ("start", pa.int64())]))),
                       ("labels", pa.list_(pa.string())), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, codes, ends in _blocks(batch, index):
                new = pa.RecordBatch.from_pydict(_scan(first, n, codes, ends, index), types)
                old = [batch.column(f.name).slice(first, n) for f in kept]
                yield pa.RecordBatch.from_arrays([*old, *new.columns], [*(f.name for f in kept), *types.names])

    return docs.select("text", *[f"`{f.name}`" for f in kept]).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document, with the places of the three best-known statements."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs)
    known = F.filter("places", lambda p: p["statement"] < 3)
    starts = F.transform(known, lambda p: p["start"])
    names = F.array(*[F.lit(label) for _, label in STATEMENTS[:3]])
    base = F.array_sort(F.array_distinct(F.transform(known, lambda p: F.get(names, p["statement"]))))
    return found.select("doc_id", "n_words", F.size(known).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
