import hashlib
import random
import re

import pytest

from wordmill.llm import infilling


def _plain(doc_id, text):
    """Expected row and output of one document, with strings only."""
    text = text or ""
    lines = re.findall("[^\n]*\n|[^\n]+", text)
    n = len(lines)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (doc_id, n, "plain", None, None), text
    if h[3] % 100 < 50:
        return (doc_id, n, "spm", len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, n, "psm", len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("size", [5, 16 << 10])
def test_outputs_and_restored_texts(spark, monkeypatch, size):
    monkeypatch.setattr(infilling, "PIECE_BYTES", size)
    monkeypatch.setattr(infilling, "BATCH_ROWS", 7)
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(["\n", "a", "é", "\U0001f600", "<", "P", ">", "<P", "\r", " "], k=rng.choice([0, 1, 9, 60]))))
            for i in range(200)]
    rows += [(300, None), (301, ""), (302, "a<M>b\nc"), (303, "\n" * 50), (304, "x" * 40_000 + "\n" + "y\n" * 9_000),
             (None, "no id\nhere"), (None, "no id\nhere"), (305, "same\nid"), (305, "same\nid"), (305, "same\nnumber")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, form string").repartition(5)
    expected = [_plain(*r) for r in rows]
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted((tuple(r) for r in infilling.infill_texts(docs).collect()), key=key) == sorted(
        ((*about, out) for about, out in expected), key=key)

    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    assert sorted((tuple(r) for r in infilling.infill_digests(docs).collect()), key=key) == sorted(
        ((*about, sha(out), sha(text)) for (about, out), (_, text) in zip(expected, rows)), key=key)


def test_options_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc") for i in range(50)], "doc_id long, text string")
    assert {r.form for r in infilling.infill_texts(docs, plain_percent=100).collect()} == {"plain"}
    assert {r.form for r in infilling.infill_texts(docs, spm_percent=0).collect()} == {"psm"}
    assert infilling.infill_digests(docs.limit(0)).count() == 0
