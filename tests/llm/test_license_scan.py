import random
import re

import pytest

from wordmill.llm import license_scan as scan


def _places(text, phrase):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = len(phrase.split())
    return len(words), [i for i in range(len(words)) if " ".join(words[i:i + size]) == phrase]


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_statements_match_a_plain_search(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(scan, "BLOCK_WORDS", block)
    monkeypatch.setattr(scan, "BLOCK_BYTES", block)
    rng = random.Random(5)
    bits = ["under", "the", "MIT", "license", "License,", "apache", "version", "2", "2.0", "CC", "BY-NC", "\x00", "é", "İ", "K", "_", "\n"]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(bits, k=rng.choice([0, 3, 40, 400]))) for _ in range(200)]
    texts += [None, "", "under the MIT", "license", "Under the MIT license under the mit LICENSE", "cc by nc" * 3, "CC BY-NC 4.0 " * 3000]
    texts += ["x under the mit license"] * 20
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in scan.document_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = {label: _places(text, phrase) for phrase, label in scan.STATEMENTS[:3]}
        at = sorted(p for _, places in found.values() for p in places)
        r = rows[i]
        assert (r.n_words, r.n_base) == (found["mit"][0], len(at)), text
        assert (r.first_word, r.last_word) == ((at[0], at[-1]) if at else (None, None))
        assert r.base_labels == ",".join(sorted(k for k, (_, places) in found.items() if places))
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))


def test_notices_survive_edits_but_need_their_key_phrases(spark):
    mit, bsd = (next(n for n in scan.NOTICES if n.label == k) for k in ("mit", "bsd"))
    filler = "the rights of any person to use this copy and the software " * 40
    texts = [mit.text, filler + mit.text.replace("documentation files", "documentation and data files").upper() + filler,
             mit.text.replace("free of charge", "for a fee"), f"{filler}{bsd.text} {filler} {mit.text}", filler,
             " ".join(sorted(mit.text.split())), "This work is licensed under the GNU General Public License, version 3."]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in scan.find_licenses(df).collect()}
    assert [rows[i].labels for i in range(7)] == [["mit"], ["mit"], [], ["bsd", "mit"], [], [], ["gpl-3"]]
    assert rows[0].score == rows[6].score == 1.0 and 0.7 <= rows[1].score <= 1.0 and rows[4].score == 0.0


def test_empty_table(spark):
    assert scan.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
