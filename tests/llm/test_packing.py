import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordmill.llm.packing import _best_fit, byte_bpe, pack_documents, plan_packing, token_ids

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(257, np.int64)
    lengths = rng.integers(1, 257, rng.integers(1, 3000)) if seed % 2 else rng.geometric(0.03, 5000).clip(1, 256)
    np.add.at(counts, lengths, 1)
    used, sequences = np.zeros(257, np.int64), 0
    for pattern, n in plan_packing(counts, 256):
        assert n > 0 and 0 < sum(pattern) <= 256
        np.add.at(used, pattern, n)
        sequences += n
    assert (used == counts).all()
    least = max(-(-int((counts * np.arange(257)).sum()) // 256), int(counts[129:].sum()))
    assert sequences <= 1.01 * least + 1


@pytest.mark.parametrize("seed", range(4))
def test_patterns_are_used_and_cost_no_sequence(seed):
    counts = np.bincount(np.random.default_rng(seed).integers(1, 257, 3000), minlength=257)
    plan, plain = plan_packing(counts, 256), _best_fit(counts, 256)
    assert sum(plan[0][0]) == 256 and plan != plain
    assert sum(n for _, n in plan) <= sum(n for _, n in plain)


def test_encoder_gives_the_ids_of_the_file():
    texts = ["", "Hello  world\n\n\tit's  ", "é ñ 漢字 🙂\x00\x7f", "<|endoftext|> a<|endoftext|>", " " * 50, "a" * 3000, "x1y22 \r\n ."]
    other, own = Tokenizer.from_file(FILE), byte_bpe(FILE)
    for text in texts:
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_packed_rows(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(["one", "two", "three"], k=rng.choice([0, 3, 20, 60, 64, 300])))) for i in range(400)]
    texts += [(7, None), (7, None), (None, "one two")]
    df = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, piece int")
    rows = pack_documents(df, FILE, 64).collect()
    encoder, expected = byte_bpe(FILE), []
    for i, text in texts:
        ids = np.array([*encoder.encode(text or ""), 0], "<u4")
        ends = list(range(len(ids), 0, -64))[::-1]
        expected += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip([0, *ends], ends))]
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == sorted(expected, key=repr)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(df.limit(0), FILE).count() == 0


@pytest.mark.parametrize("run", [" ", "\n", " \t\n\u3000"])
def test_millions_of_white_space_characters(run):
    text = f"start{run * (2_000_000 // len(run))}end"
    ids = token_ids(FILE)(text)
    assert Tokenizer.from_file(FILE).decode(ids, skip_special_tokens=False) == text


def test_rows_of_a_very_long_gap(spark):
    df = spark.createDataFrame([(1, " " * 1_200_000), (2, "one two")], "doc_id long, text string")
    rows = pack_documents(df, FILE).collect()
    assert {r.doc_id for r in rows} == {1, 2} and sum(r.length for r in rows if r.doc_id == 2) == 3
