import itertools
import random
import zlib

from wordmill.llm.shard_plan import minimax_cuts, shard_by_bytes


def test_cuts_are_minimal():
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randint(0, 7))]
        shards = rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(largest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert largest(minimax_cuts(sizes, shards)) == best


def test_last_shard_is_not_left_short():
    sizes = [random.Random(3).randint(1, 40) for _ in range(2000)]
    cuts = [0, *minimax_cuts(sizes, 16), 2000]
    loads = [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
    assert max(loads) - min(loads) <= 80


def test_shards(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abcé \n", k=rng.randint(0, 40)))) for i in range(3000)]
    rows += [(5000 + i, "copied") for i in range(900)] + [(1, None), (1, None), (None, ""), (None, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, slot string")
    got = shard_by_bytes(df, 4).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    home = {}
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) / sum(r["size"] for r in got) - 0.25) < 0.08
        for r in own:
            assert home.setdefault(r.text_crc32, shard) == shard


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
