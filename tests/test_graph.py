"""Iterative graph algorithms on small hand-made graphs."""

from wordmill.operators.graph import connected_components, pagerank, root_pointers


def test_root_pointers_chain_and_forest(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, None), (7, 6), (8, 2)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in root_pointers(nodes).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 6: (6, 0), 7: (6, 1), 8: (1, 2)}


def test_root_pointers_cycle_has_no_root(spark):
    rows = [(1, 2), (2, 1), (3, None)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r.id: r.root for r in root_pointers(nodes).collect()}
    assert got == {1: None, 2: None, 3: 3}


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (6, 6)], "src long, dst long")
    verts = spark.createDataFrame([(7,), (6,)], "id long")
    got = {r.id: r.component for r in connected_components(edges, verts).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 1), (1, 3)]
    nodes = [1, 2, 3, 4, 5]
    got = {r.id: r.rank for r in pagerank(spark.createDataFrame(edges, "src long, dst long"),
                                          spark.createDataFrame([(n,) for n in nodes], "id long")).collect()}
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dang = sum(rank[n] for n in nodes if n not in out)
        new = {n: 0.15 / len(nodes) + 0.85 * dang / len(nodes) for n in nodes}
        for s, ds in out.items():
            for d in ds:
                new[d] += 0.85 * rank[s] / len(ds)
        rank = new
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[n] - rank[n]) for n in nodes) < 1e-8


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 400).selectExpr("id as src", "id + 1 as dst")
    assert connected_components(edges).select("component").distinct().collect()[0][0] == 1


def test_cycles_have_no_root(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (5, None), (6, 5)], "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in root_pointers(nodes).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (None, None), 5: (5, 0), 6: (5, 1)}
