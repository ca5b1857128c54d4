"""Communities of weighted graphs."""

import random

from wordmill.operators.graph import communities


def _modularity(edges, of):
    total = 2 * sum(w for _, _, w in edges)
    degree, inner = {}, 0
    for a, b, w in edges:
        degree[of[a]] = degree.get(of[a], 0) + w
        degree[of[b]] = degree.get(of[b], 0) + w
        inner += 2 * w * (of[a] == of[b])
    return inner / total - sum((d / total) ** 2 for d in degree.values())


def _found(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long, weight long").repartition(3)
    return {r.id: r.community for r in communities(df).collect()}


def test_planted_groups_are_found(spark):
    rng = random.Random(6)
    size, groups = 12, 6
    edges = [(a, b, rng.randint(1, 4)) for g in range(groups) for a in range(g * size, (g + 1) * size)
             for b in range(a + 1, (g + 1) * size) if rng.random() < 0.7]
    edges += [(rng.randrange(size * groups), rng.randrange(size * groups), 1) for _ in range(25)]
    planted = {i: i // size * size for i in range(size * groups)}
    found = _found(spark, edges)
    assert found == planted
    shuffled = [(b, a, w) if rng.random() < 0.5 else (a, b, w) for a, b, w in rng.sample(edges, len(edges))]
    assert _found(spark, shuffled) == found


def test_merges_beyond_single_moves_on_a_ring(spark):
    edges = [(i, (i + 1) % 60, 1) for i in range(60)]
    found = _found(spark, edges)
    assert _modularity(edges, found) > 0.7
    assert all(found[c] == c == min(i for i in found if found[i] == c) for c in set(found.values()))


def test_weights_loops_and_hubs(spark):
    # Two pairs held together by weight, a hub that links all, and a node linked only with itself.
    edges = [(1, 2, 50), (3, 4, 50), (2, 3, 1), (9, 9, 2)]
    assert _found(spark, edges) == {1: 1, 2: 1, 3: 3, 4: 3, 9: 9}
    assert _found(spark, [(7, i, 1) for i in range(8, 20)]) == {i: 7 for i in range(7, 20)}


def test_no_edges(spark):
    assert _found(spark, []) == {}


def test_account_communities_share_of_inner_mentions(spark):
    import json

    from wordmill.plans.graph_reports import account_communities

    # Made-up tweets: two trios that mention each other, and one mention across.
    talks = [(a, b) for trio in ((1, 2, 3), (4, 5, 6)) for a in trio for b in trio if a != b] + [(3, 4), (7, 7)]
    lines = [(i, json.dumps({"id": i, "user": {"id": a}, "entities": {"user_mentions": [{"id": b}]}})) for i, (a, b) in enumerate(talks)]
    rows = account_communities(spark.createDataFrame(lines + lines[:2], "line_id long, value string")).collect()
    assert sorted((r.user_id, r.community, r.members) for r in rows) == [(i, 1 if i < 4 else 4, 3) for i in range(1, 7)]
    assert {round(r.inner_share, 4) for r in rows} == {round(12 / 13, 4)}


def test_tables_joined_in_every_round_stay_out_of_the_driver(spark):
    found = communities(spark.createDataFrame([(1, 2, 5), (3, 4, 5), (2, 3, 1)], "src long, dst long, weight long"))
    assert len(found.collect()) == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan.split("Initial Plan")[0]
