"""Iterative graph algorithms as repeated DataFrame joins.

Every iteration's result is written as a table to the shared folder named by
``spark.checkpoint.dir``, which cuts the lineage (plans stay small however
many iterations run) and lets a lost executor's work be re-read instead of
recomputed from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared folder.

    Unlike a checkpoint, the table is planned with its real size, not with an
    estimate that multiplies from one iteration to the next.
    """
    path = fresh_dir(df.sparkSession, "iteration")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """An inner join that never broadcasts.

    A broadcast table passes through the driver.  Where the same tables are joined
    in round after round, that adds up to many times the graph.
    """
    return left.join(right.hint("merge"), on)


def root_pointers(nodes: DataFrame) -> DataFrame:
    """Roots of a forest by pointer jumping: ``id, root, depth``.

    ``nodes`` has ``id`` and ``parent`` (null for roots; every non-null parent
    must be an ``id``).  Each round replaces a node's ancestor by that
    ancestor's ancestor and adds up the steps, so a chain of length L needs
    about log2(L) rounds.  Nodes on a parent cycle have no root and get null.
    """
    is_root = nodes.select(F.col("id").alias("anc"), F.col("parent").isNull().alias("_real_root"))
    state = nodes.select("id", F.coalesce("parent", "id").alias("anc"),
                         F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    state = cut_lineage(state)
    # No chain is longer than the table, so what moves after these rounds is on a cycle.
    for _ in range(state.count().bit_length() + 1):
        a = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("depth").alias("d2"))
        nxt = state.join(a, "anc", "left").select(
            "id", F.col("anc2").alias("anc"), (F.col("depth") + F.col("d2")).alias("depth"),
            (F.col("anc2") != F.col("anc")).alias("_moved"))
        nxt = cut_lineage(nxt)
        moved = nxt.where("_moved").limit(1).count()
        state = nxt.drop("_moved")
        if not moved:
            break
    # A real root has no parent; an ancestor that points on (a cycle) is no root.
    final = state.join(is_root, "anc", "left").join(
        state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2")), "anc", "left")
    ok = F.coalesce(F.col("_real_root"), F.lit(False)) & (F.col("anc2") == F.col("anc"))
    return final.select("id", F.when(ok, F.col("anc")).alias("root"),
                        F.when(ok, F.col("depth")).cast("int").alias("depth"))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """``id, component`` with component = the least id of its connected component.

    ``edges`` has ``src, dst`` (treated as undirected).  Each pass rewires the
    graph twice: every node hands its larger neighbours, then its smaller ones,
    to the least node it knows.  The graph shrinks to stars around the least ids
    in about log(n) passes, whatever its diameter, and the passes run until
    nothing changes.  Minima are aggregated before their shuffle, and adaptive
    execution splits the joins of a node with very many neighbours.
    """
    ends = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    stars = cut_lineage(ends.distinct())
    mark = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("to")).select("src", F.least("src", "to").alias("to"))
        larger = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("to").alias("dst")).distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("to"))
        smaller = larger.join(least, "src").where("dst <> to").select(F.col("dst").alias("src"), F.col("to").alias("dst"))
        stars = cut_lineage(smaller.unionByName(least.withColumnRenamed("to", "dst")).distinct())
    found = stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    found = found.unionByName(stars.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
    alone = edges.select(F.col("src").alias("id")).where(edges["src"] == edges["dst"])
    if vertices is not None:
        alone = alone.unionByName(vertices.select("id"))
    alone = alone.distinct().join(found, "id", "left_anti").select("id", F.col("id").alias("component"))
    return found.unionByName(alone)


def distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``id, steps``: the least number of edges from ``start`` (column ``id``) to every node it reaches.

    ``edges`` has ``src, dst`` (treated as undirected).  Each round moves one step
    on from the nodes found last, so every edge is followed once from each end.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    ends = cut_lineage(ends.select("src", "dst").unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    last = found = cut_lineage(start.select("id", F.lit(0).alias("steps")).distinct())
    steps = 0
    while last.limit(1).count():
        steps += 1
        reached = ends.join(last.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
        last = cut_lineage(reached.join(found.select("id"), "id", "left_anti").select("id", F.lit(steps).alias("steps")))
        found = found.unionByName(last)
    return found


def pagerank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """``id, rank`` by power iteration; ranks sum to 1.

    ``edges`` are distinct ``src, dst`` pairs, ``vertices`` every ``id``.  A
    node without out-edges spreads its rank evenly over all nodes.  Iteration
    stops when no rank changes by more than ``tol``.
    """
    ids = cut_lineage(vertices.select("id").distinct())
    n = ids.count()
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = cut_lineage(edges.join(out, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w")))
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = cut_lineage(ids.join(has_out, "id", "left")
                        .select("id", F.lit(1.0 / n).alias("rank"), F.coalesce("has_out", F.lit(False)).alias("has_out")))
    while True:
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src") \
                          .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(contrib, "id", "left").select(
            "id", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"), "has_out",
            F.abs(F.lit(base) + damping * F.coalesce("c", F.lit(0.0)) - F.col("rank")).alias("_delta"))
        nxt = cut_lineage(nxt)
        delta = nxt.agg(F.max("_delta")).first()[0]
        ranks = nxt.drop("_delta")
        if delta is None or delta <= tol:
            break
    return ranks.select("id", "rank")


def _settled(links: DataFrame, nodes: DataFrame, total: float) -> DataFrame:
    """``id, community`` after moving nodes between communities while modularity rises.

    In a round each node weighs its links to every neighbouring community against
    what chance would give.  A toss for every number, new in each round, lets a node
    move only if it fell one way, and only to a community for which it fell the other
    way.  Otherwise two nodes that want to join each other would swap for ever.
    """
    links = cut_lineage(shuffle_join(links, nodes.select(F.col("id").alias("src"), "degree"), "src"))
    state = cut_lineage(nodes.withColumn("community", F.col("id")))
    best, best_score, waited, turn = state, float("-inf"), 0, 0
    while True:
        sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
        near = shuffle_join(links, state.select(F.col("id").alias("dst"), "community"), "dst").select(
            F.col("src").alias("id"), "community", "weight", "degree", F.lit(0.0).alias("loop"), F.lit(False).alias("home"))
        near = near.unionByName(state.withColumns({"weight": F.lit(0.0), "home": F.lit(True)}))
        near = shuffle_join(near.groupBy("id", "community").agg(
            F.sum("weight").alias("near"), F.max("degree").alias("degree"),
            F.max("loop").alias("loop"), F.max("home").alias("home")), sizes, "community")
        # Rounded, so that equal choices stay equal in whatever order links were added up.
        others = F.col("size") - F.when(F.col("home"), F.col("degree")).otherwise(0.0)
        worth = F.round(F.col("near") - F.col("degree") * others / total, 9)
        choice = F.struct(worth.alias("worth"), "home", (-F.col("community")).alias("least"))
        within = (F.col("near") + F.col("loop")) / total - F.col("degree") * F.col("size") / total**2
        toss = [F.pmod(F.xxhash64(c, F.lit(turn)), F.lit(2)) for c in ("id", "community")]
        moved = cut_lineage(near.groupBy("id").agg(
            F.max("degree").alias("degree"), F.max("loop").alias("loop"), F.max(F.when(F.col("home"), within)).alias("within"),
            (~F.max(choice)["home"]).alias("restless"),
            (-F.max(F.when(F.col("home") | (toss[0] > toss[1]), choice))["least"]).alias("community")))
        # Both figures are those of the state before the moves.
        score, restless = moved.agg(F.sum("within"), F.count_if("restless")).first()
        if score > best_score:
            waited = 0 if score > best_score + 1e-3 else waited + 1
            best, best_score = state, score
        else:
            waited += 1
        if not restless or waited >= 6:
            return best.select("id", "community")
        state, turn = moved.select("id", "degree", "loop", "community"), turn + 1


def communities(edges: DataFrame) -> DataFrame:
    """``id, community`` for all ends of weighted edges, by modularity.

    ``edges`` has ``src, dst, weight`` with weights above 0 and counts as undirected;
    repeated edges add up.  Members of a community share far more weight than their
    total weights would give by chance.  Communities first grow from single nodes;
    each then counts as one node and may join others, until none does.  A community
    is named after its least id.  A node linked only with itself is its own community.
    """
    ends = edges.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.sum("weight").cast("double").alias("weight"))
    ends = cut_lineage(ends)
    total = 2 * (ends.agg(F.sum("weight")).first()[0] or 0.0)
    members = cut_lineage(ends.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("community", F.col("id")))
    count = members.count()
    while count:
        links = ends.where("src <> dst")
        links = cut_lineage(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))
        loops = ends.where("src = dst").select(F.col("src").alias("id"), (2 * F.col("weight")).alias("loop"))
        nodes = links.select(F.col("src").alias("id"), "weight", F.lit(0.0).alias("loop")).unionByName(
            loops.select("id", F.col("loop").alias("weight"), "loop"))
        nodes = cut_lineage(nodes.groupBy("id").agg(F.sum("weight").alias("degree"), F.sum("loop").alias("loop")))
        joined = cut_lineage(_settled(links, nodes, total))
        left = joined.select("community").distinct().count()
        if left == count:
            break
        count = left
        to = joined.select(F.col("id").alias("community"), F.col("community").alias("to"))
        members = cut_lineage(shuffle_join(members, to, "community").select("id", F.col("to").alias("community")))
        for end in ("src", "dst"):
            ends = shuffle_join(ends, joined.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("community", end)
        ends = cut_lineage(ends.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
            F.sum("weight").alias("weight")))
    names = members.groupBy("community").agg(F.min("id").alias("least"))
    return shuffle_join(members, names, "community").select("id", F.col("least").alias("community"))
