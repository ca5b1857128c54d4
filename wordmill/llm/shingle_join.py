"""Documents linked by the Jaccard similarity of their word shingles.

A prefix-filtering set similarity join.  All shingles have one global order,
rare ones first.  Two sets of sizes n and m can only be similar enough if the
first ``n - ceil(t*n) + 1`` and ``m - ceil(t*m) + 1`` shingles in that order
have one in common, so only those prefixes are exchanged.  A pair that meets
there is dropped if its sizes (length filter), the places where it meets
(positional filter) or the spread of its other shingles (suffix filter) rule
the similarity out, and else its whole sets are compared, once.

Equal sets are one set throughout.  A large group of near copies is not
compared pair by pair: documents already known to be connected need no
comparison, so each set is first compared with one pivot of each prefix
shingle, and only pairs that still lie in different components afterwards are
compared exhaustively.  The components are therefore exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .stored import stored
from .tokens import blocks, large_texts, mix, shingle_hashes, word_hashes

#: Most entries of the broadcast list of frequent shingles.  It only decides
#: the order of shingles, and so the work, never the result.
FREQUENT = 65_536
#: Bits of the broadcast bitmap of texts whose sets are compared, by hash.
BITMAP_BITS = 1 << 23
#: Least share of linked pairs for which another round of pivots is worth its run.
PIVOT_YIELD = 0.25
#: Ratio of the sizes at which one class of set sizes ends and begins.
SIZE_STEP = 1.25
#: Parts of the shingle space whose counts the suffix filter compares.
PARTS = 256
#: Largest count of a part; sets with so many shingles in one are compared whole.
MOST_IN_PART = 2**15 - 1


def _sets(texts, width: int):
    """Distinct shingles of each text of a block: values, text numbers, set sizes; sorted by text and value."""
    tokens, n = shingle_hashes(*word_hashes(texts), width)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(tokens, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    return tokens, owner, np.bincount(owner, minlength=len(n))


def _keys(tokens, sizes, seed: int) -> np.ndarray:
    """A 64-bit key of each set; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(seed)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0).view(np.int64)


def _first_seen(keys, seen: set[int]) -> np.ndarray:
    """Which keys the task had not seen before; they are added to ``seen``."""
    fresh = np.zeros(len(keys), bool)
    for i, key in enumerate(keys.tolist()):
        if key not in seen:
            seen.add(key)
            fresh[i] = True
    return fresh


def _profile(width: int, seed: int):
    """Per text its id, set size and two set keys; per task the shingles of three or more texts."""
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            texts = large_texts(batch.column(1))
            for first, last in blocks(texts):
                tokens, owner, sizes = _sets(texts.slice(first, last - first), width)
                fresh = _first_seen(_keys(tokens, sizes, seed), seen)
                common, counts = np.unique(tokens[fresh[owner]], return_counts=True)
                common, counts = common[counts > 2], counts[counts > 2]
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([True, False], [len(sizes), len(common)])),
                    pa.concat_arrays([ids, pa.nulls(len(common), ids.type)]),
                    pa.array(np.concatenate([sizes, counts])),
                    pa.array(np.concatenate([_keys(tokens, sizes, seed), common.view(np.int64)])),
                    pa.array(np.concatenate([_keys(tokens, sizes, ~seed & 0xFFFF), np.zeros(len(common), np.int64)])),
                    pa.concat_arrays([batch.column(2).slice(first, last - first), pa.nulls(len(common), pa.int64())]),
                ], ["is_doc", "id", "n", "key", "check", "hash"])
    return run


def _prefixes(width: int, percent: int, seed: int, frequent):
    """The prefix shingles of each distinct set of a task."""
    def run(batches):
        seen: set[int] = set()
        rare_first, rank = frequent.value
        for batch in batches:
            texts = large_texts(batch.column(0))
            for first, last in blocks(texts):
                tokens, owner, sizes = _sets(texts.slice(first, last - first), width)
                keys = _keys(tokens, sizes, seed)
                fresh = _first_seen(keys, seen)
                keep = fresh[owner]
                tokens, owner = tokens[keep], owner[keep]
                sizes = np.where(fresh, sizes, 0)
                place = tokens >> np.uint64(1)
                hot = np.zeros(len(tokens), bool)
                if len(rare_first) and len(tokens):
                    at = np.minimum(np.searchsorted(rare_first, tokens), len(rare_first) - 1)
                    hot = rare_first[at] == tokens
                    place = np.where(hot, np.uint64(1 << 63) + rank[at], place)
                order = np.argsort(place, kind="stable")
                order = order[np.argsort(owner[order], kind="stable")]
                tokens, owner, hot = tokens[order], owner[order], hot[order]
                position = np.arange(len(tokens)) - (np.cumsum(sizes) - sizes)[owner]
                prefix = sizes - -(-percent * sizes // 100) + 1
                keep = position < prefix[owner]
                # Where each prefix ends in the order of all shingles, to 31 bits.
                last = np.zeros(len(sizes), np.int32)
                ends = position == prefix[owner] - 1
                last[owner[ends]] = (place[order][ends] >> np.uint64(33)).astype(np.int32)
                owner = owner[keep]
                yield pa.RecordBatch.from_arrays([
                    pa.array(tokens[keep].view(np.int64)), pa.array(keys[owner]),
                    pa.array(sizes[owner].astype(np.int32)), pa.array(last[owner]),
                    pa.array(np.where(hot[keep], 1 + keys[owner] % 64, 0).astype(np.int32)),
                    pa.array(position[keep].astype(np.int32)),
                ], ["token", "key", "n", "last", "part", "place"])
    return run


def _whole_sets(width: int, seed: int, bitmap):
    """The whole sets of the texts whose hashes the bitmap may hold, each once a task."""
    def run(batches):
        seen: set[int] = set()
        wanted = bitmap.value
        for batch in batches:
            texts = large_texts(batch.column(0).filter(pa.array(wanted[_slot(batch.column(1).to_numpy())])))
            for first, last in blocks(texts):
                tokens, _, sizes = _sets(texts.slice(first, last - first), width)
                keys = _keys(tokens, sizes, seed)
                ends = np.cumsum(sizes)
                rows = np.flatnonzero(_first_seen(keys, seen)).tolist()
                values = [tokens[ends[i] - sizes[i]:ends[i]] for i in rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[rows]),
                    pa.array([np.bincount((v % np.uint64(PARTS)).astype(int), minlength=PARTS).clip(max=MOST_IN_PART).astype(np.int16)
                              for v in values],
                             pa.list_(pa.int16())),
                    pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64())),
                ], ["key", "parts", "tokens"])
    return run


_SET = "key long, parts array<short>, tokens array<long>"


def _slot(keys):
    return (keys.view(np.uint64) >> np.uint64(20)).astype(np.int64) % BITMAP_BITS


def _bitmap(spark: SparkSession, hashes: DataFrame):
    """Broadcast bits of the slots of each ``hash``: at most BITMAP_BITS / 64 numbers reach the driver."""
    slot = F.shiftrightunsigned("hash", 20) % BITMAP_BITS
    words = hashes.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas()
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return spark.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))


def _possible(percent: int):
    """Length and positional filters of a pair that meets at a prefix shingle.

    Where the first common shingle stands in both orders, all others follow, so
    what follows must be enough.  A later meeting of the pair may fail this.

    ``unmet`` counts the shingles of a set's prefix that are in no other prefix.
    If a prefix ends before the other one does, in the order of all shingles,
    then the pair has none of these in common, which bounds what it can share.
    """
    n, m = F.col("n"), F.col("n_2")
    least = F.ceil((n + m) * percent / F.lit(100 + percent))
    a, b = n - F.col("unmet"), m - F.col("unmet_2")
    most = F.when(F.col("last") < F.col("last_2"), a).when(F.col("last") > F.col("last_2"), b).otherwise(F.greatest(a, b))
    follow = F.least(n - F.col("place"), m - F.col("place_2"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (F.least(most, follow) >= least)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with ``linked``: whether their whole sets are similar enough."""
    enough = lambda common, total: (100 + percent) * common >= percent * total

    def with_both(pairs, column):
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("key").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    least = F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y).cast("int"))
    total = lambda parts: F.aggregate(parts, F.lit(0), lambda s, x: s + x)
    full = F.greatest(F.array_max("parts_a"), F.array_max("parts_b")) == MOST_IN_PART
    near = stored(with_both(pairs, "parts").select("a", "b", (full | enough(
        total(least), total("parts_a") + total("parts_b"))).alias("near")), "join-near")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    whole = with_both(near.where("near").select("a", "b"), "tokens")
    return whole.select("a", "b", enough(common, F.size("tokens_a") + F.size("tokens_b")).alias("linked")).unionByName(
        near.where("not near").select("a", "b", F.lit(False).alias("linked")))


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after joining all that the links connect."""
    label = components.select(F.col("key").alias("a"), F.col("component").alias("src"))
    other = components.select(F.col("key").alias("b"), F.col("component").alias("dst"))
    joined = connected_components(links.join(label, "a").join(other, "b").select("src", "dst").where("src <> dst"))
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("to"))
    return stored(components.join(joined, "component", "left").select(
        "key", F.coalesce("to", "component").alias("component")), "join-components")


def _size_class(size):
    return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")


def _apart(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of different components that meet at a token and may be similar enough, paired.

    What follows the meeting place in a set's order limits the size of the other set:
    ``room``.  The smaller set of a pair must leave room for one of at least its own
    size, which only the first part of its prefix does.  So each set meets, as the
    larger one, the smaller ones of the size classes it has room for.  Components are
    compared by their extremes first, so that members of one never meet each other.
    """
    rows = rows.withColumn("room", F.expr(f"(n - place) * {100 + percent} div {percent} - n"))
    fewest = F.ceil(F.col("n") * percent / F.lit(100))
    smaller = rows.where("n <= room").withColumn("class", _size_class(F.col("n")))
    larger = rows.where(F.col("room") >= fewest).withColumn("class", F.explode(F.sequence(
        _size_class(fewest), _size_class(F.least("n", "room")))))
    kinds = larger.groupBy("token", "class", "component").agg(F.min("n").alias("least"), F.max("room").alias("most"))
    others = smaller.groupBy("token", "class", F.col("component").alias("component_2")).agg(
        F.min("n").alias("least_2"), F.max("n").alias("largest_2"), F.max("room").alias("most_2"))
    kinds = kinds.join(others, ["token", "class"]).where(
        (F.col("component") != F.col("component_2")) & (F.col("least_2") <= F.col("most"))
        & (F.col("least") <= F.col("most_2")) & (100 * F.col("largest_2") >= percent * F.col("least")))
    kinds = kinds.select("token", "component", "component_2").distinct()
    rows = rows.drop("room")
    others = rows.select("token", *[F.col(c).alias(f"{c}_2") for c in rows.columns if c != "token"])
    return kinds.join(rows, ["token", "component"]).join(others, ["token", "component_2"])


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are runs of non-space characters with A-Z lower-cased; a document's
    set holds its distinct runs of ``width`` words, or its whole word sequence
    if that is shorter.  Documents link when the common shingles are at least
    ``percent`` percent of all shingles of both; ``component_id`` is the least
    id reachable over links.

    Null and empty texts have no shingles and stay alone.  Repeated rows come
    back as often as they came.  A row without an id counts as a link between
    others, but is never a component's id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"))
    id_type = docs.schema["id"].dataType.simpleString()
    for seed in range(1, 100):
        profile = stored(docs.mapInArrow(
            _profile(width, seed), f"is_doc boolean, id {id_type}, n long, key long, check long, hash long"), "join-profile")
        members = profile.where("is_doc")
        # Keys must tell all sets apart; a second hash shows if they ever don't.
        if not members.groupBy("key").agg(F.min("check").alias("x"), F.max("check").alias("y")).where("x <> y").take(1):
            break
    top = profile.where("not is_doc").groupBy("key").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas()
    values = top["key"].to_numpy(np.int64).view(np.uint64)
    by_value = np.argsort(values)
    rank = np.arange(len(values), 0, -1).astype(np.uint64)
    frequent = spark.sparkContext.broadcast((values[by_value], rank[by_value]))

    # A frequent shingle is split over parts of its own, and is surely shared.
    prefixes = docs.select("text").mapInArrow(
        _prefixes(width, percent, seed, frequent), "token long, key long, n int, last int, part int, place int") \
        .repartition("token", "part")
    shared = prefixes.withColumns({
        "low": F.expr("min(key) over (partition by token, part)"),
        "high": F.expr("max(key) over (partition by token, part)")}).where("low <> high or part > 0")
    shared = stored(shared.groupBy("token", "part", "key").agg(
        F.min("n").alias("n"), F.min("last").alias("last"), F.min("place").alias("place")).drop("part"), "join-shared")
    met = shared.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    met = shared.join(met.select("token"), "token")
    prefix = F.min(F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1)
    unmet = met.groupBy("key").agg((prefix - F.count(F.lit(1))).cast("int").alias("unmet"))
    meetings = stored(met.join(unmet, "key"), "join-meetings")
    candidates = meetings.select("key").distinct()

    def with_sets(sets: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """The whole sets read so far, and those that ``pairs`` need besides."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        if sets is not None:
            wanted = wanted.join(sets, "key", "left_anti")
        wanted = stored(wanted, "join-wanted")
        if not wanted.take(1):
            return sets if sets is not None else spark.createDataFrame([], _SET)
        # One text of each set is enough, and the others need not be split into words again.
        hashes = members.join(wanted, "key").groupBy("key").agg(F.min("hash").alias("hash"))
        found = docs.select("text", "hash").mapInArrow(_whole_sets(width, seed, _bitmap(spark, hashes)), _SET)
        found = stored(found.join(wanted, "key", "left_semi").dropDuplicates(["key"]), "join-sets")
        return found if sets is None else sets.unionByName(found)

    components = stored(candidates.withColumn("component", F.col("key")), "join-components")
    tested, sets, last = None, None, False
    columns = ("component", "key", "n", "unmet", "last", "place")
    while True:
        rows = meetings.join(components, "key")
        apart = rows.groupBy("token", "component").agg(F.count(F.lit(1)).alias("c")).groupBy("token").agg(
            F.sum("c").alias("c"), F.sum(F.col("c") * F.col("c")).alias("cc"), F.count(F.lit(1)).alias("k")).where("k > 1")
        left = apart.agg(F.coalesce(F.sum((F.col("c") * F.col("c") - F.col("cc")) / 2), F.lit(0.0)),
                         F.coalesce(F.sum("c"), F.lit(0))).first()
        if not left[0]:
            break
        rows = rows.join(apart.select("token"), "token")
        last = last or left[0] <= left[1]
        if last:
            pairs = _apart(rows, percent)
        else:
            # The set with the fewest shingles of its own is the most central one.
            order = (F.col("unmet") if tested is None else F.xxhash64("key", F.lit(left[0]))).alias("order")
            pivots = rows.groupBy("token").agg(F.min(F.struct(
                order, *columns)).alias("p"))
            pairs = rows.join(pivots.select("token", *[F.col(f"p.{c}").alias(f"{c}_2") for c in columns]), "token")
        pairs = pairs.where((F.col("component") != F.col("component_2")) & _possible(percent)).select(
            F.least("key", "key_2").alias("a"), F.greatest("key", "key_2").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "join-pairs")
        sets = with_sets(sets, pairs)
        found = stored(_verified(pairs, sets, percent), "join-verified")
        tested = found if tested is None else tested.unionByName(found)
        components = _merged(components, found.where("linked"))
        if last:
            break
        # Pivots pay while a fair share of what they are compared with is linked to them.
        last = found.agg(F.coalesce(F.avg(F.col("linked").cast("int")), F.lit(0.0))).first()[0] < PIVOT_YIELD

    keys = members.groupBy("key").agg(F.min("id").alias("least"))
    keys = keys.join(components, "key", "left")
    group = keys.withColumn("component", F.coalesce("component", "key"))
    least = group.groupBy("component").agg(F.min("least").alias("least"))
    named = group.select("key", "component").join(least, "component").select("key", "least")
    return members.join(named, "key").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near copies: of each component the one with the least id stays.

    Of rows with one id a single one stays, and of rows without an id one of
    each text.
    """
    groups = shingle_components(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return docs.join(copies, "doc_id", "left_anti").withColumn("_unnamed", unnamed) \
        .dropDuplicates(["doc_id", "_unnamed"]).select(docs.columns)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy component of every document: five-word shingles, similarity 0.8 or more."""
    return shingle_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
