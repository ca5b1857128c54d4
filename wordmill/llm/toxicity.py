"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over telling terms: words and word beginnings that
labelled examples of one class hold several times as often as the other.  The
examples form an inverted index whose postings carry the highest weight of
each block of examples, so a text is compared exactly, by cosine, with only
the blocks that can still hold a nearer example.  The nearest examples vote by
similarity, against the rate of toxic examples that hold no telling term; the
result is a calibrated score with its evidence.

The index is learnt from a bounded sample of the labelled texts and is small;
texts of any number are scored against it where they lie.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import stored
from .tokens import blocks, large_texts, mix, shingle_hashes, word_hashes

#: Most labelled texts an index is learnt from; more are sampled by a hash of the text.
MAX_EXAMPLES = 20_000
#: Most terms of an index, the most telling ones first.
MAX_TERMS = 20_000
#: A term is telling if the classes' rates differ by this factor and this many standard errors.
LEAST_RATIO, LEAST_Z = 4.0, 4.0
#: Neighbours that vote, and examples of a block.
NEIGHBOURS, BLOCK = 15, 64
#: Votes of weight 1 that the rate among texts without telling terms counts for.
PRIOR_VOTES = 3.0
#: Lengths of the word beginnings that are terms besides whole words.
BEGINNINGS = range(4, 7)

_WORD = re.compile(r"[^\W\d_]+")


def _terms(text: str) -> Counter:
    """Words and, marked by a hyphen, beginnings of longer words, with their counts."""
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        found[word] += n
        for k in BEGINNINGS:
            if len(word) > k:
                found[word[:k] + "-"] += n
    return found


class ExampleIndex:
    """Labelled examples by their telling terms, with the best weight of each block."""

    def __init__(self, terms: dict[str, float], examples: list[tuple[int, dict[str, int], int | None]]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.idf = np.array(list(terms.values()))
        self.heads = {t[:3] for t in terms}
        bare = [label for label, counts, _ in examples if not counts]
        self.bare_rate = (sum(bare) + 0.5) / (len(bare) + 1.0) if bare else 0.5 * bool(examples)
        examples = [e for e in examples if e[1]]
        self.labels = np.array([label for label, _, _ in examples], np.int8)
        self.ids = [i for _, _, i in examples]
        lists = defaultdict(list)
        for i, (_, counts, _) in enumerate(examples):
            for term, weight in zip(*self._vector(counts)):
                lists[term].append((i, weight))
        size = -(-len(examples) // BLOCK)
        self.postings, self.best = {}, np.zeros((len(terms), size), np.float32)
        for term, rows in lists.items():
            ids, weights = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
            np.maximum.at(self.best[term], ids // BLOCK, np.nextafter(weights, 2).astype(np.float32) * np.float32(1.000001))
            self.postings[term] = ids, weights, np.searchsorted(ids, np.arange(size + 1) * BLOCK)

    def _vector(self, counts: dict[str, int]) -> tuple[list[int], np.ndarray]:
        terms = sorted(self.number[t] for t in counts)
        by_number = {self.number[t]: n for t, n in counts.items()}
        weights = (1 + np.log([by_number[t] for t in terms])) * self.idf[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def counts(self, text: str) -> dict[str, int]:
        """Telling terms of a text."""
        words = Counter(w for w in _WORD.findall(text.lower()) if w[:3] in self.heads)
        found: Counter = Counter()
        for word, n in words.items():
            if word in self.number:
                found[word] += n
            for k in BEGINNINGS:
                if len(word) > k and word[:k] + "-" in self.number:
                    found[word[:k] + "-"] += n
        return found

    def nearest(self, counts: dict[str, int]) -> list[tuple[float, int]]:
        """The nearest examples as (cosine, number), ties to the smaller number."""
        terms, query = self._vector(counts)
        bounds = query @ self.best[terms]
        found: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < -found[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, query):
                if term in self.postings:
                    ids, weights, ends = self.postings[term]
                    a, b = ends[block], ends[block + 1]
                    scores[ids[a:b] - block * BLOCK] += weight * weights[a:b]
            near = np.flatnonzero(scores)
            found = sorted([*found, *((-round(float(scores[i]), 9), int(block * BLOCK + i)) for i in near)])[:NEIGHBOURS]
        return [(-s, i) for s, i in found]

    def score(self, text: str) -> tuple[float, int, float, list[int | None]]:
        """Probability that the text is toxic, the nearest example's label (-1: none) and cosine, and the voters' ids."""
        counts = self.counts(text)
        near = self.nearest(counts) if counts else []
        if not near:
            return self.bare_rate, -1, 0.0, []
        votes = sum(s * int(self.labels[i]) for s, i in near)
        score = (votes + PRIOR_VOTES * self.bare_rate) / (sum(s for s, _ in near) + PRIOR_VOTES)
        return float(score), int(self.labels[near[0][1]]), near[0][0], [self.ids[i] for _, i in near]


def _leads(batches):
    """Labelled texts with a hash that near copies mostly share, and texts with one common passage do not.

    It joins the least three-word shingle in each of four random orders.
    """
    for batch in batches:
        texts = large_texts(batch.column(0))
        for first, last in blocks(texts):
            shingles, n = shingle_hashes(*word_hashes(texts.slice(first, last - first)), 3)
            lead = np.zeros(len(n), np.uint64)
            if len(shingles):
                starts = (np.cumsum(n) - n)[n > 0]
                for _ in range(4):
                    lead[n > 0] = mix(lead[n > 0]) + np.minimum.reduceat(shingles, starts)
                    shingles = mix(~shingles)
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lead.view(np.int64))], ["text", "toxic", "doc_id", "lead"])


def _class_counts(batches):
    rates: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for term in _terms(text):
                rates.setdefault(term, [0, 0])[toxic] += 1
    yield pd.DataFrame([(t, *n) for t, n in rates.items()], columns=["term", "clean", "toxic"])


def learn_toxicity(labelled: DataFrame) -> ExampleIndex:
    """An index of examples from ``text`` and ``toxic`` (0 or 1; other labels are ignored).

    At most MAX_EXAMPLES texts are used, and of near copies one for each label:
    the first by its text, so the order of the rows changes nothing.  A column
    ``doc_id``, if there is one, names the examples in the evidence of scores.
    """
    name = F.col("doc_id").cast("long") if "doc_id" in labelled.columns else F.lit(None).cast("long")
    labelled = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"), name.alias("doc_id"))
    share = min(1.0, MAX_EXAMPLES / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    examples = stored(chosen.mapInArrow(_leads, "text string, toxic int, doc_id long, lead long").groupBy("lead", "toxic").agg(
        F.min(F.struct("text", "doc_id")).alias("first")).select("lead", "toxic", "first.*"), "toxicity-examples")
    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    rates = examples.mapInPandas(_class_counts, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = F.col("toxic") / max(toxic, 1), F.col("clean") / max(clean, 1)
    both = (F.col("toxic") + F.col("clean")) / (toxic + clean or 1)
    error = F.sqrt(both * (1 - both) * (1 / max(toxic, 1) + 1 / max(clean, 1)) + 1e-12)
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    telling = rates.withColumn("z", F.abs(p - q) / error).where(
        (F.col("z") >= LEAST_Z) & (F.abs(F.log(ratio)) >= float(np.log(LEAST_RATIO)))) \
        .orderBy(F.desc("z"), "term").limit(MAX_TERMS).collect()
    terms = {r["term"]: float(np.log((toxic + clean + 1) / (r["toxic"] + r["clean"]))) for r in telling}
    lexicon = ExampleIndex(terms, [])

    def vectors(batches):
        for batch in batches:
            found = [lexicon.counts(t) for t in batch["text"]]
            yield pd.DataFrame({"lead": batch["lead"], "toxic": batch["toxic"], "doc_id": batch["doc_id"].astype("Int64"),
                                "terms": [list(f) for f in found], "counts": [list(f.values()) for f in found]})

    rows = examples.mapInPandas(vectors, "lead long, toxic int, doc_id long, terms array<string>, counts array<int>").collect()
    rows.sort(key=lambda r: (r["lead"], r["toxic"]))
    return ExampleIndex(terms, [(r["toxic"], dict(zip(r["terms"], r["counts"])), r["doc_id"]) for r in rows])


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text") -> DataFrame:
    """The table with ``toxicity`` (0 to 1), ``nearest_label``, ``nearest_cosine`` and ``evidence``.

    Equal texts score alike whatever their other columns hold, and null texts
    score as empty ones.  ``evidence`` lists the ids of the examples that voted,
    nearest first.  It is empty, and ``nearest_label`` null, for a text that holds
    no telling term.  A column of one of these names is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    added = ["toxicity", "nearest_label", "nearest_cosine", "evidence"]

    @F.pandas_udf("toxicity double, nearest_label int, nearest_cosine double, evidence array<long>")
    def scores(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t or "") for t in texts], columns=added)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    found = docs.select(*kept, scores(text_col).alias("_scores")).select(*kept, "_scores.*")
    return found.withColumn("nearest_label", F.when(F.col("nearest_label") >= 0, F.col("nearest_label")))


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index learnt from the labelled documents that are not held out."""
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return learn_toxicity(docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from labels of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = document_toxicity_index(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), index).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "nearest_label", "nearest_cosine", "evidence")
