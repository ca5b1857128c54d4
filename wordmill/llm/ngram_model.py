"""Texts scored by a language model of word trigrams.

The model smooths each order with the one below it: the trigram estimate with
the bigram's, that with the word's own.  Its n-grams lie in tries that lead
from a word to the words before it.  A trie's levels are flat arrays in one
buffer: pointers to the next level in Elias-Fano code, context numbers of four
bytes, and smoothed log probabilities quantised to two bytes.  An n-gram is
found by searching each context only among those of the node above.

The n-grams of the whole corpus are dealt to shards by the word before the
last, and after frequent words further by the last one, so no word overloads a
shard.  Every word is a context of its own.  The counts of frequent words are
known to all shards.  A rare word's count is known where it is the word before,
and every word is followed by another or by the text's end, so that shard adds
the word's own probability to the texts' scores.  Only where a rare word is
known to follow the word before is its own probability left out: next to a
sighting it weighs less than the rounding of the log probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import stored
from .tokens import blocks, large_texts, mix, word_hashes

#: Numbers of two bytes: 0 for a rare word, which goes by its hash, then the frequent ones, and the last for a text's start.
RARE, START = 0, 65_535
#: How many words are frequent, at most.
FREQUENT = START - 2
#: Tokens of a shard, about.
SHARD_TOKENS = 2_000_000
#: How many occurrences the lower order's estimate counts for, after a word and after a pair of words.
PAIR_PRIOR, TRIPLE_PRIOR = 2_000.0, 5_000.0
#: The end of a text, as a word's hash.
END = np.uint64(1)
#: Steps of a quantised log10 probability.
STEP = 1 / 2048


class EliasFano:
    """A non-decreasing sequence in about two bits a value plus the bits of the mean gap."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.int64)
        n = len(values)
        self.low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(self.low_bits)) & 1
        self.low = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
        at = (values >> self.low_bits) + np.arange(n)
        bits = np.zeros((int(at[-1]) // 64 + 1) * 64 if n else 64, np.uint8)
        bits[at] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right")
        bits = self.high[word]
        left = i - (self.ones[word] - np.bitwise_count(bits))
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            above = left >= ones
            left = left - np.where(above, ones, 0)
            bits = np.where(above, bits >> np.uint64(half), bits)
            place = place + half * above
        value = (place - i) << self.low_bits
        for b in range(self.low_bits):
            at = i * self.low_bits + b
            value |= ((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << b
        return value


def _quantised(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.round((logs + 24) / STEP), 0, 65_535).astype(np.uint16)


def _restored(codes: np.ndarray) -> np.ndarray:
    return codes * STEP - 24


class Trie:
    """Counted trigrams of a shard by word, word before and word before that.

    ``nodes`` are the distinct (word, context, earlier context) in order,
    ``counts`` how often each occurs.  ``chance`` is the probability of each
    word alone, 0 if it is added elsewhere, ``total`` the occurrences of each
    context, and ``priors`` the weights of the lower orders.
    """

    def __init__(self, nodes, counts, chance, total, priors):
        word, before, earlier = nodes
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1])
        pair = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.pair_prior, self.triple_prior = priors
        self.words, self.total = np.log10(np.where(chance > 0, chance, 1)), total
        self.pair_context, self.triple_context = before[first].astype(np.uint32), earlier.astype(np.uint32)
        self.pairs_from = EliasFano(np.searchsorted(word[first], np.arange(len(chance) + 1)))
        self.triples_from = EliasFano(np.append(first, len(word)))
        pairs = np.bincount(pair, counts, minlength=len(first))
        smooth = (pairs + self.pair_prior * chance[word[first]]) / (total[self.pair_context] + self.pair_prior)
        self.pair_logs = _quantised(np.log10(smooth))
        self.triple_logs = _quantised(np.log10(counts + self.triple_prior * smooth[pair]))
        self.follow_logs = _quantised(np.log10(pairs + self.triple_prior))

    @staticmethod
    def _find(contexts, low, high, wanted):
        """Where each wanted context lies among its node's own ones, or -1."""
        end = high
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) >> 1
            right = contexts[middle] < wanted[open_]
            low[open_[right]] = middle[right] + 1
            high = high.copy() if high is end else high
            high[open_[~right]] = middle[~right]
        hit = low < end
        hit[hit] = contexts[low[hit]] == wanted[hit]
        return np.where(hit, low, -1)

    def score(self, word, before, earlier, ends) -> np.ndarray:
        """Log10 terms of the given n-grams; ``ends`` marks those that end a text."""
        pair = self._find(self.pair_context, self.pairs_from[word], self.pairs_from[word + 1], before)
        known = pair >= 0
        logs = self.words[word] + np.log10(self.pair_prior / (self.total[before] + self.pair_prior))
        logs[known] = _restored(self.pair_logs[pair[known]])
        deep = before != START
        found = np.full(len(word), -1)
        at = np.flatnonzero(deep & known)
        found[at] = self._find(self.triple_context, self.triples_from[pair[at]], self.triples_from[pair[at] + 1], earlier[at])
        logs[deep] += np.log10(self.triple_prior)
        logs[found >= 0] = _restored(self.triple_logs[found[found >= 0]])
        # The trigram after this word is divided by how often this word follows the one before.
        follow = np.full(len(word), np.log10(self.triple_prior))
        follow[known] = _restored(self.follow_logs[pair[known]])
        return logs - np.where(ends, 0, follow)


def _word_counts(batches):
    for batch in batches:
        texts, learn = large_texts(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
        for first, last in blocks(texts):
            words, n = word_hashes(texts.slice(first, last - first))
            words, counts = np.unique(words[np.repeat(learn[first:last], n)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


#: Columns of a shard's part of a block: the packed n-grams, or what their scores add up to.
_PACK = ["numbers", "hashes", "doc", "learn"]
_SUMS = ["doc", "score", "rare_doc", "rare_base", "rare_known", "rare_score", "keys", "tokens"]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpacked(column, kind) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(b), kind) for b in column]


def _groups(texts, count: int = 2):
    """Ranges of ``count`` blocks each, with the words and word counts of their texts."""
    parts = list(blocks(texts))
    for i in range(0, len(parts), count):
        found = [word_hashes(texts.slice(a, b - a)) for a, b in parts[i:i + count]]
        yield parts[i][0], parts[min(i + count, len(parts)) - 1][1], *(np.concatenate(c) for c in zip(*found))


def _ngrams(shards: int, shared, scale: float):
    """Each group of texts as n-grams by shard, ordered by the word before.

    ``numbers`` lists the words before, the last words and the earlier words,
    and ``hashes`` tells the rare ones among them in the same order.  One more
    row holds the group's keys and what frequent words add to the base scores;
    it passes the shards by under a negative number.
    """
    def run(batches):
        known, number, often = shared.value[:3]
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, keys = large_texts(batch.column(0)), batch.column(2).to_numpy()
            learn = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last, words, n in _groups(texts):
                group += 1
                ends = np.cumsum(n + 1) - 1
                tokens = np.full(len(words) + len(n), END)
                tokens[np.delete(np.arange(len(tokens)), ends)] = words
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                word = np.where(known[at] == tokens, number[at], RARE).astype(np.uint16)
                owner = np.repeat(np.arange(len(n), dtype=np.uint32), n + 1)

                def shifted(values, start):
                    out = np.concatenate([[start], values[:-1]]).astype(values.dtype)
                    out[ends - n] = start
                    return out

                before, last_hash = shifted(word, START), shifted(tokens, 0)
                numbers = np.stack([before, word, shifted(before, START)])
                hashes = np.stack([last_hash, tokens, shifted(last_hash, 0)])
                shard = (mix(last_hash + np.where(before != RARE, tokens, np.uint64(0))) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard << 32 | before.astype(np.int64) << 16 | word, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                kind = np.uint16 if len(n) <= 65_536 else np.uint32
                bits = _packed(np.packbits(learn[first:last]))
                logs = np.where(word != RARE, np.log10((often[word] + 0.5) / scale), 0.0)
                sums = lambda values: np.bincount(owner, values, minlength=len(n))
                rows = [(-1 - group % shards, group, len(n), _packed(sums(word != RARE).astype(np.uint32)), _packed(sums(logs)),
                         _packed(keys[first:last]), _packed(n.astype(np.uint32)))]
                for s in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[s]:cuts[s + 1]]
                    part = numbers[:, own]
                    rows.append((int(s), group, len(n), _packed(part), _packed(hashes[:, own][part == RARE]),
                                 _packed(owner[own].astype(kind)), bits))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4])], ["shard", "group", "size", *_PACK])
    return run


def _score_shard(shared, scale: float):
    """Build a shard's trie from its learning n-grams and add up its part of every text's scores."""
    def run(packs: pd.DataFrame) -> pd.DataFrame:
        if packs["shard"].iloc[0] < 0:
            passed = packs.rename(columns={"numbers": "rare_known", "hashes": "rare_base", "doc": "keys", "learn": "tokens"})
            return passed.assign(doc=None, score=None, rare_doc=None, rare_score=None)[["group", *_SUMS]]
        known, number, often, priors = shared.value
        sizes = packs["size"].to_numpy()
        docs = [np.frombuffer(zstandard.decompress(b), np.uint16 if n <= 65_536 else np.uint32) for b, n in zip(packs["doc"], sizes)]
        shift = np.concatenate([[0], np.cumsum(sizes)])
        doc = np.concatenate([d + s for d, s in zip(docs, shift)])
        learn = np.concatenate([np.unpackbits(b, count=n) for b, n in zip(_unpacked(packs["learn"], np.uint8), sizes)])[doc]
        # Rare words are numbered within the shard, after the frequent ones.
        ids = np.concatenate(_unpacked(packs["numbers"], np.uint16)).astype(np.int64)
        rare_words, inverse = np.unique(np.concatenate(_unpacked(packs["hashes"], np.uint64)), return_inverse=True)
        ids[ids == RARE] = START + 1 + inverse
        size = START + 1 + len(rare_words)
        cuts = np.cumsum([3 * len(d) for d in docs])[:-1]
        before, word, earlier = np.concatenate([part.reshape(3, -1) for part in np.split(ids, cuts)], axis=1)
        pairs, pair = np.unique(word * size + before, return_inverse=True)
        nodes, node = np.unique(pair * size + earlier, return_inverse=True)
        learnt = np.bincount(node, learn, minlength=len(nodes))
        pair, earlier = np.divmod(nodes, size)
        word, before = np.divmod(pairs[pair], size)

        rare = before > START
        total = np.bincount(before[rare], learnt[rare], minlength=size)
        total[:START + 1] = often
        chance = np.zeros(size)
        chance[:START + 1] = (often + 0.5) / scale
        seen = learnt > 0
        trie = Trie((word[seen], before[seen], earlier[seen]), learnt[seen], chance, total, priors)
        logs = trie.score(word, before, earlier, word == number[np.searchsorted(known, END)])
        # A rare word before adds its own probability, to the score only if it is new after the earlier word.
        single = np.where(rare, np.log10((total[before] + 0.5) / scale), 0.0)
        _, follows = np.unique(before[rare] * size + earlier[rare], return_inverse=True)
        new = np.zeros(len(nodes))
        new[rare] = np.bincount(follows, learnt[rare])[follows] == 0
        sums = lambda at, values: np.bincount(doc[at], values, minlength=int(shift[-1]))
        odd = np.flatnonzero(rare[node])
        at = node[odd]
        held, score = sums(slice(None), None), sums(slice(None), logs[node])
        rare_held, base, hits, own = sums(odd, None), sums(odd, single[at]), sums(odd, total[before[at]] > 0), sums(odd, (single * new)[at])
        rows = []
        for group, a, b in zip(packs["group"], shift, shift[1:]):
            here, odd = np.flatnonzero(held[a:b]), np.flatnonzero(rare_held[a:b])
            kind = np.uint16 if b - a <= 65_536 else np.uint32
            rows.append((group, *map(_packed, (here.astype(kind), score[a:b][here].astype(np.float32), odd.astype(kind), base[a:b][odd],
                                               hits[a:b][odd].astype(np.uint32), own[a:b][odd].astype(np.float32))), None, None))
        return pd.DataFrame(rows, columns=["group", *_SUMS])
    return run


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The scores of one group of texts, from its own row and those of all shards."""
    own = parts[parts["keys"].notna()].iloc[0]
    keys, tokens, known, base = (_unpacked([own[c]], kind)[0] for c, kind in (
        ("keys", np.int64), ("tokens", np.uint32), ("rare_known", np.uint32), ("rare_base", np.float64)))
    known, base, score = known.astype(np.int64), base.copy(), np.zeros(len(keys))
    kind = np.uint16 if len(keys) <= 65_536 else np.uint32
    parts = parts[parts["keys"].isna()]
    for doc, value, odd, log, hits, own in zip(*(_unpacked(parts[c], k) for c, k in (
            ("doc", kind), ("score", np.float32), ("rare_doc", kind), ("rare_base", np.float64), ("rare_known", np.uint32),
            ("rare_score", np.float32)))):
        score[doc] += value
        score[odd] += own
        base[odd] += log
        known[odd] += hits
    return pd.DataFrame({"key": keys, "tokens": tokens.astype(np.int64) + 1, "known": known, "base": base, "score": score})


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which the SQL condition ``learn`` holds.
    Tokens are runs of non-space characters with A-Z lower-cased, and one end a
    text; null texts count as empty.  ``base_score`` adds up the log10
    probabilities of the words alone, ``score`` those given the two words
    before.  Repeated rows learn and come back as often as they came, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"),
                       F.xxhash64(id_col, text).alias("key"), F.col(id_col).alias("id"))
    texts = rows.drop("id")
    counts = stored(texts.select("text", "learn").mapInArrow(_word_counts, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "ngram-words")
    members = stored(rows.select("id", "key", "learn"), "ngram-rows")
    ended, size = members.agg(F.count_if("learn"), F.count(F.lit(1))).first()
    distinct, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = distinct + bool(ended), tokens + ended
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    # The end of a text is never a context; it is listed for its count, which every shard needs.
    words = np.append(top["word"].to_numpy(np.int64).view(np.uint64), END)
    n = np.append(top["n"].to_numpy(np.int64), ended)
    order = np.argsort(words)
    often = np.zeros(START + 1)
    often[1:len(n) + 1], often[START] = n, ended
    shared = spark.sparkContext.broadcast(
        (words[order], (np.arange(len(words)) + 1)[order], often, (PAIR_PRIOR, TRIPLE_PRIOR)))
    shards = max(1, round(tokens * size / max(ended, 1) / SHARD_TOKENS))
    scale = tokens + 0.5 * (distinct + 1)
    columns = lambda names: ", ".join(f"{c} binary" for c in names)
    packed = texts.mapInArrow(_ngrams(shards, shared, scale), f"shard int, group long, size long, {columns(_PACK)}")
    parts = packed.groupBy("shard").applyInPandas(
        _score_shard(shared, scale), f"group long, {columns(_SUMS)}").groupBy("group").applyInPandas(
        _add_up, "key long, tokens long, known long, base double, score double")
    sums = parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")])
    # Rows with one key are equal, so each has an equal part of the key's sums.
    copies = members.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    return members.join(sums.join(copies, "key"), "key").select(
        F.col("id").alias(id_col), F.expr("tokens div copies").alias("n_tokens"), F.expr("known div copies").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document, by a model learnt without the held-out fifth.

    A document is held out if the checksum of its id leaves 1 when divided by 5.
    """
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 1"
    scores = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), f"not ({held_out})")
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
