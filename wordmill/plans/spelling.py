"""Likely misspellings of a corpus: rare words one slip away from far more frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import tokenize
from ..operators.graph import cut_lineage
from ..sources.tables import table


def _stems(words: DataFrame) -> DataFrame:
    """``words`` with ``stem``: the word itself, and the word without each of its letters.

    ``pos`` and ``letter`` tell what was left out; ``pos`` is 0 for the whole word.
    """
    stem = F.expr("""transform(sequence(0, length(word)), i -> named_struct(
        'stem', if(i = 0, word, concat(left(word, i - 1), substr(word, i + 1))), 'pos', i,
        'letter', if(i = 0, '', substr(word, i, 1))))""")
    return words.select("*", F.inline(stem))


def suggest_spellings(lines: DataFrame, times: int = 100) -> DataFrame:
    """word, cnt, suggestion, suggestion_cnt: words with a ``times`` as frequent word one slip away.

    A slip adds, leaves out or replaces a letter or swaps two neighbours.  Two such
    words share what is left when one letter is taken from either or both, and the
    places and letters taken tell whether it was one slip.  A stem has at most a few
    dozen words for each of its letters, so no join key grows with the corpus.
    """
    counts = cut_lineage(tokenize(lines, lower=True).groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    frequent = counts.where(F.col("cnt") >= times)
    # Only words about as long as a frequent one are taken apart.
    lengths = frequent.select(F.explode(F.expr("sequence(length(word) - 1, length(word) + 1)")).alias("length")).distinct()
    near = counts.join(lengths, F.length("word") == F.col("length"), "left_semi")
    a = _stems(near)
    b = _stems(frequent).select("stem", *[F.col(c).alias(f"b_{c}") for c in ("word", "cnt", "pos", "letter")])
    one_slip = ((F.col("pos") == 0) | (F.col("b_pos") == 0) | (F.col("pos") == F.col("b_pos"))
                | (F.abs(F.col("pos") - F.col("b_pos")) == 1) & (F.col("letter") == F.col("b_letter")))
    pairs = a.join(b, "stem").where((F.col("b_cnt") >= times * F.col("cnt")) & one_slip)
    best = F.min(F.struct((-F.col("b_cnt")).alias("less"), F.col("b_word").alias("word"))).alias("best")
    return pairs.groupBy("word", "cnt").agg(best).select(
        "word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_cnt"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus words that are probably misspelt, each with the word that was probably meant."""
    return suggest_spellings(table(spark, data_dir, "text_lines"))
