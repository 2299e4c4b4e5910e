"""New words for the segmentation dictionary, found by how characters keep company.

A word's characters stand together far more often than chance has it (cohesion),
and what stands before and after it varies (freedom).  Both follow from one count
of all character sequences: a sequence's neighbours are the sequences one
character longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boardlens.sources.store import stage

HAN = r"[\x{4e00}-\x{9fa5}]"


def count_sequences(texts: DataFrame, column: str, longest: int) -> DataFrame:
    """Occurrences ``n`` of every sequence of 1 to ``longest`` Han characters, overlapping ones included."""
    found = F.concat(*(F.regexp_extract_all(F.col(column), F.lit(f"(?=({HAN}{{{size}}}))"), 1)
                       for size in range(1, longest + 1)))
    sequences = texts.select(F.explode_outer(found).alias("word")).where("word is not null")
    return sequences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def neighbour_entropy(words: DataFrame, longer: DataFrame, inner: str, name: str) -> DataFrame:
    """Entropy of the character on one side of each word; the edge of a run counts as one more character.

    inner takes the word out of a sequence one character longer.
    """
    sides = longer.groupBy(F.expr(inner).alias("word")).agg(
        F.sum("n").alias("inside"), F.sum(F.expr("n * ln(n)")).alias("weighted"))
    edge = F.col("n") - F.coalesce("inside", F.lit(0))
    weighted = F.coalesce("weighted", F.lit(0.0)) + F.when(edge > 0, edge * F.log(edge)).otherwise(0.0)
    return words.join(sides, "word", "left").select(*words.columns, (F.log("n") - weighted / F.col("n")).alias(name))


def word_candidates(texts: DataFrame, column: str, least_count: int, least_cohesion: float, least_freedom: float,
                    longest: int = 4) -> DataFrame:
    """Sequences of 2 to ``longest`` Han characters that behave like words: ``word``, ``n``, ``cohesion``, ``freedom``.

    cohesion compares the word's count with what chance would give, at the cut where that is least.
    freedom is the smaller entropy of its two neighbours.
    """
    counts = stage(texts.sparkSession, count_sequences(texts, column, longest + 1), "sequences")
    size = F.char_length("word")
    total = counts.where(size == 1).agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= least_count)  # a word's parts are as frequent as the word
    cuts = frequent.where(size.between(2, longest)).select("word", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("at"))
    cuts = cuts.select("word", "n", F.expr("substring(word, 1, at)").alias("a"), F.expr("substring(word, at + 1)").alias("b"))
    parts = frequent.where(size < longest)
    chance = cuts.join(parts.toDF("a", "n_a"), "a").join(parts.toDF("b", "n_b"), "b")
    words = chance.groupBy("word", "n").agg(F.min(
        F.col("n") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("cohesion"))
    words = words.where(F.col("cohesion") >= least_cohesion)

    longer = counts.where(size > 2)
    words = neighbour_entropy(words, longer, "substring(word, 2)", "before")
    words = neighbour_entropy(words, longer, "left(word, char_length(word) - 1)", "after")
    return words.select("word", "n", "cohesion", F.least("before", "after").alias("freedom")).where(
        F.col("freedom") >= least_freedom)
