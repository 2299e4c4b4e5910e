"""Terms that rise: stretches of days in which clearly more posts use a term than usual.

On each day a term is calm, used by its usual share of the posts, or rising, used by
twice that share.  Starting to rise has a price, so single lively days do not count; the
states that explain all days at the least total cost hold.  Only the daily counts of a
term are needed for that, so many terms are worked out at once as one matrix of days.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions.text import is_all_digits
from boardlens.operators.batches import in_parts
from boardlens.operators.terms import drop_stopwords

MATRIX_CELLS = 200_000
STRETCHES = "term string, first_day date, last_day date, posts bigint, weight double"
FOUND = pa.schema([("term", pa.string()), ("first_day", pa.date32()), ("last_day", pa.date32()), ("posts", pa.int64()),
                   ("weight", pa.float64())])


def rising_states(calm: np.ndarray, rising: np.ndarray, turn: float) -> np.ndarray:
    """Which days are rising, for each row of daily costs; calm where both are as good."""
    was_calm, was_rising = np.zeros(len(calm)), np.full(len(calm), math.inf)
    rose, stayed = np.zeros(calm.shape, bool), np.zeros(calm.shape, bool)
    for day in range(calm.shape[1]):
        rose[:, day] = was_rising < was_calm  # a calm day that follows a rising one
        stayed[:, day] = was_rising < was_calm + turn  # a rising day that follows a rising one
        was_calm, was_rising = (np.minimum(was_calm, was_rising) + calm[:, day],
                                np.minimum(was_calm + turn, was_rising) + rising[:, day])
    states = np.zeros(calm.shape, bool)
    state = was_rising < was_calm
    for day in reversed(range(calm.shape[1])):
        states[:, day] = state
        state = np.where(state, stayed[:, day], rose[:, day])
    return states


def rising_terms(posts: DataFrame, stop: DataFrame) -> DataFrame:
    """One row for each unbroken stretch of rising days: ``term, first_day, last_day, posts, weight``.

    posts has ``day`` and ``tokens``; a term, in lower case, counts once for each post.  ``posts`` are those with
    the term in the stretch, and ``weight`` says how much better rising explains its days than calm.  Terms in half
    of all posts or more never rise.
    """
    number = F.coalesce(F.unix_date("day"), F.lit(-(1 << 31)))  # posts without a day come first
    days = posts.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", "n", number.alias("number")).orderBy(
        "number").toPandas()  # a row for each calendar day
    total, turn = int(days["n"].sum()), math.log(max(1, len(days)))
    numbers, sizes = days["number"].to_numpy(), days["n"].to_numpy(float)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, max(1, MATRIX_CELLS // len(numbers))):
            term, n, daily = (part.column(name) for name in ("term", "n", "daily"))
            day, r = (column.to_numpy(zero_copy_only=False) for column in daily.flatten().flatten())
            counts = np.zeros((len(part), len(numbers)))
            counts[np.repeat(np.arange(len(part)), daily.value_lengths()), np.searchsorted(numbers, day)] = r
            share = n.to_numpy()[:, None] / total
            calm, rising = (-(counts * np.log(p) + (sizes - counts) * np.log1p(-p)) for p in (share, 2 * share))
            states = rising_states(calm, rising, turn)
            edges = np.diff(np.pad(states.astype(int), ((0, 0), (1, 1))), axis=1)
            (place, first), (_, after) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            found = [(term[t].as_py(), days["day"].iat[a], days["day"].iat[b - 1], int(counts[t, a:b].sum()),
                      float((calm - rising)[t, a:b].sum())) for t, a, b in zip(place.tolist(), first, after)]
            yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row)) for row in found], FOUND)

    spoken = F.array_distinct(F.transform("tokens", lambda t: F.lower(t)))
    daily = posts.select("day", F.explode(spoken).alias("term")).where(~is_all_digits(F.col("term"))).groupBy(
        "term", "day").agg(F.count(F.lit(1)).alias("r"))
    terms = drop_stopwords(daily, stop).groupBy("term").agg(
        F.sum("r").alias("n"), F.collect_list(F.struct(number.alias("day"), "r")).alias("daily"))
    # A rising post gains log 2 at most, so terms in fewer posts cannot pay for the turn.
    able = (F.col("n") * 2 < total) & (F.col("n") * math.log(2) > turn - 1e-6)
    return terms.where(able).mapInArrow(stretches, STRETCHES)
