"""A quality classifier: how well does a model of trusted text predict a document?

The model is an interpolated modified Kneser-Ney model of words and pairs of words.
It is trained on half of the trusted texts.  The other half, which it has not seen,
shows how surprising good text of each language and length is; documents that surprise
it far more are rejected.

Kneser-Ney probabilities add up from parts: each word and each pair that the model
knows shifts the log probability of a text by a fixed weight.  So a document's score is
a join of its words and pairs with the table of weights.  Both sides are dealt out by
n-gram in shards and travel as packed arrays, and a task looks up one shard at a time;
the table may grow with the trusted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlens.llm.steps import written
from boardlens.llm.words import in_pieces, window_digests, word_digests
from boardlens.session import scratch_path, short_lived_folders
from boardlens.sources.tables import table_path

LEAST_PAIRS = 2  # pairs seen less often get their probability from their words
FENCE = 3.0  # interquartile ranges above the upper quartile that are still usual
LEAST_RANGE = 0.1  # an interquartile range counts as this at least
LEAST_TEXTS = 30  # smaller length classes join a neighbouring one
LENGTHS = 32  # length classes, by powers of two
SLICES = 8  # packed n-grams take several times the room of the texts, so they are looked up in so many steps
TRUSTED_STEPS = 2
SHARD_WEIGHTS = 100_000
BLOCK_TEXTS = 500
BOUNDARY = np.uint64(1)  # stands before and after each text
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def words_of(text: str) -> np.ndarray:
    """Digests of a text's words between boundaries; characters of scripts without blanks are words of their own."""
    words = word_digests(text if text.isascii() else UNSPACED.sub(r" \1 ", text))
    return np.concatenate([[BOUNDARY], words, [BOUNDARY]])


def count_pairs(texts: DataFrame) -> DataFrame:
    """``first``, ``second`` and ``n``: how often the texts have each pair of neighbouring words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_pieces(batch.column(0).to_pylist(), 20 * BLOCK_TEXTS):
                words = [words_of(text) for text in part]
                pairs = np.concatenate([np.stack([w[:-1], w[1:]], 1) for w in words])
                digests = np.concatenate([window_digests(w, 2) for w in words])
                _, at, n = np.unique(digests, return_index=True, return_counts=True)
                first, second = (np.ascontiguousarray(pairs[at, i]).view(np.int64) for i in (0, 1))
                yield pa.record_batch({"first": first, "second": second, "n": n})

    return texts.select("text").mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(
        F.sum("n").alias("n"))


def discounted(counts: DataFrame, n: str) -> Column:
    """n less Chen and Goodman's discount, which follows from how many counts are 1 to 4."""
    seen = counts.agg(*(F.count_if(F.col(n) == i) for i in range(1, 5))).first()
    y = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    cuts = [min(max(i - (i + 1) * y * seen[i] / seen[i - 1], 0.1), 0.95 * i) if seen[i - 1] else 0.75 * i for i in (1, 2, 3)]
    return F.col(n) - F.when(F.col(n) == 1, cuts[0]).when(F.col(n) == 2, cuts[1]).otherwise(cuts[2])


def train(texts: DataFrame) -> tuple[DataFrame, float]:
    """The weights of known words and pairs, and the log probability of an unknown word.

    A text's log probability is that of as many unknown words, plus the weight of each of its words (``second``
    is null) and pairs.  A word's weight holds its own log probability and that of leaving its known pairs.
    """
    path = scratch_path(texts.sparkSession, "weights")
    with short_lived_folders(texts.sparkSession):
        return train_into(texts, path)


def train_into(texts: DataFrame, path: str) -> tuple[DataFrame, float]:
    """Write the weights under path; all tables before them may go afterwards."""
    pairs = written(count_pairs(texts), "pairs")
    kept, left = F.col("n") >= LEAST_PAIRS, discounted(pairs, "n")
    contexts = pairs.groupBy("first").agg(
        F.sum("n").alias("total"), F.sum(F.when(kept, left).otherwise(0)).alias("held"))
    # A word's own probability follows from the number of different words it comes after.
    words = written(pairs.groupBy("second").agg(F.count(F.lit(1)).alias("after")), "words")
    own = discounted(words, "after")
    sums = words.agg(F.sum("after").alias("after"), F.sum(own).alias("held"), F.count(F.lit(1)).alias("words")).first()
    unknown = (sums.after - sums.held) / sums.after / (sums.words + 1)
    words = written(words.join(contexts, F.col("first") == F.col("second")).select(
        F.col("second").alias("word"), (own / sums.after + unknown).alias("p"), "total",
        (1 - F.col("held") / F.col("total")).alias("back")), "words")
    before, after = (words.select(*(F.col(c).alias(f"{c}_{side}") for c in words.columns)) for side in ("a", "b"))
    usual = F.col("back_a") * F.col("p_b")
    known = pairs.select("first", "second", "n", left.alias("left")).where(kept).join(
        before, F.col("first") == F.col("word_a")).join(after, F.col("second") == F.col("word_b")).select(
        "first", "second", F.log((F.col("left") / F.col("total_a") + usual) / usual).alias("weight"))
    single = words.select(F.col("word").alias("first"), F.lit(None).cast("long").alias("second"),
                          F.log(F.col("p") * F.col("back") / unknown).alias("weight"))
    return written(single.unionByName(known), "weights", path), float(np.log(unknown))


PACKED = "shard int, block long, grams binary, weights binary, texts binary, sizes binary, keys binary"


def in_shards(grams: np.ndarray, shards: int, **more: np.ndarray) -> Iterator[dict]:
    """Split arrays by the shard of their n-gram."""
    shard = (grams >> np.uint64(40)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards), side="right")
    for number, part in enumerate(np.split(order, ends[:-1])):
        yield {"shard": number, "grams": grams[part].tobytes(), **{name: a[part].tobytes() for name, a in more.items()}}


def packed(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"shard": pa.int32(), "block": pa.int64()}
    names = [field.split()[0] for field in PACKED.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.binary())) for name in names]))


def pack_weights(weights: DataFrame, shards: int) -> DataFrame:
    """Weights by shard; ``block`` -1 puts them before the texts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(i).fill_null(0).to_numpy(False).view(np.uint64) for i in (0, 1))
            single = batch.column(1).is_null().to_numpy(False)
            pairs = window_digests(np.stack([first, second], 1).ravel(), 2)[::2] if len(first) else first
            rows = in_shards(np.where(single, first, pairs), shards, weights=batch.column(2).to_numpy().astype(np.float32))
            yield packed([{**row, "block": -1} for row in rows])

    return weights.select("first", "second", "weight").mapInArrow(pack, PACKED)


def pack_texts(texts: DataFrame, shards: int) -> DataFrame:
    """Words and pairs of the texts by shard; ``texts`` says which text of the block each belongs to."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in in_pieces(batch.to_pylist(), BLOCK_TEXTS):
                words = [words_of(row["text"]) for row in part]
                grams = np.concatenate([np.concatenate([w[1:], window_digests(w, 2)]) for w in words])
                sizes = np.array([len(w) - 1 for w in words], np.int64)
                rows = list(in_shards(grams, shards, texts=np.repeat(np.arange(len(part), dtype=np.uint16), 2 * sizes)))
                rows[0] |= {"sizes": sizes.tobytes(), "keys": b"".join(row["key"] for row in part)}
                yield packed([{**row, "block": block} for row in rows])
                block += 1

    return texts.select("key", "text").mapInArrow(pack, PACKED)


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and shard the sum of each text's weights; a shard's weights come before its texts."""
    shard, parts, grams, weights = None, [], None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != shard:
                shard, parts, grams = row["shard"], [], None
            if row["block"] < 0:
                parts.append((np.frombuffer(row["grams"], np.uint64), np.frombuffer(row["weights"], np.float32)))
                continue
            if grams is None:
                grams, weights = (np.concatenate([part[i] for part in parts] or [np.zeros(0)]) for i in (0, 1))
                order = np.argsort(grams)
                grams, weights = np.append(grams[order], np.uint64(0)).astype(np.uint64), np.append(weights[order], 0)
            asked = np.frombuffer(row["grams"], np.uint64)
            at = np.searchsorted(grams[:-1], asked)
            sums = np.bincount(np.frombuffer(row["texts"], np.uint16), np.where(grams[at] == asked, weights[at], 0))
            yield packed([{**row, "grams": None, "texts": None, "weights": sums.tobytes()}])


def score(texts: DataFrame, weights: DataFrame, unknown: float) -> DataFrame:
    """``key`` and ``surprise``, the mean negative log probability of a word, for each distinct key."""
    shards = weights.count() // SHARD_WEIGHTS + 16
    model = written(pack_weights(weights, shards), "packed-weights")

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard").to_pylist()
        sizes = np.frombuffer(rows[0]["sizes"], np.int64)
        total = sizes * unknown
        for row in rows:
            sums = np.frombuffer(row["weights"], np.float64)
            total[:len(sums)] += sums
        return pa.table({"key": [rows[0]["keys"][i:i + 16] for i in range(0, 16 * len(sizes), 16)], "surprise": -total / sizes})

    def part(number: int) -> DataFrame:
        some = texts.where(F.pmod(F.hash("key"), F.lit(SLICES)) == number)
        found = pack_texts(some, shards).unionByName(model).repartition(shards, "shard").sortWithinPartitions(
            "shard", "block").mapInArrow(look_up, PACKED)
        return written(found.groupBy("block").applyInArrow(add_up, "key binary, surprise double"), "surprises")

    return reduce(DataFrame.unionByName, map(part, range(SLICES))).groupBy("key").agg(F.min("surprise").alias("surprise"))


def joined_classes(texts: DataFrame) -> DataFrame:
    """``__lang``, ``size`` and ``class``: neighbouring length classes joined until each has LEAST_TEXTS texts."""
    def join(counts: pd.DataFrame) -> pd.DataFrame:
        n = counts.set_index("size")["count"].reindex(range(LENGTHS), fill_value=0)
        classes, total = [0], 0
        for size in range(1, LENGTHS):
            total += n[size - 1]
            full = total >= LEAST_TEXTS and n[size:].sum() >= LEAST_TEXTS
            classes.append(classes[-1] + full)
            total = 0 if full else total
        return pd.DataFrame({"__lang": counts["__lang"].iloc[0], "size": range(LENGTHS), "class": classes})

    return texts.groupBy("__lang", "size").count().groupBy("__lang").applyInPandas(
        join, "__lang string, size long, class long")


def limits(judges: DataFrame) -> DataFrame:
    """Per ``__lang`` and ``size`` the greatest usual ``surprise``, as ``most``."""
    classes = written(joined_classes(judges), "length-classes")
    found = judges.join(F.broadcast(classes), ["__lang", "size"]).groupBy("__lang", "class").agg(
        F.percentile_approx("surprise", [0.25, 0.75], 1000).alias("q"))
    room = FENCE * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_RANGE))
    return classes.join(found, ["__lang", "class"]).select("__lang", "size", (F.col("q")[1] + room).alias("most"))


def classify(docs: DataFrame, trusted: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """Add ``perplexity``, by word, and ``kept``; all rows and columns stay, and columns of these names are replaced.

    A text is rejected if the logarithm of its perplexity lies more than FENCE interquartile ranges above the upper
    quartile of the trusted texts of its language and length that the model was not trained on.  Each distinct text
    counts once, so copies move no limit.  Texts of a language without such trusted texts are kept, as there is
    nothing to judge them by, and so are all texts if there is no trusted text at all.  An empty or null text has
    no perplexity and is kept.  A null language is a language of its own.
    """
    key = F.unhex(F.md5(text))
    language = F.coalesce(lang, F.lit(""))
    size = F.least(F.floor(F.log2(F.length(text) + F.lit(1))), F.lit(LENGTHS - 1)).cast("long")
    rows = trusted.where(F.length(text) > 0).select(
        key.alias("key"), F.col(text).alias("text"), language.alias("__lang"), size.alias("size"))
    # In steps, since choosing the trusted texts may shuffle all texts.
    trusted = reduce(DataFrame.unionByName, [written(rows.where(
        F.pmod(F.hash("key"), F.lit(TRUSTED_STEPS)) == i).dropDuplicates(["key"]), "trusted") for i in range(TRUSTED_STEPS)])
    training = F.substring("key", 1, 1) < F.unhex(F.lit("80"))
    docs = docs.drop("perplexity", "kept")
    if trusted.where(training).isEmpty():
        return docs.withColumns({"perplexity": F.lit(None).cast("double"), "kept": F.lit(True)})
    weights, unknown = train(trusted.where(training))
    texts = docs.where(F.length(text) > 0).select(key.alias("key"), F.col(text).alias("text"))
    scored = written(score(texts, weights, unknown), "scores")
    usual = limits(trusted.where(~training).select("key", "__lang", "size").join(scored, "key"))
    rows = docs.withColumns({"__key": key, "__lang": language, "__size": size})
    found = scored.select(F.col("key").alias("__key"), "surprise")
    usual = usual.select("__lang", F.col("size").alias("__size"), "most")  # languages times LENGTHS
    return rows.join(found, "__key", "left").join(F.broadcast(usual), ["__lang", "__size"], "left").withColumns({
        "perplexity": F.exp("surprise"), "kept": F.coalesce(F.col("surprise") <= F.col("most"), F.lit(True))}).drop(
        "__key", "__lang", "__size", "surprise", "most")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that people labelled as good and not toxic.

    Labels grow with the documents, so both are shuffled; hashing the labels saves sorting the texts.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").hint("shuffle_hash")
    return docs.join(good, "doc_id", "left_semi")


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity, judged by the labelled good ones, and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return classify(docs, trusted_documents(docs, labels)).select("doc_id", "lang", "perplexity", "kept")
