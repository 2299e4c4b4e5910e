"""The classifier's probabilities against a plain Kneser-Ney model, and its verdicts on cases without a language model."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from boardlens.llm import language_model


def plain_model(texts):
    """The probability of a word after another, by the textbook's sums over dictionaries; None is an unknown word."""
    pairs = Counter(pair for text in texts for w in [["|", *text.split(), "|"]] for pair in zip(w, w[1:]))

    def discounts(counts):
        n = Counter(counts)
        y = n[1] / (n[1] + 2 * n[2])
        return [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), 0.95 * i) if n[i] else 0.75 * i for i in (1, 2, 3)]

    after = Counter(b for _, b in pairs)
    cut, cut_after = discounts(pairs.values()), discounts(after.values())
    own = {w: (n - cut_after[min(n, 3) - 1]) / len(pairs) for w, n in after.items()}
    unknown = (1 - sum(own.values())) / (len(after) + 1)
    total, kept = Counter(), defaultdict(dict)
    for (a, b), n in pairs.items():
        total[a] += n
        if n >= 2:
            kept[a][b] = n - cut[min(n, 3) - 1]

    def p(b, a):
        left = 1 - sum(kept[a].values()) / total[a] if total[a] else 1
        return (kept[a].get(b, 0) / total[a] if total[a] else 0) + left * (own.get(b, 0) + unknown)

    return p, set(after)


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TEXTS", 7)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(words, range(30, 0, -1), k=rng.randint(1, 40))) for _ in range(60)]
    p, known = plain_model(texts[:40])
    assert all(math.isclose(sum(p(b, a) for b in [*known, None]), 1) for a in known)
    asked = [*texts, "new words w1 w2 here", "new", " "]
    rows = spark.createDataFrame([(bytes([i]) * 16, text) for i, text in enumerate(asked)], "key binary, text string")
    weights, unknown = language_model.train(rows.limit(40).orderBy("key"))
    got = {r.key[0]: r.surprise for r in language_model.score(rows, weights, unknown).collect()}
    for i, text in enumerate(asked):
        w = ["|", *text.split(), "|"]
        want = -sum(math.log(p(b, a)) for a, b in zip(w, w[1:])) / (len(w) - 1)
        assert math.isclose(got[i], want, rel_tol=1e-5), text


def test_texts_that_nothing_can_judge_are_kept(spark):
    docs = spark.createDataFrame(
        [(i, f"good words of text number {i % 7} and {i}", "en", "old") for i in range(200)]
        + [(300, "qx zk", "xx", ""), (301, "qx zk", None, ""), (302, None, None, ""), (303, "", "en", ""), (None, " ", "en", "")],
        "doc_id long, text string, lang string, perplexity string")
    for trusted in (docs.where("doc_id < 100"), docs.limit(0)):
        got = language_model.classify(docs, trusted).where(F.col("doc_id").isNull() | (F.col("doc_id") >= 300)).collect()
        assert len(got) == 5 and all(r.kept for r in got if r.doc_id)
        assert {r.doc_id for r in got if r.perplexity is None} >= {302, 303}
