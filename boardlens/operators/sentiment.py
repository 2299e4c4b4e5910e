"""Sentiment labelling of cleaned posts.

Two scorers share one rule: empty text is ``('NEUTRAL', 0.5)``, and a
scorer that fails on a row gives ``('ERROR', 0.0)`` for that row only.

* The lexicon scorer counts bull and bear words in the first 300 characters.
  It is a native expression, so it stays inside whole-stage code generation.
* A model scorer is any factory returning a batch function from texts to
  ``(label, score)`` pairs.  It runs in an iterator pandas UDF: the model is
  loaded once per task, scores a few texts at a time, since it pads them all to
  the longest, and a failing group is retried row by row so one bad text cannot
  fail its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardlens.functions.text import MODEL_INPUT_CHARS, model_input

# Lexicon of the stand-in scorer.
BULL_WORDS = ["多頭"]
BEAR_WORDS = ["空頭", "割韭菜"]

POSITIVE, NEGATIVE, NEUTRAL, ERROR = "Positive", "Negative", "NEUTRAL", "ERROR"

TEXTS_AT_ONCE = 100
BatchScorer = Callable[[list[str]], list[tuple[str, float]]]


def count_occurrences(text: Column, word: str) -> Column:
    """Non-overlapping occurrences of ``word``, left to right."""
    removed = F.replace(text, F.lit(word), F.lit(""))
    return ((F.char_length(text) - F.char_length(removed)) / F.lit(len(word))).cast("long")


def lexicon_sentiment(clean: Column) -> Column:
    """Struct ``(sentiment_label, sentiment_score)`` of the lexicon stand-in."""
    text = model_input(clean)
    p = sum((count_occurrences(text, w) for w in BULL_WORDS), F.lit(0).cast("long"))
    n = sum((count_occurrences(text, w) for w in BEAR_WORDS), F.lit(0).cast("long"))
    label = (F.when(clean == "", F.lit(NEUTRAL))
             .when(p >= n, F.lit(POSITIVE))
             .otherwise(F.lit(NEGATIVE)))
    score = (F.when(clean == "", F.lit(0.5))
             .otherwise((F.greatest(p, n) + 1).cast("double") / (p + n + 2).cast("double")))
    return F.struct(label.alias("sentiment_label"), score.alias("sentiment_score"))


def score_lexicon(df: DataFrame, clean_col: str = "clean_content") -> DataFrame:
    s = lexicon_sentiment(F.col(clean_col))
    return df.withColumn("_s", s).select(
        *[c for c in df.columns], F.col("_s.sentiment_label"), F.col("_s.sentiment_score"))


def _score_batch(scorer: BatchScorer, texts: list[str]) -> list[tuple[str, float]]:
    try:
        result = list(scorer(texts))
        if len(result) != len(texts):
            raise ValueError("scorer returned a different number of results")
        return result
    except Exception:
        out = []
        for t in texts:
            try:
                out.append(tuple(scorer([t])[0]))
            except Exception:
                out.append((ERROR, 0.0))
        return out


def model_sentiment(scorer_factory: Callable[[], BatchScorer]):
    """An iterator pandas UDF mapping cleaned text to ``(sentiment_label, sentiment_score)``."""

    @F.pandas_udf("sentiment_label string, sentiment_score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for texts in (batch.iloc[i:i + TEXTS_AT_ONCE] for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            head = texts.fillna("").map(lambda t: t[:MODEL_INPUT_CHARS])
            labels = pd.Series(NEUTRAL, index=texts.index, dtype=object)
            scores = pd.Series(0.5, index=texts.index, dtype="float64")
            todo = head[head != ""]
            if len(todo):
                results = _score_batch(scorer, todo.tolist())
                labels.loc[todo.index] = [r[0] for r in results]
                scores.loc[todo.index] = [float(r[1]) for r in results]
            yield pd.DataFrame({"sentiment_label": labels, "sentiment_score": scores})

    return score


def onnx_text_classifier(model: bytes, tokenizer: str, labels: dict[int, str], pad_id: int = 0,
                         max_tokens: int = 512) -> Callable[[], BatchScorer]:
    """Factory for a text classifier: an ONNX model's bytes and the JSON text of its ``tokenizers`` file.

    labels names the model's outputs.  Texts are cut to max_tokens.  The returned factory is called once per
    task on the executor and needs no file there.
    """
    def factory() -> BatchScorer:
        import numpy as np
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark's tasks share the cores already
        session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        encoder = Tokenizer.from_str(tokenizer)
        encoder.enable_truncation(max_tokens)
        encoder.enable_padding(pad_id=pad_id)
        names = {i.name for i in session.get_inputs()}

        def score(texts: list[str]) -> list[tuple[str, float]]:
            enc = encoder.encode_batch(texts)
            feeds = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                     "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
            if "token_type_ids" in names:
                feeds["token_type_ids"] = np.zeros_like(feeds["input_ids"])
            logits = session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
            z = np.exp(logits - logits.max(axis=1, keepdims=True))
            prob = z / z.sum(axis=1, keepdims=True)
            best = prob.argmax(axis=1)
            return [(labels[int(b)], float(prob[i, b])) for i, b in enumerate(best)]
        return score
    return factory
