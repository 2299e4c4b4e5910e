"""Heuristic quality rules, applied as a short-circuit cascade.

A text must pass every rule.  Its verdict does not depend on the rules' order,
but the cost does: a CASE expression stops at the first rule that rejects.  So
each rule is first timed on a sample, and the rules are ordered by the share they
reject for each second they cost.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlens.llm.steps import few_rows
from boardlens.sources.tables import table_path

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Each rule says, in SQL, when a text with at least one word is rejected; {text} stands for the text column.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars not between 2 * n_words and 20 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "capitals": r"regexp_count({text}, r'\p{{Lu}}') > 0.4 * word_chars",
    "few_letters": r"regexp_count({text}, r'\p{{L}}') < 0.6 * word_chars",
}


def repeated_words(words: str) -> dict[str, Column]:
    """Steps, each a column on the ones before, to the number of words in 3-word windows found twice or more.

    All windows are sorted with their places, so equal ones stand side by side: n log n steps for a text
    of n words, however often its windows repeat.  arrays_zip names its fields 0, 1, 2 ... unless they are columns.
    """
    return {
        "__w0": F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        "__w1": F.slice(words, 2, F.size(words)),
        "__w2": F.slice(words, 3, F.size(words)),
        "__at": F.expr(f"sequence(1, size({words}) + 1)"),
        "__windows": F.expr("sort_array(slice(arrays_zip(__w0, __w1, __w2, __at), 1, size(__w0)))"),
        "__after": F.expr("slice(__windows, 2, size(__windows))"),
        "__equal": F.expr("""filter(arrays_zip(__windows, __after), p -> p.__windows.__w0 = p.__after.__w0
            and p.__windows.__w1 = p.__after.__w1 and p.__windows.__w2 = p.__after.__w2)"""),
        "__place": F.expr("sort_array(array_union(__equal.__windows.__at, __equal.__after.__at))"),
        "__next": F.expr("slice(__place, 2, size(__place))"),
        "n_repeat_words": F.expr("""aggregate(arrays_zip(__place, __next), 0L,
            (n, p) -> n + least(3, coalesce(p.__next - p.__place, 3)))"""),
    }


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each text; a null text has no words.

    Words are runs of anything but ASCII blanks.  ``n_lines`` counts lines with a word, ``n_dup_lines``
    those equal to an earlier one.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumns({
        "__words": F.array_remove(F.split(full, r"[\x20\x09-\x0D]+"), ""),
        "__lines": F.filter(F.split(full, "\n"), lambda line: F.translate(line, BLANKS, "") != "")})
    df = df.withColumns({
        "n_words": F.size("__words").cast("long"), "word_chars": F.length(F.translate(full, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(full) - F.length(F.translate(full, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")})
    steps = repeated_words("__words")
    for name, column in steps.items():
        df = df.withColumn(name, column)
    return df.drop("__words", "__lines", *(name for name in steps if name.startswith("__")))


def order_rules(df: DataFrame, text: str, rules: dict[str, Column], sample_rows: int = 2000) -> list[str]:
    """The rules by rejections for each second of cost, highest first, as measured on sample_rows rows."""
    sample = text_statistics(few_rows(df, sample_rows), text).persist()
    try:
        sample.count()
        gain = {}
        for name, rejects in rules.items():
            started = time.perf_counter()
            rejected = sample.where(rejects).count()
            gain[name] = rejected / (time.perf_counter() - started)
    finally:
        sample.unpersist()
    return sorted(gain, key=lambda name: (-gain[name], name))


def apply_rules(df: DataFrame, text: str = "text", rules: dict[str, str] | None = None, min_words: int = 50,
                max_repeated: float = 0.5) -> DataFrame:
    """Add text statistics, ``base_failed`` and ``kept``.

    The base check fails texts with fewer than min_words words, or more than max_repeated of them in
    repeated 3-word windows; kept means that base check and all rules are passed.  A null or empty text
    fails.  Columns of the input named like the added ones are replaced; no row is dropped.
    """
    rejects = {name: F.expr(rule.format(text=f"`{text}`")) for name, rule in (rules or RULES).items()}
    counted = text_statistics(df, text)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order_rules(df, text, rejects):
        verdict = verdict.when(rejects[name], False)
    return counted.withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and the verdict of the quality rules."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept")
