"""The segmentation dictionary and stop-word lists, parsed from their line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.text import strip_ws
from boardlens.sources.tables import read_table, table_exists

# word, then optionally ' ' + decimal freq, then optionally ' ' + lower-case tag; the word is as short as possible.
DICT_LINE = r"(?s)^(.+?)(?: ([0-9]+))?(?: ([a-z]+))?\z"


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Dictionary lines ``(line_no, line)`` to one row per word ``(word, freq, tag)``; the last line of a word wins."""
    stripped = lines.select("line_no", strip_ws(F.col("line")).alias("s")).where(F.col("s") != "")
    parsed = stripped.select(
        "line_no",
        F.regexp_extract("s", DICT_LINE, 1).alias("word"),
        F.expr(f"try_cast(nullif(regexp_extract(s, '{_sql_escape(DICT_LINE)}', 2), '') AS INT)").alias("freq"),
        F.nullif(F.regexp_extract("s", DICT_LINE, 3), F.lit("")).alias("tag"),
    )
    return (parsed.groupBy("word")
            .agg(F.max_by(F.struct("freq", "tag"), "line_no").alias("v"))
            .select("word", "v.freq", "v.tag"))


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Stop-word lines to distinct stripped words; case is kept."""
    return (lines.select(strip_ws(F.col("line")).alias("word"))
            .where(F.col("word") != "")
            .distinct())


def load_user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(read_table(spark, tables_dir, "dict_lines"))


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop words of the folder; a missing stop-word table gives an empty set."""
    if not table_exists(spark, tables_dir, "stopword_lines"):
        return spark.createDataFrame([], "word string")
    return parse_stopwords(read_table(spark, tables_dir, "stopword_lines"))


def _sql_escape(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")
