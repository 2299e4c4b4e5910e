"""The analyzed table as a CSV hand-off between the enrich and dashboard stages.

The export is a folder of plain UTF-8 part files, each with a header; fields
holding a comma, quote or line break are quoted with inner quotes doubled,
and values are never trimmed.  The import also accepts a single file with a
byte order mark, and a header that already names the time column ``date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.text import format_token_list, parse_token_list
from boardlens.operators.items import parse_item_time
from boardlens.schemas import CSV_COLUMNS

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "lineSep": "\n"}
BOM = "﻿"


def csv_fields(analyzed: DataFrame) -> DataFrame:
    """The eleven fields as the text written for them; null becomes the empty field."""
    texts = {
        "created_at": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"),
        "tokens": format_token_list(F.col("tokens")),
        "sentiment_score": F.col("sentiment_score").cast("string"),
    }
    return analyzed.select(*[F.coalesce(texts.get(c, F.col(c)), F.lit("")).alias(c) for c in CSV_COLUMNS])


def export_csv(analyzed: DataFrame, path: str) -> DataFrame:
    """Write the hand-off CSV to ``path``, replacing a previous export; returns the written field texts."""
    fields = csv_fields(analyzed)
    (fields.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", "").csv(path))
    return fields


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-off CSV into typed analyzed rows; an unreadable path raises."""
    raw = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
           .option("inferSchema", "false").csv(path))
    renamed = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
    if "created_at" in renamed.columns:
        renamed = renamed.withColumnRenamed("created_at", "date")
    missing = [c for c in [*CSV_COLUMNS[:3], "date", *CSV_COLUMNS[4:]] if c not in renamed.columns]
    if missing:
        raise ValueError(f"hand-off CSV lacks columns {missing}")

    def text(c: str):
        return F.nullif(F.col(c), F.lit(""))

    return renamed.select(
        text("article_id").alias("article_id"), text("title").alias("title"), text("author").alias("author"),
        parse_item_time(text("date")).alias("date"), text("push_count").alias("push_count"),
        text("url").alias("url"), text("content").alias("content"),
        F.coalesce(F.col("clean_content"), F.lit("")).alias("clean_content"),
        parse_token_list(text("tokens")).alias("tokens"), text("sentiment_label").alias("sentiment_label"),
        text("sentiment_score").try_cast("double").alias("sentiment_score"))
