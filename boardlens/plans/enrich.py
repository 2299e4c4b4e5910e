"""The enrich stage: the store's recent days cleaned, segmented and labelled.

``enrich_recent_posts`` writes the analyzed table partitioned by day and reads
it back, so each row is scored exactly once however many dashboard panels
read it later.  ``analyzed_rows`` is the same computation over every store
day, left lazy: dashboard filters are pushed below it and only the columns a
panel needs are computed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.text import MODEL_INPUT_CHARS, WS, clean_content
from boardlens.operators.analyze import analyze, recent_days
from boardlens.operators.dashboard import newest_rows
from boardlens.operators.segment import segmenter
from boardlens.operators.sentiment import model_sentiment, onnx_text_classifier
from boardlens.operators.word_graph import word_graph_segmenter
from boardlens.plans.cleaning import cleaned_sql
from boardlens.plans.defaults import AS_OF
from boardlens.schemas import ANALYZED
from boardlens.session import scratch_path
from boardlens.sources import wordlists
from boardlens.sources.store import by_day
from boardlens.sources.tables import read_table, spread


def load_user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary words with their optional frequency and tag."""
    return wordlists.load_user_dictionary(spark, tables_dir)


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped stop words; case kept."""
    return wordlists.load_stopwords(spark, tables_dir)


def store_segmenter(spark: SparkSession, tables_dir: str, lookup: bool = False):
    return segmenter(spark, wordlists.load_user_dictionary(spark, tables_dir), lookup=lookup)


def analyzed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store row with its analysis, lazily."""
    return analyze(spread(read_table(spark, tables_dir, "post_store")), store_segmenter(spark, tables_dir))


def segment_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each cleaned post by forward longest match over the user dictionary."""
    return analyzed_rows(spark, tables_dir).select("article_id", "day", "tokens")


def segment_posts_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each cleaned post by a general dictionary, the user dictionary and a model for unknown words."""
    segment = word_graph_segmenter(read_table(spark, tables_dir, "base_words"), load_user_dictionary(spark, tables_dir),
                                   read_table(spark, tables_dir, "char_tags"))
    posts = spread(read_table(spark, tables_dir, "post_store"))
    return posts.select("article_id", "day", segment(clean_content(F.col("content"))).alias("tokens"))


def score_sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon stand-in label and confidence of each cleaned post."""
    return analyzed_rows(spark, tables_dir).select("article_id", "day", "sentiment_label", "sentiment_score")


def stored_classifier(spark: SparkSession, tables_dir: str):
    """Scorer factory of the exported sentiment model that the folder's ``model_files`` hold."""
    names = ["model.onnx", "tokenizer.json", "config.json"]
    rows = read_table(spark, tables_dir, "model_files").where(F.col("file_name").isin(names)).collect()
    model, tokenizer, config = (next(bytes(r.content) for r in rows if r.file_name == name) for name in names)
    config = json.loads(config)
    labels = {int(output): label for output, label in config["id2label"].items()}
    return onnx_text_classifier(model, tokenizer.decode(), labels, config["pad_token_id"])


def score_sentiment_model(spark: SparkSession, tables_dir: str, scorer_factory=None) -> DataFrame:
    """Label and confidence of each cleaned post by the stored sentiment model, or by another scorer factory."""
    rows = analyzed_rows(spark, tables_dir).select("article_id", "day", "clean_content")
    udf = model_sentiment(scorer_factory or stored_classifier(spark, tables_dir))
    scored = rows.select("article_id", "day", udf(F.col("clean_content")).alias("s"))
    return scored.select("article_id", "day", "s.sentiment_label", "s.sentiment_score")


def scan_recent_days(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store rows of ``as_of`` and the six days before it."""
    return recent_days(read_table(spark, tables_dir, "post_store"), as_of)


def enrich(spark: SparkSession, store: DataFrame, tables_dir: str, out_path: str) -> DataFrame:
    """Analyze ``store`` rows, write them partitioned by day to ``out_path`` and read them back."""
    analyzed = analyze(spread(store), store_segmenter(spark, tables_dir))
    by_day(analyzed).write.mode("overwrite").partitionBy("day").parquet(out_path)
    return spark.read.schema(ANALYZED).parquet(out_path).select(*ANALYZED.fieldNames())


def enrich_recent_posts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                        out_path: str | None = None) -> DataFrame:
    """The analyzed table of the last seven days, written partitioned by day."""
    path = out_path or scratch_path(spark, "analyzed")
    return enrich(spark, scan_recent_days(spark, tables_dir, as_of), tables_dir, path)


def preview_rows(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, n: int = 5) -> DataFrame:
    """The enrich run's preview: newest five analyzed rows with title, label and score."""
    newest = newest_rows(scan_recent_days(spark, tables_dir, as_of), n)
    analyzed = analyze(newest.drop("rank"), store_segmenter(spark, tables_dir))
    return newest_rows(analyzed, n).select("rank", "title", "sentiment_label", "sentiment_score", "article_id", "day")


# ---------------------------------------------------------------------------
# DuckDB statements.

DICTIONARY_SQL = r"""
SELECT word, v.freq AS freq, v.tag AS tag FROM (
  SELECT word, arg_max({'freq': freq, 'tag': tag}, line_no) AS v FROM (
    SELECT line_no,
           regexp_extract(s, '(?s)^(.+?)(?: ([0-9]+))?(?: ([a-z]+))?\z', 1) AS word,
           TRY_CAST(NULLIF(regexp_extract(s, '(?s)^(.+?)(?: ([0-9]+))?(?: ([a-z]+))?\z', 2), '') AS INTEGER) AS freq,
           NULLIF(regexp_extract(s, '(?s)^(.+?)(?: ([0-9]+))?(?: ([a-z]+))?\z', 3), '') AS tag
    FROM (SELECT line_no, regexp_replace(line, '^[WS]+|[WS]+\z', '', 'g') AS s FROM dict_lines)
    WHERE s <> ''
  ) GROUP BY word
)""".replace("WS", WS)

STOPWORDS_SQL = f"""
SELECT DISTINCT regexp_replace(line, '^[{WS}]+|[{WS}]+\\z', '', 'g') AS word FROM stopword_lines
WHERE regexp_replace(line, '^[{WS}]+|[{WS}]+\\z', '', 'g') <> ''"""

# The segmentation pattern built from the dictionary: longest words first, metacharacters escaped.
SEGMENT_PATTERN_SQL = f"""
SELECT '(' || coalesce(string_agg(regexp_replace(word, '([\\\\^$.|?*+()\\[\\]{{}}])', '\\\\\\1', 'g'), '|'
                                  ORDER BY length(word) DESC, word) || '|', '')
       || '[A-Za-z0-9]+|[^{WS}])' AS pattern
FROM ({DICTIONARY_SQL}) WHERE word <> ''"""


def analyzed_sql(source: str) -> str:
    """A query over store rows ``source`` adding the four analyzed columns."""
    mi = f"substring(clean_content, 1, {MODEL_INPUT_CHARS})"

    def occ(w: str) -> str:
        return f"((length({mi}) - length(replace({mi}, '{w}', ''))) // {len(w)})"

    p, n = occ("多頭"), f"({occ('空頭')} + {occ('割韭菜')})"
    return f"""
SELECT c.*,
       list_filter(regexp_extract_all(clean_content, pattern, 1), lambda t: length(t) >= 2) AS tokens,
       CASE WHEN clean_content = '' THEN 'NEUTRAL' WHEN {p} >= {n} THEN 'Positive' ELSE 'Negative' END
         AS sentiment_label,
       CASE WHEN clean_content = '' THEN 0.5
            ELSE (greatest({p}, {n}) + 1)::DOUBLE / ({p} + {n} + 2)::DOUBLE END AS sentiment_score
FROM ({cleaned_sql(source)}) c, ({SEGMENT_PATTERN_SQL}) pat"""


ANALYZED_SQL = analyzed_sql("post_store")
STORE_COLS = "article_id, title, author, created_at, push_count, url, content, day, first_seq, last_seq"
SEGMENT_POSTS_SQL = f"SELECT article_id, day, tokens FROM ({ANALYZED_SQL})"
SCORE_SENTIMENT_LEXICON_SQL = f"SELECT article_id, day, sentiment_label, sentiment_score FROM ({ANALYZED_SQL})"
RECENT_STORE_SQL = ("SELECT * FROM post_store WHERE day BETWEEN DATE '2026-06-03' - INTERVAL 6 DAY "
                    "AND DATE '2026-06-03'")
SCAN_RECENT_DAYS_SQL = f"SELECT {STORE_COLS} FROM ({RECENT_STORE_SQL})"
ENRICH_RECENT_POSTS_SQL = (f"SELECT {STORE_COLS}, clean_content, tokens, sentiment_label, sentiment_score "
                           f"FROM ({analyzed_sql('(' + RECENT_STORE_SQL + ')')})")
PREVIEW_ROWS_SQL = f"""
SELECT rank, title, sentiment_label, sentiment_score, article_id, day FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, article_id, day)::INTEGER AS rank
  FROM ({ENRICH_RECENT_POSTS_SQL})
) WHERE rank <= 5"""
