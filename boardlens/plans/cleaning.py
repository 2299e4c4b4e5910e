"""Per-post cleaning jobs over the article store.

Each job maps one store row to one output row keyed by ``(day, article_id)``
with a single native projection: no shuffle, and the scan reads only the
``article_id``, ``day`` and ``content`` columns.

The ``*_SQL`` constants state the same results in DuckDB's SQL over the
store table and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions import text
from boardlens.sources.tables import read_table, spread


def _per_post(spark: SparkSession, tables_dir: str, expr, name: str) -> DataFrame:
    store = spread(read_table(spark, tables_dir, "post_store"))
    return store.select("article_id", "day", expr(F.col("content")).alias(name))


def strip_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content without its signature block."""
    return _per_post(spark, tables_dir, text.strip_signature, "text")


def strip_banners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content without the board's system banners."""
    return _per_post(spark, tables_dir, text.strip_banners, "text")


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content without quoted reply lines."""
    return _per_post(spark, tables_dir, text.strip_quotes, "text")


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content without web addresses."""
    return _per_post(spark, tables_dir, text.strip_urls, "text")


def keep_text_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content reduced to Han, ASCII letters, digits and whitespace."""
    return _per_post(spark, tables_dir, text.keep_text_chars, "text")


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaning chain; never null."""
    return _per_post(spark, tables_dir, text.clean_content, "clean_content")


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 300 characters of each cleaned post, what a sentiment scorer sees."""
    return _per_post(spark, tables_dir, lambda c: text.model_input(text.clean_content(c)), "model_input")


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules.  Java and RE2 read these patterns alike.

def _sql_strip_ws(e: str) -> str:
    return f"regexp_replace({e}, '{text.EDGE_WS}', '', 'g')"


def _sql_is_separator(x: str) -> str:
    s = _sql_strip_ws(x)
    return f"({s} = '--' OR starts_with({s}, '-- '))"


def signature_stripped_sql(source: str, column: str, out: str) -> str:
    """A query over ``source`` adding ``out`` = ``column`` without its signature block."""
    return f"""
SELECT * EXCLUDE (_l, _last, _cut),
       CASE WHEN _cut >= 1 THEN array_to_string(_l[1:_cut], chr(10)) ELSE {column} END AS {out}
FROM (
  SELECT *, list_max(list_transform(_l, lambda x, i:
           CASE WHEN i - 1 > greatest(0, len(_l) - {text.SIGNATURE_WINDOW}) AND i - 1 < _last
                 AND {_sql_is_separator('x')} THEN i - 1 ELSE -1 END)) AS _cut
  FROM (
    SELECT *, list_max(list_transform(_l, lambda x, i:
             CASE WHEN regexp_matches(x, '{text.NON_BLANK}') THEN i - 1 ELSE -1 END)) AS _last
    FROM (SELECT *, string_split({column}, chr(10)) AS _l FROM {source})
  )
)"""


def _sql_keep_text(e: str) -> str:
    return _sql_strip_ws(f"regexp_replace({e}, '{text.NON_TEXT_CHAR}', '', 'g')")


def _sql_rest_of_chain(e: str) -> str:
    e = f"regexp_replace({e}, '{text.BANNER}', '', 'g')"
    e = f"regexp_replace({e}, '{text.QUOTE_LINE}', '', 'g')"
    e = f"regexp_replace({e}, '{text.URL}', '', 'g')"
    return _sql_keep_text(e)


def cleaned_sql(source: str) -> str:
    """A query over ``source`` (with a ``content`` column) adding ``clean_content``."""
    inner = signature_stripped_sql(f"(SELECT *, coalesce(content, '') AS _c0 FROM {source})", "_c0", "_c1")
    return f"SELECT * EXCLUDE (_c0, _c1), {_sql_rest_of_chain('_c1')} AS clean_content FROM ({inner})"


STRIP_SIGNATURES_SQL = (f"SELECT article_id, day, text FROM ("
                        f"{signature_stripped_sql('post_store', 'content', 'text')})")
STRIP_BANNERS_SQL = f"SELECT article_id, day, regexp_replace(content, '{text.BANNER}', '', 'g') AS text FROM post_store"
STRIP_QUOTES_SQL = f"SELECT article_id, day, regexp_replace(content, '{text.QUOTE_LINE}', '', 'g') AS text FROM post_store"
STRIP_URLS_SQL = f"SELECT article_id, day, regexp_replace(content, '{text.URL}', '', 'g') AS text FROM post_store"
KEEP_TEXT_CHARS_SQL = f"SELECT article_id, day, {_sql_keep_text('content')} AS text FROM post_store"
CLEAN_POSTS_SQL = f"SELECT article_id, day, clean_content FROM ({cleaned_sql('post_store')})"
MODEL_INPUTS_SQL = (f"SELECT article_id, day, substring(clean_content, 1, {text.MODEL_INPUT_CHARS}) AS model_input "
                    f"FROM ({cleaned_sql('post_store')})")
