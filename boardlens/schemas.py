"""Declared schemas of the board monitor's tables.

Every source is read with a declared schema so that a malformed file fails
fast instead of silently changing column types.
"""

from pyspark.sql import types as T

S, L, I, D, TS, DBL = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                       T.TimestampNTZType(), T.DoubleType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRAWL_RUNS = _struct(("crawl_id", L), ("board", S), ("seed_url", S), ("target_day", D),
                     ("started_at", TS), ("finished_at", TS), ("finish_reason", S))

BOARD_PAGES = _struct(("page_id", L), ("crawl_id", L), ("url", S), ("page_seq", I),
                      ("fetched_at", TS), ("status", I), ("html", S))

POST_ITEMS = _struct(("ingest_seq", L), ("article_id", S), ("title", S), ("author", S),
                     ("date", S), ("content", S), ("push_count", S), ("url", S), ("scraped_at", TS))

STORE_COLUMNS = ["article_id", "title", "author", "created_at", "push_count", "url", "content",
                 "day", "first_seq", "last_seq"]

POST_STORE = _struct(("article_id", S), ("title", S), ("author", S), ("created_at", TS),
                     ("push_count", S), ("url", S), ("content", S), ("day", D),
                     ("first_seq", L), ("last_seq", L))

DICT_LINES = _struct(("line_no", I), ("line", S))
STOPWORD_LINES = _struct(("line_no", I), ("line", S))

BASE_WORDS = _struct(("word", S), ("freq", L), ("tag", S))
CHAR_TAGS = _struct(("kind", S), ("state", S), ("symbol", S), ("score", L))

MODEL_FILES = _struct(("file_name", S), ("content", T.BinaryType()))

ANALYZED = T.StructType(POST_STORE.fields + [
    T.StructField("clean_content", S, True),
    T.StructField("tokens", T.ArrayType(S, True), True),
    T.StructField("sentiment_label", S, True),
    T.StructField("sentiment_score", DBL, True),
])

# The hand-off CSV carries these eleven fields in this order.
CSV_COLUMNS = ["article_id", "title", "author", "created_at", "push_count", "url", "content",
               "clean_content", "tokens", "sentiment_label", "sentiment_score"]

TABLES = {
    "crawl_runs": CRAWL_RUNS,
    "board_pages": BOARD_PAGES,
    "post_items": POST_ITEMS,
    "post_store": POST_STORE,
    "dict_lines": DICT_LINES,
    "stopword_lines": STOPWORD_LINES,
    "base_words": BASE_WORDS,
    "char_tags": CHAR_TAGS,
    "model_files": MODEL_FILES,
}
