"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["crawl_runs", "board_pages", "post_items", "post_store", "dict_lines", "stopword_lines"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches(df, tables_dir: str, sql: str):
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duck_rows(tables_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
