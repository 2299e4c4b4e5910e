"""Hand-off CSV: written texts, round trip, a byte-order-marked single file, and failure on a bad path."""

import datetime as dt

import pytest

from boardlens.plans import interchange
from boardlens.sources.handoff import export_csv, load_csv
from tests.oracle import assert_matches

ORACLES = [
    (interchange.export_analyzed_csv, interchange.EXPORT_ANALYZED_CSV_SQL),
    (interchange.import_analyzed_csv, interchange.IMPORT_ANALYZED_CSV_SQL),
    (interchange.parse_token_lists, interchange.PARSE_TOKEN_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def _rows(spark):
    # analyzed rows made up for the test
    return spark.createDataFrame([
        ("M.1.A", 'say "hi", ok', None, dt.datetime(2026, 6, 2, 9, 0, 1), "爆", "u", "  a\r\nb  ", "",
         [], "NEUTRAL", 0.5),
        ("M.2.A", "t", "au", None, "12", "u2", None, "多頭 ETF", ["多頭", "ETF"], "Positive", 2 / 3),
    ], "article_id string, title string, author string, created_at timestamp_ntz, push_count string, url string, "
       "content string, clean_content string, tokens array<string>, sentiment_label string, sentiment_score double")


def test_round_trip(spark, tmp_path):
    rows = _rows(spark)
    fields = export_csv(rows, str(tmp_path / "out")).collect()
    assert fields[0].sentiment_score == "0.5" and fields[1].sentiment_score == "0.6666666666666666"
    assert fields[0].tokens == "[]" and fields[1].tokens == "['多頭', 'ETF']"
    back = sorted(tuple(r) for r in load_csv(spark, str(tmp_path / "out")).collect())
    assert back == [
        ("M.1.A", 'say "hi", ok', None, dt.datetime(2026, 6, 2, 9, 0, 1), "爆", "u", "  a\r\nb  ", "", [],
         "NEUTRAL", 0.5),
        ("M.2.A", "t", "au", None, "12", "u2", None, "多頭 ETF", ["多頭", "ETF"], "Positive", 2 / 3)]


def test_single_file_with_bom_and_date_header(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_text("﻿article_id,title,author,date,push_count,url,content,clean_content,tokens,"
                    "sentiment_label,sentiment_score\nM.1.A,t,,2026-06-02 09:00:00,1,u,\"x\ny\",,[],NEUTRAL,0.5\n",
                    encoding="utf-8")
    row = load_csv(spark, str(path)).first()
    assert (row.article_id, row.author, row.date, row.content, row.clean_content, row.tokens) == (
        "M.1.A", None, dt.datetime(2026, 6, 2, 9), "x\ny", "", [])


def test_unreadable_path_raises(spark, tmp_path):
    with pytest.raises(Exception):
        load_csv(spark, str(tmp_path / "missing")).collect()
