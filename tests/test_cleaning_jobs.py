"""Cleaning jobs over whole store tables agree with their DuckDB statements."""

import pytest

from boardlens.plans import cleaning
from tests.oracle import assert_matches

JOBS = [
    (cleaning.strip_signatures, cleaning.STRIP_SIGNATURES_SQL),
    (cleaning.strip_banners, cleaning.STRIP_BANNERS_SQL),
    (cleaning.strip_quotes, cleaning.STRIP_QUOTES_SQL),
    (cleaning.strip_urls, cleaning.STRIP_URLS_SQL),
    (cleaning.keep_text_chars, cleaning.KEEP_TEXT_CHARS_SQL),
    (cleaning.clean_posts, cleaning.CLEAN_POSTS_SQL),
    (cleaning.model_inputs, cleaning.MODEL_INPUTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
