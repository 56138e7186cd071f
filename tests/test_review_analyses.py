"""Review, feed-line and report analyses against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from reelscope import folder
from reelscope.plans import feeds as FD
from reelscope.plans import reports as RP
from reelscope.plans import reviews as RV
from tests.compare import assert_same_rows
from tests.conftest import table_folder

CASES = {
    "load_stopwords": RV.LOAD_STOPWORDS_SQL,
    "tokenize_reviews": RV.TOKENIZE_REVIEWS_SQL,
    "remove_stopwords": RV.REMOVE_STOPWORDS_SQL,
    "clean_reviews": RV.CLEAN_REVIEWS_SQL,
    "top_words": RV.TOP_WORDS_SQL,
    "category_counts": RV.CATEGORY_COUNTS_SQL,
    "aspect_counts": RV.ASPECT_COUNTS_SQL,
    "most_negative_aspect": RV.MOST_NEGATIVE_ASPECT_SQL,
    "most_positive_aspect": RV.MOST_POSITIVE_ASPECT_SQL,
    "top_words_by_category": RV.TOP_WORDS_BY_CATEGORY_SQL,
    "top_positive_words_by_category": RV.TOP_POSITIVE_WORDS_BY_CATEGORY_SQL,
    "top_negative_words_by_category": RV.TOP_NEGATIVE_WORDS_BY_CATEGORY_SQL,
    "top_words_by_aspect": RV.TOP_WORDS_BY_ASPECT_SQL,
    "review_count_report": RV.REVIEW_COUNT_REPORT_SQL,
    "sentiment_leader_report": RV.SENTIMENT_LEADER_REPORT_SQL,
    "category_sentiment_counts": RV.CATEGORY_SENTIMENT_COUNTS_SQL,
    "stopword_hits": RV.STOPWORD_HITS_SQL,
    "parse_movie_lines": FD.PARSE_MOVIE_LINES_SQL,
    "parse_rating_lines": FD.PARSE_RATING_LINES_SQL,
    "parse_user_lines": FD.PARSE_USER_LINES_SQL,
    "quarantine_bad_lines": FD.QUARANTINE_BAD_LINES_SQL,
    "movie_report_text": RP.MOVIE_REPORT_TEXT_SQL,
    "genre_report_text": RP.GENRE_REPORT_TEXT_SQL,
    "gender_report_text": RP.GENDER_REPORT_TEXT_SQL,
    "age_band_report_text": RP.AGE_BAND_REPORT_TEXT_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_cache, which, name):
    path = table_folder(which)
    actual = getattr(folder, name)(spark, path).toPandas()
    expected = duck_cache(path).sql(CASES[name]).df()
    assert_same_rows(actual, expected)
