"""Rating analyses against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from reelscope import folder
from reelscope.plans import ratings as R
from tests.compare import assert_same_rows
from tests.conftest import table_folder


CASES = {
    "movie_rating_report": R.MOVIE_RATING_REPORT_SQL,
    "best_rated_movie": R.BEST_RATED_MOVIE_SQL,
    "genre_rating_report": R.GENRE_RATING_REPORT_SQL,
    "gender_rating_report": R.GENDER_RATING_REPORT_SQL,
    "age_band_rating_report": R.AGE_BAND_RATING_REPORT_SQL,
    "genre_gender_rating_stats": R.GENRE_GENDER_RATING_STATS_SQL,
    "genre_age_band_rating_stats": R.GENRE_AGE_BAND_RATING_STATS_SQL,
    "rating_cube": R.RATING_CUBE_SQL,
    "top_movies_per_genre": R.TOP_MOVIES_PER_GENRE_SQL,
    "most_rated_movies": R.MOST_RATED_MOVIES_SQL,
    "user_rating_stats": R.USER_RATING_STATS_SQL,
    "top_raters": R.TOP_RATERS_SQL,
    "rating_histogram": R.RATING_HISTOGRAM_SQL,
    "movie_rating_histogram": R.MOVIE_RATING_HISTOGRAM_SQL,
    "monthly_rating_trend": R.MONTHLY_RATING_TREND_SQL,
    "genre_monthly_trend": R.GENRE_MONTHLY_TREND_SQL,
    "release_year_rating_stats": R.RELEASE_YEAR_RATING_STATS_SQL,
    "movie_rating_median": R.MOVIE_RATING_MEDIAN_SQL,
    "latest_ratings": R.LATEST_RATINGS_SQL,
    "user_genre_profile": R.USER_GENRE_PROFILE_SQL,
    "rater_demographics": R.RATER_DEMOGRAPHICS_SQL,
    "dedupe_movies": R.DEDUPE_MOVIES_SQL,
    "dedupe_users": R.DEDUPE_USERS_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_cache, which, name):
    path = table_folder(which)
    actual = getattr(folder, name)(spark, path).toPandas()
    expected = duck_cache(path).sql(CASES[name]).df()
    assert_same_rows(actual, expected)
