"""What was known before each rating, shifts of a movie's level, and active raters from stored summaries."""

from __future__ import annotations

import pytest

from reelscope import folder
from reelscope.plans import activity, history
from reelscope.sources.tables import RATINGS_SCHEMA, Tables
from tests.compare import assert_same_rows
from tests.conftest import table_folder


def ratings_of(spark, rows):
    return spark.createDataFrame([(u, m, r, t, 1) for u, m, r, t in rows], RATINGS_SCHEMA)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rating_history_features", "movie_rating_shifts"])
def test_histories_equal_reference_sql(spark, duck_cache, which, name):
    path = table_folder(which)
    expected = duck_cache(path).execute(getattr(history, f"{name.upper()}_SQL")).df()
    assert_same_rows(getattr(folder, name)(spark, path).toPandas(), expected)


def test_features_never_look_ahead(spark):
    rows = [(1, 5, 4.0, 100), (2, 5, 2.0, 100), (1, 5, 3.0, 100 + 7200), (1, 6, None, 50), (1, 6, 1.0, 3701), (2, 5, 5.0, 7301)]
    found = {(r.user_id, r.ts): tuple(r)[5:] for r in history.rating_history_features(ratings_of(spark, rows)).collect()}
    assert found == {
        (1, 100): (0, None, 0, None), (2, 100): (0, None, 0, None), (1, 3701): (0, None, 1, 4.0),
        (1, 7300): (2, 3.0, 2, 2.5), (2, 7301): (3, 3.0, 1, 2.0),
    }


def test_repeated_ratings_keep_their_rows_and_count_later(spark):
    rows = [(1, 5, 4.0, 100)] * 3 + [(2, 5, 1.0, 101)]
    found = sorted(tuple(r) for r in history.rating_history_features(ratings_of(spark, rows)).collect())
    assert found == [(1, 5, 4.0, 100, 1, 0, None, 0, None)] * 3 + [(2, 5, 1.0, 101, 1, 3, 4.0, 0, None)]


def test_shift_of_a_movie(spark):
    rows = [(u, 5, 4.0, u * 4000) for u in range(6)] + [(u, 5, 1.0, u * 4000) for u in range(6, 12)]
    rows += [(u, 6, 3.0, u) for u in range(20)] + [(u, 7, float(u % 5 + 1), u) for u in range(9)]
    assert [tuple(r) for r in history.movie_rating_shifts(ratings_of(spark, rows)).collect()] == [(5, 24_000, 6, 4.0, 6, 1.0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_active_raters_within_five_per_cent(spark, duck_cache, which):
    path = table_folder(which)
    exact = duck_cache(path).execute("""
        WITH days AS (SELECT DISTINCT user_id, CAST(epoch_ms(ts * 1000) AS DATE) AS day FROM ratings WHERE rating IS NOT NULL)
        SELECT d.day, count(DISTINCT user_id) FILTER (o.day > d.day - 7) AS n_7d, count(DISTINCT user_id) AS n_28d
        FROM (SELECT DISTINCT day FROM days) d JOIN days o ON o.day <= d.day AND o.day > d.day - 28 GROUP BY d.day
    """).df().sort_values("day")
    found = folder.rolling_active_raters(spark, path).toPandas().sort_values("day")
    assert found.day.astype(str).tolist() == exact.day.dt.strftime("%Y-%m-%d").tolist()
    for name in ("n_7d", "n_28d"):
        assert (abs(found[name].to_numpy() / exact[name].to_numpy() - 1) < 0.05).all()
    summaries = activity.daily_raters(Tables(spark, path).ratings())
    whole = activity.raters_between(summaries, "2023-01-01", "2024-12-31").first().n_raters
    assert abs(whole / Tables(spark, path).ratings().where("rating IS NOT NULL").select("user_id").distinct().count() - 1) < 0.05
    assert activity.raters_between(summaries, "1999-01-01", "1999-12-31").first().n_raters == 0
