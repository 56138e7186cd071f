"""Sketches and similarity search, checked against exact brute-force answers."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelscope import folder
from reelscope.plans import approx
from reelscope.plans.ratings import KEPT_MOVIES_CTE, MOVIE_GENRE_CTE
from reelscope.plans.reviews import CLEANED_CTE
from tests.conftest import table_folder

WHICH = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", WHICH)
def test_distinct_raters_within_five_percent(spark, duck_cache, which):
    path = table_folder(which)
    got = {r.movie_id: r.n_raters for r in folder.approx_distinct_raters_per_movie(spark, path).collect()}
    exact = dict(
        duck_cache(path)
        .sql("SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE rating IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for movie, n in exact.items():
        assert abs(got[movie] - n) <= 0.05 * n, (movie, got[movie], n)


@pytest.mark.parametrize("which", WHICH)
def test_genre_quartiles_within_rank_error(spark, duck_cache, which):
    path = table_folder(which)
    rows = folder.approx_rating_quantiles_per_genre(spark, path).collect()
    values = duck_cache(path).sql(
        f"""WITH {KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE}
        SELECT g.genre, list(r.rating ORDER BY r.rating) FROM ratings r JOIN movie_genre g ON r.movie_id = g.movie_id
        WHERE r.rating IS NOT NULL GROUP BY g.genre"""
    ).fetchall()
    expected = dict(values)
    assert {r.genre for r in rows} == set(expected)
    for r in rows:
        sorted_ratings = expected[r.genre]
        n = len(sorted_ratings)
        assert r.n_ratings == n
        assert r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            first = sorted_ratings.index(v) + 1
            last = n - sorted_ratings[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (r.genre, q, v)


@pytest.mark.parametrize("which", WHICH)
def test_approx_top_words_bounds(spark, duck_cache, which):
    path = table_folder(which)
    got = {r.word: r.est_freq for r in folder.approx_top_words(spark, path).collect()}
    exact = dict(
        duck_cache(path)
        .sql(
            f"""WITH {CLEANED_CTE} SELECT word, count(*) FROM (SELECT unnest(words) AS word FROM cleaned
            WHERE aspect IS NOT NULL AND category IS NOT NULL) GROUP BY word"""
        )
        .fetchall()
    )
    freqs = sorted(exact.values(), reverse=True)
    f20 = freqs[min(19, len(freqs) - 1)]
    assert len(got) <= 20
    for word, n in exact.items():
        if n > 1.01 * f20:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.99 * f20
        assert abs(est - exact[word]) <= 0.01 * exact[word]


def test_approx_top_words_over_a_wide_vocabulary(spark):
    rare = spark.range(400_000).select(F.concat(F.lit("rare"), F.col("id")).alias("word"))
    often = spark.range(30).select(F.concat(F.lit("often"), F.col("id")).alias("word"), F.explode(F.sequence(F.lit(1), 4000 + 200 * F.col("id"))))
    words = rare.union(often.select("word")).withColumns({"aspect": F.lit("a"), "category": F.lit("c")})
    got = {r.word: r.est_freq for r in approx.approx_top_words(words).collect()}
    assert set(got) == {f"often{i}" for i in range(10, 30)}
    assert all(abs(n - 4000 - 200 * int(word[5:])) <= 0.01 * n for word, n in got.items())


@pytest.mark.parametrize("which", WHICH)
def test_vocabulary_size_within_five_percent(spark, duck_cache, which):
    path = table_folder(which)
    got = {r.category: r.n_words for r in folder.approx_vocabulary_size_by_category(spark, path).collect()}
    exact = dict(
        duck_cache(path)
        .sql(
            f"""WITH {CLEANED_CTE} SELECT category, count(DISTINCT word) FROM (
            SELECT category, unnest(words) AS word FROM cleaned WHERE category IS NOT NULL) GROUP BY 1"""
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


@pytest.mark.parametrize("which", WHICH)
def test_near_duplicates_against_all_pairs(spark, duck_cache, which):
    path = table_folder(which)
    got = {(r.id_a, r.id_b): r.jaccard for r in folder.near_duplicate_reviews(spark, path).collect()}
    all_pairs = duck_cache(path).sql(
        f"""WITH {CLEANED_CTE},
        sets AS (SELECT id, list_distinct(flatten(list(words))) AS ws FROM cleaned GROUP BY id HAVING len(ws) > 0)
        SELECT a.id, b.id, len(list_intersect(a.ws, b.ws)) / len(list_distinct(list_concat(a.ws, b.ws))) AS j
        FROM sets a JOIN sets b ON a.id < b.id
        WHERE len(list_intersect(a.ws, b.ws)) / len(list_distinct(list_concat(a.ws, b.ws))) >= 0.8"""
    ).fetchall()
    exact = {(a, b): j for a, b, j in all_pairs}
    strong = {p for p, j in exact.items() if j >= 0.9}
    assert strong, "the tables hold near-duplicate reviews"
    for pair, j in got.items():
        assert pair in exact and abs(exact[pair] - j) < 1e-12
    assert len(strong & set(got)) >= 0.9 * len(strong)
