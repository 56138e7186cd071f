"""Catalogue analyses: genres listed by movies and titles shared between ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.dedupe import dedupe_movies
from reelscope.plans.common import movie_genres
from reelscope.plans.ratings import KEPT_MOVIES_CTE, MOVIE_GENRE_CTE


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Kept movies listing each genre piece; a movie listing a genre twice counts once."""
    genres = movie_genres(movies, distinct=True).select(F.explode("pieces").alias("genre"))
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def unordered_pairs(items) -> Column:
    """All (a, b) pairs with a before b of a sorted, duplicate-free array."""
    items = F.col(items) if isinstance(items, str) else items
    n = F.size(items)
    per_first = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(
            F.slice(items, i + 1, n), lambda b: F.struct(items[i - 1].alias("genre_a"), b.alias("genre_b"))
        ),
    )
    return F.when(n >= 2, F.flatten(per_first)).otherwise(F.array())


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Kept movies listing each unordered pair of different genres, genre_a < genre_b by code point.

    Pairs are formed within one movie's own (short) genre list, then counted
    with a partially aggregated group-by.
    """
    genres = movie_genres(movies, distinct=True).select(F.array_sort("pieces").alias("g"))
    pairs = genres.select(F.explode(unordered_pairs("g")).alias("p")).select("p.genre_a", "p.genre_b")
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


def shared_movie_titles(movies: DataFrame) -> DataFrame:
    """Titles held by at least two kept movie ids, with the ids in ascending order."""
    titled = dedupe_movies(movies).where(F.col("title").isNotNull())
    grouped = titled.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


GENRE_MOVIE_COUNTS_SQL = f"""WITH {KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE}
SELECT genre, count(DISTINCT movie_id) AS n_movies FROM movie_genre GROUP BY genre"""

GENRE_PAIR_COUNTS_SQL = f"""WITH {KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE},
g AS (SELECT DISTINCT movie_id, genre FROM movie_genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

SHARED_MOVIE_TITLES_SQL = f"""WITH {KEPT_MOVIES_CTE}
SELECT title, count(*) AS n_ids, list_sort(list(movie_id)) AS movie_ids
FROM kept_movies WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2"""
