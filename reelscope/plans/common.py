"""Shared building blocks of the rating analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import genre_pieces
from reelscope.operators.dedupe import dedupe_movies, dedupe_users


def movie_genres(movies: DataFrame, distinct: bool = False) -> DataFrame:
    """``movie_id, pieces``: the genre pieces of each kept movie with non-empty genres.

    Pieces keep repeats ('Drama|Drama' counts twice) unless ``distinct``.
    """
    kept = dedupe_movies(movies).where(F.col("genres").isNotNull() & (F.col("genres") != ""))
    pieces = genre_pieces("genres")
    if distinct:
        pieces = F.array_distinct(pieces)
    return kept.select("movie_id", pieces.alias("pieces"))


def titled_movies(movies: DataFrame) -> DataFrame:
    """``movie_id, title`` of kept movies whose title is neither null nor empty."""
    kept = dedupe_movies(movies)
    return kept.where(F.col("title").isNotNull() & (F.col("title") != "")).select("movie_id", "title")


def users_with(users: DataFrame, *columns: str) -> DataFrame:
    """Kept user rows (one per user_id) with the given columns."""
    return dedupe_users(users).select("user_id", *columns)


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    The one-row side is broadcast; its size is fixed at one row.
    """
    key = "_scalar_key"
    one = scalar.withColumn(key, F.lit(0))
    return df.withColumn(key, F.lit(0)).join(F.broadcast(one), key).drop(key)
