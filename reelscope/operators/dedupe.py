"""One row per key for dimension tables that repeat keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row whose ``order`` columns are greatest.

    Columns are compared left to right, text by code point, null lowest, which
    is exactly how Spark orders structs. ``max(struct)`` aggregates partially
    before the shuffle, so repeated keys cost no more than unique ones, and
    the result is deterministic whatever the input order.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order])


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """One catalogue row per movie_id: the greatest (title, genres)."""
    return keep_greatest(movies, "movie_id", ["title", "genres"])


def dedupe_users(users: DataFrame) -> DataFrame:
    """One profile row per user_id: the greatest (gender, age, occupation, zip)."""
    return keep_greatest(users, "user_id", ["gender", "age", "occupation", "zip"])
