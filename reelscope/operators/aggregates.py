"""Grouped means and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rated(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating; repeated rows all count."""
    return ratings.where(F.col("rating").isNotNull())


def sum_count(df: DataFrame, keys: Sequence[str], value: str = "rating") -> DataFrame:
    """Per key: ``s`` the sum and ``n`` the number of non-null values.

    Partial sums are what later roll-ups (genres, segments) merge, so a mean
    over a coarser key is a sum of sums over a sum of counts, never a mean of
    means.
    """
    return df.groupBy(*keys).agg(F.sum(value).alias("s"), F.count(value).alias("n"))


def mean_of(s: Column | str, n: Column | str) -> Column:
    """Sum over count; null when the count is zero or null."""
    s = F.col(s) if isinstance(s, str) else s
    n = F.col(n) if isinstance(n, str) else n
    return F.try_divide(s, n)


def merge_means(partials: DataFrame, keys: Sequence[str], s: str = "s", n: str = "n") -> DataFrame:
    """Roll partial (sum, count) rows up to ``keys``: ``avg_rating`` and ``n_ratings``."""
    return partials.groupBy(*keys).agg(
        mean_of(F.sum(s), F.sum(n)).alias("avg_rating"), F.sum(n).cast("bigint").alias("n_ratings")
    )


def mean_by_segment(
    df: DataFrame,
    keys: Sequence[str],
    segment: Column,
    labels: Sequence[str],
    names: Sequence[str],
    value: str = "rating",
) -> DataFrame:
    """One mean column per listed segment label, in a single aggregation.

    Conditional aggregates need one shuffle, where ``pivot`` would plan two.
    Rows of other segments are ignored; a segment with no rows gives null.
    """
    aggs = [F.avg(F.when(segment == label, F.col(value))).alias(name) for label, name in zip(labels, names)]
    return df.groupBy(*keys).agg(*aggs)
