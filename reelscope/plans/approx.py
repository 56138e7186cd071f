"""Approximate and sketch-based aggregates, and the exact plans that beat them.

A sketch is only cheaper than an exact count when the groups are few and
large. A HyperLogLog++ buffer at 1% error is about 13 KB per group per task,
so it suits distinct words per review category (a handful of groups) but not
distinct raters per movie: a task reading tens of thousands of movies would
hold hundreds of megabytes of buffers, more than shuffling its distinct
(movie, rater) pairs. Quantiles come from value histograms, bounded by the
distinct rating values rather than by the number of ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.aggregates import rated
from reelscope.plans.common import movie_genres
from reelscope.plans.reviews import word_occurrences

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so the 5% bound is five deviations away.
DISTINCT_RSD = 0.01
QUARTILES = (0.25, 0.5, 0.75)
# Counts are off by at most about 3 / TRACKED_WORDS of all occurrences, far below 1% of a frequent word's count.
TRACKED_WORDS = 100_000


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct raters per movie, counted exactly in two partially aggregated steps.

    (movie, rater) pairs are deduplicated first, hashed on both columns so the
    hot movie spreads over all tasks, then counted per movie, where partial
    counts fold the hot movie before its shuffle.
    """
    pairs = rated(ratings).select("movie_id", "user_id").distinct()
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("n_raters"))


def approx_rating_quantiles_per_genre(
    ratings: DataFrame, movies: DataFrame, probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Quartiles of each genre's ratings, each an actual rating value.

    Ratings are first counted per (movie, rating value), fanned out to genres
    and summed per (genre, value). The q-quantile is then the smallest value
    whose cumulative count reaches ceil(q * n). The window per genre holds one
    row per distinct rating value, so it stays small however many ratings a
    genre has, and the result is exact, well inside the allowed rank error.
    """
    per_movie = rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_c"))
    per_genre = (
        per_movie.join(movie_genres(movies), "movie_id")
        .select(F.explode("pieces").alias("genre"), "rating", "_c")
        .groupBy("genre", "rating")
        .agg(F.sum("_c").alias("_c"))
    )
    upto = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("genre")
    cum = per_genre.select(
        "genre", "rating", F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(whole).alias("_n")
    )
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * p), F.col("rating"))).alias(name)
        for p, name in zip(probabilities, names)
    ]
    return cum.groupBy("genre").agg(F.max("_n").cast("bigint").alias("n_ratings"), *aggs)


def approx_top_words(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words over rows with aspect and category, with their estimated counts.

    One pass with a frequent-items sketch, whose memory does not grow with the
    vocabulary: each task keeps at most TRACKED_WORDS counters and ships only those.
    """
    labelled = cleaned.where(F.col("aspect").isNotNull() & F.col("category").isNotNull())
    best = word_occurrences(labelled).agg(F.expr(f"approx_top_k(word, {int(k)}, {TRACKED_WORDS})").alias("best"))
    return best.select(F.inline("best")).select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_freq"))


def approx_vocabulary_size_by_category(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct words per review category."""
    occ = word_occurrences(cleaned.where(F.col("category").isNotNull()), "category")
    return occ.groupBy("category").agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words"))
