"""Running rating statistics over a stream of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from reelscope.operators.aggregates import mean_of
from reelscope.plans.ratings import utc_day
from reelscope.sources.tables import RATINGS_SCHEMA
from reelscope.streaming.runner import read_sums, run_batches

MOVIE_TOTALS_SCHEMA = "movie_id BIGINT, n_ratings BIGINT, sum_rating DOUBLE"
DAY_TOTALS_SCHEMA = "day DATE, n_rows BIGINT, n_ratings BIGINT, sum_rating DOUBLE"


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings arriving as Parquet files in the folder (or glob) ``source``, with the fixed schema."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Count and sum of ratings per movie; rows without a rating are ignored, repeats and late rows count."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def run_movie_stats(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery | None:
    """Fold rating files into the per-movie totals table.

    Processes every file available now and stops, or with ``every`` keeps
    running on that interval and returns the running query.
    """
    return run_batches(rating_stream(spark, source, max_files_per_trigger), checkpoint, output, every, movie_totals)


def movie_stats(spark: SparkSession, output: str) -> DataFrame:
    """``movie_id, n_ratings, avg_rating`` from the per-movie totals table."""
    batches = read_sums(spark, output, MOVIE_TOTALS_SCHEMA, ["movie_id"])
    totals = batches.groupBy("movie_id").agg(*[F.sum(c).alias(c) for c in ("n_ratings", "sum_rating")])
    return totals.select("movie_id", "n_ratings", mean_of("sum_rating", "n_ratings").alias("avg_rating"))


def day_totals(ratings: DataFrame) -> DataFrame:
    """Row count, rating count and rating sum per UTC day of ts; a row counts for its day, however late it comes."""
    return ratings.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def run_daily_rating_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery | None:
    return run_batches(rating_stream(spark, source, max_files_per_trigger), checkpoint, output, every, day_totals)


def daily_rating_counts(spark: SparkSession, output: str) -> DataFrame:
    """``day, n_rows, n_ratings, avg_rating`` from the per-day totals table."""
    batches = read_sums(spark, output, DAY_TOTALS_SCHEMA, ["day"])
    totals = batches.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_ratings", "sum_rating")])
    return totals.select("day", "n_rows", "n_ratings", mean_of("sum_rating", "n_ratings").alias("avg_rating"))
