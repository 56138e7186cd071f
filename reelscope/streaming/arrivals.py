"""Jobs over the live rating feed: intake of each rating once, and raters' visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.plans.quality import RATING_COLUMNS
from reelscope.sources.batches import read_batches
from reelscope.sources.tables import ARRIVALS_SCHEMA
from reelscope.streaming.runner import read_sums, run_batches

DAY = 86_400
INTAKE_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, shard INT, arrival_no BIGINT, received_ts BIGINT, n_received BIGINT, target STRING"
)
DAYS_SCHEMA = "user_id BIGINT, day BIGINT, first_ts BIGINT, last_ts BIGINT, movies ARRAY<BIGINT>"


def arrival_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_intake(
    spark: SparkSession, source: str, movies: DataFrame, users: DataFrame, checkpoint: str, output: str,
    max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery | None:
    """Take in every rating once, however often it is received.

    Ratings of known movies and users on the half-star scale go to
    ``<output>/target=ratings``, all others to ``<output>/target=quarantine``.
    The tables are what is known: each batch looks its ratings up there, so that a repeat
    is recognised at any distance and keeps its first arrival, and adds the times it received them.
    """
    arrivals = arrival_stream(spark, source, max_files_per_trigger)
    first = F.min(F.struct("arrival_no", "received_ts")).alias("first")
    known_movies = movies.select("movie_id", F.lit(True).alias("has_movie")).distinct()
    known_users = users.select("user_id", F.lit(True).alias("has_user")).distinct()
    on_scale = F.col("rating").between(0.5, 5) & (F.col("rating") * 2 % 1 == 0)

    def check(rows: DataFrame) -> DataFrame:
        same = [F.col(f"known.{c}").eqNullSafe(F.col(f"new.{c}")) for c in RATING_COLUMNS]
        known = read_batches(spark, output, INTAKE_SCHEMA).select(*RATING_COLUMNS, "arrival_no", "received_ts", F.lit(0).alias("n"))
        repeated = known.alias("known").join(rows.select(*RATING_COLUMNS).alias("new"), same, "left_semi")
        both = rows.withColumn("n", F.lit(1)).unionByName(repeated)
        ratings = both.groupBy(*RATING_COLUMNS).agg(first, F.sum("n").alias("n_received"))
        found = ratings.join(known_movies, "movie_id", "left").join(known_users, "user_id", "left")
        valid = F.col("has_movie") & F.col("has_user") & on_scale
        return found.select(*RATING_COLUMNS, "first.*", "n_received", F.when(valid, "ratings").otherwise("quarantine").alias("target"))

    return run_batches(arrivals, checkpoint, output, every, check, ["target"])


def rating_intake(spark: SparkSession, output: str) -> DataFrame:
    """Every rating taken in so far, with its first arrival, the times it was received, and whether it is valid."""
    first = F.min(F.struct("arrival_no", "received_ts")).alias("first")
    rows = read_sums(spark, output, INTAKE_SCHEMA, RATING_COLUMNS).groupBy(*RATING_COLUMNS).agg(
        first, F.sum("n_received").alias("n_received"), F.max(F.col("target") == "ratings").alias("valid")
    )
    return rows.select("first.*", *RATING_COLUMNS, "n_received", "valid")


def rater_days(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id", F.floor(F.col("ts") / DAY).alias("day")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.collect_set("movie_id").alias("movies")
    )


def run_visits(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None, every: str | None = None,
) -> StreamingQuery | None:
    """Keep each rater's days: first and last rating time, and the movies rated.

    Ratings of one day always belong to one visit, so days are all that visits
    need. A rating that comes late changes its own day and nothing else, and a
    very active rater is spread over as many groups as there are days.
    """
    ratings = arrival_stream(spark, source, max_files_per_trigger).where(F.col("rating").isNotNull())
    return run_batches(ratings, checkpoint, output, every, rater_days)


def rater_visits(spark: SparkSession, output: str) -> DataFrame:
    """``user_id, first_ts, last_ts, n_movies`` of each visit so far; a pause of 24 hours or more ends a visit."""
    # Batches that share a day, or were written twice, add nothing to each other's extremes and sets.
    days = read_batches(spark, output, DAYS_SCHEMA).groupBy("user_id", "day").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.flatten(F.collect_list("movies")).alias("movies")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    starts = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(by_day) >= DAY, F.lit(True))
    begun = days.withColumn("begins", F.when(starts, F.col("first_ts")))
    visit = F.last("begins", ignorenulls=True).over(by_day)
    rated = begun.withColumn("visit", visit).select("user_id", "visit", "last_ts", F.explode("movies").alias("movie_id"))
    movies = rated.groupBy("user_id", "visit", "movie_id").agg(F.max("last_ts").alias("last_ts"))
    return movies.groupBy("user_id", F.col("visit").alias("first_ts")).agg(F.max("last_ts").alias("last_ts"), F.count("movie_id").alias("n_movies"))
