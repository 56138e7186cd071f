"""Analyses by calendar month: how raters stay, how complaints grow, how late ratings change a closed month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.aggregates import rated
from reelscope.plans.ratings import utc_day


def month_of(ts: str) -> Column:
    return F.date_format(utc_day(ts), "yyyy-MM")


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating and months since: the cohort's users, those who rated then, and their share."""
    month = F.trunc(utc_day("ts"), "month")
    active = rated(ratings).select("user_id", month.alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.join(cohorts, "user_id").groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # Every user rates in the first month of their cohort.
    sizes = counts.where("months_since = 0").select("cohort", F.col("n_active").alias("n_users"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_since", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention")
    )


def monthly_aspect_complaints(cleaned: DataFrame, posts: DataFrame) -> DataFrame:
    """Cleaned rows per month of posting and aspect, and how many of them are positive and negative.

    Rows are counted per review before the posting times are joined. The month is
    null for reviews without a posting time.
    """
    counted = lambda s: F.count(F.when(F.col("sentiment") == s, 1))
    per_review = cleaned.where("aspect is not null").groupBy("id", "aspect").agg(
        F.count(F.lit(1)).alias("n"), counted("positive").alias("p"), counted("negative").alias("m")
    )
    months = posts.select(F.col("review_id").cast("string").alias("id"), month_of("posted_ts").alias("month"))
    sums = per_review.join(months, "id", "left").groupBy("month", "aspect").agg(
        F.sum("n").alias("n_rows"), F.sum("p").alias("n_positive"), F.sum("m").alias("n_negative")
    )
    return sums.withColumn("negative_share", F.col("n_negative") / F.col("n_rows"))


def month_close_restatement(arrivals: DataFrame) -> DataFrame:
    """Each month's rating count and mean when the month closed and in the end, and the movies with late ratings."""
    close = F.unix_date(F.add_months(F.trunc(utc_day("ts"), "month"), 1)).cast("bigint") * 86400
    on_time = F.col("received_ts") < close
    # Sums per movie fold a busy month before it is gathered.
    per_movie = rated(arrivals).groupBy(month_of("ts").alias("month"), "movie_id").agg(
        F.count(F.when(on_time, 1)).alias("n0"), F.sum(F.when(on_time, F.col("rating"))).alias("s0"),
        F.count(F.lit(1)).alias("n1"), F.sum("rating").alias("s1"),
    )
    return per_movie.groupBy("month").agg(
        F.sum("n0").alias("n_at_close"), F.try_divide(F.sum("s0"), F.sum("n0")).alias("avg_at_close"),
        F.sum("n1").alias("n_final"), (F.sum("s1") / F.sum("n1")).alias("avg_final"),
        F.count(F.when(F.col("n1") > F.col("n0"), 1)).alias("n_movies_late"),
    )
