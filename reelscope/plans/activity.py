"""Active raters over any range of days, from one stored summary for each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.plans.ratings import utc_day

#: Size of a day's sketch as a power of two; 2**14 registers give a standard error of 0.8 per cent.
SKETCH_SIZE = 14


def daily_raters(ratings: DataFrame) -> DataFrame:
    """``day`` and ``raters``, a mergeable sketch of the distinct raters of that UTC day."""
    known = ratings.where(F.col("rating").isNotNull())
    return known.groupBy(utc_day("ts").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters"))


def raters_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row: the estimated number of distinct raters from ``first_day`` to ``last_day``, both included."""
    merged = summaries.where(F.col("day").between(first_day, last_day)).agg(F.hll_union_agg("raters").alias("raters"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("raters"), F.lit(0)).alias("n_raters"))


def rolling_active_raters(summaries: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Estimated distinct raters in the days up to each day with ratings: ``n_7d`` and ``n_28d``.

    A day's sketch goes to every day whose span it lies in, so the work is the number of days times the longest span.
    """
    reached = summaries.select("raters", F.posexplode(F.sequence("day", F.date_add("day", max(spans) - 1))).alias("age", "day"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < span, F.col("raters")))).cast("double").alias(f"n_{span}d") for span in spans]
    return summaries.select("day").join(reached.groupBy("day").agg(*merged), "day")
