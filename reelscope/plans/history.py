"""What was known before each moment: running totals per movie and rater, features, and shifts of a movie's level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.aggregates import mean_of
from reelscope.operators.partitioning import portions
from reelscope.plans.quality import RATING_COLUMNS

HOUR = 3600
#: Ratings that each side of a shift needs.
LEAST_SIDE = 5

RATING_HISTORY_FEATURES_SQL = """
SELECT user_id, movie_id, rating, ts, shard,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg
FROM ratings
WHERE rating IS NOT NULL
WINDOW m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

MOVIE_RATING_SHIFTS_SQL = """
WITH known AS (
    SELECT DISTINCT movie_id, ts,
           count(*) OVER b AS n_before, sum(rating) OVER b AS s_before,
           count(*) OVER a AS n_all, sum(rating) OVER a AS s_all
    FROM ratings
    WHERE rating IS NOT NULL
    WINDOW b AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           a AS (PARTITION BY movie_id)
), splits AS (
    SELECT movie_id, ts AS shift_ts, n_before, s_before / n_before AS avg_before,
           n_all - n_before AS n_after, (s_all - s_before) / (n_all - n_before) AS avg_after
    FROM known
    WHERE n_before >= 5 AND n_all - n_before >= 5
), ranked AS (
    SELECT *, round(n_before * n_after / (n_before + n_after) * (avg_after - avg_before) ** 2, 6) AS strength
    FROM splits
)
SELECT movie_id, shift_ts, n_before, avg_before, n_after, avg_after
FROM ranked
WHERE strength > 0
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY strength DESC, shift_ts) = 1
"""


def dealt_by_hour(ratings: DataFrame, key: str, parts: int) -> DataFrame:
    """``ratings`` with their ``hour``, dealt out by ``key`` and hour, so that a popular movie's ratings are spread."""
    return ratings.withColumn("hour", F.floor(F.col("ts") / HOUR)).repartition(parts, key, "hour")


def with_totals_before(rows: DataFrame, ratings: DataFrame, key: str, parts: int) -> DataFrame:
    """``rows`` with ``n_before`` and ``sum_before`` of the ``ratings`` of their ``key`` before their ts, and ``n_all`` and ``sum_all``.

    Each row stands for ``n`` of the ratings that add up to ``total``, and is dealt out by
    ``key`` and ``hour``. Running totals take two steps, over the rows of an hour and over
    hours, so that no window grows with the number of ratings of a popular movie.
    """
    added = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    by_hour, whole = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(key)
    hours = dealt_by_hour(ratings.select(key, "ts", "rating"), key, parts).groupBy(key, "hour").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    past = hours.repartition(parts, key).select(
        key, "hour", added("n", by_hour).alias("past_n"), added("total", by_hour).alias("past_total"),
        added("n", whole).alias("n_all"), added("total", whole).alias("sum_all"),
    ).repartition(parts, key, "hour")
    earlier = Window.partitionBy(key, "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumns({"n_before": added("n", earlier), "sum_before": added("total", earlier)})
    return within.join(past, [key, "hour"]).withColumns(
        {"n_before": F.col("n_before") + F.col("past_n"), "sum_before": F.col("sum_before") + F.col("past_total")}
    ).drop("past_n", "past_total")


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Each rating with the count and mean of earlier ratings of its movie and by its rater.

    Earlier means a smaller timestamp, so ratings of the same second never count
    for each other. Repeated rows all count; means are null where nothing was known.
    They are held as one row with their number until the end.
    """
    parts = portions(ratings)
    known = ratings.where(F.col("rating").isNotNull())
    found = dealt_by_hour(known, "movie_id", parts).groupBy(*RATING_COLUMNS, "hour").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    for name in ("movie", "user"):
        if name == "user":
            found = found.repartition(parts, "user_id", "hour")
        before = with_totals_before(found, known, f"{name}_id", parts)
        features = {f"{name}_n": F.col("n_before"), f"{name}_avg": mean_of("sum_before", "n_before")}
        found = before.withColumns(features).drop("n_before", "sum_before", "n_all", "sum_all")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")))
    return each.select(*RATING_COLUMNS, "movie_n", "movie_avg", "user_n", "user_avg")


def movie_rating_shifts(ratings: DataFrame) -> DataFrame:
    """The moment that splits each movie's ratings into the most different levels, with the level on both sides.

    The strength of a split is the squared difference of the means, weighted by
    the sizes of both sides; each needs at least LEAST_SIDE ratings. Ties go to the
    earliest moment.
    """
    parts = portions(ratings)
    known = ratings.where(F.col("rating").isNotNull()).select("movie_id", "ts", "rating")
    seconds = dealt_by_hour(known, "movie_id", parts).groupBy("movie_id", "hour", "ts").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    n_after, sum_after = F.col("n_all") - F.col("n_before"), F.col("sum_all") - F.col("sum_before")
    splits = (
        with_totals_before(seconds, known, "movie_id", parts)
        .where((F.col("n_before") >= LEAST_SIDE) & (n_after >= LEAST_SIDE))
        .select("movie_id", "ts", "n_before", (F.col("sum_before") / F.col("n_before")).alias("avg_before"), n_after.alias("n_after"), (sum_after / n_after).alias("avg_after"))
    )
    weight = F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after"))
    strength = F.round(weight * F.pow(F.col("avg_after") - F.col("avg_before"), 2), 6)
    sides = ["n_before", "avg_before", "n_after", "avg_after"]
    best = splits.where(strength > 0).groupBy("movie_id").agg(F.max(F.struct(strength.alias("strength"), (-F.col("ts")).alias("earliest"), *sides)).alias("best"))
    return best.select("movie_id", (-F.col("best.earliest")).alias("shift_ts"), *[f"best.{side}" for side in sides])
