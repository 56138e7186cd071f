"""The order in which raters take up genres."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.plans.common import movie_genres
from reelscope.plans.ratings import GENRE_CTES

GENRE_PATHS_SQL = f"""
WITH {GENRE_CTES}, taken AS (
    SELECT r.user_id, g.genre, min(r.ts) AS ts FROM rated r JOIN movie_genre g ON r.movie_id = g.movie_id GROUP BY ALL
), triples AS (
    SELECT a.genre AS first, b.genre AS second, c.genre AS third, count(*) FILTER (a.ts < b.ts AND b.ts < c.ts) AS n_users, count(*) AS n_all
    FROM taken a JOIN taken b ON a.user_id = b.user_id AND a.genre <> b.genre
    JOIN taken c ON a.user_id = c.user_id AND c.genre <> a.genre AND c.genre <> b.genre
    GROUP BY ALL
)
SELECT first, second, third, n_users, n_all, n_users / n_all AS share FROM triples WHERE n_users > 0
"""


def genre_paths(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``first, second, third`` genre taken up in that order, with the raters who did and those who took up all three.

    A rater takes up a genre with the earliest rating of a movie that lists it. Each
    rater's genres are paired up once for every set of three, whatever its order, so
    a rater gives a bounded number of rows. The six orders of a set are counted together, in one pass and before
    anything is shuffled.
    """
    first_times = ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(F.min("ts").alias("ts"))
    listed = first_times.join(movie_genres(movies, distinct=True), "movie_id").select("user_id", F.explode("pieces").alias("genre"), "ts")
    taken = listed.groupBy("user_id", "genre").agg(F.min("ts").alias("ts"))
    genres = taken.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("genre", "ts"))).alias("a"))
    behind = lambda column: F.slice(column, F.col("at") + 2, F.size(column))
    pairs = genres.select("a", F.posexplode("a").alias("at", "x")).select("x", behind("a").alias("b"))
    triples = pairs.select("x", "b", F.posexplode("b").alias("at", "y")).select("x", "y", F.explode(behind("b")).alias("z"))
    orders = [*permutations("xyz")]
    in_turn = [F.count_if((F.col(f"{a}.ts") < F.col(f"{b}.ts")) & (F.col(f"{b}.ts") < F.col(f"{c}.ts"))).alias(a + b + c) for a, b, c in orders]
    counts = triples.groupBy(*[F.col(f"{g}.genre").alias(g) for g in "xyz"]).agg(F.count(F.lit(1)).alias("n_all"), *in_turn)
    names = ("first", "second", "third")
    paths = [F.struct(*[F.col(g).alias(name) for g, name in zip(order, names, strict=True)], F.col("".join(order)).alias("n_users")) for order in orders]
    return counts.select(F.explode(F.array(*paths)).alias("path"), "n_all").where("path.n_users > 0").select(
        "path.*", "n_all", (F.col("path.n_users") / F.col("n_all")).alias("share")
    )
