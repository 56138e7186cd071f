"""Rating analyses: means and counts per movie, genre, gender and age band.

Every analysis aggregates ratings to partial sums and counts *before* joining
the (much smaller) catalogue or fanning out to genres, so the hot movie is
folded by the map-side partial aggregate instead of landing in one task, and
the genre explode multiplies per-movie rows rather than rating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.bands import age_band, band_index
from reelscope.functions.text import release_year
from reelscope.operators.aggregates import mean_by_segment, mean_of, merge_means, rated, sum_count
from reelscope.operators.dedupe import dedupe_movies
from reelscope.operators.partitioning import portions, spread
from reelscope.operators.ranking import top_k, top_k_per_group
from reelscope.plans.common import movie_genres, titled_movies, users_with, with_scalar

MIN_SUPPORT = 5


def movie_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per movie over all shards, keeping unrated movies and unknown ids.

    A full outer join of per-movie totals with the kept catalogue: unrated
    movies get a null mean and count 0, ids absent from the catalogue a null
    title. Both sides are aggregated on movie_id, so the join reuses their
    partitioning.
    """
    stats = sum_count(rated(ratings), ["movie_id"])
    kept = dedupe_movies(movies).select("movie_id", "title")
    return stats.join(kept, "movie_id", "full").select(
        "movie_id",
        "title",
        mean_of("s", "n").alias("avg_rating"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
    )


def best_of_report(report: DataFrame, min_ratings: int = MIN_SUPPORT) -> DataFrame:
    """The best row of a movie report: highest mean among movies with enough ratings.

    A tie goes to the smallest movie_id. If the winner has no title the result
    is empty; the runner-up is not promoted.
    """
    eligible = report.where((F.col("n_ratings") >= min_ratings) & (F.col("avg_rating") > 0))
    best = top_k(eligible, [F.desc("avg_rating"), F.asc("movie_id")], 1)
    return best.where(F.col("title").isNotNull() & (F.col("title") != ""))


def best_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_SUPPORT) -> DataFrame:
    """Zero or one row: the best-rated movie with at least ``min_ratings`` ratings."""
    return best_of_report(movie_rating_report(ratings, movies), min_ratings)


def genre_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per genre; a rating counts once for each genre piece its movie lists.

    Means are sums of sums over sums of counts, never means of movie means.
    Ratings of movies absent from the catalogue count nowhere.
    """
    per_movie = sum_count(rated(ratings), ["movie_id"])
    fanned = per_movie.join(movie_genres(movies), "movie_id").select(F.explode("pieces").alias("genre"), "s", "n")
    return merge_means(fanned, ["genre"]).select("genre", "avg_rating", "n_ratings")


def gender_rating_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per titled movie, the mean rating by 'M' raters and by 'F' raters.

    Ratings take their rater's gender by an inner join with the kept users
    (ratings of unknown raters drop out); only exact 'M' and 'F' count. The
    per-movie means are then attached to every titled movie, rated or not.
    """
    genders = users_with(users, "gender").where(F.col("gender").isin("M", "F"))
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(genders, "user_id")
    stats = mean_by_segment(joined, ["movie_id"], F.col("gender"), ["M", "F"], ["male_avg", "female_avg"])
    return titled_movies(movies).join(stats, "movie_id", "left").select(
        "movie_id", "title", "male_avg", "female_avg"
    )


AGE_AVG_COLUMNS = ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")


def age_band_rating_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per titled movie, the mean rating in four upper-inclusive age bands (<=18, <=35, <=50, >50)."""
    bands = users_with(users, "age").where(F.col("age").isNotNull()).select(
        "user_id", band_index("age").alias("band")
    )
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(bands, "user_id")
    stats = mean_by_segment(joined, ["movie_id"], F.col("band"), [0, 1, 2, 3], list(AGE_AVG_COLUMNS))
    return titled_movies(movies).join(stats, "movie_id", "left").select("movie_id", "title", *AGE_AVG_COLUMNS)


def _segment_partials(ratings: DataFrame, users: DataFrame, segments: dict) -> DataFrame:
    """Per (movie_id, segments...) partial sums of ratings by known raters."""
    profile = users_with(users, "gender", "age").select(
        "user_id", *[expr.alias(name) for name, expr in segments.items()]
    )
    for name in segments:
        profile = profile.where(F.col(name).isNotNull())
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(profile, "user_id")
    return sum_count(joined, ["movie_id", *segments])


def _gender_expr():
    return F.when(F.col("gender").isin("M", "F"), F.col("gender"))


def genre_gender_rating_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per (genre, gender) for exact 'M' and 'F' raters."""
    partials = _segment_partials(ratings, users, {"gender": _gender_expr()})
    fanned = partials.join(movie_genres(movies), "movie_id").select(
        F.explode("pieces").alias("genre"), "gender", "s", "n"
    )
    return merge_means(fanned, ["genre", "gender"]).select("genre", "gender", "avg_rating", "n_ratings")


def genre_age_band_rating_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per (genre, age band); raters with null age count nowhere."""
    partials = _segment_partials(ratings, users, {"band": age_band("age")})
    fanned = partials.join(movie_genres(movies), "movie_id").select(
        F.explode("pieces").alias("genre"), "band", "s", "n"
    )
    return merge_means(fanned, ["genre", "band"]).select("genre", "band", "avg_rating", "n_ratings")


def rating_cube(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean for every subset of (genre, gender, band), with all subtotals.

    ``level`` is the grouping id: bit 4 set when genre is rolled up, 2 for
    gender, 1 for band. The cube runs over per-(movie, gender, band) partial
    sums, so its expand multiplies aggregated rows, not ratings.
    """
    partials = _segment_partials(ratings, users, {"gender": _gender_expr(), "band": age_band("age")})
    fanned = partials.join(movie_genres(movies), "movie_id").select(
        F.explode("pieces").alias("genre"), "gender", "band", "s", "n"
    )
    return fanned.cube("genre", "gender", "band").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").cast("bigint").alias("n_ratings"),
        mean_of(F.sum("s"), F.sum("n")).alias("avg_rating"),
    ).select("genre", "gender", "band", "level", "n_ratings", "avg_rating")


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = MIN_SUPPORT) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with at least ``min_ratings`` ratings.

    A movie belongs once to each distinct genre it lists. Ties go to the
    smallest movie_id and are cut at k.
    """
    stats = sum_count(rated(ratings), ["movie_id"]).where(F.col("n") >= min_ratings)
    kept = dedupe_movies(movies).select("movie_id", "title")
    genres = movie_genres(movies, distinct=True)
    fanned = stats.join(genres, "movie_id").join(kept, "movie_id").select(
        F.explode("pieces").alias("genre"),
        "movie_id",
        "title",
        mean_of("s", "n").alias("avg_rating"),
        F.col("n").cast("bigint").alias("n_ratings"),
    )
    ranked = top_k_per_group(fanned, ["genre"], [F.desc("avg_rating"), F.asc("movie_id")], k, rank_col="rank")
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "avg_rating", "n_ratings")


def _rank_small(df: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited (at most k rows) result."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most ratings, ties by smallest movie_id; unknown ids take part."""
    order = [F.desc("n_ratings"), F.asc("movie_id")]
    top = top_k(movie_rating_report(ratings, movies), order, k)
    return _rank_small(top, order).select("rank", "movie_id", "title", "n_ratings", "avg_rating")


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rater: ratings, distinct movies, mean, first and last rating time."""
    return rated(ratings).groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_raters(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most ratings, ties by smallest user_id."""
    order = [F.desc("n_ratings"), F.asc("user_id")]
    stats = rated(ratings).groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    return _rank_small(top_k(stats, order, k), order).select("rank", "user_id", "n_ratings", "avg_rating")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings per distinct rating value and their share of all ratings."""
    counts = rated(ratings).groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = counts.agg(F.sum("n_ratings").alias("_total"))
    return with_scalar(counts, total).select(
        "rating", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share")
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings per (movie, rating value)."""
    return rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def utc_day(ts) -> F.Column:
    """The UTC calendar day of epoch seconds, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = (ts - F.pmod(ts, F.lit(86400))) / F.lit(86400)
    return F.date_from_unix_date(days.cast("int"))


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of ts: ratings, mean, distinct raters and distinct movies."""
    month = F.date_format(utc_day("ts"), "yyyy-MM")
    return rated(ratings).groupBy(month.alias("month")).agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def genre_monthly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean rating per (genre, UTC calendar month of ts).

    A rating counts once for each genre piece of its movie, as in the genre
    report. Ratings are summed per (movie, month) before the genre fan-out,
    so the explode multiplies aggregated rows, not ratings.
    """
    month = F.date_format(utc_day("ts"), "yyyy-MM").alias("month")
    per_movie = sum_count(rated(ratings).select("movie_id", month, "rating"), ["movie_id", "month"])
    fanned = per_movie.join(movie_genres(movies), "movie_id").select(
        F.explode("pieces").alias("genre"), "month", "s", "n"
    )
    return fanned.groupBy("genre", "month").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), mean_of(F.sum("s"), F.sum("n")).alias("avg_rating")
    )


def release_year_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating volume and mean per release year, read from a trailing ``(dddd)`` in the title."""
    per_movie = sum_count(rated(ratings), ["movie_id"])
    years = dedupe_movies(movies).select("movie_id", release_year("title").alias("release_year")).where(
        F.col("release_year").isNotNull()
    )
    return per_movie.join(years, "movie_id").groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n").cast("bigint").alias("n_ratings"),
        mean_of(F.sum("s"), F.sum("n")).alias("avg_rating"),
    )


def movie_rating_median(ratings: DataFrame) -> DataFrame:
    """Exact median rating per movie (mean of the two middle values for an even count).

    The exact percentile keeps a value -> count map per group, so memory is
    bounded by the distinct rating values, even for the hot movie.
    """
    return rated(ratings).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.percentile("rating", 0.5).alias("median_rating")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie (largest ts, then largest rating), with the row count.

    The max over a (ts, rating) struct is a sort-based aggregate, so rows
    arriving in few splits are spread over the cores first.
    """
    best = F.max(F.struct("ts", "rating")).alias("_latest")
    return rated(spread(ratings)).groupBy("user_id", "movie_id").agg(best, F.count(F.lit(1)).alias("n_ratings")).select(
        "user_id", "movie_id", F.col("_latest.rating").alias("rating"), F.col("_latest.ts").alias("ts"), "n_ratings"
    )


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (rater, genre): number and mean of the rater's ratings counted toward that genre."""
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(movie_genres(movies), "movie_id")
    fanned = joined.select("user_id", F.explode("pieces").alias("genre"), "rating")
    return fanned.repartition(portions(ratings), "user_id", "genre").groupBy("user_id", "genre").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def rater_demographics(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Raters and their ratings per (gender as stored, age band).

    Ratings are counted per user first (partial aggregation folds the hot
    rater), then attached to the kept user rows.
    """
    per_user = rated(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    kept = users_with(users, "gender", "age").select("user_id", "gender", age_band("age").alias("band"))
    return kept.join(per_user, "user_id", "left").groupBy("gender", "band").agg(
        F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the analyses above.
# ---------------------------------------------------------------------------

KEPT_MOVIES_CTE = """kept_movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres, row_number() OVER (
      PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)"""

KEPT_USERS_CTE = """kept_users AS (
  SELECT user_id, gender, age, occupation, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY gender DESC NULLS LAST,
      age DESC NULLS LAST, occupation DESC NULLS LAST, zip DESC NULLS LAST) AS rn
    FROM users) WHERE rn = 1)"""

MOVIE_GENRE_CTE = r"""movie_genre AS (
  SELECT movie_id, genre FROM (
    SELECT movie_id, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre FROM (
      SELECT movie_id, unnest(string_split(genres, '|')) AS raw
      FROM kept_movies WHERE genres IS NOT NULL AND genres <> ''))
  WHERE genre <> '')"""

RATED_CTE = "rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"

BAND_SQL = """CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
  WHEN age <= 50 THEN '35-50' WHEN age IS NOT NULL THEN '50+' END"""

MOVIE_RATING_REPORT_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {RATED_CTE},
stats AS (SELECT movie_id, sum(rating) AS s, count(*) AS n FROM rated GROUP BY movie_id)
SELECT coalesce(s.movie_id, m.movie_id) AS movie_id, m.title, s.s / s.n AS avg_rating,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_ratings
FROM stats s FULL OUTER JOIN kept_movies m ON s.movie_id = m.movie_id
"""

BEST_RATED_MOVIE_SQL = f"""
WITH report AS ({MOVIE_RATING_REPORT_SQL}),
best AS (SELECT * FROM report WHERE n_ratings >= 5 AND avg_rating > 0
         ORDER BY avg_rating DESC, movie_id ASC LIMIT 1)
SELECT * FROM best WHERE title IS NOT NULL AND title <> ''
"""

#: Ratings (rated) and the genre pieces of kept movies (movie_genre).
GENRE_CTES = f"{KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE}"

GENRE_RATING_REPORT_SQL = f"""
WITH {GENRE_CTES}
SELECT g.genre, sum(r.rating) / count(*) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM rated r JOIN movie_genre g ON r.movie_id = g.movie_id
GROUP BY g.genre
"""

GENDER_RATING_REPORT_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {KEPT_USERS_CTE}, {RATED_CTE},
stats AS (
  SELECT r.movie_id, avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS male_avg,
         avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS female_avg
  FROM rated r JOIN kept_users u ON r.user_id = u.user_id GROUP BY r.movie_id)
SELECT m.movie_id, m.title, s.male_avg, s.female_avg
FROM kept_movies m LEFT JOIN stats s ON m.movie_id = s.movie_id
WHERE m.title IS NOT NULL AND m.title <> ''
"""

AGE_BAND_RATING_REPORT_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {KEPT_USERS_CTE}, {RATED_CTE},
stats AS (
  SELECT r.movie_id,
         avg(CASE WHEN u.age <= 18 THEN r.rating END) AS avg_0_18,
         avg(CASE WHEN u.age > 18 AND u.age <= 35 THEN r.rating END) AS avg_18_35,
         avg(CASE WHEN u.age > 35 AND u.age <= 50 THEN r.rating END) AS avg_35_50,
         avg(CASE WHEN u.age > 50 THEN r.rating END) AS avg_50_plus
  FROM rated r JOIN kept_users u ON r.user_id = u.user_id GROUP BY r.movie_id)
SELECT m.movie_id, m.title, s.avg_0_18, s.avg_18_35, s.avg_35_50, s.avg_50_plus
FROM kept_movies m LEFT JOIN stats s ON m.movie_id = s.movie_id
WHERE m.title IS NOT NULL AND m.title <> ''
"""

_COUNTED_CTE = f"""counted AS (
  SELECT g.genre, CASE WHEN u.gender IN ('M', 'F') THEN u.gender END AS gender,
         {BAND_SQL.replace('age', 'u.age')} AS band, r.rating
  FROM rated r JOIN movie_genre g ON r.movie_id = g.movie_id
  JOIN kept_users u ON r.user_id = u.user_id)"""

GENRE_GENDER_RATING_STATS_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {KEPT_USERS_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE}, {_COUNTED_CTE}
SELECT genre, gender, sum(rating) / count(*) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM counted WHERE gender IS NOT NULL GROUP BY genre, gender
"""

GENRE_AGE_BAND_RATING_STATS_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {KEPT_USERS_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE}, {_COUNTED_CTE}
SELECT genre, band, sum(rating) / count(*) AS avg_rating, CAST(count(*) AS BIGINT) AS n_ratings
FROM counted WHERE band IS NOT NULL GROUP BY genre, band
"""

RATING_CUBE_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {KEPT_USERS_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE}, {_COUNTED_CTE}
SELECT genre, gender, band, CAST(grouping(genre, gender, band) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM counted WHERE gender IS NOT NULL AND band IS NOT NULL
GROUP BY CUBE (genre, gender, band)
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE},
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n FROM rated GROUP BY movie_id HAVING count(*) >= 5),
ranked AS (
  SELECT g.genre, s.movie_id, m.title, s.avg_rating, CAST(s.n AS BIGINT) AS n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id ASC) AS rank
  FROM (SELECT DISTINCT movie_id, genre FROM movie_genre) g
  JOIN stats s ON g.movie_id = s.movie_id JOIN kept_movies m ON m.movie_id = s.movie_id)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings FROM ranked WHERE rank <= 10
"""

MOST_RATED_MOVIES_SQL = f"""
WITH report AS ({MOVIE_RATING_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC) AS INTEGER) AS rank,
       movie_id, title, n_ratings, avg_rating
FROM report ORDER BY n_ratings DESC, movie_id ASC LIMIT 10
"""

USER_RATING_STATS_SQL = f"""
WITH {RATED_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM rated GROUP BY user_id
"""

TOP_RATERS_SQL = f"""
WITH {RATED_CTE}, stats AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM rated GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id ASC) AS INTEGER) AS rank, user_id, n_ratings, avg_rating
FROM stats ORDER BY n_ratings DESC, user_id ASC LIMIT 10
"""

RATING_HISTOGRAM_SQL = f"""
WITH {RATED_CTE}
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM rated) AS share
FROM rated GROUP BY rating
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
WITH {RATED_CTE}
SELECT movie_id, rating, count(*) AS n_ratings FROM rated GROUP BY movie_id, rating
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH {RATED_CTE}
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM rated GROUP BY 1
"""

GENRE_MONTHLY_TREND_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE}
SELECT g.genre, strftime(make_timestamp(r.ts * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       sum(r.rating) / count(*) AS avg_rating
FROM rated r JOIN movie_genre g ON r.movie_id = g.movie_id GROUP BY 1, 2
"""

RELEASE_YEAR_RATING_STATS_SQL = rf"""
WITH {KEPT_MOVIES_CTE}, {RATED_CTE},
years AS (
  SELECT movie_id, CAST(regexp_extract(regexp_replace(title, '[\x00-\x20]+$', ''), '\(([0-9]{{4}})\)$', 1) AS INTEGER) AS release_year
  FROM kept_movies WHERE regexp_matches(regexp_replace(title, '[\x00-\x20]+$', ''), '\([0-9]{{4}}\)$')),
stats AS (SELECT movie_id, sum(rating) AS s, count(*) AS n FROM rated GROUP BY movie_id)
SELECT y.release_year, count(*) AS n_movies, CAST(sum(s.n) AS BIGINT) AS n_ratings, sum(s.s) / sum(s.n) AS avg_rating
FROM years y JOIN stats s ON y.movie_id = s.movie_id GROUP BY y.release_year
"""

MOVIE_RATING_MEDIAN_SQL = f"""
WITH {RATED_CTE}
SELECT movie_id, count(*) AS n_ratings, quantile_cont(rating, 0.5) AS median_rating FROM rated GROUP BY movie_id
"""

LATEST_RATINGS_SQL = f"""
WITH {RATED_CTE}
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_ratings
FROM rated GROUP BY user_id, movie_id
"""

USER_GENRE_PROFILE_SQL = f"""
WITH {KEPT_MOVIES_CTE}, {MOVIE_GENRE_CTE}, {RATED_CTE}
SELECT r.user_id, g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM rated r JOIN movie_genre g ON r.movie_id = g.movie_id GROUP BY r.user_id, g.genre
"""

RATER_DEMOGRAPHICS_SQL = f"""
WITH {KEPT_USERS_CTE}, {RATED_CTE},
per_user AS (SELECT user_id, count(*) AS n FROM rated GROUP BY user_id)
SELECT u.gender, {BAND_SQL.replace('age', 'u.age')} AS band, count(*) AS n_users,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings
FROM kept_users u LEFT JOIN per_user p ON u.user_id = p.user_id GROUP BY 1, 2
"""

DEDUPE_MOVIES_SQL = f"WITH {KEPT_MOVIES_CTE} SELECT movie_id, title, genres FROM kept_movies"

DEDUPE_USERS_SQL = f"WITH {KEPT_USERS_CTE} SELECT user_id, gender, age, occupation, zip FROM kept_users"
