"""The exact lines of the four rating report files (``label<TAB>value``).

Numbers are printed the way the report files have always printed them: means
are narrowed to 32-bit floats first, so 3.725 prints as 3.72.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.bands import AGE_REPORT_LABELS
from reelscope.functions.numbers import float_shortest, float_two_decimals
from reelscope.operators.ranking import number_rows
from reelscope.plans import ratings as R

# Sentence of the closing best-movie line: "is the movie with the highest average rating: ".
BEST_MOVIE_SENTENCE = "là phim có đánh giá trung bình cao nhất: "


def movie_report_lines(report: DataFrame, best: DataFrame, sentence: str = BEST_MOVIE_SENTENCE) -> DataFrame:
    """Lines of the movie report: one per movie by ascending movie_id, then the best-movie line."""
    movies = report.select(
        F.lit(0).alias("_section"),
        "movie_id",
        F.coalesce(F.col("title"), F.lit("")).alias("label"),
        F.concat(
            F.lit("AverageRating: "),
            float_two_decimals("avg_rating"),
            F.lit(" (TotalRatings: "),
            F.col("n_ratings").cast("string"),
            F.lit(")"),
        ).alias("value"),
    )
    closing = best.select(
        F.lit(1).alias("_section"),
        "movie_id",
        F.col("title").alias("label"),
        F.concat(F.lit(sentence), float_two_decimals("avg_rating")).alias("value"),
    )
    numbered = number_rows(movies.unionByName(closing), [F.asc("_section"), F.asc("movie_id")])
    return numbered.select("line_no", "label", "value")


def movie_report_text(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    report = R.movie_rating_report(ratings, movies)
    return movie_report_lines(report, R.best_of_report(report))


def genre_report_lines(report: DataFrame) -> DataFrame:
    value = F.concat(
        F.lit("Avg: "), float_two_decimals("avg_rating"), F.lit(", Count: "), F.col("n_ratings").cast("string")
    )
    return report.select(F.col("genre").alias("label"), value.alias("value"))


def genre_report_text(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return genre_report_lines(R.genre_rating_report(ratings, movies))


def gender_report_lines(report: DataFrame) -> DataFrame:
    value = F.concat(
        F.lit("Male: "), float_two_decimals("male_avg"), F.lit(", Female: "), float_two_decimals("female_avg")
    )
    lines = report.select("movie_id", F.col("title").alias("label"), value.alias("value"))
    return number_rows(lines, [F.asc("movie_id")]).select("line_no", "label", "value")


def gender_report_text(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    return gender_report_lines(R.gender_rating_report(ratings, users, movies))


def age_band_report_lines(report: DataFrame, labels=AGE_REPORT_LABELS) -> DataFrame:
    parts = []
    for label, column in zip(labels, R.AGE_AVG_COLUMNS):
        parts += [F.lit(f"{label}: "), float_shortest(column, "NA"), F.lit("  ")]
    lines = report.select("movie_id", F.col("title").alias("label"), F.concat(*parts).alias("value"))
    return number_rows(lines, [F.asc("movie_id")]).select("line_no", "label", "value")


def age_band_report_text(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    return age_band_report_lines(R.age_band_rating_report(ratings, users, movies))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

def _two(x: str) -> str:
    return f"coalesce(printf('%.2f', round(CAST(CAST({x} AS FLOAT) AS DOUBLE), 2)), 'NaN')"


MOVIE_REPORT_TEXT_SQL = f"""
WITH report AS ({R.MOVIE_RATING_REPORT_SQL}),
best AS (SELECT * FROM (SELECT * FROM report WHERE n_ratings >= 5 AND avg_rating > 0
                        ORDER BY avg_rating DESC, movie_id ASC LIMIT 1)
         WHERE title IS NOT NULL AND title <> ''),
lines AS (
  SELECT 0 AS section, movie_id, coalesce(title, '') AS label,
         'AverageRating: ' || {_two('avg_rating')} || ' (TotalRatings: ' || CAST(n_ratings AS VARCHAR) || ')' AS value
  FROM report
  UNION ALL
  SELECT 1, movie_id, title, '{BEST_MOVIE_SENTENCE}' || {_two('avg_rating')} FROM best)
SELECT CAST(row_number() OVER (ORDER BY section, movie_id) AS BIGINT) AS line_no, label, value FROM lines
"""

GENRE_REPORT_TEXT_SQL = f"""
WITH report AS ({R.GENRE_RATING_REPORT_SQL})
SELECT genre AS label, 'Avg: ' || {_two('avg_rating')} || ', Count: ' || CAST(n_ratings AS VARCHAR) AS value
FROM report
"""

GENDER_REPORT_TEXT_SQL = f"""
WITH report AS ({R.GENDER_RATING_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS BIGINT) AS line_no, title AS label,
       'Male: ' || {_two('male_avg')} || ', Female: ' || {_two('female_avg')} AS value
FROM report
"""


def _short(x: str) -> str:
    return f"coalesce(CAST(CAST({x} AS FLOAT) AS VARCHAR), 'NA')"


AGE_BAND_REPORT_TEXT_SQL = f"""
WITH report AS ({R.AGE_BAND_RATING_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS BIGINT) AS line_no, title AS label,
       '0-18: ' || {_short('avg_0_18')} || '  18-35: ' || {_short('avg_18_35')} ||
       '  35-45: ' || {_short('avg_35_50')} || '  50+: ' || {_short('avg_50_plus')} || '  ' AS value
FROM report
"""
