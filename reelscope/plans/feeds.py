"""Parsing raw comma-plus-space feed lines into typed rows, and quarantining the rest.

All four file kinds share one classification pass: each line is split into
stripped fields (trailing empty fields dropped) and given a rejection reason or
none. The three parsers keep the accepted lines of their file kind and the
quarantine keeps every rejected line, so each line lands in exactly one output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.numbers import parse_decimal, parse_integer
from reelscope.functions.text import empty_as_null, field, file_name, split_fields

MOVIE_FILES = ("movies.txt",)
RATING_FILES = ("ratings_1.txt", "ratings_2.txt")
USER_FILES = ("users.txt",)

# Fields a line of each file kind needs: movies 2, ratings 3, users 4.
MIN_FIELDS = {"movie": 2, "rating": 3, "user": 4}


def _kind(source: Column) -> Column:
    name = file_name(source)
    return (
        F.when(name.isin(*MOVIE_FILES), "movie")
        .when(name.isin(*RATING_FILES), "rating")
        .when(name.isin(*USER_FILES), "user")
    )


def classify_lines(lines: DataFrame, kind: str | Column | None = None) -> DataFrame:
    """Add ``_kind``, ``_fields`` and ``reason`` (null for an accepted line).

    The file kind ('movie', 'rating' or 'user') comes from the file name after
    the last '/', unless ``kind`` names it for all lines. ``reason`` is
    'blank' when no field remains, 'short' when fewer fields remain than the
    kind needs, 'bad_number' for an unreadable rating or age, and
    'unknown_file' for a file name none of the parsers reads.
    """
    kind_col = _kind(F.col("source")) if kind is None else F.lit(kind)
    fields = F.col("_fields")
    n = F.size(fields)
    kind = F.col("_kind")
    need = F.when(kind == "movie", MIN_FIELDS["movie"]).when(kind == "rating", MIN_FIELDS["rating"]).otherwise(
        MIN_FIELDS["user"]
    )
    bad_number = ((kind == "rating") & parse_decimal(field(fields, 3)).isNull()) | (
        (kind == "user") & parse_integer(field(fields, 3), "int").isNull()
    )
    reason = (
        F.when(n == 0, "blank")
        .when(kind.isNull(), "unknown_file")
        .when(n < need, "short")
        .when(bad_number, "bad_number")
    )
    return (
        lines.withColumn("_kind", kind_col)
        .withColumn("_fields", split_fields("line"))
        .withColumn("reason", reason)
    )


def _accepted(lines: DataFrame, kind: str, by_name: bool) -> DataFrame:
    if not by_name:
        return classify_lines(lines, kind).where(F.col("reason").isNull())
    # The kind filter needs only the source column, so it runs before any line is split.
    own = lines.where(_kind(F.col("source")) == kind)
    return classify_lines(own).where(F.col("reason").isNull())


def parse_movie_lines(lines: DataFrame, by_name: bool = True) -> DataFrame:
    """Typed catalogue rows from movie file lines; ids stay text, a comma in a title shifts the fields."""
    f = F.col("_fields")
    return _accepted(lines, "movie", by_name).select(
        "source",
        "line_no",
        field(f, 1).alias("movie_id"),
        field(f, 2).alias("title"),
        empty_as_null(field(f, 3)).alias("genres"),
    )


def parse_rating_lines(lines: DataFrame, by_name: bool = True) -> DataFrame:
    """Typed rating rows from shard lines with at least 3 fields and a plain decimal rating."""
    f = F.col("_fields")
    return _accepted(lines, "rating", by_name).select(
        "source",
        "line_no",
        field(f, 1).alias("user_id"),
        field(f, 2).alias("movie_id"),
        parse_decimal(field(f, 3)).alias("rating"),
        parse_integer(field(f, 4), "bigint").alias("ts"),
    )


def parse_user_lines(lines: DataFrame, by_name: bool = True) -> DataFrame:
    """Typed rater rows from user file lines with at least 4 fields and an integer age."""
    f = F.col("_fields")
    return _accepted(lines, "user", by_name).select(
        "source",
        "line_no",
        field(f, 1).alias("user_id"),
        field(f, 2).alias("gender"),
        parse_integer(field(f, 3), "int").alias("age"),
        field(f, 4).alias("occupation"),
        empty_as_null(field(f, 5)).alias("zip"),
    )


def quarantine_bad_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Every line no parser accepts, with its reason."""
    return classify_lines(lines, kind).where(F.col("reason").isNotNull()).select("source", "line_no", "line", "reason")


# The columns of each table that raw lines end up in.
TARGETS = {
    "movies": ("movie_id", "title", "genres"),
    "users": ("user_id", "gender", "age", "occupation", "zip"),
    "ratings": ("user_id", "movie_id", "rating", "ts"),
    "quarantine": ("line", "reason"),
}


def sort_lines(lines: DataFrame, kind: str | Column | None = None) -> DataFrame:
    """Every line as one row for the table named by its ``target``, parsed once.

    A row has the columns of all TARGETS; those of other tables are null.
    """
    f = F.col("_fields")
    accepted = F.when(F.col("reason").isNull(), F.col("_kind"))
    movie, rating, user = (accepted == k for k in ("movie", "rating", "user"))
    return classify_lines(lines, kind).select(
        F.coalesce(F.concat(accepted, F.lit("s")), F.lit("quarantine")).alias("target"),
        "source",
        "line_no",
        F.when(movie, field(f, 1)).when(rating, field(f, 2)).alias("movie_id"),
        F.when(movie, field(f, 2)).alias("title"),
        F.when(movie, empty_as_null(field(f, 3))).alias("genres"),
        F.when(rating | user, field(f, 1)).alias("user_id"),
        F.when(rating, parse_decimal(field(f, 3))).alias("rating"),
        F.when(rating, parse_integer(field(f, 4), "bigint")).alias("ts"),
        F.when(user, field(f, 2)).alias("gender"),
        F.when(user, parse_integer(field(f, 3), "int")).alias("age"),
        F.when(user, field(f, 4)).alias("occupation"),
        F.when(user, empty_as_null(field(f, 5))).alias("zip"),
        F.when(accepted.isNull(), F.col("line")).alias("line"),
        "reason",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

FIELDS_CTE = r"""classified AS (
  SELECT source, line_no, line, kind, fields, len(fields) AS n,
         CASE kind WHEN 'movie' THEN 2 WHEN 'rating' THEN 3 ELSE 4 END AS need
  FROM (
    SELECT source, line_no, line,
           CASE WHEN regexp_replace(source, '^.*/', '') = 'movies.txt' THEN 'movie'
                WHEN regexp_replace(source, '^.*/', '') IN ('ratings_1.txt', 'ratings_2.txt') THEN 'rating'
                WHEN regexp_replace(source, '^.*/', '') = 'users.txt' THEN 'user' END AS kind,
           CASE WHEN body = '' THEN []::VARCHAR[]
                ELSE list_transform(string_split(body, ','),
                                    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS fields
    FROM (SELECT *, regexp_replace(line, '[\x00-\x20,]+$', '') AS body FROM feed_lines))),
with_reason AS (
  SELECT *, CASE
      WHEN n = 0 THEN 'blank'
      WHEN kind IS NULL THEN 'unknown_file'
      WHEN n < need THEN 'short'
      WHEN kind = 'rating' AND NOT regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
      WHEN kind = 'user' AND (NOT regexp_full_match(fields[3], '[+-]?[0-9]+') OR TRY_CAST(fields[3] AS INTEGER) IS NULL)
        THEN 'bad_number'
    END AS reason
  FROM classified)"""

PARSE_MOVIE_LINES_SQL = f"""WITH {FIELDS_CTE}
SELECT source, line_no, fields[1] AS movie_id, fields[2] AS title, nullif(fields[3], '') AS genres
FROM with_reason WHERE kind = 'movie' AND reason IS NULL"""

PARSE_RATING_LINES_SQL = f"""WITH {FIELDS_CTE}
SELECT source, line_no, fields[1] AS user_id, fields[2] AS movie_id, CAST(fields[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS ts
FROM with_reason WHERE kind = 'rating' AND reason IS NULL"""

PARSE_USER_LINES_SQL = f"""WITH {FIELDS_CTE}
SELECT source, line_no, fields[1] AS user_id, fields[2] AS gender, CAST(fields[3] AS INTEGER) AS age,
       fields[4] AS occupation, nullif(fields[5], '') AS zip
FROM with_reason WHERE kind = 'user' AND reason IS NULL"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {FIELDS_CTE}
SELECT source, line_no, line, reason FROM with_reason WHERE reason IS NOT NULL"""
