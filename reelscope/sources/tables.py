"""Fixed schemas and readers for the Parquet tables the analyses consume.

Schemas are applied on read, never inferred, so a reader gets the same column
types whatever files it is pointed at, and Parquet column pruning and filter
pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
USERS_SCHEMA = "user_id BIGINT, gender STRING, age INT, occupation STRING, zip STRING"
RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, shard INT"
FEED_LINES_SCHEMA = "source STRING, line_no BIGINT, line STRING"
REVIEWS_SCHEMA = "id STRING, review STRING, aspect STRING, category STRING, sentiment STRING"
STOPWORDS_SCHEMA = "stopword STRING"
ARRIVALS_SCHEMA = "arrival_no BIGINT, received_ts BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, shard INT"
POSTS_SCHEMA = "review_id BIGINT, posted_ts BIGINT"

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
    "rating_arrivals": ARRIVALS_SCHEMA,
    "review_posts": POSTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def movies(self) -> DataFrame:
        return read_table(self.spark, self.folder, "movies")

    def users(self) -> DataFrame:
        return read_table(self.spark, self.folder, "users")

    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ratings")

    def feed_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_lines")

    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.folder, "reviews")

    def stopwords(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stopwords")

    def rating_arrivals(self) -> DataFrame:
        return read_table(self.spark, self.folder, "rating_arrivals")

    def review_posts(self) -> DataFrame:
        return read_table(self.spark, self.folder, "review_posts")


def read_in_arrival_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its arrival position: ``_file`` (file path) and ``_row`` (row index in the file).

    Both come from Parquet file metadata, so arrival order survives however
    the rows are later partitioned.
    """
    df = read_table(spark, folder, name)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
