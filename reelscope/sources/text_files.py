"""Readers and writers for the delimited text files the jobs exchange.

* comma-plus-space feed files (movies, rating shards, users): read as lines,
  parsed by ``plans.feeds``;
* review files: semicolon CSV with a header, quoted fields, doubled quotes and
  line breaks inside quotes;
* cleaned review files: unquoted semicolon text, words joined by commas;
* stop-word files: one entry per line;
* reports: ``label<TAB>value`` lines or headerless comma-separated rows.

Writers never overwrite: writing into an existing folder fails, as a
finished report must not be replaced silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.text import empty_as_null
from reelscope.sources.tables import REVIEWS_SCHEMA

CLEANED_TEXT_SCHEMA = "id STRING, words STRING, aspect STRING, category STRING, sentiment STRING"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of text files as ``source, line_no, line``.

    ``source`` is the file path. Text files carry no row position Spark can
    read back in parallel, so ``line_no`` is null here.
    """
    lines = spark.read.text(_paths(paths))
    return lines.select(
        F.col("_metadata.file_path").alias("source"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )


def read_review_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Review rows from semicolon CSV files, each starting with a header line.

    Quoted fields may hold separators, doubled quotes, tabs and line breaks;
    empty fields read as null. Only the first line of each file is taken as a
    header; header-like records further down stay ordinary rows. A file with
    line breaks inside quotes cannot be split, so each file is read by one
    task: shard large inputs into many files.
    """
    return spark.read.csv(
        _paths(paths), schema=REVIEWS_SCHEMA, sep=";", header=True, multiLine=True, quote='"', escape='"',
        encoding="UTF-8", mode="FAILFAST",
    )


def read_stopword_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stop-list lines as ``stopword`` (raw; ``plans.reviews.load_stopwords`` takes the text before a tab)."""
    return spark.read.text(_paths(paths)).select(F.col("value").alias("stopword"))


def cleaned_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows as unquoted ``id;words;aspect;category;sentiment`` lines, words joined by ','."""
    fields = [
        F.coalesce(F.col("id"), F.lit("")),
        F.array_join("words", ","),
        *[F.coalesce(F.col(c), F.lit("")) for c in ("aspect", "category", "sentiment")],
    ]
    return cleaned.select(F.concat_ws(";", *fields).alias("value"))


def write_cleaned(cleaned: DataFrame, path: str) -> None:
    """Store cleaned rows as unquoted semicolon text (no header); null labels become empty fields."""
    cleaned_lines(cleaned).write.mode("errorifexists").text(path)


def read_cleaned(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Cleaned rows back from unquoted semicolon text: words split at ',', empty and missing fields null."""
    raw = spark.read.csv(_paths(paths), schema=CLEANED_TEXT_SCHEMA, sep=";", quote="", header=False, mode="PERMISSIVE")
    return raw.select(
        "id",
        F.split(F.col("words"), ",").alias("words"),
        *[empty_as_null(c).alias(c) for c in ("aspect", "category", "sentiment")],
    )


def write_report(df: DataFrame, path: str, label: str = "label", value: str = "value", order: Sequence[str] = ()) -> None:
    """Write ``label<TAB>value`` lines (no header, spaces kept) in ``order`` across the part files."""
    out = df.orderBy(*order) if order else df
    line = F.concat_ws("\t", F.coalesce(F.col(label), F.lit("")), F.coalesce(F.col(value), F.lit("")))
    out.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", order: Sequence[str] = ()) -> None:
    """Write headerless, unquoted rows; nulls become empty fields."""
    out = df.orderBy(*order) if order else df
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    out.select(F.concat_ws(sep, *fields).alias("value")).write.mode("errorifexists").text(path)
