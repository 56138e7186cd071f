"""Command-line jobs: read the delimited text files, run an analysis, write its files.

Run with ``spark-submit -m reelscope.jobs <job> ...`` or
``python -m reelscope.jobs <job> ...``; ``--help`` lists the jobs and their
arguments. Every job takes its input files and its output folder as
arguments and fails if the output folder already exists.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans import feeds, quality, reports, reviews
from reelscope.sources import text_files as TF
from reelscope.sources.batches import append_batch, read_batches
from reelscope.sources.tables import Tables
from reelscope.session import build_session
from reelscope.streaming import ratings as stream_ratings
from reelscope.streaming import reviews as stream_reviews


class MalformedInput(ValueError):
    """A strict job met a line it cannot parse."""


def _lines(spark: SparkSession, files: Sequence[str], kind: str, strict: bool) -> DataFrame:
    """Raw lines of ``files``; with ``strict``, fail on the first malformed (non-blank) line.

    Blank lines are skipped in both modes. The strict check is one extra pass
    that stops at the first bad line it finds.
    """
    lines = TF.read_lines(spark, files)
    if strict:
        bad = feeds.quarantine_bad_lines(lines, kind).where("reason <> 'blank'").limit(1).collect()
        if bad:
            row = bad[0]
            raise MalformedInput(f"{row.reason} line in {row.source}: {row.line!r}")
    return lines


def load_movies(spark: SparkSession, movie_files: Sequence[str], strict: bool = False) -> DataFrame:
    """Catalogue rows from movie files: ``movie_id`` (text), ``title``, ``genres``."""
    lines = _lines(spark, movie_files, "movie", strict)
    return feeds.parse_movie_lines(lines, by_name=False).select("movie_id", "title", "genres")


def load_ratings(spark: SparkSession, rating_files: Sequence[str], strict: bool = False) -> DataFrame:
    """Rating rows of all shards, repeats kept (one read of several files is a union of the shards)."""
    parsed = feeds.parse_rating_lines(_lines(spark, rating_files, "rating", strict), by_name=False)
    return parsed.select("user_id", "movie_id", "rating", "ts")


def load_users(spark: SparkSession, user_files: Sequence[str], strict: bool = False) -> DataFrame:
    parsed = feeds.parse_user_lines(_lines(spark, user_files, "user", strict), by_name=False)
    return parsed.select("user_id", "gender", "age", "occupation", "zip")


def movie_report_job(
    spark: SparkSession, movie_file: str, rating_files: Sequence[str], out: str, strict: bool = False
) -> None:
    """Per-movie mean and count lines, then the best-movie line."""
    lines = reports.movie_report_text(
        load_ratings(spark, rating_files, strict), load_movies(spark, [movie_file], strict)
    )
    TF.write_report(lines, out, order=["line_no"])


def genre_report_job(
    spark: SparkSession, movie_file: str, rating_files: Sequence[str], out: str, strict: bool = False
) -> None:
    lines = reports.genre_report_text(
        load_ratings(spark, rating_files, strict), load_movies(spark, [movie_file], strict)
    )
    TF.write_report(lines, out)


def gender_report_job(
    spark: SparkSession, user_file: str, rating_files: Sequence[str], movie_file: str, out: str, strict: bool = False
) -> None:
    lines = reports.gender_report_text(
        load_ratings(spark, rating_files, strict),
        load_users(spark, [user_file], strict),
        load_movies(spark, [movie_file], strict),
    )
    TF.write_report(lines, out, order=["line_no"])


def age_band_report_job(
    spark: SparkSession, user_file: str, rating_files: Sequence[str], movie_file: str, out: str, strict: bool = False
) -> None:
    lines = reports.age_band_report_text(
        load_ratings(spark, rating_files, strict),
        load_users(spark, [user_file], strict),
        load_movies(spark, [movie_file], strict),
    )
    TF.write_report(lines, out, order=["line_no"])


def _write_feed_tables(rows: DataFrame, out: str) -> None:
    """Write the rows of ``feeds.sort_lines`` as one table per target; they are kept so that each line is read once."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for target, columns in feeds.TARGETS.items():
            own = rows.where(F.col("target") == target).select("source", "line_no", *columns)
            own.write.mode("errorifexists").parquet(f"{out}/{target}")
    finally:
        rows.unpersist()


def ingest_feeds_job(spark: SparkSession, lines_folder: str, out: str) -> None:
    """Parse a folder's ``feed_lines`` table into movies, ratings and users tables plus a quarantine table."""
    _write_feed_tables(feeds.sort_lines(Tables(spark, lines_folder).feed_lines()), out)


def ingest_text_job(spark: SparkSession, movie_file: str, user_file: str, rating_files: Sequence[str], out: str) -> None:
    """Load the movie, user and rating text files into movies, ratings and users tables plus a quarantine table."""
    files = {"movie": [movie_file], "user": [user_file], "rating": rating_files}
    lines = [TF.read_lines(spark, paths).withColumn("kind", F.lit(kind)) for kind, paths in files.items()]
    _write_feed_tables(feeds.sort_lines(reduce(DataFrame.unionByName, lines), F.col("kind")), out)


def validate_ratings_job(spark: SparkSession, folder: str, out: str) -> None:
    """Split a folder's ratings into a clean table and a quarantine table of flagged rows.

    The flagged rows are computed once and persisted, so the two writes do not
    repeat the joins.
    """
    t = Tables(spark, folder)
    checked = quality.validate_ratings(t.ratings(), t.movies(), t.users()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("valid").select(*quality.RATING_COLUMNS).write.mode("errorifexists").parquet(f"{out}/valid")
        checked.where("NOT valid").write.mode("errorifexists").parquet(f"{out}/quarantine")
    finally:
        checked.unpersist()


def clean_reviews_job(spark: SparkSession, review_files: Sequence[str], stopword_file: str, out: str) -> None:
    """Clean review CSV files and store the cleaned rows as unquoted semicolon text."""
    cleaned = reviews.clean_reviews(TF.read_review_csv(spark, review_files), TF.read_stopword_file(spark, stopword_file))
    TF.write_cleaned(cleaned, out)


def _with_cleaned(spark: SparkSession, cleaned_path: str, body) -> None:
    """Read the cleaned rows once, keep them for several results, and release them."""
    cleaned = TF.read_cleaned(spark, cleaned_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        body(cleaned)
    finally:
        cleaned.unpersist()


def review_counts_job(spark: SparkSession, cleaned_path: str, out: str) -> None:
    """Top words, rows per category and rows per aspect, as three headerless comma-separated outputs."""

    def body(cleaned: DataFrame) -> None:
        TF.write_delimited(reviews.top_words(cleaned), f"{out}/top_words", order=[F.desc("freq"), "word"])
        TF.write_delimited(reviews.category_counts(cleaned), f"{out}/category")
        TF.write_delimited(reviews.aspect_counts(cleaned), f"{out}/aspect")

    _with_cleaned(spark, cleaned_path, body)


def sentiment_leaders_job(spark: SparkSession, cleaned_path: str, out: str) -> None:
    """The aspects leading negative and positive rows, as two headerless comma-separated outputs."""

    def body(cleaned: DataFrame) -> None:
        TF.write_delimited(reviews.most_negative_aspect(cleaned), f"{out}/most_negative_aspect")
        TF.write_delimited(reviews.most_positive_aspect(cleaned), f"{out}/most_positive_aspect")

    _with_cleaned(spark, cleaned_path, body)


def top_words_by_category_job(spark: SparkSession, cleaned_path: str, out: str, sentiment: str | None = None) -> None:
    """The five most frequent words per category (optionally of one sentiment), headerless comma-separated."""
    cleaned = TF.read_cleaned(spark, cleaned_path)
    top = reviews.top_words_by(cleaned, "category", sentiment=sentiment)
    TF.write_delimited(top, out, order=["category", F.desc("freq"), "word"])


MOVIE_TOTALS_SCHEMA = "movie_id BIGINT, n_ratings BIGINT, sum_rating DOUBLE, batch STRING"


def merge_rating_batch(spark: SparkSession, batch: DataFrame, table_path: str, batch_id: str) -> bool:
    """Merge one batch of ratings into the per-movie totals table at ``table_path``.

    The batch's count and sum per movie are added to what earlier batches hold.
    They lie in a folder named by the batch's id, so merging the same batch again
    changes nothing, and batch order does not matter. Returns whether the batch was new.
    """
    known = read_batches(spark, table_path, MOVIE_TOTALS_SCHEMA).where(F.col("batch") == batch_id).head(1)
    totals = batch.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    # Written in any case: the batch may have been cut off half-way. Readers take each of its rows once.
    append_batch(totals, table_path, batch_id)
    return not known


def movie_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``movie_id, n_ratings, sum_rating, avg_rating`` from a totals table."""
    once = read_batches(spark, table_path, MOVIE_TOTALS_SCHEMA).groupBy("movie_id", "batch").agg(F.max(F.struct("n_ratings", "sum_rating")).alias("row"))
    totals = once.groupBy("movie_id").agg(F.sum("row.n_ratings").alias("n_ratings"), F.sum("row.sum_rating").alias("sum_rating"))
    return totals.withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))


def upsert_movie_stats_job(spark: SparkSession, ratings_path: str, table_path: str, batch_id: str) -> None:
    """Merge a Parquet batch of ratings into the per-movie totals table."""
    merge_rating_batch(spark, spark.read.parquet(ratings_path), table_path, batch_id)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelscope.jobs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    strict_help = "fail on the first malformed line instead of skipping it"
    for name in ("movie-report", "genre-report"):
        s = sub.add_parser(name)
        s.add_argument("movies")
        s.add_argument("ratings", nargs="+", help="rating shard files")
        s.add_argument("out")
        s.add_argument("--strict", action="store_true", help=strict_help)
    for name in ("gender-report", "age-band-report"):
        s = sub.add_parser(name)
        s.add_argument("users")
        s.add_argument("ratings", nargs="+", help="rating shard files, then the movie file")
        s.add_argument("out")
        s.add_argument("--strict", action="store_true", help=strict_help)
    s = sub.add_parser("ingest-feeds")
    s.add_argument("folder")
    s.add_argument("out")
    s = sub.add_parser("ingest-text", help="load the text files into typed tables and a quarantine table")
    s.add_argument("movies")
    s.add_argument("users")
    s.add_argument("ratings", nargs="+", help="rating shard files")
    s.add_argument("out")
    s = sub.add_parser("validate-ratings")
    s.add_argument("folder")
    s.add_argument("out")
    s = sub.add_parser("clean-reviews")
    s.add_argument("reviews", nargs="+", help="review CSV files, then the stop-word file")
    s.add_argument("out")
    for name in ("review-counts", "sentiment-leaders", "top-words-by-category"):
        s = sub.add_parser(name)
        s.add_argument("cleaned")
        s.add_argument("out")
        if name == "top-words-by-category":
            s.add_argument("--sentiment", default=None)
    for name in ("stream-movie-stats", "stream-daily-counts"):
        s = sub.add_parser(name, help="running rating totals from Parquet files arriving in a folder")
        s.add_argument("source", help="folder or glob the rating files land in")
        s.add_argument("checkpoint")
        s.add_argument("out")
        s.add_argument("--every", default=None, help="keep running, triggering at this interval (e.g. '1 minute')")
    for name in ("stream-clean-reviews", "stream-word-counts", "stream-sentiment-counts"):
        s = sub.add_parser(name, help="running review results from Parquet files arriving in a folder")
        s.add_argument("source", help="folder or glob the review files land in")
        s.add_argument("stopwords", help="stop-word file")
        s.add_argument("checkpoint")
        s.add_argument("out")
        s.add_argument("--every", default=None, help="keep running, triggering at this interval (e.g. '1 minute')")
    s = sub.add_parser("upsert-movie-stats")
    s.add_argument("ratings")
    s.add_argument("table")
    s.add_argument("batch_id")
    return p


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"reelscope-{args.job}")
    if args.job == "movie-report":
        movie_report_job(spark, args.movies, args.ratings, args.out, args.strict)
    elif args.job == "genre-report":
        genre_report_job(spark, args.movies, args.ratings, args.out, args.strict)
    elif args.job in ("gender-report", "age-band-report"):
        *shards, movies = args.ratings
        job = gender_report_job if args.job == "gender-report" else age_band_report_job
        job(spark, args.users, shards, movies, args.out, args.strict)
    elif args.job == "ingest-feeds":
        ingest_feeds_job(spark, args.folder, args.out)
    elif args.job == "ingest-text":
        ingest_text_job(spark, args.movies, args.users, args.ratings, args.out)
    elif args.job == "validate-ratings":
        validate_ratings_job(spark, args.folder, args.out)
    elif args.job == "clean-reviews":
        *files, stopwords = args.reviews
        clean_reviews_job(spark, files, stopwords, args.out)
    elif args.job == "review-counts":
        review_counts_job(spark, args.cleaned, args.out)
    elif args.job == "sentiment-leaders":
        sentiment_leaders_job(spark, args.cleaned, args.out)
    elif args.job == "top-words-by-category":
        top_words_by_category_job(spark, args.cleaned, args.out, args.sentiment)
    elif args.job == "upsert-movie-stats":
        upsert_movie_stats_job(spark, args.ratings, args.table, args.batch_id)
    elif args.job.startswith("stream-"):
        query = _start_stream(spark, args)
        if query is not None:
            query.awaitTermination()


def _start_stream(spark: SparkSession, args: argparse.Namespace):
    if args.job == "stream-movie-stats":
        return stream_ratings.run_movie_stats(spark, args.source, args.checkpoint, args.out, every=args.every)
    if args.job == "stream-daily-counts":
        return stream_ratings.run_daily_rating_counts(spark, args.source, args.checkpoint, args.out, every=args.every)
    stop = TF.read_stopword_file(spark, args.stopwords)
    run = {
        "stream-clean-reviews": stream_reviews.run_clean_reviews,
        "stream-word-counts": stream_reviews.run_word_counts,
        "stream-sentiment-counts": stream_reviews.run_sentiment_counts,
    }[args.job]
    return run(spark, args.source, stop, args.checkpoint, args.out, every=args.every)


if __name__ == "__main__":
    main()
