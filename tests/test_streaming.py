"""Streaming jobs: the final tables after a stop and restart equal the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from reelscope import folder
from reelscope.plans import ratings as R
from reelscope.sources.tables import ARRIVALS_SCHEMA, Tables
from reelscope.streaming import arrivals as SA
from reelscope.streaming import ratings as SR
from tests.compare import assert_same_rows
from tests.conftest import table_folder

PIECES = 6


def split_into_files(df, target: str, pieces: list[int]) -> None:
    """Write the rows of the given pieces (a hash split of all rows) as new files under ``target``."""
    tagged = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(PIECES)))
    for p in pieces:
        tagged.where(F.col("_piece") == p).drop("_piece").write.parquet(os.path.join(target, f"piece-{p}"))


def stream_twice(spark, table, run, tmp):
    """Run a job over half of the files, stop, add the rest, and run again from the same checkpoint."""
    source = os.path.join(tmp, "source")
    checkpoint = os.path.join(tmp, "checkpoint")
    output = os.path.join(tmp, "output")
    split_into_files(table, source, [0, 1, 2])
    run(os.path.join(source, "*"), checkpoint, output)
    split_into_files(table, source, [3, 4, 5])
    run(os.path.join(source, "*"), checkpoint, output)
    return output


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_movie_stats_stream_equals_batch(spark, which):
    t = Tables(spark, table_folder(which))
    tmp = tempfile.mkdtemp()
    output = stream_twice(
        spark, t.ratings(), lambda s, c, o: SR.run_movie_stats(spark, s, c, o, max_files_per_trigger=2), tmp
    )
    expected = R.movie_rating_report(t.ratings(), t.movies()).where("n_ratings > 0").select(
        "movie_id", "n_ratings", "avg_rating"
    )
    assert_same_rows(SR.movie_stats(spark, output).toPandas(), expected.toPandas())


def test_daily_counts_stream_equals_batch(spark):
    t = Tables(spark, table_folder("odd"))
    tmp = tempfile.mkdtemp()
    output = stream_twice(
        spark, t.ratings(), lambda s, c, o: SR.run_daily_rating_counts(spark, s, c, o, max_files_per_trigger=2), tmp
    )
    r = t.ratings()
    expected = r.groupBy(R.utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    assert_same_rows(SR.daily_rating_counts(spark, output).toPandas(), expected.toPandas())


def arrivals_of(spark):
    day = 86_400
    rows = [
        (1, 7, 10, 4.0, 0), (2, 7, 11, 3.0, day - 1), (3, 7, 10, 4.0, 0), (4, 7, 12, None, 2 * day), (5, 8, 10, 4.5, 5), (6, 8, 10, 4.5, 5 + day),
        (7, 8, 99, 5.0, 4 + 2 * day), (8, 7, 10, 2.0, 4 * day), (9, 7, 13, 0.7, 3 * day), (10, None, 10, 4.0, 1), (11, 7, 12, None, 2 * day),
        (12, 7, 14, 1.0, 2 * day - 2),
    ]
    return spark.createDataFrame([(n, 1000 + n, u, m, r, t, 1) for n, u, m, r, t in rows], ARRIVALS_SCHEMA)


def test_visits_are_corrected_by_late_ratings(spark):
    output = stream_twice(spark, arrivals_of(spark), lambda s, c, o: SA.run_visits(spark, s, c, o, max_files_per_trigger=1), tempfile.mkdtemp())
    day = 86_400
    found = {tuple(r) for r in SA.rater_visits(spark, output).collect()}
    # The last arrival of rater 7 lies less than a day after the second one; the next rating follows more than a day later.
    assert found == {(7, 0, 2 * day - 2, 3), (7, 3 * day, 3 * day, 1), (7, 4 * day, 4 * day, 1), (8, 5, 5, 1), (8, 5 + day, 4 + 2 * day, 2), (None, 1, 1, 1)}


def test_intake_takes_each_rating_once(spark):
    movies = spark.createDataFrame([(m,) for m in (10, 10, 11, 12, 13)], "movie_id BIGINT")
    users = spark.createDataFrame([(7,), (8,), (8,)], "user_id BIGINT")
    run = lambda s, c, o: SA.run_intake(spark, s, movies, users, c, o, max_files_per_trigger=1)
    output = stream_twice(spark, arrivals_of(spark), run, tempfile.mkdtemp())
    found = {r.arrival_no: (r.received_ts, r.n_received, r.valid) for r in SA.rating_intake(spark, output).collect()}
    assert found == {
        1: (1001, 2, True), 2: (1002, 1, True), 4: (1004, 2, False), 5: (1005, 1, True), 6: (1006, 1, True), 7: (1007, 1, False),
        8: (1008, 1, True), 9: (1009, 1, False), 10: (1010, 1, False), 12: (1012, 1, False),
    }
    assert spark.read.parquet(f"{output}/target=quarantine").select("arrival_no").distinct().count() == 5


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_live_feed_streams_equal_batch(spark, which):
    t = Tables(spark, table_folder(which))
    arrivals = t.rating_arrivals()
    intake = stream_twice(spark, arrivals, lambda s, c, o: SA.run_intake(spark, s, t.movies(), t.users(), c, o), tempfile.mkdtemp())
    rows = SA.rating_intake(spark, intake)
    assert rows.agg(F.sum("n_received")).first()[0] == arrivals.count()
    assert rows.count() == arrivals.select("user_id", "movie_id", "rating", "ts", "shard").distinct().count()
    visits = stream_twice(spark, arrivals, lambda s, c, o: SA.run_visits(spark, s, c, o), tempfile.mkdtemp())
    expected = []
    known = arrivals.where("rating IS NOT NULL").toPandas().sort_values(["user_id", "ts"])
    for user, own in known.groupby("user_id"):
        visit = (own.ts.diff() >= 86_400).cumsum()
        expected += [(user, v.ts.min(), v.ts.max(), v.movie_id.nunique()) for _, v in own.groupby(visit)]
    assert sorted(map(tuple, SA.rater_visits(spark, visits).collect())) == sorted(expected)


def test_a_continuous_query_keeps_the_table_current(spark):
    t = Tables(spark, table_folder("sf0.001"))
    tmp = tempfile.mkdtemp()
    source, checkpoint, output = (os.path.join(tmp, x) for x in ("source", "checkpoint", "output"))
    split_into_files(t.ratings(), source, [0, 1])
    query = SR.run_movie_stats(spark, os.path.join(source, "*"), checkpoint, output, every="1 second")
    try:
        query.processAllAvailable()
        split_into_files(t.ratings(), source, [2, 3, 4, 5])
        query.processAllAvailable()
    finally:
        query.stop()
    expected = R.movie_rating_report(t.ratings(), t.movies()).where("n_ratings > 0").select(
        "movie_id", "n_ratings", "avg_rating"
    )
    assert_same_rows(SR.movie_stats(spark, output).toPandas(), expected.toPandas())


def count_days(spark, source, checkpoint, output):
    SR.run_daily_rating_counts(spark, source, checkpoint, output, max_files_per_trigger=2)
    return SR.daily_rating_counts(spark, output)


def find_visits(spark, source, checkpoint, output):
    SA.run_visits(spark, source, checkpoint, output, max_files_per_trigger=2)
    return SA.rater_visits(spark, output)


def take_in(spark, source, checkpoint, output):
    movies, users = spark.range(5).toDF("movie_id"), spark.range(6).toDF("user_id")
    SA.run_intake(spark, source, movies, users, checkpoint, output, max_files_per_trigger=2)
    return SA.rating_intake(spark, output)


def count_movies(spark, source, checkpoint, output):
    SR.run_movie_stats(spark, source, checkpoint, output, max_files_per_trigger=2)
    return SR.movie_stats(spark, output)
