"""Text-file readers and writers, and the command-line jobs, on small files written by the tests."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from reelscope import folder as queries
from reelscope import jobs
from reelscope.functions.numbers import float_shortest, float_two_decimals
from reelscope.plans import reviews as RV
from reelscope.sources import text_files as TF
from reelscope.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import table_folder


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def read_parts(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            lines += f.read().split("\n")[:-1]
    return lines


@pytest.fixture()
def rating_files():
    # Made-up catalogue, raters and ratings covering band edges, an unknown rater, an
    # unrated movie, a repeated title, an unknown movie and malformed lines.
    d = tempfile.mkdtemp()
    movies = write(
        f"{d}/movies.txt",
        "1, Alpha (1990), Drama|Comedy\n2, Beta (1991), Drama\n3, Gamma (1992), Action\n"
        "4, Alpha (1990), Comedy\n\n   \n5\n",
    )
    users = write(
        f"{d}/users.txt",
        "10, M, 18, 1, 00001\n11, F, 19, 2, 00002\n12, M, 35, 3, 00003\n13, F, 36, 4, 00004\n"
        "14, M, 50, 5, 00005\n15, F, 51, 6, 00006\n16, X, 30, 7, 00007\n17, M, old, 8, 00008\n",
    )
    shard_a = write(f"{d}/ratings_1.txt", "10, 1, 4.0, 100\n11, 1, 5.0, 101\n12, 1, 3.0, 102\n13, 1, 4.0, 103\n")
    shard_b = write(
        f"{d}/ratings_2.txt",
        "14, 1, 4.5, 104\n15, 2, 5.0, 105\n16, 2, 2.0, 106\n99, 2, 2.0, 107\n10, 4, 5.0, 108\n"
        "10, 9, 1.0, 109\n\t11 ,\t2 , four, 110\n12, 3\n",
    )
    return d, movies, users, [shard_a, shard_b]


def test_movie_report_job_lines(spark, rating_files):
    d, movies, _, shards = rating_files
    out = f"{d}/movie-report"
    jobs.movie_report_job(spark, movies, shards, out)
    assert read_parts(out) == [
        "Alpha (1990)\tAverageRating: 4.10 (TotalRatings: 5)",
        "Beta (1991)\tAverageRating: 3.00 (TotalRatings: 3)",
        "Gamma (1992)\tAverageRating: NaN (TotalRatings: 0)",
        "Alpha (1990)\tAverageRating: 5.00 (TotalRatings: 1)",
        "\tAverageRating: 1.00 (TotalRatings: 1)",
        "Alpha (1990)\tlà phim có đánh giá trung bình cao nhất: 4.10",
    ]
    with pytest.raises(Exception):
        jobs.movie_report_job(spark, movies, shards, out)


def test_strict_jobs_fail_on_malformed_lines(spark, rating_files):
    d, movies, _, shards = rating_files
    with pytest.raises(jobs.MalformedInput, match="bad_number"):
        jobs.movie_report_job(spark, movies, shards[1:], f"{d}/strict", strict=True)
    with pytest.raises(jobs.MalformedInput, match="short"):
        jobs.movie_report_job(spark, movies, shards[:1], f"{d}/strict", strict=True)


def test_genre_gender_and_age_jobs(spark, rating_files):
    d, movies, users, shards = rating_files
    jobs.genre_report_job(spark, movies, shards, f"{d}/genre")
    assert sorted(read_parts(f"{d}/genre")) == ["Comedy\tAvg: 4.25, Count: 6", "Drama\tAvg: 3.69, Count: 8"]
    jobs.gender_report_job(spark, users, shards, movies, f"{d}/gender")
    assert read_parts(f"{d}/gender") == [
        "Alpha (1990)\tMale: 3.83, Female: 4.50",
        "Beta (1991)\tMale: NaN, Female: 5.00",
        "Gamma (1992)\tMale: NaN, Female: NaN",
        "Alpha (1990)\tMale: 5.00, Female: NaN",
    ]
    jobs.age_band_report_job(spark, users, shards, movies, f"{d}/age")
    assert read_parts(f"{d}/age") == [
        "Alpha (1990)\t0-18: 4.0  18-35: 4.0  35-45: 4.25  50+: NA  ",
        "Beta (1991)\t0-18: NA  18-35: 2.0  35-45: NA  50+: 5.0  ",
        "Gamma (1992)\t0-18: NA  18-35: NA  35-45: NA  50+: NA  ",
        "Alpha (1990)\t0-18: 5.0  18-35: NA  35-45: NA  50+: NA  ",
    ]


def test_float_rounding_of_report_means(spark):
    # 74.5 over 20 ratings is 3.725, whose nearest 32-bit float lies below it.
    df = spark.createDataFrame([(74.5 / 20,), (4.125,), (11.5 / 3,), (None,)], "x DOUBLE")
    got = [tuple(r) for r in df.select(float_two_decimals("x"), float_shortest("x")).collect()]
    assert got == [("3.72", "3.725"), ("4.13", "4.125"), ("3.83", "3.8333333"), ("NaN", "NA")]


REVIEW_CSV = (
    # Made-up reviews: a quoted multi-line field with a separator and doubled quotes,
    # an empty review, stop-word-only text, a header-like record and no sentiment.
    "id;review;aspect;category;sentiment\n"
    '1;"Phòng SẠCH; the ""view"" is\ngreat!";CLEANLINESS;ROOMS;positive\n'
    "1;Great staff;GENERAL;SERVICE;positive\n"
    "2;Noisy, noisy room...;COMFORT;ROOMS;negative\n"
    "3;The is;GENERAL;HOTEL;neutral\n"
    "4;;GENERAL;HOTEL;negative\n"
    "5;wi-fi isn't great;GENERAL;ROOMS;\n"
    "id;review;aspect;category;sentiment\n"
)


def test_clean_reviews_job_and_counts(spark):
    d = tempfile.mkdtemp()
    reviews = write(f"{d}/reviews.csv", REVIEW_CSV)
    stop = write(f"{d}/stop.txt", "the\nis\n")
    jobs.clean_reviews_job(spark, [reviews], stop, f"{d}/cleaned")
    assert sorted(read_parts(f"{d}/cleaned")) == sorted(
        [
            "1;phòng,sạch,view,great;CLEANLINESS;ROOMS;positive",
            "1;great,staff;GENERAL;SERVICE;positive",
            "2;noisy,noisy,room;COMFORT;ROOMS;negative",
            "5;wi,fi,isn't,great;GENERAL;ROOMS;",
        ]
    )
    jobs.review_counts_job(spark, f"{d}/cleaned", f"{d}/counts")
    assert read_parts(f"{d}/counts/top_words") == ["great,3", "noisy,2", "fi,1", "isn't,1", "phòng,1"]
    assert sorted(read_parts(f"{d}/counts/category")) == ["ROOMS,3", "SERVICE,1"]
    assert sorted(read_parts(f"{d}/counts/aspect")) == ["CLEANLINESS,1", "COMFORT,1", "GENERAL,2"]
    jobs.sentiment_leaders_job(spark, f"{d}/cleaned", f"{d}/leaders")
    assert read_parts(f"{d}/leaders/most_negative_aspect") == ["COMFORT,negative,1"]
    assert read_parts(f"{d}/leaders/most_positive_aspect") == ["CLEANLINESS,positive,1"]
    jobs.top_words_by_category_job(spark, f"{d}/cleaned", f"{d}/top-neg", sentiment="negative")
    assert read_parts(f"{d}/top-neg") == ["ROOMS,noisy,2", "ROOMS,room,1"]
    jobs.top_words_by_category_job(spark, f"{d}/cleaned", f"{d}/top")
    assert read_parts(f"{d}/top") == [
        "ROOMS,great,2", "ROOMS,noisy,2", "ROOMS,fi,1", "ROOMS,isn't,1", "ROOMS,phòng,1",
        "SERVICE,great,1", "SERVICE,staff,1",
    ]


def test_review_csv_keeps_quoted_text_verbatim(spark):
    d = tempfile.mkdtemp()
    path = write(f"{d}/a.csv", REVIEW_CSV.replace("\ngreat!", "\r\ngreat!\t"))
    rows = TF.read_review_csv(spark, path).collect()
    assert len(rows) == 7
    assert rows[0].review == 'Phòng SẠCH; the "view" is\r\ngreat!\t'
    assert rows[4].review is None and rows[5].sentiment is None
    assert tuple(rows[6]) == ("id", "review", "aspect", "category", "sentiment")


def test_cleaned_text_round_trip(spark):
    d = tempfile.mkdtemp()
    reviews = TF.read_review_csv(spark, write(f"{d}/r.csv", REVIEW_CSV))
    stop = TF.read_stopword_file(spark, write(f"{d}/s.txt", "the\nis\tverb\n"))
    cleaned = RV.clean_reviews(reviews, stop)
    TF.write_cleaned(cleaned, f"{d}/cleaned")
    back = TF.read_cleaned(spark, f"{d}/cleaned")
    assert_same_rows(back.toPandas(), cleaned.toPandas())


def test_short_cleaned_lines_read_as_nulls(spark):
    path = write(os.path.join(tempfile.mkdtemp(), "cleaned.txt"), "1;good,room;GENERAL;HOTEL;positive\n2;bad\n3;fine;;HOTEL\n")
    assert sorted(tuple(r) for r in TF.read_cleaned(spark, path).collect()) == [
        ("1", ["good", "room"], "GENERAL", "HOTEL", "positive"), ("2", ["bad"], None, None, None), ("3", ["fine"], None, "HOTEL", None),
    ]


def test_upsert_batches_commute_and_replays_are_skipped(spark):
    rows = [(1, 10, 4.0), (1, 11, 2.0), (2, 10, 5.0), (3, 12, None)]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    b1, b2 = ratings.where("user_id = 1"), ratings.where("user_id <> 1")
    results = []
    for order in ((("b1", b1), ("b2", b2)), (("b2", b2), ("b1", b1))):
        table = os.path.join(tempfile.mkdtemp(), "totals")
        for batch_id, batch in order:
            assert jobs.merge_rating_batch(spark, batch, table, batch_id)
        assert not jobs.merge_rating_batch(spark, b1, table, "b1")
        results.append(sorted(tuple(r) for r in jobs.movie_totals(spark, table).collect()))
    assert results[0] == results[1] == [(10, 2, 9.0, 4.5), (11, 1, 2.0, 2.0)]


def test_ingest_and_validate_jobs_account_for_every_row(spark):
    path = table_folder("odd")
    out = tempfile.mkdtemp()
    jobs.ingest_feeds_job(spark, path, f"{out}/feeds")
    parsed = sum(spark.read.parquet(f"{out}/feeds/{t}").count() for t in ("movies", "ratings", "users"))
    quarantined = spark.read.parquet(f"{out}/feeds/quarantine").count()
    assert parsed + quarantined == Tables(spark, path).feed_lines().count()
    assert_same_rows(
        spark.read.parquet(f"{out}/feeds/quarantine").toPandas(), queries.quarantine_bad_lines(spark, path).toPandas()
    )
    jobs.validate_ratings_job(spark, path, f"{out}/checked")
    valid = spark.read.parquet(f"{out}/checked/valid")
    flagged = spark.read.parquet(f"{out}/checked/quarantine")
    assert valid.count() + flagged.count() == Tables(spark, path).ratings().count()
    assert flagged.where("valid").count() == 0 and flagged.count() > 0


def test_text_files_load_into_typed_tables(spark, rating_files):
    d, movies, users, shards = rating_files
    jobs.main(["ingest-text", movies, users, *shards, f"{d}/tables"])
    tables = {t: spark.read.parquet(f"{d}/tables/{t}").drop("source", "line_no") for t in ("movies", "users", "ratings", "quarantine")}
    assert {tuple(r) for r in tables["movies"].collect()} == {
        ("1", "Alpha (1990)", "Drama|Comedy"), ("2", "Beta (1991)", "Drama"), ("3", "Gamma (1992)", "Action"), ("4", "Alpha (1990)", "Comedy"),
    }
    assert tables["users"].count() == 7 and tables["users"].where("user_id = '10'").first().age == 18
    assert tables["ratings"].count() == 10 and tables["ratings"].where("movie_id = '9'").first().ts == 109
    assert sorted(tuple(r) for r in tables["quarantine"].collect()) == sorted([
        ("", "blank"), ("   ", "blank"), ("5", "short"), ("17, M, old, 8, 00008", "bad_number"),
        ("\t11 ,\t2 , four, 110", "bad_number"), ("12, 3", "short"),
    ])
