"""Plan shapes that matter at scale, and laws the results must obey."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from reelscope import folder
from reelscope.plans import ratings as R
from reelscope.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import table_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stop_words_are_removed_by_a_broadcast_anti_join(spark, sf001):
    plan = plan_of(folder.remove_stopwords(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


@pytest.mark.parametrize(
    "name", ["movie_rating_report", "genre_rating_report", "gender_rating_report", "rating_cube", "top_words"]
)
def test_aggregations_are_partial_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(folder, name)(spark, sf001))
    assert "partial_" in plan


# Queries that fit a model first; their plans are model applications, checked elsewhere.
FITTED = ("als_", "user_taste", "sentiment_", "category_", "review_topics", "baseline", "rating_prediction")
QUERY_FUNCTIONS = sorted(
    name
    for name, fn in vars(folder).items()
    if inspect.isfunction(fn) and fn.__module__ == folder.__name__ and not name.startswith(FITTED)
)


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    plan = plan_of(getattr(folder, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_per_movie_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(folder.movie_rating_report(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_line_numbers_use_no_single_partition_window_over_all_rows(spark, sf001):
    plan = plan_of(folder.gender_report_text(spark, sf001))
    assert "row_number()" not in plan


@pytest.mark.parametrize("name", ["movie_rating_report", "genre_rating_report", "clean_reviews", "top_words_by_category", "movie_report_text"])
def test_results_do_not_depend_on_partition_count(spark, name):
    path = table_folder("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(folder, name)(spark, path).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = getattr(folder, name)(spark, path).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, seven)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_laws_of_the_counts(spark, which):
    path = table_folder(which)
    t = Tables(spark, path)
    n_rated = t.ratings().where("rating IS NOT NULL").count()
    assert folder.movie_rating_report(spark, path).agg(F.sum("n_ratings")).first()[0] == n_rated
    cats = folder.category_counts(spark, path).agg(F.sum("total")).first()[0]
    aspects = folder.aspect_counts(spark, path).agg(F.sum("total")).first()[0]
    assert cats == aspects
    hist = folder.rating_histogram(spark, path).agg(F.sum("share")).first()[0]
    assert abs(hist - 1.0) < 1e-9
    every = folder.top_words_by_category(spark, path).alias("a")
    for name in ("top_positive_words_by_category", "top_negative_words_by_category"):
        part = getattr(folder, name)(spark, path)
        full = folder.cleaned_tokens(spark, path).where("category IS NOT NULL").groupBy("category", "word").count()
        over = part.join(full, ["category", "word"]).where(F.col("freq") > F.col("count")).count()
        assert over == 0
    assert every.count() > 0
    genre = folder.genre_rating_report(spark, path)
    by_gender = folder.genre_gender_rating_stats(spark, path).groupBy("genre").agg(F.sum("n_ratings").alias("g"))
    assert genre.join(by_gender, "genre").where(F.col("g") > F.col("n_ratings")).count() == 0
    histo = folder.movie_rating_histogram(spark, path).groupBy("movie_id").agg(F.sum("n_ratings").alias("h"))
    report = folder.movie_rating_report(spark, path).where("n_ratings > 0")
    assert report.join(histo, "movie_id").where(F.col("h") != F.col("n_ratings")).count() == 0


def test_results_do_not_depend_on_how_ratings_are_split(spark):
    path = table_folder("odd")
    t = Tables(spark, path)
    whole = R.movie_rating_report(t.ratings(), t.movies()).toPandas()
    shards = [t.ratings().where(F.col("shard") == s) for s in (1, 2)]
    rejoined = R.movie_rating_report(shards[1].unionByName(shards[0]).repartition(5), t.movies()).toPandas()
    assert_same_rows(rejoined, whole)
    dups = folder.duplicate_rating_rows(spark, path)
    validated = folder.validate_ratings(spark, path)
    assert validated.count() == t.ratings().count()
    assert validated.where("copies > 1").count() == dups.agg(F.sum("copies")).first()[0]
