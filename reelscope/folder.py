"""Every analysis bound to a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` with fixed schemas and returns the result
DataFrame without running it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import dedupe
from reelscope.operators.partitioning import portions
from reelscope.plans import activity as AC
from reelscope.plans import approx as AP
from reelscope.plans import catalog as CT
from reelscope.plans import compounds as CP
from reelscope.plans import feeds as FD
from reelscope.plans import history as HI
from reelscope.plans import models as ML
from reelscope.plans import months as MO
from reelscope.plans import paths as PA
from reelscope.plans import quality as QA
from reelscope.plans import ratings as R
from reelscope.plans import reports as RP
from reelscope.plans import reviews as RV
from reelscope.plans import similarity as SM
from reelscope.plans import together as TG
from reelscope.plans import words as WD
from reelscope.session import scratch_path
from reelscope.sources.tables import Tables, read_in_arrival_order


def movie_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.movie_rating_report(t.ratings(), t.movies())


def best_rated_movie(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.best_rated_movie(t.ratings(), t.movies())


def genre_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.genre_rating_report(t.ratings(), t.movies())


def gender_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.gender_rating_report(t.ratings(), t.users(), t.movies())


def age_band_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.age_band_rating_report(t.ratings(), t.users(), t.movies())


def genre_gender_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.genre_gender_rating_stats(t.ratings(), t.users(), t.movies())


def genre_age_band_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.genre_age_band_rating_stats(t.ratings(), t.users(), t.movies())


def rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.rating_cube(t.ratings(), t.users(), t.movies())


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.top_movies_per_genre(t.ratings(), t.movies())


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.most_rated_movies(t.ratings(), t.movies())


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_rating_stats(Tables(spark, folder).ratings())


def top_raters(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_raters(Tables(spark, folder).ratings())


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_histogram(Tables(spark, folder).ratings())


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_rating_histogram(Tables(spark, folder).ratings())


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_rating_trend(Tables(spark, folder).ratings())


def genre_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.genre_monthly_trend(t.ratings(), t.movies())


def release_year_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.release_year_rating_stats(t.ratings(), t.movies())


def movie_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_rating_median(Tables(spark, folder).ratings())


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_ratings(Tables(spark, folder).ratings())


def user_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.user_genre_profile(t.ratings(), t.movies())


def rater_demographics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.rater_demographics(t.users(), t.ratings())


def dedupe_movies(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_movies(Tables(spark, folder).movies())


def dedupe_users(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_users(Tables(spark, folder).users())


# Rating report files ------------------------------------------------------


def movie_report_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RP.movie_report_text(t.ratings(), t.movies())


def genre_report_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RP.genre_report_text(t.ratings(), t.movies())


def gender_report_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RP.gender_report_text(t.ratings(), t.users(), t.movies())


def age_band_report_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RP.age_band_report_text(t.ratings(), t.users(), t.movies())


# Feed lines ----------------------------------------------------------------


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_movie_lines(Tables(spark, folder).feed_lines())


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_rating_lines(Tables(spark, folder).feed_lines())


def parse_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    return FD.parse_user_lines(Tables(spark, folder).feed_lines())


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return FD.quarantine_bad_lines(Tables(spark, folder).feed_lines())


# Reviews -------------------------------------------------------------------


def cleaned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned review rows of a folder (``words`` arrays)."""
    t = Tables(spark, folder)
    return RV.clean_reviews(t.reviews(), t.stopwords())


def cleaned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned token stream of a folder: what the counts need, without regrouping."""
    t = Tables(spark, folder)
    return RV.remove_stopwords(t.reviews(), t.stopwords())


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return RV.load_stopwords(Tables(spark, folder).stopwords())


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return RV.tokenize_reviews(Tables(spark, folder).reviews())


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RV.remove_stopwords(t.reviews(), t.stopwords())


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_reviews(spark, folder)


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return RV.top_words(cleaned_tokens(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RV.category_counts(cleaned_tokens(spark, folder))


def aspect_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RV.aspect_counts(cleaned_tokens(spark, folder))


def most_negative_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return RV.most_negative_aspect(cleaned_tokens(spark, folder))


def most_positive_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return RV.most_positive_aspect(cleaned_tokens(spark, folder))


def top_words_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return RV.top_words_by_category(cleaned_tokens(spark, folder))


def top_positive_words_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return RV.top_positive_words_by_category(cleaned_tokens(spark, folder))


def top_negative_words_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return RV.top_negative_words_by_category(cleaned_tokens(spark, folder))


def top_words_by_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return RV.top_words_by_aspect(cleaned_tokens(spark, folder))


def review_count_report(spark: SparkSession, folder: str) -> DataFrame:
    return RV.review_count_report(cleaned_tokens(spark, folder))


def sentiment_leader_report(spark: SparkSession, folder: str) -> DataFrame:
    return RV.sentiment_leader_report(cleaned_tokens(spark, folder))


def category_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RV.category_sentiment_counts(cleaned_tokens(spark, folder))


def stopword_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return RV.stopword_hits(t.reviews(), t.stopwords())


# Word and label statistics -------------------------------------------------


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    # A review has some fifty words.
    parts = portions(t.reviews(), 20_000)
    return WD.word_document_frequency(RV.remove_stopwords(t.reviews(), t.stopwords(), parts), parts)


def word_tfidf_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return WD.word_tfidf_by_category(cleaned_tokens(spark, folder))


def top_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return WD.top_bigrams(cleaned_reviews(spark, folder))


def word_sentiment_split(spark: SparkSession, folder: str) -> DataFrame:
    return WD.word_sentiment_split(cleaned_tokens(spark, folder))


def review_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return WD.review_length_stats(cleaned_tokens(spark, folder))


def sentiment_share_by_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return WD.sentiment_share_by_aspect(cleaned_tokens(spark, folder))


def shared_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    return WD.shared_review_texts(Tables(spark, folder).reviews())


def label_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return WD.label_combinations(Tables(spark, folder).reviews())


# Catalogue -----------------------------------------------------------------


def genre_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    return CT.genre_movie_counts(Tables(spark, folder).movies())


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return CT.genre_pair_counts(Tables(spark, folder).movies())


def shared_movie_titles(spark: SparkSession, folder: str) -> DataFrame:
    return CT.shared_movie_titles(Tables(spark, folder).movies())


# Data quality --------------------------------------------------------------


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return QA.validate_ratings(t.ratings(), t.movies(), t.users())


def duplicate_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    return QA.duplicate_rating_rows(Tables(spark, folder).ratings())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every late rating row of the folder's ratings, in file arrival order."""
    return QA.late_arrivals(read_in_arrival_order(spark, folder, "ratings"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return QA.late_arrival_report(read_in_arrival_order(spark, folder, "ratings"))


# Approximate aggregates ----------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_raters_per_movie(Tables(spark, folder).ratings())


def approx_rating_quantiles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return AP.approx_rating_quantiles_per_genre(t.ratings(), t.movies())


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_top_words(cleaned_tokens(spark, folder))


def approx_vocabulary_size_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_vocabulary_size_by_category(cleaned_tokens(spark, folder))


# Similarity ----------------------------------------------------------------


def movie_similarity_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return SM.movie_similarity_top_k(Tables(spark, folder).ratings())


def near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return SM.near_duplicate_reviews(cleaned_tokens(spark, folder))


# Models --------------------------------------------------------------------


def baseline_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    return ML.baseline_bias_model(Tables(spark, folder).ratings())


def rating_prediction_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return ML.rating_prediction_holdout(Tables(spark, folder).ratings())


def als_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ML.als_recommendations(t.ratings(), t.movies())


def unseen_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ML.unseen_recommendations(t.ratings(), t.movies())


def rater_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return MO.rater_cohort_retention(Tables(spark, folder).ratings())


def monthly_aspect_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return MO.monthly_aspect_complaints(cleaned_reviews(spark, folder), Tables(spark, folder).review_posts())


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return MO.month_close_restatement(Tables(spark, folder).rating_arrivals())


def user_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ML.user_taste_clusters(t.ratings(), t.movies())


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return ML.sentiment_classifier(cleaned_reviews(spark, folder))


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return ML.category_classifier(cleaned_reviews(spark, folder))


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    return ML.review_topics(cleaned_reviews(spark, folder))


def topic_words(spark: SparkSession, folder: str) -> DataFrame:
    return ML.topic_words(cleaned_reviews(spark, folder))


def rating_history_features(spark: SparkSession, folder: str) -> DataFrame:
    return HI.rating_history_features(Tables(spark, folder).ratings())


def movie_rating_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return HI.movie_rating_shifts(Tables(spark, folder).ratings())


def rolling_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """The days' summaries are stored below the checkpoint folder, and the answer comes from them."""
    stored = scratch_path(spark, f"daily-raters-{uuid.uuid4().hex}")
    AC.daily_raters(Tables(spark, folder).ratings()).write.parquet(stored)
    return AC.rolling_active_raters(spark.read.parquet(stored))


def genre_paths(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return PA.genre_paths(t.ratings(), t.movies())


def movie_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return TG.movie_bundles(Tables(spark, folder).ratings())


def coordinated_raters(spark: SparkSession, folder: str) -> DataFrame:
    return TG.coordinated_raters(Tables(spark, folder).ratings())


def join_compound_words(spark: SparkSession, folder: str) -> DataFrame:
    return CP.join_compound_words(cleaned_reviews(spark, folder))
