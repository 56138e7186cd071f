"""Models: the bias model against a plain re-implementation, the others against their accuracy laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from reelscope import folder
from tests.conftest import table_folder


def biases_by_hand(ratings: pd.DataFrame, rounds: int = 10) -> dict:
    r = ratings[ratings.rating.notna()]
    mu = r.rating.mean()
    bu = {u: 0.0 for u in r.user_id.unique()}
    bm = {}
    for _ in range(rounds):
        resid = r.rating - mu - r.user_id.map(bu)
        g = resid.groupby(r.movie_id)
        bm = (g.sum() / (25 + g.size())).to_dict()
        resid = r.rating - mu - r.movie_id.map(bm)
        g = resid.groupby(r.user_id)
        bu = (g.sum() / (10 + g.size())).to_dict()
    return {"movie": bm, "user": bu}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bias_model_matches_plain_iteration(spark, which):
    path = table_folder(which)
    expected = biases_by_hand(pd.read_parquet(os.path.join(path, "ratings.parquet")))
    rows = folder.baseline_bias_model(spark, path).collect()
    assert len(rows) == len(expected["movie"]) + len(expected["user"])
    for r in rows:
        assert math.isclose(r.bias, expected[r.kind][r.id], rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_holdout_beats_the_mean_by_twelve_percent(spark, which):
    path = table_folder(which)
    ratings = pd.read_parquet(os.path.join(path, "ratings.parquet"))
    rated = ratings[ratings.rating.notna()]
    train, test = rated[rated.shard == 1], rated[rated.shard == 2]
    test = test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]
    got = folder.rating_prediction_holdout(spark, path).toPandas()
    assert len(got) == len(test)
    assert got.prediction.between(0.5, 5.0).all()
    rmse = np.sqrt(((got.prediction - got.rating) ** 2).mean())
    base = np.sqrt(((train.rating.mean() - got.rating) ** 2).mean())
    assert rmse <= 0.88 * base


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sentiment_classifier_recalls_both_classes(spark, which):
    got = folder.sentiment_classifier(spark, table_folder(which)).toPandas()
    assert len(got) > 0 and got.id.str.endswith("7").all()
    assert set(got.predicted) <= {"positive", "negative"}
    for label in ("positive", "negative"):
        part = got[got.sentiment == label]
        assert (part.predicted == label).mean() >= 0.7, label


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_category_classifier_accuracy(spark, which):
    got = folder.category_classifier(spark, table_folder(which)).toPandas()
    assert len(got) > 0 and got.id.str.endswith("7").all()
    assert (got.predicted == got.category).mean() >= 0.5


def test_als_recommendations_shape(spark):
    path = table_folder("sf0.01")
    recs = folder.als_recommendations(spark, path).toPandas()
    ratings = pd.read_parquet(os.path.join(path, "ratings.parquet"))
    assert set(recs.user_id) == set(ratings[ratings.rating.notna()].user_id)
    assert (recs.groupby("user_id").size() == 10).all()
    for _, g in recs.groupby("user_id"):
        assert list(g.sort_values("rank")["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        ordered = g.sort_values("rank").score.to_numpy()
        assert (np.diff(ordered) <= 1e-9).all()
    rated_pairs = set(zip(ratings[ratings.rating.notna()].user_id, ratings[ratings.rating.notna()].movie_id))
    assert not any(pair in rated_pairs for pair in zip(recs.user_id, recs.movie_id))
    means = ratings.groupby("movie_id").rating.mean()
    assert recs.movie_id.map(means).mean() >= ratings.rating.mean() + 0.2


def test_taste_clusters_cover_all_raters_with_a_profile(spark):
    path = table_folder("sf0.01")
    got = folder.user_taste_clusters(spark, path).toPandas()
    assert got.user_id.is_unique
    assert got.cluster.between(0, 7).all()
    assert got.cluster.nunique() > 1
    profile = folder.user_genre_profile(spark, path).toPandas()
    assert set(got.user_id) == set(profile.user_id)
    ratings = pd.read_parquet(os.path.join(path, "ratings.parquet"))
    means = ratings[ratings.rating.notna()].groupby("user_id").rating.mean()
    profile["dev"] = profile.avg_rating - profile.user_id.map(means)
    best = profile.sort_values(["user_id", "dev", "genre"], ascending=[True, False, True]).groupby("user_id").head(1)
    expected = dict(zip(best.user_id, best.genre))
    assert all(expected[u] == g for u, g in zip(got.user_id, got.favourite_genre))


def test_review_topics_are_mixtures(spark):
    path = table_folder("sf0.01")
    got = folder.review_topics(spark, path).toPandas()
    cleaned = folder.clean_reviews(spark, path).count()
    assert len(got) == cleaned
    sums = got.topic_weights.apply(lambda w: float(np.sum(w)))
    assert np.allclose(sums, 1.0, atol=1e-6)
    assert got.topic.between(0, 7).all()


def test_topic_words_belong_together(spark):
    path = table_folder("sf0.01")
    got = folder.topic_words(spark, path).toPandas()
    assert got.topic.nunique() >= 2 and (got.groupby("topic").weight.sum() <= 1).all()
    rows = [set(r.words) for r in folder.clean_reviews(spark, path).select("words").collect()]
    holds = {w: np.array([w in r for r in rows]) for w in set(got.word)}
    lifts = {True: [], False: []}
    for i, (t, a) in enumerate(zip(got.topic, got.word)):
        for u, b in zip(got.topic[:i], got.word[:i]):
            if a != b:
                lifts[t == u].append(len(rows) * (holds[a] & holds[b]).sum() / (holds[a].sum() * holds[b].sum()))
    assert np.mean(lifts[True]) >= 1.5 * np.mean(lifts[False])
