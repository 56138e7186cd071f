"""Genre paths against reference SQL, and rejoined words against a plain version."""

from __future__ import annotations

from collections import Counter

import pytest

from reelscope import folder
from reelscope.plans import compounds, paths
from tests.compare import assert_same_rows
from tests.conftest import table_folder


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_genre_paths_equal_reference_sql(spark, duck_cache, which):
    path = table_folder(which)
    assert_same_rows(folder.genre_paths(spark, path).toPandas(), duck_cache(path).execute(paths.GENRE_PATHS_SQL).df())


def plain_join(rows):
    words = Counter(w for r in rows for w in r)
    pairs = Counter(p for r in rows for p in zip(r, r[1:], strict=False))
    compound = {p for p, n in pairs.items() if n >= 5 and n * words.total() >= 10 * words[p[0]] * words[p[1]]}
    joined = []
    for row in rows:
        out, at = [], 0
        while at < len(row):
            size = 2 if tuple(row[at : at + 2]) in compound else 1
            out.append(" ".join(row[at : at + size]))
            at += size
        joined.append(out)
    return joined


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_compounds_against_a_plain_version(spark, which):
    key = lambda r: (r.id, r.aspect, r.category, r.sentiment)
    rows = {key(r): r.words for r in folder.cleaned_reviews(spark, table_folder(which)).collect()}
    found = folder.join_compound_words(spark, table_folder(which)).collect()
    assert len(found) == len(rows) and {key(r): r.words for r in found} == dict(zip(rows, plain_join([*rows.values()]), strict=True))


def test_a_word_belongs_to_one_compound(spark):
    rows = [("1", ["a", "a", "a", "b"], None), ("2", ["a"] * 5, "HOTEL"), ("3", [f"w{i}" for i in range(500)], "HOTEL")]
    cleaned = spark.createDataFrame([(i, w, None, c, None) for i, w, c in rows], "id STRING, words ARRAY<STRING>, aspect STRING, category STRING, sentiment STRING")
    found = {r.id: r.words for r in compounds.join_compound_words(cleaned).collect()}
    assert found["1"] == ["a a", "a", "b"] and found["2"] == ["a a", "a a", "a"] and found["3"] == rows[2][1]


def test_the_orders_of_a_genre_set_are_counted_in_one_pass(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 5, 1), (1, 2, 3.0, 6, 1), (1, 3, 3.0, 7, 1), (2, 3, 3.0, 5, 1), (2, 2, 3.0, 6, 1), (2, 1, 3.0, 6, 1)], "user_id long, movie_id long, rating double, ts long, shard int")
    movies = spark.createDataFrame([(1, "x", "A"), (2, "y", "B"), (3, "z", "C")], "movie_id long, title string, genres string")
    found = paths.genre_paths(ratings, movies)
    assert [tuple(row) for row in found.collect()] == [("A", "B", "C", 1, 2, 0.5)]
    # Sets of three are many: they may be formed only once.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 2
