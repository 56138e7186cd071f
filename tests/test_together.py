"""Movie bundles against a plain count of all sets, coordinated raters against reference SQL."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from reelscope import folder
from tests.conftest import table_folder

RATINGS = "user_id LONG, movie_id LONG, rating DOUBLE, ts LONG, shard INT"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bundles_over_whole_tables(spark, which):
    liked = {}
    for r in folder.latest_ratings(spark, table_folder(which)).where("rating >= 4").collect():
        liked.setdefault(r.user_id, set()).add(r.movie_id)
    least = max(10, len(liked) / 50)
    counts = Counter(m for movies in liked.values() for m in movies)
    sets, expected = [(m,) for m, n in counts.items() if n >= least], {}
    # Sets grow by one movie at a time, as every part of a bundle is liked by as many.
    while sets:
        users = {s: sum(movies.issuperset(s) for movies in liked.values()) for s in sets}
        users = {s: n for s, n in users.items() if n >= least}
        expected |= {s: n for s, n in users.items() if len(s) >= 3}
        sets = {tuple(sorted({*a, *b})) for a, b in combinations(users, 2) if len({*a, *b}) == len(a) + 1}
    found = folder.movie_bundles(spark, table_folder(which)).collect()
    assert len(found) == len(expected) and {tuple(r.movie_ids): r.n_users for r in found} == expected
    assert all(r.share == r.n_users / len(liked) for r in found)
