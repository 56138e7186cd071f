"""Monthly analyses against rows worked out by hand."""

from __future__ import annotations

import calendar

from reelscope.plans import months


def at(year: int, month: int, day: int, hour: int = 0) -> int:
    return calendar.timegm((year, month, day, hour, 0, 0))


def test_retention_counts_calendar_months(spark):
    rows = [(1, at(2023, 1, 31, 23)), (1, at(2023, 2, 1)), (2, at(2023, 1, 1)), (2, at(2023, 1, 1)), (3, at(2023, 12, 5)), (3, at(2024, 1, 5))]
    ratings = spark.createDataFrame([(u, 1, 3.0, t, 1) for u, t in rows] + [(4, 1, None, at(2022, 1, 1), 1)], "user_id long, movie_id long, rating double, ts long, shard int")
    got = {tuple(r) for r in months.rater_cohort_retention(ratings).collect()}
    assert got == {("2023-01", 0, 2, 2, 1.0), ("2023-01", 1, 2, 1, 0.5), ("2023-12", 0, 1, 1, 1.0), ("2023-12", 1, 1, 1, 1.0)}


def test_complaints_by_month_of_posting(spark):
    cleaned = spark.createDataFrame(
        [("1", "A", "positive"), ("1", "A", "negative"), ("01", "A", "negative"), ("2", "B", None), ("3", None, "negative")], "id string, aspect string, sentiment string"
    )
    posts = spark.createDataFrame([(1, at(2023, 5, 31, 23)), (2, None), (9, at(2023, 5, 1))], "review_id long, posted_ts long")
    got = {tuple(r) for r in months.monthly_aspect_complaints(cleaned, posts).collect()}
    assert got == {("2023-05", "A", 2, 1, 1, 0.5), (None, "A", 1, 0, 1, 1.0), (None, "B", 1, 0, 0, 0.0)}


def test_restatement_of_a_closed_month(spark):
    rows = [
        (at(2023, 1, 31, 23), at(2023, 1, 31, 23), 1, 4.0), (at(2023, 2, 1), at(2023, 1, 31, 23), 1, 2.0), (at(2023, 3, 1), at(2023, 1, 5), 1, 1.0),
        (at(2023, 4, 1), at(2023, 2, 5), 2, 5.0), (at(2023, 4, 1), at(2023, 2, 5), 2, None),
    ]
    arrivals = spark.createDataFrame([(i, got, 1, m, r, ts, 1) for i, (got, ts, m, r) in enumerate(rows)], "arrival_no long, received_ts long, user_id long, movie_id long, rating double, ts long, shard int")
    got = {tuple(r) for r in months.month_close_restatement(arrivals).collect()}
    assert got == {("2023-01", 1, 4.0, 3, 7.0 / 3, 1), ("2023-02", 0, None, 1, 5.0, 1)}
