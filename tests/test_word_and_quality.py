"""Word, catalogue and data-quality analyses against reference SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from reelscope import folder
from reelscope.sources.tables import Tables
from tests.conftest import table_folder


def test_late_arrival_report_summarises_the_late_rows(spark):
    path = table_folder("odd")
    late = folder.late_arrivals(spark, path).toPandas()
    report = {r.shard: r for r in folder.late_arrival_report(spark, path).collect()}
    assert set(late.shard) <= set(report)
    totals = Tables(spark, path).ratings().groupBy("shard").count().collect()
    assert {r.shard: r["count"] for r in totals} == {s: r.n_rows for s, r in report.items()}
    for shard, rows in late.groupby("shard"):
        r = report[shard]
        assert r.n_late == len(rows) and abs(r.late_share - len(rows) / r.n_rows) < 1e-12
        assert r.max_lateness_seconds == rows.lateness_seconds.max()
        assert abs(r.avg_lateness_seconds - rows.lateness_seconds.mean()) < 1e-6
        ordered = sorted(rows.lateness_seconds)
        assert ordered[0] <= r.median_lateness_seconds <= ordered[-1]
        below = sum(1 for v in ordered if v <= r.median_lateness_seconds)
        assert abs(below - len(ordered) / 2) <= 0.01 * len(ordered) + 1
