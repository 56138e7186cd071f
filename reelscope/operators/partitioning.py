"""Partition counts for CPU-heavy row work and for aggregations with very many groups."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over at least ``min_partitions`` partitions, only when there are fewer.

    Parquet splits at row-group boundaries, so a table stored as a few large
    row groups is scanned by a few tasks. Row-local work that is CPU-bound
    (regular expressions, tokenizing) then runs on a handful of cores. A
    round-robin shuffle of the raw rows is cheap by comparison. Inputs that
    already arrive in enough splits, as on a cluster reading many files, are
    left as they are. The default target is the session's default
    parallelism.

    Meant for DataFrames read from files, where finding the partition count
    only plans the scan; on a DataFrame with shuffles upstream, Spark would
    run those shuffles to answer.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def portions(df: DataFrame, rows: int = 500_000) -> int:
    """How many partitions give each about ``rows`` of the rows of ``df``; no fewer than the default parallelism.

    An aggregation that finds nearly as many groups as rows holds all groups of a
    task in memory, and sorts and joins hold its rows. Rows dealt out by their key into this many
    partitions need the same memory for each task, however large the table.

    Meant for DataFrames read from files, whose rows are counted from file metadata.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
