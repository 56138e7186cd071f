"""Global and per-group top-k, and distributed line numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each partition keeps only its own top k."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str | None = None
) -> DataFrame:
    """At most ``k`` rows per group in ``order``; ties are cut, never extended.

    ``row_number() <= k`` is planned as a window group limit on both sides of
    the shuffle, so each task forwards at most k rows per group.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "line_no") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without funnelling them through one task.

    The sorted rows are checkpointed so that partition layout and in-partition
    order are fixed; each row's number is its place in its partition plus the
    row count of all earlier partitions. Only one row per partition travels to
    the offsets table, so its broadcast is bounded by the partition count.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    rid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_rid", rid).withColumn("_part", F.shiftright("_rid", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_rid", "_part", "_offset")
    )
