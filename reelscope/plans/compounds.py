"""Rejoins words that belong together but are written as separate syllables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.plans.common import with_scalar
from reelscope.plans.reviews import KEY, LABELS
from reelscope.plans.words import adjacent_pairs
from reelscope.session import checkpoint_root

#: A pair is a compound from so many occurrences on, if it is so many times as frequent as chance would have it.
LEAST_PAIRS, LEAST_LIFT = 5, 10


def compound_pairs(cleaned: DataFrame) -> DataFrame:
    """``first, second`` of each pair of adjacent words that forms a compound."""
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    counts = cleaned.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    pairs = cleaned.select(F.explode(adjacent_pairs("words")).alias("p")).groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n_pair"))
    known = with_scalar(pairs.where(F.col("n_pair") >= LEAST_PAIRS), counts.agg(F.sum("n").alias("n_all")))
    for side in ("first", "second"):
        known = known.join(counts.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")), side)
    return known.where(exact("n_pair") * exact("n_all") >= LEAST_LIFT * exact("n_first") * exact("n_second")).select("first", "second")


def join_compound_words(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows with each compound as one entry, its two words joined by a space.

    Words are read from the front: once two form a compound, reading goes on behind them.
    """
    checkpoint_root(cleaned.sparkSession)
    cleaned = cleaned.checkpoint()
    pairs = cleaned.select(*KEY, F.posexplode(adjacent_pairs("words")).alias("at", "p")).select(*KEY, "at", "p.first", "p.second")
    found = pairs.join(compound_pairs(cleaned), ["first", "second"]).groupBy(*KEY).agg(F.array_sort(F.collect_list("at")).alias("starts"))
    none = F.array().cast("array<int>")
    # A compound can't begin with the second word of the one before.
    taken = F.aggregate("starts", none, lambda held, at: F.when(F.coalesce(F.try_element_at(held, F.lit(-1)) == at - 1, F.lit(False)), held).otherwise(F.array_append(held, at)))
    found = found.select(*[F.col(c).alias(f"own_{c}") for c in KEY], taken.alias("taken"))
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in KEY]
    starts = F.coalesce("taken", none)
    words = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: ~F.array_contains(starts, i - 1)),
        lambda i: F.when(F.array_contains(starts, i), F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))).otherwise(F.get("words", i)),
    )
    return cleaned.join(found, same, "left").select("id", F.when(F.col("taken").isNull(), F.col("words")).otherwise(words).alias("words"), *LABELS)
