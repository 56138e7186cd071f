"""Exact duplicates by progressive refinement: length, then head hash, then full hash.

Only short keys of every document are grouped at first. Whole texts are hashed
only for documents that share both length and head with another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty.

    A single space stays as it is, so only other runs are matched.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def full_hash(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per document: the id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the smallest id is kept. ``text_sha256`` is null where length
    or head already told the document apart, unless ``hash_all`` asks for it. Rows that repeat both id and text
    are one document: it is returned once, and each of its rows counts in
    ``group_size``. A null id sorts after all others. An empty table gives an
    empty result.
    """
    text = F.col("_text")
    keyed = (
        docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
        .select("_id", "_text", F.length("_text").alias("_length"), F.xxhash64(F.substring(text, 1, HEAD_CHARS)).alias("_head"))
    )
    keys = keyed.select("_id", "_length", "_head", (F.sha2(text.cast("binary"), 256) if hash_all else F.lit(None).cast("string")).alias("text_sha256"))
    shared_length = keys.groupBy("_length").agg(F.count("*").alias("_n")).where("_n > 1").select("_length")
    shared_head = (
        keys.join(shared_length, "_length", "left_semi")
        .groupBy("_length", "_head").agg(F.count("*").alias("_n")).where("_n > 1").select("_length", "_head")
    )
    told_apart = keys.join(shared_head, ["_length", "_head"], "left_anti").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    # The ids join the keys of contested rows, so that a large group's texts are spread over all tasks.
    contested = keys.join(shared_head, ["_length", "_head"], "left_semi").select("_id", "_length", "_head").distinct()
    same = [keyed["_id"].eqNullSafe(contested["_id"]), *(keyed[c] == contested[c] for c in ("_length", "_head"))]
    hashed = (
        keyed.join(contested, same, "left_semi")
        .select("_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
        .groupBy("text_sha256", "_id").agg(F.count("*").alias("_rows"))
    )
    groups = hashed.groupBy("text_sha256").agg(F.min("_id").alias("keep_id"), F.sum("_rows").alias("group_size"))
    refined = hashed.join(groups, "text_sha256").select(
        "_id", "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return told_apart.unionByName(refined).withColumnRenamed("_id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text equals that of one with a smaller id, all columns kept.

    Of rows that repeat both id and text, one stays.
    """
    extra = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("id"), "text_sha256")
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), full_hash(F.col(text_col)).alias("own_hash"))
    same = keyed["own_id"].eqNullSafe(extra["id"]) & (keyed["own_hash"] == extra["text_sha256"])
    return keyed.join(extra, same, "left_anti").dropDuplicates(["own_id", "own_hash"]).select("row.*")
