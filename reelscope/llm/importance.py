"""Draws the documents whose wording is closest to a target collection, by importance resampling.

Every run of one to three words is a feature that falls into one of 10,000
buckets. A bucket's gain says how much more frequent it is in the target than in
the corpus, and a document's weight is the sum of its gains. Random noise that
depends only on the document's id turns the highest scores into a draw without
replacement.

A block of texts interns its runs in open-addressed NumPy tables: each distinct
run has a slot with its bucket and count, and each occurrence knows its slot. The
corpus is read twice, once for the counts and once for the weights. Between the
two only one row for each bucket travels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelscope.llm.byte_bpe import blocks_of
from reelscope.operators.ranking import number_rows

BUCKETS, LONGEST = 10_000, 3
#: Share of the long enough documents to draw, and their least number of words.
PERCENT, LEAST_WORDS = 5, 20
SEED = 42
BLOCK_BYTES = 2_000_000
#: Lower-cases A to Z; of ASCII only letters and digits belong to words.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: The five primes of xxhash64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The xxhash64 of each pair of 64-bit numbers."""
    h = np.full(len(first), P5 + np.uint64(16))
    for lane in (first, second):
        h = turned(h ^ turned(lane * P2, 31) * P1, 27) * P1 + P4
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def intern(keys: np.ndarray, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each run, and the run that owns each slot (-1: free).

    Runs share a slot when the run before their last word and that word are the
    same. Both are numbers that stand for bytes, so equal keys of different runs
    are told apart; the later one moves on to the next slot.
    """
    size = 1 << (2 * len(keys)).bit_length()
    owner = np.full(size, -1, "i4")
    slots = (keys & np.uint64(size - 1)).astype("i4")
    rest = np.arange(len(keys), dtype="i4")
    while len(rest):
        at = slots[rest]
        free = owner[at] < 0
        owner[at[free]] = rest[free]
        held = owner[at]
        rest = rest[(before[held] != before[rest]) | (last[held] != last[rest])]
        slots[rest] = (slots[rest] + 1) & (size - 1)
    return slots, owner


def shift_table(most: int) -> np.ndarray:
    """What each byte of a crc32 becomes after 0, 1, ... ``most`` bytes more."""
    step = np.array([crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], "u4")
    table = np.arange(256, dtype="u4") << (8 * np.arange(4, dtype="u4")[:, None])
    tables = [table]
    for _ in range(most):
        table = (table >> np.uint32(8)) ^ step[table & np.uint32(255)]
        tables.append(table)
    return np.array(tables)


SHIFT = shift_table(31)


def joined_sums(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The crc32 of each pair of byte strings joined, from both checksums and the size of the second."""
    first, sizes, rest = first.copy(), sizes.copy(), np.arange(len(first))
    while len(rest):
        step, x = np.minimum(sizes[rest], len(SHIFT) - 1), first[rest]
        first[rest] = SHIFT[step, 0, x & 255] ^ SHIFT[step, 1, (x >> 8) & 255] ^ SHIFT[step, 2, (x >> 16) & 255] ^ SHIFT[step, 3, x >> 24]
        sizes[rest] -= step
        rest = rest[sizes[rest] > 0]
    return first ^ second


class Runs(NamedTuple):
    """The runs of one length: each occurrence's document and slot, and each slot's bucket and count."""

    docs: np.ndarray
    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def runs_of(found: list[list[bytes]]) -> Iterator[Runs]:
    """The runs of one, two and three words in documents given as lists of words."""
    sizes = np.fromiter(map(len, found), "i8", len(found))
    words = pa.array([word for words in found for word in words], pa.binary()).dictionary_encode()
    ids, pieces = words.indices.to_numpy(), words.dictionary.to_pylist()
    digests = np.fromiter(map(xxh64_intdigest, pieces), "u8", len(pieces))
    lengths = np.fromiter(map(len, pieces), "i8", len(pieces))
    word_sums = np.fromiter(map(crc32, pieces), "u4", len(pieces))
    docs, starts = np.repeat(np.arange(len(found)), sizes), np.arange(len(ids))
    left = np.repeat(np.cumsum(sizes), sizes) - starts
    slots, keys, sums = np.zeros(len(ids), "i4"), np.zeros(len(ids), "u8"), np.zeros(1, "u4")
    for size in range(1, LONGEST + 1):
        inside = left[starts] >= size
        starts, before = starts[inside], slots[inside]
        last = ids[starts + size - 1]
        keys = pair_keys(keys[inside], digests[last])
        slots, owner = intern(keys, before, last)
        used = np.flatnonzero(owner >= 0)
        first = owner[used]
        runs_before, sums, buckets = sums[before[first]], np.zeros(len(owner), "u4"), np.zeros(len(owner), "i4")
        sums[used] = joined_sums(runs_before, word_sums[last[first]], lengths[last[first]])
        buckets[used] = sums[used] % BUCKETS
        yield Runs(docs[starts], slots, buckets, np.bincount(slots, minlength=len(owner)))
        if size == 1:
            # From here on each word comes behind a space.
            word_sums = np.fromiter((crc32(b" " + piece) for piece in pieces), "u4", len(pieces))
            lengths += 1


def words_of(texts: list[str]) -> list[list[bytes]]:
    return [text.encode().translate(PLAIN).split() for text in texts]


def filled(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).alias("text")


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "i8")
        for _, block in blocks_of(batches, BLOCK_BYTES):
            for runs in runs_of(words_of(block)):
                total += np.bincount(runs.buckets, runs.counts, BUCKETS).astype("i8")
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    rows = texts.select(F.lit(0).alias("id"), filled(text_col)).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, "i8")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, one added to each count."""
    s, t, total_s, total_t = (x.astype("f8") for x in (corpus, target, corpus.sum(), target.sum()))
    ratios = (t + 1) * (total_s + BUCKETS) / ((s + 1) * (total_t + BUCKETS))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], "i8")


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` of each document."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in blocks_of(batches, BLOCK_BYTES):
            found = words_of(block)
            features, weights = np.zeros(len(found), "i8"), np.zeros(len(found), "i8")
            for runs in runs_of(found):
                features += np.bincount(runs.docs, minlength=len(found))
                weights += np.bincount(runs.docs, gains[runs.buckets][runs.slots], len(found)).astype("i8")
            columns = [ids, pa.array(map(len, found), pa.int64()), pa.array(features), pa.array(weights)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), filled(text_col))
    return rows.mapInArrow(add_up, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel number that depends only on the seed and the id."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(id_col.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text", percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row per document: the id column, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least LEAST_WORDS words, ``percent`` in a hundred
    are drawn. They have a rank from 1 on, by score and then by the smaller id;
    all others have none. A null text counts as empty and weighs nothing.
    Repeated ids are documents of their own with the same noise, and a null id
    comes before others of its score. Without a target all buckets gain alike.
    """
    gains = gains_of(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    weighed = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise(F.col(id_col), seed)).checkpoint()
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = weighed.where(long_enough).count() * percent // 100
    placed = number_rows(weighed, [long_enough.desc(), F.col("score").desc(), F.col(id_col).asc()], "place")
    return placed.select(id_col, "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
