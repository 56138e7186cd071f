"""The draw of documents that are worded like a target collection, against a plain version."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

from reelscope.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = WORD.findall((text or "").translate(UPPER))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(rows, target):
    found = [(i, *features(text)) for i, text in rows]
    s = Counter(bucket for *_, buckets in found for bucket in buckets)
    t = Counter(bucket for text in target for bucket in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for i, words, buckets in found:
        weight = sum(map(gain, buckets))
        share = (int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, words])
    order = sorted((row for row in scored if row[5] >= 20), key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(order[: 5 * len(order) // 100]):
        row[4] = rank + 1
    return sorted((tuple(row[:5]) for row in scored), key=str)


def test_draw_against_a_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["River", "städte", "über", "ночь", "42", "mill", "a", "x" * 70, "stone", "Old", "walks"]
    text = lambda words: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--", " "]) for _ in range(words))
    rows = [(i, text(rng.randrange(60))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " .,;"), (303, text(60_000)), (5, rows[5][1]), (5, text(30)), (None, text(40))]
    target = [text(50).replace("River", "mill"), None, ""]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, weight int, id string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, goal)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_draw(rows, target)
    assert {r.weight for r in importance.resample(docs.limit(3), goal.where("false")).collect()} != {None}
    assert importance.resample(docs.where("false"), goal).count() == 0


def test_different_runs_of_equal_keys_stay_apart():
    # All keys are equal, so that every run has to be told apart by its words.
    before, last = np.array([0, 0, 1, 0, 1], "i4"), np.array([7, 8, 7, 7, 7], "i4")
    slots, owner = importance.intern(np.zeros(5, "u8"), before, last)
    assert slots[0] == slots[3] and slots[2] == slots[4] and len(set(slots.tolist())) == 3
    assert (owner >= 0).sum() == 3


def test_keys_and_checksums_equal_the_libraries():
    a, b = np.array([1, 2**63 + 5], "u8"), np.array([7, 9], "u8")
    assert importance.pair_keys(a, b).tolist() == [xxh64_intdigest(x.tobytes() + y.tobytes()) for x, y in zip(a, b, strict=True)]
    ends = [b"ab", b"", b"c" * 100, b"xyz" * 31]
    sums = importance.joined_sums(np.full(4, crc32(b"start"), "u4"), np.array([*map(crc32, ends)], "u4"), np.array([*map(len, ends)]))
    assert sums.tolist() == [crc32(b"start" + end) for end in ends]
