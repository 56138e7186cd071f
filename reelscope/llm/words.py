"""Words and word windows as 64-bit hashes, for many documents at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], "u8")


def hash_words(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False)) if len(words) else np.empty(0, "u8")


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair."""
    h = a * FACTORS[0] ^ (b ^ (b >> np.uint64(29))) * FACTORS[1]
    return (h ^ (h >> np.uint64(32))) * FACTORS[2]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; windows are put together from halves."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, "u8")
    power, width, done, taken = words, 1, None, 0
    while True:
        if size & width:
            part = power[taken : taken + count]
            done = part if done is None else combine(done, part)
            taken += width
        if taken == size:
            return done
        power, width = combine(power[:-width], power[width:]), 2 * width


def grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """The rows of each key in turn, from batches sorted by key."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(group) for _, group in groupby(rows, key=lambda row: tuple(row[k] for k in keys)))


def portions(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, so many at a time at most."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
