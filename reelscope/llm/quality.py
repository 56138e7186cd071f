"""A quality classifier learned from trusted positives and unlabelled documents.

The model minimises the non-negative unbiased risk: the loss of the positives,
plus the loss of the unlabelled documents taken as negatives less the part of it
that the positives among them cause. That part follows from the class prior. The
difference can't be below zero; where a batch makes it so, the step is undone.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 4, 2
#: At most so many positives and so many unlabelled documents are fitted; scoring covers every document.
SAMPLE_ROWS = 20_000
HIDDEN, STEPS, BATCH, RATE = 24, 1500, 1024, 0.01
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\t\n\r", b".,;:'\"()-", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~")

#: The kind of each byte in sequences of kinds: capitals, small and other letters, digits, spaces, line ends, stops, marks, symbols.
SEQUENCE_KINDS = np.full(256, 7, "u1")
SEQUENCE_KINDS[128:] = 1
for number, kind in enumerate((*KINDS[:5], b".!?", b",;:'\"()-")):
    SEQUENCE_KINDS[list(kind)] = number
#: Sequences of four kinds are counted in two to the power of so many buckets.
SEQUENCE_BITS = 6


def is_held_out(id_col: Column) -> Column:
    """Whether a document is kept out of training; a null id is not."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def sequences(data: np.ndarray) -> np.ndarray:
    """How often four kinds of characters follow each other, a run of one kind counting once.

    This tells how words are put together: which of them begin with a capital, end a sentence, or carry symbols.
    """
    kinds = SEQUENCE_KINDS[data]
    kinds = kinds[np.diff(kinds, prepend=np.uint8(255)) != 0].astype("u4")
    if len(kinds) < 4:
        return np.zeros(1 << SEQUENCE_BITS)
    fours = kinds[:-3] * 512 + kinds[1:-2] * 64 + kinds[2:-1] * 8 + kinds[3:]
    buckets = fours * np.uint32(2654435761) >> np.uint32(32 - SEQUENCE_BITS)
    return np.sqrt(np.bincount(buckets, minlength=1 << SEQUENCE_BITS) / len(fours))


def features(text: str) -> list[float]:
    """Shares and sequences of kinds of characters, repetition, and lengths, over the whole text."""
    data = text.encode()
    numbers = np.frombuffer(data, "u1")
    seen = np.bincount(numbers, minlength=256)
    words, lines = text.split(), text.split("\n")
    n, w = len(data) or 1, len(words) or 1
    return [
        *(seen[list(kind)].sum() / n for kind in KINDS),
        seen[128:].sum() / n,
        sum(map(eq, words, words[1:])) / w,
        len(set(words)) / w ** 0.8,
        len(set(lines)) / len(lines),
        len(lines) / w,
        np.log1p(len(words)),
        np.log1p(n / w),
        *sequences(numbers),
    ]


def measured(docs: DataFrame, text_col: str) -> np.ndarray:
    """The features of a bounded number of documents, measured in their tasks."""
    measure = F.pandas_udf(lambda texts: texts.map(features), "array<double>")
    return np.array([r[0] for r in docs.select(measure(F.coalesce(text_col, F.lit("")))).limit(SAMPLE_ROWS).collect()], "f8")


def drawn(rows: DataFrame, id_col: str) -> DataFrame:
    """About SAMPLE_ROWS of the rows, drawn by a hash of the id."""
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))


class Model:
    """One hidden layer over standardised features."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
        p, u = self.standard(positive), self.standard(unlabelled)
        self.weights = [rng.normal(0, 0.3, (p.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            a, b = p[rng.integers(0, len(p), BATCH)], u[rng.integers(0, len(u), BATCH)]
            (ha, ga), (hb, gb) = self.forward(a), self.forward(b)
            negative_part = np.logaddexp(0, gb).mean() - prior * np.logaddexp(0, ga).mean()
            sa, sb = 1 / (1 + np.exp(-ga)), 1 / (1 + np.exp(-gb))
            # Derivatives of the two parts of the risk by the outputs for positives and unlabelled rows.
            if negative_part >= 0:
                da, db = prior * (sa - 1 - sa) / BATCH, sb / BATCH
            else:
                da, db = prior * sa / BATCH, -sb / BATCH
            grads = [x + y for x, y in zip(self.backward(a, ha, da), self.backward(b, hb, db), strict=True)]
            for w, g, m, v in zip(self.weights, grads, first, second, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)

    def backward(self, x: np.ndarray, hidden: np.ndarray, d: np.ndarray) -> list[np.ndarray]:
        inner = np.outer(d, self.weights[2]) * (1 - hidden**2)
        return [x.T @ inner, inner.sum(0), hidden.T @ d, np.array([d.sum()])]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.forward(self.standard(x))[1]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """A model from the labelled documents outside the held-out fold and all documents as unlabelled text.

    The class prior is estimated as the share of good documents among those
    labelled ones. Without any positive or unlabelled document there is no model.
    """
    judged = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col(id_col))).groupBy(id_col).agg(F.min("quality").alias("quality"))
    prior = judged.agg(F.avg("quality")).first()[0]
    chosen = drawn(judged.where("quality = 1"), id_col).select(id_col).limit(SAMPLE_ROWS)
    positive = measured(docs.join(F.broadcast(chosen), id_col, "left_semi"), text_col)
    unlabelled = measured(drawn(docs, id_col), text_col)
    return Model(positive, unlabelled, min(prior, 0.99)) if len(positive) and len(unlabelled) else None


def quality_score(model: Model | None, text: Column) -> Column:
    """From 0 (poor) to 1 (good), over the whole text. A null text counts as empty. Without a model, 0.5."""
    if model is None:
        return F.lit(0.5)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(text) for text in texts], "f8"))) if len(texts) else pd.Series([], dtype="f8")

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, ``held_out`` and ``score``. Ids may be null or repeat."""
    model = fit(docs, labels, id_col, text_col)
    return docs.select(id_col, is_held_out(F.col(id_col)).alias("held_out"), quality_score(model, F.col(text_col)).alias("score"))
