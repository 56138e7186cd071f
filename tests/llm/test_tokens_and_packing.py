"""Encoding, decoding and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from reelscope.llm import byte_bpe, packing, queries
from reelscope.llm.words import portions

#: Made up for the test: white space of all kinds, contractions, other scripts, control characters.
TEXTS = [
    None, "", " ", "\n\n", "don't  stop\n now ", "a\x1cb\x85c　d", "x" * 5000, "ΑΣ İstanbul ſ", "한글 中文😀", "the the the",
    "don't  stop\n now ",
]
SCHEMA = "doc_id long, text string, token_ids string, length string"


def rows():
    return [(i, t, "extra", "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra", "extra"), (9, "the the the", "extra", "extra")]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    whole = byte_bpe.encoder(ranks)
    expected = sorted((str(i), whole.encode_ordinary(t or "")) for i, t, *_ in rows())
    assert sorted((str(r.doc_id), r.token_ids) for r in found) == expected
    assert sorted(bytes(r.decoded) for r in found) == sorted((t or "").encode() for _, t, *_ in rows())


def test_encoding_an_empty_table(spark, ranks):
    assert byte_bpe.encode(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_word_ids_equal_the_library(tokenizer):
    library, words, rng = Tokenizer.from_str(tokenizer), packing.WordIds(tokenizer), random.Random(4)
    letters = [chr(c) for c in range(0x300)] + list("ΑΣς́한中😀\x1c\x85'sreve123  \n\t")
    for text in [t for t in TEXTS if t] + ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(3000)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_each_id_lies_in_one_piece_and_sequences_have_no_gap(spark, tokenizer):
    long = " ".join(str(i) for i in range(3000))
    docs = spark.createDataFrame([*rows(), (50, long, "", "")], SCHEMA)
    found = packing.pack(packing.cut_documents(docs, tokenizer)).toPandas()
    library = Tokenizer.from_str(tokenizer)
    ids = np.array(library.encode(long, add_special_tokens=False).ids + [packing.END_ID], "<u4")
    pieces = found[found.doc_id == 50].sort_values("start")
    assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
    assert [ids[s : s + n].tolist() for s, n in zip(pieces.start, pieces.length, strict=True)] == [list(x) for x in pieces.ids]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= packing.CONTEXTS[-1]
    assert len(found[found.start == 0]) == len(docs.collect())
    assert packing.pack(packing.cut_documents(docs.where("false"), tokenizer)).count() == 0


def test_plan_uses_every_piece_once_with_little_padding():
    rng = random.Random(2)
    # Lengths as documents have them: most are short.
    counts = dict(Counter(min(4096, max(1, int(rng.lognormvariate(6, 1.2)))) for _ in range(20_000)))
    used, padding = dict.fromkeys(counts, 0), 0
    for window, times in packing.plan_windows(counts):
        size = sum(length * copies for length, copies in window)
        assert size <= 4096 and times > 0
        padding += times * (0 if size & (size - 1) == 0 else 4096 - size)
        for length, copies in window:
            used[length] += copies * times
    assert used == counts
    assert padding < 0.02 * sum(length * n for length, n in counts.items())


def test_batches_are_taken_in_portions():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(size))}) for size in (1203, 0, 500)]
    found = list(portions(iter(batches), 500))
    assert [batch.num_rows for batch in found] == [500, 500, 203, 500]
    assert [n for batch in found for n in batch["n"].to_pylist()] == [*range(1203), *range(500)]
