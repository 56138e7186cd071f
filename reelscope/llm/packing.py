"""Packing documents into training windows of several context sizes.

Documents are encoded once and cut only where they exceed the longest context.
What is packed are the pieces' lengths: their histogram has at most one entry for
each length up to the context, so the driver can plan windows from it at any
corpus size. Long documents open long windows, whose gaps are filled from the
shorter tiers; shorter tiers then form exactly full windows of their own context,
and what is left shares long windows. Pieces take their places by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelscope.llm.blobs import pack_ints, unpack_ints
from reelscope.llm.byte_bpe import WHITE, blocks_of
from reelscope.llm.words import portions

CONTEXTS = (512, 1024, 2048, 4096)
END_ID = 2
#: Windows that a training step takes together.
STEP_WINDOWS = 64
#: Words that a task remembers before it starts anew.
KNOWN_WORDS = 400_000
BLOCK_BYTES = 2_000_000
#: Pieces whose ids a task lists at a time.
PLACED_ROWS = 500
END = b"\xff"
NOT_SPACE = re.compile(f"[^{WHITE}]+")
CONTROL = re.compile("[\x1c-\x1f]")
#: The split pattern of the tokenizer file.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class WordIds(dict):
    """The ids of white-space separated words as little-endian 32-bit integers, each word encoded when first met.

    Words of Latin letters take a short way through the same merges, where a byte
    that no UTF-8 text has marks a word's end. Others go to the tokenizer itself.
    """

    def __init__(self, tokenizer: str):
        letters = byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token.removesuffix("</w>")) + END * token.endswith("</w>")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = {t: i for t, i in json.loads(tokenizer)["model"]["vocab"].items() if not t.startswith("<|")}
        self.merges = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks={spelled(t): i for t, i in vocabulary.items()}, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if max(word) < "ɐ":
            ids = [i for piece in PIECES.findall(word.lower()) for i in self.merges._encode_single_piece(piece.encode() + END)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        words = NOT_SPACE.findall(text) if CONTROL.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most the longest context: id column, ``start``, ``length``, ``ids``, ``doc_tokens``.

    ``tokenizer`` is the JSON of the tokenizer. Each document ends with END_ID, so
    a null or empty text still has one piece of that id. The ids are stored and
    shuffled in the compact form of ``blobs.pack_ints``. Rows that repeat an id
    are documents of their own.
    """
    longest = CONTEXTS[-1]
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        try:
            for ids, texts in blocks_of(batches, BLOCK_BYTES):
                pieces = []
                for n, text in enumerate(texts):
                    encoded = np.append(np.frombuffer(known.encode(text), "<u4"), np.uint32(END_ID))
                    pieces += [(n, at, len(part := encoded[at : at + longest]), pack_ints(part), len(encoded)) for at in range(0, len(encoded), longest)]
                rows, *columns = map(pa.array, zip(*pieces, strict=True))
                yield pa.RecordBatch.from_arrays([ids.take(rows), *columns], ["id", "start", "length", "ids", "doc_tokens"])
        finally:
            # The worker process may outlive its task.
            known.clear()

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(cut, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint").withColumnRenamed("id", id_col)


def plan_windows(counts: dict[int, int]) -> list[tuple[list[tuple[int, int]], int]]:
    """Kinds of windows, each as its ``(length, copies)`` and how often it occurs, that use up all pieces.

    Every kind uses up at least one length, so there are no more kinds than lengths.
    """
    longest = CONTEXTS[-1]
    left = np.zeros(longest + 1, "i8")
    for length, n in counts.items():
        left[length] = n
    kinds = []

    def take(window: dict[int, int]) -> None:
        times = min(int(left[length]) // copies for length, copies in window.items())
        for length, copies in window.items():
            left[length] -= times * copies
        kinds.append((list(window.items()), times))

    def filled(first: int) -> dict[int, int]:
        """The piece and, for the rest of a long window, the longest pieces that fit."""
        window, gap = {first: 1}, longest - first
        while gap and len(fits := np.flatnonzero(left[: gap + 1] - [window.get(i, 0) for i in range(gap + 1)] > 0)):
            length = int(fits[-1])
            copies = min(gap // length, int(left[length]) - window.get(length, 0))
            window[length] = window.get(length, 0) + copies
            gap -= copies * length
        return window

    for length in range(longest, CONTEXTS[-2], -1):
        while left[length]:
            take(filled(length))
    for context in reversed(CONTEXTS[:-1]):
        for length in range(context, context // 2 - 1, -1):
            rest = context - length
            if left[length] and not rest:
                take({length: 1})
            elif rest == length and left[length] > 1:
                take({length: 2})
            elif rest != length and left[length] and left[rest]:
                take({length: 1, rest: 1})
    for length in range(CONTEXTS[-2], 0, -1):
        while left[length]:
            take(filled(length))
    return kinds


def pack(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """All columns of the pieces plus ``sequence_id``, ``offset`` and ``step_id``; ``ids`` as a list of integers.

    The pieces of a sequence follow each other without a gap from offset 0. Steps
    take sequences in turn, so that each gets the same mixture of windows.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    at = pieces.columns.index("ids")

    pieces = pieces.checkpoint()
    kinds = plan_windows({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()})
    places, used, first = [], {}, 0
    for window, times in kinds:
        offset = 0
        for length, copies in window:
            rank = used.get(length, 0)
            places.append((length, rank, copies, first, offset))
            used[length] = rank + copies * times
            offset += copies * length
        first += times
    table = np.array(sorted(places), "i8").reshape(-1, 5).T
    steps = max(1, -(-first // STEP_WINDOWS))

    # A length that many pieces share is numbered in salted groups.
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(id_col), F.col("start"), F.col("ids")]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = sizes.select("length", "_salt", (F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order))
    ranked = salted.withColumn("_rank", within - 1).join(before, ["length", "_salt"]).select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[0] << 44) + table[1]
        for batch in portions(batches, PLACED_ROWS):
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, base, copies, window, offset = table[:, np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            sequence = window + (rank - base) // copies
            found = [sequence, offset + (rank - base) % copies * length, sequence % steps]
            ends = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
            flat = np.concatenate([np.empty(0, "u4"), *(unpack_ints(x.as_py()) for x in batch.column(at))])
            batch = batch.set_column(at, "ids", pa.ListArray.from_arrays(ends, pa.array(flat.view("i4"))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*batch.schema.names[:-1], "sequence_id", "offset", "step_id"])

    return ranked.mapInArrow(place, f"{columns.replace('`ids` binary', '`ids` array<int>')}, sequence_id bigint, offset bigint, step_id bigint")
