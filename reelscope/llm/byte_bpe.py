"""Byte-level BPE encoding and decoding, each distinct word of the corpus encoded once.

Documents are cut into blocks of bounded size. A block lists its distinct words
and keeps its texts as positions in that list. The words are shuffled by their
hash, so that every distinct word of the corpus meets in one task and is encoded
there once; the ids go back to the blocks, which put them in order by position.
A frequent word costs one list entry for each block, not one row for each use.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.blobs import pack_ints, pack_words, spans, unpack_ints, unpack_words

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space. No match of SPLIT crosses from one match of WORD to the next.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
BLOCK_CHARS = 5_000_000


def read_ranks(path: str) -> bytes:
    """A .tiktoken rank file, read where the job starts and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def rank_table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=rank_table(ranks), special_tokens={})


def blocks_of(batches: Iterator[pa.RecordBatch], size: int = BLOCK_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids and texts of consecutive documents, about ``size`` bytes at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype="i8")
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start).to_pylist()
            start = stop


def by_shard(words: list[str], shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words by shard, and where each shard begins and ends in it."""
    shard = (pd.util.hash_array(np.array(words, object)) % shards).astype("i8") if words else np.empty(0, "i8")
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and ``token_ids``, the whole text's ids in order.

    A null text counts as empty and has no ids. Ids may be null or repeat: every
    row is encoded by itself. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, texts) in enumerate(blocks_of(batches)):
            found = [WORD.findall(text) for text in texts]
            used = pa.array([word for words in found for word in words], pa.string()).dictionary_encode()
            sizes, joined = pack_words(used.dictionary.to_pylist())
            row = {
                "block": [(TaskContext.get().partitionId() << 32) + n],
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "counts": [pack_ints(np.fromiter(map(len, found), "u4", len(found)))],
                "places": [pack_ints(used.indices.to_numpy())],
                "sizes": [sizes],
                "joined": [joined],
            }
            yield pa.RecordBatch.from_pydict(row)

    def deal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "sizes", "joined"]).to_pylist():
                words = unpack_words(row["sizes"], row["joined"])
                order, ends = by_shard(words, shards)
                for shard, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist(), strict=False)):
                    if b > a:
                        sizes, joined = pack_words([words[i] for i in order[a:b].tolist()])
                        yield pa.RecordBatch.from_pydict({"block": [row["block"]], "shard": [shard], "sizes": [sizes], "joined": [joined]})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        encode_word = encoder(ranks).encode_ordinary
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                ids = []
                for word in unpack_words(row["sizes"], row["joined"]):
                    if (found := known.get(word)) is None:
                        found = known[word] = encode_word(word)
                    ids.append(found)
                out.append({
                    "block": row["block"],
                    "shard": row["shard"],
                    "lengths": pack_ints(np.fromiter(map(len, ids), "u4", len(ids))),
                    "tokens": pack_ints(np.array([i for found in ids for i in found], "u4")),
                })
            yield pa.RecordBatch.from_pylist(out, pa.schema({"block": pa.int64(), "shard": pa.int64(), "lengths": pa.binary(), "tokens": pa.binary()}))

    def reassemble(block: pa.Table, encoded: pa.Table) -> pa.Table:
        rows = sorted(encoded.to_pylist(), key=lambda row: row["shard"])
        order, _ = by_shard(unpack_words(block["sizes"][0].as_py(), block["joined"][0].as_py()), shards)
        sizes = np.concatenate([np.empty(0, "u4"), *(unpack_ints(row["lengths"]) for row in rows)]).astype("i8")
        tokens = np.concatenate([np.empty(0, "u4"), *(unpack_ints(row["tokens"]) for row in rows)]).astype("i4")
        lengths, starts = np.empty_like(sizes), np.empty_like(sizes)
        lengths[order], starts[order] = sizes, np.cumsum(sizes) - sizes
        places = unpack_ints(block["places"][0].as_py())
        ends = np.concatenate([[0], np.cumsum(lengths[places])])
        docs_end = np.concatenate([[0], np.cumsum(unpack_ints(block["counts"][0].as_py()), dtype="i8")])
        flat = pa.array(tokens[spans(starts[places], lengths[places])], pa.int32())
        ids = block["ids"].combine_chunks().flatten()
        return pa.table({id_col: ids, "token_ids": pa.ListArray.from_arrays(pa.array(ends[docs_end], pa.int32()), flat)})

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = rows.mapInArrow(
        list_words,
        f"block bigint, ids array<{id_type}>, counts binary, places binary, sizes binary, joined binary",
    ).repartition("block")
    encoded = (
        blocks.mapInArrow(deal_words, "block bigint, shard bigint, sizes binary, joined binary")
        .repartition("shard")
        .mapInArrow(encode_words, "block bigint, shard bigint, lengths binary, tokens binary")
    )
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(reassemble, f"`{id_col}` {id_type}, token_ids array<int>")


class TokenBytes:
    """The token-byte table, joined to ids within a task: it has one row for each id of the vocabulary."""

    def __init__(self, ranks: bytes):
        by_rank = sorted(rank_table(ranks).items(), key=lambda item: item[1])
        self.sizes = np.array([len(token) for token, _ in by_rank], "i8")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(token for token, _ in by_rank), "u1")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.table[spans(self.starts[ids], self.sizes[ids])].tobytes()


def decode(tokens: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """All columns plus ``decoded``, the bytes that the ids stand for. Null ids decode to null, an empty list to no bytes."""
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema]

    def join_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenBytes(ranks)
        for batch in batches:
            decoded = [table.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(join_table, ", ".join([*columns, "decoded binary"]))
