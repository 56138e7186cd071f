"""Removal of passages that occur more than once, located with phrase automata.

Documents are cut into blocks. Each block names the phrases that stand for its
windows: of the phrases in a window the one with the smallest hash, so that equal
windows name the same one. Phrases named more than once recur. Each block compiles
an Aho-Corasick automaton of the recurring phrases it holds and streams its
documents through it; only windows around an occurrence can recur. Those are
counted over all blocks, and the words they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.blobs import pack_bytes, pack_ints, pack_words, unpack_bytes, unpack_ints, unpack_words
from reelscope.llm.byte_bpe import blocks_of
from reelscope.llm.words import hash_words, window_hashes

#: Words of a window that counts as a passage, and of the phrase that stands for it.
WINDOW, PHRASE = 35, 16
KEYS = "block bigint, shard bigint, hashes binary"
KEY_SCHEMA = pa.schema({"block": pa.int64(), "shard": pa.int64(), "hashes": pa.binary()})


class Block:
    """The documents of a block as one run of word numbers; ``ends`` bound the documents."""

    def __init__(self, row: dict):
        self.words = unpack_words(row["sizes"], row["joined"])
        self.codes = unpack_ints(row["places"]).astype("i8")
        self.ends = np.concatenate([[0], np.cumsum(unpack_ints(row["counts"]), dtype="i8")])
        self.hashes = hash_words(pa.array(self.words, pa.string()))[self.codes]

    def starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each position on lie within one document."""
        position = np.arange(max(0, len(self.codes) - size + 1))
        return position + size <= self.ends[np.searchsorted(self.ends, position, "right")] if len(position) else position.astype(bool)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the phrases that stand for the block's windows."""
        hashes = window_hashes(self.hashes, PHRASE)
        inside = np.flatnonzero(self.starts(WINDOW))
        if not len(inside):
            return inside, hashes[:0]
        # The smallest of the phrases that start within a window, by doubling; the hash comes first, then the position.
        span, best, width = WINDOW - PHRASE + 1, np.arange(len(hashes)), 1
        while width < span:
            step = min(width, span - width)
            left, right = best[:-step], best[step:]
            best, width = np.where(hashes[right] < hashes[left], right, left), width + step
        chosen = np.unique(best[inside])
        return chosen, hashes[chosen]

    def located(self, recurring: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold an occurrence of a recurring phrase."""
        at, hashes = self.phrases()
        known = at[np.isin(hashes, recurring) | repeated_here(hashes)]
        phrases = {tuple(self.codes[p : p + PHRASE].tolist()) for p in known.tolist()}
        if not phrases:
            return known
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for phrase in phrases:
            automaton.add_word(phrase, 1)
        automaton.make_automaton()
        last = [
            start + end
            for start, stop in zip(self.ends.tolist(), self.ends[1:].tolist(), strict=False)
            if stop - start >= WINDOW
            for end, _ in automaton.iter(tuple(self.codes[start:stop].tolist()))
        ]
        open_windows = np.zeros(len(self.codes) + 1, "i8")
        last = np.array(last, "i8")
        np.add.at(open_windows, np.maximum(last - WINDOW + 1, 0), 1)
        np.add.at(open_windows, last - PHRASE + 2, -1)
        inside = self.starts(WINDOW)
        return np.flatnonzero((np.cumsum(open_windows)[: len(inside)] > 0) & inside)


def repeated_here(hashes: np.ndarray) -> np.ndarray:
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return count[group] > 1


def keys_by_shard(block: int, hashes: np.ndarray, shards: int) -> pa.Table:
    """The distinct hashes of a block in one row for each shard, by their range."""
    hashes = np.unique(hashes)
    shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    ends = np.searchsorted(shard, np.arange(shards + 1))
    rows = [{"block": block, "shard": s, "hashes": pack_hashes(hashes[a:b])} for s, a, b in zip(range(shards), ends, ends[1:], strict=False) if b > a]
    return pa.Table.from_pylist(rows, KEY_SCHEMA)


def pack_hashes(hashes: np.ndarray) -> bytes:
    return pack_bytes(np.diff(hashes, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes())


def unpack_hashes(blob: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(unpack_bytes(blob), "u1").reshape(8, -1).T).view("u8").ravel(), dtype="u8")


def all_hashes(keys: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, "u8"), *(unpack_hashes(blob.as_py()) for blob in keys["hashes"])])


def in_other_blocks(keys: DataFrame) -> DataFrame:
    """The keys of each block that another block has too."""

    def shared(rows: pa.Table) -> pa.Table:
        lists = [unpack_hashes(blob.as_py()) for blob in rows["hashes"]]
        found, blocks = np.unique(np.concatenate(lists), return_counts=True)
        kept = [own[np.isin(own, found[blocks > 1], assume_unique=True)] for own in lists]
        out = [{"block": b, "shard": s, "hashes": pack_hashes(h)} for b, s, h in zip(rows["block"].to_pylist(), rows["shard"].to_pylist(), kept, strict=True) if len(h)]
        return pa.Table.from_pylist(out, KEY_SCHEMA)

    return keys.groupBy("shard").applyInArrow(shared, KEYS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if a window of WINDOW words that covers it starts anywhere
    else too, in the same document or another. Windows are judged on the input.
    The kept words are joined by one space. A null or empty text has no words.
    Windows are told apart by 64-bit hashes.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shards = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, texts) in enumerate(blocks_of(batches)):
            # Splitting bytes splits at ASCII white space only.
            found = [text.encode().split() for text in texts]
            used = pa.array([word for words in found for word in words], pa.binary()).dictionary_encode()
            sizes, joined = pack_words(used.dictionary.cast(pa.string()).to_pylist())
            row = {
                "block": [(TaskContext.get().partitionId() << 32) + n],
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "counts": [pack_ints(np.fromiter(map(len, found), "u4", len(found)))],
                "places": [pack_ints(used.indices.to_numpy())],
                "sizes": [sizes],
                "joined": [joined],
            }
            yield pa.RecordBatch.from_pydict(row)

    def name_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from keys_by_shard(row["block"], Block(row).phrases()[1], shards).to_batches()

    def name_windows(block: pa.Table, phrases: pa.Table) -> pa.Table:
        own = Block(row := block.to_pylist()[0])
        return keys_by_shard(row["block"], window_hashes(own.hashes, WINDOW)[own.located(all_hashes(phrases))], shards)

    def remove(block: pa.Table, windows: pa.Table) -> pa.Table:
        own = Block(block.to_pylist()[0])
        inside = np.flatnonzero(own.starts(WINDOW))
        hashes = window_hashes(own.hashes, WINDOW)[inside]
        recurring = inside[np.isin(hashes, all_hashes(windows)) | repeated_here(hashes)]
        change = np.zeros(len(own.codes) + 1, "i8")
        np.add.at(change, recurring, 1)
        np.add.at(change, recurring + WINDOW, -1)
        kept = np.cumsum(change)[:-1] == 0
        before = np.concatenate([[0], np.cumsum(kept)])[own.ends]
        words = list(map(own.words.__getitem__, own.codes[kept].tolist()))
        return pa.table({
            id_col: block["ids"].combine_chunks().flatten(),
            "n_words": np.diff(own.ends),
            "n_removed": np.diff(own.ends) - np.diff(before),
            "kept_text": [" ".join(words[a:b]) for a, b in zip(before.tolist(), before[1:].tolist(), strict=False)],
        })

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The blocks are shuffled once and read three times.
    blocks = texts.mapInArrow(
        number_words, f"block bigint, ids array<{id_type}>, counts binary, places binary, sizes binary, joined binary"
    ).repartition("block")
    phrases = in_other_blocks(blocks.mapInArrow(name_phrases, KEYS))
    windows = in_other_blocks(blocks.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(name_windows, KEYS))
    return (
        blocks.groupBy("block").cogroup(windows.groupBy("block"))
        .applyInArrow(remove, f"`{id_col}` {id_type}, n_words bigint, n_removed bigint, kept_text string")
    )
