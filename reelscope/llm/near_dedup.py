"""Documents whose sets of word shingles overlap strongly, joined with signature trees.

Two sets with the wanted similarity share one of their first few shingles in any
fixed order, so documents meet in buckets of such shingles. The order puts very
frequent shingles last. The documents of a bucket form a signature tree: a node
holds the OR of the bitmaps below it and their range of sizes. Walking the tree
against itself drops pairs of nodes that can't overlap enough, and pairs that are
known to belong together. What remains connects candidates, whose whole sets then
pass through a second tree that compares them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.blobs import pack_bytes, unpack_bytes
from reelscope.llm.byte_bpe import blocks_of
from reelscope.llm.components import connected_components
from reelscope.llm.words import FACTORS, combine, grouped, hash_words, portions, window_hashes

#: Words of a shingle, and the least similarity in per cent, unless a job names others.
SHINGLE, PERCENT = 5, 80
#: Shingles in this share of all sets, and in at least LEAST_COMMON, go last in the order. There are at most as many as
#: the mean size of a set divided by the share.
COMMON_SHARE, LEAST_COMMON = 0.001, 20
#: A larger group is cut into parts, and each pair of parts is joined by itself.
GROUP_ROWS = 20_000
FAN_OUT = 8
#: Stored sets keep the upper 40 bits of each hash.
BYTES = 5
#: Texts whose words are held at a time.
BLOCK_BYTES = 2_000_000
#: Sets that a task compares with the common shingles at a time.
ORDERED_SETS = 500
#: Bitmaps hold the hashes whose upper bits, so many of them, are zero.
SAMPLED_BITS = 2
DROPPED = np.uint64(64 - 8 * BYTES)


def shingle_sets(texts: list[str], shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle count as one, none as no shingle."""
    words = [text.encode().lower().split() for text in texts]
    used = pa.array([w for found in words for w in found], pa.binary()).dictionary_encode()
    hashes, start = hash_words(used.dictionary)[used.indices.to_numpy()], 0
    for found in words:
        own = hashes[start : start + len(found)]
        start += len(found)
        if 0 < len(own) < shingle:
            yield combine(window_hashes(own, len(own)), np.array([len(own)], "u8"))
        else:
            yield np.unique(window_hashes(own, shingle))


def pack_set(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, as compressed differences."""
    steps = np.diff(hashes >> DROPPED, prepend=np.uint64(0))
    return pack_bytes(steps.astype("<u8").view("u1").reshape(-1, 8)[:, :BYTES].T.tobytes())


def unpack_set(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(unpack_bytes(blob), "u1").reshape(BYTES, -1)
    steps = np.zeros((planes.shape[1], 8), "u1")
    steps[:, :BYTES] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype="u8")


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit for each hash of a fixed quarter of all hashes, in a power of two of bits that is at least twice their number.

    Hashes outside that quarter count as possibly shared, so the bounds hold; two
    unlike sets differ enough within it.
    """
    hashes = hashes[hashes >> np.uint64(64 - SAMPLED_BITS) == 0]
    width = max(64, 1 << (2 * len(hashes)).bit_length())
    bits = np.zeros(width, "u1")
    bits[hashes & np.uint64(width - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


class Node:
    """A leaf for one set, or the summary of the nodes below; ``whole`` if all below are known to be connected."""

    __slots__ = ("bits", "width", "low", "high", "excess", "below", "item", "whole")

    def __init__(self, item: int, size: int, bits: bytes):
        self.bits, self.width, self.low, self.high = int.from_bytes(bits, "little"), 8 * len(bits), size, size
        self.excess, self.below, self.item, self.whole = size - self.bits.bit_count(), [], item, True

    @classmethod
    def over(cls, nodes: list[Node]) -> Node:
        node = cls.__new__(cls)
        node.width = min(n.width for n in nodes)
        node.bits = 0
        for n in nodes:
            node.bits |= n.folded(node.width)
        node.low, node.high = min(n.low for n in nodes), max(n.high for n in nodes)
        # Folding a bitmap lays more hashes on one bit; below a folded inner node they aren't counted again.
        node.excess = max(n.excess_at(node.width) for n in nodes)
        node.below, node.item, node.whole = nodes, nodes[0].item, False
        return node

    def folded(self, width: int) -> int:
        bits, have = self.bits, self.width
        while have > width:
            have //= 2
            bits = (bits >> have) | (bits & ((1 << have) - 1))
        return bits

    def excess_at(self, width: int) -> int:
        """At most so many hashes of a set have no bit of their own."""
        if width == self.width:
            return self.excess
        return self.high if self.below else self.high - self.folded(width).bit_count()

    def may_match(self, other: Node, percent: int) -> bool:
        """Whether any set below one node can be similar enough to any below the other."""
        if 100 * self.high < percent * other.low or 100 * other.high < percent * self.low:
            return False
        width = min(self.width, other.width)
        shared = (self.folded(width) & other.folded(width)).bit_count() + min(self.excess_at(width), other.excess_at(width))
        return (100 + percent) * shared >= percent * (self.low + other.low)


def tree_links(sizes: list[int], bitmaps: list[bytes], percent: int, similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Links that connect all sets that ``similar`` pairs connect, found by walking a signature tree against itself."""
    order = sorted(range(len(sizes)), key=lambda i: (sizes[i], bitmaps[i]))
    parent = list(range(len(sizes)))
    found = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def cross(a: Node, b: Node) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if a.whole and b.whole and root(a.item) == root(b.item) or not a.may_match(b, percent):
                continue
            if not a.below and not b.below:
                if similar(a.item, b.item):
                    parent[root(a.item)] = root(b.item)
                    found.append((a.item, b.item))
            elif len(a.below) >= len(b.below):
                todo += [(n, b) for n in a.below]
            else:
                todo += [(a, n) for n in b.below]

    nodes = [Node(i, sizes[i], bitmaps[i]) for i in order]
    while len(nodes) > 1:
        upper = [Node.over(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        for node in upper:
            for n, a in enumerate(node.below):
                for b in node.below[:n]:
                    cross(a, b)
            node.whole = all(n.whole and root(n.item) == root(node.item) for n in node.below)
        nodes = upper
    return found


def in_parts(rows: DataFrame, key: str) -> DataFrame:
    """The rows with a ``part``: groups of at most GROUP_ROWS have one, larger ones a part for each pair of their pieces."""
    pieces = F.ceil(F.count("*").over(Window.partitionBy(key)) / GROUP_ROWS)
    own = F.pmod(F.xxhash64("set_key"), F.col("_pieces"))
    others = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1), lambda i: F.least(i, own) * F.col("_pieces") + F.greatest(i, own))
    return rows.withColumn("_pieces", pieces).withColumn("part", F.explode(others)).drop("_pieces")


def first_of_each(sets: list[np.ndarray], common: np.ndarray, percent: int) -> list[np.ndarray]:
    """The shingles of which each set shares one with any that is similar enough; those in the sorted ``common`` come last."""
    flat = np.concatenate([np.empty(0, "u8"), *sets])
    often = np.searchsorted(common, flat, "right") > np.searchsorted(common, flat, "left")
    found, start = [], 0
    for own in sets:
        last = often[start : start + len(own)]
        start += len(own)
        found.append(np.concatenate([own[~last], own[last]])[: len(own) - -(-percent * len(own) // 100) + 1])
    return found


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def linked_rows(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """One row per document: its ``id``, ``text_key``, ``size`` (of its set) and ``component`` (null without a set)."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sets = [s for _, texts in blocks_of(iter([batch]), BLOCK_BYTES) for s in shingle_sets(texts, shingle)]
            keys = [int(np.bitwise_xor.reduce(combine(s, FACTORS[:1])).view("i8")) if len(s) else None for s in sets]
            # A shingle that is common in all documents is so in one of the batches.
            once = dict(zip(keys, sets, strict=True)).values()
            shingles, counts = np.unique(np.concatenate(list(once)) >> DROPPED, return_counts=True)
            often = counts >= max(2, COMMON_SHARE * len(once))
            frequent = pa.StructArray.from_arrays([pa.array(shingles[often].view("i8")), pa.array(counts[often])], ["shingle", "sets"])
            places = pa.array([0] + [len(frequent)] * len(sets), pa.int32())
            columns = [
                pa.array(range(row, row + len(sets)), pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(pack_set, sets), pa.binary()),
                pa.array(map(bitmap, sets), pa.binary()),
                pa.ListArray.from_arrays(places, frequent),
            ]
            row += len(sets)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["id", "text_key", "row", "set_key", "size", "shingles", "bits", "frequent"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), text_key(F.col(text_col)).alias("text_key"))
    sets = texts.mapInArrow(
        measure,
        f"id {id_type}, text_key bigint, row bigint, set_key bigint, size bigint, shingles binary, bits binary, frequent array<struct<shingle: bigint, sets: bigint>>",
    ).checkpoint()
    filled = sets.where("size > 0")
    chosen = filled.groupBy("set_key").agg(F.min("row").alias("row"))
    often = sets.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.sets").alias("n"))
    least_common = max(LEAST_COMMON, COMMON_SHARE * chosen.count())
    common = np.sort(often.where(F.col("n") >= least_common).select("shingle").toArrow()["shingle"].to_numpy().astype("u8"))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, ORDERED_SETS):
            sets = [unpack_set(blob.as_py()) for blob in batch.column("shingles")]
            tokens = [first.astype("i8") for first in first_of_each(sets, common, percent)]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(tokens, pa.list_(pa.int64()))], ["set_key", "tokens"])

    tokens = filled.select("set_key", "shingles").mapInArrow(first_shingles, "set_key bigint, tokens array<bigint>").dropDuplicates(["set_key"])
    bucket = Window.partitionBy("token")
    met = (
        tokens.select("set_key", F.explode("tokens").alias("token"))
        .withColumns({"_a": F.min("set_key").over(bucket), "_b": F.max("set_key").over(bucket)})
        .where("_a < _b").select("token", "set_key")
    )

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "token", "part"):
            links = tree_links([r["size"] for r in rows], [r["bits"] for r in rows], percent, lambda a, b: True)
            if links:
                yield pa.RecordBatch.from_pydict({"a": [rows[a]["set_key"] for a, _ in links], "b": [rows[b]["set_key"] for _, b in links]})

    signatures = filled.select("set_key", "size", "bits").dropDuplicates(["set_key"])
    candidates = (
        in_parts(met, "token").join(signatures, "set_key")
        .repartition("token", "part").sortWithinPartitions("token", "part")
        .mapInArrow(join_buckets, "a bigint, b bigint")
    )
    groups = connected_components(candidates)

    def join_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "component", "part"):
            own = [unpack_set(r["shingles"]) for r in rows]

            def similar(a: int, b: int) -> bool:
                shared = len(np.intersect1d(own[a], own[b], assume_unique=True))
                return 100 * shared >= percent * (rows[a]["size"] + rows[b]["size"] - shared)

            links = tree_links([r["size"] for r in rows], [r["bits"] for r in rows], percent, similar)
            if links:
                yield pa.RecordBatch.from_pydict({"a": [rows[a]["set_key"] for a, _ in links], "b": [rows[b]["set_key"] for _, b in links]})

    members = in_parts(groups.withColumnRenamed("node", "set_key"), "component")
    links = (
        # Of equal sets, one row's is sent.
        filled.select("row", "set_key", "size", "shingles", "bits").join(members.join(chosen, "set_key"), ["set_key", "row"])
        .repartition("component", "part").sortWithinPartitions("component", "part")
        .mapInArrow(join_sets, "a bigint, b bigint")
    )
    linked = connected_components(links).withColumnRenamed("node", "set_key")
    return sets.join(linked, "set_key", "left").select("id", "text_key", "size", F.coalesce("component", "set_key").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: the id column, ``n_shingles`` and ``component_id``.

    Documents are linked when the intersection of their sets of ``shingle`` words is
    at least ``percent`` per cent of the union; the component is the smallest id reachable over links.
    A null or empty text has no shingles and is linked with nothing. Equal sets,
    repeated rows among them, are compared once. Rows that share an id are documents of their own.
    """
    rows = linked_rows(docs, id_col, text_col, shingle, percent)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    found = rows.join(smallest, "component", "left")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents with one of each group of linked ones, all columns kept.

    The one with the smallest id stays; a null id comes last. A row is told by
    both its id and its text, so rows that repeat both stay or go together, and
    others with the same id are not touched. Texts without words all stay.
    """
    place = F.struct(F.col("id").isNull(), "id", "text_key")
    rows = linked_rows(docs, id_col, text_col, shingle, percent).where("component is not null").withColumn("place", place)
    first = rows.groupBy("component").agg(F.min("place").alias("first"))
    extra = rows.join(first, "component").where(~F.col("place").eqNullSafe(F.col("first"))).select("id", "text_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), text_key(F.col(text_col)).alias("own_key"))
    same = keyed["own_id"].eqNullSafe(extra["id"]) & (keyed["own_key"] == extra["text_key"])
    return keyed.join(extra, same, "left_anti").select("row.*")
