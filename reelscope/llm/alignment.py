"""Lines up the tokens of two tokenizers over the same texts, and counts which ids go together.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the two are linked, and between such places lie groups of tokens that cover the
same bytes. All of this is done on Arrow tables: lists are flattened with the
index of their document, sizes are added up within each document, and a hash join
on document and end finds the links.

A block of documents sends each distinct pair of ids with its count once, Spark
adds the counts up over the corpus, and the totals go back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelscope.llm.blobs import pack_ints, unpack_ints
from reelscope.llm.byte_bpe import blocks_of, encoder, rank_table

BLOCK_BYTES = 2_000_000
#: An end's key: the document's number in its block above the bits of its byte offset.
END_BITS = 40
SPACE = "▁"


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> tuple[SentencePieceProcessor, pa.Array]:
    """The tokenizer of a sentencepiece model, and the bytes of each of its ids."""
    processor = SentencePieceProcessor(model_proto=model)
    names = map(processor.id_to_piece, range(processor.get_piece_size()))
    plain = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    return processor, pa.array(plain, pa.binary())


@lru_cache(maxsize=2)
def rank_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each id of a rank file."""
    return pa.array(sorted(rank_table(ranks), key=rank_table(ranks).get), pa.binary())


def lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` cut at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def token_ends(tokens: pa.ListArray, table: pa.Array) -> pa.Table:
    """One row per token: its ``id``, and the ``key`` of its document and the byte where it ends."""
    ids, parents = pc.list_flatten(tokens), pc.list_parent_indices(tokens).cast(pa.int64())
    total = pc.cumulative_sum(pc.binary_length(pc.take(table, ids)).cast(pa.int64()))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), tokens.offsets[:-1])
    return pa.table({"id": ids, "key": pc.add(pc.shift_left(parents, END_BITS), pc.subtract(total, pc.take(before, parents)))})


def joined_ids(tokens: pa.Table, cuts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The ids of each group as text, and the document of each group; ``cuts`` holds the keys where groups end."""
    last = np.flatnonzero(pc.is_in(tokens["key"], cuts).to_numpy())
    # Of several tokens that end at one place, the last one ends the group.
    keys = tokens["key"].to_numpy()[last]
    last = last[np.append(keys[1:] != keys[:-1], True)] if len(last) else last
    ids = tokens["id"].combine_chunks().cast(pa.string())
    return pc.binary_join(lists(last + 1, ids), ","), tokens["key"].to_numpy()[last] >> END_BITS


def align(first: pa.ListArray, second: pa.ListArray, first_table: pa.Array, second_table: pa.Array) -> tuple[pa.Table, pa.ListArray]:
    """The links of documents whose tokens cover the same bytes, and each document's list of groups.

    A link has its document ``doc`` and the ids ``a`` and ``b``. Tokens that end together are all linked with each other.
    """
    a, b = token_ends(first, first_table), token_ends(second, second_table)
    links = a.join(b, "key", join_type="inner", right_suffix="_b")
    cuts = pc.unique(links["key"])
    (ours, docs), (theirs, _) = joined_ids(a, cuts), joined_ids(b, cuts)
    groups = lists(np.searchsorted(docs, np.arange(len(first)), "right"), pc.binary_join_element_wise(ours, theirs, "|"))
    found = pa.table({"doc": pc.shift_right(links["key"], END_BITS), "a": links["id"], "b": links["id_b"]})
    return found, groups


def same_bytes(tokens: pa.ListArray, table: pa.Array, texts: pa.Array) -> np.ndarray:
    """Which texts the joined bytes of their tokens spell out."""
    spelled = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, pc.take(table, tokens.values)), b"")
    return pc.equal(spelled, texts).to_numpy(zero_copy_only=False)


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column and how the tokens of its text line up.

    ``ranks`` is a byte-level BPE rank file, whose tokenizer (A) reads a space and the text; ``model``
    is a sentencepiece model (B), which puts that space there itself. The columns:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of each, groups, and links
    - ``n_best``: links whose pair of ids is linked most often in the corpus among all pairs with that id of B
    - ``count_sum``: how often each link's pair is linked in the corpus, added up over the links
    - ``groups_sha256``: digest of the groups, written as ``a1,a2|b1;a3|b2,b3``

    Null and empty texts, and those that either tokenizer changes, have no tokens:
    zeros and an empty digest. Ids may be null or repeat; every row is aligned by itself.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (processor, second_table), first_table = pieces_of(model), rank_bytes(ranks)
        for n, (ids, texts) in enumerate(blocks_of(batches, BLOCK_BYTES)):
            spaced = [f" {text}" if text else "" for text in texts]
            tokens = encoder(ranks).encode_ordinary_batch(spaced, num_threads=1), processor.encode(texts, num_threads=1)
            first, second = (pa.array(found, pa.list_(pa.int32())) for found in tokens)
            plain = pa.array([text.encode() for text in spaced], pa.binary())
            same = same_bytes(first, first_table, plain) & same_bytes(second, second_table, plain)
            if not same.all():
                first, second = (pa.array([x if ok else [] for x, ok in zip(found, same, strict=True)], pa.list_(pa.int32())) for found in tokens)
            links, groups = align(first, second, first_table, second_table)
            pairs = pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64())).combine_chunks().dictionary_encode()
            counts = pa.table({"pair": pairs.indices}).group_by("pair").aggregate([([], "count_all")]).sort_by("pair")
            keys = pairs.dictionary.to_numpy()
            per_doc = {
                "id": ids,
                "n_a": pc.list_value_length(first).cast(pa.int64()),
                "n_b": pc.list_value_length(second).cast(pa.int64()),
                "n_groups": pc.list_value_length(groups).cast(pa.int64()),
                "n_links": pa.array(np.bincount(links["doc"].to_numpy(), minlength=len(texts))),
                "groups_sha256": pa.array(sha256(text).hexdigest() if text else "" for text in pc.binary_join(groups, ";").cast(pa.binary()).to_pylist()),
            }
            per_pair = {"a": pa.array(keys >> 32), "b": pa.array(keys & 0xFFFFFFFF), "n": counts["count_all"].combine_chunks()}
            row = {
                "block": pa.array([(TaskContext.get().partitionId() << 32) + n]),
                "docs": lists([len(ids)], pa.StructArray.from_arrays([*per_doc.values()], [*per_doc])),
                "pairs": lists([len(keys)], pa.StructArray.from_arrays([*per_pair.values()], [*per_pair])),
                "links": pa.array([pack_ints(pairs.indices.to_numpy())]),
            }
            yield pa.RecordBatch.from_pydict(row)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                rows = pa.RecordBatch.from_struct_array(batch.column("docs").slice(n, 1).flatten())
                ends = np.concatenate([[0], np.cumsum(rows.column("n_links").to_numpy())])
                totals = pa.RecordBatch.from_struct_array(batch.column("totals").slice(n, 1).flatten())
                for name in ("n_best", "count_sum"):
                    each = totals.column(name).to_numpy()[unpack_ints(batch.column("links")[n].as_py())]
                    rows = rows.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(each)])[ends])))
                yield rows.select(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    numbers = "n_a: long, n_b: long, n_groups: long, n_links: long"
    schema = f"block long, docs array<struct<id: {kind}, {numbers}, groups_sha256: string>>, pairs array<struct<a: long, b: long, n: long>>, links binary"
    blocks = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(link, schema).checkpoint()
    pairs = blocks.select("block", F.posexplode("pairs")).select("block", "pos", "col.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count_sum"))
    best = counts.groupBy("b").agg(F.max("count_sum").alias("most"))
    ranked = counts.join(best, "b").select("a", "b", "count_sum", (F.col("count_sum") == F.col("most")).cast("long").alias("n_best"))
    totals = pairs.join(ranked, ["a", "b"]).groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pos", "count_sum", "n_best"))).alias("totals"))
    known = blocks.join(totals, "block", "left").select("docs", "links", F.coalesce("totals", F.array().cast(totals.schema["totals"].dataType)).alias("totals"))
    return known.mapInArrow(add_up, f"id {kind}, {numbers.replace(':', '')}, n_best long, count_sum long, groups_sha256 string").withColumnRenamed("id", id_col)
