"""The text preparation jobs over a folder of Parquet tables: ``fn(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    exact_search,
    importance,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    passages,
    quality,
    secret_scan,
    surrogates,
)

NEIGHBOURS, EVERY = 10, 100
LARGEST, EVERY_LARGEST = 5, 50
GOOD = 0.7


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_surrogates(spark: SparkSession, folder: str, key: str = "surrogates") -> DataFrame:
    """Every document with its personal data replaced; jobs pass a secret key of their own."""
    return surrogates.replace_personal_data(read(spark, folder, "documents"), key)


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_bpe.TokenBytes(ranks)
        for batch in batches:
            ids = [x.values.to_numpy() for x in batch.column("token_ids")]
            columns = [
                batch.column("doc_id"),
                pa.array(map(len, ids), pa.int64()),
                pa.array(sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids),
                pa.array(sha256(table.decode(x)).hexdigest() for x in ids),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return byte_bpe.encode(read(spark, folder, "documents"), ranks).mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that is kept of its text."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"), hash_all=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("vec_id") % EVERY == 0, NEIGHBOURS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's secrets are, with counts and a digest of those that follow the general rules."""
    found = secret_scan.scan_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    general = [rule.kind for rule in secret_scan.GENERAL_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    digest = F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(general))).cast("binary"), 256)
    return found.select("doc_id", *map(count, general), digest.alias("base_sha256"), listed("secrets").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, digests of their ids, and their places in training sequences."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    packed = packing.pack(packing.cut_documents(read(spark, folder, "documents"), tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array((zlib.crc32(x.values.to_numpy().astype("<u4")) for x in batch.column("ids")), pa.int64())
            yield pa.RecordBatch.from_arrays([digests if name == "ids" else batch.column(name) for name in batch.schema.names], names)

    names = ["ids_crc32" if c == "ids" else c for c in packed.columns]
    return packed.mapInArrow(digest, ", ".join(f"{name} bigint" for name in names))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough."""
    scored = quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line to drop, with the earlier line that it repeats."""
    return line_dedup.repeated_lines(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of what stays."""
    found = passages.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group that each document belongs to when runs of four words agree to 85 per cent."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"), shingle=4, percent=85)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of five per cent of the documents, those worded like the benchmark being likelier."""
    return importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the largest inner product with every fiftieth vector."""
    return exact_search.search(read(spark, folder, "embeddings"), F.col("vec_id") % EVERY_LARGEST == 0, LARGEST)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment.align_tokens(read(spark, folder, "documents"), byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), model)
