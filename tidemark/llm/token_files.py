"""Token-id files: every id in the fewest bits that hold the vocabulary, in blocks numpy unpacks at once.

A token file set is a Parquet folder, so Spark commits it atomically to any store it can reach and a lost
executor only repeats its own part. One row is one block of whole documents: ``shard`` and ``block`` give
its place, ``start`` the ids before it in its shard, ``doc_ids`` and ``lengths`` its documents in order,
and ``packed`` their ids, ``bits`` bits each, least significant bit first. An id's place in ``packed`` is
its number times ``bits``, so any span can be read alone (``unpack_ids``).
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import text_encoder, tokenizer_path
from tidemark.llm.workers import prepare_workers
from tidemark.session import run_dir

BLOCK_IDS = 65_536
END_ID = 2
BLOCK_SCHEMA = ("shard int, block int, start long, bits int, n_ids long, doc_ids array<long>, lengths array<long>, "
                "packed binary")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, one after the other, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` of a packed block, without touching the rest of it."""
    if not count:
        return np.zeros(0, "<u4")
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    low = first * bits // 8
    window = np.frombuffer(packed, np.uint8, -(-(first + count) * bits // 8) - low, low)
    cells = np.unpackbits(window, bitorder="little")[first * bits - low * 8:][:count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = cells
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to ``path`` in ascending ``key`` order.

    NULL and empty texts are just the end id. Rows without a key come first; rows that repeat a key keep
    their input order and may lie in different shards. A document longer than a block gets its own block.
    """
    prepare_workers(docs.sparkSession)
    closing = np.array([end_id], "<u4").tobytes()

    def blocks(batches):
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        bits = max(1, max(encoder.vocabulary_size - 1, end_id).bit_length())
        number, start, filled, held, keys, lengths = 0, 0, 0, [], [], []

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame({"shard": [shard], "block": [number], "start": [start], "bits": [bits], "n_ids": [len(ids)],
                                 "doc_ids": [list(keys)], "lengths": [list(lengths)], "packed": [pack_ids(ids, bits)]})

        for batch in batches:
            for doc, value in zip(batch["key"].array, batch["text"]):
                ids = encoder.encode(value) + closing
                if held and filled + len(ids) // 4 > block_ids:
                    yield block()
                    number, start, filled, held, keys, lengths = number + 1, start + filled, 0, [], [], []
                filled += len(ids) // 4
                held.append(ids)
                keys.append(None if pd.isna(doc) else int(doc))
                lengths.append(len(ids) // 4)
        if held:
            yield block()

    # The range split reads texts, not ids, so nothing is encoded twice; the row number splits repeated keys.
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("key", "text")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, which the checksum covers; without ``with_ids`` it is NULL. The only table gathered in one place has a row per shard.
    """
    prepare_workers(spark)
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches):
        for batch in batches:
            for r in batch.itertuples(index=False):
                ids = memoryview(unpack_ids(r.packed, r.bits, 0, r.n_ids)).cast("B")
                ends = np.cumsum(np.asarray(r.lengths, np.int64))
                starts = ends - np.asarray(r.lengths, np.int64)
                yield pd.DataFrame({"doc_id": pd.array(r.doc_ids, "Int64"),
                                    "shard": r.shard, "local_start": starts + r.start,
                                    "n_tokens": ends - starts, "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)],
                                    "ids": [bytes(ids[4 * a:4 * b]) if with_ids else None for a, b in zip(starts, ends)]})

    docs = files.drop("block").mapInPandas(documents, "doc_id long, shard int, local_start long, n_tokens long, ids_crc32 long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("shard_start") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32", "ids")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place, length and checksum."""
    path = run_dir(spark, "token_files")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path, with_ids=False).drop("ids")
