"""Packing documents into training sequences of a fixed number of tokens by the sum-of-squares rule.

A document goes to the open sequence for which the squared counts of open sequences per remaining room
end up smallest. That keeps many different gaps open, so that later documents find one they fill exactly.
Long documents go first, and a new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import text_encoder, tokenizer_path
from tidemark.llm.workers import prepare_workers
from tidemark.session import run_dir

SEQUENCE_TOKENS = 2_048
END_ID = 0
PIECES_PER_TASK = 100_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each document's ids plus ``end_id``, cut into pieces of ``capacity`` ids only where it is longer.

    The first piece takes the remainder. A NULL or empty text is one piece holding the end id. Repeated
    rows give repeated pieces.
    """
    prepare_workers(docs.sparkSession)
    closing = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, value in zip(batch["key"].array, batch["text"]):
                ids = memoryview(encoder.encode(value) + closing)
                total, start, number = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    rows.append((doc, number, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, number = stop, number + 1
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInPandas(pieces, PIECE_SCHEMA)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to ``capacity``), by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    count, opened, impossible = np.zeros(capacity + 1, np.int64), 0, np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from room r to r - size changes the sum by 2 (count[r - size] - count[r] + 1); a full one leaves it.
        change = 2 * (count[:capacity + 1 - size] - count[size:] + 1)
        change[0] -= 1
        change[count[size:] == 0] = impossible
        left = int(change.argmin())
        if change[left] == impossible:
            number, left, opened = opened, capacity - size, opened + 1
        else:
            number = open_by_room[left + size].pop()
            count[left + size] -= 1
        sequence[i], offset[i] = number, capacity - left - size
        if left:
            open_by_room[left].append(number)
            count[left] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are gapless from offset 0 and never overfull.

    The rows are dealt evenly, whatever their keys, to tasks of about 100,000 pieces that each fill their own
    sequences, so at most one sequence per task is left partly empty for want of pieces. ``pieces`` should
    be a stored table: it is counted first.
    """
    prepare_workers(pieces.sparkSession)
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")

    def packed(batches):
        held = [b for b in batches if len(b)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            number, rows["offset"] = place(rows[length].to_numpy(np.int64), capacity)
            rows["sequence_id"] = number + (TaskContext.get().partitionId() << 40)
            yield rows[[*columns, "sequence_id", "offset"]]

    return pieces.select(*columns).repartition(tasks).mapInPandas(packed, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack ``docs``: one row per piece with its document, span, checksum and place."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "packing_pieces")
    document_pieces(docs, tokenizer, end_id, capacity).write.parquet(path)
    return pack_pieces(spark.read.schema(PIECE_SCHEMA).parquet(path), capacity)


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each closed with id 0."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
