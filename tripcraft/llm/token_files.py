"""Token ids of a corpus as bit-packed files with random access.

Every id takes as many bits as the largest id of the vocabulary needs. A corpus
is a sequence of shards (files, in id order) of blocks; a block holds the ids of
whole documents, packed without gaps, with the documents' lengths beside them.
Block and document offsets lead straight to the bytes of any document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.arrow import texts
from tripcraft.llm.tokens import tokenizer_definition, word_ids

#: A block closes at the end of the document that brings it to this many ids.
BLOCK_IDS = 65_536

BLOCKS = "shard int, block int, first_in_shard bigint, n_ids bigint, bits int, packed binary, doc_ids array<bigint>, lengths array<bigint>"


def bits_for(vocabulary_size: int) -> int:
    """Bits that the largest id needs."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids end to end, ``bits`` each, lowest bit first; eight ids fill ``bits`` bytes."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        for byte in range(k * bits // 8, (k * bits + bits - 1) // 8 + 1):
            shift = k * bits - 8 * byte
            moved = groups[:, k] << np.uint64(shift) if shift >= 0 else groups[:, k] >> np.uint64(-shift)
            out[:, byte] |= moved.astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, first: int, n: int) -> np.ndarray:
    """``n`` ids from position ``first`` on, without reading what stands before."""
    low, high = first // 8, -(-(first + n) // 8)
    data = np.frombuffer(packed, np.uint8, (high - low) * bits, low * bits).reshape(-1, bits)
    out = np.zeros((high - low, 8), np.uint64)
    for k in range(8):
        for byte in range(k * bits // 8, (k * bits + bits - 1) // 8 + 1):
            shift = 8 * byte - k * bits
            part = data[:, byte].astype(np.uint64)
            out[:, k] |= part << np.uint64(shift) if shift >= 0 else part >> np.uint64(-shift)
    out &= np.uint64((1 << bits) - 1)
    return out.reshape(-1)[first - 8 * low :][:n].astype("<u4")


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer_path: str | None = None) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Repeated doc_ids keep a document each; null doc_ids come first. Other columns
    are ignored. An empty table makes a folder without blocks.
    """
    definition = tokenizer_definition(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(definition)
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_in_shard", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()), ("packed", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        held: list[bytes] = []
        ids: list[int | None] = []
        n = 0

        def closed() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(held), "<u4"), bits)
            row = {"shard": shard, "block": block, "first_in_shard": first, "n_ids": n, "bits": bits, "packed": packed, "doc_ids": ids, "lengths": [len(x) // 4 for x in held]}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                held.append(encoder.text(text) + end)
                ids.append(doc_id)
                n += len(held[-1]) // 4
                if n >= BLOCK_IDS:
                    yield closed()
                    block, first, held, ids, n = block + 1, first + n, [], [], 0
        if held:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``first``, the number of ids in the whole corpus before each.

    Only one total per shard passes through one task.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(starts, "shard").withColumn("first", F.col("shard_start") + F.col("first_in_shard"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it), n_tokens and the ids' checksum."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"]).tobytes()
                sums = [zlib.crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), row["lengths"], strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = read_token_blocks(spark, path).select("first", "n_ids", "bits", "packed", "doc_ids", "lengths")
    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
