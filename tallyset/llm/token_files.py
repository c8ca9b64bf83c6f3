"""Token ids stored in as few bits as the vocabulary needs, with random access.

A written folder holds Parquet rows, so any store that Spark writes to will do and an executor lost
half-way leaves nothing behind.  Each row is a **block** of whole documents: their ids and sizes, and
the token ids, packed little-endian at ``bits`` bits each.  ``part`` and ``offset`` order the blocks:
``offset`` counts the ids of the part before the block, so any id is found from the block table alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyset.llm.common import slices
from tallyset.llm.pretokens import batch_bpe, tokenizer_spec
from tallyset.session import fresh_location
from tallyset.sources.tables import read_table

BLOCK = "part int, block long, offset long, n_ids long, bits int, keys array<long>, sizes array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from number ``start`` to ``stop`` of a block, without touching the others."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    window = np.zeros(len(at), np.uint64)
    raw = np.frombuffer(packed + bytes(8), np.uint8)
    for k in range((bits + 14) // 8):
        window |= raw[(at >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
    return (window >> (at & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def write_token_ids(docs: DataFrame, location: str, spec: str, end_id: int = 0) -> None:
    """Encode ``text`` of every row, end it with ``end_id``, and write blocks in ascending ``doc_id`` order.

    A null text is empty, a null id comes first, and rows that share an id stand in order of their
    text.  Rows move once, by ranges of the id.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_bpe(spec)
        bits = int(max(encoder.tokenizer.get_vocab_size() - 1, end_id)).bit_length()
        part, offset = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(slices(batches, "text")):
            ids, sizes = encoder.encode(batch.column("text").to_pylist())
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            row = [part, number, offset, len(ids), bits, batch.column("doc_id").to_pylist(), sizes.tolist(), pack(ids, bits)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema=schema)
            offset += len(ids)

    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int64()), ("offset", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
         ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("packed", pa.binary())]
    )
    names = schema.names
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK).write.option("compression", "uncompressed").parquet(location)


def token_blocks(spark: SparkSession, location: str) -> DataFrame:
    """The written blocks with ``start``, the number of ids before each in the whole folder."""
    blocks = spark.read.schema(BLOCK).parquet(location)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each written part.
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("offset")).drop("before")


def read_token_range(spark: SparkSession, location: str, first: int, last: int) -> DataFrame:
    """The ids numbered ``first`` to ``last`` - 1 of the folder, as rows of ``number`` and ``id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                a, z = max(first - b["start"], 0), min(last - b["start"], b["n_ids"])
                ids = unpack(b["packed"], b["bits"], a, z)
                yield pa.RecordBatch.from_arrays([pa.array(b["start"] + np.arange(a, z)), pa.array(ids.astype(np.int64))], ["number", "id"])

    touched = token_blocks(spark, location).where((F.col("start") < last) & (F.col("start") + F.col("n_ids") > first))
    return touched.select("start", "n_ids", "bits", "packed").mapInArrow(read, "number long, id long")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (ids as 32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                b = batch.slice(k, 1).to_pylist()[0]
                raw = unpack(b["packed"], b["bits"], 0, b["n_ids"]).astype("<u4").tobytes()
                sizes = np.array(b["sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), b["sizes"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["keys"], pa.int64()), pa.array(b["start"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = token_blocks(spark, location).select("start", "n_ids", "bits", "keys", "sizes", "packed")
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and return the digest of each document."""
    location = fresh_location(spark, "token-ids")
    write_token_ids(read_table(spark, folder, "documents"), location, tokenizer_spec())
    return read_documents(spark, location)
