"""Token ids as binary blocks: patched frame of reference.

A data set is a Parquet folder whose rows are segments of whole documents in the order of
``doc_id``.  The ids of a segment are cut into blocks of ``BLOCK`` values.  Each block stores
its least id, the differences to it at a width that fits most of them, and the high bits of
the others as a list of exceptions.  ``block_starts`` gives the byte at which each block
begins, so any stretch of tokens can be read without the rest.

Layout of a block, little-endian: least id (4 bytes), width in bits (1), number of
exceptions (2), ``BLOCK`` packed values (least bit first), places of the exceptions (2 each),
their high bits (4 each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from transitlake.llm.columns import map_batches, written
from transitlake.llm.tokens import text_encoder

BLOCK = 512
#: Share of a block's values that the packed width has to hold.
FITTING = 0.9
#: A segment ends with the document that brings it to this many tokens.
SEGMENT_TOKENS = 500_000
TEXT_CHARS = 1_000_000
_HEADER = 7
#: Blocks whose bits are taken apart at once: each bit of a value takes some bytes meanwhile.
BLOCKS_AT_ONCE = 256

SEGMENTS = ("shard int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
            "block_starts array<long>, blocks binary")


def _equally_wide(width: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each width above zero in bits, with the numbers of some of the blocks that have it."""
    for bits in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == bits)
        for low in range(0, len(at), BLOCKS_AT_ONCE):
            yield bits, at[low:low + BLOCKS_AT_ONCE]


def pack_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack ids into blocks; returns the bytes and the start of each block."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    count = -(-len(ids) // BLOCK)
    table = np.full(count * BLOCK, ids[-1], np.uint32)
    table[:len(ids)] = ids
    table = table.reshape(count, BLOCK)
    least = table.min(axis=1)
    rest = table - least[:, None]
    fitting = np.partition(rest, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> width[:, None].astype(np.uint32)
    block, place = np.nonzero(high)
    exceptions = np.bincount(block, minlength=count)
    sizes = _HEADER + BLOCK // 8 * width.astype(np.int64) + 6 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    header = np.zeros((count, _HEADER), np.uint8)
    header[:, :4] = least.astype("<u4").view(np.uint8).reshape(count, 4)
    header[:, 4] = width
    header[:, 5:] = exceptions.astype("<u2").view(np.uint8).reshape(count, 2)
    out[starts[:, None] + np.arange(_HEADER)] = header
    for bits, at in _equally_wide(width):
        flags = np.unpackbits(rest[at].astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
        packed = np.packbits(flags[:, :bits].reshape(len(at), -1), axis=1, bitorder="little")
        out[starts[at][:, None] + _HEADER + np.arange(packed.shape[1])] = packed
    if len(block):
        rank = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
        tail = (starts + _HEADER + BLOCK // 8 * width.astype(np.int64))[block]
        out[(tail + 2 * rank)[:, None] + np.arange(2)] = place.astype("<u2").view(np.uint8).reshape(-1, 2)
        out[(tail + 2 * exceptions[block] + 4 * rank)[:, None] + np.arange(4)] = (
            high[block, place].astype("<u4").view(np.uint8).reshape(-1, 4))
    return out.tobytes(), starts


def unpack_ids(blocks: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that begin at ``starts``."""
    if not count:
        return np.zeros(0, np.uint32)
    raw = np.frombuffer(blocks, np.uint8)

    def number(at: np.ndarray, size: int) -> np.ndarray:
        return np.ascontiguousarray(raw[at[:, None] + np.arange(size)]).view(f"<u{size}").ravel()

    least, width = number(starts, 4), raw[starts + 4]
    exceptions = number(starts + 5, 2).astype(np.int64)
    table = np.zeros((len(starts), BLOCK), np.uint32)
    for bits, at in _equally_wide(width):
        packed = raw[starts[at][:, None] + _HEADER + np.arange(BLOCK // 8 * bits)]
        flags = np.zeros((len(at) * BLOCK, 32), np.uint8)
        flags[:, :bits] = np.unpackbits(packed, bitorder="little").reshape(-1, bits)
        table[at] = np.packbits(flags, bitorder="little").view("<u4").reshape(len(at), BLOCK)
    block = np.repeat(np.arange(len(starts)), exceptions)
    if len(block):
        rank = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
        tail = (starts + _HEADER + BLOCK // 8 * width.astype(np.int64))[block]
        place = number(tail + 2 * rank, 2)
        high = number(tail + 2 * exceptions[block] + 4 * rank, 4)
        table[block, place] |= high << width[block].astype(np.uint32)
    return (table + least[:, None]).ravel()[:count]


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode whole texts and write them to a new folder in ascending order of ``doc_id``.

    ``end_id`` is appended to every document.  A null text counts as empty.  Rows without a
    ``doc_id`` come first; rows that share one follow each other.  An empty table gives a data
    set without segments.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        shard, segment = TaskContext.get().partitionId(), 0
        names, sizes, held, total = [], [], [], 0

        def packed() -> pa.RecordBatch:
            blocks, starts = pack_ids(np.concatenate(held))
            longs = pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([total], pa.int64()),
                 pa.array([names], longs), pa.array([sizes], longs), pa.array([starts], longs),
                 pa.array([blocks], pa.binary())],
                ["shard", "segment", "n_tokens", "doc_ids", "doc_tokens", "block_starts", "blocks"])

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for rows, counts, tokens in encoder.encode_parts(batch.column("text"), TEXT_CHARS):
                # One end id behind each document.
                tokens = np.insert(tokens, np.cumsum(counts), np.uint32(end_id))
                names += ids[rows]
                sizes += (counts + 1).tolist()
                held.append(tokens)
                total += len(tokens)
                if total >= SEGMENT_TOKENS:
                    yield packed()
                    segment += 1
                    names, sizes, held, total = [], [], [], 0
        if names:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, run, SEGMENTS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a data set with ``start``, the number of tokens before each."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    earlier = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    offsets = shards.select(F.col("shard").alias("of"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    earlier = W.partitionBy("shard").orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    places = (segments.select("shard", "segment", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("within"))
              .join(offsets, F.col("shard") == F.col("of"))
              .select(F.col("shard").alias("p_shard"), F.col("segment").alias("p_segment"),
                      (F.col("offset") + F.col("within")).alias("start")))
    # Once written, the places are known to be few, and the blocks stay where they are.
    places = written(places, "token-places")
    return segments.join(places, (F.col("shard") == F.col("p_shard")) & (F.col("segment") == F.col("p_segment"))
                         ).drop("p_shard", "p_segment")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a data set: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["blocks"], np.array(row["block_starts"], np.int64), row["n_tokens"])
                data = memoryview(ids.astype("<u4").tobytes())
                sizes = np.array(row["doc_tokens"], np.int64)
                starts = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(sizes),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = read_token_blocks(spark, path).select(
        "start", "n_tokens", "doc_ids", "doc_tokens", "block_starts", "blocks")
    return map_batches(segments, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
