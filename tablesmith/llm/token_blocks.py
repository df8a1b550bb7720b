"""Token ids of a corpus in patched frame-of-reference blocks.

Each block holds 128 ids.  The block minimum is subtracted, the differences
are packed at the width that 90 % of them need, and those that need more stay
zero in the packed part and follow it as (position, difference) exceptions.

A shard row holds many blocks in one binary value, with an index of the word
at which every block starts, so a reader can decode any block alone.  Shards
are rows of a Parquet table, which lets every store that Spark can write hold
them and leaves retries and commits to Spark's own writer.

Block layout, in little-endian unsigned 32-bit words: minimum; width, plus 256
times the number of exceptions; 4 x width words of packed differences; the
exceptions' positions; the exceptions' differences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.text import default_vocabulary, encoder, expand, slices
from tablesmith.session import store
from tablesmith.sources.tables import load

BLOCK = 128
#: Share of a block's differences that its packed width must hold.
PACKED_SHARE = 0.9
END_ID = 2
#: Text in one shard; each of its distinct words is encoded once.
SHARD_BYTES = 10_000_000

SHARD_SCHEMA = (
    "part int, start long, n_ids long, doc_ids array<long>, lengths array<int>, block_starts array<int>, blocks binary"
)


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each unsigned value below 2**32 needs."""
    return np.frexp(values.astype(np.float64))[1]


def _places(width: int) -> Iterator[tuple[int, int, int]]:
    for i in range(BLOCK):
        yield i, i * width // 32, i * width % 32


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of ``ids`` as 32-bit words, and the word at which each block starts.

    The last block is filled up with its own last id; ``unpack_blocks`` cuts
    that off again.  No ids give no blocks.
    """
    if not len(ids):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    full = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)]).reshape(-1, BLOCK)
    low = full.min(axis=1)
    rest = full - low[:, None]
    need = _bits(rest)
    width = np.sort(need, axis=1)[:, int(np.ceil(PACKED_SHARE * BLOCK)) - 1]
    outside = need > width[:, None]
    n_out = outside.sum(axis=1)
    ends = np.cumsum(2 + 4 * width + 2 * n_out)
    starts = ends - (2 + 4 * width + 2 * n_out)
    out = np.zeros(ends[-1], np.uint32)
    out[starts] = low
    out[starts + 1] = width + 256 * n_out
    block, position = np.nonzero(outside)
    at = expand((starts + 2 + 4 * width), n_out)
    out[at] = position
    out[at + np.repeat(n_out, n_out)] = rest[block, position]
    rest[outside] = 0
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        columns = rest[rows].T.astype(np.uint64)
        words = np.zeros((4 * w + 1, len(rows)), np.uint64)
        for i, word, shift in _places(int(w)):
            moved = columns[i] << np.uint64(shift)
            words[word] |= moved & np.uint64(0xFFFFFFFF)
            words[word + 1] |= moved >> np.uint64(32)
        out[(starts[rows] + 2)[:, None] + np.arange(4 * w)] = words[:-1].T.astype(np.uint32)
    return out, starts


def unpack_blocks(words: np.ndarray, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The first ``n_ids`` ids of the blocks that start at the given words."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    width, n_out = words[starts + 1] % 256, (words[starts + 1] // 256).astype(np.int64)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        packed = np.zeros((4 * w + 1, len(rows)), np.uint64)
        packed[:-1] = words[(starts[rows] + 2)[:, None] + np.arange(4 * w)].T
        columns = np.empty((BLOCK, len(rows)), np.uint32)
        for i, word, shift in _places(w):
            both = packed[word] | packed[word + 1] << np.uint64(32)
            columns[i] = both >> np.uint64(shift) & np.uint64(2**w - 1)
        out[rows] = columns.T
    at = expand(starts + 2 + 4 * width.astype(np.int64), n_out)
    out[np.repeat(np.arange(len(starts)), n_out), words[at]] = words[at + np.repeat(n_out, n_out)]
    return (out + words[starts][:, None]).reshape(-1)[:n_ids]


def token_shards(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text (NULL counts as empty) and pack its ids, in the order the rows come.

    ``part`` is the Spark partition and ``start`` the number of ids before the
    shard in it, so the shards must be written once before they are used.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, limit=SHARD_BYTES):
                ids, lengths = encoder(tokenizer).encode(piece.column("text"), end_id)
                words, starts = pack_blocks(ids)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "start": pa.array([start], pa.int64()),
                        "n_ids": pa.array([len(ids)], pa.int64()),
                        "doc_ids": pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column("doc_id")),
                        "lengths": pa.array([lengths.astype(np.int32)], pa.list_(pa.int32())),
                        "block_starts": pa.array([starts.astype(np.int32)], pa.list_(pa.int32())),
                        "blocks": pa.array([words.astype("<u4").tobytes()], pa.binary()),
                    }
                )
                start += len(ids)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, SHARD_SCHEMA)


def with_part_starts(shards: DataFrame) -> DataFrame:
    """Turn ``start`` into the number of ids before the shard in the whole table.

    Partition totals are summed first; the running sum over them sees one row
    for each partition that wrote shards, and that table is broadcast.
    """
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def shard_documents(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For every shard row: document ids, their first positions in the table, their lengths, all token ids."""
    for i in range(batch.num_rows):
        row = {n: batch.column(n)[i] for n in ("doc_ids", "lengths", "block_starts")}
        lengths = np.asarray(row["lengths"].values, dtype=np.int64)
        words = np.frombuffer(batch.column("blocks")[i].as_buffer(), dtype="<u4")
        ids = unpack_blocks(words, np.asarray(row["block_starts"].values, dtype=np.int64), batch.column("n_ids")[i].as_py())
        yield row["doc_ids"].values, batch.column("start")[i].as_py() + np.cumsum(lengths) - lengths, lengths, ids


def write_corpus(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order and return the shard table.

    Rows that share a ``doc_id`` follow each other in the order of a hash of
    their texts; rows without one come first.
    """
    key = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*key).sortWithinPartitions(*key)
    return with_part_starts(store(token_shards(ordered, tokenizer, end_id), "token-shards"))


def read_corpus(shards: DataFrame) -> DataFrame:
    """One row for each document of a shard table, from its decoded ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, lengths, ids in shard_documents(batch):
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths) * 4
                sums = [zlib.crc32(raw[a:b]) for a, b in zip((ends - lengths * 4).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token blocks and list where each document's ids lie, read back from them."""
    return read_corpus(write_corpus(load(spark, root, "documents"), tokenizer or default_vocabulary()))
