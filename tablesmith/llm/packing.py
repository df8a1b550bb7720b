"""Training sequences of fixed length, by concatenating all documents and cutting.

Pass one writes every document's ids, each partition on its own.  The running
sum of the partition totals then places each id in one corpus-wide row of ids,
and pass two cuts that row at every multiple of the sequence length.  A
document that crosses a cut becomes several pieces.  Only the last sequence can
be short, so at most one is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablesmith.llm.text import default_vocabulary, expand
from tablesmith.llm.token_blocks import END_ID, shard_documents, token_shards, with_part_starts
from tablesmith.session import store
from tablesmith.sources.tables import load

SEQUENCE_LENGTH = 4096

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def cut_pieces(starts: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document index, first position and length of every piece between cuts at multiples of ``size``."""
    first, last = starts // size, (starts + lengths - 1) // size
    doc = np.repeat(np.arange(len(starts)), last - first + 1)
    window = expand(first, last - first + 1)
    begin = np.maximum(starts[doc], window * size)
    return doc, begin, np.minimum((starts + lengths)[doc], (window + 1) * size) - begin


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence of ``size`` ids.

    A NULL or empty text is its end id alone.  Repeated rows and repeated or
    missing ``doc_id`` values are packed like any others; other columns are
    ignored.  An empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, lengths, ids in shard_documents(batch):
                doc, begin, length = cut_pieces(starts, lengths, size)
                raw = memoryview(ids.astype("<u4").tobytes())
                at = (begin - starts[0]) * 4
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
                columns = [begin - starts[doc], length, np.array(sums), lengths[doc], begin // size, begin % size]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )

    shards = store(token_shards(docs, tokenizer, end_id), "packing-shards")
    return with_part_starts(shards).mapInArrow(cut, PIECE_SCHEMA)


def corpus_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all of ``documents`` into training sequences of 4096 ids."""
    return pack_sequences(load(spark, root, "documents"), tokenizer or default_vocabulary())
