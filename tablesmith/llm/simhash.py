"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is eight bytes.  Two fingerprints that differ in ``d``
bits share at least ``8 - d`` of them at the same positions.  An inverted index
over byte positions finds the pairs: with up to three differing bits, five
bytes are shared, and of any five positions three lie in the first or in the
last half.  So the index lists fingerprints under each triple of bytes from one
half (eight lists for each), counts the shared bytes of the pairs it meets,
keeps pairs that reach the minimum, and compares their bits.

Equal fingerprints are merged first.  In a long list, fingerprints are linked
one neighbourhood at a time, so a large group of near copies yields a link for
each member and not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.columns import any_columns
from tablesmith.operators.components import components
from tablesmith.session import store
from tablesmith.sources.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles whose bits are counted at once.
COUNT_AT_ONCE = 65_536
#: Lists up to this long are compared pair by pair.
SHORT_LIST = 32

BYTE_TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_AT_ONCE):
        part = hashes[i : i + COUNT_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a 64-bit key of the text and the fingerprint (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_buffer() or b"" for x in pc.cast(batch.column("text"), pa.binary()))
            values = np.array([fingerprint(bytes(t), shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values.view(np.int64))],
                ["doc_id", "text_key", "print"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, print long")


def is_near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs with enough shared bytes whose fingerprints differ in ``max_bits`` bits at most."""
    differ = np.bitwise_xor(a, b).view(np.uint64)
    near = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def link_list(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all near fingerprints of one long list, one for each fingerprint at most."""
    rest, found = prints, []
    while len(rest):
        if not found:
            found, rest = [rest[0]], rest[1:]
        one = found.pop()
        near = is_near(rest, np.broadcast_to(one, rest.shape), max_bits)
        if near.any():
            yield np.full(near.sum(), one), rest[near]
            found.extend(rest[near])
            rest = rest[~near]


def link_sorted(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the lists of a key-sorted index part."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        yield from link_list(prints[start : start + size], max_bits)
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    keys, prints = keys[short], prints[short]
    for step in range(1, SHORT_LIST):
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        a, b = prints[same], prints[same + step]
        near = is_near(a, b, max_bits)
        yield a[near], b[near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``max_bits`` (3 at most) apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte triples find pairs with up to three differing bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for last, batch in _with_last(batches):
            keys, values = (np.concatenate([k, np.asarray(batch.column(n))]) for k, n in zip(kept, ("key", "print")))
            done = len(keys) if last else int(np.searchsorted(keys, keys[-1]))
            kept = keys[done:], values[done:]
            if done:
                for a, b in link_sorted(keys[:done], values[:done], max_bits):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def key(number: int, triple: tuple[int, ...]):
        value = F.lit(number)
        for position in triple:
            value = value * 256 + F.shiftrightunsigned("print", 8 * position).bitwiseAND(255)
        return value

    lists = prints.select("print", F.explode(F.array(*(key(i, t) for i, t in enumerate(BYTE_TRIPLES)))).alias("key"))
    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _with_last(items: Iterator) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Each non-empty batch, with whether it is the last."""
    held = None
    for item in items:
        if item.num_rows:
            if held is not None:
                yield False, held
            held = item
    if held is not None:
        yield True, held


def fingerprint_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's fingerprint and group: ``doc_id, text_key, print, component, component_id``.

    A group holds all documents that chains of near fingerprints connect.
    ``component`` is its smallest fingerprint and ``component_id`` its smallest
    ``doc_id`` (NULL if none of its rows has one).
    Texts without words, NULL among them, have fingerprint 0 and are linked
    like any others.  Repeated rows stay repeated.
    """
    rows = store(fingerprints(docs, shingle), "fingerprints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_links(distinct, max_bits))
    named = distinct.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    groups = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(groups, "component").select("print", "component", "component_id"), "print")


@any_columns
def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every near-duplicate group, the one with the smallest ``doc_id``, with all its columns."""
    groups = fingerprint_groups(docs, shingle, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    kept = store(
        groups.groupBy("component")
        .agg(first)
        .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
        .join(groups.groupBy(F.col("doc_id").alias("_i"), F.col("text_key").alias("_k")).agg(F.count(F.lit(1)).alias("_copies")),
              F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_key") == F.col("_k")))
        .select("_id", "_key", "_copies"),
        "kept-documents",
    )
    found = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
    once = found.where("_copies = 1").select(*docs.columns)
    return once.unionAll(found.where("_copies > 1").dropDuplicates(["_id", "_key"]).select(*docs.columns))


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    groups = fingerprint_groups(load(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
