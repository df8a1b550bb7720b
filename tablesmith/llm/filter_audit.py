"""How text filters interact: what each removes, in every order, that others would not.

A document fails some of five filters: too short (A), repetitive words (B), too
many capitals (C), markup characters (D), or a copy of a document with a smaller
id (E).  Only its set of failures matters, so the audit reduces the corpus to
counts per set and part, and derives all 120 orders from those.

Copies are found in compressed tries that hold the smallest id of every text.
Slices of the corpus are first inserted into tries of their own, so that of a
text with many copies only one row leaves a slice with its text.  These rows are
dealt out by range of an adaptive prefix, one that is lengthened only where too
many texts share it, and meet in one trie per prefix.  Documents that no trie
names as the first of their text fail E.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.text import flat_bytes, slices, split_words
from tablesmith.llm.text_trie import TextTrie
from tablesmith.session import store
from tablesmith.sources.tables import load

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, MARKUP, COPY = (1 << i for i in range(5))
MARKUP_CHARACTERS = b"#$%&*|"
#: Most characters of text under one prefix: in all, and as a share of the corpus.
PREFIX_CHARS, PREFIX_SHARE = 32_000_000, 1 / 1000
FIRST_PREFIX = 8
#: Stands for a missing id, which is larger than all others.
NO_ID = 2**63 - 1


def failures(text: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    words, n_words = split_words(text)
    coded = words.dictionary_encode()
    owner = np.repeat(np.arange(len(text)), n_words)
    pairs = np.unique(owner * max(len(coded.dictionary), 1) + np.asarray(coded.indices, dtype=np.int64))
    n_distinct = np.bincount(pairs // max(len(coded.dictionary), 1), minlength=len(text))
    flat, offsets = flat_bytes(text)

    def occurrences(which: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(which)])[offsets])

    capitals = occurrences((flat >= ord("A")) & (flat <= ord("Z")))
    marks = occurrences(np.isin(flat, np.frombuffer(MARKUP_CHARACTERS, np.uint8)))
    length = np.asarray(pc.utf8_length(text), dtype=np.int64)
    checks = {SHORT: n_words < 100, REPETITIVE: 100 * n_distinct < 80 * n_words, CAPITALS: 100 * capitals > 10 * length, MARKUP: marks > 0}
    return sum(bit * failed.astype(np.int32) for bit, failed in checks.items())


def judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document with the filters A to D that it fails; only the first of each text in a slice keeps its text."""
    for batch in batches:
        for part in slices(batch):
            trie, copy_of, firsts = TextTrie(), [], []
            for row, (text, ident) in enumerate(zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("id").to_pylist())):
                record = trie.record(text)
                if not record:
                    record[:] = ident, len(firsts)
                    firsts.append(row)
                elif ident < record[0]:
                    record[0], firsts[record[1]] = ident, row
                copy_of.append(record[1])
            texts = part.column("text").take(pa.array(firsts))
            places = np.full(part.num_rows, -1)
            places[firsts] = np.arange(len(firsts))
            columns = [part.column(c) for c in ("id", "text_key", "part")]
            columns += [pa.array(failures(texts)[copy_of]), texts.take(pa.array(places, mask=places < 0))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "part", "failed", "text"])


def first_of_each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, text_key`` of the smallest id of every text, from rows sorted by prefix."""

    def firsts(trie: TextTrie) -> pa.RecordBatch:
        found = [*trie.records()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in (0, 1)], ["id", "text_key"])

    trie, held, last = TextTrie(), 0, None
    for batch in batches:
        for prefix, text, *entry in zip(batch.column("prefix").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("id").to_pylist(), batch.column("text_key").to_pylist()):
            if prefix != last and held > PREFIX_CHARS:
                yield firsts(trie)
                trie, held = TextTrie(), 0
            last, held = prefix, held + len(text)
            record = trie.record(text)
            if not record or entry < record:
                record[:] = entry
    yield firsts(trie)


def with_prefix(records: DataFrame, most: int) -> DataFrame:
    """Add ``prefix``, the beginning of the text, longer where more than ``most`` characters share it."""
    length = FIRST_PREFIX
    rows = records.withColumn("prefix", F.left("text", F.lit(length)))
    while True:
        sizes = rows.groupBy("prefix").agg(F.sum(F.length("text")).alias("chars"), F.max(F.length("text")).alias("longest"))
        crowded = store(sizes.where((F.col("chars") > most) & (F.length("prefix") == length) & (F.col("longest") > length)).select("prefix", F.lit(True).alias("crowded")), "crowded-prefixes")
        if crowded.isEmpty():
            return rows
        length *= 8
        longer = F.when(F.col("crowded"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))
        rows = rows.join(crowded, "prefix", "left").withColumn("prefix", longer).drop("crowded")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, good, toxic, failed, n``: documents by language, label and set of failed filters."""
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part")
    ).withColumn("text_key", F.xxhash64("text"))
    judged = store(rows.mapInArrow(judge_texts, "id long, text_key long, part string, failed int, text string"), "judged-documents")
    texts = judged.where("text is not null").select("id", "text_key", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = with_prefix(texts, min(PREFIX_CHARS, int(chars * PREFIX_SHARE))).repartitionByRange("prefix").sortWithinPartitions("prefix")
    firsts = dealt.mapInArrow(first_of_each_text, "id long, text_key long").withColumn("is_first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    joined = judged.drop("text").join(firsts, ["id", "text_key"], "left").join(marks.where("good or toxic"), "id", "left")
    given = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    failed = F.when(F.col("is_first"), F.col("failed")).otherwise(F.col("failed") + COPY).alias("failed")
    return joined.groupBy("part", given("good"), given("toxic"), failed).agg(F.count(F.lit(1)).alias("n"))


def filter_orders(spark: SparkSession) -> DataFrame:
    """Every step of all orders of the filters: ``filter_order, step, own`` and the filters ``before`` it, as bits."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            rows.append((name, step, 1 << i, before))
            before |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, own int, before int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at its place in every order, per ``lang``.

    ``removed`` fail this filter and none before it, ``redundant`` fail it and
    an earlier one, ``kept`` fail none so far, ``unique_fails`` fail no other
    filter at all.  ``good_lost`` and ``toxic_lost`` are the removed documents
    labelled so.  ``shapley`` adds up what the filter removes over all orders.

    A NULL text is an empty one, a NULL language the part named by an empty
    string.  Repeated rows count each; rows that share the smallest id of a text
    are no copies of each other.  A NULL id is larger than any other.  A
    document with several labels has each mark that one of them gives it.
    Without documents the result is empty.
    """
    counts = failure_counts(docs, labels)
    own, before, failed, n = F.col("own"), F.col("before"), F.col("failed"), F.col("n")
    single = F.explode(F.array(*(F.lit(1 << i) for i in range(len(FILTERS))))).alias("own")
    steps = counts.select("*", single).select("*", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))).alias("before")).where(own.bitwiseAND(before) == 0)
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    total = lambda condition, value=n: F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")
    orders = len(list(permutations(FILTERS)))
    sums = steps.groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(failed == own).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        total(fails, n * F.expr(f"{orders} div greatest(bit_count(failed), 1)")).alias("shapley"),
    )
    return sums.join(F.broadcast(filter_orders(docs.sparkSession)), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all ``documents``, with their ``labels``."""
    return audit_filters(load(spark, root, "documents"), load(spark, root, "labels"))
