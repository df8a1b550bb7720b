"""Log-likelihood of whole documents under a recurrent language model of the corpus.

1. Every word of the training documents is counted.
2. Shards of the training documents train copies of the model side by side.
   The copies are averaged, weighted by their words, and the next, larger round
   of shards goes on from there; every text is read once.
3. Every document is scored from its first word to its end.

The ``MEMBERS`` most frequent words are symbols of the model.  All other words
belong to one of ``TAIL_CLASSES`` classes by their last two characters: the model
predicts the class, and the word's count its share of it.  Tasks hold the
counts of the ``HEAD_WORDS`` most frequent words; rarer ones are looked up by a
join, so the vocabulary may have any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import recurrent_model as model
from tablesmith.llm.text import lower_words, slices, with_ends
from tablesmith.session import store
from tablesmith.sources.tables import load

HEAD_WORDS = 200_000
MEMBERS = 2_048
MEMBER_CLASSES = 32
TAIL_CLASSES = 32
SCORE_BYTES = 20_000_000
ROUNDS = 4
#: Words from which one copy of the weights learns before the copies are averaged.
SHARD_WORDS = 1_000_000
#: The end of a document counts as a word; no other word is empty.
END = ""


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id; those without one are learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def tail_class(word: Column) -> Column:
    return (F.crc32(F.right(word, F.lit(2)).cast("binary")) % TAIL_CLASSES).cast("int")


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the ends of documents included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=SCORE_BYTES):
                words = lower_words(piece.column("text"))[0].dictionary_encode()
                n = np.bincount(np.asarray(words.indices), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n, pa.int64())], ["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([piece.num_rows], pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The head of the word counts and how words become model symbols."""

    def __init__(self, head: pa.Table, tail_words: np.ndarray, tail_counts: np.ndarray, words: int, distinct: int):
        self.words, self.n = head["word"].combine_chunks(), np.asarray(head["n"], dtype=np.int64)
        self.total, self.distinct = words, distinct
        members = min(MEMBERS, len(self.n))
        mass = np.cumsum(self.n[:members]) / max(self.n[:members].sum(), 1)
        edges = np.unique(np.concatenate([np.searchsorted(mass, np.arange(MEMBER_CLASSES) / MEMBER_CLASSES), [members]]))
        self.shape = model.Shape(edges, TAIL_CLASSES)
        suffixes = pc.utf8_slice_codeunits(self.words, -2).dictionary_encode()
        own = np.array([zlib.crc32(s.encode()) % TAIL_CLASSES for s in suffixes.dictionary.to_pylist()], dtype=np.int64)
        self.symbols = np.where(np.arange(len(self.n)) < members, np.arange(len(self.n)), members + own[np.asarray(suffixes.indices)])
        self.tail_total = tail_counts + 0.5 * (tail_words + 1)
        within = np.log10((self.n + 0.5) / self.tail_total[np.maximum(self.symbols - members, 0)])
        self.within = np.where(self.symbols < members, 0.0, within)
        self.base = np.log10((self.n + 0.5) / (words + 0.5 * (distinct + 1)))
        self.counts = np.concatenate([self.n[:members], tail_counts])

    def read(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Head numbers (-1: not in the head), symbols and lengths of the texts with their ends, and the words outside the head."""
        words, lengths = lower_words(text)
        coded = words.dictionary_encode()
        known = np.asarray(pc.fill_null(pc.index_in(coded.dictionary, value_set=self.words), -1), dtype=np.int64)
        symbols = self.symbols[known] if len(self.n) else known.copy()
        new = np.flatnonzero(known < 0)
        symbols[new] = [self.shape.members + zlib.crc32(w[-2:].encode()) % TAIL_CLASSES for w in coded.dictionary.take(pa.array(new)).to_pylist()]
        index = np.asarray(coded.indices)
        end = pc.index(self.words, END).as_py()
        end_symbol = self.symbols[end] if end >= 0 else self.shape.members + zlib.crc32(b"") % TAIL_CLASSES
        outside = words.filter(pa.array(known[index] < 0))
        return with_ends(known[index], lengths, end), with_ends(symbols[index], lengths, end_symbol), lengths + 1, outside


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Fetch the head of the stored word counts, and the totals of each tail class."""
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    by_class = np.zeros((2, TAIL_CLASSES))
    for k, words, n in counts.groupBy(tail_class(F.col("word"))).agg(F.count(F.lit(1)), F.sum("n")).collect():
        by_class[:, k] = words, n
    for word, n in zip(head["word"][:MEMBERS].to_pylist(), head["n"][:MEMBERS].to_pylist()):
        by_class[:, zlib.crc32(word[-2:].encode()) % TAIL_CLASSES] -= 1, n
    return Vocabulary(head, *by_class, *totals)


def average(models: DataFrame) -> DataFrame:
    """One row for each partition: the sum of its models and of their weights."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0.0
        for batch in batches:
            for part, weight in zip(batch.column("weights"), batch.column("n").to_pylist()):
                values = np.frombuffer(part.as_buffer(), np.float64)
                total, n = values if total is None else total + values, n + weight
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()], pa.binary())], ["n", "weights"])

    return models.mapInArrow(add, "n double, weights binary")


def train_model(docs: DataFrame, words: Vocabulary) -> dict[str, np.ndarray]:
    """Train on all texts, each read once, in ``ROUNDS`` rounds of twice the size each.

    A round deals its texts to shards of about ``SHARD_WORDS`` words, each of
    which trains a copy of the weights that the round before ended with; the
    copies are averaged.  Rounds, shards and the order in them follow from the
    rows alone, so the model does not depend on how the table is partitioned.
    """
    w = model.new_weights(words.shape, words.counts)
    seen = {k: np.zeros_like(v) for k, v in w.items()}
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(words)
    share = 2**ROUNDS - 1
    rows = docs.select("text", F.xxhash64("doc_id", "text").alias("place"))
    for number in range(ROUNDS):
        start = context.broadcast((w, seen))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, (w, seen), n = shared.value, start.value, 0
            w, seen = ({k: v.copy() for k, v in values.items()} for values in (w, seen))
            for batch in batches:
                for piece in slices(batch.select(["text"])):
                    _, symbols, _, _ = words.read(piece.column("text"))
                    model.train(w, seen, words.shape, symbols, int(symbols[-1]))
                    n += len(symbols)
            if n:
                flat = np.concatenate([v.ravel() for values in (w, seen) for v in values.values()]).astype(np.float64) * n
                yield pa.RecordBatch.from_arrays([pa.array([float(n)]), pa.array([flat.tobytes()], pa.binary())], ["n", "weights"])

        part = F.pmod("place", F.lit(share))
        shards = max(1, round(words.total * 2**number / share / SHARD_WORDS))
        own = rows.where((part >= 2**number - 1) & (part < 2 ** (number + 1) - 1))
        dealt = own.repartitionById(shards, F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int")).sortWithinPartitions("place")
        parts = store(dealt.mapInArrow(fit, "n double, weights binary"), "shard-models")
        summed = average(average(parts.repartition(max(1, round(shards**0.5)))).repartition(1)).collect()
        if not summed:
            continue
        flat, at = np.frombuffer(summed[0].weights, np.float64) / summed[0].n, 0
        w, seen = dict(w), dict(seen)
        for values in (w, seen):
            for k, v in values.items():
                values[k] = flat[at : at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size
    return w


def score_documents(docs: DataFrame) -> DataFrame:
    """One row for each document with its log10 probabilities.

    ``score`` is the model's, ``base_score`` that of the words' counts alone.  A
    NULL text is an empty one and consists of its end.  Repeated rows are
    scored and returned each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    counts = store(count_words(rows.where(~F.col("held_out"))), "word-counts")
    words = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((words, train_model(rows.where(~F.col("held_out")), words)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, w = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in slices(batch, limit=SCORE_BYTES):
                known, symbols, lengths, outside = words.read(piece.column("text"))
                scores = model.score(w, words.shape, symbols, lengths) / np.log(10)
                doc, head = np.repeat(np.arange(len(lengths)), lengths), known >= 0
                add = lambda values: np.bincount(doc[head], values[known[head]], len(lengths))
                # An end outside the head happens only without training documents.
                rare = np.bincount(doc[~head], minlength=len(lengths)) - (known[np.cumsum(lengths) - 1] < 0)
                offsets = pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32))
                columns = [
                    pa.array(row + np.arange(len(lengths))), piece.column("doc_id"), piece.column("held_out"), pa.array(lengths),
                    pa.array(np.bincount(doc[head], minlength=len(lengths))), pa.array(add(words.base) if head.any() else np.zeros(len(lengths))),
                    pa.array(scores + (add(words.within) if head.any() else 0)), pa.ListArray.from_arrays(offsets, outside),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
                row += len(lengths)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    scored = store(rows.mapInArrow(score, schema), "scored-documents")
    tail = F.element_at(F.array(*(F.lit(float(t)) for t in words.tail_total)), tail_class(F.col("word")) + 1)
    n = F.coalesce("n", F.lit(0)) + 0.5
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("_known"), F.sum(F.log10(n / (words.total + 0.5 * (words.distinct + 1)))).alias("_base"), F.sum(F.log10(n / tail)).alias("_score"))
    )
    total = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", total("n_known", "_known"), F.lit(words.total).cast("long").alias("train_tokens"), total("base_score", "_base"), total("score", "_score")
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every row of ``documents`` under a model of four fifths of them."""
    return score_documents(load(spark, root, "documents"))
