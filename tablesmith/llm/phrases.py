"""Collocations: phrases of two or three words that occur together more often than apart.

Phrases are mined after Toivonen.  A sample of the documents proposes phrases.
A pass over all documents counts their border: phrases that were not proposed,
but whose shorter parts were.  Border phrases that turn out frequent join the
proposals, and another pass counts the border that they open up, until no
frequent phrase is left outside.  The last pass counts all proposals exactly.

The border is large and hardly any of it is frequent, so it is counted by
64-bit hashes.  Tasks look proposals up in a bit field of fixed size.  Phrases
that share a hash or a bit with others can only be counted needlessly, never
missed or miscounted, as the last pass counts the texts of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.source_mix import size_band, whole
from tablesmith.llm.text import flat_bytes, slices
from tablesmith.session import store
from tablesmith.sources.tables import load

#: Fewest occurrences of a phrase.
LEAST = 10
#: One document in so many is in the sample.
SAMPLE_SHARE = 8
#: Phrases returned for each language.
BEST = 2000
#: Share of its occurrences, in percent, from which a phrase inside a longer one is left out.
COVERED_PERCENT = 50
#: Bits of the field that holds the proposals (16 MB).
FIELD_BITS = 2**27
SLICE_BYTES = 6_000_000

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
KIND = np.zeros(256, np.uint8)
KIND[list(BLANKS)], KIND[list(BREAKS)] = 1, 2
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def words_in_pieces(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lower-cased words, the text each is from, and whether the next word follows in the same piece."""
    flat, offsets = flat_bytes(text)
    kind = KIND[flat]
    inside = kind == 0
    opens = np.zeros(len(flat) + 1, bool)
    opens[offsets] = True
    starts = np.flatnonzero(inside & (opens[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (opens[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    places = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(LOWER[flat[inside]]))
    owner = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(kind == 2)[starts] if len(starts) else starts
    return words, owner, np.append((owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1]), False)[: len(starts)]


def word_marks(langs: list[str], words: list[str]) -> np.ndarray:
    """A 64-bit hash of every word in its language."""
    seeds = {lang: xxhash.xxh32_intdigest(lang) for lang in set(langs)}
    return np.fromiter((xxhash.xxh64_intdigest(w, seeds[lang]) for lang, w in zip(langs, words)), np.uint64, len(words))


def pair_marks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def is_set(field: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = marks & np.uint64(FIELD_BITS - 1)
    return (field[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    return np.asarray(coded.dictionary), np.asarray(coded.indices)


class Phrases:
    """The phrases of a slice of texts: where those of one to three words begin, and their hashes."""

    def __init__(self, part: pa.RecordBatch):
        words, owner, joined = words_in_pieces(part.column("text"))
        coded, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
        n_words = max(len(coded.dictionary), 1)
        keys, self.word = distinct(np.asarray(langs.indices, np.int64)[owner] * n_words + np.asarray(coded.indices))
        self.langs, self.lang_of = langs.dictionary, keys // n_words
        self.names = coded.dictionary.take(pa.array(keys % n_words))
        self.word_marks = word_marks(self.langs.take(pa.array(self.lang_of)).to_pylist(), self.names.to_pylist())
        self.pairs = np.flatnonzero(joined)
        self.triples = np.flatnonzero(joined[:-1] & joined[1:])
        single = self.word_marks[self.word]
        self.marks = {1: single, 2: np.zeros(len(single), np.uint64), 3: np.zeros(len(single), np.uint64)}
        self.marks[2][self.pairs] = pair_marks(single[self.pairs], single[self.pairs + 1])
        self.marks[3][self.triples] = pair_marks(self.marks[2][self.triples], single[self.triples + 2])

    def border(self, known: np.ndarray) -> dict[int, np.ndarray]:
        """Where phrases begin whose parts are known, by number of words."""
        seen = {k: is_set(known, self.marks[k]) for k in (1, 2)}
        pairs = self.pairs[seen[1][self.pairs] & seen[1][self.pairs + 1]]
        return {1: np.arange(len(self.word)), 2: pairs, 3: self.triples[seen[2][self.triples] & seen[2][self.triples + 1]]}


def by_slice(docs: DataFrame, count, schema: str) -> DataFrame:
    """``count`` applied to slices of ``lang, text`` with a few megabytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                yield from count(Phrases(part))

    return docs.mapInArrow(run, schema)


def frequent_marks(docs: DataFrame, least: int, known=None, counted=None) -> DataFrame:
    """``slot, bits, words``: frequent phrases outside ``known`` as 64-bit parts of the bit field.

    Without ``known`` all phrases are counted, with it only its border, less
    that of ``counted``, an earlier state of it.
    """

    def count(found: Phrases) -> Iterator[pa.RecordBatch]:
        places = {1: slice(None), 2: found.pairs, 3: found.triples} if known is None else found.border(known.value)
        before = found.border(counted.value) if counted is not None else {}
        for k, at in places.items():
            marks = found.marks[k]
            if k in before:
                old = np.zeros(len(marks), bool)
                old[before[k]] = True
                at = at[~old[at]]
            marks = marks[at]
            if known is not None:
                marks = marks[~is_set(known.value, marks)]
            keys, index = distinct(marks.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), k, np.int32)), pa.array(keys), pa.array(np.bincount(index, minlength=len(keys)))], ["words", "mark", "n"])

    totals = by_slice(docs, count, "words int, mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"), F.min("words").alias("words"))
    place = F.col("mark").bitwiseAND(FIELD_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    return totals.where(F.col("n") >= least).groupBy(F.shiftright(place, 6).alias("slot")).agg(F.bit_or(bit).alias("bits"), F.min("words").alias("words"))


def count_known(docs: DataFrame, known) -> DataFrame:
    """``lang, words, phrase, n`` of all single words and all known phrases; ``words`` = 0 counts a language's words."""

    def count(found: Phrases) -> Iterator[pa.RecordBatch]:
        def rows(size: int, lang: np.ndarray, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            columns = [found.langs.take(pa.array(lang)), pa.array(np.full(len(n), size, np.int32)), phrase, pa.array(n.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])

        n = np.bincount(found.word, minlength=len(found.names))
        yield rows(1, found.lang_of, found.names, n)
        all_langs = np.arange(len(found.langs))
        yield rows(0, all_langs, pa.array([""] * len(all_langs), pa.string()), np.bincount(found.lang_of, weights=n, minlength=len(all_langs)))
        for k, places in ((2, found.pairs), (3, found.triples)):
            places = places[is_set(known.value, found.marks[k][places])]
            pairs, key = distinct(found.word[places].astype(np.int64) * len(found.names) + found.word[places + 1])
            parts = [pairs // len(found.names), pairs % len(found.names)]
            if k == 3:
                triples, key = distinct(key.astype(np.int64) * len(found.names) + found.word[places + 2])
                parts = [*(p[triples // len(found.names)] for p in parts), triples % len(found.names)]
            phrase = pc.binary_join_element_wise(*(found.names.take(pa.array(p)) for p in parts), " ")
            yield rows(k, found.lang_of[parts[0]], phrase, np.bincount(key, minlength=len(parts[0])))

    return by_slice(docs, count, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """``lang, words, phrase, n`` of every phrase with ``least`` occurrences, and each language's words in all (``words`` = 0)."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("mark"))
    texts, sample = rows.select("lang", "text"), rows.where(F.pmod("mark", F.lit(sample_share)) == 0).select("lang", "text")

    def joined(field: np.ndarray, found: pa.Table):
        field = field.copy()
        field.view(np.uint64)[np.asarray(found["slot"])] |= np.asarray(found["bits"]).view(np.uint64)
        return docs.sparkSession.sparkContext.broadcast(field)

    known, counted = joined(np.zeros(FIELD_BITS // 8, np.uint8), frequent_marks(sample, -(-least // sample_share)).toArrow()), None
    while True:
        missed = frequent_marks(texts, least, known, counted).toArrow()
        known, counted = joined(known.value, missed), known
        if not (np.asarray(missed["words"]) < 3).any():
            return count_known(texts, known).where((F.col("n") >= least) | (F.col("words") == 0))


def best_of_each(rows: DataFrame, key: str, score: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of every ``key`` and their ``rank``, by ``order``, which starts with the highest ``score``.

    Rows are counted by score band first, and only bands that can reach the
    first places are ranked, in parts and then together.
    """
    banded = rows.withColumn("band", size_band(F.col(score)))
    above = Window.partitionBy(key).orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy(key, "band").count().withColumn("above", F.coalesce(F.sum("count").over(above), F.lit(0))).where(F.col("above") < most)
    left = banded.join(bands.select(key, "band"), [key, "band"]).drop("band").withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(64)))
    for keys in ([key, "part"], [key]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return left.drop("part")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, covered: int = COVERED_PERCENT) -> DataFrame:
    """The best phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the
    lowest score, ``n`` all words of the language.  The score is a million times
    ``a * a / (l * r)``, rounded down.  A phrase is left out if a longer frequent
    one holds it in ``covered`` percent of its occurrences or more.

    A NULL text is empty, a NULL language is ``und``.  Repeated rows count each.
    Punctuation and line ends part phrases.  An empty table gives no phrases.
    """
    counts = store(frequent_phrases(docs, least), "frequent-phrases")
    phrase, a = F.col("phrase"), F.col("a")
    candidates = counts.where("words >= 2").withColumnRenamed("n", "a")
    start, end = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
    longer = candidates.where("words = 3").select("lang", F.explode(F.array(start, end)).alias("phrase"), F.col("a").alias("inside"))
    holders = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    free = candidates.join(holders, ["lang", "phrase"], "left").where((100 * F.coalesce("inside", F.lit(0)) < covered * a))

    cut = lambda k, first, rest: F.struct(F.lit(k).alias("cut"), first.alias("first"), rest.alias("rest"))
    word, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    cuts = F.when(F.col("words") == 2, F.array(cut(1, word, last))).otherwise(F.array(cut(1, word, end), cut(2, start, last)))
    cut_up = free.select("lang", "phrase", "a", F.inline(cuts))
    parts = counts.where("words in (1, 2)")
    scored = cut_up.join(parts.select("lang", phrase.alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        parts.select("lang", phrase.alias("rest"), F.col("n").alias("r")), ["lang", "rest"]
    )
    scored = scored.withColumns({"up": whole(a) * whole(a) * 1_000_000, "down": whole(F.col("l")) * whole(F.col("r"))}).withColumn("score", F.expr("div(up, down)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("x")).select("lang", "phrase", "a", "x.l", "x.r", "x.score")
    ranked = best_of_each(store(lowest, "phrase-scores"), "lang", "score", [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    return ranked.join(counts.where("words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(load(spark, root, "documents"))
