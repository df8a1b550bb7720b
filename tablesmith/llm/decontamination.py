"""Benchmark questions in training documents, also when their values were changed.

A text is read in two forms: as plain lower-case words, and as a template in
which numbers, units behind numbers, and names (capitalised words inside a
sentence) are typed placeholders.  Every window of ``WINDOW`` words of a document
is looked up by hash among those of the benchmark, in both forms; an item with
fewer words is one window.

Overlapping windows at the same distance from the item form a passage.  It
counts if enough of its words are the item's own: ``LEAST_SHARE`` of the item, or
``LONG_PASSAGE`` words of a long item.  They must stand in a row, or all values of
the passage must correspond: a value that the question repeats has one and the
same counterpart in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.columns import any_columns
from tablesmith.session import store
from tablesmith.sources.tables import load

WINDOW = 8
#: Words of a template window that must not be placeholders.
LEAST_WORDS = 4
#: One or two words are in too many texts to tell an item.
SHORTEST_ITEM = 3
LEAST_SHARE = 0.5
LONG_PASSAGE = 11
#: Most benchmark windows that are sent to every task; more are joined by a shuffle.
SENT_ROWS = 1_000_000

UNITS = (
    "%(?!%)|mm|cm|m|km|in|ft|mi|mg|g|kg|lb|oz|ml|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|"
    "meters?|metres?|miles?|feet|inches|pounds?|dollars?|euros?|cents?|liters?|litres?|grams?|degrees?|percent"
)
NUMBER = r"\p{N}+(?:[.,]\p{N}+)*+"
#: A placeholder is its mark and the value: \u0001 for names, \u0002 for units; numbers keep their digits.
NAME_MARK, UNIT_MARK = "\u0001", "\u0002"


def slotted(text: Column) -> Column:
    """A text in lower case without punctuation, its words apart by one space, with names and units marked."""
    text = F.coalesce(text, F.lit(""))
    names = F.lower(F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:] )(\p{Lu}\p{Ll}+)", NAME_MARK + "$1"))
    marked = F.when(
        text.rlike(r"\p{N}"), F.regexp_replace(names, rf"({NUMBER}) ?({UNITS})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT_MARK}$2")
    ).otherwise(names)
    return F.trim(F.regexp_replace(marked, rf"(?:[^\p{{L}}\p{{N}}{NAME_MARK}{UNIT_MARK}.,]|(?<!\p{{N}})[.,]|[.,](?!\p{{N}}))+", " "))


def plain(slotted: str) -> Column:
    """The words of a slotted text without marks."""
    return F.split(F.translate(slotted, NAME_MARK + UNIT_MARK, ""), " ")


def template(slotted: str) -> Column:
    """The words of a slotted text with every value replaced by its type."""
    typed = F.regexp_replace(slotted, f"([{NAME_MARK}{UNIT_MARK}])[^ ]*+", "$1")
    return F.split(F.regexp_replace(typed, "(?<![^ ])[0-9][^ ]*+", "0"), " ")


def is_slot(word: Column) -> Column:
    return word.isin(NAME_MARK, UNIT_MARK, "0")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, item_key, item_plain, item_template`` of each different item that is long enough."""
    items = benchmark.where("item_id is not null").select("item_id", slotted(F.col("text")).alias("_text")).distinct()
    words = items.select("item_id", F.xxhash64("_text").alias("item_key"), plain("_text").alias("item_plain"), template("_text").alias("item_template"))
    return words.where(F.size("item_plain") >= SHORTEST_ITEM)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``hash, item_id, item_key, item_at, item_end`` of each window in both forms, templates only with enough literal words."""
    n = F.least(F.size("item_plain"), F.lit(WINDOW))
    found = items.withColumn("item_at", F.explode(F.sequence(F.lit(1), F.size("item_plain") - n + 1))).withColumn("item_end", F.col("item_at") + n)
    typed, words = (F.slice(c, F.col("item_at"), n) for c in ("item_template", "item_plain"))
    literal = F.size(F.filter(typed, lambda w: ~is_slot(w))) >= LEAST_WORDS
    hashes = F.array(F.xxhash64(words), F.when(literal, F.xxhash64(typed)))
    return found.select(F.explode(hashes).alias("hash"), "item_id", "item_key", "item_at", "item_end").where("hash is not null").distinct()


def text_key() -> Column:
    return F.xxhash64("text", F.length("text"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, n_windows`` for each document and benchmark item it holds.

    ``n_windows`` counts the windows of the longest passage.  NULL and empty
    texts hold nothing, and equal rows of a document are reported once.
    """
    items = store(benchmark_items(benchmark), "benchmark-items")
    index = store(benchmark_windows(items), "benchmark-windows")
    lengths = sorted({WINDOW} | {r.n for r in index.select((F.col("item_end") - F.col("item_at")).alias("n")).distinct().collect()})
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), slotted(F.col("text")).alias("_text"))
    words = texts.select("doc_id", "text_key", plain("_text").alias("_plain"), template("_text").alias("_template"))
    # At the end of a text a window is shorter; it then fits only items that are as short.
    hashes = F.array(*(F.xxhash64(F.slice(form, F.col("at"), n)) for n in lengths for form in ("_plain", "_template")))
    parts = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("_plain")))).select("doc_id", "text_key", "at", F.explode(hashes).alias("hash"))
    small = index.count() <= SENT_ROWS
    hits = parts.join(F.broadcast(index) if small else index, "hash").select("doc_id", "text_key", "item_id", "item_key", "item_at", "item_end", (F.col("at") - F.col("item_at")).alias("shift"))
    line = Window.partitionBy("doc_id", "text_key", "item_id", "item_key", "shift").orderBy("item_at")
    reach = F.lag("item_end").over(line)
    passages = store(
        hits.distinct()
        .withColumn("_new", F.when(reach >= F.col("item_at"), 0).otherwise(1))
        .withColumn("_passage", F.sum("_new").over(line))
        .groupBy("doc_id", "text_key", "item_id", "item_key", "shift", "_passage")
        .agg(F.min("item_at").alias("start"), F.max("item_end").alias("end"), F.count(F.lit(1)).alias("n_windows")),
        "benchmark-passages",
    )
    met = passages.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    read = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
        .join(met, same_text, "left_semi")
        .dropDuplicates(["doc_id", "text_key"])
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), slotted(F.col("text")).alias("_text"))
        .select("_id", "_key", plain("_text").alias("_plain"))
    )
    n = F.col("end") - F.col("start")
    pairs = F.arrays_zip(
        F.slice("item_plain", F.col("start"), n).alias("item"), F.slice("item_template", F.col("start"), n).alias("type"), F.slice("_plain", F.col("start") + F.col("shift"), n).alias("doc")
    )
    compared = passages.join(items, ["item_id", "item_key"]).join(read, same_text).withColumn("_pairs", pairs)
    values = F.array_distinct(F.transform(F.filter("_pairs", lambda p: is_slot(p["type"])), lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc"))))
    consistent = F.size(values) == F.size(F.array_distinct(F.transform(values, lambda p: p["item"])))
    same = F.size(F.filter("_pairs", lambda p: p["item"] == p["doc"]))
    in_a_row = F.array_max(F.transform(F.split(F.array_join(F.transform("_pairs", lambda p: F.when(p["item"] == p["doc"], "=").otherwise(" ")), ""), " "), F.length))
    enough = F.least(F.ceil(F.size("item_plain") * LEAST_SHARE), F.lit(LONG_PASSAGE))
    counted = compared.where((in_a_row >= enough) | (consistent & (same >= enough)))
    return counted.groupBy("doc_id", "text_key", "item_id").agg(F.max("n_windows").alias("n_windows"))


@any_columns
def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = store(contaminated(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "contaminated")
    return docs.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left_anti")


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the item."""
    return contaminated(load(spark, root, "documents"), load(spark, root, "benchmark")).drop("text_key")
