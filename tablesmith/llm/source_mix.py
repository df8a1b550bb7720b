"""Mix documents from several sources towards target weights by systematic sampling.

Every source has a target in words, so each of its documents is expected to
occur ``target / source size`` times.  The expected copies are added up along
the source, one random offset for the source is added, and a document is taken
once for every whole number that the sum passes with it.  Documents stand in
order of size, so the words taken differ from the target by no more than about
the longest document.

No source is ever sorted in one task.  Its documents are counted by size band
and hash; sums over the bands, then over the hashes of a band, say how many
documents come before each small cell, and only a cell's rows are numbered.
All sums are whole numbers, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import store
from tablesmith.sources.tables import load

#: Relative weights of the sources in order of name, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the whole mix, in percent of all words there are.
MIX_PERCENT = 150
#: Most copies of one document.
MOST_COPIES = 2
#: Parts that the documents of one size band are dealt to.
CELLS = 256
SEED = 17

SOURCE = ["no_source", "source"]


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def size_band(size: Column) -> Column:
    """A number that grows with ``size`` and is shared by sizes within 1.6 % of each other."""
    bits = F.length(F.bin(size))
    return (bits * 64 + F.call_function("shiftright", size, F.greatest(bits - 7, F.lit(0)))).cast("int")


def whole(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def source_targets(sources: DataFrame, weights: Sequence[int], percent: int, most: int) -> DataFrame:
    """Add ``target`` in words and the expected copies of a document, ``up / down``, to one row per source.

    The sources share ``percent`` of all words by weight.  A share above
    ``most`` times the source's words is cut to that, and the others share the
    rest by weight.  Cuts hit sources with few words for their weight first,
    so one pass in that order finds them all.
    """
    order = F.row_number().over(Window.orderBy(*SOURCE)) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*(F.lit(w) for w in weights)), order % len(weights) + 1).cast("long"))
    everyone = Window.partitionBy()
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), *SOURCE)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    budget = whole(F.sum("source_size").over(everyone)) * percent
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * (100 * most)
    waiting = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    is_cut = whole(F.col("source_size") * (100 * most)) * waiting <= (budget - full) * F.col("weight")
    marked = weighted.withColumn("budget", budget).withColumn("is_cut", is_cut)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("is_cut"), F.col("source_size"))).over(everyone), F.lit(0)) * (100 * most)
    sharing = F.sum(F.when(~F.col("is_cut"), F.col("weight"))).over(everyone)
    share = whole(left * F.col("weight"))
    return marked.select(
        *SOURCE,
        "source_size",
        F.when(F.col("is_cut"), F.col("source_size") * float(most)).otherwise(share.cast("double") / (sharing * 100)).alias("target"),
        F.when(F.col("is_cut"), whole(F.lit(most))).otherwise(share).alias("up"),
        F.when(F.col("is_cut"), whole(F.lit(1))).otherwise(whole(sharing * 100) * F.col("source_size")).alias("down"),
    )


def planned_copies(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    weights: Sequence[int] = WEIGHTS,
    percent: int = MIX_PERCENT,
    most: int = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document: ``doc, size, source_size, target, copies``.

    ``doc`` holds the columns named in ``keep``, all by default, so no column
    name can clash.  ``size`` counts the words of ``text`` (0 for NULL).  A
    NULL ``source`` is a source of its own, the last in order.  Documents
    without words are taken like others of their source, and not at all where
    the whole source has no words.  Every repeated row counts on its own.  An
    empty table gives an empty plan.
    """
    columns = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    rows = docs.select(
        F.struct(*columns).alias("doc"),
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("mark"),
    )
    rows = store(rows, "document-sizes").withColumns({"band": size_band(F.col("size")), "cell": F.pmod("mark", F.lit(CELLS)).cast("int")})
    band, cell = [*SOURCE, "band"], [*SOURCE, "band", "cell"]
    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    bands = cells.groupBy(*band).agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = source_targets(bands.groupBy(*SOURCE).agg(F.sum("words").alias("source_size")), weights, percent, most)

    def ahead(keys: list[str], order: str) -> Column:
        """Documents of the groups before this one."""
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    placed_bands = bands.select(*band, ahead(SOURCE, "band").alias("band_start")).join(targets, SOURCE)
    placed = cells.select(*cell, ahead(band, "cell").alias("cell_start")).join(placed_bands, band)
    number = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "mark"))
    offset = F.expr("div(down * {}, 1048576)".format("cast(pmod(xxhash64(no_source, source, {}), 1048576) as decimal(7,0))".format(int(seed))))
    numbered = rows.join(placed, cell).withColumns({"place": whole(F.col("band_start") + F.col("cell_start") + number), "offset": offset.cast("decimal(38,0)")})
    copies = F.expr("div(offset + place * up, down) - div(offset + (place - 1) * up, down)")
    return numbered.select("doc", "size", "source_size", "target", F.when(F.col("source_size") == 0, 0).otherwise(copies).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``planned_copies`` says."""
    taken = planned_copies(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Size of every row of ``documents``, its source's size and target, and the words that the mix takes of it."""
    plan = planned_copies(load(spark, root, "documents"), keep=["doc_id"])
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
