"""Lines that repeat across documents, exactly or with one edit.

Lines one edit apart agree outside one segment.  A line is cut into two segments
(edits plus one) and the differing one into two again, so each of its four
quarters in turn may hold the edit.  The index lists a line under its length and
the hash of all but one quarter; a line also probes the lists of lines one
character shorter, with its own quarter one character longer.  Only lists that
two different lines share are read again.  As the lines of a list agree outside
one quarter, only that part is kept and compared, with a banded bit-parallel
edit distance.

Lines of one template can fill a list by the million.  A long list is not
compared pair by pair: its parts are listed again by their own quarters while
they are long, and short parts meet under the text that one deleted character
leaves, where each is linked to the smallest line only.

Of every class of equal and near lines the first occurrence stays, by document
id, then line number.  Lines under ``LEAST_CHARS`` characters are left alone:
they repeat by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.columns import any_columns
from tablesmith.operators.components import components
from tablesmith.session import store
from tablesmith.sources.tables import load

LEAST_CHARS = 20
#: Most list keys or line ids that are sent to every task; more are joined by a shuffle.
SENT_ROWS = 1_000_000
#: Lists up to this long are compared pair by pair.
SHORT_LIST = 32
#: Longest part whose characters are left out one by one.
SHORT_PART = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Edit distance of two strings if it is at most ``limit``, else some larger number.

    Bit ``i`` of the state stands for the cell ``i - limit`` rows below the
    diagonal; it holds whether the cell is one more (``up``) or one less
    (``down``) than the cell above it.  The score follows the diagonal that
    ends in the last cell.
    """
    mask = 2 ** (2 * limit + 1) - 1
    flip = lambda x: F.lit(mask).cast("long") - x.bitwiseAND(mask)
    swap = F.length(a) < F.length(b)
    long, short = F.when(swap, b).otherwise(a), F.when(swap, a).otherwise(b)
    ahead = F.length(long) - F.length(short)

    def distance(tall: Column, wide: Column) -> Column:
        def equal(char: Column, j: Column) -> Column:
            bits = [F.when(F.try_element_at(tall, j + 1 - limit + i) == char, F.lit(2**i)).otherwise(0) if i >= limit
                    else F.when((j + 1 - limit + i > 0) & (F.get(tall, j - limit + i) == char), F.lit(2**i)).otherwise(0) for i in range(2 * limit + 1)]
            return sum(bits, F.lit(0)).cast("long")

        def step(s: Column, eq: Column) -> Column:
            up, down = s["up"], s["down"]
            same = ((eq.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(eq).bitwiseOR(down).bitwiseAND(mask)
            return let(same, lambda d: let(
                F.struct(down.bitwiseOR(flip(d.bitwiseOR(up))).alias("right"), d.bitwiseAND(up).alias("left"), F.shiftright(d, 1).alias("moved")),
                lambda h: F.struct(
                    h["left"].bitwiseOR(flip(h["moved"].bitwiseOR(h["right"]))).alias("up"),
                    h["moved"].bitwiseAND(h["right"]).alias("down"),
                    (s["score"] + F.when(d.bitwiseAND(F.element_at(F.array(*(F.lit(2 ** (limit + k)) for k in range(limit + 1))), ahead + 1)) == 0, 1).otherwise(0)).alias("score"),
                ),
            ))

        start = F.struct(F.lit(mask - (2**limit - 1)).cast("long").alias("up"), F.lit(0).cast("long").alias("down"), ahead.alias("score"))
        return F.aggregate(F.transform(wide, equal), start, step)["score"]

    chars = lambda x: F.filter(F.split(x, ""), lambda c: c != "")
    return F.when(ahead > limit, ahead).otherwise(let(F.struct(chars(long).alias("t"), chars(short).alias("w")), lambda p: distance(p["t"], p["w"])))


def list_entries(line: Column, within: tuple[Column, ...] = ()) -> tuple[Column, Column]:
    """Keys of the lists that hold a line and of those it probes for lines one character shorter, and its open part in each.

    ``within`` tells lines apart that may not meet.
    """
    n = F.length(line)
    keys, parts = [], []
    for length, longer in ((n, 0), (n - 1, 1)):
        for quarter in range(4):
            start, end = F.floor(length * quarter / 4).cast("int"), F.floor(length * (quarter + 1) / 4).cast("int") + longer
            keys.append(F.xxhash64(*within, length, F.lit(quarter), F.left(line, start), F.right(line, n - end)))
            parts.append(F.substring(line, start + 1, end - start))
    return F.array(*keys), F.array(*parts)


def text_key() -> Column:
    return F.xxhash64("text", F.length("text"))


def long_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, line_no, line, line_id`` of all lines that count."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return rows.where(F.length("line") >= LEAST_CHARS).withColumn("line_id", F.xxhash64("line"))


def only_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is in the stored one-column table ``keys``, sent to all tasks if it is small enough."""
    small = keys.count() <= SENT_ROWS
    return df.join(F.broadcast(keys) if small else keys, column, "left_semi")


def shared_lists(rows: DataFrame, line: Column, within: tuple[Column, ...] = ()) -> DataFrame:
    """``line_id, key, part`` of all lists that two different lines share."""
    keys, parts = list_entries(line, within)
    listed = rows.select("line_id", F.explode(keys).alias("key"))
    shared = listed.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low != high").select("key")
    entries = rows.select("line_id", F.inline(F.arrays_zip(keys.alias("key"), parts.alias("part"))))
    return store(only_in(entries, store(shared, "shared-lists"), "key").dropDuplicates(["line_id", "key"]), "listed-lines")


def linked_by_deletion(rows: DataFrame) -> DataFrame:
    """Candidates ``a, b, part_a, part_b`` of long lists with short parts; as many as the parts have characters.

    Parts that are equal but for one character all link to their smallest line,
    and a part links to the line that has it without one character.
    """
    one = F.struct("line_id", "part")
    rest = lambda i: F.xxhash64("key", F.concat(F.left("part", i), F.right("part", F.length("part") - i - 1)))
    cut = rows.where("part != ''").select("line_id", "part", F.posexplode(F.transform(F.sequence(F.lit(0), F.length("part") - 1), rest)).alias("at", "rest"))
    first = cut.groupBy("rest", "at").agg(F.min(one).alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    whole = rows.select(F.xxhash64("key", "part").alias("rest"), one.alias("a"))
    met = cut.join(first, ["rest", "at"]).select("a", one.alias("b")).unionAll(cut.join(whole, "rest").select("a", one.alias("b")))
    return met.select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b"), F.col("a.part").alias("part_a"), F.col("b.part").alias("part_b")).where("a != b")


def near_lines(lines: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between lines one edit apart that connect all such lines, ``a`` less than ``b``."""
    rows, found = shared_lists(lines, F.col("line")), []
    while True:
        sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max(F.length("part")).alias("longest")).where(F.col("n") > SHORT_LIST)
        crowded = store(sizes, "long-lists")
        short = rows.join(crowded, "key", "left_anti")
        a, b = (short.select("key", F.col("line_id").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab")
        found.append(a.join(b, "key").where("a < b").drop("key"))
        if crowded.isEmpty():
            break
        found.append(linked_by_deletion(rows.join(crowded.where(F.col("longest") <= SHORT_PART), "key", "left_semi")))
        open_ = rows.join(crowded.where(F.col("longest") > SHORT_PART), "key", "left_semi")
        if open_.isEmpty():
            break
        rows = shared_lists(open_, F.col("part"), (F.col("key"),))
    candidates = found[0].select("a", "b", "part_a", "part_b")
    for more in found[1:]:
        candidates = candidates.unionAll(more.select("a", "b", "part_a", "part_b"))
    close = F.abs(F.length("part_a") - F.length("part_b")) <= 1
    near = candidates.where(close).dropDuplicates(["a", "b"]).where(edit_distance(F.col("part_a"), F.col("part_b"), 1) <= 1)
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, dropped``: for each document, the numbers of its lines that occurred before."""
    lines = long_lines(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line_no")
    firsts = store(lines.groupBy("line_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "line-firsts")
    classes = store(components(near_lines(lines)), "line-classes")
    joined = firsts.join(classes, F.col("line_id") == F.col("node"), "left").where("n > 1 or component is not null")
    named = joined.select("line_id", "first", F.coalesce("component", "line_id").alias("class"))
    keep = named.groupBy("class").agg(F.min("first").alias("kept"))
    repeated = store(named.join(keep, "class").select("line_id", "kept"), "repeated-lines")
    small = repeated.count() <= SENT_ROWS
    again = lines.drop("line").join(F.broadcast(repeated) if small else repeated, "line_id").where(place != F.col("kept"))
    return again.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents without their repeated lines, plus ``n_dropped``.

    A NULL text stays NULL.  Rows equal in id and text are one document.  If
    there is an ``n_chars`` column it follows the new text.
    """
    dropped = store(repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("dropped").alias("_dropped")), "dropped-lines")
    rows = docs.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept)
    columns = {c: F.col(c) for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(v.alias(c) for c, v in columns.items()), F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"))


@any_columns
def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that occurred before; those of which nothing is left go."""
    rows = drop_repeated_lines(docs)
    return rows.where("n_dropped = 0 or trim(text) != ''").drop("n_dropped")


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document in ``documents`` repeat earlier ones, and which.

    A NULL text has no lines: ``n_lines`` is NULL and ``n_dropped`` 0.
    """
    docs = load(spark, root, "documents")
    found = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "dropped")
    rows = docs.select("doc_id", text_key().alias("text_key"), F.size(F.split("text", "\n")).alias("n_lines"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    return joined.select("doc_id", "n_lines", F.size(dropped).alias("n_dropped"), dropped.alias("dropped_lines"))
