"""Personal data in texts: strict patterns, and candidates that boosted trees select.

Strict patterns find emails, IP addresses, card and phone numbers.  Generators
with higher recall also propose every number-like or address-like run, in a
wide and a narrow form that may overlap.  Gradient-boosted trees see a
candidate's format and the characters around it.  They learn from valid strict
matches and from runs that are surely harmless, such as dates and amounts.  All
other candidates are undecided and take no part in that; one is redacted too if
its score reaches the threshold that kept ``LEAST_PRECISION`` on held-out
decided candidates.

Everything runs as Spark expressions; trees and threshold come from all decided
candidates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import store
from tablesmith.sources.tables import load

KINDS = ("email", "ip", "card", "phone")

# A match starts at the start of its run of characters or where the last match ended, so no run is tried twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9])(?<![0-9][ -]))[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A number run goes on only to digits that no letter follows, so it always ends in a digit and may end before any character.
NUMBER_END = r"[0-9]++(?![\p{L}\p{N}])"
GENERATORS = {
    "wide": rf"(?<![\p{{L}}\p{{N}}])(?=[(]?[0-9][0-9 ().:/-]{{4}})[(]?{NUMBER_END}(?:[ ().:/-]++{NUMBER_END})*+",
    "narrow": rf"(?<![\p{{L}}\p{{N}}])(?=[0-9][0-9.-]{{5}}){NUMBER_END}(?:[.-]++{NUMBER_END})*+",
    "address": r"(?<!\S)[^\s@]{1,64}+@[^\s@]{3,255}+(?!\S)",
}
#: Shorter number runs are no candidates.
LEAST_RUN = 6
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

DAY, MONTH, YEAR, TIME = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}", r"[0-2]?[0-9]:[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
#: Whole candidates that are dates or times, decimal numbers, versions, or page addresses and versions with an "@".
HARMLESS = (
    rf"^[(]?(?:{YEAR}([./-]){MONTH}\1{DAY}|{DAY}([./-]){MONTH}\2{YEAR}|{MONTH}([./-]){DAY}\3{YEAR})(?: {TIME})?$",
    rf"^[(]?(?:{TIME}(?: ?- ?{TIME})?|{YEAR} ?- ?{YEAR})$",
    r"^[(]?(?:[0-9]+\.[0-9]{1,2}|[0-9]{1,2}\.[0-9]+|[0-9]{1,2}(?:\.[0-9]{1,2}){2})$",
    r"^(?:https?://[^@]*/@.*|[^@]*@[^\p{L}]*)$",
)
#: A card number by its groups; longer than any phone number.
CARD_GROUPS = r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4,7}$"

#: The threshold is looked for among so many steps of the score.
SCORE_STEPS = 1_000_000
LEAST_PRECISION = 0.98
FEATURES = ("n_chars", "n_digits", "n_groups", "n_dots", "n_marks", "has_parens", "has_at", "checks", "is_ip", "after_word", "before_word", "named")


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.array(*(F.lit(sum(divmod(2 * d, 10))) for d in range(10)))
    value = lambda d, i: F.when(i % 2 == 0, d).otherwise(F.element_at(doubled, d + 1))
    each = F.transform(F.split(F.reverse(number), "(?!$)"), lambda c, i: value(F.try_to_number(c, F.lit("9")).cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def is_valid(kind: Column, match: Column) -> Column:
    n = F.length(digits(match))
    return (
        F.when(kind == "ip", match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.when(n.between(13, 19), passes_luhn(digits(match))).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def is_harmless(match: Column, before: Column, after: Column) -> Column:
    """Whether a candidate without a strict match is surely no personal data."""
    amount = ~match.contains("@") & (before.rlike(r"[$€£¥] ?$") | after.rlike("^[%$€£¥]"))
    version = before.rlike(r"(?i)(?:(?<![\p{L}\p{N}])v[0-9.]*|version ?|release ?)$")
    no_card = match.rlike(CARD_GROUPS) & ~passes_luhn(digits(match))
    shaped = match.rlike(HARMLESS[0])
    for pattern in HARMLESS[1:]:
        shaped = shaped | match.rlike(pattern)
    return shaped | F.coalesce(amount, F.lit(False)) | F.coalesce(version, F.lit(False)) | no_card


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern and generator with its place and surroundings.

    ``row`` tells repeated rows apart.  Places are running sums over a row's
    matches, so a text may hold any number of them.
    """
    text = F.col("text")
    found = [
        F.when(text.rlike(needs), F.struct(F.lit(kind).alias("kind"), F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))
        for kind, pattern, needs in (
            *((k, p, "@" if k == "email" else r"\+[0-9]" if k == "phone" else "[0-9]") for k, p in PATTERNS.items()),
            *((k, p, "@" if k == "address" else "[0-9]") for k, p in GENERATORS.items()),
        )
    ]
    near = F.transform("one.between", lambda b: F.struct(F.length(b).alias("gap"), F.right(b, F.lit(16)).alias("before"), F.left(b, F.lit(1)).alias("start")))
    rows = docs.where(text.rlike("[0-9@]")).select("doc_id", text_key(), F.monotonically_increasing_id().alias("row"), F.array(*found).alias("all"))
    rows = rows.withColumn("one", F.explode("all"))
    steps = rows.where(F.size("one.found") > 0).select(
        "doc_id", "text_key", "row", "one.kind", F.posexplode(F.arrays_zip(near.alias("near"), F.col("one.found").alias("match"), F.slice(near, 2, F.size("one.found")).alias("next")))
    )
    ends = F.sum(F.col("col.near.gap") + F.coalesce(F.length("col.match"), F.lit(0))).over(Window.partitionBy("row", "kind").orderBy("pos"))
    return (
        steps.withColumn("end", ends)
        .where(F.col("col.match").isNotNull() & (~F.col("kind").isin("wide", "narrow") | (F.length("col.match") >= LEAST_RUN)))
        .select("doc_id", "text_key", "row", "kind", (F.col("end") - F.length("col.match")).alias("start"), "end", "col.match", "col.near.before", F.col("col.next.start").alias("after"))
    )


def text_key() -> Column:
    return F.xxhash64("text", F.length("text")).alias("text_key")


def with_features(candidates: DataFrame) -> DataFrame:
    match, number = F.col("match"), lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    long = F.length(digits(match)).between(13, 19)
    # The "+" that strict phone numbers have would give their labels away.
    before = F.regexp_replace("before", r"[+]$", "")
    return candidates.withColumns(
        {
            "n_chars": number(F.length(match)),
            "n_digits": number(F.length(digits(match))),
            "n_groups": number(F.size(F.split(match, "[^0-9]+"))),
            "n_dots": number(F.length(match) - F.length(F.replace(match, F.lit("."), F.lit("")))),
            "n_marks": number(F.length(F.regexp_replace(match, "[0-9 ]", ""))),
            "has_parens": number(match.contains("(")),
            "has_at": number(match.contains("@")),
            "checks": number(F.when(long, passes_luhn(digits(match))).otherwise(False)),
            "is_ip": number(is_valid(F.lit("ip"), match)),
            "after_word": number(before.rlike(r"[\p{L}\p{N}][ ]?$")),
            "before_word": number(F.col("after").rlike(r"^[\p{L}\p{N}]")),
            "named": number(before.rlike(r"(?i)(?:tel|phone|call|fax|mobile|card|visa|mail|contact|ip)\W*$")),
        }
    )


def selected(candidates: DataFrame) -> DataFrame | None:
    """The undecided candidates that the trees accept; None if there is nothing to learn from.

    ``decided`` is 1 for candidates that overlap a valid strict match, 0 for
    harmless ones and NULL for all others.
    """
    decided = store(with_features(candidates.where("decided is not null")).select("text_key", "decided", *FEATURES), "decided-candidates")
    counts = {r.decided: r.n for r in decided.groupBy("decided").agg(F.count(F.lit(1)).alias("n")).collect()}
    if min(counts.get(1.0, 0), counts.get(0.0, 0)) < 20:
        return None
    held = F.pmod(F.xxhash64("text_key"), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="decided", maxIter=12, maxDepth=4, maxBins=32, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(decided.where(~held))
    score = vector_to_array("probability")[1]
    order = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    scored = model.transform(decided.where(held)).select("decided", score.alias("score"))
    steps = scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(F.min("score").alias("score"), F.sum("decided").alias("right"), F.count(F.lit(1)).alias("n"))
    kept = steps.withColumn("precision", F.sum("right").over(order) / F.sum("n").over(order))
    threshold = kept.where(F.col("precision") >= LEAST_PRECISION).agg(F.min("score")).first()[0]
    if threshold is None:
        return None
    rest = with_features(candidates.where("decided is null"))
    return model.transform(rest).where(score >= max(threshold, 0.5)).select(*candidates.columns)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, row, kind, start, end, is_strict`` of all personal data, without overlaps inside a kind."""
    found = store(matches(docs), "pii-matches")
    strict = found.where(F.col("kind").isin(*KINDS)).where(is_valid(F.col("kind"), F.col("match")))
    places = strict.select("row", "start", "end", F.lit(True).alias("strict")).unionAll(
        found.where(~F.col("kind").isin(*KINDS)).select("row", "start", "end", F.lit(False)).distinct()
    )
    # A candidate overlaps a strict match if one that starts before its end reaches past its start.
    reach = Window.partitionBy("row").orderBy("at", "closes").rowsBetween(Window.unboundedPreceding, -1)
    edges = places.where("strict").select("row", F.col("start").alias("at"), F.lit(False).alias("closes"), "end", F.lit(None).cast("long").alias("own")).unionAll(
        places.where("not strict").select("row", (F.col("end") - 1).alias("at"), F.lit(True), F.lit(None).cast("long"), F.col("start"))
    )
    overlap = edges.withColumn("reach", F.max("end").over(reach)).where("closes").select(
        "row", F.col("own").alias("start"), (F.col("at") + 1).alias("end"), F.coalesce(F.col("reach") > F.col("own"), F.lit(False)).alias("overlaps")
    )
    decided = F.when(F.col("overlaps"), 1.0).when(is_harmless(F.col("match"), F.col("before"), F.col("after")), 0.0)
    proposed = found.where(~F.col("kind").isin(*KINDS)).dropDuplicates(["row", "start", "end"]).join(overlap.distinct(), ["row", "start", "end"])
    candidates = store(proposed.withColumn("decided", decided).drop("overlaps"), "pii-candidates")
    spans = strict.select("doc_id", "text_key", "row", "kind", "start", "end", F.lit(True).alias("is_strict"))
    extra = selected(candidates)
    if extra is None:
        return spans
    n = F.length(digits(F.col("match")))
    kind = F.when(F.col("match").contains("@"), "email").when(is_valid(F.lit("ip"), F.col("match")), "ip").when(n >= 13, "card").otherwise("phone")
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    alone = extra.withColumn("reach", F.max("end").over(earlier)).where("reach is null or reach <= start")
    return spans.unionAll(alone.select("doc_id", "text_key", "row", kind.alias("kind"), "start", "end", F.lit(False)))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest of the strict spans and all spans of personal data for every row of ``documents``."""
    return describe_spans(load(spark, root, "documents"))


def describe_spans(docs: DataFrame) -> DataFrame:
    """One row for each document; spans are ``kind:start:end`` in code points, by kind and then by start.

    A NULL or empty text has none.  Repeated rows stay repeated.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = personal_spans(docs).withColumn("span", F.struct(number.alias("number"), "start", "end", "kind", "is_strict"))
    listed = spans.groupBy("doc_id", "text_key", "row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    one = listed.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.any_value("spans").alias("spans"))
    rows = docs.select("doc_id", text_key()).join(one, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    all_spans = F.coalesce("spans", F.array().cast(one.schema["spans"].dataType))
    strict = F.filter(all_spans, lambda s: s["is_strict"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(strict, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return rows.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(all_spans).alias("spans"))
