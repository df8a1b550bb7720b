"""Jobs that treat members as customers: one standard form, one person, their value and their rights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.scalars import row_sum
from tablesmith.operators.components import components
from tablesmith.operators.dedup import latest_per_key
from tablesmith.operators.events import is_json_object
from tablesmith.operators.matching import normalised_email
from tablesmith.operators.ranking import ranks
from tablesmith.plans.members import CONTACT_COLUMNS, MEMBER_SCD2_HISTORY_SQL, member_scd2_history
from tablesmith.session import new_work_dir, store
from tablesmith.sources.tables import load
from tablesmith.sources.writers import publish_together

#: Texts that stand for "no value", compared without regard to case.
PLACEHOLDERS = ("", "unknown", "n/a", "none")
BLANKS = " \t\n\x0b\f\r"


def ten_digits(phone: Column) -> Column:
    """The ten digits of a phone number, with or without a leading 1; NULL for anything else."""
    return F.nullif(F.regexp_extract(F.regexp_replace(phone, "[^0-9]", ""), r"^1?([0-9]{10})$", 1), F.lit(""))


def member_standard_contacts(spark: SparkSession, root: str, placeholders: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Members with contacts in one standard form; running it on its own output changes nothing."""

    def text(column: str) -> Column:
        value = F.regexp_replace(F.btrim(column, F.lit(BLANKS)), r"[\x20\x09-\x0D]+", " ") if column == "full_name" else F.btrim(column, F.lit(BLANKS))
        return F.when(~F.lower(value).isin(*placeholders), value)

    email = F.lower(text("email"))
    return load(spark, root, "members").select(
        "member_id",
        text("full_name").alias("full_name"),
        F.when(email.rlike("^[^@]+@[^@]+$"), email).alias("email"),
        F.concat(F.lit("+1"), ten_digits(text("phone"))).alias("phone"),
        F.upper(text("country")).alias("country"),
        F.lower(text("segment")).alias("segment"),
    )


MEMBER_STANDARD_CONTACTS_SQL = r"""
WITH b AS (SELECT member_id, trim(full_name, e' \t\n\x0b\f\r') AS full_name, trim(email, e' \t\n\x0b\f\r') AS email,
  trim(phone, e' \t\n\x0b\f\r') AS phone, trim(country, e' \t\n\x0b\f\r') AS country, trim(segment, e' \t\n\x0b\f\r') AS segment FROM members),
p AS (SELECT member_id,
  CASE WHEN lower(full_name) NOT IN ('', 'unknown', 'n/a', 'none') THEN regexp_replace(full_name, '[\x20\x09-\x0D]+', ' ', 'g') END AS full_name,
  CASE WHEN lower(email) NOT IN ('', 'unknown', 'n/a', 'none') THEN lower(email) END AS email,
  regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
  CASE WHEN lower(country) NOT IN ('', 'unknown', 'n/a', 'none') THEN upper(country) END AS country,
  CASE WHEN lower(segment) NOT IN ('', 'unknown', 'n/a', 'none') THEN lower(segment) END AS segment FROM b)
SELECT member_id, full_name,
  CASE WHEN len(string_split(email, '@')) = 2 AND NOT starts_with(email, '@') AND NOT ends_with(email, '@') THEN email END AS email,
  CASE WHEN length(digits) = 10 OR (length(digits) = 11 AND starts_with(digits, '1')) THEN '+1' || right(digits, 10) END AS phone,
  country, segment
FROM p
"""


def member_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Persons: members connected by a shared email or phone number, directly or through others.

    Everyone who shares a contact is linked to the smallest member with it, so
    a contact gives as many links as it has members, not a link for each pair.
    """
    members = load(spark, root, "members")
    email = normalised_email()
    contacts = members.select(
        "member_id",
        F.explode(F.array(F.when(email.contains("@"), email), F.concat(F.lit("+"), ten_digits(F.col("phone"))))).alias("contact"),
    ).where("contact is not null")
    first = contacts.groupBy("contact").agg(F.min("member_id").alias("first"), F.max("member_id").alias("last")).where("first < last")
    links = contacts.join(first, "contact").select(F.col("member_id").alias("a"), F.col("first").alias("b"))
    persons = store(components(links), "persons")
    named = members.select("member_id").join(persons, F.col("member_id") == F.col("node"), "left")
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return named.join(sizes, "component", "left").select(
        "member_id", F.coalesce("component", "member_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).alias("accounts")
    )


MEMBER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE d AS (SELECT member_id, lower(trim(email)) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM members),
c AS (SELECT member_id, email AS contact FROM d WHERE contains(email, '@')
  UNION SELECT member_id, right(digits, 10) FROM d WHERE length(digits) = 10 OR (length(digits) = 11 AND starts_with(digits, '1'))),
l AS (SELECT DISTINCT x.member_id AS a, y.member_id AS b FROM c x JOIN c y USING (contact)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT member_id, coalesce(min(b), member_id) AS person_id, greatest(count(b), 1) AS accounts
FROM members LEFT JOIN r ON member_id = a GROUP BY member_id
"""


def member_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of every buyer, each scored from 1 to 5 by its place among all buyers."""
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "status", "member_id", "purchased_at", "unit_price", "quantity")]
    current = latest_per_key(load(spark, root, "purchases"), ["purchase_id"], order)
    buyers = (
        current.where("status != 'cancelled' and member_id is not null")
        .groupBy("member_id")
        .agg(
            F.max("purchased_at").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).cast("decimal(31,2)").alias("monetary"),
        )
    )
    # Three rankings read the buyers, so their purchases are added up once.
    scored = store(buyers.withColumn("_recent", F.unix_micros("last_purchase")), "buyers")
    n = scored.count()
    scores = {"recency_score": "_recent", "frequency_score": "frequency", "monetary_score": "monetary"}
    for score, value in scores.items():
        scored = ranks(scored, [], value, False, [F.col("member_id")], rank_out="_rank").drop("dense_rank", "row_number")
        scored = scored.withColumn(score, (1 + F.floor(5 * (F.col("_rank").cast("long") - 1) / F.lit(n))).cast("int")).drop("_rank")
    return scored.select(
        "member_id", "last_purchase", "frequency", "monetary", *scores, row_sum([F.col(c) for c in scores]).cast("int").alias("total_score")
    )


MEMBER_RFM_SCORES_SQL = """
WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
  member_id DESC NULLS LAST, purchased_at DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST) = 1),
m AS (SELECT member_id, max(purchased_at) AS last_purchase, count(*) AS frequency,
  CAST(coalesce(sum(unit_price * quantity), 0) AS DECIMAL(31,2)) AS monetary
  FROM cur WHERE status <> 'cancelled' AND member_id IS NOT NULL GROUP BY member_id),
s AS (SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score FROM m)
SELECT *, recency_score + frequency_score + monetary_score AS total_score FROM s
"""


def member_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Old and new values of the fields that changed with each new version of a member."""
    history = member_scd2_history(spark, root)
    versions = Window.partitionBy("member_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    both = history.withColumn("_old", F.lag(F.struct(*CONTACT_COLUMNS)).over(versions)).where("_old is not null")
    fields = F.array(*(
        F.struct(F.lit(c).alias("name"), F.col(f"_old.{c}").alias("old"), F.col(c).alias("new")) for c in CONTACT_COLUMNS
    ))
    changed = both.withColumn("_changed", F.filter(fields, lambda f: ~f["old"].eqNullSafe(f["new"]))).where("size(_changed) > 0")
    values = lambda side: F.map_from_arrays("_changed.name", f"_changed.{side}").alias(f"{side}_values")
    return changed.select("member_id", F.col("valid_from").alias("changed_at"), values("old"), values("new"))


MEMBER_FIELD_CHANGES_SQL = f"""
WITH h AS ({MEMBER_SCD2_HISTORY_SQL}),
f AS (SELECT member_id, valid_from, valid_to, unnest(['full_name', 'email', 'phone', 'country', 'segment']) AS name,
  unnest([full_name, email, phone, country, segment]) AS value FROM h),
c AS (SELECT *, lag(value) OVER w AS old, row_number() OVER w AS n FROM f
  WINDOW w AS (PARTITION BY member_id, name ORDER BY valid_from, valid_to NULLS LAST))
SELECT member_id, valid_from AS changed_at, map(list(name), list(old)) AS old_values, map(list(name), list(value)) AS new_values
FROM c WHERE n > 1 AND old IS DISTINCT FROM value GROUP BY member_id, valid_from
"""


def segment_revenue_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Monthly purchases and revenue by the segment that the buyer had at the time.

    A member has few versions, so they travel as one sorted list and every
    purchase meets one row: none is lost or counted twice.
    """
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "status", "member_id", "purchased_at", "unit_price", "quantity")]
    current = latest_per_key(load(spark, root, "purchases"), ["purchase_id"], order).where("status != 'cancelled' and member_id is not null")
    version = F.struct("valid_from", F.col("valid_to").isNull().alias("open"), "valid_to", "segment")
    versions = member_scd2_history(spark, root).groupBy("member_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    known = current.select("member_id", "purchased_at", (F.col("unit_price") * F.col("quantity")).alias("amount")).join(versions, "member_id", "left")
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("purchased_at"))
    named = lambda v: F.coalesce(v["segment"], F.lit("UNKNOWN"))
    then = named(F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("versions", F.lit(1))))
    now = named(F.try_element_at("versions", F.lit(-1)))
    rows = known.select(F.date_format("purchased_at", "yyyy-MM").alias("month"), then.alias("segment"), now.alias("now"), "amount")
    return rows.groupBy("month", "segment").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"),
        F.count_if(F.col("segment") != F.col("now")).alias("moved"),
    )


SEGMENT_REVENUE_AT_PURCHASE_SQL = f"""
WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
  member_id DESC NULLS LAST, purchased_at DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST) = 1),
h AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY member_id) AS is_first FROM ({MEMBER_SCD2_HISTORY_SQL})),
j AS (SELECT p.purchased_at, p.unit_price * p.quantity AS amount, coalesce(h.segment, 'UNKNOWN') AS segment, coalesce(n.segment, 'UNKNOWN') AS now
  FROM cur p LEFT JOIN h ON h.member_id = p.member_id AND (h.valid_to IS NULL OR p.purchased_at < h.valid_to) AND (h.is_first OR h.valid_from <= p.purchased_at)
  LEFT JOIN h n ON n.member_id = p.member_id AND n.is_current
  WHERE p.status <> 'cancelled' AND p.member_id IS NOT NULL)
SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS month, segment, count(*) AS purchases,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue, count(*) FILTER (WHERE segment <> now) AS moved
FROM j GROUP BY ALL
"""


def without_members(table: DataFrame, erased: DataFrame, keys: list[Column]) -> DataFrame:
    """Rows of ``table`` in which none of ``keys`` is one of the ``erased`` ids; a NULL key is nobody's."""
    for i, key in enumerate(keys):
        own = erased.select(F.col("member_id").cast("decimal(38,6)").alias("_erased"))
        table = table.withColumn("_key", key.cast("decimal(38,6)")).join(own, F.col("_key") == F.col("_erased"), "left_anti").drop("_key")
    return table


def erase_members(spark: SparkSession, root: str, erased: DataFrame, target: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Write all tables about members anew without the ``erased`` ones, and publish them together.

    Returns each table before and after.
    """
    text = F.col("value").cast("string")
    user = F.try_variant_get(F.try_parse_json(F.when(is_json_object(text), text)), "$.user_id", "variant")
    is_number = F.schema_of_variant(user).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    digits = F.col("key").cast("string")
    keys = {
        "members": [F.col("member_id")],
        "member_feed": [F.col("member_id")],
        "purchases": [F.col("member_id")],
        "activity": [F.col("user_id")],
        "scoring_samples": [F.col("member_id")],
        "inbound_messages": [
            F.when(digits.rlike("^(0|-?[1-9][0-9]{0,18})$"), digits),
            F.when(is_number, F.try_variant_get(user, "$", "decimal(38,6)")),
        ],
    }
    before = {name: load(spark, root, name) for name in keys}
    after = publish_together({name: without_members(before[name], erased, keys[name]) for name in keys}, target)
    return {name: (before[name], after[name]) for name in keys}


def member_erasure(spark: SparkSession, root: str, segment: str = "student") -> DataFrame:
    """Erase the members of one segment from every stored table and count what was removed."""
    erased = store(load(spark, root, "members").where(F.col("segment") == segment).select("member_id").distinct(), "erasure-requests")
    counts = None
    for name, tables in erase_members(spark, root, erased, new_work_dir(spark, "erased")).items():
        before, after = (t.agg(F.count(F.lit(1)).alias(c)) for t, c in zip(tables, ("rows_before", "rows_after")))
        row = before.crossJoin(after).select(
            F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_erased"), "rows_after"
        )
        counts = row if counts is None else counts.unionAll(row)
    return counts


MEMBER_ERASURE_SQL = """
WITH e AS (SELECT DISTINCT member_id FROM members WHERE segment = 'student'),
m AS (SELECT try_cast(decode(key) AS BIGINT) AS a,
  CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value)), '$.user_id') IN ('UBIGINT', 'BIGINT')
    THEN CAST(json_extract(try(decode(value)), '$.user_id') AS BIGINT) END AS b FROM inbound_messages),
c AS (
  SELECT 'members' AS table_name, count(*) AS n, count(*) FILTER (WHERE member_id IN (FROM e)) AS erased FROM members
  UNION ALL SELECT 'member_feed', count(*), count(*) FILTER (WHERE member_id IN (FROM e)) FROM member_feed
  UNION ALL SELECT 'purchases', count(*), count(*) FILTER (WHERE member_id IN (FROM e)) FROM purchases
  UNION ALL SELECT 'activity', count(*), count(*) FILTER (WHERE user_id IN (FROM e)) FROM activity
  UNION ALL SELECT 'scoring_samples', count(*), count(*) FILTER (WHERE member_id IN (FROM e)) FROM scoring_samples
  UNION ALL SELECT 'inbound_messages', count(*), count(*) FILTER (WHERE a IN (FROM e) OR b IN (FROM e)) FROM m)
SELECT table_name, n AS rows_before, erased AS rows_erased, n - erased AS rows_after FROM c
"""
