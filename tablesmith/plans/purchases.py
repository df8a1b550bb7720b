"""Jobs over purchase change records.

``purchases`` holds one row per version of a purchase.  Most reports first
reduce it to the current version of each purchase (greatest ``updated_at``,
then greatest ``status``) and aggregate before any join, so the heavy member
(a few percent of all purchases) never meets the member table as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.dedup import current_purchases, latest_per_key
from tablesmith.operators.quality import describe
from tablesmith.operators.ranking import ranks
from tablesmith.operators.reshape import pivot_wide
from tablesmith.operators.sequence import running_sum
from tablesmith.sources.tables import load

CURRENT_PURCHASES_SQL = """
SELECT * FROM purchases
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
  member_id DESC NULLS LAST, sku DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST,
  quantity DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, purchased_at DESC NULLS LAST) = 1
"""


def _amount() -> F.Column:
    """unit_price x quantity as an exact decimal; NULL when quantity is NULL."""
    return F.col("unit_price") * F.col("quantity")


def purchase_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every purchase, all columns of the chosen row."""
    return current_purchases(load(spark, root, "purchases"))


PURCHASE_CURRENT_VERSION_SQL = CURRENT_PURCHASES_SQL

STATUSES = ["placed", "shipped", "delivered", "returned", "cancelled"]


def purchase_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current purchases per member (NULL is a group), counted by status in one pass."""
    cur = current_purchases(load(spark, root, "purchases"))
    returned = F.sum(F.when(F.col("status") == "returned", _amount()))
    return cur.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES],
        F.coalesce(returned, F.lit(0)).cast("double").alias("returned_value"),
    )


PURCHASE_STATUS_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL})
SELECT member_id, count(*) AS purchases,
  count(*) FILTER (WHERE status = 'placed') AS placed,
  count(*) FILTER (WHERE status = 'shipped') AS shipped,
  count(*) FILTER (WHERE status = 'delivered') AS delivered,
  count(*) FILTER (WHERE status = 'returned') AS returned,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  CAST(coalesce(sum(CASE WHEN status = 'returned' THEN unit_price * quantity END), 0) AS DOUBLE) AS returned_value
FROM cur GROUP BY member_id
"""

CHANNELS = ["web", "app", "store"]


def monthly_channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per month: purchase count and revenue for each channel."""
    cur = current_purchases(load(spark, root, "purchases"))
    cur = cur.where(F.col("channel").isNotNull()).select(
        F.date_format("purchased_at", "yyyy-MM").alias("month"), "channel", _amount().alias("amount")
    )
    wide = pivot_wide(
        cur, ["month"], "channel", CHANNELS,
        [F.count(F.lit(1)).alias("count"), F.sum("amount").cast("double").alias("revenue")],
    )
    cols = ["month"]
    for ch in CHANNELS:
        cols += [F.col(f"{ch}_count").cast("long").alias(f"{ch}_count"), F.col(f"{ch}_revenue")]
    return wide.select(*cols)


MONTHLY_CHANNEL_PIVOT_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL}),
m AS (SELECT strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS month, channel, unit_price * quantity AS amount
      FROM cur WHERE channel IS NOT NULL)
SELECT month,
  CASE WHEN count(*) FILTER (WHERE channel = 'web') > 0 THEN count(*) FILTER (WHERE channel = 'web') END AS web_count,
  CAST(sum(amount) FILTER (WHERE channel = 'web') AS DOUBLE) AS web_revenue,
  CASE WHEN count(*) FILTER (WHERE channel = 'app') > 0 THEN count(*) FILTER (WHERE channel = 'app') END AS app_count,
  CAST(sum(amount) FILTER (WHERE channel = 'app') AS DOUBLE) AS app_revenue,
  CASE WHEN count(*) FILTER (WHERE channel = 'store') > 0 THEN count(*) FILTER (WHERE channel = 'store') END AS store_count,
  CAST(sum(amount) FILTER (WHERE channel = 'store') AS DOUBLE) AS store_revenue
FROM m GROUP BY month
"""


def member_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    """Members ranked by total spend within their country (gapped, dense, unique)."""
    cur = current_purchases(load(spark, root, "purchases"))
    members = load(spark, root, "members")
    spend = (
        cur.where((F.col("status") != "cancelled") & F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.coalesce(F.sum(_amount()), F.lit(0)).cast("double").alias("spend"))
    )
    country = F.coalesce(F.upper(F.trim("country")), F.lit("UNKNOWN"))
    per_member = spend.join(members.select("member_id", country.alias("country")), "member_id")
    ranked = ranks(per_member, ["country"], "spend", True, [F.col("member_id").asc()])
    return ranked.select(
        "member_id", "country", "spend",
        F.col("rank").cast("int"), F.col("dense_rank").cast("int"), F.col("row_number").cast("int"),
    )


MEMBER_SPEND_RANK_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL}),
s AS (SELECT member_id, CAST(coalesce(sum(unit_price * quantity), 0) AS DOUBLE) AS spend
      FROM cur WHERE status <> 'cancelled' AND member_id IS NOT NULL GROUP BY member_id),
j AS (SELECT s.member_id, coalesce(upper(trim(m.country)), 'UNKNOWN') AS country, s.spend
      FROM s JOIN members m ON s.member_id = m.member_id)
SELECT member_id, country, spend,
  CAST(rank() OVER (PARTITION BY country ORDER BY spend DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY country ORDER BY spend DESC) AS INTEGER) AS dense_rank,
  CAST(row_number() OVER (PARTITION BY country ORDER BY spend DESC, member_id) AS INTEGER) AS row_number
FROM j
"""


def member_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each member's purchase amounts in time order."""
    cur = current_purchases(load(spark, root, "purchases")).where(F.col("member_id").isNotNull())
    rows = cur.select("member_id", "purchase_id", "purchased_at", _amount().alias("amount"))
    out = running_sum(
        rows, ["member_id"], [F.col("purchased_at").asc(), F.col("purchase_id").asc()],
        F.unix_micros("purchased_at"), "amount", "running_amount", position_out="seq",
    )
    return out.select(
        "member_id", "purchase_id", "purchased_at",
        F.col("amount").cast("double").alias("amount"),
        F.col("running_amount").cast("double").alias("running_amount"),
        F.col("seq").cast("int"),
    )


MEMBER_RUNNING_SPEND_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL})
SELECT member_id, purchase_id, purchased_at, CAST(unit_price * quantity AS DOUBLE) AS amount,
  CAST(sum(unit_price * quantity) OVER (PARTITION BY member_id ORDER BY purchased_at, purchase_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_amount,
  CAST(row_number() OVER (PARTITION BY member_id ORDER BY purchased_at, purchase_id) AS INTEGER) AS seq
FROM cur WHERE member_id IS NOT NULL
"""


def member_purchase_nest(spark: SparkSession, root: str) -> DataFrame:
    """Each member's current purchases as an ordered list of structs, plus categories bought.

    The list is the requested output, so a member's purchases necessarily
    end up in one row; ``collect_list`` still combines map-side.
    """
    cur = current_purchases(load(spark, root, "purchases")).where(F.col("member_id").isNotNull())
    item = F.struct("purchased_at", "purchase_id", "sku", "status")
    nested = cur.groupBy("member_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.array_sort(F.collect_set(F.lower(F.trim("category")))).alias("categories"),
    )
    purchases = F.transform(
        "_items",
        lambda x: F.struct(
            x["purchase_id"].alias("purchase_id"), x["sku"].alias("sku"),
            x["status"].alias("status"), x["purchased_at"].alias("purchased_at"),
        ),
    )
    return nested.select("member_id", purchases.alias("purchases"), "categories")


MEMBER_PURCHASE_NEST_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL})
SELECT member_id,
  list(struct_pack(purchase_id := purchase_id, sku := sku, status := status, purchased_at := purchased_at)
       ORDER BY purchased_at, purchase_id) AS purchases,
  coalesce(list_sort(list(DISTINCT lower(trim(category))) FILTER (WHERE category IS NOT NULL)), []) AS categories
FROM cur WHERE member_id IS NOT NULL GROUP BY member_id
"""


def latest_purchase_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each member's latest valid purchase, totalled by member country."""
    cur = current_purchases(load(spark, root, "purchases"))
    valid = cur.where((F.col("unit_price") > 0) & F.col("member_id").isNotNull())
    latest = latest_per_key(valid, ["member_id"], [F.col("purchased_at").desc(), F.col("purchase_id").desc()])
    members = load(spark, root, "members").select("member_id", "country")
    joined = latest.join(members, "member_id", "left")
    country = F.coalesce(F.upper(F.trim("country")), F.lit("UNKNOWN"))
    return joined.groupBy(country.alias("country")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("status") == "placed").alias("open_purchases"),
        F.sum(_amount()).cast("double").alias("revenue"),
    )


LATEST_PURCHASE_BY_COUNTRY_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL}),
latest AS (SELECT * FROM cur WHERE unit_price > 0 AND member_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY purchased_at DESC, purchase_id DESC) = 1)
SELECT coalesce(upper(trim(m.country)), 'UNKNOWN') AS country, count(*) AS members,
  count(*) FILTER (WHERE l.status = 'placed') AS open_purchases,
  CAST(sum(l.unit_price * l.quantity) AS DOUBLE) AS revenue
FROM latest l LEFT JOIN members m ON l.member_id = m.member_id
GROUP BY 1
"""


def purchase_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases, look up member segment, total units and revenue per category and segment.

    Purchases are summed per (member, category) before the member lookup,
    so the join sees at most one row per member and category.
    """
    cur = current_purchases(load(spark, root, "purchases"))
    clean = cur.where(
        F.col("member_id").isNotNull() & F.col("category").isNotNull()
        & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )
    partial = clean.groupBy("member_id", F.lower(F.trim("category")).alias("category")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"), F.sum(_amount()).alias("revenue")
    )
    members = load(spark, root, "members").select("member_id", "segment")
    joined = partial.join(members, "member_id", "left")
    segment = F.coalesce(F.col("segment"), F.lit("UNKNOWN"))
    return joined.groupBy("category", segment.alias("segment")).agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


PURCHASE_CATEGORY_REPORT_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL}),
c AS (SELECT member_id, lower(trim(category)) AS category, quantity, unit_price FROM cur
      WHERE member_id IS NOT NULL AND category IS NOT NULL AND quantity > 0 AND unit_price > 0)
SELECT c.category, coalesce(m.segment, 'UNKNOWN') AS segment, count(*) AS purchases,
  CAST(sum(c.quantity) AS BIGINT) AS units, CAST(sum(c.unit_price * c.quantity) AS DOUBLE) AS revenue
FROM c LEFT JOIN members m ON c.member_id = m.member_id
GROUP BY 1, 2
"""


def purchase_duplicate_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every (purchase_id, updated_at) occurring more than once, with row and distinct-row counts.

    Whole rows are grouped first (map-side combined), so no exact distinct
    count over wide structs is needed.
    """
    p = load(spark, root, "purchases")
    per_row = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("purchase_id", "updated_at")
        .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


PURCHASE_DUPLICATE_VERSIONS_SQL = """
SELECT purchase_id, updated_at, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT purchase_id, member_id, sku, category, unit_price, quantity, currency, channel,
             purchased_at, status, updated_at, count(*) AS n FROM purchases GROUP BY ALL) r
GROUP BY purchase_id, updated_at HAVING sum(n) > 1
"""


def purchase_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of unit price and quantity over current purchases."""
    return describe(current_purchases(load(spark, root, "purchases")), ["unit_price", "quantity"])


PURCHASE_DESCRIBE_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL})
SELECT 'unit_price' AS column_name, count(unit_price) AS count, avg(CAST(unit_price AS DOUBLE)) AS mean,
  stddev_samp(CAST(unit_price AS DOUBLE)) AS stddev, min(CAST(unit_price AS DOUBLE)) AS min,
  max(CAST(unit_price AS DOUBLE)) AS max FROM cur
UNION ALL
SELECT 'quantity', count(quantity), avg(CAST(quantity AS DOUBLE)), stddev_samp(CAST(quantity AS DOUBLE)),
  min(CAST(quantity AS DOUBLE)), max(CAST(quantity AS DOUBLE)) FROM cur
"""


def purchase_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of delivered purchases later returned, per category and month of purchase.

    One map-side combined pass over the version history finds, per
    purchase, its first delivery and last return; it is joined to the
    current version (same key, same partitioning) for category and month.
    """
    p = load(spark, root, "purchases")
    events = p.groupBy("purchase_id").agg(
        F.min(F.when(F.col("status") == "delivered", F.col("updated_at"))).alias("_delivered_at"),
        F.max(F.when(F.col("status") == "returned", F.col("updated_at"))).alias("_returned_at"),
    )
    cur = current_purchases(p).select(
        "purchase_id",
        F.coalesce(F.lower(F.trim("category")), F.lit("unknown")).alias("category"),
        F.date_format("purchased_at", "yyyy-MM").alias("month"),
    )
    delivered = cur.join(events.where(F.col("_delivered_at").isNotNull()), "purchase_id")
    returned = F.col("_returned_at") > F.col("_delivered_at")
    out = delivered.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(returned).alias("returned")
    )
    return out.withColumn("refund_rate", F.col("returned") / F.col("delivered"))


PURCHASE_REFUND_RATE_SQL = f"""
WITH e AS (SELECT purchase_id,
             min(updated_at) FILTER (WHERE status = 'delivered') AS delivered_at,
             max(updated_at) FILTER (WHERE status = 'returned') AS returned_at
           FROM purchases GROUP BY 1),
c AS (SELECT purchase_id, coalesce(lower(trim(category)), 'unknown') AS category,
        strftime(purchased_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM ({CURRENT_PURCHASES_SQL}))
SELECT category, month, count(*) AS delivered, count(*) FILTER (WHERE returned_at > delivered_at) AS returned,
  count(*) FILTER (WHERE returned_at > delivered_at) / count(*) AS refund_rate
FROM c JOIN e USING (purchase_id) WHERE delivered_at IS NOT NULL GROUP BY 1, 2
"""


def purchase_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Category pairs bought by the same member in the same week, with basket and member counts.

    A basket is one member's distinct categories in one UTC week (Monday
    start) over current, non-cancelled purchases.  Baskets are built with a
    map-side combined set per (member, week), bounded by the number of
    categories, so a heavy member costs nothing extra.
    """
    cur = current_purchases(load(spark, root, "purchases")).where(
        (F.col("status") != "cancelled") & F.col("member_id").isNotNull() & F.col("category").isNotNull()
    )
    baskets = cur.groupBy("member_id", F.date_trunc("week", "purchased_at").alias("week")).agg(
        F.array_sort(F.collect_set(F.lower(F.trim("category")))).alias("cats")
    )
    pairs = baskets.select("member_id", "cats", F.explode("cats").alias("category_a"))
    pairs = pairs.select("member_id", "category_a", F.explode("cats").alias("category_b"))
    pairs = pairs.where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("baskets"), F.count_distinct("member_id").alias("members")
    )


PURCHASE_BASKET_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL}),
b AS (SELECT DISTINCT member_id, date_trunc('week', purchased_at AT TIME ZONE 'UTC') AS week,
        lower(trim(category)) AS category
      FROM cur WHERE status <> 'cancelled' AND member_id IS NOT NULL AND category IS NOT NULL)
SELECT x.category AS category_a, y.category AS category_b, count(*) AS baskets, count(DISTINCT x.member_id) AS members
FROM b x JOIN b y ON x.member_id = y.member_id AND x.week = y.week AND x.category < y.category
GROUP BY 1, 2
"""
