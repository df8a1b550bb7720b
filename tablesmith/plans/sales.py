"""Sales reports: demand forecasts, delivery times, month ends and referrers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.scalars import exact_sum, safe_divide
from tablesmith.operators.dedup import PURCHASE_TIE_BREAK, distinct_events, latest_per_key
from tablesmith.operators.events import is_json_object, normalised_type
from tablesmith.operators.overlap import nearest_by_owners
from tablesmith.operators.sequence import exact_percentiles, forward_fill
from tablesmith.session import new_work_dir, store
from tablesmith.sources.tables import load
from tablesmith.sources.writers import write_table

SMOOTHING = 0.3


def smoothed_level(units: np.ndarray) -> float:
    """Exponential smoothing: the level after the last day, starting from the first day's units."""
    level = float(units[0])
    for value in units[1:]:
        level = SMOOTHING * float(value) + (1 - SMOOTHING) * level
    return level


def forecast_demand(daily: DataFrame, forecast: Callable[[np.ndarray], float]) -> DataFrame:
    """Apply ``forecast`` to every SKU's units per day, from its first sale to the last sale of any SKU.

    ``daily`` has one row for each SKU and day (``sku, day, units``), so a
    group is never longer than the calendar.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        day = pd.to_datetime(rows["day"])
        at = (day - day.min()).dt.days.to_numpy()
        series = np.zeros((pd.Timestamp(rows["last_day"].iloc[0]) - day.min()).days + 1)
        series[at] = rows["units"]
        return pd.DataFrame({
            "sku": [rows["sku"].iloc[0]], "first_day": [day.min().date()], "days": [len(series)],
            "units": [int(rows["units"].sum())], "forecast": [forecast(series)],
        })

    last = daily.agg(F.max("day").alias("last_day"))
    return daily.crossJoin(F.broadcast(last)).groupBy("sku").applyInPandas(
        run, "sku string, first_day date, days long, units long, forecast double"
    )


def sku_demand_forecast(spark: SparkSession, root: str, forecast: Callable[[np.ndarray], float] = smoothed_level) -> DataFrame:
    """Next-day demand for every SKU; pass another ``forecast`` to replace the smoothing."""
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "status", "sku", "purchased_at", "quantity")]
    current = latest_per_key(load(spark, root, "purchases"), ["purchase_id"], order)
    sold = current.where("status != 'cancelled' and quantity > 0 and purchased_at is not null")
    daily = sold.groupBy(F.upper(F.trim("sku")).alias("sku"), F.to_date("purchased_at").alias("day")).agg(F.sum("quantity").alias("units"))
    return forecast_demand(store(daily, "daily-units"), forecast)


SKU_DEMAND_FORECAST_SQL = """
WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
  sku DESC NULLS LAST, purchased_at DESC NULLS LAST, quantity DESC NULLS LAST) = 1),
d AS (SELECT upper(trim(sku)) AS sku, CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(quantity) AS units
  FROM cur WHERE status <> 'cancelled' AND quantity > 0 GROUP BY ALL),
e AS (SELECT *, min(day) OVER (PARTITION BY sku) AS first_day, max(day) OVER () AS last_day FROM d)
SELECT sku, first_day, last_day - first_day + 1 AS days, CAST(sum(units) AS BIGINT) AS units,
  sum(units * CASE WHEN day = first_day THEN 1 ELSE 0.3 END * pow(0.7, last_day - day)) AS forecast
FROM e GROUP BY sku, first_day, last_day
"""


def purchase_status_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from placed to shipped to delivered, with exact medians for the channel and month."""
    purchases = load(spark, root, "purchases")
    times = purchases.where(F.col("status").isin("placed", "shipped", "delivered")).select("purchase_id", "status", "updated_at").distinct()

    def first(status: str, out: str, after: DataFrame | None = None, since: str = "") -> DataFrame:
        rows = times.where(F.col("status") == status)
        if after is not None:
            rows = rows.join(after.select("purchase_id", since), "purchase_id").where(F.col("updated_at") >= F.col(since))
        return rows.groupBy("purchase_id").agg(F.min("updated_at").alias(out))

    placed = first("placed", "placed_at")
    shipped = first("shipped", "shipped_at", placed, "placed_at")
    delivered = first("delivered", "delivered_at", shipped, "shipped_at")
    channels = purchases.groupBy("purchase_id").agg(F.min("channel").alias("channel"))
    hours = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / F.lit(3.6e9)
    joined = placed.join(channels, "purchase_id").join(shipped, "purchase_id", "left").join(delivered, "purchase_id", "left")
    rows = store(joined.select(
        "purchase_id", "channel", F.date_format("placed_at", "yyyy-MM").alias("month"),
        hours("placed_at", "shipped_at").alias("ship_hours"), hours("shipped_at", "delivered_at").alias("deliver_hours"),
    ), "purchase-latency")
    for value in ("ship_hours", "deliver_hours"):
        middle = exact_percentiles(rows, ["channel", "month"], value, [0.5], out=f"median_{value}").drop("p")
        middle = middle.withColumnsRenamed({"channel": "_channel", "month": "_month"})
        rows = rows.join(middle, F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("month") == F.col("_month")), "left").drop("_channel", "_month")
    return rows


PURCHASE_STATUS_LATENCY_SQL = """
WITH p AS (SELECT purchase_id, min(updated_at) AS placed_at FROM purchases WHERE status = 'placed' GROUP BY ALL),
s AS (SELECT purchase_id, min(updated_at) AS shipped_at FROM purchases JOIN p USING (purchase_id) WHERE status = 'shipped' AND updated_at >= placed_at GROUP BY ALL),
d AS (SELECT purchase_id, min(updated_at) AS delivered_at FROM purchases JOIN s USING (purchase_id) WHERE status = 'delivered' AND updated_at >= shipped_at GROUP BY ALL),
c AS (SELECT purchase_id, min(channel) AS channel FROM purchases GROUP BY ALL),
r AS (SELECT purchase_id, channel, strftime(placed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
  (epoch_us(shipped_at) - epoch_us(placed_at)) / 3.6e9 AS ship_hours, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 AS deliver_hours
  FROM p JOIN c USING (purchase_id) LEFT JOIN s USING (purchase_id) LEFT JOIN d USING (purchase_id))
SELECT *, median(ship_hours) OVER w AS median_ship_hours, median(deliver_hours) OVER w AS median_deliver_hours
FROM r WINDOW w AS (PARTITION BY channel, month)
"""


def store_by_date(purchases: DataFrame, path: str) -> DataFrame:
    """Write current purchases that were not cancelled as ``purchase_id, amount``, partitioned by date."""
    priced = purchases.withColumn("amount", (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)"))
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "status", "amount", *PURCHASE_TIE_BREAK)]
    kept = latest_per_key(priced, ["purchase_id"], order).where("status != 'cancelled'")
    write_table(kept.select("purchase_id", "amount", F.to_date("purchased_at").alias("purchase_date")), path, partition_by=["purchase_date"])
    return purchases.sparkSession.read.schema("purchase_id long, amount decimal(21,2), purchase_date date").parquet(path)


def month_ends(stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Purchases and revenue on each month's last day; other partitions of ``stored`` are never read."""
    days = calendar.where(F.col("day") == F.col("month_end")).select("day")
    joined = days.join(stored, F.col("day") == F.col("purchase_date"), "left")
    return joined.groupBy(F.col("day").alias("purchase_date")).agg(
        F.count("purchase_id").alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue")
    )


def month_end_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue on the last day of every month, from the partitions that a stored calendar selects."""
    stored = store_by_date(load(spark, root, "purchases"), f"{new_work_dir(spark, 'purchases-by-date')}/purchases")
    span = stored.agg(F.min("purchase_date").alias("low"), F.max("purchase_date").alias("high")).where("low is not null")
    days = span.select(F.explode(F.sequence(F.trunc("low", "month"), F.last_day("high"))).alias("day"))
    calendar = store(days.select("day", F.last_day("day").alias("month_end")), "calendar")
    return month_ends(stored, calendar)


MONTH_END_REVENUE_SQL = """
WITH p AS (SELECT *, unit_price * quantity AS amount, CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS day FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC, unit_price * quantity DESC NULLS LAST,
    member_id DESC NULLS LAST, sku DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST,
    quantity DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, purchased_at DESC NULLS LAST) = 1),
k AS (SELECT * FROM p WHERE status <> 'cancelled'),
c AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS DATE)) AS purchase_date FROM k)
SELECT purchase_date, count(purchase_id) AS purchases, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM c LEFT JOIN k ON day = purchase_date GROUP BY ALL
"""


def purchase_last_touch(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Purchases and revenue credited to the referrer that last brought the user in."""
    events = distinct_events(load(spark, root, "activity").select("event_id", "event_time", "user_id", "event_type", "amount", "props"))
    bought = F.coalesce(normalised_type() == "purchase", F.lit(False))
    # Only texts with the field's name, plain or escaped, can have the field; the others are not parsed.
    named = ~bought & F.col("props").rlike(r"ref|\\u")
    props = F.when(named, F.col("props"))
    field = F.try_variant_get(F.try_parse_json(F.when(is_json_object(props), props)), "$.ref", "variant")
    # Inside an array's transform the field is parsed once, however often it is named.
    ref = F.transform(F.array(field), lambda f: F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string")))[0]
    parsed = (
        events.where("user_id is not null")
        .select("event_id", "event_time", "user_id", bought.alias("bought"), "amount", F.when(~bought, ref).alias("ref"))
    )
    # Stored before the filter, which would parse every field again.
    rows = (
        store(parsed, "referrers").where("bought or ref is not null")
        .withColumn("touch", F.when(~F.col("bought"), F.struct("event_time", "ref")))
    )
    # At one instant touches come first, so a purchase sees them.
    order = [F.col("event_time"), F.col("bought"), F.col("event_id")]
    seen = forward_fill(rows, ["user_id"], order, F.unix_micros("event_time"), "touch", "last")
    recent = F.col("last.event_time") >= F.col("event_time") - F.make_dt_interval(F.lit(days))
    credited = seen.select("bought", "amount", F.when(F.col("bought"), F.when(recent, F.col("last.ref"))).otherwise(F.col("ref")).alias("ref"))
    report = credited.groupBy("ref").agg(
        F.count_if(~F.col("bought")).alias("touches"),
        F.count_if("bought").alias("purchases"),
        F.coalesce(F.sum(F.when(F.col("bought"), F.col("amount"))), F.lit(0.0)).alias("revenue"),
    )
    return report.withColumn("purchases_per_touch", safe_divide(F.col("purchases"), F.col("touches")))


PURCHASE_LAST_TOUCH_SQL = """
WITH e AS (SELECT event_id, any_value(event_time) AS t, any_value(user_id) AS u, any_value(lower(trim(event_type))) AS type,
  any_value(amount) AS amount, any_value(props) AS props FROM activity GROUP BY event_id),
x AS (SELECT *, CASE WHEN json_valid(props) AND json_type(props, '$.ref') = 'VARCHAR' THEN json_extract_string(props, '$.ref') END AS ref FROM e WHERE u IS NOT NULL),
p AS (SELECT * FROM x WHERE type = 'purchase'),
k AS (SELECT * FROM x WHERE type IS DISTINCT FROM 'purchase' AND ref IS NOT NULL),
c AS (SELECT p.event_id, any_value(p.amount) AS amount, arg_max(k.ref, (k.t, k.event_id)) AS ref
  FROM p LEFT JOIN k ON k.u = p.u AND k.t BETWEEN p.t - INTERVAL 7 DAY AND p.t GROUP BY p.event_id),
a AS (SELECT ref, 1 AS touch, 0 AS bought, 0.0 AS amount FROM k UNION ALL SELECT ref, 0, 1, amount FROM c)
SELECT ref, CAST(sum(touch) AS BIGINT) AS touches, CAST(sum(bought) AS BIGINT) AS purchases, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue,
  CASE WHEN sum(touch) > 0 THEN sum(bought) / sum(touch) END AS purchases_per_touch
FROM a GROUP BY ref
"""


def member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """For members by the month of their first purchase: how many buy again in each later month, and for how much."""
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "status", "member_id", "purchased_at", "unit_price", "quantity")]
    current = latest_per_key(load(spark, root, "purchases"), ["purchase_id"], order).where("status != 'cancelled' and member_id is not null")
    month = F.trunc("purchased_at", "month").alias("month")
    bought = store(current.groupBy("member_id", month).agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("spent")), "member-months")
    first = bought.groupBy("member_id").agg(F.min("month").alias("cohort"))
    active = bought.join(first, "member_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").alias("revenue"))
    active = store(active, "cohort-months")
    # One row for each cohort and month of the calendar.
    last = active.agg(F.max("month").alias("last"))
    sizes = active.where("month = cohort").select("cohort", F.col("buyers").alias("members")).crossJoin(F.broadcast(last))
    grid = sizes.select("cohort", "members", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month"))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.months_between("month", "cohort").cast("int").alias("months_later"), "members",
        buyers.alias("buyers"), (buyers / F.col("members")).alias("retention"), F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"),
    )


MEMBER_COHORT_RETENTION_SQL = """
WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
  member_id DESC NULLS LAST, purchased_at DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST) = 1),
p AS (SELECT member_id, date_trunc('month', purchased_at AT TIME ZONE 'UTC') AS month, unit_price * quantity AS amount
  FROM cur WHERE status <> 'cancelled' AND member_id IS NOT NULL),
c AS (SELECT member_id, min(month) AS cohort FROM p GROUP BY ALL),
s AS (SELECT cohort, count(*) AS members FROM c GROUP BY ALL),
g AS (SELECT cohort, members, unnest(generate_series(cohort, (SELECT max(month) FROM p), INTERVAL 1 MONTH)) AS month FROM s)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_later, members,
  count(DISTINCT p.member_id) AS buyers, count(DISTINCT p.member_id) / members AS retention, CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) AS revenue
FROM g LEFT JOIN (p JOIN c USING (member_id)) p ON p.cohort = g.cohort AND p.month = g.month GROUP BY g.cohort, g.month, members
"""


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue as known at the end of the day, a day later and now, with its late purchases."""
    events = distinct_events(load(spark, root, "activity")).where((normalised_type() == "purchase") & F.col("amount").isNotNull())
    day = F.to_date("event_time")
    known = lambda days: F.when(F.col("ingest_time") < F.date_add("day", days).cast("timestamp"), F.col("amount"))
    rows = events.select(day.alias("day"), "ingest_time", "amount").withColumns({"_first": known(1), "_next": known(2)})
    total = lambda c: F.coalesce(exact_sum(c), F.lit(0.0))
    return rows.groupBy("day").agg(
        total("_first").alias("first_revenue"), total("_next").alias("next_day_revenue"), total("amount").alias("final_revenue"),
        F.count_if(F.col("_first").isNull()).alias("late_purchases"), F.max("ingest_time").alias("settled_at"),
    )


REVENUE_RESTATEMENTS_SQL = """
WITH e AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, ingest_time AT TIME ZONE 'UTC' AS known FROM activity
  WHERE lower(trim(event_type)) = 'purchase' AND amount IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT day, coalesce(sum(amount) FILTER (WHERE known < day + INTERVAL 1 DAY), 0) AS first_revenue,
  coalesce(sum(amount) FILTER (WHERE known < day + INTERVAL 2 DAY), 0) AS next_day_revenue, sum(amount) AS final_revenue,
  count(*) FILTER (WHERE known >= day + INTERVAL 1 DAY) AS late_purchases, max(ingest_time) AS settled_at
FROM e GROUP BY day
"""


def sku_bought_together(spark: SparkSession, root: str, others: int = 5) -> DataFrame:
    """For every SKU the others whose buyers overlap most with its own."""
    order = [F.col(c).desc_nulls_last() for c in ("updated_at", "status", "member_id", "sku")]
    current = latest_per_key(load(spark, root, "purchases"), ["purchase_id"], order).where("status != 'cancelled'")
    near = nearest_by_owners(current.select(F.upper(F.trim("sku")).alias("sku"), "member_id"), "sku", "member_id", others)
    return near.select(F.col("item").alias("sku"), "position", F.col("other").alias("other_sku"), F.col("common").alias("common_buyers"), "similarity")


SKU_BOUGHT_TOGETHER_SQL = """
WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
  member_id DESC NULLS LAST, sku DESC NULLS LAST) = 1),
b AS (SELECT DISTINCT upper(trim(sku)) AS sku, member_id FROM cur WHERE status <> 'cancelled' AND member_id IS NOT NULL),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
p AS (SELECT x.sku, y.sku AS other_sku, count(*) AS common_buyers FROM b x JOIN b y ON x.member_id = y.member_id AND x.sku <> y.sku GROUP BY ALL),
s AS (SELECT p.*, common_buyers / (x.n + y.n - common_buyers) AS similarity FROM p JOIN n x ON x.sku = p.sku JOIN n y ON y.sku = p.other_sku)
SELECT sku, CAST(row_number() OVER (PARTITION BY sku ORDER BY similarity DESC, common_buyers DESC, other_sku) AS INTEGER) AS position,
  other_sku, common_buyers, similarity FROM s QUALIFY position <= 5
"""
