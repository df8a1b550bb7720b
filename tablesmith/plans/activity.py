"""Jobs over the activity clickstream.

``activity`` arrives in ingest order with replayed copies (equal
``event_id``), late rows, NULL and unknown users, and one member owning a
large share of all rows.  Reports work on distinct events; order-dependent
steps use the skew-balanced operators of ``tablesmith.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.dedup import distinct_events
from tablesmith.operators.events import (
    clean_events,
    distinct_purchase_events,
    history_features,
    normalised_type,
    parse_props,
    serving_features,
)
from tablesmith.operators.joins import adaptive_salted_join, hot_keys, hot_split_join, salted_join
from tablesmith.operators.layout import compact, zorder_write
from tablesmith.operators.metrics import observed_ingest
from tablesmith.operators.quality import flag_outliers_iqr, score_outliers_z
from tablesmith.operators.sequence import exact_percentiles, forward_fill, neighbours, running_sum
from tablesmith.session import cut_lineage, new_work_dir
from tablesmith.sources.databases import topic_records
from tablesmith.sources.tables import ACTIVITY_SCHEMA, load
from tablesmith.sources.writers import TableRepository, read_published, with_load_time, write_table

DISTINCT_EVENTS_SQL = "SELECT * FROM activity QUALIFY row_number() OVER (PARTITION BY event_id) = 1"

CLEAN_EVENT_COLUMNS = [
    "event_id", "event_time", "ingest_time", "user_id", "event_type",
    "amount", "device", "props", "event_date", "is_late",
]


def user_daily_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving average of each user's daily purchase amount.

    Purchases are summed per user and day first, so the window sees at most
    one row per calendar day and user.
    """
    daily = (
        distinct_purchase_events(load(spark, root, "activity"))
        .groupBy("user_id", F.to_date("event_time").alias("day"))
        .agg(F.sum("amount").alias("daily_amount"))
    )
    w = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("avg_7d", F.avg("daily_amount").over(w))


USER_DAILY_MOVING_AVERAGE_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
d AS (SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, sum(amount) AS daily_amount
      FROM e WHERE user_id IS NOT NULL AND amount IS NOT NULL AND lower(trim(event_type)) = 'purchase'
      GROUP BY 1, 2)
SELECT user_id, day, daily_amount,
  avg(daily_amount) OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d
FROM d
"""


def user_event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its user's previous and next event times and the gap."""
    events = distinct_events(load(spark, root, "activity")).where(F.col("user_id").isNotNull())
    rows = events.select("event_id", "user_id", "event_time")
    out = neighbours(
        rows, ["user_id"], [F.col("event_time").asc(), F.col("event_id").asc()], F.unix_micros("event_time"),
        "event_time", "prev_time", "next_time",
    )
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_time")) / 1e6
    return out.select("event_id", "user_id", "event_time", "prev_time", "next_time", gap.cast("double").alias("gap_seconds"))


USER_EVENT_GAPS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL})
SELECT event_id, user_id, event_time,
  lag(event_time) OVER w AS prev_time, lead(event_time) OVER w AS next_time,
  CAST(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS DOUBLE) / 1e6 AS gap_seconds
FROM e WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
"""


def top_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most distinct events (ties: smaller user id first)."""
    events = distinct_events(load(spark, root, "activity")).where(F.col("user_id").isNotNull())
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


TOP_ACTIVE_USERS_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL}),
c AS (SELECT user_id, count(*) AS events FROM e WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, events, CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS position
FROM c ORDER BY events DESC, user_id LIMIT 10
"""


def event_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: counts, distinct users, amount statistics and exact median."""
    events = distinct_events(load(spark, root, "activity")).withColumn("event_type", normalised_type())
    stats = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("amount_sum"),
        F.avg("amount").alias("amount_mean"),
        F.stddev_samp("amount").alias("amount_stddev"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
    )
    medians = exact_percentiles(events, ["event_type"], "amount", [0.5], out="amount_median").drop("p")
    return stats.join(medians, stats["event_type"].eqNullSafe(medians["event_type"]), "left").select(
        stats["*"], medians["amount_median"]
    )


EVENT_TYPE_SUMMARY_SQL = f"""
WITH e AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM ({DISTINCT_EVENTS_SQL}))
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users, count(amount) AS amount_count,
  sum(amount) AS amount_sum, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_stddev,
  min(amount) AS amount_min, max(amount) AS amount_max, quantile_cont(amount, 0.5) AS amount_median
FROM e GROUP BY event_type
"""

QUANTILE_PROBABILITIES = [0.25, 0.5, 0.75, 0.95]


def amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate amount quantiles per device (NULL device is a group).

    ``percentile_approx`` keeps a mergeable sketch per group, so memory stays
    bounded however large a group is; the rank error is at most
    ``n / accuracy``.
    """
    events = distinct_events(load(spark, root, "activity")).where(F.col("amount").isNotNull())
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    q = events.groupBy("device").agg(F.percentile_approx("amount", probs, accuracy).alias("_q"))
    return q.select("device", F.posexplode("_q").alias("_i", "value")).select(
        "device", F.element_at(probs, F.col("_i") + 1).alias("p"), "value"
    )


def event_type_scaled_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scale amounts within each event type; a constant group scales to 0.0.

    Bounds come from a map-side combined aggregate joined back, instead of a
    window partitioned by event type (a handful of huge groups).
    """
    events = (
        distinct_events(load(spark, root, "activity"))
        .where(F.col("amount").isNotNull())
        .select("event_id", normalised_type().alias("event_type"), "amount")
    )
    bounds = events.groupBy("event_type").agg(F.min("amount").alias("_lo"), F.max("amount").alias("_hi"))
    joined = events.join(bounds, events["event_type"].eqNullSafe(bounds["event_type"])).drop(bounds["event_type"])
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col("amount") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return joined.select("event_id", "event_type", "amount", scaled.alias("scaled"))


EVENT_TYPE_SCALED_AMOUNTS_SQL = f"""
WITH e AS (SELECT event_id, lower(trim(event_type)) AS event_type, amount FROM ({DISTINCT_EVENTS_SQL})
           WHERE amount IS NOT NULL)
SELECT event_id, event_type, amount,
  CASE WHEN max(amount) OVER t = min(amount) OVER t THEN 0.0
       ELSE (amount - min(amount) OVER t) / (max(amount) OVER t - min(amount) OVER t) END AS scaled
FROM e WINDOW t AS (PARTITION BY event_type)
"""


def land_events(spark: SparkSession, activity: DataFrame, target: str) -> DataFrame:
    """Clean ``activity`` and write it to ``target`` partitioned by ``event_date``.

    The write replaces the target, so running it again gives the same table.
    Returns the landed table as read back.
    """
    events = clean_events(activity)
    write_table(events, target, mode="overwrite", partition_by=["event_date"])
    return read_events(spark, target)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    schema = clean_events_schema()
    return spark.read.schema(schema).parquet(path).select(*CLEAN_EVENT_COLUMNS)


def clean_events_schema():

    fields = list(ACTIVITY_SCHEMA.fields) + [
        T.StructField("is_late", T.BooleanType()),
        T.StructField("event_date", T.DateType()),
    ]
    return T.StructType(fields)


def ingest_activity(spark: SparkSession, root: str) -> DataFrame:
    """Read raw activity with its declared schema, clean it, land it partitioned by date."""
    activity = load(spark, root, "activity", declared=True)
    target = new_work_dir(spark, "events")
    return land_events(spark, activity, target)


INGEST_ACTIVITY_SQL = f"""
SELECT event_id, event_time, ingest_time, user_id, lower(trim(event_type)) AS event_type, amount, device, props,
  CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
  coalesce(ingest_time > event_time + INTERVAL 10 MINUTES, false) AS is_late
FROM ({DISTINCT_EVENTS_SQL})
"""


def read_event_week(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Rows of a date-partitioned event table between two dates, inclusive.

    The filter is on the partition column, so only those folders are listed
    and read, and only the selected columns are decoded.
    """
    events = read_events(spark, path)
    return events.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "event_id", "event_date", "user_id", "event_type", "amount"
    )


def activity_week_read(spark: SparkSession, root: str) -> DataFrame:
    """One week (2025-02-03 to 2025-02-09) of the landed event table."""
    target = new_work_dir(spark, "events")
    land_events(spark, load(spark, root, "activity", declared=True), target)
    return read_event_week(spark, target, "2025-02-03", "2025-02-09")


ACTIVITY_WEEK_READ_SQL = f"""
SELECT event_id, event_date, user_id, event_type, amount FROM ({INGEST_ACTIVITY_SQL})
WHERE event_date BETWEEN DATE '2025-02-03' AND DATE '2025-02-09'
"""


def medallion(spark: SparkSession, activity: DataFrame, repo: TableRepository, load_time: str | None = None) -> DataFrame:
    """Bronze (append raw rows with a load time), silver (overwrite cleaned), gold (overwrite daily summary)."""
    repo.write(with_load_time(activity, load_time), "bronze", mode="append")
    bronze = repo.read("bronze").drop("load_time")
    silver = clean_events(bronze).where(F.col("user_id").isNotNull())
    repo.write(silver, "silver", mode="overwrite", partition_by=["event_date"])
    silver = read_events(spark, repo.path("silver"))
    gold = silver.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").alias("revenue"),
    )
    repo.write(gold, "gold", mode="overwrite")
    return repo.read("gold")


def activity_medallion(spark: SparkSession, root: str) -> DataFrame:
    """Layer activity into bronze, silver and a daily gold summary; return gold."""
    repo = TableRepository(spark, new_work_dir(spark, "medallion"))
    return medallion(spark, load(spark, root, "activity"), repo)


ACTIVITY_MEDALLION_SQL = f"""
SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users, sum(amount) AS revenue
FROM ({INGEST_ACTIVITY_SQL}) WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

HOT_THRESHOLD = 10_000
SALTS = 10
ENRICH_COLUMNS = ["event_id", "user_id", "event_time", "event_type", "amount", "country", "segment"]


def activity_hot_users(spark: SparkSession, root: str, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """User keys whose raw activity row count is strictly above ``threshold``."""
    return hot_keys(load(spark, root, "activity"), "user_id", threshold)


ACTIVITY_HOT_USERS_SQL = """
SELECT user_id, count(*) AS rows FROM activity WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 10000
"""


def _enrich_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    activity = load(spark, root, "activity").select("event_id", "user_id", "event_time", "event_type", "amount")
    members = load(spark, root, "members").select("member_id", "country", "segment")
    return activity, members


def activity_member_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every activity row with a known user, with member country and segment.

    A plain equi-join; adaptive execution splits an oversized partition of a
    hot user at run time.
    """
    activity, members = _enrich_sides(spark, root)
    joined = activity.join(members, activity["user_id"] == members["member_id"])
    return joined.select(*ENRICH_COLUMNS)


ACTIVITY_MEMBER_ENRICH_SQL = """
SELECT a.event_id, a.user_id, a.event_time, a.event_type, a.amount, m.country, m.segment
FROM activity a JOIN members m ON a.user_id = m.member_id
"""


def activity_member_salted_join(spark: SparkSession, root: str, salts: int = SALTS) -> DataFrame:
    """The enrichment join with every key spread over ``salts`` deterministic salts."""
    activity, members = _enrich_sides(spark, root)
    joined = salted_join(activity, members, "user_id", "member_id", salts, salt_columns=["event_id", "event_time", "user_id"])
    return joined.select(*ENRICH_COLUMNS)


ACTIVITY_MEMBER_SALTED_JOIN_SQL = ACTIVITY_MEMBER_ENRICH_SQL


def activity_member_hot_split_join(spark: SparkSession, root: str, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """The enrichment join with hot users' member rows broadcast and the rest shuffled."""
    activity, members = _enrich_sides(spark, root)
    hot = hot_keys(activity, "user_id", threshold).select("user_id")
    return hot_split_join(activity, members, "user_id", "member_id", hot).select(*ENRICH_COLUMNS)


ACTIVITY_MEMBER_HOT_SPLIT_JOIN_SQL = ACTIVITY_MEMBER_ENRICH_SQL


def activity_member_adaptive_salted_join(
    spark: SparkSession, root: str, threshold: int = HOT_THRESHOLD, salts: int = SALTS, how: str = "inner"
) -> DataFrame:
    """The enrichment join salting only hot users ``salts`` ways (``how`` inner or left)."""
    activity, members = _enrich_sides(spark, root)
    hot = hot_keys(activity, "user_id", threshold).select("user_id")
    joined = adaptive_salted_join(
        activity, members, "user_id", "member_id", hot, salts, how=how,
        salt_columns=["event_id", "event_time", "user_id"],
    )
    return joined.select(*ENRICH_COLUMNS)


ACTIVITY_MEMBER_ADAPTIVE_SALTED_JOIN_SQL = ACTIVITY_MEMBER_ENRICH_SQL


def reload_dates(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Overwrite only the ``event_date`` partitions present in ``batch``."""
    write_table(batch, target, mode="overwrite", partition_by=["event_date"], dynamic=True)


def activity_dynamic_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Land dates before 2025-03-01, then reload a late batch from 2025-02-25 over them."""
    events = clean_events(load(spark, root, "activity", declared=True))
    target = new_work_dir(spark, "events")
    write_table(events.where(F.col("event_date") < F.lit("2025-03-01").cast("date")), target, partition_by=["event_date"])
    reload_dates(spark, events.where(F.col("event_date") >= F.lit("2025-02-25").cast("date")), target)
    return read_events(spark, target)


ACTIVITY_DYNAMIC_OVERWRITE_SQL = INGEST_ACTIVITY_SQL


def activity_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample of raw activity rows (no replacement).

    A seeded hash of the row decides, so the draw does not depend on how the
    table is split; exact copies are drawn together.
    """
    rows = load(spark, root, "activity")
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1_000_000)) < round(fraction * 1_000_000))


def props_dead_letter_split(spark: SparkSession, activity: DataFrame, run_dir: str, dead_letters: str) -> DataFrame:
    """Parse props once, store the outcome, append failures to the dead-letter table.

    Parsed rows are written once, split by outcome; the dead-letter append
    and the good-row table both read that output, so no row is processed
    twice.  Returns the parsed rows as stored.
    """
    parsed = parse_props(activity).select(
        "event_id", "page", "ms", "failed", "error", "props", "event_time", "user_id"
    )
    outcome = f"{run_dir}/parsed"
    write_table(parsed.withColumn("outcome", F.when(F.col("failed"), "failed").otherwise("good")), outcome,
                partition_by=["outcome"])
    stored = spark.read.parquet(outcome)
    failed = stored.where(F.col("outcome") == "failed").drop("outcome")
    write_table(failed.withColumn("dead_lettered_at", F.current_timestamp()), dead_letters, mode="append")
    return stored.drop("outcome")


def props_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Parse the page-timing field of every event; failures go to a dead-letter table."""
    run_dir = new_work_dir(spark, "props")
    stored = props_dead_letter_split(spark, load(spark, root, "activity"), run_dir, f"{run_dir}/dead_letters")
    return stored.select("event_id", "page", F.col("ms").cast("int"), "failed", "error")


def dead_letter_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Input, output, filtered and error counts of a props dead-letter run, by error."""
    parsed = props_dead_letters(spark, root)
    return parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.col("failed")).alias("output_rows"),
        F.count_if(F.col("failed")).alias("error_rows"),
        (F.count(F.lit(1)) - F.count_if(~F.col("failed")) - F.count_if(F.col("failed"))).alias("filtered_rows"),
        F.count_if(F.col("error") == "null_input").alias("error_null_input"),
        F.count_if(F.col("error") == "malformed").alias("error_malformed"),
        F.count_if(F.col("error") == "bad_field").alias("error_bad_field"),
    )


def amount_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Flag distinct events whose amount lies outside 1.5 IQR of the exact quartiles."""
    events = distinct_events(load(spark, root, "activity")).select("event_id", "amount")
    return flag_outliers_iqr(events, "amount", out="is_outlier")


AMOUNT_OUTLIERS_IQR_SQL = f"""
WITH e AS (SELECT event_id, amount FROM ({DISTINCT_EVENTS_SQL})),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM e)
SELECT event_id, amount,
  coalesce(amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM e, q
"""


def amount_outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Absolute z-scores of distinct event amounts, flagged above three."""
    events = distinct_events(load(spark, root, "activity")).select("event_id", "amount")
    return score_outliers_z(events, "amount", 3.0)


AMOUNT_OUTLIERS_ZSCORE_SQL = f"""
WITH e AS (SELECT event_id, amount FROM ({DISTINCT_EVENTS_SQL})),
s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM e)
SELECT event_id, amount,
  CASE WHEN sd <> 0 THEN abs(amount - m) / sd END AS amount_zscore,
  CASE WHEN sd <> 0 THEN abs(amount - m) / sd > 3 END AS amount_is_outlier
FROM e, s
"""


def activity_feature_parity(spark: SparkSession, root: str) -> DataFrame:
    """Batch event features: serving features plus the offline ``prior_events``."""
    events = distinct_events(load(spark, root, "activity"))
    feats = history_features(serving_features(events))
    return feats.select("event_id", "hour", "is_weekend", "amount_or_zero", "prior_events")


ACTIVITY_FEATURE_PARITY_SQL = f"""
WITH e AS ({DISTINCT_EVENTS_SQL})
SELECT event_id, CAST(hour(event_time) AS INTEGER) AS hour, dayofweek(event_time) IN (0, 6) AS is_weekend,
  coalesce(amount, 0.0) AS amount_or_zero,
  CASE WHEN user_id IS NOT NULL THEN
    row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) - 1 END AS prior_events
FROM e
"""


def activity_zorder_layout(spark: SparkSession, root: str) -> DataFrame:
    """Activity rewritten clustered on (user_id, event_time); returns the clustered copy."""
    target = new_work_dir(spark, "zorder")
    zorder_write(load(spark, root, "activity"), target, ["user_id", "event_time"])
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(target)


ACTIVITY_ZORDER_LAYOUT_SQL = "SELECT * FROM activity"


def activity_compaction_of(spark: SparkSession, source: str, table_root: str) -> DataFrame:
    """Compact the files under ``source`` into a new published version of ``table_root``."""
    compact(spark, source, table_root)
    return read_published(spark, table_root, ACTIVITY_SCHEMA)


def ingest_stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, column counts and schemas of each activity ingest stage, as a stored table."""
    run_dir = new_work_dir(spark, "ingest-metrics")
    return observed_ingest(spark, load(spark, root, "activity", declared=True), run_dir)



def activity_topic_publish(spark: SparkSession, root: str, topic: str = "activity-events") -> DataFrame:
    """The message records that publishing activity to a topic sends: key = user, value = JSON event.

    ``tablesmith.sources.databases.publish_topic`` sends them where a Kafka
    connector is installed.
    """
    return topic_records(load(spark, root, "activity"), "user_id", topic)


def activity_props_keys(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct events carry each props key, and how many of those values are empty.

    Props text is read as a map; keys come from ``map_keys`` and values
    through ``element_at``, all native.
    """
    events = distinct_events(load(spark, root, "activity"))
    props = F.from_json("props", "map<string,string>")
    keyed = events.select(props.alias("m")).where(F.col("m").isNotNull())
    pairs = keyed.select("m", F.explode(F.map_keys("m")).alias("prop_key"))
    return pairs.groupBy("prop_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.element_at("m", F.col("prop_key")), F.lit("")) == "").alias("empty_values"),
    )


PROPS_DEAD_LETTERS_SQL = """
WITH t AS (SELECT event_id, props, coalesce(json_valid(props), false) AS valid FROM activity),
o AS (SELECT *, CASE WHEN valid THEN json_type(props) = 'OBJECT' ELSE false END AS obj FROM t),
m AS (SELECT *,
        CASE WHEN obj AND json_type(props, '$.ms') IN ('BIGINT', 'UBIGINT')
             AND CAST(json_extract_string(props, '$.ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
        THEN CAST(json_extract_string(props, '$.ms') AS INTEGER) END AS ms_value
      FROM o),
e AS (SELECT *, CASE WHEN props IS NULL THEN 'null_input' WHEN NOT obj THEN 'malformed'
                     WHEN ms_value IS NULL THEN 'bad_field' END AS error FROM m)
SELECT event_id, CASE WHEN obj THEN json_extract_string(props, '$.page') END AS page,
  CASE WHEN error IS NULL THEN ms_value END AS ms, error IS NOT NULL AS failed, error
FROM e
"""

DEAD_LETTER_RUN_SUMMARY_SQL = f"""
WITH p AS ({PROPS_DEAD_LETTERS_SQL})
SELECT count(*) AS input_rows, count(*) FILTER (WHERE NOT failed) AS output_rows,
  count(*) FILTER (WHERE failed) AS error_rows, CAST(0 AS BIGINT) AS filtered_rows,
  count(*) FILTER (WHERE error = 'null_input') AS error_null_input,
  count(*) FILTER (WHERE error = 'malformed') AS error_malformed,
  count(*) FILTER (WHERE error = 'bad_field') AS error_bad_field
FROM p
"""


SESSION_GAP_MINUTES = 5


def activity_funnel(spark: SparkSession, root: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per day, sessions and the users reaching view, then add_to_cart, then purchase in one session.

    Sessions split a user's distinct events (by time, then id) where the gap
    to the previous event exceeds ``gap_minutes``; the day is the UTC date
    of the session's first event.  A cart counts only after a view of the
    same session, a purchase only after such a cart.  Every ordered step
    (previous event, running session number, last view, last qualifying
    cart) is a sliced pass, so one very active user is spread over many
    tasks.  Each sliced pass reads its input twice (to sample cut points and
    to do the work), so the chain is checkpointed between passes to keep
    upstream work from being repeated.
    """
    events = distinct_events(load(spark, root, "activity")).where(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "event_time", normalised_type().alias("event_type")
    )
    order = [F.col("event_time").asc(), F.col("event_id").asc()]
    slice_on = F.unix_micros("event_time")
    s = neighbours(events, ["user_id"], order, slice_on, "event_time", prev_out="_prev")
    gap = F.unix_micros("event_time") - F.unix_micros("_prev") > gap_minutes * 60 * 1_000_000
    s = cut_lineage(s.withColumn("_new", F.when(F.col("_prev").isNull() | gap, 1).otherwise(0)))
    s = cut_lineage(running_sum(s, ["user_id"], order, slice_on, "_new", "_session"))
    s = s.withColumn("_view_mark", F.when(F.col("event_type") == "view", F.col("_session")))
    s = cut_lineage(forward_fill(s, ["user_id"], order, slice_on, "_view_mark", "_last_view"))
    s = s.withColumn("_cart_ok", (F.col("event_type") == "add_to_cart") & (F.col("_last_view") == F.col("_session")))
    s = s.withColumn("_cart_mark", F.when(F.col("_cart_ok"), F.col("_session")))
    s = forward_fill(s, ["user_id"], order, slice_on, "_cart_mark", "_last_cart")
    s = s.withColumn("_buy_ok", (F.col("event_type") == "purchase") & (F.col("_last_cart") == F.col("_session")))
    sessions = s.groupBy("user_id", "_session").agg(
        F.min("event_time").alias("_start"),
        F.max(F.col("event_type") == "view").alias("_viewed"),
        F.max(F.coalesce("_cart_ok", F.lit(False))).alias("_carted"),
        F.max(F.coalesce("_buy_ok", F.lit(False))).alias("_bought"),
    )
    return sessions.groupBy(F.to_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(F.when(F.col("_viewed"), F.col("user_id"))).alias("view_users"),
        F.count_distinct(F.when(F.col("_carted"), F.col("user_id"))).alias("cart_users"),
        F.count_distinct(F.when(F.col("_bought"), F.col("user_id"))).alias("purchase_users"),
    )


ACTIVITY_FUNNEL_SQL = f"""
WITH e AS (SELECT event_id, user_id, event_time, lower(trim(event_type)) AS t FROM ({DISTINCT_EVENTS_SQL})
           WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                      OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000 THEN 1 ELSE 0 END AS fresh
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY event_time, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM g),
v AS (SELECT *, last(CASE WHEN t = 'view' THEN sess END IGNORE NULLS) OVER (PARTITION BY user_id
        ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv FROM s),
c AS (SELECT *, coalesce(t = 'add_to_cart' AND lv = sess, false) AS cart_ok FROM v),
c2 AS (SELECT *, last(CASE WHEN cart_ok THEN sess END IGNORE NULLS) OVER (PARTITION BY user_id
        ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lc FROM c),
b AS (SELECT *, coalesce(t = 'purchase' AND lc = sess, false) AS buy_ok FROM c2),
ss AS (SELECT user_id, sess, min(event_time) AS start, bool_or(t = 'view') AS viewed,
         bool_or(cart_ok) AS carted, bool_or(buy_ok) AS bought FROM b GROUP BY 1, 2)
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
  count(DISTINCT user_id) FILTER (WHERE viewed) AS view_users,
  count(DISTINCT user_id) FILTER (WHERE carted) AS cart_users,
  count(DISTINCT user_id) FILTER (WHERE bought) AS purchase_users
FROM ss GROUP BY 1
"""
