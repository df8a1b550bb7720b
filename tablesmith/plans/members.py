"""Jobs over the member dimension and its upstream change feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tablesmith.operators.dedup import current_purchases, distinct_events, drop_incomplete_then_duplicates, one_per_key
from tablesmith.operators.history import resolve_changes, scd2_history, split_resolved, upsert_rows, winners
from tablesmith.operators.matching import near_string_pairs, normalised_email, pairs_on_key, soundex_code
from tablesmith.operators.quality import profile, schema_findings
from tablesmith.session import new_work_dir, store
from tablesmith.sources.parts import KeyedTable
from tablesmith.sources.tables import MEMBERS_SCHEMA, load, table_path
from tablesmith.sources.writers import publish, read_published, write_table

CONTACT_COLUMNS = ["full_name", "email", "phone", "country", "segment"]
MEMBER_COLUMNS = [f.name for f in MEMBERS_SCHEMA.fields]


def member_feed_one_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One whole change row per member key (NULL counts as one key)."""
    return one_per_key(load(spark, root, "member_feed"), ["member_id"])


def read_evolving(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet files whose columns grew over time as one table.

    Schema merging unions the columns; files written before a column existed
    read NULL for it.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df


def safe_read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path``; an absent path gives an empty table with ``schema``.

    Only a missing path is forgiven; any other error still fails the job.
    """
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as err:
        if (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return spark.createDataFrame([], schema)
        raise


def safe_read_missing(spark: SparkSession, root: str) -> DataFrame:
    """The members table read safely, united with a read of a path that does not exist."""
    present = safe_read(spark, table_path(root, "members"), MEMBERS_SCHEMA)
    absent = safe_read(spark, f"{new_work_dir(spark, 'missing')}/no-such-table", MEMBERS_SCHEMA)
    return present.unionByName(absent)


SAFE_READ_MISSING_SQL = "SELECT * FROM members"


#: Parts of the stored member table; a merge rewrites those that its changes fall into.
MEMBER_PARTS = 64


def _feed_winners(spark: SparkSession, root: str, run_dir: str, within: tuple[str, ...] = ()) -> DataFrame:
    """The winning feed rows; the rejected ones go to ``rejects`` in the run's folder."""
    won, rejects = split_resolved(store(resolve_changes(load(spark, root, "member_feed"), "member_id", "changed_at", within), "member-changes"))
    write_table(rejects, f"{run_dir}/rejects", mode="append")
    return won


def apply_feed_whole_rows(members: DataFrame, won: DataFrame) -> DataFrame:
    """Members after overwriting whole rows by key from the winning feed rows."""
    t, s = F.col, F.col
    updates = {c: s(f"s.{c}") for c in CONTACT_COLUMNS}
    updates.update({"member_id": s("s.member_id"), "birth_date": t("t.birth_date"), "joined_at": t("t.joined_at"),
                    "updated_at": s("s.changed_at")})
    inserts = {c: s(f"s.{c}") for c in CONTACT_COLUMNS}
    inserts.update({"member_id": s("s.member_id"), "birth_date": F.lit(None).cast("date"),
                    "joined_at": F.lit(None).cast("timestamp"), "updated_at": s("s.changed_at")})
    return upsert_rows(members, won, "member_id", updates, inserts)


def apply_feed_contacts(members: DataFrame, won: DataFrame) -> DataFrame:
    """Members after updating only email and phone on a match and inserting new members."""
    t, s = F.col, F.col
    updates = {c: t(f"t.{c}") for c in MEMBER_COLUMNS}
    updates.update({"email": s("s.email"), "phone": s("s.phone"), "updated_at": s("s.changed_at")})
    inserts = {c: s(f"s.{c}") for c in CONTACT_COLUMNS}
    inserts.update({"member_id": s("s.member_id"), "birth_date": F.lit(None).cast("date"),
                    "joined_at": F.lit(None).cast("timestamp"), "updated_at": s("s.changed_at")})
    return upsert_rows(members, won, "member_id", updates, inserts)


def merge_feed(spark: SparkSession, root: str, folder: str, won: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Store ``members`` in parts under ``folder``, unless that is done, and merge the winning feed rows into it."""
    table = KeyedTable(spark, folder, "member_id", MEMBERS_SCHEMA, MEMBER_PARTS)
    if not table.exists():
        table.create(load(spark, root, "members").select(*MEMBER_COLUMNS))
    table.merge(won, apply)
    return table.read()


def member_upsert_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to members, whole rows by key; publish a new version."""
    run_dir = new_work_dir(spark, "members-scd1")
    return merge_feed(spark, root, f"{run_dir}/members", _feed_winners(spark, root, run_dir), apply_feed_whole_rows)


FEED_WINNERS_SQL = """
SELECT * EXCLUDE (ties) FROM (
  SELECT t.*, count(*) OVER (PARTITION BY member_id) AS ties FROM (
    SELECT * FROM (SELECT DISTINCT * FROM member_feed WHERE member_id IS NOT NULL)
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY member_id)
  ) t
) WHERE ties = 1
"""

MEMBER_UPSERT_SCD1_SQL = f"""
WITH w AS ({FEED_WINNERS_SQL})
SELECT coalesce(w.member_id, m.member_id) AS member_id,
  CASE WHEN w.member_id IS NOT NULL THEN w.full_name ELSE m.full_name END AS full_name,
  CASE WHEN w.member_id IS NOT NULL THEN w.email ELSE m.email END AS email,
  CASE WHEN w.member_id IS NOT NULL THEN w.phone ELSE m.phone END AS phone,
  CASE WHEN w.member_id IS NOT NULL THEN w.country ELSE m.country END AS country,
  CASE WHEN w.member_id IS NOT NULL THEN w.segment ELSE m.segment END AS segment,
  m.birth_date, m.joined_at,
  CASE WHEN w.member_id IS NOT NULL THEN w.changed_at ELSE m.updated_at END AS updated_at
FROM members m FULL JOIN w ON m.member_id = w.member_id
"""


def member_merge_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into members updating only contact columns; publish a new version."""
    run_dir = new_work_dir(spark, "members-merge")
    return merge_feed(spark, root, f"{run_dir}/members", _feed_winners(spark, root, run_dir), apply_feed_contacts)


MEMBER_MERGE_CONTACTS_SQL = f"""
WITH w AS ({FEED_WINNERS_SQL})
SELECT coalesce(m.member_id, w.member_id) AS member_id,
  CASE WHEN m.member_id IS NOT NULL THEN m.full_name ELSE w.full_name END AS full_name,
  CASE WHEN w.member_id IS NOT NULL THEN w.email ELSE m.email END AS email,
  CASE WHEN w.member_id IS NOT NULL THEN w.phone ELSE m.phone END AS phone,
  CASE WHEN m.member_id IS NOT NULL THEN m.country ELSE w.country END AS country,
  CASE WHEN m.member_id IS NOT NULL THEN m.segment ELSE w.segment END AS segment,
  m.birth_date, m.joined_at,
  CASE WHEN w.member_id IS NOT NULL THEN w.changed_at ELSE m.updated_at END AS updated_at
FROM members m FULL JOIN w ON m.member_id = w.member_id
"""


def member_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Full member history, feed batches applied in order; publish the new history."""
    run_dir = new_work_dir(spark, "members-scd2")
    changes = _feed_winners(spark, root, run_dir, within=("batch_no",))
    history = scd2_history(
        load(spark, root, "members"), changes, "member_id", CONTACT_COLUMNS, ["birth_date"],
        "updated_at", "changed_at", "batch_no",
    )
    publish(history, f"{run_dir}/history")
    return read_published(spark, f"{run_dir}/history")


MEMBER_SCD2_HISTORY_SQL = """
WITH w AS (
  SELECT * EXCLUDE (ties) FROM (
    SELECT t.*, count(*) OVER (PARTITION BY batch_no, member_id) AS ties FROM (
      SELECT * FROM (SELECT DISTINCT * FROM member_feed WHERE member_id IS NOT NULL)
      QUALIFY changed_at = max(changed_at) OVER (PARTITION BY batch_no, member_id)
    ) t
  ) WHERE ties = 1),
c AS (
  SELECT member_id, full_name, email, phone, country, segment, birth_date, updated_at AS valid_from, 0 AS b FROM members
  UNION ALL
  SELECT member_id, full_name, email, phone, country, segment, NULL, changed_at, batch_no FROM w),
o AS (
  SELECT * FROM c WINDOW k AS (PARTITION BY member_id ORDER BY b)
  QUALIFY lag(b) OVER k IS NULL OR
    (full_name, email, phone, country, segment) IS DISTINCT FROM
    (lag(full_name) OVER k, lag(email) OVER k, lag(phone) OVER k, lag(country) OVER k, lag(segment) OVER k))
SELECT member_id, full_name, email, phone, country, segment,
  max(CASE WHEN b = 0 THEN birth_date END) OVER (PARTITION BY member_id) AS birth_date,
  valid_from, lead(valid_from) OVER (PARTITION BY member_id ORDER BY b) AS valid_to,
  lead(valid_from) OVER (PARTITION BY member_id ORDER BY b) IS NULL AS is_current
FROM o
"""


def member_same_email_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of members sharing one normalised email (with '@')."""
    members = load(spark, root, "members")
    email = normalised_email()
    keyed = F.when(email.contains("@"), email)
    return pairs_on_key(members, "member_id", keyed, "email")


MEMBER_SAME_EMAIL_PAIRS_SQL = """
WITH e AS (SELECT member_id, lower(trim(email)) AS email FROM members WHERE contains(lower(trim(email)), '@'))
SELECT a.member_id AS member_id_a, b.member_id AS member_id_b, a.email FROM e a JOIN e b
  ON a.email = b.email AND a.member_id < b.member_id
"""


def member_name_near_pairs(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Pairs of members whose trimmed lower-case names are within ``k`` edits.

    Matching runs on distinct names; member ids are attached afterwards, so
    a common name is compared once.
    """
    members = load(spark, root, "members").select("member_id", F.lower(F.trim("full_name")).alias("name"))
    members = members.where(F.col("name").isNotNull())
    names = members.select("name").distinct()
    near = near_string_pairs(names, "name", k)
    # Either name may belong to the smaller member, so every pair of names is looked up in both orders.
    sides = F.array(F.struct("left", "right"), F.struct(F.col("right").alias("left"), F.col("left").alias("right")))
    same = names.select(F.col("name").alias("left"), F.col("name").alias("right"), F.lit(0).alias("distance"))
    all_pairs = near.select(F.inline(sides), "distance").unionByName(same)
    a = members.select(F.col("member_id").alias("member_id_a"), F.col("name").alias("name_a"))
    b = members.select(F.col("member_id").alias("member_id_b"), F.col("name").alias("name_b"))
    both = all_pairs.join(a, F.col("left") == F.col("name_a")).join(b, (F.col("right") == F.col("name_b")) & (F.col("member_id_a") < F.col("member_id_b")))
    return both.select("member_id_a", "member_id_b", "name_a", "name_b", F.col("distance").cast("int"))


def new_member_soundex_matches(spark: SparkSession, root: str) -> DataFrame:
    """New members in the feed matched to existing members whose names sound alike."""
    members = load(spark, root, "members")
    feed = load(spark, root, "member_feed").where(F.col("member_id").isNotNull() & F.col("full_name").isNotNull())
    new = feed.join(members.select("member_id"), "member_id", "left_anti").select("member_id", "full_name").distinct()
    left = new.select(F.col("member_id").alias("feed_member_id"), F.col("full_name").alias("feed_name"),
                      soundex_code(F.trim("full_name")).alias("code"))
    right = members.where(F.col("full_name").isNotNull()).select(
        "member_id", F.col("full_name").alias("member_name"), soundex_code(F.trim("full_name")).alias("_code")
    )
    # Members come one after the other with all their matches, so stored results repeat the longer side's values in a row.
    joined = right.join(left.where(F.col("code").isNotNull()), F.col("code") == F.col("_code"))
    return joined.select("feed_member_id", "member_id", "feed_name", "member_name", "code")


def members_catalog_publish(spark: SparkSession, root: str, table: str = "members_published", view: str = "premium_members") -> DataFrame:
    """Publish members as a managed catalog table and a view of premium members."""
    load(spark, root, "members").write.mode("overwrite").saveAsTable(table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT member_id, full_name, country FROM {table} WHERE segment = 'premium'"
    )
    return spark.table(view)


MEMBERS_CATALOG_PUBLISH_SQL = "SELECT member_id, full_name, country FROM members WHERE segment = 'premium'"


def member_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed from and added to members by the whole-row feed upsert (as bags)."""
    before = load(spark, root, "members").select(*MEMBER_COLUMNS)
    after = member_upsert_scd1(spark, root).select(*MEMBER_COLUMNS)
    removed = before.exceptAll(after).select(F.lit("removed").alias("side"), "*")
    added = after.exceptAll(before).select(F.lit("added").alias("side"), "*")
    return removed.unionByName(added)


MEMBER_SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({MEMBER_UPSERT_SCD1_SQL})
SELECT 'removed' AS side, * FROM (SELECT * FROM members EXCEPT ALL SELECT * FROM a)
UNION ALL
SELECT 'added' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM members)
"""


def member_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per member column: non-NULL count, NULLs, NULL share, distinct values, cardinality."""
    return profile(load(spark, root, "members"))


MEMBER_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count,
  CASE WHEN count(*) > 0 THEN (count(*) - count({c})) * 100.0 / count(*) END AS null_percentage,
  count(DISTINCT {c}) AS distinct_count,
  CASE WHEN count(*) > 0 THEN count(DISTINCT {c}) * 1.0 / count(*) END AS cardinality FROM members"""
    for c in MEMBER_COLUMNS
)

EXPECTED_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("joined_at", T.TimestampType()),
        T.StructField("loyalty_tier", T.StringType()),
    ]
)
FINDINGS_SCHEMA = "column_name string, finding string, expected_type string, actual_type string"


def member_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, extra and mistyped member columns against the expected schema."""
    actual = load(spark, root, "members").schema
    return spark.createDataFrame(schema_findings(actual, EXPECTED_MEMBER_SCHEMA), FINDINGS_SCHEMA)


def feed_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """The member feed without incomplete rows, then without exact duplicates."""
    return drop_incomplete_then_duplicates(load(spark, root, "member_feed"))


FEED_CLEAN_ROWS_SQL = """
SELECT DISTINCT * FROM member_feed WHERE member_id IS NOT NULL AND full_name IS NOT NULL AND email IS NOT NULL
  AND phone IS NOT NULL AND country IS NOT NULL AND segment IS NOT NULL AND changed_at IS NOT NULL AND batch_no IS NOT NULL
"""

class DuplicateEntityError(ValueError):
    """A feature table has more than one row for an entity."""


def write_feature(df: DataFrame, store_root: str, name: str, version: int, entity: str) -> str:
    """Store a feature table under ``name/v<version>`` after checking entity ids are unique."""
    dupes = df.groupBy(entity).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateEntityError(f"feature table {name} repeats {entity} {dupes[0][entity]}")
    path = f"{store_root}/{name}/v{version}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_feature(spark: SparkSession, store_root: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store_root}/{name}/v{version}")


def join_features(spark: SparkSession, entities: DataFrame, store_root: str, features: list[tuple[str, int]], entity: str) -> DataFrame:
    """Left-join chosen feature tables onto an entity list (NULL when absent)."""
    out = entities
    for name, version in features:
        out = out.join(read_feature(spark, store_root, name, version), entity, "left")
    return out


def member_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Store member spend and event-count features (version 1) and join them onto sampled members."""
    store = new_work_dir(spark, "features")
    cur = current_purchases(load(spark, root, "purchases")).where(F.col("status") != "cancelled")
    spend = cur.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast("double").alias("spend")
    )
    events = (
        distinct_events(load(spark, root, "activity")).where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("member_id")).agg(F.count(F.lit(1)).alias("events"))
    )
    write_feature(spend, store, "spend", 1, "member_id")
    write_feature(events, store, "events", 1, "member_id")
    entities = load(spark, root, "scoring_samples").select("member_id").distinct()
    return join_features(spark, entities, store, [("spend", 1), ("events", 1)], "member_id")


MEMBER_FEATURE_STORE_SQL = """
WITH cur AS (SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
    member_id DESC NULLS LAST, sku DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST,
    quantity DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, purchased_at DESC NULLS LAST) = 1),
s AS (SELECT member_id, CAST(sum(unit_price * quantity) AS DOUBLE) AS spend FROM cur
      WHERE status <> 'cancelled' AND member_id IS NOT NULL GROUP BY 1),
e AS (SELECT user_id AS member_id, count(DISTINCT event_id) AS events FROM activity WHERE user_id IS NOT NULL GROUP BY 1)
SELECT x.member_id, s.spend, e.events FROM (SELECT DISTINCT member_id FROM scoring_samples) x
LEFT JOIN s ON x.member_id = s.member_id LEFT JOIN e ON x.member_id = e.member_id
"""



def member_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows a merge would reject, with the reason: NULL key or an ambiguous latest change."""
    _, rejects = winners(load(spark, root, "member_feed"), "member_id", "changed_at")
    return rejects


MEMBER_FEED_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_feed WHERE member_id IS NOT NULL),
t AS (SELECT * FROM d QUALIFY changed_at = max(changed_at) OVER (PARTITION BY member_id)),
a AS (SELECT * FROM t QUALIFY count(*) OVER (PARTITION BY member_id) > 1)
SELECT *, 'null_key' AS reason FROM member_feed WHERE member_id IS NULL
UNION ALL SELECT *, 'ambiguous_key' FROM a
"""


CHURN_HORIZON_DAYS = 30


def member_churn_labels(spark: SparkSession, root: str, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Label members churned when no activity follows their last purchase within the horizon.

    Per member with a current, non-cancelled purchase: ``active_after`` is
    whether any distinct activity event of that user falls in
    (last purchase, last purchase + horizon]; ``churned`` is its negation,
    NULL when activity data does not cover the whole window.  Activity is
    first reduced to one row per user and day (first and last event time),
    so a very active user adds at most one row per day; the window is
    matched day by day with an equi-join, and only its first and last day
    need the exact times.
    """
    cur = current_purchases(load(spark, root, "purchases")).where(
        (F.col("status") != "cancelled") & F.col("member_id").isNotNull()
    )
    last = cur.groupBy("member_id").agg(F.max("purchased_at").alias("last_purchase_at"))
    last = last.withColumn("_until", F.col("last_purchase_at") + F.expr(f"INTERVAL {int(horizon_days)} DAYS"))
    events = distinct_events(load(spark, root, "activity"))
    days = events.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", F.to_date("event_time").alias("_day")
    ).agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
    probe = last.select(
        "member_id", "last_purchase_at", "_until",
        F.explode(F.sequence(F.to_date("last_purchase_at"), F.to_date("_until"))).alias("_pday"),
    )
    hits = probe.join(days, (probe["member_id"] == days["user_id"]) & (probe["_pday"] == days["_day"]))
    hits = hits.where((F.col("_last") > F.col("last_purchase_at")) & (F.col("_first") <= F.col("_until")))
    active = hits.select(F.col("member_id").alias("_active_id")).distinct()
    span = events.agg(F.min("event_time").alias("_from"), F.max("event_time").alias("_to"))
    labelled = last.join(active, last["member_id"] == active["_active_id"], "left").crossJoin(F.broadcast(span))
    active_after = F.col("_active_id").isNotNull()
    covered = (F.col("last_purchase_at") >= F.col("_from")) & (F.col("_until") <= F.col("_to"))
    return labelled.select(
        "member_id", "last_purchase_at", active_after.alias("active_after"),
        F.when(covered, ~active_after).alias("churned"),
    )


MEMBER_CHURN_LABELS_SQL = """
WITH cur AS (SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC, status DESC,
    member_id DESC NULLS LAST, sku DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST,
    quantity DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, purchased_at DESC NULLS LAST) = 1),
l AS (SELECT member_id, max(purchased_at) AS last_purchase_at FROM cur
      WHERE status <> 'cancelled' AND member_id IS NOT NULL GROUP BY 1),
e AS (SELECT DISTINCT event_id, user_id, event_time FROM activity),
a AS (SELECT DISTINCT l.member_id FROM l JOIN e ON e.user_id = l.member_id
      AND e.event_time > l.last_purchase_at AND e.event_time <= l.last_purchase_at + INTERVAL 30 DAYS),
s AS (SELECT min(event_time) AS t0, max(event_time) AS t1 FROM e)
SELECT l.member_id, l.last_purchase_at, a.member_id IS NOT NULL AS active_after,
  CASE WHEN l.last_purchase_at >= s.t0 AND l.last_purchase_at + INTERVAL 30 DAYS <= s.t1
       THEN a.member_id IS NULL END AS churned
FROM l LEFT JOIN a ON l.member_id = a.member_id, s
"""
