"""Jobs without SQL: checked against brute force in Python, bounds and exact round trips."""

from __future__ import annotations

import itertools
import json
import math

import pytest
from pyspark.sql import functions as F

from tablesmith.plans import activity, members
from tablesmith.sources.tables import MEMBER_FEED_SCHEMA, MEMBERS_SCHEMA


def american_soundex(name: str) -> str | None:
    letters = [c.upper() for c in name if "A" <= c.upper() <= "Z" and c.isascii()]
    if not letters:
        return None
    codes = {**dict.fromkeys("BFPV", "1"), **dict.fromkeys("CGJKQSXZ", "2"), **dict.fromkeys("DT", "3"),
             "L": "4", **dict.fromkeys("MN", "5"), "R": "6"}
    out = letters[0]
    prev = codes.get(letters[0], "")
    for c in letters[1:]:
        code = codes.get(c, "")
        if code and code != prev:
            out += code
        if c not in "HW":
            prev = code
    return (out + "000")[:4]


def test_soundex_matches_brute_force(spark, sf001):
    got = {(r["feed_member_id"], r["member_id"]) for r in members.new_member_soundex_matches(spark, sf001).collect()}
    mem = spark.read.parquet(f"{sf001}/members.parquet").select("member_id", "full_name").collect()
    feed = spark.read.parquet(f"{sf001}/member_feed.parquet").select("member_id", "full_name").collect()
    known = {r["member_id"] for r in mem}
    new = {(r["member_id"], r["full_name"]) for r in feed
           if r["member_id"] is not None and r["member_id"] not in known and r["full_name"] is not None}
    want = set()
    for fid, fname in new:
        code = american_soundex(fname.strip())
        if code is None:
            continue
        for m in mem:
            if m["full_name"] is not None and american_soundex(m["full_name"].strip()) == code:
                want.add((fid, m["member_id"]))
    assert got == want


def test_amount_quantiles_rank_bound(spark, sf001):
    rows = activity.amount_quantiles(spark, sf001).collect()
    ev = spark.read.parquet(f"{sf001}/activity.parquet").dropDuplicates(["event_id"]).where("amount IS NOT NULL")
    groups = {}
    for r in ev.select("device", "amount").collect():
        groups.setdefault(r["device"], []).append(r["amount"])
    assert len(rows) == 4 * len(groups)
    for r in rows:
        values = sorted(groups[r["device"]])
        n = len(values)
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_activity_sample_bounds(spark, sf001):
    a = activity.activity_sample(spark, sf001)
    b = activity.activity_sample(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/activity.parquet")
    n = raw.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(raw).count() == 0
    assert abs(a.count() - 0.1 * n) <= 3 * math.sqrt(0.09 * n)


def parse_like_python(props):
    if props is None:
        return "null_input", None
    try:
        obj = json.loads(props)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    ms = obj.get("ms")
    if isinstance(ms, bool) or not isinstance(ms, int) or not -(2**31) <= ms < 2**31:
        return "bad_field", None
    return None, ms


def test_props_parsing_matches_python(spark, odd):
    got = {(r["event_id"], r["error"], r["ms"]) for r in activity.props_dead_letters(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/activity.parquet").select("event_id", "props").collect()
    want = {(r["event_id"], *parse_like_python(r["props"])) for r in raw}
    assert got == want


def test_dead_letter_summary_adds_up(spark, sf001):
    r = activity.dead_letter_run_summary(spark, sf001).first()
    assert r["input_rows"] == r["output_rows"] + r["error_rows"] + r["filtered_rows"]
    assert r["filtered_rows"] == 0
    assert r["error_rows"] == r["error_null_input"] + r["error_malformed"] + r["error_bad_field"]


def test_stage_metrics(spark, sf001):
    m = {r["stage"]: r for r in activity.ingest_stage_metrics(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/activity.parquet")
    distinct = raw.select("event_id").distinct().count()
    assert (m["read"]["row_count"], m["deduplicated"]["row_count"], m["written"]["row_count"]) == (
        raw.count(), distinct, distinct)
    assert [m[s]["position"] for s in ("read", "deduplicated", "written")] == [1, 2, 3]
    assert m["written"]["schema"].endswith("event_date date, is_late boolean")


def test_schema_findings(spark, sf001):
    got = {(r["column_name"], r["finding"], r["expected_type"], r["actual_type"])
           for r in members.member_schema_check(spark, sf001).collect()}
    assert got == {("birth_date", "type", "string", "date"), ("loyalty_tier", "missing", "string", None),
                   ("updated_at", "extra", None, "timestamp")}


def test_topic_records_round_trip(spark, sf001):
    records = activity.activity_topic_publish(spark, sf001)
    schema = spark.read.parquet(f"{sf001}/activity.parquet").schema
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    decoded = records.select(F.from_json(F.col("value").cast("string"), schema, opts).alias("r")).select("r.*")
    raw = spark.read.parquet(f"{sf001}/activity.parquet")
    assert decoded.exceptAll(raw).count() == 0 and raw.exceptAll(decoded).count() == 0
    keyed = records.select(F.col("key").cast("string").alias("k"),
                           F.from_json(F.col("value").cast("string"), schema)["user_id"].cast("string").alias("u"))
    assert keyed.where(~F.col("k").eqNullSafe(F.col("u"))).count() == 0


@pytest.mark.parametrize("name", ["members_catalog_publish"])
def test_catalog_objects_exist(spark, sf001, name):
    getattr(members, name)(spark, sf001)
    assert spark.catalog.tableExists("members_published")
    assert spark.catalog.tableExists("premium_members")


def test_funnel_on_built_rows(spark):
    import datetime as dt

    from tablesmith.session import new_work_dir

    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    d2 = dt.datetime(2025, 1, 2, 10, 0, 0)
    # Made-up events: user 1 has a full funnel, then a session with a cart before any view and a
    # purchase without a cart (the last view comes exactly five minutes later, same session);
    # user 2 has three events at one instant, ordered by id; one replayed copy; one NULL user.
    rows = [
        (1, t0, t0, 1, "view", None),
        (2, t0 + m, t0 + m, 1, "add_to_cart", None),
        (3, t0 + 2 * m, t0 + 2 * m, 1, "Purchase ", 10.0),
        (4, t0 + 7 * m + dt.timedelta(seconds=1), t0 + 8 * m, 1, "add_to_cart", None),
        (5, t0 + 8 * m, t0 + 8 * m, 1, " VIEW", None),
        (6, t0 + 9 * m, t0 + 9 * m, 1, "purchase", 5.0),
        (7, t0 + 14 * m, t0 + 14 * m, 1, "view", None),
        (8, d2, d2, 2, "view", None),
        (9, d2, d2, 2, "add_to_cart", None),
        (10, d2, d2, 2, "purchase", 3.0),
        (10, d2, d2, 2, "purchase", 3.0),
        (11, d2, d2, None, "view", None),
    ]
    schema = "event_id long, event_time timestamp, ingest_time timestamp, user_id long, event_type string, amount double"
    root = new_work_dir(spark, "funnel")
    df = spark.createDataFrame(rows, schema).withColumn("device", F.lit(None).cast("string")).withColumn(
        "props", F.lit(None).cast("string"))
    df.write.parquet(f"{root}/activity.parquet")
    got = {r["day"].isoformat(): (r["sessions"], r["view_users"], r["cart_users"], r["purchase_users"])
           for r in activity.activity_funnel(spark, root).collect()}
    assert got == {"2025-01-01": (2, 1, 1, 1), "2025-01-02": (1, 1, 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_row_per_feed_key(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    out = members.member_feed_one_per_key(spark, root)
    feed = spark.read.parquet(f"{root}/member_feed.parquet")
    assert out.exceptAll(feed).count() == 0
    assert out.count() == out.select("member_id").distinct().count() == feed.select("member_id").distinct().count()


def test_soundex_matches_follow_the_member(spark, tmp_path):
    """All matches of a member stand together, which keeps stored results small."""
    # Made-up people whose names share two codes.
    names = ["Robert", "Rupert", "Ashcraft", "Ashcroft"]
    for table, schema, first, rows in (("members", MEMBERS_SCHEMA, 0, 40), ("member_feed", MEMBER_FEED_SCHEMA, 1000, 12)):
        people = spark.range(first, first + rows, 1, 1).select(F.col("id").alias("member_id"), F.element_at(F.array(*map(F.lit, names)), (F.col("id") % 4 + 1).cast("int")).alias("full_name"))
        people.select(*((F.col(f.name) if f.name in people.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema)).write.parquet(f"{tmp_path}/{table}.parquet")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = [r["member_id"] for r in members.new_member_soundex_matches(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(found) == 40 * 6
    assert 1 + sum(a != b for a, b in zip(found, found[1:])) == 40
