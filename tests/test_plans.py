"""Physical plans and layouts: pruning, pushdown, exchanges, native execution, file layout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablesmith.operators.layout import compact, zorder_write
from tablesmith.plans import activity, loads, purchases
from tablesmith.session import count_data_files, new_work_dir
from tablesmith.sources.tables import load
from tablesmith.sources.writers import current_version


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_week_read_prunes_partitions_and_columns(spark, sf001):
    target = new_work_dir(spark, "plan-week")
    activity.land_events(spark, load(spark, sf001, "activity", declared=True), target)
    week = activity.read_event_week(spark, target, "2025-02-03", "2025-02-09")
    text = plan_text(week)
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "props" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert week.count() == spark.read.parquet(target).where(
        F.col("event_date").between("2025-02-03", "2025-02-09")).count()


def test_filters_reach_the_scan(spark, sf001):
    incr = load(spark, sf001, "purchases").where(F.col("updated_at") > F.lit("2025-03-01").cast("timestamp"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan_text(incr)


def test_bucketed_join_has_no_exchange(spark, sf001):
    joined = loads.purchase_member_bucketed_join(spark, sf001)
    joined.count()
    text = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "SortMergeJoin" in text


def test_native_jobs_run_without_python(spark, sf001):
    for df in (purchases.purchase_status_counts(spark, sf001), activity.event_type_scaled_amounts(spark, sf001),
               purchases.member_spend_rank(spark, sf001)):
        text = plan_text(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_compaction_file_count(spark, sf001):
    work = new_work_dir(spark, "plan-compact")
    src = load(spark, sf001, "activity")
    src.repartition(200).write.parquet(f"{work}/small")
    assert count_data_files(spark, f"{work}/small", ".parquet") == 200
    version = compact(spark, f"{work}/small", f"{work}/table")
    assert current_version(spark, f"{work}/table") == version
    assert count_data_files(spark, version, ".parquet") == 1
    out = spark.read.parquet(version)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def _files_touching(spark, path: str, user: int) -> int:
    per_file = spark.read.parquet(path).groupBy(F.input_file_name().alias("f")).agg(
        F.min("user_id").alias("lo"), F.max("user_id").alias("hi"))
    return per_file.where((F.col("lo") <= user) & (F.col("hi") >= user)).count()


def test_zorder_skips_files(spark, sf001):
    work = new_work_dir(spark, "plan-zorder")
    src = load(spark, sf001, "activity")
    zorder_write(src, f"{work}/z", ["user_id", "event_time"], files=16)
    src.repartition(16).write.parquet(f"{work}/random")
    assert count_data_files(spark, f"{work}/z", ".parquet") >= 8
    users = [r["user_id"] for r in src.where("user_id IS NOT NULL").select("user_id").distinct().limit(5).collect()]
    z = sum(_files_touching(spark, f"{work}/z", u) for u in users)
    rnd = sum(_files_touching(spark, f"{work}/random", u) for u in users)
    assert z < rnd


def test_dynamic_overwrite_leaves_other_dates(spark, sf001):
    events = activity.clean_events(load(spark, sf001, "activity", declared=True))
    target = new_work_dir(spark, "plan-dynamic")
    early = events.where(F.col("event_date") < F.lit("2025-03-01").cast("date"))
    from tablesmith.sources.writers import write_table

    write_table(early, target, partition_by=["event_date"])
    keep = os.path.join(target.replace("file:", ""), "event_date=2025-01-15")
    before = sorted(os.listdir(keep))
    activity.reload_dates(spark, events.where(F.col("event_date") >= F.lit("2025-02-25").cast("date")), target)
    assert sorted(os.listdir(keep)) == before
    out = activity.read_events(spark, target)
    assert out.count() == events.count() == out.select("event_id").distinct().count()


def test_distinct_events_read_only_the_columns_a_report_uses(spark, sf0001):
    from tablesmith.plans.activity import top_active_users

    plan = top_active_users(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:bigint,user_id:bigint>" in plan
