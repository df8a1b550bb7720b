"""Stored summaries, sampled intervals and file models against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.functions.scoring import file_model, logistic_model
from tablesmith.operators import sketches
from tablesmith.operators.bootstrap import mean_intervals
from tablesmith.operators.dedup import distinct_events
from tablesmith.operators.events import parse_props
from tablesmith.plans import summaries
from tablesmith.session import new_work_dir
from tablesmith.sources.tables import load

USERS = """
WITH e AS (SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d, user_id FROM '{path}'),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT day, count(DISTINCT user_id) FILTER (WHERE d = day), count(DISTINCT user_id) FILTER (WHERE d > day - 7), count(DISTINCT user_id)
FROM days LEFT JOIN e ON d BETWEEN day - 27 AND day GROUP BY day
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_users(spark, data_root, folder):
    found = {r.day: tuple(r[1:]) for r in summaries.active_users_rolling(spark, f"{data_root}/{folder}").collect()}
    exact = {r[0]: r[1:] for r in duckdb.sql(USERS.format(path=f"{data_root}/{folder}/activity.parquet")).fetchall()}
    assert found.keys() == exact.keys()
    for day, numbers in exact.items():
        assert all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip(found[day], numbers)), (day, found[day], numbers)


def test_loads_of_users_can_be_repeated(spark, sf0001):
    activity, path = load(spark, sf0001, "activity"), new_work_dir(spark, "users")
    for part in ("ingest_time < '2025-02-01'", "ingest_time >= '2025-02-01'", "ingest_time < '2025-02-01'"):
        summaries.store_user_summaries(activity.where(part), path)
    assert sorted(summaries.active_users(spark, path).collect()) == sorted(summaries.active_users_rolling(spark, sf0001).collect())


def test_page_timings(spark, sf001):
    events = parse_props(distinct_events(load(spark, sf001, "activity"))).where("not failed")
    by_day = defaultdict(list)
    for r in events.select(F.to_date("event_time").alias("d"), "device", "ms").collect():
        by_day[r.d.toordinal(), r.device].append(r.ms)
    found = summaries.page_timing_percentiles(spark, sf001).collect()
    assert {(r.day.toordinal(), r.device) for r in found} == by_day.keys() and len(found) == len(by_day)
    for r in found:
        week = [ms for back in range(7) for ms in by_day.get((r.day.toordinal() - back, r.device), [])]
        assert r.timings == len(week)
        for p, value in ((0.5, r.median_ms), (0.95, r.p95_ms)):
            assert value in week
            assert sum(ms < value for ms in week) <= (p + 0.01) * len(week)
            assert sum(ms <= value for ms in week) >= (p - 0.01) * len(week)


def test_profile_from_summaries(spark, sf001):
    rows, path = load(spark, sf001, "activity"), new_work_dir(spark, "profile")
    day = F.to_date("event_time")
    sketches.store_column_summaries(rows.where(day < "2025-02-01"), path, day)
    sketches.store_column_summaries(rows.where(day >= "2025-02-01"), path, day)
    found = {r.column_name: r for r in sketches.column_profile(spark, path).collect()}
    exact = rows.agg(*(f(F.col(c)).alias(f"{c}{k}") for c in rows.columns for k, f in enumerate((F.count, F.count_distinct)))).first()
    for c in rows.columns:
        assert found[c]["count"] == exact[f"{c}0"] and found[c].null_count == rows.count() - exact[f"{c}0"]
        assert abs(found[c].distinct_count - exact[f"{c}1"]) <= max(1, 0.03 * exact[f"{c}1"]), c
    january = sketches.column_profile(spark, path, ("2025-01-01", "2025-01-31")).where("column_name = 'event_id'").first()
    assert january["count"] == rows.where(day.between("2025-01-01", "2025-01-31")).count()


def test_mean_intervals(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("g"), F.col("id") % 3)).alias("g"), (F.pmod(F.hash("id"), F.lit(1000)) / 7.0).alias("v"))
    rows = rows.unionAll(spark.createDataFrame([(-1, "one", 5.0), (-2, "none", None)], rows.schema))
    found = {r.g: r for r in mean_intervals(rows, "g", "v", F.col("id")).collect()}
    assert found.keys() == {None, "g1", "g2", "one"}
    assert (found["one"].lower, found["one"].mean, found["one"].upper) == (5.0, 5.0, 5.0)
    for r in rows.where("id >= 0").groupBy("g").agg(F.count("v").alias("n"), F.avg("v").alias("m"), F.stddev("v").alias("s")).collect():
        e = r.s / math.sqrt(r.n)
        assert found[r.g].n == r.n and found[r.g].mean == pytest.approx(r.m)
        assert abs(found[r.g].lower - (r.m - 1.96 * e)) < 0.6 * e and abs(found[r.g].upper - (r.m + 1.96 * e)) < 0.6 * e
    again = mean_intervals(rows.orderBy(F.desc("v")).repartition(5), "g", "v", F.col("id"))
    assert {r.g: r for r in again.collect()} == found


def test_file_model_equals_row_by_row(spark, sf001):
    path = new_work_dir(spark, "model")
    spec = '{"intercept": 0.25, "numeric": {"feature1": -1.5, "feature2": 0.5}, "levels": {"category": {"zeta": 2, "alpha": -1}}}'
    spark.createDataFrame([(spec,)], "value string").coalesce(1).write.text(path)
    columns = ["feature1", "feature2", "category"]
    rows = load(spark, sf001, "scoring_samples").limit(300).select("sample_id", *columns).persist()
    found = {r.sample_id: r.p for r in rows.select("sample_id", file_model(spark, path, logistic_model, columns).alias("p")).collect()}
    model = logistic_model(spec.encode())
    for r in rows.collect():
        assert found[r.sample_id] == pytest.approx(float(model(pd.DataFrame([r.asDict()])[columns]).iloc[0]), abs=1e-12)
    spark.createDataFrame([(spec,)], "value string").coalesce(1).write.mode("append").text(path)
    with pytest.raises(ValueError, match="several"):
        file_model(spark, path, logistic_model, columns)
