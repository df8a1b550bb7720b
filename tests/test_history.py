"""Merges, history and incremental loads: laws on the real tables and on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.history import retain_history, scd2_history, state_as_of, winners
from tablesmith.operators.quality import QualityGateError
from tablesmith.plans import entities, loads, members
from tablesmith.session import new_work_dir
from tablesmith.sources.tables import load


def test_scd2_one_current_row_and_no_overlap(spark, sf001):
    hist = members.member_scd2_history(spark, sf001)
    assert hist.groupBy("member_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("member_id").orderBy("valid_from")
    gaps = hist.withColumn("next_from", F.lead("valid_from").over(w)).where(
        F.col("next_from").isNotNull() & (F.col("valid_to") != F.col("next_from")))
    assert gaps.count() == 0


def test_upsert_is_idempotent(spark, sf001):
    feed = load(spark, sf001, "member_feed")
    won, _ = winners(feed, "member_id", "changed_at")
    once = members.apply_feed_whole_rows(load(spark, sf001, "members"), won)
    twice = members.apply_feed_whole_rows(once.select(*members.MEMBER_COLUMNS), won)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_winners_reject_null_and_ambiguous(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "a", t), (1, "a", t), (2, "b", t), (2, "c", t), (None, "d", t), (3, "e", t - dt.timedelta(days=1)),
            (3, "f", t)]
    df = spark.createDataFrame(rows, "member_id long, v string, changed_at timestamp")
    won, rejected = winners(df, "member_id", "changed_at")
    assert sorted((r["member_id"], r["v"]) for r in won.collect()) == [(1, "a"), (3, "f")]
    assert sorted(r["reason"] for r in rejected.collect()) == ["ambiguous_key", "ambiguous_key", "null_key"]


def test_scd2_small(spark):
    t0 = dt.datetime(2025, 1, 1)
    initial = spark.createDataFrame([(1, "x", dt.date(1990, 1, 1), t0)], "id long, v string, b date, u timestamp")
    changes = spark.createDataFrame(
        [(1, "x", t0 + dt.timedelta(days=1), 1), (1, "y", t0 + dt.timedelta(days=2), 2),
         (2, None, t0 + dt.timedelta(days=2), 2), (2, None, t0 + dt.timedelta(days=3), 3)],
        "id long, v string, c timestamp, batch int")
    hist = scd2_history(initial, changes, "id", ["v"], ["b"], "u", "c", "batch").orderBy("id", "valid_from").collect()
    assert [(r["id"], r["v"], r["is_current"], r["b"]) for r in hist] == [
        (1, "x", False, dt.date(1990, 1, 1)), (1, "y", True, dt.date(1990, 1, 1)), (2, None, True, None)]


def test_retention_keeps_state(spark, sf001):
    log = load(spark, sf001, "entity_log")
    kept = retain_history(log, "entity_id", "value", "event_timestamp", "seq", "log_id", "2025-03-01T00:00:00Z")
    for as_of in ["2025-03-01T00:00:00Z", "2025-03-15T00:00:00Z", None]:
        full = state_as_of(log, "entity_id", "value", "event_timestamp", "seq", as_of)
        cut = state_as_of(kept, "entity_id", "value", "event_timestamp", "seq", as_of)
        assert full.exceptAll(cut).count() == 0 and cut.exceptAll(full).count() == 0


def test_log_append_twice_repeats_keys(spark, sf001):
    path = f"{new_work_dir(spark, 'log-test')}/log"
    batch = load(spark, sf001, "entity_log")
    entities.append_to_log(spark, batch, path, 7, "2025-04-01T00:00:00Z")
    entities.append_to_log(spark, batch, path, 7, "2025-04-01T00:00:00Z")
    stored = spark.read.parquet(path)
    assert stored.count() == 2 * batch.count()
    assert stored.select("record_key").distinct().count() == batch.select("log_id").distinct().count()


def test_upsert_runs_equal_full_load_and_rerun_is_noop(spark, sf001):
    work = new_work_dir(spark, "upsert-test")
    source = load(spark, sf001, "purchases")
    loads.upsert_run(spark, source, f"{work}/t", f"{work}/m", upper_bound=loads.CUT)
    second = loads.upsert_run(spark, source, f"{work}/t", f"{work}/m")
    third = loads.upsert_run(spark, source, f"{work}/t", f"{work}/m")
    full = loads.upsert_run(spark, source, f"{work}/full", f"{work}/full_marks")
    assert second.exceptAll(full).count() == 0 and full.exceptAll(second).count() == 0
    assert third.exceptAll(second).count() == 0 and second.exceptAll(third).count() == 0


def test_incremental_without_mark_loads_all(spark, sf001):
    work = new_work_dir(spark, "incr-test")
    source = load(spark, sf001, "purchases")
    first = loads.incremental_load(spark, source, f"{work}/t", f"{work}/m")
    assert first.count() == source.count()
    again = loads.incremental_load(spark, source, f"{work}/t", f"{work}/m")
    assert again.count() == 0


def test_run_without_its_mark_is_not_loaded_twice(spark, sf001):
    work = new_work_dir(spark, "incr-lost-mark")
    source = load(spark, sf001, "purchases")
    loads.incremental_load(spark, source, f"{work}/t", f"{work}/lost", upper_bound=loads.CUT)
    taken = loads.incremental_load(spark, source, f"{work}/t", f"{work}/m")
    assert taken.count() == source.where(F.col("updated_at") <= F.lit(loads.CUT)).count()
    loads.incremental_load(spark, source, f"{work}/t", f"{work}/m")
    assert spark.read.parquet(f"{work}/t").count() == source.count()


def test_gate_raises_before_write(spark, sf001):
    work = new_work_dir(spark, "gate-test")
    with pytest.raises(QualityGateError) as err:
        loads.gated_load(spark, load(spark, sf001, "purchases"), f"{work}/report", f"{work}/target")
    assert err.value.check == "null_ids"
    from tablesmith.session import path_exists

    assert not path_exists(spark, f"{work}/target")
    assert spark.read.parquet(f"{work}/report").count() == 4


def test_gate_passes_clean_batch(spark):
    work = new_work_dir(spark, "gate-ok")
    clean = spark.createDataFrame([(1, 2, 3.0, 1)], "purchase_id long, member_id long, unit_price double, quantity int")
    report = loads.gated_load(spark, clean, f"{work}/report", f"{work}/target")
    assert all(r["passed"] for r in report.collect())
    assert spark.read.parquet(f"{work}/target").count() == 1
    empty = spark.createDataFrame([], "purchase_id long")
    with pytest.raises(QualityGateError) as err:
        loads.gated_load(spark, empty, f"{work}/r2", f"{work}/t2")
    assert err.value.check == "non_empty"
