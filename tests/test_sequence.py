"""Skew-balanced ordered operators equal plain windows, also when keys are sliced."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesmith.operators.ranking import ranks
from tablesmith.operators.sequence import exact_percentiles, forward_fill, neighbours, row_positions, running_sum, running_values


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    data = []
    for i in range(600):
        # one hot key with most rows, a few small keys and a NULL key
        key = 1 if i % 3 else rnd.choice([2, 3, None])
        t = base + dt.timedelta(minutes=rnd.randint(0, 500))
        value = None if i % 7 == 0 else float(rnd.randint(-20, 20))
        data.append((i, key, t, value, rnd.choice(["a", None, "b"])))
    data.append((600, 1, base, 1.0, "a"))
    data.append((600, 1, base, 1.0, "a"))
    return spark.createDataFrame(data, "id long, k long, t timestamp, v double, s string")


@pytest.mark.parametrize("slice_rows", [None, 5])
def test_positions_and_neighbours(spark, rows, slice_rows):
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy("t", "id")
    got = row_positions(rows, ["k"], order, F.unix_micros("t"), out="pos", count_out="n", slice_rows=slice_rows)
    want = rows.withColumn("pos", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    assert sorted(got.select("id", "k", "pos", "n").collect()) == sorted(want.select("id", "k", "pos", "n").collect())
    nb = neighbours(rows.where("id < 600"), ["k"], order, F.unix_micros("t"), "v", "prev", "next", slice_rows=slice_rows)
    plain = rows.where("id < 600").select("id", F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("next"))
    assert sorted(nb.select("id", "prev", "next").collect()) == sorted(plain.collect())


@pytest.mark.parametrize("slice_rows", [None, 5])
def test_running_sum_and_fill(spark, rows, slice_rows):
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    got = running_sum(rows, ["k"], order, F.unix_micros("t"), "v", "run", position_out="pos", slice_rows=slice_rows)
    want = rows.withColumn("run", F.sum("v").over(w)).withColumn(
        "pos", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(got.select("id", "run", "pos").collect()) == sorted(want.select("id", "run", "pos").collect())
    filled = forward_fill(rows, ["k"], order, F.unix_micros("t"), "s", "f", slice_rows=slice_rows)
    plain = rows.withColumn("f", F.last("s", ignorenulls=True).over(w))
    assert sorted(filled.select("id", "f").collect()) == sorted(plain.select("id", "f").collect())


@pytest.mark.parametrize("slice_rows", [None, 5])
def test_running_values(spark, rows, slice_rows):
    data = rows.withColumn("high", F.col("v"))
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    got = running_values(data, ["k"], ["t", "id"], F.unix_micros("t"), sums=["v"], maxima=["high"], slice_rows=slice_rows)
    want = rows.select("id", F.sum("v").over(w).alias("v"), F.max("v").over(w).alias("high"))
    assert sorted(got.select("id", "v", "high").collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("slice_rows", [None, 5])
def test_ranks(spark, rows, slice_rows):
    spark.conf.set("tablesmith.slice.rows", str(slice_rows or 1_000_000))
    try:
        data = rows.where("k IS NOT NULL AND v IS NOT NULL")
        got = ranks(data, ["k"], "v", True, [F.col("id").asc()])
        w = Window.partitionBy("k").orderBy(F.col("v").desc())
        want = data.select(
            "id", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
            F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc(), "id")).alias("row_number"),
        )
        assert sorted(got.select("id", "rank", "dense_rank", "row_number").collect()) == sorted(want.collect())
    finally:
        spark.conf.unset("tablesmith.slice.rows")


@pytest.mark.parametrize("slice_rows", [None, 5])
def test_exact_percentiles(spark, rows, slice_rows):
    got = exact_percentiles(rows, ["k"], "v", [0.0, 0.25, 0.5, 0.95, 1.0], slice_rows=slice_rows)
    want = rows.where("v IS NOT NULL").groupBy("k").agg(
        F.percentile("v", [0.0, 0.25, 0.5, 0.95, 1.0]).alias("q"))
    expected = {}
    for r in want.collect():
        for p, q in zip([0.0, 0.25, 0.5, 0.95, 1.0], r["q"]):
            expected[(r["k"], p)] = q
    actual = {(r["k"], r["p"]): r["value"] for r in got.collect()}
    assert actual.keys() == expected.keys()
    for key, value in expected.items():
        assert actual[key] == pytest.approx(value)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "k long, t timestamp, v double")
    assert row_positions(empty, ["k"], ["t"], F.unix_micros("t")).count() == 0
    assert exact_percentiles(empty, [], "v", [0.5]).count() == 0


@pytest.mark.parametrize("slice_rows", [None, 5])
def test_ranks_with_nulls(spark, rows, slice_rows):
    data = rows.where("k IS NOT NULL")
    got = ranks(data, ["k"], "v", True, [F.col("id").asc()], slice_rows=slice_rows)
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())
    want = data.select(
        "id", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
        F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last(), "id")).alias("row_number"),
    )
    assert sorted(got.select("id", "rank", "dense_rank", "row_number").collect()) == sorted(want.collect())


def test_rows_are_shuffled_once(spark):
    """Only the keys that were cut carry values on, and those are broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).selectExpr("id % 3 AS k", "id AS t", "id AS v")
        for done in (
            running_sum(rows, ["k"], ["t"], F.col("t"), "v", "total"),
            forward_fill(rows, ["k"], ["t"], F.col("t"), "v", "filled"),
            neighbours(rows, ["k"], ["t"], F.col("t"), "v", "before"),
        ):
            plan = done._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
