"""Merges into a table stored in parts, and change winners with made-up ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.history import replace_rows, retain_history
from tablesmith.operators.sequence import row_positions
from tablesmith.session import new_work_dir
from tablesmith.sources.parts import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_merge_leaves_other_parts_alone(spark):
    table = KeyedTable(spark, new_work_dir(spark, "keyed"), "k", SCHEMA, 16)
    assert not table.exists() and table.read().count() == 0
    table.create(spark.range(500).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    before = table.folders()
    changes = spark.createDataFrame([(3, "new"), (900, None)], SCHEMA)
    touched = table.merge(changes, lambda rows, new: replace_rows(rows, new, "k"))
    after = table.folders()
    assert 1 <= len(touched) <= 2
    assert {p for p in after if after[p] != before.get(p)} == touched
    rows = {r.k: r.v for r in table.read().collect()}
    assert rows == {k: "old" for k in range(500)} | {3: "new", 900: None}
    assert table.merge(changes.limit(0), lambda rows, new: rows) == set() and table.folders() == after


def test_retention_decides_ties(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(i, 1, v, t, s) for i, v, s in [(1, "a", 5), (2, "b", 5), (4, None, 5), (3, None, 5)]]
    log = spark.createDataFrame(rows, "log_id bigint, entity_id bigint, value string, event_timestamp timestamp, seq bigint")
    for order in (F.asc("log_id"), F.desc("log_id")):
        kept = retain_history(log.coalesce(1).sortWithinPartitions(order), "entity_id", "value", "event_timestamp", "seq", "log_id", "2025-02-01T00:00:00Z")
        assert {r.log_id for r in kept.collect()} == {2, 4}


def test_positions_are_wide(spark):
    ranked = row_positions(spark.range(5), [], [F.asc("id")], F.col("id"))
    assert ranked.schema["position"].dataType == T.LongType()
