"""The whole pipeline, stage by stage, on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tablesmith.session import store


def test_stages(spark, odd):
    docs = first = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, odd), "stage-test")
        counts.append(docs.count())
        if name != "packing":
            assert docs.dtypes == first.dtypes
    assert counts[4] < counts[3] < counts[1] < counts[0] and counts[4] > 0.4 * counts[0]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_stages_keep_columns_of_any_name(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(60)
    for name in ("is_good", "n_dropped", "_id", "_key", "part", "print", "good"):
        docs = docs.withColumn(name, F.lit(name))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.dtypes == docs.dtypes, name
        assert out.where("is_good = 'is_good' and _key = '_key'").count() == out.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() > 0


def test_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count() == 0
