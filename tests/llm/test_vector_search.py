"""Threshold search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm.vector_search import embedding_neighbours, nearest


def brute_force(rows, k, scale=1024):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, v) in enumerate(usable):
        if i % 100 == 0:
            scored = [(-sum(x * y for x, y in zip(v, w)), j) for b, (j, w) in enumerate(usable) if a != b and len(v) == len(w)]
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_odd_vectors(spark, block_rows):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(100, [0.0] * 4), (100, [0.0] * 4), (0, [1.0, 2.0]), (7, [3.0, 1.0]), (200, [1.0]), (None, [1.0] * 4), (400, None), (400, [])]
    rows += [(8, [1.0, None, 1.0, 1.0]), (8, [float("nan")] * 4), (8, [float("inf")] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("block", F.lit("x")).repartition(3)
    found = nearest(df, F.col("vec_id") % 100 == 0, 5, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_empty(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).count() == 0


def test_embeddings(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_neighbours(spark, odd).collect())) == brute_force(rows, 10)
