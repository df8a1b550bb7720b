"""Mixing by source against the targets and sampling rules, over made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablesmith.llm.source_mix import CELLS, mixed_documents, planned_copies, size_band, source_targets


def expected_targets(sizes, weights, percent, most):
    """Share by weight, cut what is too much, share the excess again, until nothing is above."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    target, left, open_ = dict.fromkeys(sizes, 0.0), percent * sum(sizes.values()) / 100, set(sizes)
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 1000, "c": 10, None: 500, "é": 70, "Z": 0}, {"x": 0}, {"only": 7}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(s is None, s or "", n) for s, n in sizes.items()], "no_source boolean, source string, source_size long")
    found = {None if r.no_source else r.source: r.target for r in source_targets(rows, (3, 1, 2), 150, 2).collect()}
    assert found == pytest.approx(expected_targets(sizes, (3, 1, 2), 150, 2))


def test_size_bands_are_ordered(spark):
    rows = spark.range(0, 300_000, 7).select("id", size_band(F.col("id")).alias("band")).orderBy("id").collect()
    bands = [r.band for r in rows]
    assert bands == sorted(bands) and len(set(bands)) < 1200


def test_mix(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None, "é"]), " ".join(["w\tx"] * rng.randint(0, 200)), i % 3) for i in range(4000)]
    rows += [(5000, "a", None, 0), (5001, "a", "", 0), (5002, "a", "word\x0b\x0cword " * 3000, 0), (5003, "void", None, 0), (None, "b", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    plan = planned_copies(docs, keep=["doc_id", "source", "text"]).collect()
    assert len(plan) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    by_source = defaultdict(set)
    for r in plan:
        assert r["size"] == len((r.doc.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.doc.source] += r["size"]
        taken[r.doc.source] += r["size"] * r.copies
        targets[r.doc.source] = r.target
        by_source[r.doc.source].add(r.copies)
    assert targets == pytest.approx(expected_targets(sizes, (3, 1, 2), 150, 2))
    longest = {s: max(r["size"] for r in plan if r.doc.source == s) for s in sizes}
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest[s] * 1.1, s
        assert len(by_source[s]) <= 2  # a document occurs the expected number of times, rounded down or up
    mixed = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert mixed == Counter({r.doc.doc_id: r.copies for r in plan if r.copies})
    again = planned_copies(docs.repartition(7), keep=["doc_id", "source", "text"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    assert mixed_documents(docs).columns == docs.columns


def test_hot_source_of_equal_documents(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.concat(F.lit("s"), F.col("id") % 7)).otherwise("hot").alias("source"), F.lit("one two three").alias("text"))
    plan = planned_copies(docs, keep=["doc_id", "source"])
    hot = plan.where("doc.source = 'hot'").agg(F.sum(F.col("size") * F.col("copies")), F.first("target")).first()
    assert abs(hot[0] - hot[1]) <= 3
    assert CELLS > 1 and plan.count() == 20_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert planned_copies(docs).count() == mixed_documents(docs).count() == 0
