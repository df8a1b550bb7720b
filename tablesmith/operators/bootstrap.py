"""Confidence intervals of group means by sampling with replacement.

Drawing n rows out of n with replacement takes each row about as often as a
Poisson variable with mean one says, independently of the others.  So every row
gets one such weight per sample, drawn from a hash of the row and the sample's
number.  The draw needs no row counts and no shuffle of rows, and it is the same
however the rows are ordered or split.  Values are added as whole numbers, so
the order of addition does not matter either.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial, frexp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.scalars import exact_sum

SAMPLES = 1000
ROWS_AT_ONCE = 2000
#: Values are rounded to this many bits of the largest one.
VALUE_BITS = 40
#: Chances that the weight is 0, at most 1, at most 2, ... in units of 2^-32.
WEIGHT_STEPS = [int(2**32 * sum(exp(-1) / factorial(i) for i in range(k + 1))) for k in range(12)]


def weights(marks: np.ndarray, samples: int) -> np.ndarray:
    """The weight of every row (by its 64-bit hash) in every sample."""
    mixed = marks[:, None] + np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    draw = (mixed >> np.uint64(32)).astype(np.uint32)
    return sum((draw >= step).astype(np.int64) for step in WEIGHT_STEPS if step < 2**32)


def mean_intervals(rows: DataFrame, group: str, value: str, mark: Column, seed: int = 42, samples: int = SAMPLES, level: float = 0.95) -> DataFrame:
    """``group``, number of values, their mean, and the interval that holds ``level`` of the sample means.

    ``mark`` identifies a row.  NULL values are left out; a NULL group is one of
    its own.  Samples that draw no row at all, which happens in tiny groups, are
    not counted.
    """
    known = rows.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"), F.xxhash64(F.lit(seed), mark).alias("mark"))
    largest = known.agg(F.max(F.abs("v"))).first()[0] or 1.0
    scale = 2.0 ** (VALUE_BITS - frexp(largest)[1])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                groups = part.column("g").dictionary_encode(null_encoding="encode")
                drawn = weights(np.asarray(part.column("mark")).view(np.uint64), samples)
                values = np.rint(np.asarray(part.column("v")) * scale).astype(np.int64)
                at = [np.flatnonzero(np.asarray(groups.indices) == i) for i in range(len(groups.dictionary))]
                totals = pa.array([(values[i] @ drawn[i]).tolist() for i in at], pa.list_(pa.int64()))
                sizes = pa.array([drawn[i].sum(axis=0).tolist() for i in at], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([groups.dictionary, totals, sizes], ["g", "totals", "sizes"])

    kind = known.schema["g"].dataType.simpleString()
    drawn = known.mapInArrow(draw, f"g {kind}, totals array<bigint>, sizes array<bigint>")
    each = drawn.select("g", F.posexplode(F.arrays_zip("totals", "sizes")).alias("sample", "x"))
    sums = each.groupBy("g", "sample").agg(F.sum(F.col("x.totals").cast("decimal(28,0)")).alias("total"), F.sum("x.sizes").alias("size")).where("size > 0")
    means = sums.select("g", (F.col("total").cast("double") / F.col("size") / scale).alias("mean"))
    tails = [(1 - level) / 2, (1 + level) / 2]
    bounds = means.groupBy("g").agg(F.percentile("mean", F.array(*map(F.lit, tails))).alias("bounds"))
    whole = known.groupBy("g").agg(F.count("v").alias("n"), (exact_sum("v") / F.count("v")).alias("mean"))
    return whole.alias("w").join(bounds.alias("b"), F.col("w.g").eqNullSafe(F.col("b.g")), "left").select(
        F.col("w.g").alias(group), "n", "mean", F.coalesce(F.col("bounds")[0], "mean").alias("lower"), F.coalesce(F.col("bounds")[1], "mean").alias("upper")
    )
