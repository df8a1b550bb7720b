"""Feature pipelines, splits and model evaluation on MLlib.

Models are fitted by MLlib's distributed estimators; splits are a pure
function of the row key and a seed (a hash), so they do not depend on how
the input happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.sequence import running_sum

UNIT_SCALE = 1 << 31


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) determined by ``key`` and ``seed``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(UNIT_SCALE)) / F.lit(float(UNIT_SCALE))


def hash_split(df: DataFrame, key: str, weights: dict[str, float], seed: int, out: str = "split") -> DataFrame:
    """Assign each row to one named split with the given weights, reproducibly."""
    total = float(sum(weights.values()))
    u = unit_hash(F.col(key), seed)
    expr = None
    upper = 0.0
    for name, w in weights.items():
        upper += w / total
        expr = F.when(u < upper, F.lit(name)) if expr is None else expr.when(u < upper, F.lit(name))
    expr = expr.otherwise(F.lit(list(weights)[-1]))
    return df.withColumn(out, expr)


def stratified_split(df: DataFrame, key: str, label: str, fractions: dict, seed: int, out: str = "split") -> DataFrame:
    """``train`` for a per-label fraction of rows (by key hash), ``test`` for the rest."""
    u = unit_hash(F.col(key), seed)
    threshold = F.lit(0.0)
    for value, fraction in fractions.items():
        threshold = F.when(F.col(label) == value, F.lit(float(fraction))).otherwise(threshold)
    return df.withColumn(out, F.when(u < threshold, "train").otherwise("test"))


def time_split(df: DataFrame, time_col: str, cutoff: str, out: str = "split") -> DataFrame:
    """``train`` before the cutoff, ``test`` from it on; NULL times are in neither."""
    cut = F.lit(cutoff).cast("timestamp")
    return df.where(F.col(time_col).isNotNull()).withColumn(
        out, F.when(F.col(time_col) < cut, "train").otherwise("test")
    )


def feature_stages(category: str, numeric: Sequence[str]) -> list:
    """Index (most frequent first), one-hot (last level dropped), assemble, scale (no centring)."""
    return [
        StringIndexer(inputCol=category, outputCol="category_index", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="category_index", outputCol="_onehot", dropLast=True),
        VectorAssembler(inputCols=["_onehot", *numeric], outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled", withStd=True, withMean=False),
    ]


def classifier_pipeline(category: str, numeric: Sequence[str], label: str, known: DataFrame, max_iter: int = 10) -> Pipeline:
    """Feature stages plus logistic regression on the scaled vector, as one estimator.

    The index covers the categories of ``known``, which holds all rows the model
    may ever see, so a category without a training row does not stop scoring.
    """
    index, *stages = feature_stages(category, numeric)
    lr = LogisticRegression(featuresCol="scaled", labelCol=label, maxIter=max_iter)
    return Pipeline(stages=[index.fit(known), *stages, lr])


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def rank_sum_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC: P(score of a positive > score of a negative), ties counting half.

    Rows are first counted per distinct score (map-side combined); a
    running count of negatives over ascending scores then gives, for each
    score, the negatives below it.  No binning, no collect.
    """
    scored = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    cum = running_sum(per_score, [], [F.col(score).asc()], F.col(score), "_neg", "_neg_upto")
    part = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + 0.5 * F.col("_neg"))
    totals = cum.agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(part).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return totals.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        auc.cast("double").alias("auc"),
    )
