"""Model jobs meet their quality bounds; splits are complete, disjoint and reproducible."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators.features import rank_sum_auc
from tablesmith.plans import samples


def test_feature_vectors_match_numpy(spark, sf001):
    out = samples.churn_feature_vectors(spark, sf001).orderBy("sample_id").toPandas()
    rows = samples.model_rows(spark, sf001).orderBy("sample_id").toPandas()
    counts = rows["category"].value_counts()
    order = sorted(counts.index, key=lambda c: (-counts[c], c))
    index = {c: float(i) for i, c in enumerate(order)}
    assert list(out["category_index"]) == [index[c] for c in rows["category"]]
    feats = np.array(list(out["features"]))
    k = len(order) - 1
    onehot = np.zeros((len(rows), k))
    for i, c in enumerate(rows["category"]):
        if index[c] < k:
            onehot[i, int(index[c])] = 1.0
    want = np.hstack([onehot, rows[["feature1", "feature2"]].to_numpy()])
    assert np.allclose(feats, want)
    sd = want.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, want / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(np.array(list(out["scaled"])), scaled)


def test_model_quality(spark, sf001):
    scored = samples.churn_model_train(spark, sf001)
    auc = rank_sum_auc(scored.withColumnRenamed("probability", "score"), "score", "label").first()["auc"]
    assert auc >= 0.75
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_tuning_grids(spark, sf001):
    cv = samples.churn_cross_validate(spark, sf001, folds=3).collect()
    assert len(cv) == 9 and max(r["mean_auc"] for r in cv) >= 0.75
    tv = samples.churn_holdout_tune(spark, sf001).collect()
    assert len(tv) == 9 and max(r["validation_auc"] for r in tv) >= 0.75


def test_batch_scores_equal_model_before_saving(spark, sf001):
    stored = samples.churn_batch_score(spark, sf001)
    model, _ = samples.fit_churn_model(spark, sf001)
    rows = samples.model_rows(spark, sf001).where("label IS NULL")
    direct = model.transform(rows).select("sample_id", samples.positive_probability().alias("p"))
    joined = stored.join(direct, "sample_id")
    assert joined.count() == stored.count() == rows.count()
    assert joined.where(F.abs(F.col("probability") - F.col("p")) > 1e-9).count() == 0


@pytest.mark.parametrize("fn", [samples.sample_random_split, samples.sample_stratified_split])
def test_splits(spark, sf001, fn):
    a = fn(spark, sf001)
    b = fn(spark, sf001)
    assert a.exceptAll(b).count() == 0
    labelled = spark.read.parquet(f"{sf001}/scoring_samples.parquet").where("label IS NOT NULL")
    assert a.count() == labelled.count() == a.select("sample_id").distinct().count()
    n = a.count()
    share = a.where("split = 'train'").count() / n
    assert abs(share - 0.8) <= 3 / math.sqrt(n)


def test_auc_small(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 1), (0.4, 0), (0.9, 1), (None, 1), (0.5, None)], "s double, y int")
    r = rank_sum_auc(df, "s", "y").first()
    assert (r["positives"], r["negatives"]) == (2, 2)
    assert r["auc"] == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    none = rank_sum_auc(df.where("y = 1"), "s", "y").first()
    assert none["auc"] is None
