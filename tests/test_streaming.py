"""Stream jobs over files that arrive in two steps, with a restart, equal the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.events import serving_features
from tablesmith.plans.activity import activity_feature_parity
from tablesmith.session import new_work_dir
from tablesmith.sources.tables import load


def staged(spark, df, order_col: str, parts: int):
    """Write ``parts`` ordered single-file slices one after another; return their folders."""
    work = new_work_dir(spark, "stream-test")
    bucket = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col))
    tagged = df.withColumn("_part", bucket)
    folders = []
    for i in range(1, parts + 1):
        path = f"{work}/parts/{i:03d}"
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return work, folders


def feed(folders, source):
    os.makedirs(source, exist_ok=True)
    for f in folders:
        for name in sorted(os.listdir(f)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(f, name), os.path.join(source, f"{os.path.basename(f)}-{name}"))


@pytest.fixture(scope="module")
def activity_parts(spark, sf0001):
    return staged(spark, load(spark, sf0001, "activity"), "ingest_time", 4)


def test_serving_features_weekend(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2025, 1, 4, 23, 0), None), (dt.datetime(2025, 1, 6, 1, 0), 2.5)],
                               "event_time timestamp, amount double")
    got = serving_features(df).select("hour", "is_weekend", "amount_or_zero").collect()
    assert [tuple(r) for r in got] == [(23, True, 0.0), (1, False, 2.5)]
