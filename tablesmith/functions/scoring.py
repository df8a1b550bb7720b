"""Score rows with a model that was made elsewhere and comes as a file.

The file is read once through Spark, from any store that Spark reads, and sent
to the workers.  Each worker builds the model once and keeps it; rows pass
through it in Arrow batches.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Model = Callable[[pd.DataFrame], pd.Series]

_models: dict[tuple[str, str], Model] = {}


def built_once(content: bytes, build: Callable[[bytes], Model]) -> Model:
    """The worker's own model for a file, built when first asked for."""
    key = (f"{build.__module__}.{build.__qualname__}", hashlib.sha256(content).hexdigest())
    if key not in _models:
        _models[key] = build(content)
    return _models[key]


def file_model(spark: SparkSession, path: str, build: Callable[[bytes], Model], columns: Sequence[str]) -> Column:
    """The number that the model in the file at ``path`` gives each row; it sees ``columns``.

    ``build`` turns the file's bytes into a function from a pandas frame to a
    series of numbers, so any kind of model can be plugged in.
    """
    files = spark.read.format("binaryFile").load(path).select("content").take(2)
    if len(files) != 1:
        raise ValueError(f"expected one model file at {path}, found {'none' if not files else 'several'}")
    content = spark.sparkContext.broadcast(bytes(files[0]["content"]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = built_once(content.value, build)
        for batch in batches:
            yield pd.Series(np.asarray(model(batch), dtype=float))

    return score(F.struct(*columns))


def logistic_model(content: bytes) -> Model:
    """A logistic model from JSON: ``intercept``, ``numeric`` weights, and ``levels`` with a weight per category value.

    Missing numbers count as 0, and values without a weight add nothing.
    """
    spec = json.loads(content)

    def probability(rows: pd.DataFrame) -> pd.Series:
        z = pd.Series(float(spec["intercept"]), index=rows.index)
        for column, weight in spec.get("numeric", {}).items():
            z += weight * rows[column].astype(float).fillna(0.0)
        for column, levels in spec.get("levels", {}).items():
            z += rows[column].map(levels).astype(float).fillna(0.0)
        return 1 / (1 + np.exp(-z))

    return probability
