"""Extension points for user code: Arrow UDFs, pandas UDFs, grouped maps, SQL functions.

Native expressions stay the default; these wrappers are for logic Spark
cannot express.  All of them move data in Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrow_udf(fn: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """A row-wise Python function executed over Arrow batches."""
    return F.udf(fn, return_type, useArrow=True)


def vectorised(fn: Callable[..., pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A pandas-Series function as a vectorised UDF."""
    return F.pandas_udf(fn, return_type)


def capture_errors(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Apply ``fn`` to each value, returning ``struct<result, error>`` instead of failing.

    A NULL input gives a NULL result and no error; an exception gives a
    NULL result and its message, so failures can be split off as dead
    letters with the reason.
    """
    out_type = f"result {return_type}, error string"

    def run(values: pd.Series) -> pd.DataFrame:
        results, errors = [], []
        for v in values:
            if v is None or (isinstance(v, float) and pd.isna(v)):
                results.append(None)
                errors.append(None)
                continue
            try:
                results.append(fn(v))
                errors.append(None)
            except Exception as exc:
                results.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"result": results, "error": errors})

    return F.pandas_udf(run, out_type)


def caught(fn: Callable) -> Callable:
    """``fn`` for use as a row function that returns ``(result, error)``; an exception becomes its text."""

    def run(value):
        try:
            return fn(value), None
        except Exception as exc:
            return None, str(exc)

    return run


def register_sql_function(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str) -> None:
    """Make a Python function callable from SQL as ``name``."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def min_max_scale_groups(df: DataFrame, group: str, value: str, out: str = "scaled") -> DataFrame:
    """Min-max scale ``value`` within each group with a grouped pandas map.

    A constant group scales to 0.0.  Each group is one pandas frame, so this
    form is for groups known to be modest; for open-ended groups use the
    aggregate-and-join form in ``plans.activity.event_type_scaled_amounts``.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def scale(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = pdf[value].min(), pdf[value].max()
        span = hi - lo
        pdf[out] = 0.0 if span == 0 or pd.isna(span) else (pdf[value] - lo) / span
        return pdf

    return df.groupBy(group).applyInPandas(scale, schema)
