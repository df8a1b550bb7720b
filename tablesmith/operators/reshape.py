"""Reshaping: long to wide, wide to long, nesting child rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """One row per key with ``<value>_<agg alias>`` columns.

    The pivot values are given, which saves the extra job Spark would run to
    discover them.  A value with no rows for a key gives NULL in all of its
    columns (also for counts).
    """
    grouped = df.groupBy(*keys).pivot(pivot_col, list(values))
    if len(aggs) == 1:
        wide = grouped.agg(aggs[0])
        alias = aggs[0]._jc.toString().split(" AS ")[-1].strip("`")
        return wide.select(*keys, *[F.col(v).alias(f"{v}_{alias}") for v in values])
    wide = grouped.agg(*aggs, F.count(F.lit(1)).alias("_present"))
    cols = list(keys)
    for v in values:
        present = F.col(f"{v}__present") > 0
        for c in wide.columns:
            if c.startswith(f"{v}_") and c != f"{v}__present":
                cols.append(F.when(present, F.col(c)).alias(c))
    return wide.select(*cols)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """One row per id and column, NULL cells kept as rows."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def nest_children(df: DataFrame, keys: Sequence[str], fields: Sequence[str], out: str) -> DataFrame:
    """Child rows gathered into a list of structs per parent key."""
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias(out))
