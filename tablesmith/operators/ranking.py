"""Gapped, dense and unique ranks that stay balanced in huge groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.operators.sequence import CUT, SLICE, _key_join, _prepare, with_slices


def ranks(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    descending: bool,
    tie_break: Sequence[Column],
    rank_out: str = "rank",
    dense_out: str = "dense_rank",
    row_out: str = "row_number",
    slice_rows: int | None = None,
) -> DataFrame:
    """``rank``, ``dense_rank`` and ``row_number`` within ``by`` by ``value``.

    ``row_number`` orders by ``value`` then ``tie_break``.  Large groups are
    cut into slices along ``value`` (so tied rows share a slice); ranks are
    computed per slice and shifted by the rows and distinct values of the
    earlier slices, taken from a small per-slice table.  One large group
    (one country holding a third of the rows, say) is spread over many
    tasks instead of landing in one.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    slice_on = -F.col(value) if descending else F.col(value)
    data, keys, added = _prepare(df, by)
    sliced = with_slices(data, keys, slice_on, slice_rows, nulls_last=descending)
    by_value = Window.partitionBy(*keys, SLICE).orderBy(order)
    by_row = Window.partitionBy(*keys, SLICE).orderBy(order, *tie_break)
    sliced = sliced.withColumns({
        "_r": F.rank().over(by_value), "_d": F.dense_rank().over(by_value), "_n": F.row_number().over(by_row),
    })
    stats = sliced.where(CUT).groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_rows"), F.max("_d").alias("_values"))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *keys, SLICE,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_values").over(before), F.lit(0)).alias("_value_off"),
    )
    joined = _key_join(sliced, stats, [*keys, SLICE], "left", broadcast=True)
    joined = joined.withColumns({
        rank_out: (F.coalesce("_row_off", F.lit(0)) + F.col("_r")).cast("long"),
        dense_out: (F.coalesce("_value_off", F.lit(0)) + F.col("_d")).cast("int"),
        row_out: (F.coalesce("_row_off", F.lit(0)) + F.col("_n")).cast("int"),
    }).drop(SLICE, CUT, "_r", "_d", "_n", "_row_off", "_value_off")
    return joined.drop("_all") if added else joined
