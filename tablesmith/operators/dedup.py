"""Deduplication: exact copies, one row per key, newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (newest first, say).

    ``order`` should carry tie-breakers so the choice is repeatable.  Spark
    plans the ``row_number() = 1`` filter as a window group limit, which
    already cuts each key to one row before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole input row per key (NULL is a key); which one is open.

    The other columns are kept together as one struct picked by
    ``any_value``, so the row is always a real input row; the aggregate
    combines map-side, so a hot key costs one row per task before the
    shuffle.  (Written as an aggregate rather than ``dropDuplicates``, whose
    plan Spark 4.1 fails to bind when followed by ``exceptAll``.)
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.any_value(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows (bag to set)."""
    return df.distinct()


def drop_incomplete_then_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (chosen) column, then exact duplicates."""
    return df.dropna(how="any", subset=list(subset) if subset else None).distinct()


# Later columns only break ties between rows that are not exact copies, so the
# chosen version never depends on how rows are split into tasks.
PURCHASE_TIE_BREAK = ["member_id", "sku", "category", "unit_price", "quantity", "currency", "channel", "purchased_at"]


def purchase_version_order() -> list[Column]:
    """Greatest ``updated_at``, then greatest ``status``, then the remaining columns."""
    return [F.col("updated_at").desc(), F.col("status").desc()] + [
        F.col(c).desc_nulls_last() for c in PURCHASE_TIE_BREAK
    ]


def current_purchases(purchases: DataFrame) -> DataFrame:
    """Newest version per purchase: greatest ``updated_at``, then ``status``."""
    return latest_per_key(purchases, ["purchase_id"], purchase_version_order())


def distinct_events(activity: DataFrame) -> DataFrame:
    """One row per ``event_id``; replayed rows are exact copies, so any one stands for all."""
    return activity.dropDuplicates(["event_id"])
