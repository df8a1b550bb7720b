"""Summaries that are stored per day and merged for any range of days.

Distinct counts are HyperLogLog sketches and quantiles are KLL sketches, both
aggregated and merged by Spark's own functions.  A new day, or a day loaded
again, costs only its own rows; reports read sketches, never old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources.writers import write_table

#: Registers of a distinct-count sketch are 2 to this power; the standard error is 0.8 %.
DISTINCT_BITS = 14
#: Size of a quantile sketch; ranks are within 0.3 % with 99 % probability.
QUANTILE_SIZE = 1000


def rolling(summaries: DataFrame, day: str, days: int) -> DataFrame:
    """Every summary under each day whose last ``days`` days hold it, with its age in days as ``back``."""
    shifted = summaries.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    return shifted.withColumn(day, F.date_add(day, F.col("back")))


def merged_distinct(sketch: Column) -> Column:
    """Distinct values in all the sketches of a group."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("long")


def store_column_summaries(rows: DataFrame, path: str, day: Column) -> None:
    """Add the summary of every column to ``path``: rows, values and distinct values for each day of ``rows``.

    Days in ``rows`` replace their earlier summaries, so a day is loaded whole.
    """
    def hashed(column: str) -> Column:
        """The value in a type that sketches take; equal values stay equal."""
        kind = rows.schema[column].dataType.typeName()
        return F.col(column) if kind in ("integer", "long", "string", "binary") else F.col(column).cast("string")

    totals = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(rows.columns):
        totals += [F.count(F.col(c)).alias(f"n{i}"), F.hll_sketch_agg(hashed(c), DISTINCT_BITS).alias(f"s{i}")]
    by_day = rows.groupBy(day.alias("summary_day")).agg(*totals)
    entries = (F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"s{i}").alias("distinct")) for i, c in enumerate(rows.columns))
    write_table(by_day.select("summary_day", "rows", F.inline(F.array(*entries))), path, partition_by=["summary_day"], dynamic=True)


def column_profile(spark: SparkSession, path: str, between: Sequence[str] | None = None) -> DataFrame:
    """The profile of all stored days, or of those from the first to the second date of ``between``.

    ``distinct_count`` is within 2.5 % of the true number with 99 % probability.
    """
    stored = spark.read.parquet(path)
    if between:
        stored = stored.where(F.col("summary_day").between(*(F.lit(d).cast("date") for d in between)))
    rows, count = F.sum("rows"), F.sum("count")
    return stored.groupBy("column_name").agg(
        count.alias("count"),
        (rows - count).alias("null_count"),
        ((rows - count) / rows * 100.0).cast("double").alias("null_percentage"),
        merged_distinct(F.col("distinct")).alias("distinct_count"),
    )
