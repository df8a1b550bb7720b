"""Reports answered from stored daily summaries, and intervals by repeated sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.bootstrap import mean_intervals
from tablesmith.operators.dedup import distinct_events
from tablesmith.operators.events import parse_props
from tablesmith.operators.sketches import (
    DISTINCT_BITS,
    QUANTILE_SIZE,
    column_profile,
    merged_distinct,
    rolling,
    store_column_summaries,
)
from tablesmith.session import new_work_dir
from tablesmith.sources.tables import load
from tablesmith.sources.writers import write_table


def store_user_summaries(activity: DataFrame, path: str) -> None:
    """Add the users of each event date, as sketches, for the loads (dates of arrival) in ``activity``.

    A load may hold events of earlier dates.  Loading one again replaces it.
    """
    users = activity.groupBy(F.to_date("ingest_time").alias("load_date"), F.to_date("event_time").alias("day"))
    write_table(users.agg(F.hll_sketch_agg("user_id", DISTINCT_BITS).alias("users")), path, partition_by=["load_date"], dynamic=True)


def active_users(spark: SparkSession, path: str) -> DataFrame:
    """Distinct users on each date, and on the 7 and 28 dates that end with it, from the summaries in ``path``.

    Every date from the first to the last has a row.  Numbers are within 2.5 %
    of the true ones with 99 % probability.
    """
    stored = spark.read.parquet(path).groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    dates = stored.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    within = lambda days: merged_distinct(F.when(F.col("back") < days, F.col("users")))
    counts = rolling(stored, "day", 28).groupBy("day").agg(within(1).alias("daily_users"), within(7).alias("weekly_users"), within(28).alias("monthly_users"))
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("daily_users", "weekly_users", "monthly_users")]
    return dates.join(counts, "day", "left").select("day", *filled)


def active_users_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users of every date in ``activity``."""
    path = new_work_dir(spark, "user-summaries")
    store_user_summaries(load(spark, root, "activity"), path)
    return active_users(spark, path)


def store_timing_summaries(activity: DataFrame, path: str) -> None:
    """Add one quantile sketch of the page timings per date and device; dates in ``activity`` are replaced."""
    timings = parse_props(distinct_events(activity)).where("not failed").select(F.to_date("event_time").alias("day"), "device", F.col("ms").cast("long").alias("ms"))
    sketches = timings.groupBy("day", "device").agg(F.count("ms").alias("timings"), F.kll_sketch_agg_bigint("ms", QUANTILE_SIZE).alias("sketch"))
    write_table(sketches, path, partition_by=["day"], dynamic=True)


def timing_percentiles(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Median and 95th percentile of page timings per device over the ``days`` dates that end with each date.

    A date has a row for every device with a timing on it.  The ranks of the
    percentiles are within one hundredth.
    """
    recent = rolling(spark.read.parquet(path), "day", days).groupBy("day", "device").agg(
        F.sum("timings").alias("timings"), F.min("back").alias("newest"), F.kll_merge_agg_bigint("sketch", QUANTILE_SIZE).alias("sketch")
    )
    quantile = lambda p: F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("int")
    return recent.where("newest = 0").select("day", "device", "timings", quantile(0.5).alias("median_ms"), quantile(0.95).alias("p95_ms"))


def page_timing_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Page speed of the last seven days, for every day and device in ``activity``."""
    path = new_work_dir(spark, "timing-summaries")
    store_timing_summaries(load(spark, root, "activity"), path)
    return timing_percentiles(spark, path)


def activity_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Values, NULLs and distinct values of every activity column, from summaries stored per date."""
    path = new_work_dir(spark, "column-summaries")
    store_column_summaries(load(spark, root, "activity"), path, F.to_date("event_time"))
    return column_profile(spark, path)


def amount_mean_intervals(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Mean purchase amount per device with a 95 % confidence interval."""
    events = distinct_events(load(spark, root, "activity").select("event_id", "device", "amount"))
    found = mean_intervals(events, "device", "amount", F.col("event_id"), seed)
    return found.select("device", F.col("n").alias("amounts"), F.col("mean").alias("mean_amount"), "lower", "upper")
