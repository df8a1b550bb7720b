"""Abandoned carts from the activity stream, with reports that are taken back.

A cart event is abandoned when its user buys nothing in the following 24 hours.
Purchases matter only through two times per user and day: the last one on the
day, and the first one on the next.  A cart is saved if the first is not before
it or the second is within its 24 hours.  Both are minima and maxima, so events
may arrive in any order, and a busy user's purchases shrink before they move.

Every micro-batch reports what changed: carts that are now abandoned, and
earlier reports that a late purchase takes back.  Replayed copies of events need no
memory of the ids seen: they change no minimum or maximum, and a cart that is
reported again has the same report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.dedup import latest_per_key
from tablesmith.operators.events import normalised_type
from tablesmith.streaming.batches import BatchLog, run_at_intervals
from tablesmith.streaming.jobs import activity_stream

#: A day in microseconds; carts wait that long for a purchase.
DAY = 86_400_000_000
CARTS = "event_id bigint, user_id bigint, cart_time timestamp"
PURCHASES = "user_id bigint, day bigint, last_that_day timestamp, first_next_day timestamp"
REPORTS = "event_id bigint, user_id bigint, cart_time timestamp, abandoned_at timestamp, abandoned boolean, reported_in bigint"


def day_number(time: str) -> Column:
    """UTC days since 1970."""
    return F.floor(F.unix_micros(time) / DAY)


def purchase_times(rows: DataFrame) -> DataFrame:
    """One row per user and day from any number of partial ones."""
    return rows.groupBy("user_id", "day").agg(F.max("last_that_day").alias("last_that_day"), F.min("first_next_day").alias("first_next_day"))


def purchases_by_day(events: DataFrame) -> DataFrame:
    bought = events.where("kind = 'purchase'").withColumn("day", day_number("event_time"))
    none = F.lit(None).cast("timestamp")
    days = F.inline(F.array(
        F.struct(F.col("day"), F.col("event_time").alias("last_that_day"), none.alias("first_next_day")),
        F.struct((F.col("day") - 1).alias("day"), none.alias("last_that_day"), F.col("event_time").alias("first_next_day")),
    ))
    return purchase_times(bought.select("user_id", "day", "event_time").select("user_id", days))


def newest_reports(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["event_id"], [F.desc("reported_in")])


class CartWatch:
    """What the job remembers under ``root``: carts, purchase times, the latest event time, and its reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.carts = BatchLog(spark, f"{root}/carts", CARTS)
        self.purchases = BatchLog(spark, f"{root}/purchases", PURCHASES, purchase_times)
        self.clock = BatchLog(spark, f"{root}/clock", "latest bigint", lambda rows: rows.agg(F.max("latest").alias("latest")))
        self.reports = BatchLog(spark, f"{root}/reports", REPORTS, newest_reports)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of events and report the carts whose state it changes."""
        events = batch.select("event_id", "user_id", F.col("event_time").alias("cart_time"), "event_time", normalised_type().alias("kind")).persist()
        try:
            of_users = events.where("user_id is not null")
            self.carts.write(of_users.where("kind = 'add_to_cart'").select("event_id", "user_id", "cart_time"), batch_id)
            self.purchases.write(purchases_by_day(of_users), batch_id)
            time = F.unix_micros("event_time")
            latest, bought = events.agg(F.max(time), F.min(F.when(F.col("kind") == "purchase", time))).first()
            self.clock.write(events.agg(F.max(time).alias("latest")), batch_id)
        finally:
            events.unpersist()
        then = self.clock.read(before=batch_id).agg(F.max("latest")).first()[0]
        self.reports.write(self.changes(batch_id, then, max((t for t in (then, latest) if t is not None), default=None), bought), batch_id)

    def changes(self, batch_id: int, then: int | None, now: int | None, bought: int | None) -> DataFrame:
        """Carts that this batch makes abandoned, by time or arrival, and those that its purchases save.

        The latest event was at ``then`` before the batch and is at ``now``
        with it; ``bought`` is the time of the batch's first purchase.
        """
        carts = self.carts.read(before=batch_id).withColumn("is_new", F.lit(False))
        purchases = self.purchases.read(before=batch_id).withColumn("is_new", F.lit(False))
        if then is not None:  # older carts were decided, and no purchase of this batch reaches them
            since = min(then, then if bought is None else bought) - DAY
            carts = carts.where(F.col("cart_time") >= F.timestamp_micros(F.lit(since)))
        carts = carts.unionAll(self.carts.batch(batch_id).withColumn("is_new", F.lit(True)))
        purchases = purchases.unionAll(self.purchases.batch(batch_id).withColumn("is_new", F.lit(True)))
        old = lambda name: F.when(~F.col("is_new"), F.col(name))
        times = purchases.groupBy("user_id", "day").agg(
            F.max("last_that_day").alias("last"), F.min("first_next_day").alias("first"),
            F.max(old("last_that_day")).alias("old_last"), F.min(old("first_next_day")).alias("old_first"),
        )
        joined = carts.withColumn("day", day_number("cart_time")).join(times, ["user_id", "day"], "left")
        abandoned_at = F.col("cart_time") + F.expr("INTERVAL 24 HOURS")

        def is_abandoned(latest: int | None, last: str, first: str) -> Column:
            saved = F.coalesce(F.col(last) >= F.col("cart_time"), F.lit(False)) | F.coalesce(F.col(first) <= abandoned_at, F.lit(False))
            return F.coalesce(F.unix_micros(abandoned_at) <= F.lit(latest).cast("long"), F.lit(False)) & ~saved

        was = ~F.col("is_new") & is_abandoned(then, "old_last", "old_first")
        state = joined.select("event_id", "user_id", "cart_time", abandoned_at.alias("abandoned_at"), is_abandoned(now, "last", "first").alias("abandoned"), was.alias("was"))
        return state.where("abandoned != was").drop("was").withColumn("reported_in", F.lit(batch_id).cast("long"))


def abandoned_carts(spark: SparkSession, source: str, root: str, checkpoint: str, interval: str = "10 seconds", files_per_trigger: int | None = None) -> DataFrame:
    """Carts abandoned by all that has arrived: ``event_id, user_id, cart_time, abandoned_at``.

    Runs a micro-batch every ``interval`` until the files in ``source`` are used
    up.  Carts whose 24 hours end after the latest event are still open.
    """
    watch = CartWatch(spark, root)
    stream = activity_stream(spark, source, files_per_trigger)
    run_at_intervals(stream.writeStream.foreachBatch(watch.update), checkpoint, interval)
    return newest_reports(watch.reports.read()).where("abandoned").select("event_id", "user_id", "cart_time", "abandoned_at")
