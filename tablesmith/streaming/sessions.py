"""User sessions as intervals that grow, merge and never depend on the order of arrival.

A session is a run of a user's events with no gap longer than a limit.  Any part
of one is an interval with a count, and intervals whose distance is within the
limit belong together.  So sessions can be built per user and hour first, which
spreads a busy user over many tasks, and then joined at their borders, where a
user has no more rows than the time span has gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = "user_id bigint, session_start timestamp, last_event timestamp, events bigint"


def join_intervals(parts: DataFrame, gap: str, within: tuple[Column, ...] = ()) -> DataFrame:
    """Intervals of one user (and one value of ``within``) no further apart than ``gap``, as one."""
    keys = {f"_within_{i}": c for i, c in enumerate(within)}
    earlier = Window.partitionBy("user_id", *keys).orderBy("session_start", "last_event")
    reach = F.max("last_event").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = reach.isNull() | (F.col("session_start") > reach + F.expr(f"INTERVAL {gap}"))
    marked = parts.withColumns(keys).withColumn("_opens", opens.cast("long"))
    numbered = marked.withColumn("_session", F.sum("_opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", *keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("last_event").alias("last_event"), F.sum("events").alias("events")
    ).select("user_id", "session_start", "last_event", "events")


def partial_sessions(events: DataFrame, gap: str) -> DataFrame:
    """Sessions within each user's hours."""
    single = events.select("user_id", F.col("event_time").alias("session_start"), F.col("event_time").alias("last_event"), F.lit(1).cast("long").alias("events"))
    return join_intervals(single, gap, (F.floor(F.unix_seconds("session_start") / 3600),))


def closed_sessions(parts: DataFrame, gap: str) -> DataFrame:
    """``user_id, session_start, session_end, events``; a session ends ``gap`` after its last event."""
    return join_intervals(parts, gap).select("user_id", "session_start", (F.col("last_event") + F.expr(f"INTERVAL {gap}")).alias("session_end"), "events")


# --- sessions that time out -------------------------------------------------------------------


def expiring_sessions(events: DataFrame, gap: str, delay: str) -> DataFrame:
    """A stream's sessions as windows that leave the state when the watermark passes their end.

    An event that arrives late, but within the watermark delay, extends the
    session it belongs to, opens one of its own between others, or joins two.
    """
    distinct = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["event_id"])
    sessions = distinct.groupBy("user_id", F.session_window("event_time", gap)).agg(F.count(F.lit(1)).alias("events"))
    return sessions.select("user_id", F.col("session_window.start").alias("session_start"), F.col("session_window.end").alias("session_end"), "events")
