"""Jobs over the append-only entity state-change log.

A NULL ``value`` means "no change"; ``seq`` orders rows that share a
timestamp.  Entity activity is skewed, so per-entity work is either a
map-side combined aggregate or a sliced ordered pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.history import retain_history, snapshot_at_version, stamp_batch, state_as_of
from tablesmith.operators.sequence import exact_percentiles, forward_fill, neighbours
from tablesmith.session import new_work_dir
from tablesmith.sources.tables import ENTITY_LOG_SCHEMA, load
from tablesmith.sources.writers import write_table

AS_OF = "2025-02-15T00:00:00Z"
RETENTION_CUTOFF = "2025-03-01T00:00:00Z"
DURATIONS_CUT = "2025-03-15T00:00:00Z"


def entity_state_rebuild(spark: SparkSession, root: str, as_of: str | None = AS_OF) -> DataFrame:
    """Every entity's state from the log as of a time (inclusive); all rows when None."""
    log = load(spark, root, "entity_log")
    return state_as_of(log, "entity_id", "value", "event_timestamp", "seq", as_of)


ENTITY_STATE_REBUILD_SQL = """
WITH c AS (SELECT * FROM entity_log WHERE event_timestamp <= TIMESTAMPTZ '2025-02-15 00:00:00+00')
SELECT entity_id,
  arg_max(value, (event_timestamp, seq)) FILTER (WHERE value IS NOT NULL) AS state,
  arg_max(event_timestamp, (event_timestamp, seq)) FILTER (WHERE value IS NOT NULL) AS state_time,
  max(seq) AS last_seq
FROM c GROUP BY entity_id
"""


def median_seq(log: DataFrame) -> DataFrame:
    """The median ``seq`` of the log rounded down, as one row ``v``; no task holds all values."""
    return exact_percentiles(log, [], "seq", [0.5]).select(F.floor("value").cast("long").alias("v"))


def entity_snapshot_as_of(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The log-derived entity table as of a version number (default: the median seq)."""
    log = load(spark, root, "entity_log")
    if version is None:
        version = int(median_seq(log).first()["v"])
    snap = snapshot_at_version(log, "entity_id", "seq", version)
    return snap.select("entity_id", "log_id", "value", "event_timestamp", "seq")


ENTITY_SNAPSHOT_AS_OF_SQL = """
WITH v AS (SELECT CAST(floor(median(seq)) AS BIGINT) AS v FROM entity_log),
d AS (SELECT DISTINCT * FROM entity_log)
SELECT entity_id, log_id, value, event_timestamp, seq FROM d, v WHERE seq <= v.v
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq DESC) = 1
"""


def entity_history_retention(spark: SparkSession, root: str, cutoff: str = RETENTION_CUTOFF) -> DataFrame:
    """Change history after a horizon, plus the rows that still define each entity's state there."""
    log = load(spark, root, "entity_log")
    return retain_history(log, "entity_id", "value", "event_timestamp", "seq", "log_id", cutoff)


ENTITY_HISTORY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM entity_log),
o AS (SELECT * FROM d WHERE event_timestamp <= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
k AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY event_timestamp DESC, seq DESC, log_id DESC) = 1
  UNION
  SELECT * FROM (SELECT * FROM o WHERE value IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY event_timestamp DESC, seq DESC, log_id DESC) = 1
  UNION
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY seq DESC, event_timestamp DESC, log_id DESC) = 1)
SELECT * FROM d WHERE event_timestamp > TIMESTAMPTZ '2025-03-01 00:00:00+00'
UNION ALL SELECT * FROM k
"""


def append_to_log(spark: SparkSession, batch: DataFrame, log_path: str, batch_id: int, recorded_at: str) -> DataFrame:
    """Stamp a batch with its id, record time and record key and append it to the log table."""
    stamped = stamp_batch(batch, batch_id, recorded_at, "log_id")
    write_table(stamped, log_path, mode="append")
    return stamped


def entity_log_append(spark: SparkSession, root: str, batch_id: int = 7, recorded_at: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Append the entity log rows as one stamped batch to an event-log table; return that batch."""
    log_path = f"{new_work_dir(spark, 'event-log')}/log"
    append_to_log(spark, load(spark, root, "entity_log"), log_path, batch_id, recorded_at)
    stored = spark.read.parquet(log_path).where(F.col("batch_id") == batch_id)
    return stored.select(*[f.name for f in ENTITY_LOG_SCHEMA.fields], "batch_id", "recorded_at", "record_key")


ENTITY_LOG_APPEND_SQL = """
SELECT *, CAST(7 AS INTEGER) AS batch_id, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS recorded_at,
  '7-' || CAST(log_id AS VARCHAR) AS record_key FROM entity_log
"""


def entity_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each log row with the entity's last known state carried forward."""
    log = load(spark, root, "entity_log").select("log_id", "entity_id", "event_timestamp", "seq", "value")
    order = [F.col("event_timestamp").asc(), F.col("seq").asc(), F.col("log_id").asc()]
    filled = forward_fill(log, ["entity_id"], order, F.unix_micros("event_timestamp"), "value", "filled_value")
    return filled.select("log_id", "entity_id", "event_timestamp", "seq", "value", "filled_value")


ENTITY_FORWARD_FILL_SQL = """
SELECT log_id, entity_id, event_timestamp, seq, value,
  last(value IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY event_timestamp, seq, log_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_value
FROM entity_log
"""


def entity_state_durations(spark: SparkSession, root: str, cut: str = DURATIONS_CUT) -> DataFrame:
    """Seconds that each entity spent in each state up to a time at which open states are cut."""
    log = load(spark, root, "entity_log").where(F.col("value").isNotNull() & (F.col("event_timestamp") <= F.lit(cut).cast("timestamp")))
    rows = log.distinct().select("entity_id", "log_id", "seq", "value", F.unix_micros("event_timestamp").alias("at"))
    nexts = neighbours(rows, ["entity_id"], [F.col("at"), F.col("seq"), F.col("log_id")], F.col("at"), "at", next_out="until")
    spent = F.coalesce("until", F.unix_micros(F.lit(cut).cast("timestamp"))) - F.col("at")
    return nexts.groupBy("entity_id", F.col("value").alias("state")).agg((F.sum(spent) / 1e6).alias("seconds"))


ENTITY_STATE_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM entity_log WHERE event_timestamp <= TIMESTAMPTZ '2025-03-15 00:00:00+00' AND value IS NOT NULL),
n AS (SELECT entity_id, value, epoch_us(event_timestamp) AS a,
  epoch_us(coalesce(lead(event_timestamp) OVER (PARTITION BY entity_id ORDER BY event_timestamp, seq, log_id), TIMESTAMPTZ '2025-03-15 00:00:00+00')) AS b FROM d)
SELECT entity_id, value AS state, sum(b - a) / 1e6 AS seconds FROM n GROUP BY ALL
"""
