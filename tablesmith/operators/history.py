"""Incremental loads, merges and history as DataFrame-to-DataFrame steps.

No transactional table format is assumed.  A merge computes the complete new
table from the old one and the changes; the caller writes it to a new
version folder and publishes it only on success (``sources.writers``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import path_exists


def resolve_changes(changes: DataFrame, key: str, order_col: str, within: Sequence[str] = ()) -> DataFrame:
    """The changes that count, with the ``reason`` to reject them; it is NULL for the change that wins its key.

    Rows with a NULL key are rejected (``null_key``).  Per key the winner is
    the row with the greatest ``order_col``; exact copies count as one row,
    and when several different rows share the greatest value the key is
    ambiguous and those rows are rejected (``ambiguous_key``).  ``within``
    resolves each group separately (per load batch, say) in the same pass.
    Keys are change-feed keys, each with a handful of rows, so a window per
    key is cheap.
    """
    distinct = changes.where(F.col(key).isNotNull()).distinct()
    w = Window.partitionBy(*within, key)
    top = distinct.withColumn("_top", F.max(order_col).over(w)).where(F.col(order_col) == F.col("_top")).drop("_top")
    top = top.withColumn("_ties", F.count(F.lit(1)).over(w))
    judged = top.withColumn("reason", F.when(F.col("_ties") > 1, F.lit("ambiguous_key"))).drop("_ties")
    return judged.unionByName(changes.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key")))


def split_resolved(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The winning changes and the rejected ones."""
    return resolved.where("reason is null").drop("reason"), resolved.where("reason is not null")


def winners(changes: DataFrame, key: str, order_col: str, within: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``resolve_changes`` as the change that wins per key, and the rejected rows."""
    return split_resolved(resolve_changes(changes, key, order_col, within))


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key: str,
    updates: dict[str, Column],
    inserts: dict[str, Column],
) -> DataFrame:
    """Full-join merge: matched keys take ``updates``, new keys take ``inserts``.

    ``updates`` and ``inserts`` map every target column to an expression
    over ``t.*`` (target) and ``s.*`` (source).  Target rows without a
    source row are kept unchanged.  Presence flags, not ``coalesce``, decide
    the branch, so an update to NULL is kept.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    cols = []
    for c in target.columns:
        cols.append(
            F.when(in_t & in_s, updates[c]).when(in_s, inserts[c]).otherwise(F.col(f"t.{c}")).alias(c)
        )
    return joined.select(*cols)


def replace_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows: keys in ``source`` replace the target's, the rest are kept."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source)


def scd2_history(
    initial: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    carried: Sequence[str],
    initial_from: str,
    change_time: str,
    batch_col: str,
) -> DataFrame:
    """Type 2 history: every version of every key with half-open validity.

    ``initial`` gives each key's first current version (valid from
    ``initial_from``).  ``changes`` holds one winning change per key and
    batch, applied in ``batch_col`` order.  A change opens a version only
    when its ``tracked`` values differ (NULL equal to NULL) from the key's
    current version; that closes the previous one at the change time.
    ``carried`` columns come from ``initial`` and are NULL for new keys.
    Built with one window per key, without a loop over batches.
    """
    tracked_struct = F.struct(*[F.col(c) for c in tracked])
    first = initial.select(
        key, *tracked, *carried, F.col(initial_from).alias("valid_from"), F.lit(0).cast("long").alias("_batch")
    )
    later = changes.select(
        key, *tracked, *[F.lit(None).cast(initial.schema[c].dataType).alias(c) for c in carried],
        F.col(change_time).alias("valid_from"), F.col(batch_col).cast("long").alias("_batch"),
    )
    candidates = first.unionByName(later)
    w = Window.partitionBy(key).orderBy("_batch")
    prev = F.lag(tracked_struct).over(w)
    opened = candidates.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~tracked_struct.eqNullSafe(F.col("_prev"))
    )
    whole = Window.partitionBy(key)
    opened = opened.withColumns({c: F.max(F.when(F.col("_batch") == 0, F.col(c))).over(whole) for c in carried})
    nxt = F.lead("valid_from").over(w)
    out = opened.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())
    return out.select(key, *tracked, *carried, "valid_from", "valid_to", "is_current")


def state_as_of(log: DataFrame, entity: str, value: str, time_col: str, seq_col: str, as_of: str | None = None) -> DataFrame:
    """Current state per entity from a change log, optionally as of a time (inclusive).

    ``state`` is the value of the last row (by time, then sequence) whose
    value is not NULL; ``state_time`` its time; ``last_seq`` the greatest
    sequence considered.  One map-side combined aggregate, so a busy entity
    costs one partial row per task.
    """
    rows = log if as_of is None else log.where(F.col(time_col) <= F.lit(as_of).cast("timestamp"))
    order = F.when(F.col(value).isNotNull(), F.struct(F.col(time_col), F.col(seq_col)))
    latest = F.max_by(F.struct(F.col(value).alias("state"), F.col(time_col).alias("state_time")), order)
    agg = rows.groupBy(entity).agg(latest.alias("_s"), F.max(seq_col).alias("last_seq"))
    return agg.select(entity, F.col("_s.state").alias("state"), F.col("_s.state_time").alias("state_time"), "last_seq")


def snapshot_at_version(log: DataFrame, entity: str, seq_col: str, version: int | Column) -> DataFrame:
    """The log-derived table as of a version: per entity, its row with the greatest sequence."""
    bound = version if isinstance(version, Column) else F.lit(version)
    rows = log.distinct().where(F.col(seq_col) <= bound)
    latest = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.col(seq_col))
    return rows.groupBy(entity).agg(latest.alias("_r")).select("_r.*")


def retain_history(log: DataFrame, entity: str, value: str, time_col: str, seq_col: str, id_col: str, cutoff: str) -> DataFrame:
    """Drop rows at or before ``cutoff`` except those that still define state there.

    Kept: every distinct row after the cutoff, and per entity at or before
    it the last row (by time, then sequence, then id), the last row with a value
    and the row with the greatest sequence (then time, then id).  With these, rebuilding state at any
    time from the cutoff on gives the same value, time and last sequence as
    on the full log.
    """
    rows = log.distinct()
    cut = F.lit(cutoff).cast("timestamp")
    recent = rows.where(F.col(time_col) > cut)
    old = rows.where(F.col(time_col) <= cut)
    whole = F.struct(*[F.col(c) for c in rows.columns])
    by_time = F.struct(time_col, seq_col, id_col)
    keep = old.groupBy(entity).agg(
        F.max_by(whole, by_time).alias("_last"),
        F.max_by(whole, F.when(F.col(value).isNotNull(), by_time)).alias("_last_value"),
        F.max_by(whole, F.struct(seq_col, time_col, id_col)).alias("_last_seq"),
    )
    anchors = keep.select(F.explode(F.array("_last", "_last_value", "_last_seq")).alias("_r")).where(
        F.col("_r").isNotNull()
    ).select("_r.*").distinct()
    return recent.unionByName(anchors)


def stamp_batch(df: DataFrame, batch_id: int, recorded_at: str, id_col: str) -> DataFrame:
    """Add ``batch_id``, ``recorded_at`` and ``record_key = '<batch>-<id>'``.

    The key depends only on the batch and the row's id, so appending the
    same batch twice yields duplicate keys a reader can drop.
    """
    return df.withColumns(
        {
            "batch_id": F.lit(batch_id).cast("int"),
            "recorded_at": F.lit(recorded_at).cast("timestamp"),
            "record_key": F.concat_ws("-", F.lit(str(batch_id)), F.col(id_col).cast("string")),
        }
    )


MARKS_SCHEMA = "job string, mark timestamp, recorded_at timestamp"


def read_mark(spark: SparkSession, marks_path: str, job: str):
    """The stored high-water mark of ``job``, or None when there is none yet."""
    if not path_exists(spark, marks_path):
        return None
    rows = (
        spark.read.schema(MARKS_SCHEMA).parquet(marks_path)
        .where(F.col("job") == job)
        .agg(F.max_by("mark", "recorded_at").alias("mark"))
        .collect()
    )
    return rows[0]["mark"] if rows else None


def store_mark(spark: SparkSession, marks_path: str, job: str, mark) -> None:
    """Append a new mark for ``job`` (the latest record wins)."""
    spark.createDataFrame([(job, mark)], "job string, mark timestamp").withColumn(
        "recorded_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(marks_path)


def rows_after(source: DataFrame, column: str, mark) -> DataFrame:
    """Source rows strictly after ``mark`` (all rows when there is no mark).

    The mark is a literal, so the filter reaches the Parquet scan.
    """
    if mark is None:
        return source
    return source.where(F.col(column) > F.lit(mark))
