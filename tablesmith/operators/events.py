"""Event cleaning, props parsing and per-event features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.dedup import distinct_events
from tablesmith.operators.sequence import row_positions

LATE_AFTER = "INTERVAL 10 MINUTES"


def normalised_type(col: str = "event_type") -> Column:
    """Event type without surrounding blanks, in lower case."""
    return F.lower(F.trim(F.col(col)))


def clean_events(activity: DataFrame) -> DataFrame:
    """One row per event: replays dropped, type normalised, date and lateness added.

    ``event_date`` is the UTC date of ``event_time``; ``is_late`` is true when
    the event arrived more than ten minutes after it happened.
    """
    events = distinct_events(activity)
    late = F.col("ingest_time") > F.col("event_time") + F.expr(LATE_AFTER)
    return events.select(
        "event_id", "event_time", "ingest_time", "user_id",
        normalised_type().alias("event_type"),
        "amount", "device", "props",
        F.to_date("event_time").alias("event_date"),
        F.coalesce(late, F.lit(False)).alias("is_late"),
    )


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else; false for NULL."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & text.rlike(r"\}\s*$"), F.lit(False))


PROPS_SCHEMA = "page string, ms int"


def parse_props(df: DataFrame, column: str = "props") -> DataFrame:
    """Parse ``page`` (text) and ``ms`` (integer) from a JSON props column.

    Adds ``page``, ``ms``, ``error`` and ``failed``.  ``error`` is
    ``null_input`` for NULL text, ``malformed`` when the text is not a JSON
    object, ``bad_field`` when ``ms`` is missing or not an integer; then
    ``ms`` is NULL.  Parsing is native (no Python worker), so it stays in
    generated code and is evaluated once per row.
    """
    text = F.col(column)
    is_object = is_json_object(text)
    parsed = F.from_json(text, PROPS_SCHEMA)
    error = (
        F.when(text.isNull(), F.lit("null_input"))
        .when(~is_object, F.lit("malformed"))
        .when(parsed["ms"].isNull(), F.lit("bad_field"))
    )
    return (
        df.withColumn("_parsed", F.when(is_object, parsed))
        .withColumn("error", error)
        .withColumn("page", F.col("_parsed")["page"])
        .withColumn("ms", F.when(F.col("error").isNull(), F.col("_parsed")["ms"]))
        .withColumn("failed", F.col("error").isNotNull())
        .drop("_parsed")
    )


def serving_features(df: DataFrame) -> DataFrame:
    """Features computable from one event alone, identical in batch and streaming."""
    return df.withColumns(
        {
            "hour": F.hour("event_time").cast("int"),
            "is_weekend": F.dayofweek("event_time").isin(1, 7),
            "amount_or_zero": F.coalesce(F.col("amount"), F.lit(0.0)),
        }
    )


def history_features(df: DataFrame) -> DataFrame:
    """Offline-only features: ``prior_events`` = the user's earlier events.

    Ties in ``event_time`` are broken by ``event_id``; NULL user gives NULL.
    Uses skew-balanced row positions, so a very active user is spread over
    many tasks.
    """
    known = df.where(F.col("user_id").isNotNull())
    ranked = row_positions(
        known, ["user_id"], [F.col("event_time").asc(), F.col("event_id").asc()], F.unix_micros("event_time"), out="_pos"
    )
    ranked = ranked.withColumn("prior_events", (F.col("_pos") - 1).cast("long")).drop("_pos")
    unknown = df.where(F.col("user_id").isNull()).withColumn("prior_events", F.lit(None).cast("long"))
    return ranked.unionByName(unknown)


def is_purchase(col: str = "event_type") -> Column:
    return normalised_type(col) == "purchase"


def distinct_purchase_events(activity: DataFrame) -> DataFrame:
    """Distinct purchase events with a known user and an amount."""
    return distinct_events(activity).where(
        F.col("user_id").isNotNull() & F.col("amount").isNotNull() & is_purchase()
    )
