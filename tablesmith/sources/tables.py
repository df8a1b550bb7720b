"""Declared schemas of the platform's raw tables and a loader for them.

Each raw table is one Parquet dataset named ``<root>/<name>.parquet``.  Jobs
take the root folder as an argument and read through ``load``, which pins
the session to UTC so that calendar dates and hours are UTC ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesmith.session import use_utc

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("props", T.StringType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("joined_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MEMBER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("batch_no", T.IntegerType()),
    ]
)

ENTITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

INBOUND_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

SCHEMAS = {
    "activity": ACTIVITY_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "member_feed": MEMBER_FEED_SCHEMA,
    "entity_log": ENTITY_LOG_SCHEMA,
    "inbound_messages": INBOUND_MESSAGES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Read raw table ``name`` under ``root``.

    With ``declared=True`` the read imposes the declared schema instead of
    trusting the file footer, so a drifted upstream file fails loudly or
    reads NULL for absent columns rather than changing types silently.
    """
    use_utc(spark)
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
