"""Writers: save modes, partitioned layouts, versioned publishing, repositories.

Without a transactional table format, a job that replaces a table writes the
new contents to a fresh version folder and only then moves a small pointer
table to it.  A failed run leaves the previous version in place, and a plan
never overwrites the path it is reading.  This assumes a single writer per
table; it does not claim ACID.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.session import path_exists

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Text formats keep microseconds and time zones.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV trims blanks around values by default; exports keep values exactly.
CSV_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# NULL is written as an empty field and an empty string as "".  By default the
# reader turns both into NULL; with a null marker that no text can hold by
# chance, only the unquoted empty field reads as NULL and "" stays an empty string.
CSV_READ_NULL_MARKER = {"nullValue": f"null-{uuid.uuid4().hex}"}


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    options: dict | None = None,
) -> None:
    """Write ``df`` in ``fmt`` with a save mode.

    Partitioned writes ask adaptive execution to rebalance rows by the
    partition columns first: small partitions are merged into few files and
    a huge partition value (one busy day) is split over several tasks.
    ``dynamic=True`` replaces only the partition values present in ``df``.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    out = df
    if partition_by:
        out = df.hint("rebalance", *partition_by)
    writer = out.write.format(fmt).mode(mode)
    if fmt in ("csv", "json"):
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer = writer.options(**CSV_KEEP_BLANKS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


FILE_FORMATS = ("parquet", "orc", "json", "csv", "text", "avro")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict | None = None,
    infer_sample: float | None = None,
) -> DataFrame:
    """Read a table in any file format with reader options passed through.

    Without ``schema``, CSV and JSON infer types; ``infer_sample`` limits
    inference to a fraction of the rows (one extra pass over that sample).
    An unknown format raises instead of returning nothing.
    """
    if fmt not in FILE_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FILE_FORMATS}")
    reader = spark.read.format(fmt)
    if schema is None and fmt in ("csv", "json"):
        reader = reader.option("inferSchema", "true")
        if infer_sample is not None:
            reader = reader.option("samplingRatio", str(infer_sample))
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        reader = reader.options(**CSV_KEEP_BLANKS, **CSV_READ_NULL_MARKER)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


#: Quotes within quoted values are doubled, and values may span lines.
CSV_DELIVERY = {"header": "true", "escape": '"', "multiLine": "true"}


def read_delivery(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Files that another system delivers, with the columns and types of ``schema`` whatever their order in the files.

    Spark matches the declared types of CSV files by position, so their
    header decides the order in which the types are declared.
    """
    if fmt != "csv":
        return read_table(spark, path, fmt, schema).select(*schema.names)
    header = spark.read.options(**CSV_DELIVERY).csv(path).columns
    missing = set(schema.names) - set(header)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    known = {f.name: f for f in schema}
    in_file = T.StructType([known.get(name, T.StructField(name, T.StringType())) for name in header])
    return read_table(spark, path, fmt, in_file, CSV_DELIVERY).select(*schema.names)


POINTER = "_current"


def publish(df: DataFrame, table_root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``table_root``, then switch to it.

    Returns the version folder.  The pointer moves only after the data
    write has succeeded.
    """
    spark = df.sparkSession
    version = f"{table_root}/v-{uuid.uuid4().hex[:16]}"
    write_table(df, version, partition_by=partition_by)
    spark.createDataFrame([(version,)], "path string").coalesce(1).write.mode("overwrite").json(f"{table_root}/{POINTER}")
    return version


def publish_together(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write new versions of several tables, then switch to all of them in one step; returns them as stored.

    The pointer under ``root`` names every table's version.  If a write fails
    it does not move, so readers never see some tables new and others old.
    """
    versions = {name: f"{root}/{name}/v-{uuid.uuid4().hex[:16]}" for name in tables}
    for name, df in tables.items():
        write_table(df, versions[name])
    spark = next(iter(tables.values())).sparkSession
    pointer = spark.createDataFrame(list(versions.items()), "name string, path string")
    pointer.coalesce(1).write.mode("overwrite").json(f"{root}/{POINTER}")
    return {name: spark.read.schema(df.schema).parquet(versions[name]) for name, df in tables.items()}


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The published version folder of a table, or None before the first publish."""
    if not path_exists(spark, f"{table_root}/{POINTER}"):
        return None
    rows = spark.read.schema("path string").json(f"{table_root}/{POINTER}").collect()
    return rows[0]["path"] if rows else None


def read_published(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame | None:
    version = current_version(spark, table_root)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


class TableRepository:
    """Tables stored by name under one root folder in one format."""
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.path(name), self.fmt, schema)

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
        write_table(df, self.path(name), self.fmt, mode, partition_by)


def with_load_time(df: DataFrame, at: str | None = None, column: str = "load_time") -> DataFrame:
    """Stamp rows with a load time (a fixed instant when given, else now)."""
    value = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    return df.withColumn(column, value)
