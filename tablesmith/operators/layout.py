"""Physical layout: compaction and multi-column (Z-order) clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources.writers import publish

ROWS_PER_FILE = 1_000_000
#: With fewer files, a filter on one column could skip almost nothing.
MIN_ZORDER_FILES = 8


def compact(spark: SparkSession, source: str, table_root: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Rewrite the Parquet files under ``source`` as at most one file per ``rows_per_file`` rows.

    The row count comes from file footers (no data pass).  Rows are spread
    round-robin over the target number of tasks, written to a new version
    folder and published only when the write has succeeded; the source is
    left untouched.  Returns the new version folder.
    """
    df = spark.read.parquet(source)
    rows = df.count()
    files = max(1, rows // rows_per_file)
    return publish(df.repartition(files), table_root)


def _interleave(a, b, bits: int):
    """Morton code of two non-negative ints: bits of ``a`` at even, ``b`` at odd positions."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("long"), 2 * i))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("long"), 2 * i + 1))
    return z


def zorder_keys(df: DataFrame, columns: Sequence[str], bits: int = 10, relative_error: float = 0.001) -> DataFrame:
    """Add ``_zorder``: the interleaved quantile buckets of two columns.

    Each column is cut into ``2**bits`` buckets at approximate quantiles, so
    skewed or clustered values still spread over the whole range; NULLs go
    to bucket 0.  Only the bucket edges (bounded by ``2**bits``) reach the
    Spark driver.
    """
    if len(columns) != 2:
        raise ValueError("zorder_keys interleaves exactly two columns")
    n = 2**bits
    numeric = {c: F.col(c).cast("double") if dict(df.dtypes)[c] not in ("timestamp", "date") else F.unix_micros(F.col(c)).cast("double") for c in columns}
    staged = df.withColumns({f"_z_{c}": numeric[c] for c in columns})
    probs = [i / n for i in range(1, n)]
    out = staged
    for c in columns:
        edges = staged.approxQuantile(f"_z_{c}", probs, relative_error)
        splits = sorted(set(edges))
        splits = [float("-inf")] + splits + [float("inf")]
        out = Bucketizer(splits=splits, inputCol=f"_z_{c}", outputCol=f"_b_{c}", handleInvalid="keep").transform(out)
        out = out.withColumn(f"_b_{c}", F.coalesce(F.col(f"_b_{c}"), F.lit(0.0)).cast("int"))
    a, b = (F.col(f"_b_{c}") for c in columns)
    out = out.withColumn("_zorder", _interleave(a, b, bits))
    return out.drop(*[f"_z_{c}" for c in columns], *[f"_b_{c}" for c in columns])


def zorder_write(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None) -> None:
    """Write ``df`` as ``files`` files ordered by the Z-order of two columns.

    By default a file holds about ``ROWS_PER_FILE`` rows, but there are at least ``MIN_ZORDER_FILES``.

    Range partitioning on the Morton code gives each file a compact box of
    both columns, so per-file minimum and maximum statistics let readers
    skip files when filtering on either column.
    """
    files = files or max(MIN_ZORDER_FILES, df.count() // ROWS_PER_FILE)
    keyed = zorder_keys(df, columns)
    laid = keyed.repartitionByRange(files, "_zorder").sortWithinPartitions("_zorder").drop("_zorder")
    laid.write.mode("overwrite").parquet(path)
