"""Joins that stay balanced when one key holds a large share of the rows.

Spark's adaptive execution already splits oversized shuffle partitions of a
sort-merge join; these rewrites give the same protection explicitly, with
deterministic salts and with hot keys kept as a table (never collected to
the Spark driver).  Broadcasts are limited to data whose size is bounded by
construction: the dimension rows of hot keys (at most ``rows / threshold``
keys) or one hash chunk of a dimension whose chunk count is chosen from its
size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.session import store

#: Largest piece of a table that one chunk of ``chunked_broadcast_join`` sends to every task.
MAX_PIECE_BYTES = 128 << 20
#: The large side is read once for each chunk.
MAX_CHUNKS = 16


def hot_keys(df: DataFrame, key: str, threshold: int, out: str = "rows") -> DataFrame:
    """Keys (never NULL) whose row count is strictly above ``threshold``.

    A map-side combined count, so at most ``rows / threshold`` keys result.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out))
        .where(F.col(out) > threshold)
    )


def row_salt(df: DataFrame, salts: int, columns: Sequence[str] | None = None) -> Column:
    """A salt in ``[0, salts)`` that is a deterministic function of the row."""
    cols = list(columns) if columns else df.columns
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)).cast("int")


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    salts: int,
    how: str = "inner",
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Spread every key of ``large`` over ``salts`` tasks; replicate ``small`` per salt.

    The output has ``large``'s columns, then ``small``'s without its key.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins support inner and left joins")
    salted_large = large.withColumn("_salt", row_salt(large, salts, salt_columns))
    replicated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    replicated = replicated.withColumnRenamed(small_key, "_small_key")
    joined = salted_large.join(
        replicated,
        (salted_large[large_key] == replicated["_small_key"]) & (salted_large["_salt"] == replicated["_salt"]),
        how,
    )
    return joined.drop("_salt", "_small_key")


def hot_split_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    hot: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join the hot keys' rows, shuffle-join the rest, then union.

    ``hot`` is a one-column table of hot keys (from ``hot_keys``).  The keys
    and the small side's rows for them are stored, so Spark knows their size
    and broadcasts them only while they are small.
    """
    if how not in ("inner", "left"):
        raise ValueError("hot-split joins support inner and left joins")
    hot_keys_only = store(hot.select(F.col(hot.columns[0]).alias("_hot_key"), F.lit(True).alias("_is_hot")), "hot-keys")
    flagged = large.join(hot_keys_only, large[large_key] == F.col("_hot_key"), "left").drop("_hot_key")
    is_hot = F.coalesce(F.col("_is_hot"), F.lit(False))
    small_r = small.withColumnRenamed(small_key, "_small_key")
    hot_small = store(small_r.join(hot_keys_only, small_r["_small_key"] == F.col("_hot_key"), "left_semi"), "hot-rows")
    hot_part = flagged.where(is_hot).drop("_is_hot")
    cold_part = flagged.where(~is_hot).drop("_is_hot")
    hot_joined = hot_part.join(hot_small, hot_part[large_key] == hot_small["_small_key"], how)
    cold_joined = cold_part.join(small_r, cold_part[large_key] == small_r["_small_key"], how)
    return hot_joined.unionByName(cold_joined).drop("_small_key")


def adaptive_salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    hot: DataFrame,
    salts: int,
    how: str = "inner",
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Salt only hot keys ``salts`` ways; every other key uses salt 0."""
    if how not in ("inner", "left"):
        raise ValueError("salted joins support inner and left joins")
    hot_keys_only = store(hot.select(F.col(hot.columns[0]).alias("_hot_key"), F.lit(True).alias("_is_hot")), "hot-keys")
    flagged = large.join(hot_keys_only, large[large_key] == F.col("_hot_key"), "left").drop("_hot_key")
    salt = F.when(F.col("_is_hot"), row_salt(large, salts, salt_columns)).otherwise(F.lit(0))
    salted_large = flagged.withColumn("_salt", salt).drop("_is_hot")
    small_r = small.withColumnRenamed(small_key, "_small_key")
    small_flag = small_r.join(hot_keys_only, small_r["_small_key"] == F.col("_hot_key"), "left").drop("_hot_key")
    fan = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    replicated = small_flag.withColumn("_salt", F.explode(fan)).drop("_is_hot")
    joined = salted_large.join(
        replicated,
        (salted_large[large_key] == replicated["_small_key"]) & (salted_large["_salt"] == replicated["_salt"]),
        how,
    )
    return joined.drop("_salt", "_small_key")


def chunked_broadcast_join(
    large: DataFrame,
    medium: DataFrame,
    large_key: str,
    medium_key: str,
    chunks: int,
) -> DataFrame:
    """Inner join against a medium table broadcast in ``chunks`` hash pieces.

    Each piece holds the medium rows with ``pmod(xxhash64(key), chunks) =
    i`` and meets only the large rows with the same chunk, so every large
    row is joined exactly once and nothing is deduplicated.  There are more
    chunks if the pieces would exceed ``MAX_PIECE_BYTES``, and one ordinary
    join if that took more than ``MAX_CHUNKS``.
    """
    size = int(str(medium._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    chunks = max(chunks, -(-size // MAX_PIECE_BYTES))
    if chunks > MAX_CHUNKS:
        renamed = medium.withColumnRenamed(medium_key, "_medium_key")
        return large.join(renamed, large[large_key] == renamed["_medium_key"]).drop("_medium_key")

    def chunk_of(c: str) -> Column:
        return F.pmod(F.xxhash64(F.col(c)), F.lit(chunks))

    medium_r = medium.withColumnRenamed(medium_key, "_medium_key")
    parts = []
    for i in range(chunks):
        piece = medium_r.where(chunk_of("_medium_key") == i)
        rows = large.where(F.col(large_key).isNotNull() & (chunk_of(large_key) == i))
        parts.append(rows.join(F.broadcast(piece), rows[large_key] == piece["_medium_key"], "inner"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_medium_key")


def bucketed_tables_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Sort-merge join of two tables bucketed alike on ``key``; no exchange."""
    return left.hint("merge").join(right, key, how)
