"""Tables stored in parts by key, of which a merge rewrites only those it touches.

A key's hash names its part.  A merge reads and writes the parts that its
changes fall into and then publishes a new list of part folders; all other
parts keep their files.  The list is a new folder each time, so readers see the
table before or after a merge, and of two merges at once the later one fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.session import numbered_folders, path_exists, store
from tablesmith.sources.writers import write_table


class KeyedTable:
    """A table with one row per key under ``root``, in ``parts`` parts (a NULL key has one, too)."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, parts: int):
        self.spark, self.root, self.key, self.schema, self.parts = spark, root, key, schema, parts

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_part", F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))

    def _newest(self) -> tuple[int, str | None]:
        lists = numbered_folders(self.spark, self.root, "list")
        return max(((n, f) for n, f in lists.items() if path_exists(self.spark, f"{f}/_SUCCESS")), default=(0, None))

    def exists(self) -> bool:
        return self._newest()[1] is not None

    def folders(self) -> dict[int, str]:
        """The folder of every part that has rows."""
        _, newest = self._newest()
        return {r.part: r.path for r in self.spark.read.schema("part int, path string").parquet(newest).collect()} if newest else {}

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """The whole table, or some of its parts."""
        paths = [path for part, path in self.folders().items() if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _publish(self, rows: DataFrame, kept: dict[int, str]) -> None:
        number, version = self._newest()[0] + 1, f"{self.root}/v-{uuid.uuid4().hex[:16]}"
        write_table(self._placed(rows), version, partition_by=["_part"])
        folders = kept | numbered_folders(self.spark, version, "_part")
        self.spark.createDataFrame([*folders.items()], "part int, path string").coalesce(1).write.parquet(f"{self.root}/list={number}")

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        self._publish(rows.select(*self.schema.names), {})

    def merge(self, changes: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> set[int]:
        """Replace the parts that ``changes`` fall into by ``apply(their rows, changes)``; returns the parts."""
        placed = store(self._placed(changes), "placed-changes")
        touched = {r[0] for r in placed.select("_part").distinct().collect()}
        if touched:
            merged = apply(self.read(touched), placed.drop("_part")).select(*self.schema.names)
            self._publish(merged, {part: path for part, path in self.folders().items() if part not in touched})
        return touched
