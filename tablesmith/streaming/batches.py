"""Tables that grow by one folder per micro-batch, and ways to run a stream until its input is used up."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from tablesmith.session import numbered_folders, path_exists
from tablesmith.sources.writers import write_table

MERGE_EVERY = 50


class BatchLog:
    """Rows that a ``foreachBatch`` job keeps from batch to batch.

    A replayed batch replaces its own folder, and reads can leave out what it
    and later batches wrote, so a replay sees what the first try saw.  Every
    ``merge_every`` batches the earlier folders are summed up in one folder by
    ``reduce``, so a read opens a bounded number of them.  Folders that were
    summed up stay until a retention job deletes them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.schema, self.reduce, self.merge_every = spark, root, schema, reduce, merge_every

    def folders(self, kind: str) -> dict[int, str]:
        """Completely written folders of a kind by their number."""
        found = numbered_folders(self.spark, self.root, kind)
        return {n: folder for n, folder in found.items() if path_exists(self.spark, f"{folder}/_SUCCESS")}

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before a batch."""
        wanted = lambda n: before is None or n < before
        merged = max(((n, f) for n, f in self.folders("merged_before").items() if wanted(n - 1)), default=(0, None))
        paths = [f for n, f in self.folders("batch").items() if wanted(n) and n >= merged[0]] + [merged[1]] * (merged[1] is not None)
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def batch(self, batch_id: int, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.schema(schema or self.schema).parquet(f"{self.root}/batch={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.merge_every == 0:
            write_table(self.reduce(self.read(before=batch_id)), f"{self.root}/merged_before={batch_id}")
        write_table(rows, f"{self.root}/batch={batch_id}")


class FirstArrivals:
    """Drops replayed copies (equal ``key``) in a ``foreachBatch`` job, however late they arrive.

    The keys seen are kept in files under ``root`` and met in a join, so no
    memory grows with them.  Each micro-batch reads them once; a job of very many
    small batches is better off with an event-time delay.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, key_type: str = "bigint"):
        self.key, self.seen = key, BatchLog(spark, root, f"{key} {key_type}")

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each key of the batch that no earlier batch had, stored with the keys seen."""
        earlier = self.seen.read(before=batch_id).select(F.col(self.key).alias("_seen"))
        new = batch.dropDuplicates([self.key]).join(earlier, F.col(self.key).eqNullSafe(F.col("_seen")), "left_anti")
        self.seen.write(new, batch_id)
        return self.seen.batch(batch_id, batch.schema)


def run_at_intervals(writer: DataStreamWriter, checkpoint: str, interval: str) -> StreamingQuery:
    """Run micro-batches at a fixed interval until the input there is now is used up, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


class LateRows(StreamingQueryListener):
    """Rows that each micro-batch dropped as late, however many batches there are."""

    def __init__(self):
        self.dropped, self.ended, self.news = {}, set(), threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        with self.news:
            self.dropped.setdefault(str(progress.runId), {})[progress.batchId] = dropped

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def of(self, query: StreamingQuery, patience: float = 60) -> list[tuple[int, int]]:
        """``(batch, dropped rows)`` of a query that has stopped, once all its events are in."""
        run = str(query.runId)
        with self.news:
            if not self.news.wait_for(lambda: run in self.ended, patience):
                raise TimeoutError("the query's last progress report did not arrive")
            return sorted(self.dropped.get(run, {}).items())
