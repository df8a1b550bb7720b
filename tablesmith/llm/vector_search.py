"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are stored in blocks, each with one sorted list for every dimension.  A
query reads all lists of a block from its best end, scores each vector when it
first appears, and stops as soon as no vector further down can reach its k-th
best score: such a vector scores at most the sum, over the dimensions, of the
query's component times the value at the depth reached.

Every block meets every query, but a task holds one block and streams the
queries past it.  The best k of each block are merged by a ranking for each
query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.session import store
from tablesmith.sources.tables import load

SCALE = 1024
TOP_K = 10
BLOCK_ROWS = 32_768
#: Entries read from every list before the first look at the bound.
FIRST_DEPTH = 64

BLOCK_SCHEMA = "block long, dims int, ids binary, vectors binary, lists binary"


def vector_blocks(vectors: DataFrame, scale: int = SCALE, rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of scaled, floored vectors with their sorted lists; vectors of one length share blocks.

    Rows take no part if the id or the vector is NULL, or the vector is empty
    or holds a NULL, infinite or NaN component.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        serial = TaskContext.get().partitionId() << 32

        def block(dims: int) -> pa.RecordBatch:
            nonlocal serial
            ids, matrix = (np.concatenate(x) for x in zip(*held.pop(dims)))
            lists = np.argsort(matrix, axis=0, kind="stable").T.astype(np.int32)
            serial += 1
            values = [[serial - 1], [dims], [ids.tobytes()], [matrix.tobytes()], [np.ascontiguousarray(lists).tobytes()]]
            types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["block", "dims", "ids", "vectors", "lists"])

        for batch in batches:
            column = batch.column("embedding")
            ids, sizes = np.asarray(batch.column("vec_id")), np.diff(np.asarray(column.offsets))
            flat, ends = np.floor(scale * np.asarray(column.flatten())), np.cumsum(sizes)
            for dims in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dims)
                held.setdefault(dims, []).append((ids[own], flat[(ends[own] - dims)[:, None] + np.arange(dims)]))
                if sum(len(i) for i, _ in held[dims]) >= rows:
                    yield block(dims)
        for dims in list(held):
            yield block(dims)

    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return usable.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).mapInArrow(build, BLOCK_SCHEMA)


def search_block(ids: np.ndarray, matrix: np.ndarray, lists: np.ndarray, query: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of a block (ties: smaller id), without row ``own``."""
    n, dims = matrix.shape
    ends = np.where(query > 0, -1, 1)
    seen = np.zeros(n, bool)
    if own >= 0:
        seen[own] = True
    best, scores = np.zeros(0, np.int64), np.zeros(0)
    depth, step = 0, max(FIRST_DEPTH, k)
    while depth < n:
        upto = min(depth + step, n)
        fresh = np.zeros(n, bool)
        for d in range(dims):
            if query[d]:
                fresh[lists[d, depth:upto] if ends[d] > 0 else lists[d, n - upto : n - depth]] = True
        if not query.any():
            fresh[:] = True
        new = np.flatnonzero(fresh & ~seen)
        seen |= fresh
        best, scores = np.concatenate([best, new]), np.concatenate([scores, matrix[new] @ query])
        if len(best) > k:
            top = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[top], scores[top]
        last = lists[np.arange(dims), np.where(ends > 0, upto - 1, n - upto)]
        if len(best) == k and scores.min() > query @ matrix[last, np.arange(dims)] or seen.all():
            break
        depth, step = upto, step * 2
    top = np.lexsort((ids[best], -scores))
    return ids[best[top]], scores[top]


def nearest(vectors: DataFrame, is_query: Column, k: int = TOP_K, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row whose ``vec_id`` is a query.

    ``is_query`` is a condition on ``vec_id``.  A query meets vectors of its own
    length only.  Repeated ids are rows like any others.  Scores are exact up
    to 2**53.
    """
    blocks = store(vector_blocks(vectors, scale, block_rows), "vector-blocks")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, dims, ids in zip(*(batch.column(n).to_pylist() for n in ("block", "dims", "ids"))):
                own = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"home": pa.array([block] * len(own), pa.int64()), "place": pa.array(np.arange(len(own)), pa.int64()),
                     "dims": pa.array([dims] * len(own), pa.int32()), "vec_id": pa.array(own)}
                )

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                places = np.asarray(batch.column("places")[i].values, dtype=np.int64)
                dims = batch.column("dims")[i].as_py()
                matrix = np.frombuffer(batch.column("vectors")[i].as_buffer(), np.float64).reshape(-1, dims)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in ((batch.column("block")[i].as_py(), pa.int64()), (dims, pa.int32()), (places.tobytes(), pa.binary()),
                     (np.frombuffer(batch.column("ids")[i].as_buffer(), np.int64)[places].tobytes(), pa.binary()), (matrix[places].tobytes(), pa.binary()))],
                    ["home", "dims", "places", "query_ids", "queries"],
                )

    rows = blocks.select("block", "dims", "ids").mapInArrow(members, "home long, place long, dims int, vec_id long")
    chosen = rows.where(is_query).groupBy(F.col("home").alias("block")).agg(F.array_sort(F.collect_list("place")).alias("places"))
    queries = blocks.drop("lists").join(chosen, "block").mapInArrow(pick, "home long, dims int, places binary, query_ids binary, queries binary")
    routed = queries.join(blocks.select("block", "dims"), "dims")
    both = blocks.withColumn("home", F.lit(None).cast("long")).unionByName(routed, allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                dims, home = row["dims"].as_py(), row["home"].as_py()
                if home is None:
                    ids = np.frombuffer(row["ids"].as_py(), np.int64)
                    block = ids, np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, dims), np.frombuffer(row["lists"].as_py(), np.int32).reshape(dims, -1)
                    continue
                places, query_ids = (np.frombuffer(row[n].as_buffer(), np.int64) for n in ("places", "query_ids"))
                queries = np.frombuffer(row["queries"].as_buffer(), np.float64).reshape(-1, dims)
                same = home == row["block"].as_py()
                for place, query_id, query in zip(places.tolist(), query_ids.tolist(), queries):
                    found, scores = search_block(*block, query, k, place if same else -1)
                    columns = [np.full(len(found), x) for x in (home, place, query_id)] + [found, scores.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["home", "place", "query_id", "vec_id", "score"])

    found = both.repartition("block").sortWithinPartitions("block", F.col("home").asc_nulls_first()).mapInArrow(
        search, "home long, place long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("home", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten best inner products, among all rows of ``embeddings``, for every row whose id is divisible by 100."""
    return nearest(load(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
