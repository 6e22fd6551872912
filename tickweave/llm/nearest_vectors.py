"""Nearest neighbours by a block matrix join.

Queries and candidates are packed into blocks of vectors.  Every pair of blocks
is one tile: an int8 matrix product estimates all its inner products, and the
quantisation errors bound how far each estimate can be off.  Only pairs whose
upper bound reaches the k-th best lower bound are computed from the original
vectors, in double precision.  Each tile keeps a bounded heap per query, and
the heaps of a query's tiles are merged.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block; a tile's estimates take BLOCK * CHUNK * 4 bytes at a time.
BLOCK = 4096
CHUNK = 256
#: Pairs recomputed at once.
PAIRS = 1 << 14

PACKED = "dim int, block int, ids array<long>, data binary"


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Vectors of finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def pack(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block and dimension, dealt by a hash of the id."""
    placed = vectors.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def packed(group: pa.Table) -> pa.Table:
        dim = group["dim"][0].as_py()
        data = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f8")
        row = {"dim": [dim], "block": [group["block"][0].as_py()], "ids": [group["id"].to_pylist()], "data": [data.tobytes()]}
        return pa.table(row, schema=pa.schema([("dim", pa.int32()), ("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("data", pa.binary())]))

    return placed.groupBy("dim", "block").applyInArrow(packed, PACKED)


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, the length of what they miss, and the length of what they say."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    said = codes * scale[:, None]
    return codes, scale, np.linalg.norm(x - said, axis=1), np.linalg.norm(said, axis=1)


def tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[int, list[float], list[int]]]:
    """The k best rows for each query with their exact inner products."""
    codes, scale, missed, said = quantise(rows)
    # Products of codes are whole numbers below 2 ** 24 up to a thousand dimensions, so float32 adds them exactly.
    kind = np.float32 if rows.shape[1] <= 1000 else np.float64
    flat = codes.T.astype(kind)
    for begin in range(0, len(queries), CHUNK):
        q, ids = queries[begin : begin + CHUNK], query_ids[begin : begin + CHUNK]
        q_codes, q_scale, q_missed, q_said = quantise(q)
        guess = (q_codes.astype(kind) @ flat).astype(np.float64) * q_scale[:, None] * scale
        length = q_said + q_missed
        slack = (length[:, None] * missed + q_missed[:, None] * said) * (1 + 1e-9) + 1e-12 * length[:, None] * (said + missed)
        own = ids[:, None] == row_ids
        lower = np.where(own, -np.inf, guess - slack)
        floor = np.partition(lower, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(q), -np.inf)
        at, row = np.nonzero((guess + slack >= floor[:, None]) & ~own)
        exact = np.concatenate([np.zeros(0), *[(q[at[i : i + PAIRS]] * rows[row[i : i + PAIRS]]).sum(1) for i in range(0, len(at), PAIRS)]])
        edges = np.searchsorted(at, np.arange(len(q) + 1))
        for i, query in enumerate(ids.tolist()):
            part = slice(edges[i], edges[i + 1])
            best = np.lexsort((row_ids[row[part]], -exact[part]))[:k]
            if len(best):
                yield query, exact[part][best].tolist(), row_ids[row[part]][best].tolist()


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` rows nearest to each query row by inner product: query_id, rank, vec_id, score.

    `is_query` is a SQL condition on the columns of `vectors`.  Ties go to the
    smaller id.  A query meets every other row of its own length; null and zero
    vectors, and those with null or non-finite components, take no part.  Of
    rows that repeat an id, each counts; a row never meets its own id.  An
    empty table gives an empty result.

    Work is (queries x rows); it is dealt in tiles of at most about
    BLOCK x BLOCK pairs, so no task grows with the table.
    """
    rows = usable(vectors, vec_id, vector)
    queries = usable(vectors.filter(is_query), vec_id, vector)
    row_blocks, query_blocks = (max(1, -(-n // BLOCK)) for n in (vectors.count(), vectors.filter(is_query).count()))
    left = pack(queries, query_blocks).selectExpr("dim", "block AS query_block", "ids AS query_ids", "data AS query_data")
    right = pack(rows, row_blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    tiles = right.join(left, ["dim", "query_block"]).repartition(min(row_blocks * query_blocks, 10_000), "block", "query_block")

    def best_of_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.to_pylist():
                q, r = (np.frombuffer(t[c], "<f8").reshape(-1, t["dim"]) for c in ("query_data", "data"))
                found = list(tile(q, np.array(t["query_ids"]), r, np.array(t["ids"]), k))
                if found:
                    query, score, ids = zip(*found)
                    yield pa.record_batch([pa.array(query, pa.int64()), pa.array(score, pa.list_(pa.float64())), pa.array(ids, pa.list_(pa.int64()))], ["query_id", "scores", "ids"])

    heaps = tiles.mapInArrow(best_of_tiles, "query_id long, scores array<double>, ids array<long>")

    def merged(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the sorted heaps of the queries that this task holds; rows come sorted by query."""
        query, best = None, []

        def result() -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([query] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()), pa.array([i for _, i in best], pa.int64()), pa.array([-s for s, _ in best], pa.float64())],
                ["query_id", "rank", "vec_id", "score"],
            )

        for batch in group:
            for t in batch.to_pylist():
                if t["query_id"] != query:
                    if best:
                        yield result()
                    query, best = t["query_id"], []
                best = heapq.nsmallest(k, heapq.merge(best, [(-s, i) for s, i in zip(t["scores"], t["ids"])]))
        if best:
            yield result()

    return heaps.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merged, "query_id long, rank int, vec_id long, score double")
