"""Nearest neighbours of vectors along shifted space-filling curves.

Every curve projects the vectors onto a few random directions, shifts them and
orders them by their place on a Hilbert curve, so neighbours in the order are
close in that projection.  The orders are range-partitioned; each query meets
the vectors a few places before and after it on every curve, and the windows
are merged and ranked by true distance.

The tenth distance found bounds the search that follows: along one more curve
the vectors lie in compact blocks, and only blocks that reach into a query's
ball are compared with it.  That makes the result exact.  On clustered vectors
most blocks are skipped; vectors without structure leave little to skip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from answerwise.llm.storage import stored, table

#: Curves, directions of each, bits for each direction, and places looked at before and after a query.
CURVES, DIRECTIONS, BITS, REACH = 4, 12, 4, 64
#: Queries held by the workers at a time.
QUERY_BLOCK = 10_000
#: Vectors in a block whose ball is tested as a whole, and queries compared at once.
BLOCK, STEP = 2048, 512


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of integer points on a Hilbert curve, as rows of bytes that sort like it.

    Skilling's transform: undo the rotations of every level from the top, then Gray-encode.
    """
    x = points.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for i in range(len(x)):
            upper = (x[i] >> np.uint32(level)) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low).astype(np.uint32)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(level)) & 1 == 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    planes = [(x >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def curve_keys(vectors: np.ndarray, curve: int, spread: float) -> np.ndarray:
    """Keys on one of the curves; ``spread`` is the usual deviation of a component."""
    rng = np.random.default_rng(curve)
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIRECTIONS, vectors.shape[1]))))[0]
    cells = (1 << BITS) - 1
    scaled = (vectors @ axes / (spread or 1.0) + 3 + rng.random(axes.shape[1])) / 7
    return hilbert_keys((scaled.clip(0, 1) * cells).astype(np.uint32), BITS)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _nearest(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest by distance, ties by id."""
    score = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    best = np.lexsort((ids, score))[:k]
    return ids[best], score[best]


def _found(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    empty = np.zeros(0)
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat([q for q, _, _ in rows], [len(i) for _, i, _ in rows]).astype(np.int64)),
        pa.array(np.concatenate([empty.astype(np.int64), *(i for _, i, _ in rows)])),
        pa.array(np.concatenate([empty, *(s for _, _, s in rows)]))], ["query_id", "vec_id", "score"])


FOUND = "query_id long, vec_id long, score double"


def _window_matches(curves: DataFrame, k: int) -> DataFrame:
    """Nearest vectors among those around each query on a curve."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0
        for batch in _with_end(batches):
            last = batch is None
            if not last:
                new = (batch["curve"].to_numpy(), batch["vec_id"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False),
                       _matrix(batch["vector"]))
                held = new if held is None else tuple(np.concatenate(x) for x in zip(held, new))
            if held is None:
                continue
            curve, ids, asks, vectors = held
            ready = len(ids) if last else max(len(ids) - REACH, done)
            rows = []
            for at in np.flatnonzero(asks[done:ready]) + done:
                near = np.arange(max(at - REACH, 0), min(at + REACH + 1, len(ids)))
                near = near[(curve[near] == curve[at]) & (ids[near] != ids[at])]
                rows.append((ids[at], *_nearest(vectors[at], vectors[near], ids[near], k)))
            yield _found(rows)
            keep = max(ready - REACH, 0)
            held, done = tuple(x[keep:] for x in held), ready - keep

    return curves.mapInArrow(search, FOUND)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct vectors of each query."""
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _ball_matches(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int) -> DataFrame:
    """Vectors within each query's radius, from the blocks that its ball meets."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, radius))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, radius = shared.value
        limit = radius * (1 + 1e-9) + 1e-9
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                names, block = part["vec_id"].to_numpy(), _matrix(part["vector"])
                centre, squares = block.mean(axis=0), (block ** 2).sum(axis=1)
                reach = np.sqrt(((block - centre) ** 2).sum(axis=1).max())
                meets = np.flatnonzero(np.sqrt(((queries - centre) ** 2).sum(axis=1)) <= limit + reach)
                rows = []
                for some in np.split(meets, range(STEP, len(meets), STEP)):
                    apart = squares - 2 * queries[some] @ block.T + (queries[some] ** 2).sum(axis=1)[:, None]
                    slack = 1e-9 * (squares.max() + 1)
                    for q, near in zip(some, apart <= (limit[some] ** 2 + slack)[:, None]):
                        near = np.flatnonzero(near & (names != ids[q]))
                        if len(near):
                            rows.append((ids[q], *_nearest(queries[q], block[near], names[near], k)))
                yield _found(rows)

    return vectors.mapInArrow(search, FOUND)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds, by Euclidean distance.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.  Ties go to the smaller id; with
    fewer candidates, all are returned.  Rows with a null id, and vectors that are null, zero, of
    another length than most, or hold null or non-finite components take no part.  Rows that repeat an
    id count as one vector at the smallest distance; as a query, the smallest of them stands.  Other
    columns are not read.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
              .where(~bad & F.exists("vector", lambda x: x != 0)))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.avg(squares).alias("norm"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable, spread = usable.where(F.size("vector") == most["size"]), (most["norm"] / most["size"]) ** 0.5
    kind = usable.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"])
            for curve in range(CURVES):
                keys = [key.tobytes() for key in curve_keys(points, curve, spread)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys, pa.binary()), *batch.columns],
                    ["curve", "key", *batch.schema.names])

    curves = stored(usable.mapInArrow(place, f"curve int, key binary, vec_id long, vector {kind}, is_query boolean")
                    .repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"))
    found = stored(_window_matches(curves, k))
    radius = _ranked(found, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("radius"))
    queries = stored(usable.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
                     .join(radius, "query_id", "left"))
    blocks, block = [], []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            blocks.append(stored(_search_block(curves, block, k)))
            block = []
    for more in [*blocks, *([_search_block(curves, block, k)] if block else [])]:
        found = found.union(more)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _search_block(curves: DataFrame, queries: list, k: int) -> DataFrame:
    radius = np.array([np.inf if r["radius"] is None else r["radius"] for r in queries])
    return _ball_matches(curves.where("curve = 0").select("vec_id", "vector"), np.array([r["query_id"] for r in queries]),
                         np.array([r["vector"] for r in queries], np.float64), radius, k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
