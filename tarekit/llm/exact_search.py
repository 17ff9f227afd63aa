"""Exact search for the best inner products, a block of rows at a time.

Rows are held in blocks by id. For each block the largest and smallest value
of every component bounds what any row in it can score for a query. A query
takes the blocks in order of that bound, scores all rows of a block at once
through the block's own rows, and stops when no bound reaches its k-th best
score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 128
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, *, scale: int = 1024, id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """Vectors with each component x as floor(scale * x), and the columns `keep`. Those that are null or hold a null or non-finite component are left out."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(id).isNotNull() & values.isNotNull() & finite).select(F.col(id).cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("values"), *keep)


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.array([len(x) for x in column], np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.combine_chunks().flatten().to_numpy()
    return out


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and score of each query's k best rows; of equal scores, the smaller id wins. A query never finds its own id."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    largest = int(max(np.abs(queries).max(initial=0), 1)) * int(max(np.abs(rows).max(initial=0), 1)) * max(1, rows.shape[1])
    if largest < 1 << 53:
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)  # exact, and much faster to multiply
    first = np.arange(0, len(rows), BLOCK)
    high, low = np.maximum.reduceat(rows, first), np.minimum.reduceat(rows, first)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    by_bound = np.argsort(-bounds, axis=1, kind="stable")
    found = []
    for q, blocks in enumerate(by_bound):
        at, scores = np.zeros(0, np.int64), np.zeros(0, queries.dtype)
        for step in range(0, len(blocks), 4):
            if len(at) == k and bounds[q, blocks[step]] < scores[-1]:
                break
            new = np.concatenate([np.arange(first[b], min(first[b] + BLOCK, len(rows))) for b in blocks[step : step + 4]])
            new = new[ids[new] != query_ids[q]]
            at, scores = np.concatenate([at, new]), np.concatenate([scores, rows[new] @ queries[q]])
            best = np.lexsort((ids[at], -scores))[:k]
            at, scores = at[best], scores[best]
        found.append((np.full(len(at), q), order[at], scores.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def search(queries: DataFrame, rows: DataFrame, *, k: int = 10, range_rows: int = 8192, tile_queries: int = 2048) -> DataFrame:
    """The k rows (`vec_id`, `values`) with the highest inner product for each query (`vec_id`, `values`), ranked from 1.

    Rows are dealt into ranges and queries into tiles of bounded size, so the
    work splits evenly; each pair of them is one task's share. Repeated query
    ids are searched once. Without rows or queries, the result is empty.
    """
    queries = queries.dropDuplicates(["vec_id"])
    ranges = max(1, -(-rows.count() // range_rows))
    tiles = max(1, -(-queries.count() // tile_queries))

    def deal(frame: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(len(x) for side in (left, right) for x in side.column("values"))
        query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        q, r, score = best_rows(as_matrix(left.column("values"), width), query_ids, as_matrix(right.column("values"), width), ids, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[r], "score": score})

    left = deal(queries, "tile", tiles, "range", ranges).groupBy("range", "tile")
    right = deal(rows, "range", ranges, "tile", tiles).groupBy("range", "tile")
    found = left.cogroup(right).applyInArrow(run, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, source: str) -> DataFrame:
    """The ten best matches in the embeddings table under `source` for every hundredth of its rows."""
    rows = whole_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
    return search(rows.filter(F.col("vec_id") % 100 == 0), rows)
