"""Exact top-k inner products over vectors of integers by way of their approximations.

Each dimension is cut into a few cells. The cells alone give an upper bound of any
inner product, so a block's approximations are scanned first; exact vectors are then read in the
order of their bounds, until no bound left can reach the k-th best score. Queries travel
to the vectors in blocks of a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16
BLOCK_ROWS = 4096
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value's cell, and the least and greatest value of every cell by dimension."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum(-(-(high - low + 1) // CELLS), 1)
    cells = ((vectors - low) // width).astype(np.uint8)
    edges = low + np.arange(CELLS)[:, None] * width
    return cells, edges, np.minimum(edges + width - 1, np.maximum(high, edges))


def best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of one query, ties to the smaller id, reading few exact vectors."""
    size, found = 4 * k, []
    while True:
        near = np.argpartition(-bounds, size)[: size + 1] if size + 1 < len(bounds) else np.arange(len(bounds))
        scores = vectors[near] @ query
        found = sorted(((-int(s), int(i)) for s, i in zip(scores, ids[near]) if i != own))[:k]
        rest = bounds[near].min() if len(near) < len(bounds) else -np.inf
        if len(near) == len(bounds) or len(found) == k and -found[-1][0] > rest:
            return [(-score, i) for score, i in found]
        size *= 8


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; a component x counts as floor(scale * x). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A row takes no
    part if its id or vector is null or the vector is empty or holds null, NaN or an infinity. Vectors
    are compared within one length. Scores must stay below 2**63. Rows that repeat an id with the same
    vector count once; a query never meets a row with its own id.
    """
    value = lambda x: F.floor(x.cast("double") * scale)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", is_query.alias("is_query"), F.transform("embedding", value).alias("values"), F.size("embedding").alias("length")
    )
    rows = rows.distinct()
    sizes = rows.agg(F.count("*").alias("stored"), F.count_if("is_query").alias("asked")).first()
    stored_blocks, asked_blocks = sizes.stored // BLOCK_ROWS + 1, sizes.asked // BLOCK_ROWS + 1
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    queries = rows.where("is_query").select("*", dealt(asked_blocks).alias("asked"), every(stored_blocks).alias("stored"))
    base = rows.select("*", every(asked_blocks).alias("asked"), dealt(stored_blocks).alias("stored"))
    pair = ["asked", "stored", "length"]

    def search(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(stored):
            ids, vectors_ = stored["vec_id"].to_numpy(), np.array(stored["values"].to_pylist(), np.int64)
            cells, least, most = quantised(vectors_)
            dims = np.arange(vectors_.shape[1])
            low, high = least[cells, dims].astype(float), most[cells, dims].astype(float)
            asked, own = np.array(queries["values"].to_pylist(), np.int64), queries["vec_id"].to_pylist()
            for at in range(0, len(asked), 256):
                some = asked[at : at + 256].astype(float)
                bounds = np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T
                bounds += np.abs(bounds) * 1e-9 + 1e-6 * np.abs(some).sum(axis=1, keepdims=True)
                for query, mine, upper in zip(asked[at : at + 256], own[at : at + 256], bounds):
                    found += [(mine, i, score) for score, i in best(query, mine, ids, vectors_, upper, k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("query_id", "vec_id", "score"), columns)})

    matched = queries.groupBy(*pair).cogroup(base.groupBy(*pair)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return matched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
