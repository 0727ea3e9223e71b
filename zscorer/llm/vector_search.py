"""Exact top-k search by inner product, as tiled products of a query matrix and a vector matrix.

Queries are cut into blocks and vectors into tiles of bounded size. Each pair
of a block and a tile is one matrix product in one task, which keeps only the
best of its scores for each query. The short lists of a query are then merged
level by level, a few tiles at a time, so no task ever holds all candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Queries of a block, and vectors of a tile.
BLOCK_ROWS, TILE_ROWS = 2_048, 16_384
#: Short lists merged at once.
MERGED_LISTS = 32
#: Vectors multiplied at once within a tile; bounds the scores held in memory.
_STRIP = 2_048
_NO_SCORE = -(1 << 62)
#: Scores below this are exact as doubles, and leave room for a place within a strip in 64 bits.
_EXACT = 1 << 51


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays, as rows of doubles."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def best_of_tile(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of each query: query id, vector id, score. Ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] >= _EXACT:
        return _best_of_large_numbers(queries, query_ids, vectors, ids, k)
    found = []
    for start in range(0, len(ids), _STRIP):
        strip = ids[start : start + _STRIP]
        scores = np.rint(queries @ vectors[start : start + _STRIP].T).astype(np.int64)
        # Score and place in one number: the higher score wins, then the earlier place.
        ranked = scores * _STRIP + (_STRIP - 1 - np.arange(len(strip)))
        own = np.searchsorted(strip, query_ids)
        mine = (own < len(strip)) & (strip[np.minimum(own, len(strip) - 1)] == query_ids)
        ranked[mine, own[mine]] = _NO_SCORE
        if len(strip) > k:
            ranked = -np.partition(-ranked, k - 1, axis=1)[:, :k]
        found.append(np.stack([ranked // _STRIP, strip[np.minimum(_STRIP - 1 - ranked % _STRIP, len(strip) - 1)], ranked > _NO_SCORE]))
    scores, own_ids, valid = np.concatenate(found, axis=2)
    best = np.lexsort((own_ids, -scores, ~valid.astype(bool)), axis=1)[:, :k]
    row = np.repeat(np.arange(len(queries)), best.shape[1])
    best = best.reshape(-1)
    keep = valid[row, best].astype(bool)
    return query_ids[row][keep], own_ids[row, best][keep], scores[row, best][keep]


def _best_of_large_numbers(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same by 64-bit integers, which are slower; scores beyond 64 bits count as the nearest 64-bit number."""
    found = []
    for start in range(0, len(ids), _STRIP):
        strip, own = ids[start : start + _STRIP], vectors[start : start + _STRIP]
        rough = queries @ own.T
        scores = queries.astype(np.int64) @ own.astype(np.int64).T
        scores = np.where(rough >= 2.0**63, np.iinfo(np.int64).max, np.where(rough < -(2.0**63), np.iinfo(np.int64).min, scores))
        # ~ turns the order of integers around without overflow.
        best = np.lexsort((np.broadcast_to(strip, scores.shape), ~scores, strip == query_ids[:, None]), axis=1)[:, :k]
        found.append(np.stack([np.take_along_axis(scores, best, 1), strip[best]]))
    scores, own_ids = np.concatenate(found, axis=2)
    best = np.lexsort((own_ids, ~scores, own_ids == query_ids[:, None]), axis=1)[:, :k]
    scores, own_ids = np.take_along_axis(scores, best, 1), np.take_along_axis(own_ids, best, 1)
    row, place = np.nonzero(own_ids != query_ids[:, None])
    return query_ids[row], own_ids[row, place], scores[row, place]


def usable_vectors(vectors: DataFrame, column: str, is_query: Column, component: Callable[[Column], Column]) -> DataFrame:
    """(vec_id, v, asks) of the vectors that take part, each component turned into a double by ``component``.

    Null ids, and vectors that are null, empty or hold a null, NaN or infinite
    component are left out; of rows that repeat an id the smallest vector stays.
    """
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(column) > 0) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(column, lambda x: component(x.cast("double")).cast("double")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))


def merged_lists(lists: DataFrame, parts: int, k: int) -> DataFrame:
    """The ``k`` best of each query's short lists (query_id, vec_id, score, part), merged a few parts at a time."""
    while True:
        parts = math.ceil(parts / MERGED_LISTS)
        lists = lists.withColumn("part", (F.col("part") / MERGED_LISTS).cast("int"))
        best_first = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        if parts <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with the other vectors.

    Columns: query_id, rank (from 1), vec_id, score. Each component x becomes
    the integer floor(scale * x), so scores are exact. Rows of ``vectors`` for
    which ``is_query`` is true are the queries; every row but the query's own
    is a candidate. Ties go to the smaller vec_id.

    Rows with a null id, and vectors that are null, empty or hold a null, NaN
    or infinite component take no part. Rows that repeat a vec_id count once,
    with the smallest of their vectors. Only vectors of equal length are
    compared. Other columns are ignored. Scores are exact as long as they fit
    64 bits; larger ones count as the nearest 64-bit number.
    """
    rows = usable_vectors(vectors, column, is_query, lambda x: F.floor(x * scale))
    rows = rows.withColumns({"size": F.size("v"), "deal": F.xxhash64("vec_id")})
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if(F.col("asks"))).first()
    tiles, blocks = math.ceil(total / TILE_ROWS) or 1, math.ceil(asking / BLOCK_ROWS) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tile, block = F.pmod("deal", F.lit(tiles)).cast("int"), F.pmod("deal", F.lit(blocks)).cast("int")
    queries = rows.where("asks").select("size", block.alias("block"), every(tiles).alias("tile"), F.lit(True).alias("asks"), "vec_id", "v")
    candidates = rows.select("size", every(blocks).alias("block"), tile.alias("tile"), F.lit(False).alias("asks"), "vec_id", "v")

    def product(table: pa.Table) -> pa.Table:
        tile = table.column("tile")[0].as_py()
        asks = table.column("asks").to_numpy()
        vectors, ids = matrix(table.column("v")), table.column("vec_id").to_numpy()
        columns = best_of_tile(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k) if 0 < asks.sum() < len(asks) else [ids[:0]] * 3
        part = pa.array(np.full(len(columns[0]), tile, np.int32))
        return pa.table([*(pa.array(c, pa.int64()) for c in columns), part], ["query_id", "vec_id", "score", "part"])

    lists = queries.union(candidates).groupBy("size", "block", "tile").applyInArrow(
        product, "query_id long, vec_id long, score long, part int"
    )
    return merged_lists(lists, tiles, k)
