"""Approximate nearest neighbours by inner product: a navigable graph per shard of the vectors.

A shard's vectors lie in layers, each holding a sixteenth of the one below. In
a layer every vector links to some near ones that lie in different directions.
A search walks from the top layer to the bottom, always on to the vectors
nearest to the query. A shard's index is one row of flat arrays: the vectors,
and per layer a table of neighbours. Each query visits every shard, and the
shards' short lists are merged.

Links follow the angle once each vector has one more component that makes all
of a shard equally long; a query has 0 there, so its inner products stay the
same and the graph suits vectors of any length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zscorer.llm.tables import written
from zscorer.llm.vector_search import matrix, merged_lists, usable_vectors

#: Distinct vectors of a shard, on average, and queries that visit it in one task.
SHARD_ROWS, LANE_ROWS = 8_192, 16_384
#: Links of a vector in each layer.
LINKS = 24
#: A layer has so many times the vectors of the one above.
LAYER_RATIO = 16
#: Nearest vectors kept on the way while the graph is built and while it is searched.
BUILD_WIDTH, SEARCH_WIDTH = 48, 128
_BLOCK = 512
_NONE = -np.inf


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors that each query reaches from ``start``, nearest first, and their products; -1 pads."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)
    seen[:, -1] = True
    nodes = np.full((len(queries), width), -1, np.int32)
    scores = np.full((len(queries), width), _NONE, np.float32)
    fresh = np.zeros((len(queries), width), bool)
    new = start
    while True:
        new = np.sort(np.where(seen[rows, new], -1, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, new] = True
        own = np.where(new < 0, _NONE, np.matmul(x[new], queries[:, :, None])[:, :, 0])
        nodes, scores = np.append(nodes, new, axis=1), np.append(scores, own, axis=1)
        fresh = np.append(fresh, new >= 0, axis=1)
        best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        nodes, scores, fresh = nodes[rows, best], scores[rows, best], fresh[rows, best]
        if not fresh.any():
            order = np.argsort(-scores, axis=1, kind="stable")
            return nodes[rows, order], scores[rows, order]
        # Several of the nearest unvisited vectors at once: fewer, larger steps.
        ahead = min(4, width)
        picks = np.argpartition(-np.where(fresh, scores, _NONE), ahead - 1, axis=1)[:, :ahead]
        new = np.where(fresh[rows, picks][:, :, None], links[nodes[rows, picks]], -1).reshape(len(queries), -1)
        fresh[rows, picks] = False


def _spread(x: np.ndarray, of: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """For each vector ``of``, ``count`` of the candidates ``near``: first those nearer to it than to any one chosen before, then the nearest."""
    out = np.empty((len(of), count), np.int32)
    for i in range(0, len(of), _BLOCK):
        ids = near[i : i + _BLOCK]
        rows = np.arange(len(ids))[:, None]
        scores = np.where(ids < 0, _NONE, np.matmul(x[ids], x[of[i : i + _BLOCK]][:, :, None])[:, :, 0])
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = ids[rows, order], scores[rows, order]
        between = np.matmul(x[ids], x[ids].transpose(0, 2, 1))
        covered = np.full(ids.shape, _NONE, np.float32)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = (ids[:, k] >= 0) & (scores[:, k] > covered[:, k])
            covered = np.where(chosen[:, k, None], np.maximum(covered, between[:, k]), covered)
        first = np.argsort(~chosen * 2 + (ids < 0), axis=1, kind="stable")[:, :count]
        out[i : i + _BLOCK] = ids[rows, first]
    return out


def _descend(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the layer below ``layers`` (top layer first)."""
    start = np.zeros((len(queries), 1), np.int32)
    for links in layers:
        start = _walk(x[: len(links)], links, queries, start, 4)[0]
    return start


def build_layers(x: np.ndarray) -> list[np.ndarray]:
    """The neighbours of each vector in each layer, top layer first; -1 pads. A layer holds the first rows of ``x``."""
    sizes = [len(x)]
    while sizes[0] > 2 * LINKS:
        sizes.insert(0, sizes[0] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in sizes:
        links = np.full((size, LINKS), -1, np.int32)
        done = 0
        while done < size:
            stop = min(size, done + min(max(done, LINKS), _BLOCK))
            own = np.arange(done, stop)
            together = x[own] @ x[own].T
            np.fill_diagonal(together, _NONE)
            some = min(LINKS, len(own)) - 1
            near = done + np.argpartition(-together, some, axis=1)[:, : some].astype(np.int32) if some > 0 else np.zeros((len(own), 0), np.int32)
            if done:
                start = _descend(x, layers, x[own])
                near = np.append(near, _walk(x[:done], links[:done], x[own], np.where(start < done, start, -1), BUILD_WIDTH)[0], axis=1)
            if near.shape[1] < LINKS:
                near = np.append(near, np.full((len(own), LINKS - near.shape[1]), -1, np.int32), axis=1)
            links[own] = _spread(x, own, near, LINKS)
            _link_back(x, links, own)
            done = stop
        layers.append(links)
    return layers


def _link_back(x: np.ndarray, links: np.ndarray, own: np.ndarray) -> None:
    """Adds to the neighbours of the new vectors ``own`` links back to them, as far as they have room for good ones."""
    targets, sources = links[own].reshape(-1), np.repeat(own, LINKS).astype(np.int32)
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    nearness = np.einsum("ij,ij->i", x[sources], x[targets])
    order = np.lexsort((-nearness, targets))
    sources, targets = sources[order], targets[order]
    target, begin, count = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(begin, count)
    # More than a full list of new neighbours could never stay.
    room = place < LINKS
    new = np.full((len(target), LINKS), -1, np.int32)
    new[np.repeat(np.arange(len(target)), count)[room], place[room]] = sources[room]
    new[(new[:, :, None] == links[target][:, None, :]).any(axis=2)] = -1
    links[target] = _spread(x, target, np.append(links[target], new, axis=1), LINKS)


def search_layers(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """About the ``width`` nearest vectors of each query, as rows of ``x``; -1 pads."""
    if len(x) <= width:
        return np.broadcast_to(np.arange(len(x), dtype=np.int32), (len(queries), len(x)))
    found = []
    for i in range(0, len(queries), _BLOCK):
        part = queries[i : i + _BLOCK]
        found.append(_walk(x, layers[-1], part, _descend(x, layers[:-1], part), width)[0])
    return np.concatenate(found)


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors as float32 with one more component that gives all the length of the longest, which becomes 1."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max(initial=0) or 1.0
    rest = np.sqrt(np.maximum(longest - squares, 0))
    return (np.append(vectors, rest[:, None], axis=1) / math.sqrt(longest)).astype(np.float32)


_INDEX_DDL = "size int, shard int, vectors binary, ids array<array<bigint>>, layers array<binary>"


def build_index(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """One row of flat arrays per shard: (size, shard, vectors, ids, layers).

    ``vectors`` has vec_id and v. Equal vectors are one node of the graph with
    their ``ids_kept`` smallest ids, which is all that a search for fewer
    neighbours can return; so copies neither crowd the graph nor a task.
    """
    copies = Window.partitionBy("v").orderBy("vec_id")
    first = vectors.select("vec_id", "v", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= ids_kept)
    nodes = first.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = written(nodes.select(F.size("v").alias("size"), F.xxhash64("v").alias("deal"), "v", "ids"), "distinct-vectors")
    shards = max(1, math.ceil(nodes.count() / SHARD_ROWS))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("deal", "ascending")])
        exact = matrix(table.column("v"))
        layers = [links.tobytes() for links in build_layers(equally_long(exact))]
        row = [[exact.shape[1]], [table.column("shard")[0].as_py()], [exact.tobytes()], [table.column("ids").to_pylist()], [layers]]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.binary())]
        return pa.table([pa.array(v, t) for v, t in zip(row, types)], ["size", "shard", "vectors", "ids", "layers"])

    dealt = nodes.withColumn("shard", F.pmod("deal", F.lit(shards)).cast("int"))
    return written(dealt.groupBy("size", "shard").applyInArrow(build, _INDEX_DDL), "vector-index")


def nearest(vectors: DataFrame, is_query: Column, k: int, column: str = "embedding") -> DataFrame:
    """About the ``k`` vectors of highest inner product for each query: (query_id, rank, vec_id, score).

    Rows of ``vectors`` for which ``is_query`` is true are the queries; every
    row but the query's own is a candidate. ``score`` is the exact inner
    product in double precision; which vectors are found is approximate. Ties
    go to the smaller vec_id. A table of no more than ``SEARCH_WIDTH`` vectors
    is searched whole.

    Vectors that are null, empty, all 0 or hold a null, NaN or infinite
    component take no part, nor do null ids. Rows that repeat a vec_id count
    once, with the smallest of their vectors. Only vectors of equal length are
    compared. Other columns are ignored.
    """
    rows = usable_vectors(vectors, column, is_query, lambda x: x).where(F.exists("v", lambda x: x != 0))
    rows = written(rows, "usable-vectors")
    index = build_index(rows, k + 1)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    lanes = math.ceil(rows.where("asks").count() / LANE_ROWS) or 1

    def search(key: tuple, index: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if index.num_rows and asking.num_rows:
            row = index.to_pylist()[0]
            exact = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
            layers = [np.frombuffer(links, np.int32).reshape(-1, LINKS) for links in row["layers"]]
            copies = np.array([len(ids) for ids in row["ids"]])
            ids, first = np.concatenate(row["ids"]), np.cumsum(copies) - copies
            queries, query_ids = matrix(asking.column("v")), asking.column("vec_id").to_numpy()
            # Only the direction of a query matters for the order.
            aim = np.append(queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros((len(queries), 1)), axis=1)
            nodes = search_layers(equally_long(exact), layers, aim.astype(np.float32), SEARCH_WIDTH)
            found = [np.concatenate(c) for c in zip(*(_short_list(*q, exact, ids, first, copies, k) for q in zip(queries, query_ids, nodes)))]
        part = np.full(len(found[0]), key[1].as_py(), np.int32)
        return pa.table([pa.array(c) for c in (*found, part)], ["query_id", "vec_id", "score", "part"])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    visits = rows.where("asks").select("vec_id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).cast("int").alias("lane"), every(shards).alias("shard"))
    by = ("size", "shard", "lane")
    shown = index.withColumn("lane", every(lanes)).groupBy(*by).cogroup(visits.groupBy(*by))
    return merged_lists(shown.applyInArrow(search, "query_id long, vec_id long, score double, part int"), shards, k)


def _short_list(
    query: np.ndarray, query_id: int, nodes: np.ndarray, exact: np.ndarray, ids: np.ndarray, first: np.ndarray, copies: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids at the found ``nodes`` of a shard: query id, vector id, exact score."""
    nodes = nodes[nodes >= 0]
    scores = (exact[nodes] * query).sum(axis=1)
    own = np.argsort(-scores, kind="stable")[: k + 1]
    limit = scores[own[-1]]
    nodes, scores = nodes[scores >= limit], scores[scores >= limit]
    count = copies[nodes]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    members, scores = ids[np.repeat(first[nodes], count) + place], np.repeat(scores, count)
    others = members != query_id
    members, scores = members[others], scores[others]
    best = np.lexsort((members, -scores))[:k]
    return np.full(len(best), query_id), members[best], scores[best]
