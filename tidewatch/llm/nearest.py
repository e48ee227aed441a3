"""Nearest neighbours by inner product with a small-world graph per shard.

Each shard of the vectors gets layered graphs: every vector is in the lowest layer, one of
sixteen in the next, and so on. A search walks greedily through the upper layers and then
explores the lowest one around the best vectors found so far. The graphs are stored as flat
neighbour lists, so blocks of queries search them without building anything. The
best of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewatch.llm.shared import read_table, stored

#: Vectors in a shard, queries in a block, and the share of a layer that is also in the next one.
SHARD, BLOCK, THINNING = 8192, 2048, 16
#: Links of a vector in its layer, candidates they are chosen from, and vectors a search keeps in view.
LINKS, CHOICES, VIEW = 16, 48, 128


def link_layer(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point, ``2 * LINKS`` columns filled up with -1.

    Of the nearest candidates those are taken that no taken one is closer to than the
    point itself, so that links lead in different directions. Links also go back.
    """
    n = len(points)
    out = np.full((n, 2 * LINKS), -1, dtype=np.int32)
    if n < 2:
        return out
    choices = min(CHOICES, n - 1)
    degree = np.zeros(n, dtype=np.int64)
    back: list[np.ndarray] = []
    for start in range(0, n, 512):
        own = np.arange(start, min(start + 512, n))
        near = points[own] @ points.T
        near[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-near, choices - 1, axis=1)[:, :choices]
        score = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        found, score = np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)
        among = np.einsum("bid,bjd->bij", points[found], points[found], optimize=True)
        taken = np.zeros(found.shape, dtype=bool)
        for i in range(choices):
            shaded = (taken[:, :i] & (among[:, i, :i] > score[:, i, None])).any(axis=1)
            taken[:, i] = ~shaded & (taken[:, :i].sum(axis=1) < LINKS)
        # the nearest ones fill places that are left
        rank = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        out[own, :rank.shape[1]] = np.take_along_axis(found, rank, axis=1)
        degree[own] = rank.shape[1]
        back.append(np.stack([np.take_along_axis(found, rank, axis=1).ravel(), np.repeat(own, rank.shape[1])], axis=1))
    links = np.concatenate(back)
    links = links[np.argsort(links[:, 0], kind="stable")]
    place = np.arange(len(links)) - np.searchsorted(links[:, 0], links[:, 0])
    fits = place < LINKS
    out[links[fits, 0], LINKS + place[fits]] = links[fits, 1]
    return out


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, whose nearest neighbours are those of largest inner product."""
    norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
    longest = norms.max(initial=1e-300)
    return np.column_stack([vectors / math.sqrt(longest), np.sqrt(np.maximum(0, 1 - norms / longest))]).astype(np.float32)


def explore(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, view: int) -> np.ndarray:
    """For each query the best ``view`` points met on the way from its start points, best first; -1 where there are fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), dtype=bool)
    seen[:, -1] = True  # -1 stands for no point
    seen[rows, start] = True
    ids = np.full((n, view), -1, dtype=np.int64)
    ids[:, :start.shape[1]] = start
    score = np.where(ids >= 0, np.einsum("bvd,bd->bv", points[ids], queries), -np.inf)
    done = ids < 0
    while not done.all():
        open_score = np.where(done, -np.inf, score)
        best = np.argsort(-open_score, axis=1)[:, :4]
        real = np.isfinite(np.take_along_axis(open_score, best, axis=1))
        np.put_along_axis(done, best, True, axis=1)
        reached = np.where(real[:, :, None], links[np.take_along_axis(ids, best, axis=1)], -1).reshape(n, -1)
        reached = np.sort(reached, axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
        reached[seen[rows, reached]] = -1
        seen[rows, reached] = True
        new = np.where(reached >= 0, np.einsum("bvd,bd->bv", points[reached], queries), -np.inf)
        ids, score = np.concatenate([ids, reached], axis=1), np.concatenate([score, new], axis=1)
        done = np.concatenate([done, reached < 0], axis=1)
        top = np.argpartition(-score, view - 1, axis=1)[:, :view]
        ids, score, done = (np.take_along_axis(x, top, axis=1) for x in (ids, score, done))
    return np.take_along_axis(ids, np.argsort(-score, axis=1, kind="stable"), axis=1)


def layer_sizes(size: int) -> list[int]:
    """Points of each layer, the lowest first; a layer holds the first points of the one below."""
    sizes = [size]
    while sizes[-1] > 4 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    return sizes


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = column.combine_chunks()
    return np.asarray(flat.flatten(), dtype=kind).reshape(len(flat), -1)


def build_graphs(vectors: DataFrame, most: int) -> DataFrame:
    """Rows (shard, node, ids, vector, links): a node is a distinct vector, ``ids`` its smallest keys."""
    by_vector = Window.partitionBy("vector").orderBy("id")
    nodes = (vectors.withColumn("nth", F.row_number().over(by_vector)).where(F.col("nth") <= most)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    nodes = stored(nodes, "distinct-vectors")
    shards = max(1, math.ceil(nodes.count() / SHARD))

    def build(table: pa.Table) -> pa.Table:
        order = np.argsort(np.array([i[0] for i in table["ids"].to_pylist()]) * 2654435761 % 4294967291, kind="stable")
        table = table.take(pa.array(order))
        points = lifted(matrix(table["vector"], np.float64))
        layers = [link_layer(points[:size]) for size in layer_sizes(len(points))]
        links = [np.concatenate([layer[i] for layer in layers if i < len(layer)]) for i in range(len(points))]
        return pa.table({"shard": table["shard"], "node": pa.array(np.arange(len(points)), pa.int32()), "ids": table["ids"],
                         "vector": table["vector"], "links": pa.array(links, pa.list_(pa.int32()))})

    kind = nodes.schema["ids"].dataType.simpleString()
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("shard").applyInArrow(
        build, f"shard int, node int, ids {kind}, vector {nodes.schema['vector'].dataType.simpleString()}, links array<int>"), "graphs")


def search_graphs(graphs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours (query_id, rank, vec_id, score) of each query (id, vector) but itself."""
    shards = graphs.select(F.col("shard").alias("searched")).distinct()
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    # the query set meets every shard, a block at a time
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).crossJoin(shards))
    offered = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(graph) or not len(asked):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        graph = graph.sort_by("node")
        vectors, wanted = matrix(graph["vector"], np.float64), matrix(asked["vector"], np.float64)
        points = lifted(vectors)
        sizes, lists = layer_sizes(len(points)), graph["links"].combine_chunks()
        flat, starts = np.asarray(lists.flatten()), np.asarray(lists.offsets)[:-1] - lists.offsets[0].as_py()
        layers = [flat[starts[:size, None] + 2 * LINKS * level + np.arange(2 * LINKS)] for level, size in enumerate(sizes)]
        ids, query_ids = graph["ids"].to_pylist(), asked["id"].to_pylist()
        out: list[tuple[int, int, float]] = []
        for part in range(0, len(wanted), 256):
            exact = wanted[part:part + 256]
            units = np.column_stack([exact / np.sqrt((exact ** 2).sum(axis=1))[:, None], np.zeros(len(exact))]).astype(np.float32)
            found = np.tile(np.arange(min(4, sizes[-1])), (len(exact), 1))
            for size, layer in reversed(list(zip(sizes, layers))):
                view = min(size, VIEW if layer is layers[0] else 8)
                found = explore(points[:size], layer, units, found[:, :view], view)
            scores = np.einsum("bvd,bd->bv", vectors[found], exact)
            scores[found < 0] = -np.inf
            for query, nodes, values in zip(query_ids[part:part + 256], found, scores):
                best = sorted(((-v, i) for n, v in zip(nodes[np.argsort(-values)[:k + 1]], np.sort(-values)[:k + 1] * -1)
                               if n >= 0 for i in ids[n] if i != query))[:k]
                out += ((query, i, -v) for v, i in best)
        found_queries, found_ids, found_scores = zip(*out, strict=True) if out else ((), (), ())
        return pa.table([pa.array(found_queries, pa.int64()), pa.array(found_ids, pa.int64()), pa.array(found_scores, pa.float64())], names=names)

    found = (offered.groupBy("shard", "block").cogroup(asked.groupBy("searched", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (id, vector) with finite components that are not all zero; of rows with one key, the smallest vector."""
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    return (table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
            .where(F.expr(finite)).groupBy("id").agg(F.min("vector").alias("vector")))


def nearest_neighbours(table: DataFrame, every: int = 20, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Neighbours of the rows whose key is divisible by ``every``, among all rows but themselves.

    Rows (query_id, rank, vec_id, score), largest inner product first and ties by key. Vectors that are null, zero
    or not finite take no part. All vectors must have one length. An empty table gives no rows.
    """
    vectors = stored(usable_vectors(table, key, vector), "vectors")
    return search_graphs(build_graphs(vectors, k + 1), vectors.where(F.col("id") % every == 0), k)


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"))
