"""Approximate nearest neighbours by inner product with a permutation index.

Vectors close to each other see a fixed set of pivots in nearly the same order. Each vector is stored as the order of
its nearest pivots and posted to their inverted files. A query reads the files of its own nearest pivots, ranks what
it finds by how far the orders differ (Spearman's footrule), and compares only the best with the vectors themselves.
Orders hold a quarter of the pivots, since shorter ones hardly tell vectors apart that are spread evenly.

Equal vectors are indexed once, with as many of their smallest ids as an answer can need.

Vectors are extended by one component that gives all the same length, which turns the largest inner product into
the smallest distance. The index is split into shards; every block of queries visits every shard, and the nearest
of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from plumeline.llm.shared import chosen, written

PIVOTS, ORDER, SHARD_VECTORS, BLOCK_QUERIES = 256, 64, 8192, 4096


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points, each the farthest from those before it.

    Pivots side by side in a dense group would stand together in every order and tell nothing apart.
    """
    taken, gap = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(taken) < min(n, len(points)):
        taken.append(int(gap.argmax()))
        gap = np.minimum(gap, ((points - points[taken[-1]]) ** 2).sum(axis=1))
    return points[taken]


def _orders(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    near = np.c_[vectors, extra] @ pivots.T - (pivots**2).sum(axis=1) / 2
    best = np.argpartition(-near, length - 1, axis=1)[:, :length]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable"), axis=1)


def _search_shard(pivots: np.ndarray, longest: float, k: int, reranked: int) -> Callable:
    length = min(ORDER, len(pivots))

    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(shard):
            return empty
        q, v = _matrix(queries["vector"]), _matrix(shard["vector"])
        q_id, ids = queries["id"].to_numpy(), shard["ids"].combine_chunks()
        n_ids, flat = ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
        starts = np.cumsum(n_ids) - n_ids
        orders = _orders(v, np.sqrt(np.maximum(0, longest**2 - (v**2).sum(axis=1))), pivots, length)
        # Inverted files, one row per pivot: how far before the end of each vector's order the pivot stands, 0 if it is missing.
        files = np.zeros((len(pivots), len(v)), dtype=np.uint16)
        files[orders.T, np.arange(len(v))] = np.arange(length, 0, -1, dtype=np.uint16)[:, None]
        out = []
        for i, order in enumerate(_orders(q, np.zeros(len(q)), pivots, length)):
            # With missing pivots right after the end, the footrule is length * (length + 1) - 2 * shared.
            shared = np.zeros(len(v), dtype=np.uint16)
            for rank, pivot in enumerate(order):
                shared += np.minimum(files[pivot], np.uint16(length - rank))
            near = np.argpartition(shared, len(v) - reranked)[-reranked:] if len(v) > reranked else np.arange(len(v))
            score = (v[near] * q[i]).sum(axis=1)
            best = np.lexsort((flat[starts[near]], -score))[: k + 1]  # one of them can be the query alone
            near, score = near[best], np.repeat(score[best], n_ids[near[best]])
            found = np.concatenate([flat[a : a + n] for a, n in zip(starts[near], n_ids[near])])
            score, found = score[found != q_id[i]], found[found != q_id[i]]
            best = np.lexsort((found, -score))[:k]
            out.append((np.full(len(best), q_id[i]), found[best], score[best]))
        return pa.table({c: pa.array(np.concatenate([o[j] for o in out])) for j, c in enumerate(("query_id", "vec_id", "score"))}) if out else empty

    return run


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id, vector (doubles): one row per id and vector that is neither null, zero nor holds null, NaN or infinity.

    Where lengths differ, vectors of the most frequent length are taken.
    """
    rows = chosen(df, id=id_col, vector=vector_col).withColumn("vector", F.col("vector").cast("array<double>"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(fine).distinct()
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _distinct_vectors(vectors: DataFrame, most_ids: int) -> DataFrame:
    """Columns vector and ids: each distinct vector with its smallest ids in order, ``most_ids`` at most.

    Ids are gathered in two steps, so however many copies a vector has, no task meets more than about the square root
    of the table's rows at once.
    """
    parts = math.isqrt(vectors.count()) + 1
    smallest = lambda ids: F.slice(F.sort_array(ids), 1, most_ids).alias("ids")
    some = vectors.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(smallest(F.collect_list("id")))
    return some.groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))))


def nearest_vectors(
    df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, reranked: int = 1000, sample: int = 20_000
) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each vector that ``is_query`` picks (over column id).

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties by the smaller id. ``reranked``
    distinct vectors of each shard are compared exactly. Pivots are drawn from at most ``sample`` vectors; all are indexed.
    """
    vectors = written(usable_vectors(df, id_col, vector_col), "vectors")
    distinct = written(_distinct_vectors(vectors, k + 1), "distinct-vectors")
    longest = distinct.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    drawn = distinct.orderBy(F.xxhash64("vector")).limit(min(sample, 4 * PIVOTS)).toArrow()
    found = _matrix(drawn["vector"]) if len(drawn) else np.zeros((1, 1))
    pivots = _far_apart(np.c_[found, np.sqrt(np.maximum(0, longest**2 - (found**2).sum(axis=1)))], PIVOTS)

    shards = distinct.count() // SHARD_VECTORS + 1
    blocks = vectors.where(is_query).count() // BLOCK_QUERIES + 1
    queries = vectors.where(is_query).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    index = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    near = queries.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInArrow(
        _search_shard(pivots, float(longest), k, reranked), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
