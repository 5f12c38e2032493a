"""Nearest neighbours by inner product with vantage-point trees.

The vectors are dealt into shards of bounded size, each with a tree of its own, and every
query visits every shard. Inner products are no distance, so each vector gets one more
coordinate that brings all to the same length; the nearest by distance are then those with
the largest product, and the triangle inequality rules out whole branches of a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors in a shard and queries in a block; a task holds one of each.
SHARD_ROWS = 16_000
BLOCK_ROWS = 1_000
LEAF = 256
#: Slack for rounding, so that ties are never pruned.
ROUNDING = 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors get equal ones, wherever they stand."""
    return np.einsum("ij,kj->ik", a, b, optimize=False)


@dataclass
class VantageTree:
    """Vectors in tree order and, for each node, its vantage point, radius and children."""

    ids: np.ndarray
    vectors: np.ndarray
    length: float
    nodes: list[tuple[int, int, int, float, int, int]]  # first row, last row, vantage row, radius, inner and outer node

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, length: float) -> VantageTree:
        """`length` is that of the longest vector of all shards."""
        tree = cls(ids, vectors, length, [])
        order = np.arange(len(ids))
        rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
        todo = [(0, len(ids), -1, 0)]
        while todo:
            a, b, parent, side = todo.pop()
            node = len(tree.nodes)
            if parent >= 0:
                up = list(tree.nodes[parent])
                up[4 + side] = node
                tree.nodes[parent] = tuple(up)
            if b - a <= LEAF:
                tree.nodes.append((a, b, -1, 0.0, -1, -1))
                continue
            rows = order[a:b]
            v = rows[0]
            near = np.sqrt(((vectors[rows] - vectors[v]) ** 2).sum(1) + (rest[rows] - rest[v]) ** 2)
            middle = (b - a) // 2
            sorted_ = np.argpartition(near, middle)
            order[a:b] = rows[sorted_]
            tree.nodes.append((a, b, int(v), float(near[sorted_[middle]]), -1, -1))
            todo += [(a, a + middle, node, 0), (a + middle, b, node, 1)]
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        tree.nodes = [(a, b, int(places[v]) if v >= 0 else -1, r, i, o) for a, b, v, r, i, o in tree.nodes]
        tree.ids, tree.vectors = ids[order], vectors[order]
        return tree

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k nearest of each query but itself; -inf where there are fewer.

        A branch is left out if `relax` times its distance is beyond the k-th found so far:
        1 finds all, more finds less in less time.
        """
        scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        squares = (queries**2).sum(1) + self.length**2
        todo = [(0, np.arange(len(queries)), None)]
        while todo:
            node, who, gap = todo.pop()
            if gap is not None:
                reach = np.sqrt(np.maximum(squares[who] - 2 * scores[who, -1], 0))
                who = who[relax * gap <= reach + ROUNDING]
            if not len(who):
                continue
            a, b, vantage, radius, inner, outer = self.nodes[node]
            if vantage < 0:
                self._take(a, b, who, query_ids, queries, scores, ids)
                continue
            far = np.sqrt(np.maximum(squares[who] - 2 * products(queries[who], self.vectors[vantage : vantage + 1])[:, 0], 0))
            inside = far < radius
            gap = np.abs(far - radius)
            # The stack is last in, first out: the side a query lies on comes before the other.
            todo += [(outer, who[inside], gap[inside]), (inner, who[~inside], gap[~inside])]
            todo += [(inner, who[inside], None), (outer, who[~inside], None)]
        return ids, scores

    def _take(self, a, b, who, query_ids, queries, scores, ids) -> None:
        found = products(queries[who], self.vectors[a:b])
        found[query_ids[who][:, None] == self.ids[None, a:b]] = -np.inf
        better = (found >= scores[who, -1:]).any(1)
        who, found = who[better], found[better]
        if not len(who):
            return
        score = np.hstack([scores[who], found])
        name = np.hstack([ids[who], np.broadcast_to(self.ids[a:b], found.shape)])
        order = np.lexsort((name, -score), axis=1)[:, : scores.shape[1]]
        scores[who], ids[who] = np.take_along_axis(score, order, 1), np.take_along_axis(name, order, 1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each query among `vectors` its `k` nearest others: query_id, rank (from 1), vec_id, score.

    Nearest is the largest inner product, ties to the smaller id; fewer rows than `k` give all.
    Vectors that are null, empty, zero or hold a null or non-finite number take no part, nor do
    rows with a null id. All vectors must have one length. Rows that repeat an id with the same
    vector count once. Each query meets each shard in a task of its own, so neither side has to fit anywhere whole.
    """
    wide = F.transform(embedding, lambda x: x.cast("double"))
    sound = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), wide.alias("vector"), is_query.alias("asks")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sound = sound.where(~bad).withColumn("square", square).where("square > 0").dropDuplicates(["id", "vector"])
    n, asked, longest = sound.agg(F.count("*"), F.count_if("asks"), F.max("square")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-(asked or 0) // BLOCK_ROWS))
    length = float(np.sqrt(longest or 0.0))

    def plant(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree.build(rows["id"].to_numpy(), np.stack(rows["vector"]), length)
        nodes = np.array(tree.nodes, float)
        return pd.DataFrame({"shard": [key[0]], "ids": [tree.ids.tobytes()], "vectors": [tree.vectors.tobytes()], "nodes": [nodes.tobytes()]})

    def visit(key: tuple, trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(trees) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        t, asks = trees.iloc[0], np.stack(queries["vector"])
        nodes = [(int(a), int(b), int(v), r, int(i), int(o)) for a, b, v, r, i, o in np.frombuffer(t["nodes"]).reshape(-1, 6)]
        tree = VantageTree(np.frombuffer(t["ids"], np.int64), np.frombuffer(t["vectors"]).reshape(-1, asks.shape[1]), length, nodes)
        names = queries["id"].to_numpy()
        ids, scores = tree.search(names, asks, k, relax)
        there = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(names, there.sum(1)), "vec_id": ids[there], "score": scores[there]})

    spot = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    trees = sound.select(spot.alias("shard"), "id", "vector").groupBy("shard").applyInPandas(plant, "shard int, ids binary, vectors binary, nodes binary")
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int")
    queries = sound.where("asks").select("id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = trees.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInPandas(visit, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
