"""Centroid clustering that looks again only at vectors whose cluster may have changed.

A vector's gap is the distance to the second nearest centroid less that to its own. Once
centroids move, a gap can have shrunk by no more than they moved, so each cluster adds up
these moves and keeps its vectors in a heap, smallest gap first. Vectors whose gap is used
up are popped and compared with all centroids; the others stay where they are, unread.

Vectors and centroids are whole numbers. Sums of these are exact, so the result doesn't
depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.store import written

#: Vectors in a block; a task holds one block at a time.
BLOCK_ROWS = 8192
#: Distances computed at a time.
SCAN = 1 << 20
#: Components up to this size keep all distances exact in double precision, for up to 512 of them.
LARGEST = 1 << 20
#: Allowance for rounding in gaps, so that ties are always compared exactly.
ROUNDING = 1e-6
STATE = "ids array<long>, vectors binary, clusters binary, heap binary, gaps binary, moved array<struct<cluster: int, n: long, sums: array<long>>>"


@dataclass
class Centroids:
    """Where the centroids are, and what each cluster's gaps have lost since the start."""

    places: np.ndarray
    spent: np.ndarray

    def moved_to(self, places: np.ndarray) -> Centroids:
        """Gaps lose what their own centroid moved and the most that another one did."""
        move = np.sqrt(((places - self.places) ** 2).sum(1).astype(float))
        far = np.argmax(move)
        others = np.where(np.arange(len(move)) == far, np.delete(move, far).max(initial=0.0), move[far])
        return Centroids(places, self.spent + move + others)

    def scan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equal ones, and its gap."""
        nearest, gap = np.empty(len(vectors), np.int32), np.empty(len(vectors))
        c = self.places.astype(float)
        step = max(1, SCAN // len(c))
        for a in range(0, len(vectors), step):
            v = vectors[a : a + step].astype(float)
            square = (v**2).sum(1)[:, None] - 2 * v @ c.T + (c**2).sum(1)
            nearest[a : a + step] = square.argmin(1)
            two = np.partition(square, 1, axis=1)[:, :2] if len(c) > 1 else np.hstack([square, np.full_like(square, np.inf)])
            gap[a : a + step] = np.sqrt(two[:, 1]) - np.sqrt(two[:, 0])
        return nearest, gap


def start_blocks(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Blocks of (id, vector) rows, each vector compared with all centroids once."""
    sent = vectors.sparkSession.sparkContext.broadcast(centroids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(a, BLOCK_ROWS)
                rows = np.asarray(part["vector"].flatten()).reshape(len(part), -1).astype(np.int32)
                clusters, gap = sent.value.scan(rows)
                heaps: list[list[tuple[float, int]]] = [[] for _ in sent.value.places]
                for row, (cluster, g) in enumerate(zip(clusters.tolist(), gap.tolist())):
                    heaps[cluster].append((g, row))
                for heap in heaps:
                    heapify(heap)
                yield _block(part["id"], rows, clusters, heaps, _changes(rows, clusters, np.ones(len(rows), np.int64)))

    return vectors.mapInArrow(pack, STATE)


def advance_blocks(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """The blocks after the centroids moved, and in `moved` what changed in the clusters' sums."""
    sent = blocks.sparkSession.sparkContext.broadcast(centroids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, vectors, clusters, heaps = _unpacked(batch, i, sent.value)
                expired = []
                for heap, spent in zip(heaps, sent.value.spent.tolist()):
                    while heap and heap[0][0] <= spent + ROUNDING:
                        expired.append(heappop(heap)[1])
                rows = np.array(expired, np.int64)
                old = clusters[rows]
                new, gap = sent.value.scan(vectors[rows])
                for row, cluster, g in zip(expired, new.tolist(), (gap + sent.value.spent[new]).tolist()):
                    heappush(heaps[cluster], (g, row))
                clusters[rows] = new
                went = np.flatnonzero(old != new)
                signs = np.repeat(np.array([1, -1]), len(went))
                changes = _changes(vectors[np.tile(rows[went], 2)], np.concatenate([new[went], old[went]]), signs)
                yield _block(ids, vectors, clusters, heaps, changes)

    return blocks.mapInArrow(pack, STATE)


def _changes(vectors: np.ndarray, clusters: np.ndarray, signs: np.ndarray) -> list[dict]:
    order = np.argsort(clusters, kind="stable")
    names, first = np.unique(clusters[order], return_index=True)
    if not len(names):
        return []
    sums = np.add.reduceat(vectors[order].astype(np.int64) * signs[order][:, None], first)
    return [{"cluster": int(c), "n": int(n), "sums": s} for c, n, s in zip(names, np.add.reduceat(signs[order], first), sums)]


def _block(ids: pa.Array, vectors: np.ndarray, clusters: np.ndarray, heaps: list[list[tuple[float, int]]], changes: list[dict]) -> pa.RecordBatch:
    """One row of STATE. Heaps stand one after the other; a row's cluster tells whose it is."""
    held = [entry for heap in heaps for entry in heap]
    size = np.abs(vectors).max(initial=0)
    kind = np.int8 if size < 1 << 7 else np.int16 if size < 1 << 15 else np.int32
    parts = [vectors.astype(kind), clusters.astype(np.int32), np.array([r for _, r in held], np.int32), np.array([g for g, _ in held], float)]
    changed = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))
    arrays = [pa.array([ids], pa.list_(pa.int64())), *[pa.array([p.tobytes()], pa.binary()) for p in parts], pa.array([changes], changed)]
    return pa.RecordBatch.from_arrays(arrays, ["ids", "vectors", "clusters", "heap", "gaps", "moved"])


def _rows(data: pa.Buffer, n: int, width: int) -> np.ndarray:
    """The vectors of a block, whichever type they are kept in."""
    return np.frombuffer(data, f"i{data.size // (n * width)}").reshape(n, width)


def _unpacked(batch: pa.RecordBatch, i: int, centroids: Centroids) -> tuple[pa.Array, np.ndarray, np.ndarray, list[list[tuple[float, int]]]]:
    data, clusters, order, gaps = (batch[c][i].as_buffer() for c in ("vectors", "clusters", "heap", "gaps"))
    clusters, k = np.frombuffer(clusters, np.int32).copy(), len(centroids.places)
    vectors = _rows(data, len(clusters), centroids.places.shape[1])
    entries = list(zip(np.frombuffer(gaps).tolist(), np.frombuffer(order, np.int32).tolist()))
    ends = np.cumsum(np.bincount(clusters, minlength=k)).tolist()
    return batch["ids"][i].values, vectors, clusters, [entries[a:b] for a, b in zip([0, *ends], ends)]


def cluster_vectors(
    vectors: DataFrame, first: np.ndarray, rounds: int, vec_id: str = "vec_id", vector: str = "vector"
) -> tuple[DataFrame, np.ndarray]:
    """Each row's cluster after `rounds` rounds of moving centroids, and the centroids.

    `vectors` has whole numbers as components, all rows as many as the centroids in `first`.
    Each round puts every vector to its nearest centroid (the first of equal ones), then moves
    each centroid that has vectors to their mean, rounded down. Returned rows: the id, `cluster`
    and `distance`, squared. Rows with repeated or null ids are rows of their own; without rows
    or without centroids none are returned. Components beyond LARGEST fail, since distances
    would no longer be exact. The driver holds the centroids and nothing else.
    """
    size = F.array_max(F.transform(vector, lambda x: F.abs(x)))
    checked = F.when(size <= LARGEST, F.col(vector)).otherwise(F.raise_error(F.lit(f"a component is beyond {LARGEST}")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), checked.cast("array<int>").alias("vector"))
    result = "id long, cluster int, distance long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], result), first
    centroids = Centroids(first, np.zeros(len(first)))
    sums, n = np.zeros(first.shape, object), np.zeros(len(first), object)
    blocks = written(start_blocks(rows, centroids), "clusters")
    for _ in range(rounds):
        moved = blocks.select(F.inline("moved"))
        for r in moved.groupBy("cluster").agg(F.sum("n")).collect():
            n[r[0]] += r[1]
        parts = moved.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col"))
        for cluster, place, total in parts.collect():
            sums[cluster, place] += total
        means = [s // m if m else old for s, m, old in zip(sums, n, centroids.places)]
        centroids = centroids.moved_to(np.array(means).astype(np.int64))
        blocks = written(advance_blocks(blocks, centroids), "clusters")
    places, width = centroids.places, first.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, clusters in zip(*(batch[c] for c in ("ids", "vectors", "clusters"))):
                clusters = np.frombuffer(clusters.as_buffer(), np.int32)
                distance = ((_rows(data.as_buffer(), len(clusters), width) - places[clusters]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(clusters), pa.array(distance)], ["id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "clusters").mapInArrow(measure, result), places
