"""Clusters of vectors around centroids, looking again only at vectors that may have changed sides.

When a vector is assigned, the gap between its nearest and its second-nearest
centroid is known. A round of moving centroids can shrink that gap by at most
the way its own centroid went plus the longest way any other went. Each
cluster adds these losses up, and keeps its vectors in a heap ordered by the
total loss at which their gap is used up. So a round pops the expired vectors
from the top of each heap, compares just these with all centroids, and leaves
the others where they are. The result is the same as comparing everything.

Vectors stay in blocks, each with heaps and cluster sums of its own. A round
is one pass over the blocks; only the sums of the clusters are brought together.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.text_arrays import map_in_small_batches
from logtide.llm.vectors import scaled, squared_distances, summed, whole_vectors
from logtide.session import materialize
from logtide.sources.tables import read_table

_BLOCK = pa.schema([
    ("vec_ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.int32())),
    ("heap_sizes", pa.list_(pa.int32())), ("expiries", pa.list_(pa.float64())), ("members", pa.list_(pa.int32())),
    ("sums", pa.list_(pa.int64())), ("rescanned", pa.int64())])
_BLOCK_SQL = ("vec_ids array<long>, vectors array<int>, heap_sizes array<int>, expiries array<double>,"
              " members array<int>, sums array<long>, rescanned long")


def _pack(scale: int):
    """Batches of rows as blocks with empty heaps."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = scaled(batch.column("vector"), scale)
                columns = [batch.column("vec_id").to_pylist(), x.ravel(), [], [], [], [], None]
                yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, _BLOCK, strict=True)],
                                                 schema=_BLOCK)
    return run


class _Block:
    """One block's vectors and, for each cluster, its heap, its count and its sum."""

    def __init__(self, batch: pa.RecordBatch, row: int, n_clusters: int):
        values = {name: batch.column(name)[row].values for name in _BLOCK.names[:-1]}
        self.vec_ids = values["vec_ids"]
        self.x = values["vectors"].to_numpy().astype(np.int64).reshape(len(self.vec_ids), -1)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(n_clusters)]
        self.sums = np.zeros((n_clusters, self.x.shape[1] + 1), dtype=np.int64)
        self.new = not len(values["heap_sizes"])
        if not self.new:
            entries = list(zip(values["expiries"].to_pylist(), values["members"].to_pylist(), strict=True))
            ends = np.cumsum(values["heap_sizes"].to_numpy()).tolist()
            self.heaps = [entries[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            self.sums = values["sums"].to_numpy().reshape(self.sums.shape).copy()

    def _count(self, cluster: list[int], rows: list[int], sign: int) -> None:
        np.add.at(self.sums[:, 0], cluster, sign)
        np.add.at(self.sums[:, 1:], cluster, sign * self.x[rows])

    def settle(self, centroids: np.ndarray, losses: np.ndarray) -> int:
        """Assign the vectors whose gap is used up anew; returns how many these were."""
        left, rows = [], []
        for cluster, (heap, loss) in enumerate(zip(self.heaps, losses.tolist(), strict=True)):
            while heap and heap[0][0] <= loss:
                rows.append(heappop(heap)[1])
                left.append(cluster)
        if self.new:
            rows = list(range(len(self.x)))
        elif rows:
            self._count(left, rows, -1)
        if rows:
            squared = squared_distances(self.x[rows], centroids)
            nearest = squared.argmin(1)
            at = np.arange(len(rows))
            first = np.sqrt(squared[at, nearest])
            squared[at, nearest] = np.iinfo(np.int64).max
            second = np.sqrt(squared.min(1)) if len(centroids) > 1 else np.full(len(rows), np.inf)
            expiry = losses[nearest] + (second - first) - 1e-9 * (1 + first)  # less what rounding may take
            for row, cluster, end in zip(rows, nearest.tolist(), expiry.tolist(), strict=True):
                heappush(self.heaps[cluster], (end, row))
            self._count(nearest, rows, 1)
        return len(rows)

    def clusters(self) -> np.ndarray:
        found = np.empty(len(self.x), dtype=np.int64)
        for cluster, heap in enumerate(self.heaps):
            found[[row for _, row in heap]] = cluster
        return found


def _settle(centroids: np.ndarray, losses: np.ndarray):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row, len(centroids))
                rescanned = block.settle(centroids, losses)
                entries = [entry for heap in block.heaps for entry in heap]
                columns = [block.vec_ids, batch.column("vectors")[row].values, [len(h) for h in block.heaps],
                           [e for e, _ in entries], [m for _, m in entries], block.sums.ravel(), rescanned]
                yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, _BLOCK, strict=True)],
                                                 schema=_BLOCK)
    return run


def _place(centroids: np.ndarray, losses: np.ndarray):
    """The last assignment: one row for each vector."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row, len(centroids))
                block.settle(centroids, losses)
                cluster = block.clusters()
                distance = ((block.x - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([block.vec_ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256,
                    seed: str = "2", vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``cluster`` of each vector and its squared ``distance`` to the centroid, in whole numbers.

    Components are multiplied by ``scale`` and rounded down. Vectors of another
    length than ``dims``, and those with a null, NaN or infinite component, are
    left out. The first centroids are the vectors whose ids have the smallest
    SHA-256 after ``seed``; with fewer vectors than ``clusters`` each is one.
    Equally near centroids: the smaller number wins. A cluster that loses all
    its vectors keeps its centroid. Repeated rows count each time, and rows
    with a null id take part, though they only start a cluster if there are
    too few others. Also gives ``cluster_inertia`` and ``inertia``, the distances
    summed over the cluster and over all, and the SHA-256 of the centroid.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, dims, vector).select(F.col(vec_id).cast("bigint").alias("vec_id"),
                                                       F.col(vector).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = scaled(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), scale) if first else np.zeros(
        (0, dims), dtype=np.int64)
    losses = np.zeros(len(centroids))

    blocks = map_in_small_batches(kept, _pack(scale), _BLOCK_SQL)
    for _ in range(rounds if first else 0):
        blocks = materialize(blocks.mapInArrow(_settle(centroids, losses), _BLOCK_SQL), "vector-blocks")
        sums = summed(blocks, "sums").reshape(len(centroids), dims + 1)
        moved = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)
        way = np.sqrt(((moved - centroids) ** 2).sum(1))
        others = np.array([np.delete(way, i).max(initial=0) for i in range(len(way))])
        centroids, losses = moved, losses + (way + others) * (1 + 1e-12)
    placed = materialize(blocks.mapInArrow(_place(centroids, losses), "vec_id long, cluster int, distance long"),
                         "placed-vectors")

    inertia = {r["cluster"]: r["sum"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                       "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                  "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embedding vectors."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
