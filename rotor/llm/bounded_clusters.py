"""Clusters of vectors around centroids, rescanning only vectors that may have moved.

Vectors become integers, so sums, centroids and distances are exact. They lie in blocks
of a written table. In each block every cluster keeps a heap of its vectors, ordered by
expiry: how much nearer a vector was to its centroid than to the next one, plus the drift
that its cluster had gathered by then. Each round adds to a cluster's drift how far its
centroid and the fastest other one moved. Only vectors whose expiry the drift has reached
are popped, compared with all centroids and pushed to the heap of the nearest. Each block
then returns what left and joined its clusters; the driver sees one sum per cluster.
"""

from __future__ import annotations

import heapq
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotor.llm.vectors import matrix
from rotor.session import work_root

BLOCK = 4096
GRAIN = 256  # expiries are kept in steps of 1/256, rounded down
FAR = 1 << 42
WIDEST = 1 << 27  # 64 squared differences of this size still fit a long
SCHEMA = "ids array<long>, points binary, heaps array<binary>, moved array<long>"


def whole_numbers(rows: np.ndarray, scale: float) -> np.ndarray:
    """Components times `scale`, rounded down, within the widest range."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(rows * scale), -WIDEST, WIDEST).astype(np.int64)


def squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to integer centroids."""
    widest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if widest * widest * points.shape[1] < 1 << 50:  # exact in double precision, and fast
        points, centroids = points.astype(float), centroids.astype(float)
    found = (points * points).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(1)
    return found.astype(np.int64)


def _nearest(points: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first one of equals, and the point's expiry."""
    distances = squares(points, centroids)
    cluster = distances.argmin(1)
    row = np.arange(len(points))
    own = np.sqrt(distances[row, cluster])
    distances[row, cluster] = np.iinfo(np.int64).max
    gap = np.sqrt(distances.min(1)) - own if len(centroids) > 1 else np.full(len(points), float(FAR))
    return cluster, np.minimum((gap + drift[cluster]) * GRAIN, FAR).astype(np.int64) - 1


def _sums(points: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster the number of its points and the sum of each component."""
    member = (np.arange(clusters)[:, None] == cluster).astype(np.int64)
    return np.hstack([member.sum(1)[:, None], member @ points])


def _first_blocks(batches, size: int, scale: float, centroids: np.ndarray):
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = batch.slice(begin, BLOCK)
            points = whole_numbers(matrix(part["embedding"], size), scale)
            cluster, expiry = _nearest(points, centroids, np.zeros(len(centroids)))
            entries = expiry * BLOCK + np.arange(len(points))
            heaps = [np.sort(entries[cluster == c]).tobytes() for c in range(len(centroids))]  # a sorted list is a heap
            yield _block(part["vec_id"].to_pylist(), points, heaps, _sums(points, cluster, len(centroids)))


def _block(ids, points, heaps, moved) -> pa.RecordBatch:
    kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    values = [ids, points.astype(np.int32).tobytes(), heaps, moved.ravel()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["ids", "points", "heaps", "moved"])


def _settled(row: dict, size: int, centroids: np.ndarray, drift: np.ndarray) -> tuple[np.ndarray, list[list[int]], np.ndarray]:
    """A block's points and heaps once every expired point has gone to its nearest centroid."""
    points = np.frombuffer(row["points"], np.int32).reshape(-1, size).astype(np.int64)
    heaps = [np.frombuffer(h, np.int64).tolist() for h in row["heaps"]]
    limits = ((np.ceil(drift * GRAIN).astype(np.int64) + 2) * BLOCK).tolist()
    popped, left = [], []
    for c, heap in enumerate(heaps):
        while heap and heap[0] < limits[c]:
            popped.append(heapq.heappop(heap) % BLOCK)
            left.append(c)
    chosen = points[popped]
    cluster, expiry = _nearest(chosen, centroids, drift)
    for c, entry in zip(cluster.tolist(), (expiry * BLOCK + np.array(popped, np.int64)).tolist()):
        heapq.heappush(heaps[c], entry)
    moved = _sums(chosen, cluster, len(heaps)) - _sums(chosen, np.array(left, np.int64), len(heaps))
    return points, heaps, moved


def _rounds(batches, size: int, centroids: np.ndarray, drift: np.ndarray):
    for batch in batches:
        for row in batch.to_pylist():
            points, heaps, moved = _settled(row, size, centroids, drift)
            yield _block(row["ids"], points, [np.array(h, np.int64).tobytes() for h in heaps], moved)


def _assigned(batches, size: int, centroids: np.ndarray, drift: np.ndarray):
    for batch in batches:
        for row in batch.to_pylist():
            points, heaps, _ = _settled(row, size, centroids, drift)
            cluster = np.zeros(len(points), np.int32)
            for c, heap in enumerate(heaps):
                cluster[np.array(heap, np.int64) % BLOCK] = c
            distance = ((points - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _moved(blocks: DataFrame) -> dict[int, int]:
    """The entries of `moved`, summed over all blocks: first in each task, then over tasks."""

    def rows(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0):
                values = row.values.to_numpy()
                total = values + total if len(total) else values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    found = blocks.select("moved").mapInArrow(rows, "at int, value long").groupBy("at")
    return {r.at: int(r.value) for r in found.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}


def clustered(
    vectors: DataFrame, size: int, clusters: int, rounds: int, scale: float = 64, seed: int = 1, vec_id: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster and distance (squared, in integers) of every vector, and the centroids.

    The first centroids are the vectors whose `seed:vec_id` has the smallest SHA-256. Each
    round sends every vector to the nearest centroid, the first one of equals, and moves
    centroids to the rounded-down mean of their vectors; one without vectors stays. With
    fewer vectors than clusters, each starts one.

    Vectors take part if they have `size` components, none null or non-finite; others are
    left out. Rows that share an id, or have none, are each kept. Components beyond 2**27
    after scaling count as that. Other columns are left aside."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
    kept = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("embedding"))
    kept = kept.where((F.size("embedding") == size) & finite)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    centroids = whole_numbers(np.array([r.embedding for r in first], float).reshape(-1, size), scale)
    spark = vectors.sparkSession
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []

    folder, drift, total = f"{work_root(spark)}/clusters-{uuid.uuid4().hex}", np.zeros(len(centroids)), {}
    step = lambda x, c=centroids: _first_blocks(x, size, scale, c)
    blocks = kept
    for number in range(rounds):
        # rows are large: look at the size of a row group after each
        blocks.mapInArrow(step, SCHEMA).write.option("parquet.block.size.row.check.min", 1).parquet(f"{folder}/{number}")
        blocks = spark.read.schema(SCHEMA).parquet(f"{folder}/{number}")
        for at, value in _moved(blocks).items():
            total[at] = total.get(at, 0) + value
        before, centroids = centroids, centroids.copy()
        for c in range(len(centroids)):
            if count := total[c * (size + 1)]:
                centroids[c] = [total[c * (size + 1) + 1 + i] // count for i in range(size)]
        went = [math.dist(a, b) for a, b in zip(before.tolist(), centroids.tolist())]
        drift = drift + [own + max(went[:c] + went[c + 1:], default=0) for c, own in enumerate(went)]
        step = lambda x, c=centroids, d=drift: _rounds(x, size, c, d)
    blocks.mapInArrow(lambda x: _assigned(x, size, centroids, drift), "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    return spark.read.parquet(f"{folder}/assigned"), centroids.tolist()
