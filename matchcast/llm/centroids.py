"""K-means over whole numbers, with the nearest centroid found by a bisector tournament.

Each pair of centroids has a plane halfway between them. Its normal and threshold
are whole numbers worked out once per round. A vector starts with centroid 0 and
meets the others in turn; the sign of one linear test says which of two centroids
is nearer, and the loser is out. A zero keeps the smaller number. So k - 1 tests
find the nearest centroid without a single distance, and only the distance to the
winner is computed, exactly.

Tasks return sums per cluster, so a cluster of any size costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import scratch_path

# Beyond this, a squared distance between vectors of 64 components may not fit 64 bits.
LARGEST = 1 << 27
_CHUNK = 2048


class Bisectors:
    """The planes between all pairs of centroids (an array of whole numbers, one row each)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        square = (centroids * centroids).sum(axis=1)
        self._normals = 2 * (centroids[None] - centroids[:, None])
        self._thresholds = square[None] - square[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each point, the smallest of equally near ones."""
        won = np.zeros(len(points), dtype=np.int64)
        for start in range(0, len(points), _CHUNK):
            part, best = points[start:start + _CHUNK], won[start:start + _CHUNK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("nd,nd->n", part, self._normals[best, rival])
                best[side > self._thresholds[best, rival]] = rival
        return won

    def distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Squared distance of each point to its centroid."""
        away = points - self.centroids[clusters]
        return np.einsum("nd,nd->n", away, away)


def whole_vectors(vectors: DataFrame, length: int = 64, scale: int = 256) -> DataFrame:
    """vec_id and point: floor(scale * x) of every component x.

    Vectors that are null, have another length or hold null or non-finite
    components are left out, and so are those with a component too large for
    exact distances (LARGEST).
    """
    x = F.transform("embedding", lambda v: v.cast("double") * scale)
    odd = F.exists("_x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= LARGEST))
    return (vectors.where(F.size("embedding") == length).select("vec_id", x.alias("_x")).where(~odd)
            .select("vec_id", F.transform("_x", lambda v: F.floor(v).cast("int")).alias("point")))


def first_centroids(points: DataFrame, k: int, salt: str) -> np.ndarray:
    """The k vectors with the smallest SHA-256 of salt and vec_id, in that order; equal ids by value."""
    key = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["point"] for r in points.orderBy(key, "point").limit(k).select("point").collect()], dtype=np.int64)


def _points(batch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; empty ones stay."""
    planes = Bisectors(centroids)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            found = _points(batch)
            own = planes.nearest(found)
            sizes += np.bincount(own, minlength=len(sizes))
            for c in np.unique(own):
                sums[c] += found[own == c].sum(axis=0)
        at = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sizes[at]), pa.array(list(sums[at]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    totals = (points.mapInArrow(run, "cluster long, n long, sums array<long>")
              .select("cluster", "n", F.posexplode("sums").alias("component", "total"))
              .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for r in totals.collect():
        moved[r["cluster"], r["component"]] = r["total"] // r["n"]
    return moved


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, scale: int = 256,
                    salt: str = "") -> DataFrame:
    """Deal vectors into at most k clusters around centroids moved `rounds` times.

    vectors: vec_id and embedding; other columns are ignored, and repeated rows
    count each time. Returns vec_id, cluster, distance (squared, in units of
    1 / scale), cluster_inertia and inertia (distances summed over the cluster and
    over all; null if beyond 64 bits) and centroid_sha256, a digest of the cluster's
    centroid. Vectors that whole_vectors leaves out get no row. With fewer than k
    vectors, each is a centroid at first.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "points")
    whole_vectors(vectors, length, scale).write.parquet(path)
    points = spark.read.parquet(path)
    centroids = first_centroids(points, k, salt).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)
    planes = Bisectors(centroids)

    def assign(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            found = _points(batch)
            own = planes.nearest(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(planes.distances(found, own))],
                names=["vec_id", "cluster", "distance"])

    schema = points.select("vec_id").schema.add("cluster", "integer").add("distance", "long")
    dealt = points.mapInArrow(assign, schema).checkpoint()
    inertia = dealt.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, _digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    # One row per cluster, k at most.
    per_cluster = inertia.join(F.broadcast(digests), "cluster").crossJoin(
        F.broadcast(inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))))
    return dealt.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
