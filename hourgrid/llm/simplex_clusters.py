"""Cluster vectors around centroids, with exact integer distances and few of them.

A few vectors serve as pivots. A vector's distances to the pivots, taken once and
kept, place it as the apex of a simplex over them: its position in the pivots'
plane and its height above it. For any two apexes, the distance with both on one
side of the plane is a lower bound of the true distance, and that with both on
opposite sides an upper bound. Centroids whose lower bound exceeds another's
upper bound are out; the exact distance is worked out for the others only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourgrid.llm.corpus import stored

LARGEST = 2**26  # squared distances between vectors with greater components could exceed 64 bits
SLACK = 1e-6  # share of a bound that rounding may take


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and the components as integers, floor(scale * x), of all complete vectors."""
    def fits(x):
        x = F.abs(x.cast("double")) * scale
        return x.isNotNull() & ~F.isnan(x) & (x < LARGEST)

    complete = F.coalesce((F.size("embedding") == dimensions) & F.forall("embedding", fits), F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(complete).select("vec_id", whole.alias("vector"))


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class Simplex:
    """Places vectors by their distances to the pivots."""

    def __init__(self, points: np.ndarray, pivots: int):
        """Takes up to ``pivots`` of the points, each the farthest from the plane of those before."""
        self.pivots, self.corners = points[:1], np.zeros((1, 0))
        while len(self.pivots) < min(pivots, len(points)):
            apexes = self.apexes(points)
            farthest = int(apexes[:, -1].argmax())
            if apexes[farthest, -1] <= SLACK * (1 + np.abs(apexes).max()):
                break
            flat = np.column_stack([self.corners, np.zeros(len(self.corners))])
            self.pivots, self.corners = np.vstack([self.pivots, points[farthest]]), np.vstack([flat, apexes[farthest]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' plane, then the height above it."""
        squares = np.column_stack([squared_distances(vectors, p) for p in self.pivots]).astype(float)
        places = np.zeros((len(vectors), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            corner = self.corners[i]
            known = (squares[:, 0] - squares[:, i] + corner @ corner) / 2 - places[:, :i - 1] @ corner[:i - 1]
            places[:, i - 1] = known / corner[i - 1]
        flat = places[:, :-1]
        places[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (flat * flat).sum(1), 0))
        return places


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of and squared distance to each vector's nearest centroid (the first of several), and the distances worked out."""
    flat = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(2)
    heights, others = apexes[:, -1:], tops[:, -1]
    upper = (flat + (heights + others) ** 2).min(1, keepdims=True)
    # Rounding errors grow with the distances to the pivots, whatever the bounds.
    slack = SLACK * (1 + upper + (apexes ** 2).sum(1, keepdims=True))
    possible = flat + (heights - others) ** 2 <= upper + slack
    cluster, distance = np.full(len(vectors), -1, np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        exact = squared_distances(vectors[rows], centroid)
        closer = exact < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance, int(possible.sum())


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    pivots: int = 8) -> DataFrame:
    """Per vector its ``cluster`` and squared ``distance``, the sums of these, and the hash of its centroid.

    ``vectors`` has vec_id and embedding. Only vectors of ``dimensions`` finite
    components count; a component becomes floor(scale * x), and vectors with one
    of ``LARGEST`` or more are left out like infinite ones. The first centroids
    are the vectors whose ids have the smallest hashes. Each round moves a
    centroid to the mean of its vectors, rounded down; one without vectors stays.
    Fewer vectors than ``clusters`` give fewer clusters, none an empty result.
    Repeated rows count as often as they occur; a vector without a vec_id is
    never a first centroid.

    Per round, every task sends the driver-side sum one row per cluster and
    dimension, however many vectors it holds.
    """
    kept = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                               "'' as centroid_sha256").where("false")
    simplex = Simplex(centroids, pivots)

    def read(column: pa.Array, kind: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(read(batch["vector"], np.int64))
                yield batch.append_column("apex", pa.array(list(apexes), pa.list_(pa.float64())))

    kind = dict(kept.dtypes)["vec_id"]
    placed = stored(kept.mapInArrow(place, f"vec_id {kind}, vector array<int>, apex array<double>"), "simplex_apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        tops = simplex.apexes(centroids)
        for batch in batches:
            if len(batch):
                vectors = read(batch["vector"], np.int64)
                yield batch, vectors, *nearest(vectors, read(batch["apex"], float), centroids, tops)[:2]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, rows = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, vectors, cluster, _ in assigned(batches, centroids):
                np.add.at(sums, cluster, vectors)
                rows += np.bincount(cluster, minlength=len(centroids))
            number, dimension = np.indices(sums.shape)
            yield pa.RecordBatch.from_pydict({"cluster": number.ravel(), "dimension": dimension.ravel(), "total": sums.ravel(),
                                              "n": np.repeat(rows, sums.shape[1])})

        totals = placed.mapInArrow(add_up, "cluster long, dimension long, total long, n long").groupBy("cluster", "dimension").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for cluster, dimension, total, n in totals.where("n > 0").collect():
            centroids[cluster, dimension] = total // n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    found = stored(placed.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "vector_clusters")
    sums = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = found.sparkSession.createDataFrame([(c, n, sum(sums.values()), hashes[c]) for c, n in sums.items()],
                                               "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
