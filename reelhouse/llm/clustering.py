"""k-means over integer vectors, exact, with most distances skipped.

A vector remembers how far its nearest and second nearest centroid were when
it was last compared with all centroids, and in which round that was.  The
positions of the centroids in all rounds are kept, so that these bounds are
loosened by how far a centroid is now from where it was then.  This is less
than the sum of its moves since, as moves partly cancel.  While the nearest
centroid must still be nearer than any other, the vector stays; all others are
compared with every centroid again.

Centroids and their history hold (rounds + 1) * clusters vectors, a size set
by the parameters, and travel with the tasks.  Sums per cluster follow from the
vectors that changed their cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.shipping import ship_by_value
from reelhouse.session import materialize

ship_by_value(__name__)

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
# Scaled components are cut off here, so that squared distances fit 64 bits.
LARGEST = 2 ** 27
# Far above the rounding error of the bounds, relative to them.
MARGIN = 1e-9


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of int64 vectors to all centroids."""
    return (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(1)


def scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid, the smaller number on ties, and the distances to it and to the next one."""
    squares = squared_distances(vectors, centroids)
    nearest = squares.argmin(1)
    rows = np.arange(len(vectors))
    near = np.sqrt(squares[rows, nearest].astype(float))
    squares[rows, nearest] = np.iinfo(np.int64).max
    return nearest, near, np.sqrt(squares.min(1).astype(float))


def is_settled(cluster: np.ndarray, near: np.ndarray, second: np.ndarray, since: np.ndarray,
               history: np.ndarray) -> np.ndarray:
    """Which vectors' nearest centroid must still be the only nearest one."""
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(2))  # by round and centroid
    farthest = moved.argmax(1)
    others = moved.copy()
    others[np.arange(len(moved)), farthest] = 0
    most_other = np.where(farthest[since] == cluster, others.max(1)[since], moved.max(1)[since])
    return near + moved[since, cluster] + MARGIN * (near + second) < second - most_other


def assign(points: DataFrame, history: np.ndarray) -> DataFrame:
    """``points`` (id, vector, cluster, near, second, since) moved to the nearest of the latest centroids.

    ``was`` is the cluster before, NULL at first.
    """
    def run(batches):
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            vectors = vectors.reshape(batch.num_rows, -1)
            was = batch.column("cluster")
            if len(history) == 1:
                cluster, near, second = scan(vectors, history[-1])
                since = np.zeros(len(vectors), np.int32)
            else:
                cluster, near, second, since = (
                    batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "near", "second", "since"))
                open_ = np.flatnonzero(~is_settled(cluster, near, second, since, history))
                cluster[open_], near[open_], second[open_] = scan(vectors[open_], history[-1])
                since[open_] = len(history) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), was, *map(pa.array, (cluster.astype(np.int32), near, second, since))],
                ["id", "vector", "was", "cluster", "near", "second", "since"])

    kind = points.schema["id"].dataType.simpleString()
    return points.select("id", "vector", "cluster", "near", "second", "since").mapInArrow(
        run, f"id {kind}, vector array<int>, was int, cluster int, near double, second double, since int")


def add_moves(points: DataFrame, sums: np.ndarray, counts: np.ndarray) -> None:
    """Bring the sums and counts by cluster up to date with the vectors that changed theirs."""
    sides = F.array(F.struct(F.col("cluster").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("was").alias("at"), F.lit(-1).alias("sign")))
    moved = points.where("NOT cluster <=> was").select("vector", F.inline(sides)).where("at IS NOT NULL")
    totals = [F.sum(F.col("sign") * F.col("vector")[n]).alias(f"s{n}") for n in range(sums.shape[1])]
    for row in moved.groupBy("at").agg(F.sum("sign").alias("n"), *totals).collect():  # one row per cluster
        counts[row["at"]] += row["n"]
        sums[row["at"]] += np.array(row[2:], np.int64)


@dataclass(frozen=True)
class Clustering:
    """members: (id, cluster, distance), the distance squared; centroids: one integer vector per cluster."""

    members: DataFrame
    centroids: np.ndarray


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, vector): floor(scale * component) of the vectors that have all components, finite."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), scale * x))).cast("int"))
    return vectors.where((F.size(vector_col) == dimensions) & finite).select(
        F.col(id_col).alias("id"), whole.alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_col: str = "vec_id",
                    vector_col: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE,
                    seed: int = SEED) -> Clustering:
    """Group vectors around ``clusters`` centroids in ``rounds`` rounds of assignment and update.

    Vectors of another length, or with a NULL or non-finite component, are
    left out.  Components become floor(scale * x), cut off at +-LARGEST.  The
    first centroids are the vectors whose id has the smallest SHA-256 with the
    seed, all vectors if there are fewer.  New centroids are rounded down;
    clusters without vectors keep theirs.  Of equally near centroids the first
    counts.
    """
    points = materialize(scaled_vectors(vectors, id_col, vector_col, dimensions, scale).withColumns({
        "cluster": F.lit(None).cast("int"), "near": F.lit(0.0), "second": F.lit(0.0), "since": F.lit(0)}), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    if not first:
        return Clustering(points.select("id", "cluster", F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64))
    history = np.array([[row["vector"] for row in first]], np.int64).reshape(1, len(first), dimensions)
    sums, counts = np.zeros_like(history[0]), np.zeros(len(first), np.int64)
    points = materialize(assign(points, history), "assigned")
    for _ in range(rounds):
        add_moves(points, sums, counts)
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], history[-1])
        history = np.concatenate([history, centroids[None]])
        points = materialize(assign(points, history), "assigned")
    return Clustering(with_distance(points, history[-1]), history[-1])


def with_distance(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance): the exact squared distance to the vector's own centroid."""
    def run(batches):
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            apart = vectors.reshape(batch.num_rows, -1) - centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array((apart ** 2).sum(1))],
                                             ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    return materialize(points.select("id", "vector", "cluster").mapInArrow(run, f"id {kind}, cluster int, distance long"),
                       "distances")
