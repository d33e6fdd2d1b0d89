"""Clusters around centroids, with distances skipped where geometry rules another centroid out.

Every vector keeps a lower bound of its distance to all centroids but its own. When centroids move, the bound loosens.
The usual loosening is the longest move of any centroid. Here each cluster is seen as a sphere around its centroid, and
what counts is how much nearer a moved centroid can have come to any point of that sphere. For a move from a to b of
length D with midpoint m, a point x gains |x - a| - |x - b| <= D * cos(angle between x - m and b - a). The smallest
such angle over a sphere lies in the plane through a, b and the sphere's centre. Moves sideways or away cost nothing.

A vector whose own centroid is nearer than its bound stays. All others are ambiguous and compared with every centroid in
whole numbers, so the result is exactly that of comparing everything in every round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plumeline.llm.int_vectors import digest, int_lists, matrix, vector_rows
from plumeline.llm.shared import stored
from plumeline.session import drop_run_folder

_SLACK = 1e-6  # covers rounding of the bounds; what it lets through is compared exactly
_CHUNK = 2048


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, the most that any other centroid's move can have brought it nearer to a vector of the cluster.

    ``radius`` is the largest distance between a vector of the cluster and its centroid before the move.
    """
    move, seen = new - old, old[:, None] - (new + old) / 2  # seen[i, j]: cluster i from the midpoint of move j
    length, far = np.linalg.norm(move, axis=1), np.linalg.norm(seen, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(np.einsum("ijd,jd->ij", seen, move) / (far * length), -1, 1))
        sphere = np.arcsin(np.minimum(1, radius[:, None] / far))
    nearest = np.where(radius[:, None] < far, np.maximum(0, angle - sphere), 0)
    gain = np.where(length > 0, length * np.maximum(0, np.cos(nearest)), 0)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1, initial=0) * (1 + _SLACK)


def reassigned(v: np.ndarray, cluster: np.ndarray, lower: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """New clusters, squared distances and lower bounds, and which vectors were ambiguous. Cluster -1: none yet."""
    distance = ((v - centroids[cluster]) ** 2).sum(axis=1)
    ambiguous = (cluster < 0) | (np.sqrt(distance) * (1 + _SLACK) + _SLACK >= lower)
    at, cluster, lower = np.flatnonzero(ambiguous), cluster.copy(), lower.copy()
    for rows in np.split(at, range(_CHUNK, len(at), _CHUNK)):
        to_all = np.stack([((v[rows] - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        cluster[rows] = to_all.argmin(axis=1)
        distance[rows] = to_all.min(axis=1)
        to_all = np.c_[np.sort(to_all, axis=1), np.full(len(rows), np.inf)]
        lower[rows] = np.sqrt(to_all[:, 1])
    return cluster, distance, lower, ambiguous


def _assign(centroids: np.ndarray, loosened: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, cluster = matrix(batch["vector"], centroids.shape[1]), batch["cluster"].to_numpy()
            cluster, distance, lower, _ = reassigned(v, cluster, batch["lower"].to_numpy() - loosened[cluster], centroids)
            yield pa.record_batch({
                "id": batch["id"], "vector": int_lists(v), "cluster": pa.array(cluster, pa.int32()),
                "distance": pa.array(distance), "lower": pa.array(lower),
            })

    return run


def clustered(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Assign vectors to the nearest of ``k`` centroids after ``rounds`` of assigning and averaging.

    Components x count as floor(scale * x), and so do means. The first centroids are the vectors whose
    SHA-256 of "seed:id" is smallest; ties between centroids go to the smaller number, and a centroid without vectors
    stays where it is. Returns id, cluster, distance (squared), cluster_inertia and inertia (distance summed over the
    cluster and over all vectors) and centroid_sha256 (of the final centroid's components, joined by commas).

    Vectors that are null, of another length than ``dims``, or hold a component that is null, not finite or 2**26 or more
    after scaling are left out. Repeated rows count each and can both become centroids; rows without an id are never
    first centroids unless there are too few others. Fewer than ``k`` vectors give as many centroids; an empty table
    gives no rows. Other columns are not read. A round's table is deleted once the next one is written.
    """
    spark = df.sparkSession
    vectors, folder = stored(vector_rows(df, id_col, vector_col, dims, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).toArrow()
    centroids, loosened = matrix(first["vector"], dims), np.zeros(max(1, len(first)))
    state = vectors.withColumns({"cluster": F.lit(-1), "distance": F.lit(0).cast("long"), "lower": F.lit(0.0)})
    schema = state.schema
    inertia: dict[int, int] = {}
    for turn in range(rounds + 1 if len(first) else 0):
        before = folder
        state, folder = stored(state.mapInArrow(_assign(centroids, loosened), schema), "assigned")
        drop_run_folder(spark, before)
        last = turn == rounds
        sums = [] if last else [F.sum(F.col("vector")[d].cast("long")).alias(f"d{d}") for d in range(dims)]
        found = state.groupBy("cluster").agg(F.count("*"), F.max("distance"), F.sum("distance"), *sums).collect()
        inertia = {row[0]: row[3] for row in found}
        if not last:
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for cluster, n, farthest, _, *total in found:
                moved[cluster], radius[cluster] = np.array(total) // n, np.sqrt(farthest)
            loosened = loosening(centroids.astype(float), moved.astype(float), radius * (1 + _SLACK))
            centroids = moved
    told = [(c, s, sum(inertia.values()), digest(centroids[c].tolist())) for c, s in inertia.items()]
    per_cluster = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("id", "cluster", "distance").join(F.broadcast(per_cluster), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
