"""Centroid clustering that skips most distances by ns-bounds.

Every vector remembers its distances to all centroids and the round in which
they were measured.  The history of the centroids tells how far each has moved
since then as the crow flies, which is never more and often much less than the
sum of its steps.  As long as the own centroid stays the nearest even if all
have moved in the worst direction, nothing is measured; otherwise all distances
of that vector are taken again, in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read, stored

CENTROIDS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024  # steps per unit of a component
SEED = 3
LARGEST = 1 << 27  # of a component in steps, so that squared distances fit 64 bits


def whole_steps(vector: Column | str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """The vector in whole steps, rounded down; null unless it has exactly
    ``dimensions`` components, all of them finite and below ``LARGEST`` steps."""
    column = F.col(vector) if isinstance(vector, str) else vector
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST), F.lit(False))
    return F.when((F.size(column) == dimensions) & F.forall(column, fits), steps.cast("array<int>"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, exact."""
    return np.stack([((vectors - c) ** 2).sum(1) for c in centres], 1)


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with each vector at the nearest of the last centroids of ``history``."""
    now, centres = len(history) - 1, history[-1]
    moved = np.stack([np.sqrt(((old - centres) ** 2).sum(1).astype(float)) for old in history])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cluster, seen = (batch.column(i).to_numpy(zero_copy_only=False).copy() for i in (2, 3))
            distance = _matrix(batch.column(4), len(centres)).copy()
            drift = moved[seen]
            row = np.arange(len(seen))
            most = distance[row, cluster] + drift[row, cluster]
            least = distance - drift
            least[row, cluster] = np.inf
            # The margin covers the rounding of the bounds; ties are always measured.
            open_ = np.flatnonzero((seen < 0) | (most * (1 + 1e-9) + 1e-6 >= least.min(1)))
            if len(open_):
                exact = _nearest(_matrix(batch.column(1).take(pa.array(open_)), centres.shape[1]).astype(np.int64), centres)
                cluster[open_], seen[open_], distance[open_] = exact.argmin(1), now, np.sqrt(exact)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster), pa.array(seen), _lists(distance)], names=batch.schema.names
            )

    return state.mapInArrow(run, state.schema)


def _means(state: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty one keeps its centre."""
    sums = [F.sum(F.col("steps")[i]) for i in range(centres.shape[1])]
    centres = centres.copy()
    for cluster, n, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        centres[cluster] = [t // n for t in total]
    return centres


def clustered(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id",
    centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED,
) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared, in steps) and ``centroid``
    (in steps) of every vector that ``whole_steps`` can express; others are left out.

    The first centroids are the vectors whose keys have the smallest SHA-256
    with ``seed``; equal keys are ordered by their vectors, null keys come last.
    With fewer vectors there are fewer centroids.  Equally near centroids: the
    smaller number wins.  Rows are clustered one by one, repeated ones too.

    A round keeps its state in the executors' storage and rebuilds lost parts
    from the input; only the centroids of all rounds are held by the driver."""
    steps = whole_steps(vector, dimensions, scale)
    points = vectors.select(F.col(key), steps.alias("steps")).where("steps is not null")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "steps").limit(centroids).collect()
    if not first:
        return points.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"), F.col("steps").alias("centroid"))
    history = [np.array([r["steps"] for r in first], np.int64)]
    nowhere = F.array_repeat(F.lit(0.0), len(first)).alias("distances")
    state = points.select("*", F.lit(0).alias("cluster"), F.lit(-1).alias("seen"), nowhere)
    for _ in range(rounds):
        before, state = state, _assigned(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        history.append(_means(state, history[-1]))
        before.unpersist()

    table = vectors.sparkSession.createDataFrame(
        [(i, [int(x) for x in c]) for i, c in enumerate(history[-1])], "cluster int, centroid array<int>"
    )
    away = F.aggregate(
        F.zip_with("steps", "centroid", lambda a, b: (a - b).cast("bigint") * (a - b)), F.lit(0).cast("bigint"), lambda s, x: s + x
    )
    found = stored(_assigned(state, history).join(F.broadcast(table), "cluster").select(key, "cluster", away.alias("distance")))
    state.unpersist()
    return found.join(F.broadcast(table), "cluster").select(key, "cluster", "distance", "centroid")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every vector."""
    found = clustered(read(spark, sf_dir, "embeddings"))
    by_cluster = found.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"), F.sha2(F.array_join(F.first("centroid"), ","), 256).alias("centroid_sha256")
    )
    total = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(by_cluster), "cluster").join(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
