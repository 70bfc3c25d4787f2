"""Centroid clustering of embedding vectors in exact integer arithmetic.

Each round gives every vector its nearest centroid and moves every centroid to
the mean of its vectors. Most vectors keep their centroid, and distance bounds
show it without evaluating a distance: a vector's distances are stored with the
round they were evaluated in, all centroids of all rounds are kept, and a stored
distance can have changed at most by the distance between where its centroid was
then and where it is now. That is never more, and often much less, than the sum
of the centroid's steps. Where the bounds leave a doubt, the distances are
evaluated again, so the clusters are exactly those of plain rounds.

Only sums leave the tasks: a few numbers a centroid. Vectors with their stored
distances are written anew only when this halves how far the centroids have moved
since, so the copies stay few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read, stored
from roadpulse.llm.words import ragged, unragged

COMPONENTS = 64
SCALE = 1024  # vectors are rounded down to multiples of 1/1024
CENTROIDS, ROUNDS = 8, 10
START_SALT = "3:"
LARGEST = 1 << 26  # squared distances between larger components don't fit 64 bits

_STATE = "vec_id long, vector binary, cluster int, evaluated int, distances binary"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, vector) of the vectors with ``components`` finite components, as
    32-bit integers: floor(1024 x). Others, and null vectors, are left out.
    Repeated rows stay. Fails on components beyond 65,536."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
            values = np.floor(SCALE * values)
            if (np.abs(values) > LARGEST).any():
                raise ValueError(f"vector components must lie within {LARGEST // SCALE} of 0")
            rows = ragged(values.astype("<i4"), np.arange(batch.num_rows + 1) * components)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), rows], ["vec_id", "vector"])

    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long"), value).where((F.size(value) == components) & finite) \
        .mapInArrow(run, "vec_id long, vector binary")


def first_centroids(vectors: DataFrame, count: int = CENTROIDS) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order."""
    digest = F.sha2(F.concat(F.lit(START_SALT), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([np.frombuffer(r.vector, "<i4") for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column a centroid."""
    vectors = vectors.astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return unragged(column, np.dtype(dtype))[0].reshape(-1, width)


def nearest(batch: pa.RecordBatch, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid of the last round of ``history`` (rounds x
    centroids x components), the smaller number on a tie. Also its stored
    distances and their rounds, brought up to date where evaluated again, and
    which were."""
    count, width = history.shape[1:]
    cluster = batch.column("cluster").to_numpy().copy()
    evaluated = batch.column("evaluated").to_numpy().copy()
    distances = _matrix(batch.column("distances"), "<f8", count).copy()
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(axis=2))[evaluated]
    rows = np.arange(len(cluster))
    own = distances[rows, cluster] + moved[rows, cluster]
    others = distances - moved
    others[rows, cluster] = np.inf
    again = ~(own + 1e-9 * (own + 1) < others.min(axis=1)) | (cluster < 0)
    if again.any():
        squares = squared_distances(_matrix(batch.column("vector"), "<i4", width)[again], history[-1])
        cluster[again] = squares.argmin(axis=1)
        distances[again] = np.sqrt(squares)
        evaluated[again] = len(history) - 1
    return cluster, evaluated, distances, again


def _changed_sums(state: DataFrame, history: np.ndarray) -> np.ndarray:
    """How the clusters' sums differ from those of the clusters in ``state``
    (last column: number of vectors)."""
    count, width = history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            before = batch.column("cluster").to_numpy()
            cluster = nearest(batch, history)[0]
            moved = np.flatnonzero(before != cluster)
            vectors = _matrix(batch.column("vector"), "<i4", width)[moved].astype(np.int64)
            for j in range(count):
                for sign, which in ((1, cluster[moved] == j), (-1, before[moved] == j)):
                    sums[j, :width] += sign * vectors[which].sum(axis=0)
                    sums[j, width] += sign * int(which.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "amount"])

    rows = state.mapInArrow(run, "at long, amount long").groupBy("at").agg(F.sum("amount").alias("amount")).toArrow()
    out = np.zeros(count * (width + 1), np.int64)
    out[rows["at"].to_numpy()] = rows["amount"].to_numpy()
    return out.reshape(count, width + 1)


def _evaluated_anew(state: DataFrame, history: np.ndarray) -> DataFrame:
    count = history.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, evaluated, distances, _ = nearest(batch, history)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(evaluated),
                 ragged(distances, np.arange(len(cluster) + 1) * count)], batch.schema.names)
    return state.mapInArrow(run, _STATE)


def clustered(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Cluster the rows of :func:`whole_vectors`, read several times.

    Returns (vec_id, cluster, distance), the squared distance to the cluster's
    final centroid, and these centroids. A centroid's components are rounded
    down to integers; one without vectors stays where it is.
    """
    width = centroids.shape[1]
    history = centroids[None]
    state = vectors.select("vec_id", "vector", F.lit(-1).alias("cluster"), F.lit(0).alias("evaluated"),
                           F.lit(bytes(8 * len(centroids))).alias("distances"))
    known, since = np.zeros((len(centroids), width + 1), np.int64), None
    for _ in range(rounds):
        sums = known + _changed_sums(state, history)
        filled = sums[:, width] > 0
        now = history[-1].copy()
        now[filled] = sums[filled, :width] // sums[filled, width:]
        if since is None or 2 * np.linalg.norm(now - history[-1]) < np.linalg.norm(now - since):
            state, known, since = stored(_evaluated_anew(state, history), "clusters"), sums, history[-1]
        history = np.concatenate([history, now[None]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = nearest(batch, history)[0]
            apart = _matrix(batch.column("vector"), "<i4", width).astype(np.int64) - history[-1][cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster), pa.array((apart ** 2).sum(axis=1))], ["vec_id", "cluster", "distance"])
    return state.mapInArrow(run, "vec_id long, cluster int, distance long"), history[-1]


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's cluster, its squared distance from the centroid, how far
    the cluster's and all vectors lie from their centroids, and the centroid's
    digest. No rows if no vector is whole; with fewer vectors than centroids each
    starts one."""
    vectors = stored(whole_vectors(read(spark, root, "embeddings")), "vectors")
    start = first_centroids(vectors)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    rows, centroids = clustered(vectors, start)
    rows = stored(rows, "clustered")
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(j, total, sum(inertia.values()), digests[j]) for j, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(clusters), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
